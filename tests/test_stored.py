"""Intermediate tables, and rows that a join by ids need not move."""

from __future__ import annotations

from pyspark.sql import functions as F

from rillet.plans.id_sketch import split_by_ids
from rillet.plans.stored import stored


def test_a_stored_table_leaves_no_shuffle_files(spark):
    def shuffle_files() -> set[str]:
        manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {str(f) for f in manager.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in str(f)}

    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    asked, before = spark.conf.get(setting, None), shuffle_files()
    table = stored(spark.range(1000).repartition(3, "id").groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert not shuffle_files() - before
    assert spark.conf.get(setting, None) == asked
    assert table.agg(F.sum("count")).first()[0] == 1000


def test_rows_without_any_of_the_ids_are_told_apart(spark):
    rows = spark.range(-5000, 5000).selectExpr("id", "id % 3 as other").union(spark.sql("select null, 1L"))
    ids = spark.range(-5000, 5000, 10).union(spark.sql("select cast(null as bigint)")).union(spark.range(0, 100, 10))
    near, others = split_by_ids(rows, "id", ids)
    near, others = [r.id for r in near.collect()], [r.id for r in others.collect()]
    assert sorted(near + [i for i in others if i is not None]) == list(range(-5000, 5000)) and others.count(None) == 1
    assert set(range(-5000, 5000, 10)) <= set(near) and len(near) < 1100
    assert split_by_ids(rows, "id", ids.limit(0))[1].count() == 10001
