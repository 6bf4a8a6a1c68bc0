"""Running lists across a change of clocks, and keywords whose lower case has more characters."""

import pytest
from pyspark.sql import functions as F

from rillet.functions.keywords import effective_keywords, keyword_match, keyword_regex, occurs, simple_keywords
from rillet.plans.chains import block_of
from rillet.plans.scan import running_top_k


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_running_list_keeps_totals_when_clocks_go_back(spark, zone):
    """Four batches an hour apart with the texts `z`, `a a a`, `b b` and `c`."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        first = 1_762_057_800  # 2025-11-02 04:30 UTC
        rows = [("s", i, first + 3600 * i, w, n) for i, (w, n) in enumerate([("z", 1), ("a", 3), ("b", 2), ("c", 1)])]
        changed = spark.createDataFrame(rows, "chain string, batch_id long, at long, word string, n long")
        changed = changed.withColumn("batch_time", F.timestamp_seconds("at")).withColumn("block", block_of(F.col("batch_time"))).drop("at")
        found = running_top_k(changed, changed.select("chain", "batch_id", "batch_time", "block"), ["chain"], 5)
        lists = {}
        for r in found.orderBy("batch_id", "rank").collect():
            lists.setdefault(r.batch_id, []).append((r.word, r.n))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert lists == {
        0: [("z", 1)], 1: [("a", 3), ("z", 1)], 2: [("a", 3), ("b", 2), ("z", 1)], 3: [("a", 3), ("b", 2), ("c", 1), ("z", 1)],
    }


def test_dotted_capital_i_matches_itself(spark):
    rows = spark.createDataFrame([("\u0130stanbul", "in \u0130stanbul today"), ("\u0130stanbul", "x\u0130stanbul")], "arg string, text string")
    words = effective_keywords(F.col("arg"))
    match = keyword_match(F.col("text"), F.size(words), simple_keywords(words), keyword_regex(words))
    assert [tuple(r) for r in rows.select(match, occurs(F.col("text"), words[0])).collect()] == [(True, True), (False, False)]
