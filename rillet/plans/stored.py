"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from rillet.session import checkpoint_root

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark, name: str) -> str:
    """A path of this run's own under the shared folder; nothing exists there yet."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written as a table in the shared folder and read back.

    This computes `df` once, cuts its lineage, and survives the loss of any executor. Nothing reads its shuffles
    again, so their files go at once; otherwise those of all tables of a job may fill the disks together.
    """
    spark = df.sparkSession
    path, before = new_folder(spark, name), spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
