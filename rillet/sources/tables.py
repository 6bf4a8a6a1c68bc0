"""Readers for the recorded inputs of the two jobs, and their declared schemas.

Each table is one Parquet dataset under a root folder (`<root>/<name>.parquet`). Reads select
only the columns a job needs, so the scan's ReadSchema stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

JOB_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("job", T.StringType()),
        T.StructField("argv", T.ArrayType(T.StringType())),
        T.StructField("checkpoint_dir", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("stopped_at", T.TimestampType()),
    ]
)

MICRO_BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("batch_time", T.TimestampType()),
    ]
)

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

TWEETS_SCHEMA = T.StructType(
    [
        T.StructField("status_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("reply_to_status_id", T.LongType()),
        T.StructField("retweet_of_status_id", T.LongType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField(
            "place",
            T.StructType([T.StructField("country_code", T.StringType()), T.StructField("full_name", T.StringType())]),
        ),
    ]
)

SOCKET_CONNECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("conn_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("opened_at", T.TimestampType()),
        T.StructField("closed_at", T.TimestampType()),
        T.StructField("ended", T.StringType()),
    ]
)

SOCKET_READS_SCHEMA = T.StructType(
    [
        T.StructField("read_id", T.LongType()),
        T.StructField("conn_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("data", T.StringType()),
    ]
)

POST_DELIVERIES_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("status_id", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

SCHEMAS = {
    "job_runs": JOB_RUNS_SCHEMA,
    "micro_batches": MICRO_BATCHES_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "tweets": TWEETS_SCHEMA,
    "socket_connections": SOCKET_CONNECTIONS_SCHEMA,
    "socket_reads": SOCKET_READS_SCHEMA,
    "post_deliveries": POST_DELIVERIES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Path of one recorded table under `root`."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one recorded table, keeping only `columns` when given."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


class Tables:
    """Lazy access to the recorded tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __call__(self, name: str, *columns: str) -> DataFrame:
        return read_table(self.spark, self.root, name, list(columns) or None)

    @property
    def job_runs(self) -> DataFrame:
        return self("job_runs")

    @property
    def micro_batches(self) -> DataFrame:
        return self("micro_batches", "batch_id", "run_id", "batch_time")

    @property
    def feed_lines(self) -> DataFrame:
        return self("feed_lines", "line_id", "batch_id", "received_at", "value")

    def tweets(self, *columns: str) -> DataFrame:
        return self("tweets", *(columns or ("status_id", "batch_id", "received_at", "text")))
