"""Stream sources and idempotent per-epoch sinks.

Sources read the recorded tables (or a landing folder that receives new files) as streams with
declared schemas. Sinks written from `foreachBatch` put each micro-batch's output under
`<table>/epoch=<id>` and overwrite that folder, so a retried micro-batch replaces its earlier
attempt instead of adding to it; readers take the union, or the newest epoch, of those folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.session import checkpoint_root
from rillet.sources.tables import SCHEMAS, table_path


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the session's checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read `<root>/<name>.parquet` (a file or a folder of files) as a stream with the table's
    declared schema. New files added to a folder arrive as new micro-batches."""
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Live number feed from a producer's TCP socket: one row per received line (`value`).

    Spark's socket source neither replays nor reconnects, so a dropped connection ends the
    query, and lines sent meanwhile are lost. Every query on it opens a connection of its own.
    Use a replayable file or message-queue source for anything that must not lose lines.
    """
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def epoch_path(base: str, epoch: int) -> str:
    """Folder of one epoch's rows under a table written per micro-batch."""
    return f"{base.rstrip('/')}/epoch={epoch}"


def write_epoch(df: DataFrame, base: str, epoch: int) -> None:
    """Write one micro-batch's rows, replacing an earlier attempt of the same epoch."""
    df.write.mode("overwrite").parquet(epoch_path(base, epoch))


def read_epoch(spark: SparkSession, base: str, epoch: int, schema: T.StructType) -> DataFrame:
    """Rows written for one epoch, or none when that epoch wrote nothing."""
    path = epoch_path(base, epoch)
    if epoch < 0 or not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_epochs(spark: SparkSession, base: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Union of all epochs written under `base` (only those before `before` when given), with
    an `epoch` column."""
    full = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
    if not exists(spark, base):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(base)
    return df.where(F.col("epoch") < before) if before is not None else df


def _epochs(spark: SparkSession, base: str) -> list[int]:
    """Epoch ids of the folders written under `base`."""
    fs, p = _fs_path(spark, base)
    if not fs.exists(p):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]
    return [int(n.split("=", 1)[1]) for n in names if n.startswith("epoch=")]


# Epochs between two compacted snapshots of a table that later epochs read back.
COMPACT_EVERY = 50


def _snapshots(base: str) -> str:
    return f"{base.rstrip('/')}_snapshots"


def _snapshot_before(spark: SparkSession, base: str, before: int) -> int | None:
    """The newest snapshot epoch below `before`, if any."""
    below = [e for e in _epochs(spark, _snapshots(base)) if e < before]
    return max(below) if below else None


def read_keyed(
    spark: SparkSession, base: str, schema: T.StructType, keys: list[str], before: int | None = None
) -> DataFrame:
    """The newest row per key among the epochs written under `base` (before `before`).

    Inside a job (`before` given) it reads the newest compacted snapshot below `before` and the
    folders of the epochs after it by path, so neither reading nor listing grows with the age
    of the job. Without `before` it reads every epoch, for final results.
    """
    full = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
    if before is None:
        rows = read_epochs(spark, base, schema)
    else:
        snap = _snapshot_before(spark, base, before)
        first = 0 if snap is None else snap + 1
        paths = [epoch_path(base, e) for e in range(first, before) if exists(spark, epoch_path(base, e))]
        rows = (
            spark.read.option("basePath", base).schema(full).parquet(*paths)
            if paths else spark.createDataFrame([], full)
        )
        if snap is not None:
            rows = rows.unionByName(
                spark.read.schema(schema).parquet(epoch_path(_snapshots(base), snap))
                .withColumn("epoch", F.lit(snap).cast("long"))
            )
    values = [c for c in schema.fieldNames() if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, base: str, schema: T.StructType, keys: list[str], epoch: int) -> None:
    """Every COMPACT_EVERY epochs, write the newest row per key over epochs up to `epoch` as a
    snapshot. A retried epoch rewrites the same snapshot."""
    if (epoch + 1) % COMPACT_EVERY == 0:
        snapshot = read_keyed(spark, base, schema, keys, epoch + 1)
        snapshot.write.mode("overwrite").parquet(epoch_path(_snapshots(base), epoch))


def latest_epoch(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """The rows of the newest epoch written under `base` (a published snapshot); only that
    folder is read, however many epochs a long-running job has written."""
    epochs = _epochs(spark, base)
    if not epochs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(epoch_path(base, max(epochs)))


def stream_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict):
    """Append a stateless stream to a Parquet folder; the file sink's log makes it exactly-once."""
    return (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )
