"""Number lines from sockets: pieces of text as read, put together to lines, and the live distinct-numbers job.

A piece (read_id, conn_id, received_at, data) may hold several lines or end anywhere, also between CR
and LF. Lines never go on from one connection to the next: text after a connection's last terminator is
a line of its own, marked as not ended, since the drop may have cut it short. It stays open for
further pieces, which replace it.

`connections` and `job_runs` are functions that read these tables anew, so that every micro-batch
knows the connections and runs that began meanwhile; lines of others wait in a table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.text import LINE_BREAK
from rillet.operators import numbers as num
from rillet.operators.runs import run_arguments
from rillet.plans.chains import block_of
from rillet.plans.scan import running_sum
from rillet.streaming.io import compact, read_epoch, read_epochs, read_keyed, write_epoch
from rillet.streaming.jobs import CHAIN, FIRST_SCHEMA, checkpoint_path, store_first

BLOCK_READS = 10_000
LINE_SCHEMA = T.StructType().add("conn_id", "long").add("line_no", "long").add("received_at", "timestamp").add("line", "string")
# Where each connection's text stands: its ended lines, the text after them, and whether a CR was last.
END_SCHEMA = T.StructType().add("conn_id", "long").add("n_lines", "long").add("text", "string").add("received_at", "timestamp").add("after_cr", "boolean")
INTERVAL = [*CHAIN, "run_id", "batch_time"]
INTERVAL_SCHEMA = T.StructType().add("checkpoint_dir", "string").add("run_id", "long").add("batch_time", "timestamp").add("n_lines", "long")


def cut_lines(reads: DataFrame, ends: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines that `reads` end, and where their connections stand then; `ends` is where they stood before.

    How many lines came before a piece, and whether a CR did, is found within blocks of reads and carried
    from block to block, so no task holds a whole connection. Only text at the edges of pieces
    is moved to be joined.
    """
    reads = reads.where("data <> ''")
    low, high, count = reads.agg(F.min("read_id"), F.max("read_id"), F.count("*")).first()
    width = ((high or 0) - (low or 0)) * BLOCK_READS // max(count, 1) + 1
    pieces = reads.withColumns({"block": F.expr(f"(read_id - {low or 0}L) div {width}L"), "cr": F.endswith("data", F.lit("\r"))})
    within = Window.partitionBy("conn_id", "block").orderBy("read_id")
    blocks = pieces.groupBy("conn_id", "block").agg(F.max_by("cr", "read_id").alias("cr"))
    carried = blocks.select("conn_id", "block", F.lag("cr").over(Window.partitionBy("conn_id").orderBy("block")).alias("carried"))
    known = ends.select("conn_id", "n_lines", "text", F.col("received_at").alias("text_at"), "after_cr")
    placed = pieces.withColumn("before", F.lag("cr").over(within)).join(carried, ["conn_id", "block"]).join(known, "conn_id", "left")
    after_cr = F.coalesce("before", "carried", "after_cr", F.lit(False))
    own = F.when(after_cr & F.startswith("data", F.lit("\n")), F.substring("data", 2, 1 << 30)).otherwise(F.col("data"))
    parts = placed.select(
        "conn_id", "read_id", "received_at", "block", "cr", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.split(own, LINE_BREAK, -1).alias("parts")
    ).withColumn("n", F.size("parts") - 1)
    counted = running_sum(parts, ["conn_id"], ["n"], order=["read_id"]).withColumn("first", F.col("n_lines") + F.col("running_n") - F.col("n")).persist()

    text = counted.select("conn_id", "read_id", "received_at", "n", "first", F.posexplode("parts").alias("i", "part"))
    line = text.select("conn_id", (F.col("first") + F.col("i")).alias("line_no"), "received_at", F.col("part").alias("line"), "read_id", "i", "n")
    whole = line.where("i > 0 and i < n").select(*LINE_SCHEMA.fieldNames())
    touched = counted.groupBy("conn_id").agg((F.max("n_lines") + F.sum("n")).alias("n_lines"), F.max_by("cr", "read_id").alias("after_cr"))
    open_text = known.where("text <> ''").join(touched.select("conn_id"), "conn_id", "left_semi").select(
        "conn_id", F.col("n_lines").alias("line_no"), F.col("text_at").alias("received_at"), F.col("text").alias("line"), F.lit(-(1 << 63)).alias("read_id"), F.lit(False).alias("ended")
    )
    edges = line.where("i = 0 or i = n").where("i < n or line <> ''").withColumn("ended", F.col("i") < F.col("n")).drop("i", "n").unionByName(open_text)
    joined = edges.groupBy("conn_id", "line_no").agg(
        F.max_by("received_at", "read_id").alias("received_at"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("read_id", "line"))), lambda p: p["line"]), "").alias("line"), F.bool_or("ended").alias("ended"),
    )
    rest = joined.where("not ended").select("conn_id", F.col("line").alias("text"), "received_at")
    after = touched.join(rest, "conn_id", "left").select("conn_id", "n_lines", F.coalesce("text", F.lit("")).alias("text"), "received_at", "after_cr")
    return whole.unionByName(joined.where("ended").drop("ended")), after


def take_lines(reads: DataFrame, out: str, epoch: int) -> DataFrame:
    """Store and return the lines that a micro-batch of reads ends; each connection's reads come in their order."""
    spark = reads.sparkSession
    lines, ends = cut_lines(reads, read_keyed(spark, f"{out}/ends", END_SCHEMA, ["conn_id"], epoch))
    write_epoch(lines.select(*LINE_SCHEMA.fieldNames()), f"{out}/lines", epoch)
    write_epoch(ends, f"{out}/ends", epoch)
    compact(spark, f"{out}/ends", END_SCHEMA, ["conn_id"], epoch)
    return read_epoch(spark, f"{out}/lines", epoch, LINE_SCHEMA)


def start_socket_ingest(reads: DataFrame, out: str, trigger: dict) -> StreamingQuery:
    """Append every line to `lines` once it has ended, across drops and restarts."""

    def append(df: DataFrame, epoch: int) -> None:
        take_lines(df, out, epoch)

    return reads.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_path(out, "lines")).trigger(**trigger).start()


def open_lines(spark: SparkSession, out: str) -> DataFrame:
    """The text that each connection has left after its last terminator."""
    ends = read_keyed(spark, f"{out}/ends", END_SCHEMA, ["conn_id"]).where("text <> ''")
    return ends.select("conn_id", F.col("n_lines").alias("line_no"), "received_at", F.col("text").alias("line"))


def socket_lines(spark: SparkSession, out: str) -> DataFrame:
    """All lines so far: conn_id, line_no from 0, received_at, line, and `ended`, false for text that a drop may have cut."""
    ended = read_epochs(spark, f"{out}/lines", LINE_SCHEMA).drop("epoch").withColumn("ended", F.lit(True))
    return ended.unionByName(open_lines(spark, out).withColumn("ended", F.lit(False)))


# ---------------------------------------------------------------- distinct numbers by arrival


def interval_end(received_at: Column, batch_ms: Column) -> Column:
    """End of the batch interval that a record arrived in: the next multiple of its length since 1970."""
    micros = batch_ms.cast("long") * 1000
    return F.timestamp_micros((F.floor(F.unix_micros(received_at) / micros) + 1) * micros)


def live_runs(job_runs: DataFrame, job: str) -> DataFrame:
    """(run_id, checkpoint_dir, batch_ms) of a job's runs whose arguments give an interval."""
    arguments = run_arguments(job_runs).where((F.col("job") == job) & F.col("valid") & (F.col("batch_ms") > 0))
    return job_runs.select("run_id", "checkpoint_dir").join(arguments.select("run_id", "batch_ms"), "run_id")


def in_intervals(lines: DataFrame, connections: DataFrame, job_runs: DataFrame) -> DataFrame:
    """`lines` of distinct-numbers runs with their chain, run and interval."""
    runs = connections.select("conn_id", "run_id").join(live_runs(job_runs, "distinct_numbers"), "run_id")
    return lines.join(runs, "conn_id").withColumn("batch_time", interval_end(F.col("received_at"), F.col("batch_ms")))


def first_intervals(placed: DataFrame) -> DataFrame:
    """(checkpoint_dir, number, _first) of the valid numbers in lines; runs stand in for batches in the order."""
    numbers = num.line_numbers(placed.select(*INTERVAL, F.col("line").alias("value")))
    return numbers.groupBy(*CHAIN, "number").agg(F.min(F.struct("batch_time", F.col("run_id").alias("batch_id"))).alias("_first"))


def start_live_numbers_job(
    reads: DataFrame, connections: Callable[[], DataFrame], job_runs: Callable[[], DataFrame], out: str, trigger: dict
) -> StreamingQuery:
    """The distinct-numbers job on connections that drop: batches are intervals of arrival.

    After each micro-batch, `numbers` holds each chain's numbers with the interval that first held
    them, `intervals` the lines counted in it, and `rejected` the tokens that are no numbers. All
    resume from the checkpoint. Lines of connections or runs that are not on record yet wait.
    """

    def step(df: DataFrame, epoch: int) -> None:
        spark = df.sparkSession
        known = connections().join(job_runs().select("run_id"), "run_id", "left_semi").select("conn_id")
        lines = take_lines(df, out, epoch).union(read_epoch(spark, f"{out}/waiting", epoch - 1, LINE_SCHEMA)).persist()
        write_epoch(lines.join(known, "conn_id", "left_anti"), f"{out}/waiting", epoch)
        placed = in_intervals(lines, connections(), job_runs()).persist()
        write_epoch(placed.groupBy(*INTERVAL).agg(F.count("*").alias("n_lines")), f"{out}/intervals", epoch)
        store_first(first_intervals(placed), out, epoch).unpersist()
        tokens = num.tokenize(placed.select(F.col("conn_id").alias("line_id"), F.col("line_no").alias("batch_id"), F.col("line").alias("value")))
        write_epoch(num.rejected_tokens(num.parse_tokens(tokens)).toDF("conn_id", "line_no", "pos", "token"), f"{out}/rejected", epoch)
        for d in (lines, placed):
            d.unpersist()

    return reads.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint_path(out, "numbers")).trigger(**trigger).start()


def numbers_so_far(spark: SparkSession, out: str) -> DataFrame:
    """Each chain's distinct numbers in ascending order, with the end of the interval that first held them."""
    stored = read_keyed(spark, f"{out}/numbers", FIRST_SCHEMA, [*CHAIN, "number"])
    return stored.select(*CHAIN, "number", F.col("first_batch_time").alias("first_seen")).orderBy(*CHAIN, "number")


def interval_report(spark: SparkSession, out: str, connections: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Per run and interval with a line: run_id, batch_time, n_lines, n_distinct, is_empty.

    n_distinct counts the chain's numbers up to and including the interval. Text that connections have left
    after their last terminator counts as a line.
    """
    cut = in_intervals(open_lines(spark, out), connections, job_runs)
    lines = read_epochs(spark, f"{out}/intervals", INTERVAL_SCHEMA).drop("epoch").unionByName(cut.select(*INTERVAL, F.lit(1).cast("long").alias("n_lines")))
    stored = read_keyed(spark, f"{out}/numbers", FIRST_SCHEMA, [*CHAIN, "number"]).select(
        *CHAIN, "number", F.struct(F.col("first_batch_time").alias("batch_time"), F.col("first_batch_id").alias("batch_id")).alias("_first")
    )
    first = stored.unionByName(first_intervals(cut)).groupBy(*CHAIN, "number").agg(F.min("_first").alias("_first"))
    new = first.groupBy(*CHAIN, F.col("_first.batch_id").alias("run_id"), F.col("_first.batch_time").alias("batch_time")).agg(F.count("*").alias("n_new"))
    steps = lines.groupBy(*INTERVAL).agg(F.sum("n_lines").alias("n_lines")).join(new, INTERVAL, "left").fillna(0, ["n_new"]).withColumn("block", block_of(F.col("batch_time")))
    running = running_sum(steps, CHAIN, ["n_new"], order=["batch_time", "run_id"])
    return running.select("run_id", "batch_time", "n_lines", F.col("running_n_new").alias("n_distinct"), (F.col("running_n_new") == 0).alias("is_empty"))
