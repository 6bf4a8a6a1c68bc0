"""The distinct-numbers and top-words jobs, and their side jobs, as Structured Streaming queries.

Every job takes streaming inputs, static dimension tables, an output folder and a trigger. The
output folder holds each query's checkpoint (`_checkpoints/<query>`) and its result tables;
starting a job again with the same folder resumes from the checkpoint, so a stopped job picks
up where it left off and a new folder starts from empty state.

Inputs:
- lines: the number feed (line_id, batch_id, received_at, value), a stream;
- posts: delivered posts (status_id, batch_id, received_at, text, ...), a stream;
- batch_log: completed batches (batch_id, run_id, batch_time), a stream; idle batches appear only
  here. Jobs that take it accept records and log entries in any order: records of a batch that is
  not logged yet wait in a table;
- batches / kw_batches: `chain_batches` / `keyword_batches`, static, mapping a batch to its
  run, chain and keyword filter. Their files are listed when the query starts, so the jobs that
  take them (those that keep their state in the state store) suit recorded runs; for live triggers
  use `rillet.streaming.live`;
- job_runs: a table, or a function that reads it anew; with the latter a job takes runs that start
  while it is running. Batches of runs that are not on record yet wait, and so do their records.

State lives either in Spark's state store (deduplication and aggregations, kept in the
checkpoint) or, where a report must be exact per recorded batch while a micro-batch may hold
several, in result tables written per epoch, which later epochs read back.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.text import has_word, parse_long, tokens
from rillet.operators import numbers as num
from rillet.operators import words as wd
from rillet.plans.chains import DISTINCT_NUMBERS, batch_order, block_of, chain_batches, keyword_batches
from rillet.plans.scan import running_sum, running_top_k
from rillet.streaming.io import (
    compact,
    latest_epoch,
    read_keyed,
    read_epoch,
    read_epochs,
    stream_sink,
    write_epoch,
)

CHAIN = ["checkpoint_dir"]

NUMBER_SCHEMA = T.StructType(
    [T.StructField("checkpoint_dir", T.StringType()), T.StructField("number", T.LongType()),
     T.StructField("first_batch_id", T.LongType())]
)
COUNT_SCHEMA = T.StructType(
    [T.StructField("checkpoint_dir", T.StringType()), T.StructField("n_distinct", T.LongType())]
)
FIRST_SCHEMA = T.StructType([*NUMBER_SCHEMA.fields, T.StructField("first_batch_time", T.TimestampType())])
WAITING_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("number", T.LongType())])
# One row per logged batch: the numbers first seen in it, and those seen up to it.
STEP_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("checkpoint_dir", T.StringType()),
     T.StructField("batch_time", T.TimestampType()), T.StructField("n_new", T.LongType()),
     T.StructField("n_distinct", T.LongType())]
)
TOTAL_SCHEMA = T.StructType(
    [T.StructField("checkpoint_dir", T.StringType()), T.StructField("word", T.StringType()),
     T.StructField("n", T.LongType()), T.StructField("last_batch_id", T.LongType()),
     T.StructField("last_batch_time", T.TimestampType())]
)
COUNTS_SCHEMA = T.StructType(
    [T.StructField("checkpoint_dir", T.StringType()), T.StructField("batch_id", T.LongType()),
     T.StructField("batch_time", T.TimestampType()), T.StructField("word", T.StringType()),
     T.StructField("n", T.LongType()), T.StructField("block", T.LongType())]
)
LOG_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("run_id", T.LongType()),
     T.StructField("batch_time", T.TimestampType())]
)
MATCHING_SCHEMA = T.StructType(
    [T.StructField("run_id", T.LongType()), T.StructField("batch_id", T.LongType()),
     T.StructField("status_id", T.LongType()), T.StructField("text", T.StringType())]
)
TOP_SCHEMA = T.StructType(
    [T.StructField("checkpoint_dir", T.StringType()), T.StructField("rank", T.LongType()),
     T.StructField("word", T.StringType()), T.StructField("n", T.LongType())]
)
WORD_REPORT_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("checkpoint_dir", T.StringType()),
     T.StructField("is_empty", T.BooleanType()), T.StructField("rank", T.LongType()),
     T.StructField("word", T.StringType()), T.StructField("n", T.LongType()),
     T.StructField("batch_time", T.TimestampType())]
)


@dataclass
class Job:
    """Started queries of one job and where its results are."""

    spark: SparkSession
    out: str
    queries: list[StreamingQuery]

    def await_all(self) -> Job:
        """Wait until every query has ended; if one fails, stop the others and raise its error."""
        waiting = self.queries
        try:
            while waiting:
                waiting = [q for q in waiting if not q.awaitTermination(1)]
        except StreamingQueryException:
            self.stop()
            raise
        return self

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


def checkpoint_path(out: str, query: str) -> str:
    """Checkpoint folder of one query of a job."""
    return f"{out.rstrip('/')}/_checkpoints/{query}"


def _foreach(df: DataFrame, out: str, query: str, trigger: dict, mode: str,
             fn: Callable[[DataFrame, int], None]) -> StreamingQuery:
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(fn)
        .option("checkpointLocation", checkpoint_path(out, query))
        .trigger(**trigger)
        .start()
    )


# ---------------------------------------------------------------- streaming inputs


def number_rows(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Valid numbers of the feed with their chain and batch: checkpoint_dir, batch_id,
    batch_time, number. `batches` is the static `chain_batches` of distinct-numbers runs."""
    joined = lines.select("batch_id", "value").join(
        batches.select("batch_id", "checkpoint_dir", "batch_time"), "batch_id"
    )
    return num.line_numbers(joined)


def batch_marks(batch_log: DataFrame, job_runs: DataFrame, job: str) -> DataFrame:
    """Completed batches of one job's runs: checkpoint_dir, batch_id, batch_time."""
    runs = job_runs.where(F.col("job") == job).select("run_id", "checkpoint_dir")
    return batch_log.join(runs, "run_id").select("checkpoint_dir", "batch_id", "batch_time")


def post_rows(posts: DataFrame, kw_batches: DataFrame, *more: str) -> DataFrame:
    """Posts kept by their run's keyword filter, with chain and batch columns and those in `more`."""
    return wd.matching_posts(posts.select("status_id", "batch_id", "text", *more), kw_batches)


Table = DataFrame | Callable[[], DataFrame]


def current(table: Table) -> DataFrame:
    """The table as it is now."""
    return table() if callable(table) else table


def placed_entries(entries: DataFrame, job_runs: DataFrame, out: str, epoch: int) -> DataFrame:
    """New log entries whose run is on record, with those that waited for it in `unplaced`."""
    entries = entries.select(*LOG_SCHEMA.fieldNames())
    entries = entries.union(read_epoch(entries.sparkSession, f"{out}/unplaced", epoch - 1, LOG_SCHEMA))
    write_epoch(entries.join(job_runs, "run_id", "left_anti"), f"{out}/unplaced", epoch)
    return entries.join(job_runs, "run_id", "left_semi")


def with_log(records: DataFrame, batch_log: DataFrame) -> DataFrame:
    """One stream of records and log entries, told apart by `logged`, for `arrivals`."""
    entries = batch_log.select(*LOG_SCHEMA.fieldNames(), F.lit(True).alias("logged"))
    return records.withColumn("logged", F.lit(False)).unionByName(entries, allowMissingColumns=True)


def arrivals(df: DataFrame, job_runs: DataFrame, out: str, epoch: int) -> tuple[DataFrame, DataFrame]:
    """All batches logged up to this micro-batch, and the records that can be placed in one of them.

    `df` is a micro-batch of `with_log`. Log entries are stored in `batches`; records whose batch is
    not logged yet, or whose run is not in `job_runs`, are stored in `waiting`, from where the next
    micro-batch takes them up.
    """
    spark = df.sparkSession
    write_epoch(df.where("logged").select(*LOG_SCHEMA.fieldNames()), f"{out}/batches", epoch)
    log = read_epochs(spark, f"{out}/batches", LOG_SCHEMA, epoch + 1).drop("epoch").distinct()
    records = df.where("not logged").drop("logged", "run_id", "batch_time")
    pending = records.unionByName(read_epoch(spark, f"{out}/waiting", epoch - 1, records.schema))
    placed = log.join(job_runs, "run_id", "left_semi")
    write_epoch(pending.join(placed, "batch_id", "left_anti"), f"{out}/waiting", epoch)
    return log, pending.join(placed, "batch_id", "left_semi")


def newest_per_batch(rows: DataFrame) -> DataFrame:
    """Of rows written by several epochs, each batch's rows from the newest epoch that has it."""
    newest = rows.groupBy("batch_id").agg(F.max("epoch").alias("epoch"))
    return rows.join(newest, ["batch_id", "epoch"]).drop("epoch")


def _with_seen(df: DataFrame) -> DataFrame:
    # The micro-batch's timestamp; the newest micro-batch of a key is the one with the largest.
    return df.withColumn("_seen", F.current_timestamp())


def _new_keys(df: DataFrame) -> DataFrame:
    """Rows of an update-mode aggregation whose key first appeared in this micro-batch."""
    return df.where(F.col("_since") == F.col("_latest"))


# ---------------------------------------------------------------- stateless side jobs


def start_rejected_tokens(lines: DataFrame, out: str, trigger: dict) -> StreamingQuery:
    """Append every token that is not a valid number, with its line and batch, to `rejected`."""
    rejects = num.rejected_tokens(num.parse_tokens(num.tokenize(lines)))
    return stream_sink(rejects, f"{out}/rejected", checkpoint_path(out, "rejected"), trigger)


def start_lines(lines: DataFrame, out: str, trigger: dict) -> StreamingQuery:
    """Append every line of the feed (values cut at CR LF, CR or LF) to `lines`."""
    return stream_sink(num.split_lines(lines), f"{out}/lines", checkpoint_path(out, "lines"), trigger)


def start_posts(posts: DataFrame, out: str, trigger: dict) -> StreamingQuery:
    """Append the fields the word jobs read of every delivered post to `posts`."""
    return stream_sink(posts.select("status_id", "batch_id", "text"), f"{out}/posts",
                       checkpoint_path(out, "posts"), trigger)


def start_matching_posts(posts: DataFrame, batch_log: DataFrame, job_runs: Table, out: str, trigger: dict) -> StreamingQuery:
    """Append the posts each run's keyword filter keeps to `matching`, once their batch is logged."""

    def append(df: DataFrame, epoch: int) -> None:
        runs = current(job_runs)
        log, ready = arrivals(df, runs, out, epoch)
        kept = post_rows(ready, keyword_batches(runs, log))
        write_epoch(kept.select(*MATCHING_SCHEMA.fieldNames()), f"{out}/matching", epoch)

    rows = with_log(posts.select("status_id", "batch_id", "text"), batch_log)
    return _foreach(rows, out, "matching", trigger, "append", append)


def kept_posts(spark: SparkSession, out: str) -> DataFrame:
    """The posts stored in `matching`."""
    return read_epochs(spark, f"{out}/matching", MATCHING_SCHEMA).drop("epoch")


# ---------------------------------------------------------------- distinct numbers


def start_distinct_count(lines: DataFrame, batch_log: DataFrame, batches: DataFrame, job_runs: DataFrame,
                         out: str, trigger: dict) -> StreamingQuery:
    """Keep each chain's distinct numbers in the state store and republish every chain's count
    to `counts/epoch=<id>` after each micro-batch. A chain with batches but no number counts 0:
    its logged batches add one null number, which the count ignores."""
    nums = number_rows(lines, batches).select(*CHAIN, "number")
    marks = batch_marks(batch_log, job_runs, DISTINCT_NUMBERS).select(*CHAIN, F.lit(None).cast("long").alias("number"))
    counts = (
        nums.unionByName(marks)
        .dropDuplicates([*CHAIN, "number"])
        .groupBy(*CHAIN)
        .agg(F.count("number").alias("n_distinct"))
    )

    def publish(df: DataFrame, epoch: int) -> None:
        write_epoch(df, f"{out}/counts", epoch)

    return _foreach(counts, out, "counts", trigger, "complete", publish)


def published_counts(spark: SparkSession, out: str) -> DataFrame:
    """Each chain's distinct count as last published."""
    return latest_epoch(spark, f"{out}/counts", COUNT_SCHEMA)


def _first_sightings(nums: DataFrame) -> DataFrame:
    return _with_seen(nums).groupBy(*CHAIN, "number").agg(
        F.min(batch_order()).alias("_first"), F.min("_seen").alias("_since"), F.max("_seen").alias("_latest")
    )


def start_new_numbers(lines: DataFrame, batches: DataFrame, out: str, trigger: dict) -> StreamingQuery:
    """Append each chain's newly seen numbers once, with their first batch, to `numbers`.

    The state store keeps, per (chain, number), the first batch and the micro-batches that
    first and last held it; a number is new in the micro-batch where both are the same."""
    first = _first_sightings(number_rows(lines, batches))

    def append_new(df: DataFrame, epoch: int) -> None:
        new = _new_keys(df).select(*CHAIN, "number", F.col("_first.batch_id").alias("first_batch_id"))
        write_epoch(new, f"{out}/numbers", epoch)

    return _foreach(first, out, "numbers", trigger, "update", append_new)


def new_numbers(spark: SparkSession, out: str) -> DataFrame:
    """Every number stored in `numbers`, with the batch that first held it."""
    return read_keyed(spark, f"{out}/numbers", NUMBER_SCHEMA, [*CHAIN, "number"]).select(*NUMBER_SCHEMA.fieldNames())


def store_first(first: DataFrame, out: str, epoch: int) -> DataFrame:
    """Merge first sightings (checkpoint_dir, number, _first) into the stored table `numbers`.

    Returns the numbers that are new, and those now known from an earlier batch than the stored
    one, which is `_stored`. Epoch e compares with epochs before e, so a retried micro-batch
    replaces its own attempt and adds nothing twice.
    """
    spark, keys = first.sparkSession, [*CHAIN, "number"]
    stored = read_keyed(spark, f"{out}/numbers", FIRST_SCHEMA, keys, epoch).select(
        *keys, F.struct(F.col("first_batch_time").alias("batch_time"), F.col("first_batch_id").alias("batch_id")).alias("_stored")
    )
    new = first.join(stored, keys, "left").where("_stored is null or _first < _stored").persist()
    write_epoch(
        new.select(*keys, F.col("_first.batch_id").alias("first_batch_id"), F.col("_first.batch_time").alias("first_batch_time")),
        f"{out}/numbers", epoch,
    )
    compact(spark, f"{out}/numbers", FIRST_SCHEMA, keys, epoch)
    return new


def start_distinct_numbers_job(lines: DataFrame, batch_log: DataFrame, job_runs: Table, out: str, trigger: dict) -> Job:
    """The end-to-end distinct-numbers job.

    After each micro-batch it stores the newly seen numbers with their first batch in `numbers`
    and one row per logged batch in `report`. Lines and log entries may arrive in any order:
    numbers of a batch that is not logged yet are kept in `waiting`, and when records follow their
    batch's log entry, the reports that they change are written again. A second query appends
    rejected tokens to `rejected`.

    Each micro-batch reads the stored numbers and one report row per batch, never earlier lines.
    """
    nums = num.line_numbers(lines.select("batch_id", "value"))
    rows = nums.unionByName(batch_log.select(*LOG_SCHEMA.fieldNames()), allowMissingColumns=True)
    spark = lines.sparkSession
    number_keys, batch_keys = [*CHAIN, "number"], [*CHAIN, "batch_id"]

    def report(df: DataFrame, epoch: int) -> None:
        df = df.persist()
        before = read_keyed(spark, f"{out}/report", STEP_SCHEMA, batch_keys, epoch).persist()
        runs = current(job_runs)
        logged = batch_marks(placed_entries(df.where("number is null"), runs, out, epoch), runs, DISTINCT_NUMBERS)
        logged = logged.select(*CHAIN, "batch_id", "batch_time")
        known = before.select(*logged.columns).union(logged).distinct()
        arrived = df.where("number is not null").select("batch_id", "number")
        pending = arrived.union(read_epoch(spark, f"{out}/waiting", epoch - 1, WAITING_SCHEMA)).distinct()
        write_epoch(pending.join(known, "batch_id", "left_anti"), f"{out}/waiting", epoch)

        first = pending.join(known, "batch_id").groupBy(*number_keys).agg(F.min(batch_order()).alias("_first"))
        new = store_first(first, out, epoch)

        # A number that turns out to be older counts for its new first batch and no more for the other.
        moves = new.select(*CHAIN, "_first.*", F.lit(1).alias("n_new")).unionByName(
            new.where("_stored is not null").select(*CHAIN, "_stored.*", F.lit(-1).alias("n_new"))
        )
        steps = (
            before.select(*CHAIN, "batch_id", "batch_time", "n_new")
            .unionByName(logged.withColumn("n_new", F.lit(0)))
            .unionByName(moves)
            .groupBy(*CHAIN, "batch_id", "batch_time")
            .agg(F.sum("n_new").alias("n_new"))
            .withColumn("block", block_of(F.col("batch_time")))
        )
        running = running_sum(steps, CHAIN, ["n_new"]).withColumnRenamed("running_n_new", "n_distinct")
        same = before.select(*batch_keys, "n_new", "n_distinct")
        write_epoch(running.join(same, same.columns, "left_anti").select(*STEP_SCHEMA.fieldNames()), f"{out}/report", epoch)
        compact(spark, f"{out}/report", STEP_SCHEMA, batch_keys, epoch)
        for d in (new, before, df):
            d.unpersist()

    q1 = _foreach(rows, out, "report", trigger, "append", report)
    q2 = start_rejected_tokens(lines, out, trigger)
    return Job(spark, out, [q1, q2])


def distinct_report(spark: SparkSession, out: str) -> DataFrame:
    """The distinct-numbers report: the newest row of every logged batch."""
    return read_keyed(spark, f"{out}/report", STEP_SCHEMA, [*CHAIN, "batch_id"]).select(
        "batch_id", *CHAIN, "batch_time", "n_distinct", (F.col("n_distinct") == 0).alias("is_empty")
    )


def start_distinct_numbers_merge(lines: DataFrame, batch_log: DataFrame, job_runs: Table, out: str, trigger: dict) -> StreamingQuery:
    """Maintain the stored table `numbers` of each chain's distinct numbers, inserting only
    numbers not stored yet."""

    def merge(df: DataFrame, epoch: int) -> None:
        runs = current(job_runs)
        log, ready = arrivals(df, runs, out, epoch)
        nums = number_rows(ready, chain_batches(runs, log, DISTINCT_NUMBERS))
        store_first(nums.groupBy(*CHAIN, "number").agg(F.min(batch_order()).alias("_first")), out, epoch).unpersist()

    return _foreach(with_log(lines.select("batch_id", "value"), batch_log), out, "merge", trigger, "append", merge)


# ---------------------------------------------------------------- top words


def _last_batch() -> list[Column]:
    """The columns of a word's latest batch, from `_last`."""
    return [F.col("_last.batch_id").alias("last_batch_id"), F.col("_last.batch_time").alias("last_batch_time")]


def start_word_totals(posts: DataFrame, kw_batches: DataFrame, out: str, trigger: dict) -> StreamingQuery:
    """Keep per-chain word totals in the state store and append the totals that changed in
    each micro-batch to `changes/epoch=<id>`."""
    word_rows = wd.post_words(post_rows(posts, kw_batches).select(*CHAIN, "batch_id", "batch_time", "text"))
    totals = word_rows.groupBy(*CHAIN, "word").agg(
        F.count("*").alias("n"), F.max(batch_order()).alias("_last")
    ).select(*CHAIN, "word", "n", *_last_batch())

    def append_changed(df: DataFrame, epoch: int) -> None:
        write_epoch(df, f"{out}/changes", epoch)

    return _foreach(totals, out, "changes", trigger, "update", append_changed)


def start_word_totals_merge(posts: DataFrame, batch_log: DataFrame, job_runs: Table, out: str, trigger: dict) -> StreamingQuery:
    """Maintain the stored table `totals` of all-time word totals per chain, merging each
    micro-batch's counts into it by (chain, word): the new total is the stored one plus the
    micro-batch's count, with the latest batch holding the word. Epoch e reads the totals
    stored before e for the words it touches, so a retried micro-batch is applied once."""
    spark = posts.sparkSession

    def merge(df: DataFrame, epoch: int) -> None:
        runs = current(job_runs)
        log, ready = arrivals(df, runs, out, epoch)
        kept = post_rows(ready, keyword_batches(runs, log)).select(*CHAIN, "batch_id", "batch_time", "text")
        counts = wd.post_words(kept).groupBy(*CHAIN, "word").agg(F.count("*").alias("n"), F.max(batch_order()).alias("_last"))
        before = latest_totals(spark, out, "totals", before=epoch).select(
            *CHAIN, "word", F.col("n").alias("_before"),
            F.struct(F.col("last_batch_time").alias("batch_time"), F.col("last_batch_id").alias("batch_id")).alias("_stored"),
        )
        merged = counts.join(before, [*CHAIN, "word"], "left").select(
            *CHAIN, "word", (F.col("n") + F.coalesce("_before", F.lit(0))).alias("n"), F.greatest("_last", "_stored").alias("_last")
        )
        write_epoch(merged.select(*CHAIN, "word", "n", *_last_batch()), f"{out}/totals", epoch)
        compact(spark, f"{out}/totals", TOTAL_SCHEMA, [*CHAIN, "word"], epoch)

    rows = with_log(posts.select("status_id", "batch_id", "text"), batch_log)
    return _foreach(rows, out, "totals", trigger, "append", merge)


def latest_totals(spark: SparkSession, out: str, table: str = "changes", before: int | None = None) -> DataFrame:
    """Each (chain, word)'s newest total among the epochs written to `table`."""
    return read_keyed(spark, f"{out}/{table}", TOTAL_SCHEMA, [*CHAIN, "word"], before)


def start_top_k_words(posts: DataFrame, kw_batches: DataFrame, out: str, trigger: dict, k: int = wd.TOP_K
                      ) -> StreamingQuery:
    """Keep word totals in the state store and republish each chain's top k to `top/epoch=<id>`.

    Totals only grow, so the new list is the top k of the previous list merged with the totals
    that changed; only those reach the driver-side plan, never the whole vocabulary."""
    word_rows = wd.post_words(post_rows(posts, kw_batches).select(*CHAIN, "batch_id", "batch_time", "text"))
    totals = word_rows.groupBy(*CHAIN, "word").agg(F.count("*").alias("n"))
    spark = posts.sparkSession

    def publish(df: DataFrame, epoch: int) -> None:
        prev = read_epoch(spark, f"{out}/top", epoch - 1, TOP_SCHEMA).select(*CHAIN, "word", "n")
        merged = df.select(*CHAIN, "word", "n").unionByName(prev).groupBy(*CHAIN, "word").agg(F.max("n").alias("n"))
        write_epoch(wd.top_k(merged, CHAIN, k), f"{out}/top", epoch)

    return _foreach(totals, out, "top", trigger, "update", publish)


def published_top(spark: SparkSession, out: str) -> DataFrame:
    """Each chain's top list as last published."""
    return latest_epoch(spark, f"{out}/top", TOP_SCHEMA)


def start_top_words_job(posts: DataFrame, batch_log: DataFrame, job_runs: Table, out: str, trigger: dict,
                        k: int = wd.TOP_K) -> Job:
    """The end-to-end top-words job.

    After each micro-batch it writes the chain's top k after every batch logged in it to `report`,
    and merges the new word counts into the stored totals `totals` (newest epoch per word wins).
    Posts and log entries may arrive in any order: when posts of an earlier batch come late, the
    lists from that batch on are written again.

    The per-batch counts in `counts` tell what a word's total was before the first batch to write;
    of that table only the time blocks from this batch on are read.
    """
    spark = posts.sparkSession
    word_keys = [*CHAIN, "word"]

    def step(df: DataFrame, epoch: int) -> None:
        df = df.persist()
        runs = current(job_runs)
        log, ready = arrivals(df, runs, out, epoch)
        kw_batches = keyword_batches(runs, log)
        kept = post_rows(ready, kw_batches).select(*CHAIN, "batch_id", "batch_time", "text")
        write_epoch(wd.batch_counts(wd.post_words(kept)).select(*COUNTS_SCHEMA.fieldNames()), f"{out}/counts", epoch)
        new = read_epoch(spark, f"{out}/counts", epoch, COUNTS_SCHEMA)

        batches = kw_batches.select(*CHAIN, "batch_id", "batch_time", "block").persist()
        logged = batches.join(placed_entries(df.where("logged"), runs, out, epoch), "batch_id", "left_semi")
        order = [*CHAIN, "batch_time", "batch_id"]
        since = new.select(order).union(logged.select(order)).groupBy(*CHAIN).agg(F.min(batch_order()).alias("_since")).persist()
        first_block = since.agg(F.min(block_of(F.col("_since.batch_time")))).first()[0]
        if first_block is None:
            first_block = 0

        def from_since(rows: DataFrame) -> DataFrame:
            return rows.join(since, CHAIN).where(batch_order() >= F.col("_since")).drop("_since")

        later = from_since(read_epochs(spark, f"{out}/counts", COUNTS_SCHEMA, epoch).drop("epoch").where(F.col("block") >= first_block))
        counts = later.withColumn("old", F.col("n")).unionByName(new.withColumn("old", F.lit(0))).groupBy(
            *CHAIN, "batch_id", "batch_time", "word", "block"
        ).agg(F.sum("n").alias("n"), F.sum("old").alias("old")).persist()
        again = counts.groupBy(*word_keys).agg(F.sum("old").alias("_again"))
        stored = latest_totals(spark, out, "totals", before=epoch).select(*word_keys, F.col("n").alias("_stored"))
        before = again.join(stored, word_keys, "left").select(*word_keys, (F.coalesce("_stored", F.lit(0)) - F.col("_again")).alias("_before"))
        running = wd.running_counts(counts.drop("old")).join(before, word_keys).withColumn("n", F.col("n") + F.col("_before")).persist()
        changed = running.groupBy(*word_keys).agg(F.max("n").alias("n"), F.max(batch_order()).alias("_last"))
        write_epoch(changed.select(*word_keys, "n", *_last_batch()), f"{out}/totals", epoch)
        compact(spark, f"{out}/totals", TOTAL_SCHEMA, word_keys, epoch)

        earlier = _word_lists(spark, out, epoch).join(since, CHAIN).where(batch_order() < F.col("_since"))
        last = earlier.groupBy(*CHAIN).agg(F.max(batch_order()).alias("_last")).select(*CHAIN, F.col("_last.batch_id").alias("batch_id"))
        start = earlier.join(last, [*CHAIN, "batch_id"]).where("not is_empty").select(*word_keys, "n")
        lists = running_top_k(running.drop("_before"), from_since(batches), CHAIN, k, initial=start)
        write_epoch(lists.join(batches.select("batch_id", "batch_time"), "batch_id").select(*WORD_REPORT_SCHEMA.fieldNames()), f"{out}/report", epoch)
        for d in (running, counts, since, batches, df):
            d.unpersist()

    rows = with_log(posts.select("status_id", "batch_id", "text"), batch_log)
    return Job(spark, out, [_foreach(rows, out, "report", trigger, "append", step)])


def _word_lists(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    return newest_per_batch(read_epochs(spark, f"{out}/report", WORD_REPORT_SCHEMA, before))


def word_report(spark: SparkSession, out: str) -> DataFrame:
    """The top-words report: the list after every logged batch."""
    return _word_lists(spark, out).select("batch_id", *CHAIN, "is_empty", "rank", "word", "n")


# ---------------------------------------------------------------- trending hashtags

SLOT_SECONDS = 10
WINDOW_SLOTS = 6
TAG_SCHEMA = T.StructType(
    [T.StructField("checkpoint_dir", T.StringType()), T.StructField("slot", T.LongType()),
     T.StructField("tag", T.StringType()), T.StructField("status_id", T.LongType())]
)
TREND_SCHEMA = T.StructType(
    [T.StructField("checkpoint_dir", T.StringType()), T.StructField("end_slot", T.LongType()),
     T.StructField("rank", T.LongType()), T.StructField("word", T.StringType()), T.StructField("n", T.LongType())]
)


def start_trending_hashtags(posts: DataFrame, batch_log: DataFrame, job_runs: Table, out: str, trigger: dict,
                            k: int = wd.TOP_K) -> StreamingQuery:
    """Publish each chain's k most used hashtags of the last minute, every ten seconds, to `trending`.

    Time is cut into slots of ten seconds, and a window covers six of them. The tags of each slot are
    stored in `tags`; a micro-batch counts again only the windows that its posts lie in, so late
    posts correct the lists they belong to.
    """
    spark = posts.sparkSession
    window_keys = [*CHAIN, "end_slot"]

    def in_windows(tags: DataFrame) -> DataFrame:
        ends = F.sequence(F.col("slot") + 1, F.col("slot") + WINDOW_SLOTS)
        return tags.withColumn("end_slot", F.explode(ends))

    def publish(df: DataFrame, epoch: int) -> None:
        df = df.persist()
        runs = current(job_runs)
        log, ready = arrivals(df, runs, out, epoch)
        slot = F.floor(F.unix_micros("received_at") / (SLOT_SECONDS * 1_000_000)).alias("slot")
        tags = post_rows(ready, keyword_batches(runs, log), "received_at", "hashtags").select(
            *CHAIN, slot, F.explode(F.transform("hashtags", F.lower)).alias("tag"), "status_id"
        )
        write_epoch(tags.where("tag <> ''").distinct(), f"{out}/tags", epoch)
        new = read_epoch(spark, f"{out}/tags", epoch, TAG_SCHEMA)
        first, last = new.agg(F.min("slot"), F.max("slot")).first()
        near = read_epochs(spark, f"{out}/tags", TAG_SCHEMA, epoch + 1).where(
            F.col("slot").between(F.lit(first) - WINDOW_SLOTS, F.lit(last) + WINDOW_SLOTS)
        )
        changed = in_windows(new.select(*CHAIN, "slot").distinct()).select(*window_keys).distinct()
        counts = in_windows(near).join(changed, window_keys, "left_semi").groupBy(*window_keys, F.col("tag").alias("word")).agg(
            F.countDistinct("status_id").alias("n")
        )
        write_epoch(wd.top_k(counts, window_keys, k), f"{out}/trending", epoch)
        df.unpersist()

    rows = with_log(posts.select("status_id", "batch_id", "text", "received_at", "hashtags"), batch_log)
    return _foreach(rows, out, "trending", trigger, "append", publish)


def trending_hashtags(spark: SparkSession, out: str) -> DataFrame:
    """The newest list of every window: checkpoint_dir, window_end, rank, tag, n."""
    lists = read_keyed(spark, f"{out}/trending", TREND_SCHEMA, [*CHAIN, "end_slot", "rank"])
    end = F.timestamp_seconds(F.col("end_slot") * SLOT_SECONDS)
    return lists.select(*CHAIN, end.alias("window_end"), "rank", F.col("word").alias("tag"), "n")


# ---------------------------------------------------------------- batch status

STATUS_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("run_id", T.LongType()),
     T.StructField("job", T.StringType()), T.StructField("n_records", T.LongType()),
     T.StructField("is_empty", T.BooleanType())]
)
RECORDS_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("n_records", T.LongType()),
     T.StructField("has_item", T.BooleanType())]
)


def start_batch_status(lines: DataFrame, posts: DataFrame, batch_log: DataFrame, job_runs: Table, out: str,
                       trigger: dict) -> StreamingQuery:
    """Publish one status row per logged batch of both jobs to `status`: batch_id, run_id, job,
    n_records (records delivered in it) and is_empty (its chain's state still empty after it).

    `records` holds what each micro-batch found per batch: the number of records, and whether one
    has a valid number or a counted word. Rows that later records change are written again, and a
    retried epoch overwrites its own. Each micro-batch reads one row per batch, never earlier records.
    """
    spark = lines.sparkSession
    delivered = lines.select("batch_id", F.col("value").alias("text"), F.lit(False).alias("post")).unionByName(
        posts.select("batch_id", "text", F.lit(True).alias("post"))
    )

    def publish(df: DataFrame, epoch: int) -> None:
        df = df.persist()
        runs = current(job_runs)
        log, ready = arrivals(df, runs, out, epoch)
        batches = chain_batches(runs, log).persist()
        numbers = F.filter(F.transform(tokens(F.col("text")), parse_long), lambda n: n.isNotNull())
        from_lines = ready.where("not post").join(batches.where(F.col("job") == DISTINCT_NUMBERS), "batch_id", "left_semi")
        from_posts = wd.chain_posts(ready.where("post").select("batch_id", "text"), keyword_batches(runs, log))
        found = from_lines.select("batch_id", (F.size(numbers) > 0).alias("item")).unionByName(
            from_posts.select("batch_id", (F.col("matches") & has_word(F.col("text"))).alias("item"))
        )
        per_batch = found.groupBy("batch_id").agg(F.count("*").alias("n_records"), F.coalesce(F.bool_or("item"), F.lit(False)).alias("has_item"))
        write_epoch(per_batch, f"{out}/records", epoch)

        so_far = read_epochs(spark, f"{out}/records", RECORDS_SCHEMA, epoch + 1).groupBy("batch_id").agg(
            F.sum("n_records").alias("n_records"), F.bool_or("has_item").alias("has_item")
        )
        placed = batches.join(so_far, "batch_id", "left")
        since = placed.where("has_item").groupBy("job", *CHAIN).agg(F.min(batch_order()).alias("_since"))
        status = placed.join(since, ["job", *CHAIN], "left").select(
            "batch_id", "run_id", "job", F.coalesce("n_records", F.lit(0)).alias("n_records"),
            F.coalesce(batch_order() < F.col("_since"), F.lit(True)).alias("is_empty"),
        )
        same = newest_per_batch(read_epochs(spark, f"{out}/status", STATUS_SCHEMA, epoch)).select("batch_id", "job", "n_records", "is_empty")
        write_epoch(status.join(same, same.columns, "left_anti"), f"{out}/status", epoch)
        for d in (batches, df):
            d.unpersist()

    return _foreach(with_log(delivered, batch_log), out, "status", trigger, "append", publish)


def batch_status(spark: SparkSession, out: str) -> DataFrame:
    """The newest status row of every logged batch."""
    return newest_per_batch(read_epochs(spark, f"{out}/status", STATUS_SCHEMA)).select(*STATUS_SCHEMA.fieldNames())


__all__ = [
    "Job",
    "number_rows",
    "batch_marks",
    "post_rows",
    "start_rejected_tokens",
    "start_lines",
    "start_posts",
    "current",
    "placed_entries",
    "with_log",
    "arrivals",
    "start_matching_posts",
    "kept_posts",
    "start_distinct_count",
    "published_counts",
    "start_new_numbers",
    "new_numbers",
    "start_distinct_numbers_job",
    "distinct_report",
    "start_distinct_numbers_merge",
    "start_word_totals",
    "start_word_totals_merge",
    "latest_totals",
    "start_top_k_words",
    "published_top",
    "start_top_words_job",
    "word_report",
    "start_trending_hashtags",
    "trending_hashtags",
    "start_batch_status",
    "batch_status",
]
