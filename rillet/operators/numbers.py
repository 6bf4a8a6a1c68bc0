"""Operators of the distinct-numbers job over a recorded number feed.

The feed is a table of delivered text lines (line_id, batch_id, received_at, value). Lines are
cut into tokens at runs of spaces and line feeds; tokens that are plain base-10 literals within
the signed 64-bit range are numbers, all others are rejects. The job keeps, per checkpoint
chain, the all-time set of distinct numbers and reports its size after every batch.

State is keyed by (chain, number), so it spreads over all tasks however large one chain is;
only per-batch counts (one row per batch) travel further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.text import lines, parse_long, tokens
from rillet.plans.chains import batch_order, chains_with_batches
from rillet.plans.scan import running_sum
from rillet.session import checkpoint_root

CHAIN = ["checkpoint_dir"]


# ---------------------------------------------------------------- stateless operators


def split_lines(feed_lines: DataFrame) -> DataFrame:
    """One row per line of each delivered value: line_id, batch_id, line_no, line.

    A value is cut at CR LF, CR or LF; a null value gives no row and an empty one one empty line.
    """
    return feed_lines.select(
        "line_id", "batch_id", F.posexplode(lines(F.col("value"))).alias("line_no", "line")
    )


def tokenize(feed_lines: DataFrame) -> DataFrame:
    """One row per token of each delivered value: line_id, batch_id, pos, token."""
    return feed_lines.select("line_id", "batch_id", F.posexplode(tokens(F.col("value"))).alias("pos", "token"))


def parse_tokens(token_rows: DataFrame) -> DataFrame:
    """Add `number`: the token's 64-bit value, or null when the token is not a valid literal."""
    return token_rows.withColumn("number", parse_long(F.col("token")))


def valid_numbers(parsed: DataFrame) -> DataFrame:
    """Tokens that are valid numbers, with their value."""
    return parsed.where(F.col("number").isNotNull())


def rejected_tokens(parsed: DataFrame) -> DataFrame:
    """Tokens that are not valid numbers; the job goes on without them."""
    return parsed.where(F.col("number").isNull()).drop("number")


def line_quarantine(feed_lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Delivered lines the job cannot use, with the first failing reason.

    Reasons in order: unknown_batch (no such batch), wrong_job (batch of another job),
    null_value. `batches` is `chain_batches` of all jobs.
    """
    b = batches.select("batch_id", F.col("job").alias("_job"), F.lit(True).alias("_known"))
    reason = (
        F.when(F.col("_known").isNull(), "unknown_batch")
        .when(~F.col("_job").eqNullSafe("distinct_numbers"), "wrong_job")
        .when(F.col("value").isNull(), "null_value")
    )
    return (
        feed_lines.join(b, "batch_id", "left")
        .select("line_id", "batch_id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def redelivered_lines(feed_lines: DataFrame) -> DataFrame:
    """Records delivered more than once (same line_id), e.g. the tail a resumed run replays."""
    return (
        feed_lines.groupBy("line_id")
        .agg(
            F.count("*").alias("n_deliveries"),
            F.countDistinct("batch_id").alias("n_batches"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
        )
        .where(F.col("n_deliveries") > 1)
    )


# ---------------------------------------------------------------- chain state


def chain_lines(feed_lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Lines delivered in the batches of distinct-numbers runs, with batch and chain columns."""
    return feed_lines.select("batch_id", "value").join(
        batches.select("batch_id", "run_id", "checkpoint_dir", "batch_time", "block"), "batch_id"
    )


def line_numbers(lines_df: DataFrame) -> DataFrame:
    """Valid numbers of each line, one row per occurrence, with the line's other columns."""
    valid = F.filter(F.transform(tokens(F.col("value")), parse_long), lambda n: n.isNotNull())
    return lines_df.select(*[c for c in lines_df.columns if c != "value"], F.explode(valid).alias("number"))


def first_sightings(numbers: DataFrame, keys: list[str] = CHAIN) -> DataFrame:
    """Distinct numbers per key with the batch that first held each one.

    Columns: keys, number, first_batch_id, first_batch_time. The aggregation is partial on the
    map side, so repeats are collapsed before the shuffle by (key, number).
    """
    return (
        numbers.groupBy(*keys, "number")
        .agg(F.min(batch_order()).alias("_first"))
        .select(
            *keys,
            "number",
            F.col("_first.batch_id").alias("first_batch_id"),
            F.col("_first.batch_time").alias("first_batch_time"),
        )
    )


def distinct_count(first: DataFrame, batches: DataFrame, keys: list[str] = CHAIN) -> DataFrame:
    """Exact number of distinct numbers per chain that has a batch; 0 when it saw none."""
    counts = first.groupBy(*keys).agg(F.count("*").alias("n_distinct"))
    return (
        chains_with_batches(batches, keys)
        .join(counts, keys, "left")
        .select(*keys, F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"))
    )


def distinct_bounds(first: DataFrame, batches: DataFrame) -> DataFrame:
    """Per chain: count, smallest and largest of its distinct numbers."""
    agg = first.groupBy(*CHAIN).agg(
        F.count("*").alias("n_distinct"), F.min("number").alias("min_number"), F.max("number").alias("max_number")
    )
    return (
        chains_with_batches(batches, CHAIN)
        .join(agg, CHAIN, "left")
        .select(
            *CHAIN,
            F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
            "min_number",
            "max_number",
        )
    )


def new_per_batch(first: DataFrame, batches: DataFrame, keys: list[str] = CHAIN) -> DataFrame:
    """Every batch with n_new, the numbers first seen in it (0 for idle batches)."""
    new = first.groupBy(*keys, F.col("first_batch_id").alias("batch_id")).agg(F.count("*").alias("n_new"))
    return batches.join(new, [*keys, "batch_id"], "left").withColumn("n_new", F.coalesce("n_new", F.lit(0)))


def distinct_history(first: DataFrame, batches: DataFrame, keys: list[str] = CHAIN) -> DataFrame:
    """After every batch, the chain's distinct count so far and whether it is still empty.

    Columns: batch_id, keys, batch_time, n_distinct, is_empty. The count is a running sum of
    first sightings per batch, so idle batches repeat the previous value.
    """
    per_batch = new_per_batch(first, batches, keys).select(*keys, "batch_id", "batch_time", "block", "n_new")
    run = running_sum(per_batch, keys, ["n_new"])
    return run.select(
        "batch_id",
        *keys,
        "batch_time",
        F.col("running_n_new").alias("n_distinct"),
        (F.col("running_n_new") == 0).alias("is_empty"),
    )


def new_and_seen(numbers: DataFrame, first: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch: distinct numbers new to the chain and those seen in an earlier batch."""
    distinct_in_batch = (
        numbers.select("batch_id", "number").distinct().groupBy("batch_id").agg(F.count("*").alias("n_in_batch"))
    )
    return (
        new_per_batch(first, batches)
        .join(distinct_in_batch, "batch_id", "left")
        .select(
            "batch_id",
            F.col("n_new").cast("long").alias("n_new"),
            (F.coalesce("n_in_batch", F.lit(0)) - F.col("n_new")).cast("long").alias("n_seen"),
        )
    )


def state_at_stop(first: DataFrame, batches: DataFrame) -> DataFrame:
    """Distinct count each run leaves in its chain's checkpoint at its last batch.

    Runs of a chain never overlap in time, so the state at a run's stop is the count of numbers
    first seen in batches up to the run's last one: a running sum over runs, not over batches.
    """
    last = batches.groupBy("run_id", *CHAIN).agg(F.max(batch_order()).alias("_last"))
    new_by_run = (
        first.join(batches.select(F.col("batch_id").alias("first_batch_id"), "run_id"), "first_batch_id")
        .groupBy("run_id")
        .agg(F.count("*").alias("n_new"))
    )
    upto = Window.partitionBy(*CHAIN).orderBy("_last").rowsBetween(Window.unboundedPreceding, 0)
    return (
        last.join(new_by_run, "run_id", "left")
        .select(
            "run_id",
            *CHAIN,
            F.col("_last.batch_id").alias("last_batch_id"),
            F.sum(F.coalesce("n_new", F.lit(0))).over(upto).cast("long").alias("n_distinct"),
        )
    )


def sorted_positions(first: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each chain's distinct numbers with their 1-based ascending position.

    The numbers are range-partitioned by (chain, number), sorted within partitions and tagged
    with increasing ids, then checkpointed so that every later read sees the same rows and ids.
    A row's position is its offset inside its partition plus the count of the chain's numbers in
    earlier partitions. Only that count table is aggregated; no task holds a whole chain. The
    table has at most one row per (partition, chain) pair, and since partitions cover
    consecutive ranges of chains that is at most partitions + chains rows, so it is broadcast.
    """
    spark = first.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        first.select(*CHAIN, "number")
        .repartitionByRange(n, *CHAIN, "number")
        .sortWithinPartitions(*CHAIN, "number")
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_id", 33))
        .checkpoint()
    )
    counts = ranged.groupBy("_part", *CHAIN).agg(F.count("*").alias("_n"), F.min("_id").alias("_first_id"))
    before = Window.partitionBy(*CHAIN).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", *CHAIN, "_first_id", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return ranged.join(offsets, ["_part", *CHAIN]).select(
        *CHAIN,
        (F.col("_offset") + F.col("_id") - F.col("_first_id") + 1).cast("long").alias("position"),
        "number",
    )


def number_ranges(positions: DataFrame) -> DataFrame:
    """Maximal ranges of consecutive integers per chain, from `sorted_positions`.

    Within a range, number minus position is constant, so ranges are found by grouping and each
    finds the next one by its position; no task walks through a chain. Columns: checkpoint_dir,
    first_number, last_number, n_missing (integers up to the next range; null for the last one).
    """
    wide = F.col("number").cast("decimal(20,0)")
    ranges = positions.groupBy(*CHAIN, (wide - F.col("position")).alias("_distance")).agg(
        F.min("number").alias("first_number"), F.max("number").alias("last_number"),
        F.min("position").alias("_from"), F.max("position").alias("_to"),
    )
    following = ranges.select(*CHAIN, (F.col("_from") - 1).alias("_to"), F.col("first_number").cast("decimal(20,0)").alias("_next"))
    missing = F.col("_next") - F.col("last_number").cast("decimal(20,0)") - 1
    return ranges.join(following, [*CHAIN, "_to"], "left").select(
        *CHAIN, "first_number", "last_number", missing.cast("decimal(20,0)").alias("n_missing")
    )


# ---------------------------------------------------------------- monitoring


def token_outcomes(feed_lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch of a distinct-numbers run: lines, tokens, valid numbers and rejects."""
    toks = tokens(F.col("value"))
    per_line = feed_lines.select(
        "batch_id",
        F.coalesce(F.size(toks), F.lit(0)).alias("t"),
        F.coalesce(F.size(F.filter(F.transform(toks, parse_long), lambda x: x.isNotNull())), F.lit(0)).alias("v"),
    )
    per_batch = per_line.groupBy("batch_id").agg(
        F.count("*").alias("n_lines"), F.sum("t").alias("n_tokens"), F.sum("v").alias("n_valid")
    )
    return batches.select("batch_id").join(per_batch, "batch_id", "left").select(
        "batch_id",
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
        F.coalesce("n_valid", F.lit(0)).cast("long").alias("n_valid"),
        F.coalesce(F.col("n_tokens") - F.col("n_valid"), F.lit(0)).cast("long").alias("n_rejected"),
    )


def rejected_totals(lines_df: DataFrame) -> DataFrame:
    """Per chain and distinct rejected token: occurrences and the first batch holding it."""
    rejects = F.filter(tokens(F.col("value")), lambda t: parse_long(t).isNull())
    return (
        lines_df.select(*CHAIN, "batch_id", "batch_time", F.explode(rejects).alias("token"))
        .groupBy(*CHAIN, "token")
        .agg(F.count("*").alias("n"), F.min(batch_order()).alias("_first"))
        .select(*CHAIN, "token", F.col("n").cast("long").alias("n"), F.col("_first.batch_id").alias("first_batch_id"))
    )


__all__ = [
    "split_lines",
    "tokenize",
    "parse_tokens",
    "valid_numbers",
    "rejected_tokens",
    "line_quarantine",
    "redelivered_lines",
    "chain_lines",
    "line_numbers",
    "first_sightings",
    "distinct_count",
    "distinct_bounds",
    "new_per_batch",
    "distinct_history",
    "new_and_seen",
    "state_at_stop",
    "sorted_positions",
    "number_ranges",
    "token_outcomes",
    "rejected_totals",
]
