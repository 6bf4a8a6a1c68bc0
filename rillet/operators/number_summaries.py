"""Summaries of received numbers that merge: exact distinct counts per host and day, and running percentiles.

Both keep a small mergeable summary per part (a host's day, a batch) and combine the summaries,
so that the totals of larger parts are found without reading the lines again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.runs import run_arguments

DAY_MICROS = 86_400_000_000

# Neighbouring numbers share one 64-bit word: the number without its lowest 6 bits names the word.
WORD_BITS = 6

# Levels of the rollup by grouping id: a bit is set for each of (host, day) that is summed over.
LEVELS = ("host_day", "host", "day", "all")

# Sketch size: ranks are off by about 0.3 percent of all numbers, against an allowed 1 percent.
KLL_K = 1000
SHARES = {"p5": 0.05, "p50": 0.5, "p95": 0.95}


def utc_day(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / DAY_MICROS).cast("int"))


def number_sets(numbers: DataFrame, keys: list[str]) -> DataFrame:
    """The distinct numbers per key as bitmaps: keys, word_no, bits.

    Each row covers 64 neighbouring numbers. Counters fill their words, so a set takes up to 64
    times fewer rows than it has numbers; a stray number costs one row. Repeats and neighbours
    merge before the shuffle. Words are numbered by an arithmetic shift, so negative numbers and
    both ends of the 64-bit range have words of their own.
    """
    bit = F.expr("shiftleft(1L, cast(number & 63 as int))")
    return numbers.groupBy(*keys, F.shiftright("number", WORD_BITS).alias("word_no")).agg(F.bit_or(bit).alias("bits"))


def distinct_rollup(numbers: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Distinct numbers per host and UTC day, per host, per day and overall.

    `numbers` has run_id, batch_time and number. Runs without valid arguments have no host and are
    left out; a null host counts as a host of its own. Columns: level (host_day, host, day or
    all), host, day, n_distinct. Daily sets are merged into the larger ones, since a number
    received on two days counts once in their total.
    """
    hosts = run_arguments(job_runs).where("valid").select("run_id", "host")
    per_run = number_sets(numbers.withColumn("day", utc_day(F.col("batch_time"))), ["run_id", "day"])
    sets = per_run.join(hosts, "run_id").select("word_no", "host", "day", "bits")
    word, host, day = F.col("word_no"), F.col("host"), F.col("day")
    merged = sets.groupingSets([[word, host, day], [word, host], [word, day], [word]], word, host, day).agg(
        F.bit_or("bits").alias("bits"), F.grouping_id().alias("_level")
    )
    # The word number leads the grouping columns and is never summed over, so ids run from 0 to 3.
    level = F.element_at(F.array(*[F.lit(name) for name in LEVELS]), (F.col("_level") + 1).cast("int"))
    return (
        merged.groupBy("_level", "host", "day")
        .agg(F.sum(F.bit_count("bits")).cast("long").alias("n_distinct"))
        .select(level.alias("level"), "host", "day", "n_distinct")
    )


def number_quantiles_history(numbers: DataFrame, batches: DataFrame) -> DataFrame:
    """After every batch: how many numbers its chain has received, and their 5th, 50th and 95th percentile.

    Every occurrence counts. The count is exact; each percentile is one of the numbers, and its rank
    is off by less than 1 percent of them. All three are null while there is none. Each batch
    and each block of time has one KLL sketch of fixed size. A block starts from the merged
    sketches of all earlier blocks, so that no task walks through a whole chain.
    """
    per_batch = numbers.groupBy("batch_id").agg(F.kll_sketch_agg_bigint("number", KLL_K).alias("sketch"))
    chain = ["checkpoint_dir"]
    rows = batches.select(*chain, "block", "batch_time", "batch_id").join(per_batch, "batch_id", "left")
    per_block = rows.groupBy(*chain, "block").agg(F.kll_merge_agg_bigint("sketch", KLL_K).alias("sketch"))
    earlier = Window.partitionBy(*chain).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    start = per_block.select(*chain, "block", F.kll_merge_agg_bigint("sketch", KLL_K).over(earlier).alias("sketch"))
    # A block's starting sketch has no batch, and nulls sort before its batches.
    so_far = Window.partitionBy(*chain, "block").orderBy("batch_time", "batch_id").rowsBetween(Window.unboundedPreceding, 0)
    running = rows.unionByName(start, allowMissingColumns=True).select(
        "batch_id", F.kll_merge_agg_bigint("sketch", KLL_K).over(so_far).alias("sketch")
    ).where(F.col("batch_id").isNotNull())
    n = F.coalesce(F.kll_sketch_get_n_bigint("sketch"), F.lit(0)).cast("long")
    return running.select(
        "batch_id", n.alias("n_numbers"),
        *[F.when(n > 0, F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))).alias(name) for name, q in SHARES.items()],
    )
