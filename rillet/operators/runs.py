"""Run-level operators: launcher arguments, restart lineage, batch status and run summaries.

These work on the small metadata tables (one row per run, one per batch) plus per-batch record
counts, which are aggregated from the large tables before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.text import parse_int
from rillet.plans.chains import DISTINCT_NUMBERS, TOP_WORDS, batch_order


def run_arguments(job_runs: DataFrame) -> DataFrame:
    """Each run's program arguments parsed and validated as the job launchers do.

    distinct_numbers takes host, port, batch ms and sleep ms per token (at least 4 items, the
    last three 32-bit integers); top_words takes batch ms, sleep ms per word and an optional
    keyword list (at least 2 items, both integers). Invalid runs get nulls, not a failure.
    """
    argv = F.col("argv")
    n = F.size(argv)

    def item(i: int):
        return F.get(argv, i)

    dn = F.col("job") == DISTINCT_NUMBERS
    tw = F.col("job") == TOP_WORDS
    dn_ok = (n >= 4) & parse_int(item(1)).isNotNull() & parse_int(item(2)).isNotNull() & parse_int(item(3)).isNotNull()
    tw_ok = (n >= 2) & parse_int(item(0)).isNotNull() & parse_int(item(1)).isNotNull()
    valid = F.coalesce(F.when(dn, dn_ok).when(tw, tw_ok), F.lit(False))
    return job_runs.select(
        "run_id",
        "job",
        valid.alias("valid"),
        F.when(valid & dn, item(0)).alias("host"),
        F.when(valid & dn, parse_int(item(1))).alias("port"),
        F.when(valid & dn, parse_int(item(2))).when(valid & tw, parse_int(item(0))).alias("batch_ms"),
        F.when(valid & dn, parse_int(item(3))).when(valid & tw, parse_int(item(1))).alias("sleep_ms"),
        F.when(valid & tw, item(2)).alias("keywords"),
    )


def batches_per_run(micro_batches: DataFrame) -> DataFrame:
    """Per run: number of batches and the times of its first and last batch."""
    return micro_batches.groupBy("run_id").agg(
        F.count("*").alias("n_batches"),
        F.min("batch_time").alias("first_batch_time"),
        F.max("batch_time").alias("last_batch_time"),
    )


def checkpoint_chains(job_runs: DataFrame, micro_batches: DataFrame) -> DataFrame:
    """Each run's place in its checkpoint chain and whether it resumed saved state.

    A run resumes when an earlier run of the same job and checkpoint directory completed at
    least one batch, since that batch wrote state to the checkpoint.
    """
    per_run = job_runs.select("run_id", "job", "checkpoint_dir", "started_at").join(
        batches_per_run(micro_batches).select("run_id", "n_batches"), "run_id", "left"
    ).withColumn("n_batches", F.coalesce("n_batches", F.lit(0)).cast("long"))
    chain = Window.partitionBy("job", "checkpoint_dir").orderBy("started_at", "run_id")
    earlier = chain.rowsBetween(Window.unboundedPreceding, -1)
    return per_run.select(
        "run_id",
        "checkpoint_dir",
        (F.row_number().over(chain) - 1).cast("int").alias("chain_pos"),
        F.lag("run_id").over(chain).alias("previous_run_id"),
        F.coalesce(F.max(F.col("n_batches") > 0).over(earlier), F.lit(False)).alias("resumed"),
        "n_batches",
    )


def records_per_batch(feed_lines: DataFrame, tweets: DataFrame, batches: DataFrame) -> DataFrame:
    """Records delivered in each batch, counted from the table of the batch's job."""
    lines = feed_lines.groupBy("batch_id").agg(F.count("*").alias("_lines"))
    posts = tweets.groupBy("batch_id").agg(F.count("*").alias("_posts"))
    return (
        batches.join(lines, "batch_id", "left")
        .join(posts, "batch_id", "left")
        .withColumn(
            "n_records",
            F.coalesce(
                F.when(F.col("job") == DISTINCT_NUMBERS, F.col("_lines"))
                .when(F.col("job") == TOP_WORDS, F.col("_posts")),
                F.lit(0),
            ).cast("long"),
        )
        .drop("_lines", "_posts")
    )


def run_summary(job_runs: DataFrame, batch_records: DataFrame) -> DataFrame:
    """Per run: batches, idle batches, records received and the span of its batches."""
    per_run = batch_records.groupBy("run_id").agg(
        F.count("*").alias("n_batches"),
        F.count_if(F.col("n_records") == 0).alias("n_idle_batches"),
        F.sum("n_records").alias("n_records"),
        F.min("batch_time").alias("first_batch_time"),
        F.max("batch_time").alias("last_batch_time"),
    )
    return job_runs.select("run_id", "job").join(per_run, "run_id", "left").select(
        "run_id",
        "job",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_batches", "n_idle_batches", "n_records")],
        "first_batch_time",
        "last_batch_time",
    )


def empty_flags(batches: DataFrame, non_empty_since: DataFrame) -> DataFrame:
    """`is_empty` for every batch: whether its chain held no state after it.

    `non_empty_since` has job, checkpoint_dir and `_since`, the order struct of the first batch
    that put something into the chain's state. No per-batch window is needed.
    """
    return batches.join(non_empty_since, ["job", "checkpoint_dir"], "left").withColumn(
        "is_empty", F.coalesce(batch_order() < F.col("_since"), F.lit(True))
    ).drop("_since")
