"""Runs, checkpoint chains and the batches that belong to them.

A chain is the runs of one job that share a checkpoint directory: a run that starts with the
directory of an earlier run resumes that run's state. A chain's batches are the micro-batches of
its runs, ordered by batch time and then batch id. Every stateful result in this package is
keyed by chain, never by a single run, unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.keywords import effective_keywords, keyword_regex, simple_keywords

DISTINCT_NUMBERS = "distinct_numbers"
TOP_WORDS = "top_words"

# The order of batches within a chain.
BATCH_ORDER = ("batch_time", "batch_id")

# Length of the time blocks that split long chains for running sums and running top-k lists.
BLOCK_MICROS = 3_600_000_000


def batch_order() -> Column:
    """A struct that sorts batches of a chain in their order; use with min and max."""
    return F.struct(*BATCH_ORDER)


def block_of(batch_time: Column) -> Column:
    """Number of the hour since 1970 that holds a batch, whatever the session's time zone."""
    return F.floor(F.unix_micros(batch_time) / BLOCK_MICROS)


def runs(job_runs: DataFrame, job: str | None = None) -> DataFrame:
    """One row per run, optionally of one job."""
    out = job_runs.select("run_id", "job", "argv", "checkpoint_dir", "started_at", "stopped_at")
    return out.where(F.col("job") == job) if job else out


def chain_batches(job_runs: DataFrame, micro_batches: DataFrame, job: str | None = None) -> DataFrame:
    """Every batch of every run (of `job`), with its run's chain and the batch's time block.

    Columns: batch_id, run_id, job, checkpoint_dir, batch_time, block. Without `job`, a batch
    whose run is not in `job_runs` is kept with a null job and chain.
    """
    return (
        micro_batches.select("batch_id", "run_id", "batch_time")
        .join(runs(job_runs, job).select("run_id", "job", "checkpoint_dir"), "run_id", "inner" if job else "left")
        .withColumn("block", block_of(F.col("batch_time")))
    )


def keyword_batches(job_runs: DataFrame, micro_batches: DataFrame) -> DataFrame:
    """Batches of top-words runs with the run's keyword filter attached.

    Columns: those of `chain_batches`, and n_keywords, simple_keywords, keyword_regex.
    """
    kw = runs(job_runs, TOP_WORDS).select(
        "run_id", "job", "checkpoint_dir", effective_keywords(F.get(F.col("argv"), 2)).alias("keywords")
    )
    kw = kw.select(
        "run_id",
        "job",
        "checkpoint_dir",
        F.size("keywords").alias("n_keywords"),
        simple_keywords(F.col("keywords")).alias("simple_keywords"),
        keyword_regex(F.col("keywords")).alias("keyword_regex"),
    )
    return (
        micro_batches.select("batch_id", "run_id", "batch_time")
        .join(kw, "run_id")
        .withColumn("block", block_of(F.col("batch_time")))
    )


def chain_numbers(job_runs: DataFrame, job: str) -> DataFrame:
    """(checkpoint_dir, chain): a number for each chain of `job`, the smallest run_id in it.

    One row per chain. Rows of single words carry this number rather than the much longer path.
    """
    return runs(job_runs, job).groupBy("checkpoint_dir").agg(F.min("run_id").alias("chain"))


def chains_with_batches(batches: DataFrame, keys: list[str]) -> DataFrame:
    """The distinct chains (or runs) that have at least one batch."""
    return batches.select(*keys).distinct()
