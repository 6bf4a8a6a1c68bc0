"""Periods in which a word was much more common than usual in a chain's matching posts.

A minute speaks for a burst when posts with the word are more than their usual share. Within a burst
a post with the word is taken to be twice as likely as usual, and a minute's gain is the log-likelihood
ratio of that assumption. Starting a burst costs a fixed amount, so that single posts do not count.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.text import words
from rillet.plans.scan import running_sum

MINUTE_MICROS = 60_000_000
DAY_MINUTES = 1440

# What starting a burst costs, in the unit of the gains.
START_COST = 3.0

BURST_SCHEMA = "checkpoint_dir string, word string, first_minute long, last_minute long, n_posts long, score double"


def best_runs(gain: list[float], gap: list[float], slot: list[int]) -> list[tuple[int, int]]:
    """The separate runs (first, last) with the largest total, in which each run pays START_COST.

    `gap[i]` is lost by a run that goes on from entry i-1 to i, and `slot[i]` numbers the minutes.
    Among equal totals, the runs that cover the fewest minutes win.
    """
    outside, inside = (0.0, 0), (-math.inf, 0)
    goes_on, ends_here = [], []
    for i, value in enumerate(gain):
        enter = (outside[0] - START_COST + value, outside[1] - 1)
        stay = (inside[0] - gap[i] + value, inside[1] - (slot[i] - slot[i - 1])) if i else (-math.inf, 0)
        goes_on.append(stay > enter)
        inside = max(stay, enter)
        ends_here.append(inside > outside)
        outside = max(inside, outside)
    runs, i = [], len(gain) - 1
    while i >= 0:
        if ends_here[i]:
            last = i
            while goes_on[i]:
                i -= 1
            runs.append((i, last))
        i -= 1
    return runs[::-1]


def _bursts(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("minute")
    gain, gap = rows["gain"].tolist(), rows["gap"].tolist()
    minute, posts = rows["minute"].tolist(), rows["n_word"].tolist()
    chain, word = rows["checkpoint_dir"].iloc[0], rows["word"].iloc[0]
    found = [
        (chain, word, minute[a], minute[b], sum(posts[a : b + 1]),
         math.fsum(gain[a : b + 1]) - math.fsum(gap[a + 1 : b + 1]) - START_COST)
        for a, b in best_runs(gain, gap, rows["slot"].tolist())
    ]
    return pd.DataFrame(found, columns=["checkpoint_dir", "word", "first_minute", "last_minute", "n_posts", "score"])


def word_bursts(posts: DataFrame) -> DataFrame:
    """Each burst of each word: checkpoint_dir, word, first_minute, last_minute, n_posts, score.

    `posts` has checkpoint_dir, received_at and text of the matching posts. Minutes without posts do
    not count; words in half of a chain's posts or more have no bursts.

    Only minutes that hold the word are kept per word; what lies between two of them is one number.
    No burst spans a stretch that costs as much as a new start, so a word's minutes are cut there,
    and pieces whose gains cannot pay for a start are dropped. The exact search then runs on each
    remaining piece by itself: at most one small row per minute, however many posts there are.
    """
    chain, by_minute = ["checkpoint_dir"], ["checkpoint_dir", "minute"]
    timed = posts.select(*chain, F.floor(F.unix_micros("received_at") / MINUTE_MICROS).alias("minute"), "text")
    minutes = timed.groupBy(*by_minute).agg(F.count("*").alias("n"))
    minutes = minutes.select("*", F.lit(1).alias("slot"), F.floor(F.col("minute") / DAY_MINUTES).alias("block"))
    minutes = running_sum(minutes, chain, ["n", "slot"], ["minute"]).select(
        *by_minute, "n", F.col("running_n").alias("upto"), F.col("running_slot").alias("slot")
    )
    all_posts = minutes.groupBy(*chain).agg(F.sum("n").alias("n_chain"))
    held = timed.select(*by_minute, F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
    counts = held.groupBy(*by_minute, "word").agg(F.count("*").alias("n_word"))

    of_word = Window.partitionBy(*chain, "word")
    in_order = of_word.orderBy("minute")
    share = F.col("n_all") / F.col("n_chain")
    # What a post without the word costs a burst.
    cost = F.log((1 - F.col("share")) / (1 - 2 * F.col("share")))
    rows = (
        counts.join(minutes, by_minute)
        .join(all_posts, chain)
        .withColumn("n_all", F.sum("n_word").over(of_word))
        .where((F.col("n_all") * math.log(2) > START_COST) & (2 * F.col("n_all") < F.col("n_chain")))
        .withColumn("share", share)
        .withColumn("gain", F.col("n_word") * math.log(2) - (F.col("n") - F.col("n_word")) * cost)
        .withColumn("gap", (F.col("upto") - F.col("n") - F.lag("upto").over(in_order)) * cost)
        .withColumn("piece", F.count_if(F.col("gap").isNull() | (F.col("gap") >= START_COST)).over(in_order))
    )
    rises = F.sum(F.greatest("gain", F.lit(0.0))).over(Window.partitionBy(*chain, "word", "piece"))
    found = (
        rows.withColumn("rises", rises)
        .where(F.col("rises") > START_COST)
        .select(*chain, "word", "piece", "minute", "slot", "n_word", "gain", F.coalesce("gap", F.lit(0.0)).alias("gap"))
        .groupBy(*chain, "word", "piece")
        .applyInPandas(_bursts, BURST_SCHEMA)
    )
    return found.select(
        *chain, "word", *[F.timestamp_micros(F.col(c) * MINUTE_MICROS).alias(c) for c in ("first_minute", "last_minute")],
        "n_posts", "score",
    )
