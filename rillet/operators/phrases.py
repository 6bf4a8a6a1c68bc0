"""Phrases of any length that recur in a chain's matching posts.

A phrase can only be frequent if every part of it is. So phrases are counted in steps that double their
length: a step looks only at places where all parts of the last step's length are frequent, and most
text is out of the search after two words. A passage of any length takes a few steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.text import words
from rillet.plans.stored import stored

# A phrase is reported when this many posts hold it, and at least this share of the chain's posts.
LEAST_POSTS = 10
LEAST_SHARE = 1000

TEXT = ["text_id", "checkpoint_dir", "status_id"]


def _starts(texts: DataFrame, length: int) -> DataFrame:
    """Each place where all parts of `length` words are frequent, with `room`: how many words it may take."""
    stretch = texts.select(*TEXT, "words", F.explode("stretches").alias("s"))
    return stretch.select(
        *TEXT, "words", F.explode(F.sequence("s.first", "s.last")).alias("start"), F.col("s.last").alias("last")
    ).withColumn("room", F.col("last") - F.col("start") + length)


def _phrase(start: str, length) -> F.Column:
    return F.array_join(F.slice("words", F.col(start), length), " ")


def _stretches(texts: DataFrame, length: int, frequent: DataFrame) -> DataFrame:
    """The texts that hold a frequent phrase of `length` words, with the stretches of places that start one."""
    places = _starts(texts, max(length // 2, 0)).where(F.col("room") >= length)
    kept = (
        places.select("text_id", "checkpoint_dir", "start", _phrase("start", F.lit(length)).alias("phrase"))
        .join(frequent.where(F.col("n_words") == length).select("checkpoint_dir", "phrase"), ["checkpoint_dir", "phrase"])
        .groupBy("text_id")
        .agg(F.sort_array(F.collect_list("start")).alias("starts"))
    )
    # A stretch begins where the place before starts no frequent phrase, and ends likewise.
    first = F.array_except("starts", F.transform("starts", lambda i: i + 1))
    last = F.array_except("starts", F.transform("starts", lambda i: i - 1))
    return texts.drop("stretches").join(kept, "text_id").select(
        *TEXT, "words", F.arrays_zip(first.alias("first"), last.alias("last")).alias("stretches")
    )


def common_phrases(posts: DataFrame, least_posts: int = LEAST_POSTS, least_share: int = LEAST_SHARE) -> DataFrame:
    """Phrases of two or more words held by many posts: checkpoint_dir, phrase, n_words, n_posts.

    `posts` has checkpoint_dir, status_id and text of the matching posts. A post counts once, however
    often it was delivered. A phrase needs `least_posts` posts and one in `least_share` of the
    chain's posts. It is left out if a longer phrase that contains it is held by as many posts.
    """
    chain = ["checkpoint_dir"]
    needed = posts.groupBy(*chain).agg(F.count_distinct("status_id").alias("n_all"))
    split = posts.select(*chain, "status_id", words(F.col("text")).alias("words")).where(F.size("words") > 1).distinct()
    whole = F.array(F.struct(F.lit(1).alias("first"), (F.size("words") + 1).alias("last")))
    texts = stored(split.select(F.monotonically_increasing_id().alias("text_id"), "*", whole.alias("stretches")), "texts")
    found, shorter, longest = [], 0, 1
    while True:
        lengths = _starts(texts, shorter).where(F.col("room") > shorter).withColumn(
            "n_words", F.explode(F.sequence(F.lit(shorter + 1), F.least(F.lit(longest), F.col("room"))))
        )
        counts = lengths.groupBy(*chain, _phrase("start", F.col("n_words")).alias("phrase"), "n_words").agg(
            F.count_distinct("status_id").alias("n_posts")
        )
        enough = (F.col("n_posts") >= least_posts) & (F.col("n_posts") * least_share >= F.col("n_all"))
        frequent = stored(counts.join(needed, chain).where(enough).drop("n_all"), "phrases")
        found.append(frequent)
        if frequent.where(F.col("n_words") == longest).isEmpty():
            break
        texts = stored(_stretches(texts, longest, frequent), "texts")
        shorter, longest = longest, 2 * longest
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    every = every.where(F.col("n_words") > 1)
    # A longer phrase with as many posts implies one that is longer by a single word.
    parts = F.array(F.regexp_replace("phrase", "^[^ ]+ ", ""), F.regexp_replace("phrase", " [^ ]+\\z", ""))
    within = every.select(*chain, F.explode(parts).alias("phrase"), "n_posts").distinct()
    return every.join(within, [*chain, "phrase", "n_posts"], "left_anti").select(
        *chain, "phrase", F.col("n_words").cast("long").alias("n_words"), F.col("n_posts").cast("long").alias("n_posts")
    )
