"""Operators of the top-words job over recorded post deliveries.

Posts delivered in a batch of a top-words run are kept when they match the run's keywords; their
texts are cut into words at runs of spaces and line feeds, and words made only of blank
characters are dropped. Words are kept verbatim: case and punctuation matter. The job adds each
batch's counts to all-time totals per checkpoint chain and publishes the top k after every batch.

Counting aggregates partially on the map side, so a word that is frequent everywhere is summed
per task before the shuffle by (chain, word). Top-k lists are cut to k per task before their
final shuffle (Spark's window group limit).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.keywords import SIMPLE_KEYWORD, effective_keywords, keyword_match, occurs
from rillet.functions.text import is_word, tokens, word_runs_lower, words
from rillet.plans.chains import batch_order, block_of, runs
from rillet.plans.components import connected_components
from rillet.plans.scan import running_sum, running_top_k

CHAIN = ["checkpoint_dir"]
TOP_K = 5


# ---------------------------------------------------------------- posts and keywords


def keyword_list(job_runs: DataFrame) -> DataFrame:
    """One row per top-words run and distinct lower-case keyword of its argument."""
    return runs(job_runs, "top_words").select(
        "run_id", F.explode(effective_keywords(F.get(F.col("argv"), 2))).alias("keyword")
    )


def chain_posts(tweets: DataFrame, kw_batches: DataFrame) -> DataFrame:
    """Posts delivered in batches of top-words runs, with `matches` telling whether the run's
    keyword filter keeps them. `kw_batches` is `keyword_batches`."""
    joined = tweets.join(kw_batches, "batch_id")
    return joined.withColumn(
        "matches",
        keyword_match(F.col("text"), F.col("n_keywords"), F.col("simple_keywords"), F.col("keyword_regex")),
    ).drop("n_keywords", "simple_keywords", "keyword_regex")


def matching_posts(tweets: DataFrame, kw_batches: DataFrame) -> DataFrame:
    """The posts each top-words run receives, repeated deliveries included."""
    return chain_posts(tweets, kw_batches).where(F.col("matches")).drop("matches")


def keyword_hits(tweets: DataFrame, kw_batches: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Per run and keyword: delivered posts holding the keyword as a whole word."""
    kws = keyword_list(job_runs)
    per_run = kws.groupBy("run_id").agg(F.collect_list("keyword").alias("_kws"))
    posts = tweets.select("batch_id", "text").join(kw_batches.select("batch_id", "run_id"), "batch_id")
    # The word runs of a post are extracted once; each keyword of the run is then a set lookup,
    # or a regex for keywords holding characters outside word runs.
    posts = posts.join(per_run, "run_id").withColumn("_runs", word_runs_lower(F.col("text")))
    hits = posts.select(
        "run_id",
        F.explode(
            F.filter(
                "_kws",
                lambda k: F.when(k.rlike(SIMPLE_KEYWORD), F.array_contains(F.col("_runs"), k)).otherwise(
                    occurs(F.col("text"), k)
                ),
            )
        ).alias("keyword"),
    )
    counts = hits.groupBy("run_id", "keyword").agg(F.count("*").alias("n_posts"))
    return kws.join(counts, ["run_id", "keyword"], "left").select(
        "run_id", "keyword", F.coalesce("n_posts", F.lit(0)).cast("long").alias("n_posts")
    )


def drop_blank(tweets: DataFrame) -> DataFrame:
    """One row per non-blank word of each post: status_id, batch_id, pos, word.

    `pos` is the token's 0-based position before blank tokens are dropped.
    """
    return (
        tweets.select("status_id", "batch_id", F.posexplode(tokens(F.col("text"))).alias("pos", "word"))
        .where(is_word(F.col("word")))
    )


def post_quarantine(tweets: DataFrame, batches: DataFrame) -> DataFrame:
    """Delivered posts that cannot contribute words, with the first failing reason.

    Reasons in order: unknown_batch, wrong_job, null_text, blank_text (no word at all).
    """
    b = batches.select("batch_id", F.col("job").alias("_job"), F.lit(True).alias("_known"))
    reason = (
        F.when(F.col("_known").isNull(), "unknown_batch")
        .when(~F.col("_job").eqNullSafe("top_words"), "wrong_job")
        .when(F.col("text").isNull(), "null_text")
        .when(F.size(words(F.col("text"))) == 0, "blank_text")
    )
    return (
        tweets.join(b, "batch_id", "left")
        .select("status_id", "batch_id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def redelivered_posts(tweets: DataFrame) -> DataFrame:
    """Posts delivered more than once: as exact copies or again in a later batch."""
    return (
        tweets.groupBy("status_id")
        .agg(
            F.count("*").alias("n_deliveries"),
            F.countDistinct("batch_id").alias("n_batches"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("n_deliveries") > 1)
    )


def matching_per_batch(tweets: DataFrame, kw_batches: DataFrame) -> DataFrame:
    """Per batch of a top-words run: posts delivered, posts kept and words in kept posts."""
    posts = chain_posts(tweets.select("batch_id", "text"), kw_batches)
    per_batch = posts.groupBy("batch_id").agg(
        F.count("*").alias("n_posts"),
        F.count_if("matches").alias("n_matching"),
        F.sum(F.when(F.col("matches"), F.coalesce(F.size(words(F.col("text"))), F.lit(0)))).alias("n_words"),
    )
    return kw_batches.select("batch_id").join(per_batch, "batch_id", "left").select(
        "batch_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_posts", "n_matching", "n_words")],
    )


# ---------------------------------------------------------------- counting


def post_words(posts: DataFrame) -> DataFrame:
    """One row per word occurrence of the given posts, with the posts' other columns."""
    return posts.select(*[c for c in posts.columns if c != "text"], F.explode(words(F.col("text"))).alias("word"))


def batch_counts(word_rows: DataFrame, keys: list[str] = CHAIN) -> DataFrame:
    """Occurrences of each word within each batch: keys, batch_id, batch_time, block, word, n."""
    return word_rows.groupBy(*keys, "batch_id", "batch_time", "word").agg(F.count("*").alias("n")).withColumn(
        "block", block_of(F.col("batch_time"))
    )


def running_counts(counts: DataFrame, keys: list[str] = CHAIN) -> DataFrame:
    """Each word's total over the chain's batches up to and including each batch where it occurs.

    Summed over blocks of time, so that a word found in every batch is not one task's work.
    """
    running = running_sum(counts, [*keys, "word"], ["n"])
    return running.withColumn("n", F.col("running_n")).select(*counts.columns)


def totals(word_rows: DataFrame, keys: list[str] = CHAIN) -> DataFrame:
    """All-time total and the latest batch of each word per chain: keys, word, n, last_batch_id."""
    return word_rows.groupBy(*keys, "word").agg(
        F.count("*").alias("n"), F.max(batch_order()).alias("_last")
    ).select(*keys, "word", F.col("n").cast("long").alias("n"), F.col("_last.batch_id").alias("last_batch_id"))


def top_k(word_totals: DataFrame, keys: list[str], k: int = TOP_K) -> DataFrame:
    """The k most frequent words per key: n descending, then word ascending by code point."""
    w = Window.partitionBy(*keys).orderBy(F.desc("n"), F.asc("word"))
    return (
        word_totals.withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= k)
        .select(*keys, "rank", "word", "n")
    )


def top_k_overall(word_rows: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most frequent words over all given word rows."""
    counted = word_rows.groupBy("word").agg(F.count("*").cast("long").alias("n"))
    top = counted.orderBy(F.desc("n"), F.asc("word")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("n"), F.asc("word"))).cast("long").alias("rank"),
                      "word", "n")


def top_k_history(counts: DataFrame, batches: DataFrame, keys: list[str] = CHAIN, k: int = TOP_K) -> DataFrame:
    """The top k after every batch of each chain (or run), idle batches included.

    Columns: batch_id, keys, is_empty, rank, word, n.
    """
    changed = running_counts(counts, keys).select(*keys, "batch_id", "batch_time", "block", "word", "n")
    hist = running_top_k(changed, batches.select(*keys, "batch_id", "batch_time", "block"), keys, k)
    return hist.select("batch_id", *keys, "is_empty", "rank", "word", "n")


def top_k_at_stop(word_rows: DataFrame, batches: DataFrame, keys: list[str] = CHAIN, k: int = TOP_K) -> DataFrame:
    """Top k of each run's chain state at its last batch, as the next run resumes it.

    Runs of a chain do not overlap in time, so the state at a run's stop is a running total
    over runs rather than over batches: each run acts as one step whose changed words are the
    words it delivered, and the running top-k machinery of `top_k_history` is applied to them.
    Words are counted per run at once, which leaves far fewer rows than counts per batch.
    """
    last = batches.groupBy("run_id", *keys).agg(F.max(batch_order()).alias("_last")).select(
        "run_id", *keys, F.col("_last.batch_id").alias("batch_id"), F.col("_last.batch_time").alias("batch_time")
    ).withColumn("block", block_of(F.col("batch_time")))
    per_run = (
        word_rows.groupBy(*keys, "run_id", "word")
        .agg(F.count("*").alias("n"))
        .join(last.select("run_id", "batch_id", "batch_time", "block"), "run_id")
    )
    changed = running_counts(per_run, keys).select(*keys, "batch_id", "batch_time", "block", "word", "n")
    hist = running_top_k(changed, last.select(*keys, "batch_id", "batch_time", "block"), keys, k)
    return (
        hist.where(~F.col("is_empty"))
        .join(last.select("run_id", "batch_id"), "batch_id")
        .select("run_id", "rank", "word", "n")
    )


def first_seen(word_rows: DataFrame, keys: list[str] = CHAIN) -> DataFrame:
    """The batch in which each word first occurred in the chain's matching posts."""
    return word_rows.groupBy(*keys, "word").agg(F.min(batch_order()).alias("_first")).select(
        *keys, "word", F.col("_first.batch_id").alias("first_batch_id"),
        F.col("_first.batch_time").alias("first_batch_time")
    )


def vocabulary_history(counts: DataFrame, batches: DataFrame, keys: list[str] = CHAIN) -> DataFrame:
    """After every batch: words counted so far and distinct words so far, per chain."""
    words_per_batch = counts.groupBy(*keys, "batch_id").agg(F.sum("n").alias("n_words_b"))
    first = counts.groupBy(*keys, "word").agg(F.min(batch_order()).alias("_first"))
    new_per_batch = first.groupBy(*keys, F.col("_first.batch_id").alias("batch_id")).agg(
        F.count("*").alias("n_new_b")
    )
    per_batch = (
        batches.select(*keys, "batch_id", "batch_time", "block")
        .join(words_per_batch, [*keys, "batch_id"], "left")
        .join(new_per_batch, [*keys, "batch_id"], "left")
        .fillna(0, ["n_words_b", "n_new_b"])
    )
    run = running_sum(per_batch, keys, ["n_words_b", "n_new_b"])
    return run.select(
        "batch_id",
        F.col("running_n_words_b").alias("n_words"),
        F.col("running_n_new_b").alias("n_distinct_words"),
    )


def distinctive_words(posts: DataFrame) -> DataFrame:
    """Words more common in a chain's matching posts than in those its keywords passed over.

    `posts` is `chain_posts`. A post counts once for a word however often it holds it. Columns:
    checkpoint_dir, word, n_matching, n_other and the chi-square statistic `score`. Chains in which
    every post or none matches have no rows.
    """
    sizes = posts.groupBy(*CHAIN).agg(F.count_if("matches").alias("_a"), F.count_if(~F.col("matches")).alias("_b")).where("_a > 0 and _b > 0")
    held = posts.select(*CHAIN, "matches", F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
    counts = held.groupBy(*CHAIN, "word").agg(F.count_if("matches").alias("n_matching"), F.count_if(~F.col("matches")).alias("n_other"))
    a, b, all_a, all_b = (F.col(c).cast("decimal(19,0)") for c in ("n_matching", "n_other", "_a", "_b"))
    excess = (a * all_b - b * all_a).cast("double")
    n, with_word = F.col("_a") + F.col("_b"), F.col("n_matching") + F.col("n_other")
    parts = [c.cast("double") for c in (F.col("_a"), F.col("_b"), with_word, n - with_word)]
    score = n.cast("double") * excess * excess / (parts[0] * parts[1] * parts[2] * parts[3])
    return counts.join(sizes, CHAIN).where(a * all_b > b * all_a).select(*CHAIN, "word", "n_matching", "n_other", score.alias("score"))


def conversation_threads(tweets: DataFrame) -> DataFrame:
    """The conversation of every post: status_id, thread_id, n_posts.

    Replies and reposts link posts in both directions, over any number of steps. A thread is named
    by its smallest status_id, that of a post absent from `tweets` included; `n_posts` counts only
    posts that are there. Repeated deliveries add nothing.
    """
    named = F.explode(F.array("reply_to_status_id", "retweet_of_status_id"))
    threads = connected_components(tweets.select(F.col("status_id").alias("a"), named.alias("b")).where("b is not null"))
    placed = tweets.select("status_id").distinct().join(threads, F.col("status_id") == F.col("node"), "left").select(
        "status_id", F.coalesce("component", "status_id").alias("thread_id")
    )
    return placed.join(placed.groupBy("thread_id").agg(F.count("*").alias("n_posts")), "thread_id").select("status_id", "thread_id", "n_posts")


def top_authors(posts: DataFrame, accounts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k accounts that delivered the most matching posts per chain, with their handle.

    Posts are counted per (chain, author) with a partial aggregation first, so an automated
    account that writes a large share of all posts is summed within each task before the
    shuffle; only the k rows per chain are then joined with the accounts table.
    Columns: checkpoint_dir, rank, user_id, screen_name, n_posts, share.
    """
    per_author = posts.groupBy(*CHAIN, "user_id").agg(F.count("*").alias("n"))
    totals = per_author.groupBy(*CHAIN).agg(F.sum("n").alias("_total"))
    w = Window.partitionBy(*CHAIN).orderBy(F.desc("n"), F.asc("user_id"))
    top = per_author.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= k)
    return (
        top.join(totals, CHAIN)
        .join(accounts.select("user_id", "screen_name"), "user_id", "left")
        .select(
            *CHAIN, "rank", "user_id", "screen_name", F.col("n").cast("long").alias("n_posts"),
            (F.col("n") / F.col("_total")).alias("share"),
        )
    )


def delivery_lag(tweets: DataFrame, batches: DataFrame, late_after_s: int = 60) -> DataFrame:
    """Per batch of a top-words run: posts delivered, posts that arrived more than
    `late_after_s` seconds after they were written, and the median, 95th percentile and
    maximum delivery lag in seconds (percentiles from Spark's mergeable approximate sketch).
    """
    lag = (F.unix_micros("received_at") - F.unix_micros("created_at")) / 1e6
    per_batch = tweets.select("batch_id", lag.alias("lag")).groupBy("batch_id").agg(
        F.count("*").alias("n_posts"),
        F.count_if(F.col("lag") > late_after_s).alias("n_late"),
        F.percentile_approx("lag", [0.5, 0.95], 10000).alias("_p"),
        F.max("lag").alias("max_lag_s"),
    )
    return batches.select("batch_id").join(per_batch, "batch_id", "left").select(
        "batch_id",
        F.coalesce("n_posts", F.lit(0)).cast("long").alias("n_posts"),
        F.coalesce("n_late", F.lit(0)).cast("long").alias("n_late"),
        F.col("_p")[0].alias("p50_lag_s"),
        F.col("_p")[1].alias("p95_lag_s"),
        "max_lag_s",
    )


def exactly_once_posts(posts: DataFrame) -> DataFrame:
    """One kept delivery per (chain, post): the earliest received, then smallest batch, then text."""
    return posts.groupBy(*CHAIN, "status_id").agg(
        F.min(F.struct("received_at", "batch_id", "text")).alias("_p")
    ).select(*CHAIN, "status_id", F.col("_p.batch_id").alias("batch_id"), F.col("_p.text").alias("text"))


__all__ = [
    "keyword_list",
    "chain_posts",
    "matching_posts",
    "keyword_hits",
    "drop_blank",
    "post_quarantine",
    "redelivered_posts",
    "matching_per_batch",
    "post_words",
    "batch_counts",
    "running_counts",
    "totals",
    "top_k",
    "top_k_overall",
    "top_k_history",
    "top_k_at_stop",
    "first_seen",
    "vocabulary_history",
    "exactly_once_posts",
    "distinctive_words",
    "conversation_threads",
    "top_authors",
    "delivery_lag",
]
