"""Named queries over the recorded tables of the two jobs.

Each function takes a SparkSession and the folder holding the tables
(`job_runs`, `micro_batches`, `feed_lines`, `tweets`, one Parquet dataset each) and returns a
lazy DataFrame. They are thin: all logic lives in `rillet.operators` and `rillet.plans`.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import has_word
from rillet.operators import bursts, near_misses, number_summaries, phrases, sketches
from rillet.operators import numbers as num
from rillet.operators import runs as run_ops
from rillet.operators import words as wd
from rillet.plans.chains import DISTINCT_NUMBERS, TOP_WORDS, chain_batches, chain_numbers, keyword_batches
from rillet.plans.scan import spread
from rillet.sources.tables import Tables

# Posts whose words one task counts, so that its memory stays the same however many posts there are.
POSTS_PER_TASK = 100_000


class Inputs:
    """The recorded tables under one folder and the derived inputs most queries share."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = Tables(spark, root)

    @cached_property
    def job_runs(self) -> DataFrame:
        return self.tables.job_runs

    @cached_property
    def micro_batches(self) -> DataFrame:
        return self.tables.micro_batches

    @cached_property
    def feed_lines(self) -> DataFrame:
        return self.tables.feed_lines

    def tweets(self, *columns: str) -> DataFrame:
        return self.tables.tweets(*columns)

    @cached_property
    def all_batches(self) -> DataFrame:
        return chain_batches(self.job_runs, self.micro_batches)

    @cached_property
    def number_batches(self) -> DataFrame:
        return chain_batches(self.job_runs, self.micro_batches, DISTINCT_NUMBERS)

    @cached_property
    def word_batches(self) -> DataFrame:
        return keyword_batches(self.job_runs, self.micro_batches)

    @cached_property
    def chain_lines(self) -> DataFrame:
        return num.chain_lines(self.feed_lines, self.number_batches)

    @cached_property
    def numbers(self) -> DataFrame:
        return num.line_numbers(self.chain_lines)

    @cached_property
    def first(self) -> DataFrame:
        return num.first_sightings(self.numbers)

    @cached_property
    def posts(self) -> DataFrame:
        return wd.matching_posts(self.tweets("status_id", "batch_id", "received_at", "text"), self.word_batches)

    @cached_property
    def chain_numbers(self) -> DataFrame:
        return F.broadcast(chain_numbers(self.job_runs, TOP_WORDS))

    @cached_property
    def numbered_batches(self) -> DataFrame:
        return self.word_batches.join(self.chain_numbers, "checkpoint_dir", "left")

    @cached_property
    def word_tasks(self) -> int:
        return self.tweets("batch_id").count() // POSTS_PER_TASK + 1

    @cached_property
    def word_rows(self) -> DataFrame:
        """The words of matching posts, dealt over `word_tasks` by batch, with the chain's path and number."""
        posts, batches = spread(self.word_tasks, ["batch_id"], self.tweets("batch_id", "text"), self.numbered_batches)
        posts = wd.matching_posts(posts, batches)
        return wd.post_words(posts.select("checkpoint_dir", "chain", "run_id", "batch_id", "batch_time", "text"))

    def with_paths(self, results: DataFrame) -> DataFrame:
        """Results by chain number with the chain's path, `checkpoint_dir`."""
        return results.join(self.chain_numbers, "chain", "left")

    @cached_property
    def counts(self) -> DataFrame:
        return wd.batch_counts(self.word_rows, ["chain"])

    @cached_property
    def word_chain_batches(self) -> DataFrame:
        return self.word_batches.select("batch_id", "run_id", "job", "checkpoint_dir", "batch_time", "block")


# ---------------------------------------------------------------- number feed, stateless


def line_stream_table(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every delivered feed value (cut at CR LF, CR or LF), with its position."""
    return num.split_lines(Inputs(spark, root).feed_lines)


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Every token of every delivered feed value, cut at runs of spaces and line feeds only."""
    return num.tokenize(Inputs(spark, root).feed_lines)


def parse_long(spark: SparkSession, root: str) -> DataFrame:
    """Every feed token with its signed 64-bit value, or null when it is not a plain base-10 literal."""
    return num.parse_tokens(num.tokenize(Inputs(spark, root).feed_lines))


def valid_long_filter(spark: SparkSession, root: str) -> DataFrame:
    """The feed tokens that are valid 64-bit numbers, with their value."""
    return num.valid_numbers(parse_long(spark, root))


def rejected_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The feed tokens that are not valid numbers: the job's side table of rejects."""
    return num.rejected_tokens(parse_long(spark, root))


def line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines the distinct-numbers job cannot use (unknown batch, other job, null value)."""
    i = Inputs(spark, root)
    return num.line_quarantine(i.feed_lines, i.all_batches)


def redelivered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Feed records delivered more than once, e.g. the tail a resumed run replays."""
    return num.redelivered_lines(Inputs(spark, root).feed_lines)


def token_outcomes_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per batch of the number feed: lines, tokens, valid numbers and rejects, idle batches included."""
    i = Inputs(spark, root)
    return num.token_outcomes(i.feed_lines, i.number_batches)


# ---------------------------------------------------------------- number feed, chain state


def running_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Each chain's distinct numbers with the batch that first held them."""
    return Inputs(spark, root).first.select("checkpoint_dir", "number", "first_batch_id")


def distinct_count(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct numbers per checkpoint chain over its whole input."""
    i = Inputs(spark, root)
    return num.distinct_count(i.first, i.number_batches)


def distinct_number_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Per chain: count, smallest and largest distinct number."""
    i = Inputs(spark, root)
    return num.distinct_bounds(i.first, i.number_batches)


def distinct_history(spark: SparkSession, root: str) -> DataFrame:
    """Per batch of every distinct-numbers chain: the distinct count so far (the job's report)."""
    i = Inputs(spark, root)
    return num.distinct_history(i.first, i.number_batches)


def distinct_numbers_per_run(spark: SparkSession, root: str) -> DataFrame:
    """The distinct-number report per run, each run starting from empty state and ignoring saved checkpoints."""
    i = Inputs(spark, root)
    first = num.first_sightings(i.numbers, ["run_id"])
    hist = num.distinct_history(first, i.number_batches, ["run_id"])
    return hist.select("batch_id", "run_id", "n_distinct", "is_empty")


def new_numbers_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: distinct numbers new to the chain and those already seen, exposing overlaps and gaps."""
    i = Inputs(spark, root)
    return num.new_and_seen(i.numbers, i.first, i.number_batches)


def sorted_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Each chain's distinct numbers in ascending order with their 1-based position."""
    return num.sorted_positions(Inputs(spark, root).first)


def number_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Each chain's distinct numbers as ranges of consecutive integers, with the gap after each."""
    return num.number_ranges(num.sorted_positions(Inputs(spark, root).first))


def distinct_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct numbers per producer host and day, per host, per day and overall, to compare producers."""
    i = Inputs(spark, root)
    return number_summaries.distinct_rollup(i.numbers, i.job_runs)


def number_quantiles_history(spark: SparkSession, root: str) -> DataFrame:
    """After every batch: the chain's numbers so far, their median and outer percentiles, to notice restarts and strays."""
    i = Inputs(spark, root)
    return number_summaries.number_quantiles_history(i.numbers, i.number_batches)


def distinct_state_at_stop(spark: SparkSession, root: str) -> DataFrame:
    """The distinct count each run leaves in its checkpoint at its last batch."""
    i = Inputs(spark, root)
    return num.state_at_stop(i.first, i.number_batches)


def rejected_token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per chain and distinct rejected token: occurrences and the first batch holding it."""
    return num.rejected_totals(Inputs(spark, root).chain_lines)


# ---------------------------------------------------------------- posts, stateless


def keyword_list_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each top-words run's effective keywords: trimmed, lower-cased, empty items dropped."""
    return wd.keyword_list(Inputs(spark, root).job_runs)


def keyword_filter(spark: SparkSession, root: str) -> DataFrame:
    """The posts each top-words run receives: those holding one of its keywords as a whole word."""
    return Inputs(spark, root).posts.select("run_id", "batch_id", "status_id")


def keyword_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per run and keyword: delivered posts holding that keyword as a whole word, 0 when none."""
    i = Inputs(spark, root)
    return wd.keyword_hits(i.tweets("batch_id", "text"), i.word_batches, i.job_runs)


def drop_blank(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank word of every post, with its token position."""
    return wd.drop_blank(Inputs(spark, root).tweets("status_id", "batch_id", "text"))


def post_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Posts that cannot contribute words (unknown batch, other job, null or blank text)."""
    i = Inputs(spark, root)
    return wd.post_quarantine(i.tweets("status_id", "batch_id", "text"), i.all_batches)


def redelivered_tweets(spark: SparkSession, root: str) -> DataFrame:
    """Posts delivered more than once, as exact copies or in a later batch."""
    return wd.redelivered_posts(Inputs(spark, root).tweets("status_id", "batch_id", "received_at"))


def matching_posts_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per batch of a top-words run: posts delivered, posts kept and words in kept posts."""
    i = Inputs(spark, root)
    return wd.matching_per_batch(i.tweets("batch_id", "text"), i.word_batches)


# ---------------------------------------------------------------- posts, chain state


def batch_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word within each batch, over the posts that match the run's keywords."""
    return Inputs(spark, root).counts.select("batch_id", "word", F.col("n").cast("long").alias("n"))


def running_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each word's total over its chain's batches so far, in every batch where it changed."""
    i = Inputs(spark, root)
    running = wd.running_counts(i.counts, ["chain"])
    return i.with_paths(running).select("checkpoint_dir", "batch_id", "word", "n")


def word_totals(spark: SparkSession, root: str) -> DataFrame:
    """All-time total and latest batch of every word per chain."""
    return wd.totals(Inputs(spark, root).word_rows)


def top_k_words(spark: SparkSession, root: str, k: int = wd.TOP_K) -> DataFrame:
    """The k most frequent words of each chain's matching posts over its whole input."""
    i = Inputs(spark, root)
    return wd.top_k(wd.totals(i.word_rows), ["checkpoint_dir"], k)


def top_ten_words(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent words per chain."""
    return top_k_words(spark, root, 10)


def top_words_all_posts(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent words over every delivered post, with no keyword filter."""
    posts = Inputs(spark, root).tweets("text")
    return wd.top_k_overall(wd.post_words(posts), wd.TOP_K)


def distinctive_words(spark: SparkSession, root: str) -> DataFrame:
    """Words that set a chain's matching posts apart from the others: candidates for new keywords."""
    i = Inputs(spark, root)
    return wd.distinctive_words(wd.chain_posts(i.tweets("batch_id", "text"), i.word_batches))


def word_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a word was suddenly much more common in a chain's matching posts."""
    return bursts.word_bursts(Inputs(spark, root).posts)


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Phrases of any length that recur in a chain's matching posts, where single top words say little."""
    return phrases.common_phrases(Inputs(spark, root).posts)


def keyword_near_misses(spark: SparkSession, root: str) -> DataFrame:
    """Misspelt, inflected and compound forms of a run's keywords in posts that its filter passed over."""
    i = Inputs(spark, root)
    return near_misses.keyword_near_misses(wd.chain_posts(i.tweets("batch_id", "text"), i.word_batches), i.job_runs)


def conversation_threads(spark: SparkSession, root: str) -> DataFrame:
    """The conversation every post belongs to, following replies and reposts to any depth."""
    return wd.conversation_threads(Inputs(spark, root).tweets("status_id", "reply_to_status_id", "retweet_of_status_id"))


def top_words_history(spark: SparkSession, root: str) -> DataFrame:
    """Per batch of every top-words chain: the five most frequent words so far (the job's report)."""
    i = Inputs(spark, root)
    history = wd.top_k_history(i.counts, i.numbered_batches, ["chain"], wd.TOP_K)
    return i.with_paths(history).select("batch_id", "checkpoint_dir", "is_empty", "rank", "word", "n")


def top_words_per_run(spark: SparkSession, root: str) -> DataFrame:
    """The top five after every batch per run, each run starting from zero totals and ignoring saved checkpoints."""
    i = Inputs(spark, root)
    counts = wd.batch_counts(i.word_rows, ["run_id"])
    return wd.top_k_history(counts, i.word_chain_batches, ["run_id"], wd.TOP_K)


def top_words_state_at_stop(spark: SparkSession, root: str) -> DataFrame:
    """The top five of each run's chain state at its last batch, which the next run resumes."""
    i = Inputs(spark, root)
    return wd.top_k_at_stop(i.word_rows, i.numbered_batches, ["chain"], wd.TOP_K)


def word_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """The batch in which each word first appeared in a chain's matching posts."""
    return wd.first_seen(Inputs(spark, root).word_rows).select("checkpoint_dir", "word", "first_batch_id")


def vocabulary_size_history(spark: SparkSession, root: str) -> DataFrame:
    """After every batch: words counted and distinct words so far in the chain."""
    i = Inputs(spark, root)
    return wd.vocabulary_history(i.counts, i.numbered_batches, ["chain"])


def exactly_once_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word totals per chain counting each post once, however often it was delivered."""
    i = Inputs(spark, root)
    once = wd.post_words(wd.exactly_once_posts(i.posts).select("checkpoint_dir", "text"))
    return once.groupBy("checkpoint_dir", "word").agg(F.count("*").cast("long").alias("n"))


def exactly_once_top_words(spark: SparkSession, root: str) -> DataFrame:
    """The top five per chain from the exactly-once word totals."""
    return wd.top_k(exactly_once_word_counts(spark, root), ["checkpoint_dir"], wd.TOP_K)


def top_authors(spark: SparkSession, root: str) -> DataFrame:
    """The five accounts delivering the most matching posts per chain, with handle and share."""
    i = Inputs(spark, root)
    posts = wd.matching_posts(i.tweets("status_id", "batch_id", "user_id", "text"), i.word_batches)
    return wd.top_authors(posts, i.tables("accounts", "user_id", "screen_name"), wd.TOP_K)


def post_delivery_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per batch of a top-words run: posts, late posts and delivery-lag percentiles in seconds."""
    i = Inputs(spark, root)
    return wd.delivery_lag(i.tweets("batch_id", "created_at", "received_at"), i.word_chain_batches)


# ---------------------------------------------------------------- runs and batches


def run_arguments(spark: SparkSession, root: str) -> DataFrame:
    """Each run's launcher arguments parsed and validated: host, port, interval, delay, keywords."""
    return run_ops.run_arguments(Inputs(spark, root).job_runs)


def checkpoint_chains(spark: SparkSession, root: str) -> DataFrame:
    """Each run's position in its checkpoint chain and whether it resumed saved state."""
    i = Inputs(spark, root)
    return run_ops.checkpoint_chains(i.job_runs, i.micro_batches)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run: batches, idle batches, records received and the span of its batches."""
    i = Inputs(spark, root)
    records = run_ops.records_per_batch(i.feed_lines.select("batch_id"), i.tweets("batch_id"), i.all_batches)
    return run_ops.run_summary(i.job_runs, records)


def _state_flags(i: Inputs) -> DataFrame:
    """Every batch of both jobs with is_empty: whether its chain's state is still empty."""
    since_numbers = i.numbers.groupBy("checkpoint_dir").agg(F.min(F.struct("batch_time", "batch_id")).alias("_since"))
    since_words = i.posts.where(has_word(F.col("text"))).groupBy("checkpoint_dir").agg(
        F.min(F.struct("batch_time", "batch_id")).alias("_since")
    )
    since = since_numbers.withColumn("job", F.lit(DISTINCT_NUMBERS)).unionByName(
        since_words.withColumn("job", F.lit(TOP_WORDS))
    )
    return run_ops.empty_flags(i.all_batches, since)


def empty_state(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: whether its chain's state is still empty after it."""
    return _state_flags(Inputs(spark, root)).select("batch_id", "job", "is_empty")


def batch_report_table(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: its run, job, records delivered and whether the chain's state is still empty."""
    i = Inputs(spark, root)
    flags = _state_flags(i)
    records = run_ops.records_per_batch(i.feed_lines.select("batch_id"), i.tweets("batch_id"), flags)
    return records.select("batch_id", "run_id", "job", "n_records", "is_empty")


# ---------------------------------------------------------------- bounded-memory estimates


def approx_distinct_count(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct numbers per chain from HyperLogLog sketches (within 5 percent)."""
    i = Inputs(spark, root)
    return sketches.distinct_estimate(i.numbers, i.number_batches)


def approx_distinct_count_history(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct count after every batch, from sketches unioned along the chain."""
    i = Inputs(spark, root)
    return sketches.distinct_estimate_history(i.numbers, i.number_batches)


def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct words per chain from HyperLogLog sketches."""
    i = Inputs(spark, root)
    return sketches.vocabulary_estimate(i.word_rows, i.word_chain_batches)


def approx_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word totals per chain from a count-min sketch: never below, at most 0.001 N above."""
    i = Inputs(spark, root)
    estimates = sketches.word_count_estimates(i.word_rows, ["chain"], i.word_tasks)
    return i.with_paths(estimates).select("checkpoint_dir", "word", "n_estimate")


def approx_top_k_words(spark: SparkSession, root: str) -> DataFrame:
    """Approximate top five words per chain from a frequent-items sketch of fixed size."""
    return sketches.heavy_hitters(Inputs(spark, root).word_rows, wd.TOP_K)
