"""The streaming jobs run over recorded tables, returning what their sinks hold at the end.

Each function reads the recorded inputs under `root` as streams (all files
of a table in one micro-batch), runs the job with `trigger(availableNow=True)` into a new folder under
the session's checkpoint root, waits for it, and returns the job's result table. Running a job
again on the same folder would resume from its checkpoint instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.operators import outages
from rillet.plans.chains import DISTINCT_NUMBERS, chain_batches, keyword_batches
from rillet.sources.tables import Tables
from rillet.streaming import deliveries, jobs, sockets
from rillet.streaming.io import new_folder, stream_table

REPLAY = {"availableNow": True}


class Recorded:
    """Streams and dimension tables of the recorded runs under one folder."""

    def __init__(self, spark: SparkSession, root: str, max_files_per_trigger: int | None = None):
        self.spark = spark
        self.root = root
        self.tables = Tables(spark, root)
        self.max_files = max_files_per_trigger

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.root, name, self.max_files)

    @property
    def job_runs(self) -> DataFrame:
        return self.tables.job_runs

    def runs_now(self) -> DataFrame:
        """The runs on record at this moment; their files are listed anew."""
        return self.tables.job_runs

    @property
    def number_batches(self) -> DataFrame:
        return chain_batches(self.job_runs, self.tables.micro_batches, DISTINCT_NUMBERS)

    @property
    def kw_batches(self) -> DataFrame:
        return keyword_batches(self.job_runs, self.tables.micro_batches)


def line_stream(spark: SparkSession, root: str) -> DataFrame:
    """The number feed read as a stream: one row per line of every delivered value."""
    out = new_folder(spark, "line_stream")
    jobs.start_lines(Recorded(spark, root).stream("feed_lines"), out, REPLAY).awaitTermination()
    return spark.read.parquet(f"{out}/lines").select("line_id", "batch_id", "line_no", "line")


def post_stream(spark: SparkSession, root: str) -> DataFrame:
    """Delivered posts read as a stream: status_id, batch_id and text of every delivery."""
    out = new_folder(spark, "post_stream")
    jobs.start_posts(Recorded(spark, root).stream("tweets"), out, REPLAY).awaitTermination()
    return spark.read.parquet(f"{out}/posts").select("status_id", "batch_id", "text")


def rejected_tokens_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected token appended by the side stream, exactly once across restarts."""
    out = new_folder(spark, "rejected_tokens_stream")
    jobs.start_rejected_tokens(Recorded(spark, root).stream("feed_lines"), out, REPLAY).awaitTermination()
    return spark.read.parquet(f"{out}/rejected").select("line_id", "batch_id", "pos", "token")


def matching_posts_stream(spark: SparkSession, root: str) -> DataFrame:
    """The posts each run's keyword filter keeps, appended as they arrive."""
    out = new_folder(spark, "matching_posts_stream")
    r = Recorded(spark, root)
    jobs.start_matching_posts(r.stream("tweets"), r.stream("micro_batches"), r.runs_now, out, REPLAY).awaitTermination()
    return jobs.kept_posts(spark, out)


def distinct_count_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each chain's exact distinct count as republished after the last micro-batch."""
    out = new_folder(spark, "distinct_count_stream")
    r = Recorded(spark, root)
    jobs.start_distinct_count(
        r.stream("feed_lines"), r.stream("micro_batches"), r.number_batches, r.job_runs, out, REPLAY
    ).awaitTermination()
    return jobs.published_counts(spark, out)


def new_numbers_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each chain's newly seen numbers, appended once with the batch that first held them."""
    out = new_folder(spark, "new_numbers_stream")
    r = Recorded(spark, root)
    jobs.start_new_numbers(r.stream("feed_lines"), r.number_batches, out, REPLAY).awaitTermination()
    return jobs.new_numbers(spark, out)


def distinct_numbers_job(spark: SparkSession, root: str) -> DataFrame:
    """The distinct-numbers job's report: the chain's distinct count after every batch."""
    out = new_folder(spark, "distinct_numbers_job")
    r = Recorded(spark, root)
    job = jobs.start_distinct_numbers_job(
        r.stream("feed_lines"), r.stream("micro_batches"), r.runs_now, out, REPLAY
    )
    job.await_all()
    return jobs.distinct_report(spark, out)


def distinct_numbers_merge(spark: SparkSession, root: str) -> DataFrame:
    """The stored table of each chain's distinct numbers, inserted only when not yet present."""
    out = new_folder(spark, "distinct_numbers_merge")
    r = Recorded(spark, root)
    jobs.start_distinct_numbers_merge(r.stream("feed_lines"), r.stream("micro_batches"), r.runs_now, out, REPLAY).awaitTermination()
    return jobs.new_numbers(spark, out)


def running_word_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each chain's word totals as last emitted by the streaming aggregation."""
    out = new_folder(spark, "running_word_counts_stream")
    r = Recorded(spark, root)
    jobs.start_word_totals(r.stream("tweets"), r.kw_batches, out, REPLAY).awaitTermination()
    return jobs.latest_totals(spark, out).select("checkpoint_dir", "word", "n")


def top_k_words_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each chain's top five as republished after the last micro-batch."""
    out = new_folder(spark, "top_k_words_stream")
    r = Recorded(spark, root)
    jobs.start_top_k_words(r.stream("tweets"), r.kw_batches, out, REPLAY).awaitTermination()
    return jobs.published_top(spark, out)


def top_words_job(spark: SparkSession, root: str) -> DataFrame:
    """The top-words job's report: the chain's top five after every batch."""
    out = new_folder(spark, "top_words_job")
    r = Recorded(spark, root)
    job = jobs.start_top_words_job(r.stream("tweets"), r.stream("micro_batches"), r.runs_now, out, REPLAY)
    job.await_all()
    return jobs.word_report(spark, out)


def trending_hashtags_job(spark: SparkSession, root: str) -> DataFrame:
    """Each chain's five most used hashtags of the last minute, every ten seconds."""
    out = new_folder(spark, "trending_hashtags_job")
    r = Recorded(spark, root)
    jobs.start_trending_hashtags(r.stream("tweets"), r.stream("micro_batches"), r.runs_now, out, REPLAY).awaitTermination()
    return jobs.trending_hashtags(spark, out)


def word_totals_merge(spark: SparkSession, root: str) -> DataFrame:
    """The stored word totals per chain, merged micro-batch by micro-batch from the posts stream."""
    out = new_folder(spark, "word_totals_merge")
    r = Recorded(spark, root)
    jobs.start_word_totals_merge(r.stream("tweets"), r.stream("micro_batches"), r.runs_now, out, REPLAY).awaitTermination()
    return jobs.latest_totals(spark, out, "totals").drop("last_batch_time")


def batch_report(spark: SparkSession, root: str) -> DataFrame:
    """One status row per batch of both jobs, written per micro-batch and replaced on retry."""
    out = new_folder(spark, "batch_report")
    r = Recorded(spark, root)
    jobs.start_batch_status(
        r.stream("feed_lines"), r.stream("tweets"), r.stream("micro_batches"), r.runs_now, out, REPLAY
    ).awaitTermination()
    return jobs.batch_status(spark, out)


def live_socket_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The lines of every recorded producer connection, put together from the pieces as read."""
    out = new_folder(spark, "live_socket_ingest")
    r = Recorded(spark, root)
    sockets.start_socket_ingest(r.stream("socket_reads"), out, REPLAY).awaitTermination()
    runs = r.tables("socket_connections", "conn_id", "run_id")
    return sockets.socket_lines(spark, out).join(runs, "conn_id", "left").select("run_id", "conn_id", "line_no", "received_at", "line", "ended")


def feed_outages(spark: SparkSession, root: str) -> DataFrame:
    """Each loss of a producer connection with its length, refused retries and the numbers around it."""
    out = new_folder(spark, "feed_outages")
    r = Recorded(spark, root)
    sockets.start_socket_ingest(r.stream("socket_reads"), out, REPLAY).awaitTermination()
    return outages.feed_outages(r.tables("socket_connections"), sockets.socket_lines(spark, out))


def live_distinct_numbers_job(spark: SparkSession, root: str) -> DataFrame:
    """The distinct-numbers report by intervals of arrival, over producer connections that drop."""
    out = new_folder(spark, "live_distinct_numbers_job")
    r = Recorded(spark, root)
    sockets.start_live_numbers_job(r.stream("socket_reads"), lambda: r.tables("socket_connections"), r.runs_now, out, REPLAY).awaitTermination()
    return sockets.interval_report(spark, out, r.tables("socket_connections"), r.job_runs)


def live_top_words_job(spark: SparkSession, root: str) -> DataFrame:
    """Each chain's top five after every interval of arrival, over posts that the service has filtered."""
    out = new_folder(spark, "live_top_words_job")
    r = Recorded(spark, root)
    deliveries.start_live_top_words_job(r.stream("post_deliveries"), r.runs_now, out, REPLAY).awaitTermination()
    return deliveries.interval_words(spark, out)


def live_post_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every post of each run with what became of it: received, lost, repeated or sent unasked."""
    out = new_folder(spark, "live_post_feed")
    r = Recorded(spark, root)
    deliveries.start_post_feed(
        r.stream("tweets"), r.stream("micro_batches"), r.stream("post_deliveries"), r.runs_now, out, REPLAY
    ).awaitTermination()
    return deliveries.post_fates(spark, out)
