"""Posts from a remote service that filters them by keywords before it sends them.

`live top words` cuts deliveries into batch intervals by arrival and keeps each chain's most frequent
words. `post feed` receives the deliveries of every run next to the posts that the service was
offered, and tells what became of each post. Both only append partial counts, so records may arrive
in any order and each micro-batch's work follows from its own records. `job_runs` may be a function that
reads the table anew (see `rillet.streaming.jobs`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rillet.operators import words as wd
from rillet.plans.chains import TOP_WORDS, block_of, keyword_batches
from rillet.plans.scan import running_sum
from rillet.streaming.io import compact, latest_epoch, read_epoch, read_epochs, write_epoch
from rillet.streaming.jobs import CHAIN, TOP_SCHEMA, TOTAL_SCHEMA, Table, arrivals, checkpoint_path, current, latest_totals, with_log
from rillet.streaming.sockets import INTERVAL, interval_end, live_runs

DELIVERY_SCHEMA = T.StructType().add("run_id", "long").add("received_at", "timestamp").add("text", "string")
COUNT_SCHEMA = T.StructType().add("checkpoint_dir", "string").add("run_id", "long").add("batch_time", "timestamp").add("word", "string").add("n", "long")
FATE_SCHEMA = T.StructType().add("run_id", "long").add("status_id", "long").add("n_offered", "long").add("n_delivered", "long").add("matches", "boolean")


def start_live_top_words_job(deliveries: DataFrame, job_runs: Table, out: str, trigger: dict, k: int = wd.TOP_K) -> StreamingQuery:
    """Count the words of delivered posts by interval of arrival, and publish each chain's top k after each micro-batch.

    `counts` holds the words of each interval, with a null word for the interval itself; `totals` the
    words' totals so far, and `top` the published lists. All resume from the checkpoint. Posts of
    runs that are not on record yet wait.
    """

    def step(df: DataFrame, epoch: int) -> None:
        spark, runs = df.sparkSession, current(job_runs)
        posts = df.select(*DELIVERY_SCHEMA.fieldNames()).union(read_epoch(spark, f"{out}/waiting", epoch - 1, DELIVERY_SCHEMA)).persist()
        write_epoch(posts.join(runs, "run_id", "left_anti"), f"{out}/waiting", epoch)
        placed = posts.join(live_runs(runs, TOP_WORDS), "run_id").withColumn("batch_time", interval_end(F.col("received_at"), F.col("batch_ms")))
        words = wd.post_words(placed.select(*INTERVAL, "text")).groupBy(*INTERVAL, "word").agg(F.count("*").alias("n"))
        marks = placed.select(*INTERVAL, F.lit(None).cast("string").alias("word"), F.lit(0).cast("long").alias("n")).distinct()
        write_epoch(words.union(marks), f"{out}/counts", epoch)

        added = read_epoch(spark, f"{out}/counts", epoch, COUNT_SCHEMA).where("word is not null").groupBy(*CHAIN, "word").agg(F.sum("n").alias("added"))
        before = latest_totals(spark, out, "totals", before=epoch).select(*CHAIN, "word", "n")
        totals = added.join(before, [*CHAIN, "word"], "left").select(*CHAIN, "word", (F.col("added") + F.coalesce("n", F.lit(0))).alias("n"))
        none = {"last_batch_id": F.lit(None).cast("long"), "last_batch_time": F.lit(None).cast("timestamp")}
        write_epoch(totals.withColumns(none), f"{out}/totals", epoch)
        compact(spark, f"{out}/totals", TOTAL_SCHEMA, [*CHAIN, "word"], epoch)

        # Totals only grow, so the new list is found among the last one and the words that were counted.
        listed = read_epoch(spark, f"{out}/top", epoch - 1, TOP_SCHEMA).select(*CHAIN, "word", "n")
        changed = read_epoch(spark, f"{out}/totals", epoch, TOTAL_SCHEMA).select(*CHAIN, "word", "n")
        write_epoch(wd.top_k(changed.union(listed).groupBy(*CHAIN, "word").agg(F.max("n").alias("n")), CHAIN, k), f"{out}/top", epoch)
        posts.unpersist()

    return deliveries.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint_path(out, "words")).trigger(**trigger).start()


def published_words(spark: SparkSession, out: str) -> DataFrame:
    """Each chain's list as last published."""
    return latest_epoch(spark, f"{out}/top", TOP_SCHEMA)


def interval_words(spark: SparkSession, out: str, k: int = wd.TOP_K) -> DataFrame:
    """The top k of the chain after every interval in which a post arrived, late posts included: run_id,
    batch_time, is_empty, rank, word, n. While the chain has no word there is one row with is_empty true."""
    counts = read_epochs(spark, f"{out}/counts", COUNT_SCHEMA).groupBy(*INTERVAL, "word").agg(F.sum("n").alias("n"))
    intervals = counts.select(*INTERVAL).distinct().withColumns({"one": F.lit(1), "block": block_of(F.col("batch_time"))})
    numbered = running_sum(intervals, CHAIN, ["one"], order=["batch_time", "run_id"]).withColumnRenamed("running_one", "batch_id").drop("one")
    words = counts.where("word is not null").join(numbered, INTERVAL)
    lists = wd.top_k_history(words.select(*CHAIN, "batch_id", "batch_time", "block", "word", "n"), numbered, CHAIN, k)
    return lists.join(numbered, [*CHAIN, "batch_id"]).select("run_id", "batch_time", "is_empty", "rank", "word", "n")


# ---------------------------------------------------------------- what became of each post


def start_post_feed(posts: DataFrame, batch_log: DataFrame, deliveries: DataFrame, job_runs: Table, out: str, trigger: dict) -> StreamingQuery:
    """Receive deliveries next to the posts offered in the runs' batches, and count both for each run and post in `fates`."""

    def step(df: DataFrame, epoch: int) -> None:
        df, runs = df.persist(), current(job_runs)
        log, ready = arrivals(df.where("receiver is null").drop("receiver"), runs, out, epoch)
        offered = wd.chain_posts(ready, keyword_batches(runs, log)).select(
            "run_id", "status_id", F.lit(1).alias("offered"), F.lit(0).alias("delivered"), F.coalesce("matches", F.lit(False)).alias("matches")
        )
        delivered = df.where("receiver is not null").select(F.col("receiver").alias("run_id"), "status_id", F.lit(0), F.lit(1), F.lit(None).cast("boolean"))
        fates = offered.union(delivered).groupBy("run_id", "status_id").agg(
            F.sum("offered").alias("n_offered"), F.sum("delivered").alias("n_delivered"), F.bool_or("matches").alias("matches")
        )
        write_epoch(fates, f"{out}/fates", epoch)
        df.unpersist()

    rows = with_log(posts.select("status_id", "batch_id", "text"), batch_log).unionByName(
        deliveries.select("status_id", F.col("run_id").alias("receiver"), F.lit(False).alias("logged")), allowMissingColumns=True
    )
    return rows.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint_path(out, "fates")).trigger(**trigger).start()


def post_fates(spark: SparkSession, out: str) -> DataFrame:
    """Per run and post that was delivered or holds one of the run's keywords: n_offered, n_delivered and `fate`.

    `lost`: the post holds a keyword as a whole word but was not sent. `unasked`: it was sent without
    one, by the service's own reading. `unknown`: it was sent but never offered. `repeated`: it was sent more
    often than offered. All others were `received`.
    """
    totals = read_epochs(spark, f"{out}/fates", FATE_SCHEMA).groupBy("run_id", "status_id").agg(
        F.sum("n_offered").alias("n_offered"), F.sum("n_delivered").alias("n_delivered"), F.bool_or("matches").alias("matches")
    )
    fate = (
        F.when(F.col("n_offered") == 0, "unknown").when(F.col("n_delivered") == 0, "lost").when(~F.col("matches"), "unasked")
        .when(F.col("n_delivered") > F.col("n_offered"), "repeated").otherwise("received")
    )
    return totals.where("matches or n_delivered > 0").select("run_id", "status_id", "n_offered", "n_delivered", fate.alias("fate"))
