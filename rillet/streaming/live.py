"""The two jobs on a live stream, where every trigger is one batch of the job.

A live stream carries no batch column: the micro-batch id of the query is the batch id, and the
query's checkpoint is the job's checkpoint directory, so one output folder is one chain.
Reports are written per micro-batch under `<out>/report/epoch=<id>`; a retried micro-batch
overwrites its own report. Only counts and at most k words per batch reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.keywords import effective_keywords, keyword_match, keyword_regex, simple_keywords
from rillet.functions.text import parse_long, tokens, words
from rillet.operators import words as wd
from rillet.streaming.io import read_epoch, read_epochs, write_epoch
from rillet.streaming.jobs import Job, checkpoint_path

LIVE_REPORT_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("n_distinct", T.LongType()),
     T.StructField("is_empty", T.BooleanType())]
)
LIVE_NUMBER_SCHEMA = T.StructType([T.StructField("number", T.LongType()), T.StructField("first_batch_id", T.LongType())])
LIVE_TOP_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("is_empty", T.BooleanType()),
     T.StructField("rank", T.LongType()), T.StructField("word", T.StringType()), T.StructField("n", T.LongType())]
)


def start_live_distinct_numbers(lines: DataFrame, out: str, trigger: dict, echo: bool = False) -> Job:
    """Distinct numbers of a live feed of text lines (column `value`).

    The state store keeps each distinct number with the first and last micro-batch holding it;
    after each micro-batch the numbers new in it go to `numbers` (first_batch_id = micro-batch
    id), the count so far to `report`, and rejected tokens to `rejected`. With `echo`, the count
    is also printed after every micro-batch (`live_numbers` reads the numbers in order).
    """
    spark = lines.sparkSession
    valid = F.filter(F.transform(tokens(F.col("value")), parse_long), lambda n: n.isNotNull())
    seen = lines.select(F.explode(valid).alias("number")).withColumn("_seen", F.current_timestamp())
    state = seen.groupBy("number").agg(F.min("_seen").alias("_since"), F.max("_seen").alias("_latest"))

    # The last published total, kept between micro-batches; after a restart it is read back.
    last: dict[int, int] = {}

    def report(df: DataFrame, epoch: int) -> None:
        new = df.where(F.col("_since") == F.col("_latest")).select("number", F.lit(epoch).cast("long").alias("first_batch_id"))
        seen = Observation()
        write_epoch(new.observe(seen, F.count(F.lit(1)).alias("n")), f"{out}/numbers", epoch)
        if epoch - 1 not in last:
            prev = read_epoch(spark, f"{out}/report", epoch - 1, LIVE_REPORT_SCHEMA).collect()
            last[epoch - 1] = prev[0]["n_distinct"] if prev else 0
        total = last[epoch - 1] + seen.get["n"]
        write_epoch(spark.createDataFrame([(epoch, total, total == 0)], LIVE_REPORT_SCHEMA), f"{out}/report", epoch)
        last.clear()
        last[epoch] = total
        if echo:
            print(f"batch {epoch}: " + (f"{total} distinct numbers so far" if total else "no number yet"), flush=True)

    def rejects(df: DataFrame, epoch: int) -> None:
        rows = df.select(F.posexplode(tokens(F.col("value"))).alias("pos", "token")).where(parse_long(F.col("token")).isNull())
        write_epoch(rows.withColumn("batch_id", F.lit(epoch).cast("long")), f"{out}/rejected", epoch)

    q1 = (
        state.writeStream.outputMode("update").foreachBatch(report)
        .option("checkpointLocation", checkpoint_path(out, "report")).trigger(**trigger).start()
    )
    q2 = (
        lines.writeStream.foreachBatch(rejects)
        .option("checkpointLocation", checkpoint_path(out, "rejected")).trigger(**trigger).start()
    )
    return Job(spark, out, [q1, q2])


def live_numbers(spark: SparkSession, out: str) -> DataFrame:
    """The distinct numbers stored so far, in ascending order, with the micro-batch that first held each."""
    return read_epochs(spark, f"{out}/numbers", LIVE_NUMBER_SCHEMA).select("number", "first_batch_id").orderBy("number")


def start_live_top_words(
    posts: DataFrame, keywords: str | None, out: str, trigger: dict, k: int = wd.TOP_K, echo: bool = False
) -> Job:
    """Top k words of a live stream of posts (column `text`) that match `keywords`, a raw
    comma-separated list (None or empty keeps every post).

    Word totals live in the state store; after each micro-batch the totals that changed are
    merged with the previous list (totals only grow, so that is exact) and the list is written
    to `report`, or one row with is_empty true while no word has been counted. With `echo`, the
    list is also printed after every micro-batch.
    """
    spark = posts.sparkSession
    kws = effective_keywords(F.lit(keywords).cast("string"))
    kept = posts.where(keyword_match(F.col("text"), F.size(kws), simple_keywords(kws), keyword_regex(kws)))
    totals = kept.select(F.explode(words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))

    # The last published list (k rows), kept between micro-batches; after a restart it is read back.
    last: dict[int, list[tuple[str, int]]] = {}

    def publish(df: DataFrame, epoch: int) -> None:
        if epoch - 1 not in last:
            prev = read_epoch(spark, f"{out}/report", epoch - 1, LIVE_TOP_SCHEMA).where(~F.col("is_empty")).collect()
            last[epoch - 1] = [(r["word"], r["n"]) for r in prev]
        prev_df = spark.createDataFrame(last[epoch - 1], "word string, n long")
        merged = df.select("word", "n").unionByName(prev_df).groupBy("word").agg(F.max("n").alias("n"))
        top = [(r["word"], r["n"]) for r in wd.top_k(merged.withColumn("_all", F.lit(1)), ["_all"], k).collect()]
        rows = [(epoch, False, rank, w, n) for rank, (w, n) in enumerate(top, start=1)] or [(epoch, True, None, None, None)]
        write_epoch(spark.createDataFrame(rows, LIVE_TOP_SCHEMA), f"{out}/report", epoch)
        last.clear()
        last[epoch] = top
        if echo:
            listing = ", ".join(f"{w} {n}" for w, n in top) if top else "no word yet"
            print(f"batch {epoch}: top {k}: {listing}", flush=True)

    q = (
        totals.writeStream.outputMode("update").foreachBatch(publish)
        .option("checkpointLocation", checkpoint_path(out, "report")).trigger(**trigger).start()
    )
    return Job(spark, out, [q])
