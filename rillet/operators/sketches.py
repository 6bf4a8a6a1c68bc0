"""Bounded-memory estimates of the jobs' state: distinct counts, word counts and heavy hitters.

The exact jobs keep one state row per distinct number or word, which grows without bound. These
operators keep a fixed-size summary per chain instead, built per task and merged:

- distinct numbers and vocabulary size: HyperLogLog sketches (Spark's `hll_sketch_agg`,
  lgConfigK 14, relative standard error about 0.8 percent), unioned across batches;
- word counts: a count-min sketch of DEPTH x WIDTH cells per chain, built with plain
  aggregations, which never underestimates;
- top words: Spark's frequent-items sketch (`approx_top_k`) of TOP_K_TRACKED words per chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.plans.chains import chains_with_batches
from rillet.plans.scan import spread

CHAIN = ["checkpoint_dir"]

# HyperLogLog precision: 2^14 registers per sketch.
HLL_LG_K = 14

# Count-min sketch shape: with WIDTH = 2^15 a row overestimates by more than 0.001 * N with
# probability at most 1000 / 2^15 (Markov), so all DEPTH rows do with probability below 1e-12.
CMS_DEPTH = 8
CMS_WIDTH = 1 << 15

# Words tracked per chain for the top list: estimates exceed true counts by 3.5 / 2^14 of all words at most.
TOP_K_TRACKED = 10000


def _estimate(sketch: F.Column) -> F.Column:
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long")


def distinct_estimate(numbers: DataFrame, batches: DataFrame) -> DataFrame:
    """Estimated distinct numbers per chain that has a batch; exactly 0 when it saw none."""
    sk = numbers.groupBy(*CHAIN).agg(F.hll_sketch_agg("number", HLL_LG_K).alias("_sk"))
    return chains_with_batches(batches, CHAIN).join(sk, CHAIN, "left").select(
        *CHAIN, _estimate(F.col("_sk")).alias("n_estimate")
    )


def distinct_estimate_history(numbers: DataFrame, batches: DataFrame) -> DataFrame:
    """Estimated distinct count after every batch of each chain.

    One sketch per batch; sketches are unioned per time block, an exclusive prefix of block
    sketches is unioned along the chain (one row per block) and each batch's running union
    inside its block is combined with that prefix.
    """
    per_batch = numbers.groupBy(*CHAIN, "batch_id").agg(F.hll_sketch_agg("number", HLL_LG_K).alias("_sk"))
    rows = batches.select(*CHAIN, "batch_id", "batch_time", "block").join(per_batch, [*CHAIN, "batch_id"], "left")
    block_sk = rows.groupBy(*CHAIN, "block").agg(F.hll_union_agg("_sk", True).alias("_bsk"))
    before = Window.partitionBy(*CHAIN).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_sk.select(*CHAIN, "block", F.hll_union_agg("_bsk", True).over(before).alias("_prefix"))
    upto = Window.partitionBy(*CHAIN, "block").orderBy("batch_time", "batch_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    inner = rows.select(*CHAIN, "batch_id", "block", F.hll_union_agg("_sk", True).over(upto).alias("_inner"))
    joined = inner.join(prefix, [*CHAIN, "block"])
    both = F.when(F.col("_prefix").isNull(), F.col("_inner")).when(
        F.col("_inner").isNull(), F.col("_prefix")
    ).otherwise(F.hll_union("_prefix", "_inner", True))
    return joined.select("batch_id", _estimate(both).alias("n_estimate"))


def vocabulary_estimate(word_rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Estimated distinct words of each chain's matching posts; exactly 0 when there is none."""
    sk = word_rows.groupBy(*CHAIN).agg(F.hll_sketch_agg("word", HLL_LG_K).alias("_sk"))
    return chains_with_batches(batches, CHAIN).join(sk, CHAIN, "left").select(
        *CHAIN, _estimate(F.col("_sk")).alias("n_estimate")
    )


def _cms_cells(df: DataFrame) -> DataFrame:
    """Add `row` and `col`: the sketch cell of the word in each of the DEPTH rows."""
    return df.withColumn("row", F.explode(F.sequence(F.lit(0), F.lit(CMS_DEPTH - 1)))).withColumn(
        "col", F.pmod(F.xxhash64("word", "row"), F.lit(CMS_WIDTH))
    )


def count_min_sketch(word_rows: DataFrame, keys: list[str] = CHAIN) -> DataFrame:
    """Count-min sketch per chain: keys, row, col, cnt. At most DEPTH x WIDTH cells
    per chain, and the aggregation is partial per task, so no task holds more than that."""
    return _cms_cells(word_rows.select(*keys, "word")).groupBy(*keys, "row", "col").agg(
        F.count("*").alias("cnt")
    )


def word_count_estimates(word_rows: DataFrame, keys: list[str] = CHAIN, tasks: int = 1) -> DataFrame:
    """Estimated all-time total of every word per chain, never below the true total: keys, word, n_estimate.

    Each word is looked up in DEPTH cells; over one task, `tasks` is the number that share this.
    """
    cells = [*keys, "row", "col"]
    vocab, sketch = spread(tasks, cells, _cms_cells(word_rows.select(*keys, "word").distinct()), count_min_sketch(word_rows, keys))
    return (
        vocab.join(sketch, cells)
        .groupBy(*keys, "word")
        .agg(F.min("cnt").cast("long").alias("n_estimate"))
    )


def heavy_hitters(word_rows: DataFrame, k: int, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """Approximate top k words per chain: checkpoint_dir, rank, word, n_estimate.

    Spark's frequent-items sketch holds at most `tracked` words per chain in each task and after
    each merge. Estimates are never below the true count, nor above it by more than 3.5 / M of the
    chain's words, M being the power of two from `tracked` / 0.75 on.
    """
    top = word_rows.groupBy(*CHAIN).agg(F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("_top"))
    by_count = F.array_sort(F.transform("_top", lambda t: F.struct((-t["count"]).alias("less"), t["item"].alias("word"))))
    return top.select(*CHAIN, F.posexplode(by_count).alias("pos", "_w")).select(
        *CHAIN, (F.col("pos") + 1).cast("long").alias("rank"), "_w.word", (-F.col("_w.less")).alias("n_estimate")
    )
