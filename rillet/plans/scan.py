"""Running results along a chain's batches, computed so that a long chain is not one task.

A running sum or running top-k over a window partitioned by chain would put every batch of the
busiest chain into one task. Both helpers here split a chain into time blocks instead: they
compute a small summary per block, an exclusive prefix over the blocks (one row, or k rows, per
block), and then the running result inside each block starting from that prefix.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.plans.chains import BATCH_ORDER


def spread(tasks: int, keys: list[str], *tables: DataFrame) -> list[DataFrame]:
    """The tables dealt alike over `tasks` partitions by `keys`, ready to be joined; as they are for one task."""
    return [t.repartition(tasks, *keys) if tasks > 1 else t for t in tables]


def running_sum(
    df: DataFrame, keys: list[str], values: list[str], order: Iterable[str] = BATCH_ORDER, block: str = "block"
) -> DataFrame:
    """Add `running_<v>` columns: the sum of `v` over rows of the same keys up to and including
    this one in `order`. `df` has one row per (keys, order) and a `block` column that is
    monotone in `order`.
    """
    order = list(order)
    totals = df.groupBy(*keys, block).agg(*[F.sum(v).alias(v) for v in values])
    before = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, block, *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_offset_{v}") for v in values]
    )
    upto = Window.partitionBy(*keys, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inner = df.select("*", *[F.sum(v).over(upto).alias(f"_inner_{v}") for v in values])
    joined = inner.join(offsets, [*keys, block])
    return joined.select(
        *df.columns,
        *[(F.col(f"_inner_{v}") + F.col(f"_offset_{v}")).cast("long").alias(f"running_{v}") for v in values],
    )


def _top(state: dict[str, int], k: int) -> list[tuple[str, int]]:
    """The k best (word, n) pairs: n descending, then word ascending by code point."""
    return sorted(state.items(), key=lambda wn: (-wn[1], wn[0]))[:k]


def running_top_k(
    changed: DataFrame, batches: DataFrame, keys: list[str], k: int, initial: DataFrame | None = None
) -> DataFrame:
    """Top k words after every batch of each chain, from the running totals that changed.

    `changed` has keys, batch_time, batch_id, block, word, n: a word's running total in each
    batch where it changed. `batches` has keys, batch_time, batch_id, block for every batch,
    idle ones included. Returns keys, batch_id, is_empty, rank, word, n: k rows per batch, or
    one row with is_empty true and null rank, word and n while the chain has no word yet.

    Totals only grow, so the list after a batch is the top k of the previous list merged with
    that batch's top k changed totals, and merging top-k lists is associative. The batch
    candidates are cut to k in Spark; then each block's merged list (k rows) and an exclusive
    prefix over blocks are computed, and each block is folded batch by batch from its prefix.
    `initial` (keys, word, n), when given, is the list each chain starts from, e.g. a published
    list that a stream resumes from.
    """
    by_batch = Window.partitionBy(*keys, "batch_id").orderBy(F.desc("n"), F.asc("word"))
    cand = changed.withColumn("_r", F.row_number().over(by_batch)).where(F.col("_r") <= k).drop("_r")

    by_block = Window.partitionBy(*keys, "block").orderBy(F.desc("n"), F.asc("word"))
    summary = (
        cand.groupBy(*keys, "block", "word")
        .agg(F.max("n").alias("n"))
        .withColumn("_r", F.row_number().over(by_block))
        .where(F.col("_r") <= k)
        .drop("_r")
    )
    if initial is not None:
        # The starting list comes before every block; a null block marks it.
        start = F.lit(None).cast("long")
        summary = summary.unionByName(initial.select(*keys, start.alias("block"), "word", F.col("n").cast("long")))
    blocks = batches.select(*keys, "block").distinct()
    prefix_in = summary.select(*keys, "block", "word", "n").unionByName(
        blocks.select(*keys, "block", F.lit(None).cast("string").alias("word"), F.lit(None).cast("long").alias("n"))
    )
    key_fields = [f for f in batches.schema.fields if f.name in keys]
    prefix_schema = T.StructType(
        [*key_fields, T.StructField("block", T.LongType()),
         T.StructField("word", T.StringType()), T.StructField("n", T.LongType())]
    )

    def prefix_fold(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        state: dict[str, int] = {}
        key_values = [pdf[c].iloc[0] for c in keys]
        start = pdf[pdf["block"].isna() & pdf["word"].notna()]
        state = {w: int(n) for w, n in zip(start["word"], start["n"])}
        for blk, rows in pdf[pdf["block"].notna()].sort_values("block").groupby("block", sort=True):
            for w, n in _top(state, k):
                out.append((*key_values, int(blk), w, n))
            for w, n in zip(rows["word"], rows["n"]):
                if w is not None and not pd.isna(n):
                    state[w] = max(state.get(w, 0), int(n))
            state = dict(_top(state, k))
        return pd.DataFrame(out, columns=[*keys, "block", "word", "n"])

    prefix = prefix_in.groupBy(*keys).applyInPandas(prefix_fold, prefix_schema)

    no_time = F.lit(None).cast("long")
    none_id = F.lit(None).cast("long")
    rows = (
        batches.select(*keys, "block", F.lit(0).alias("kind"), F.unix_micros("batch_time").alias("batch_time"), "batch_id",
                       F.lit(None).cast("string").alias("word"), none_id.alias("n"))
        .unionByName(cand.select(*keys, "block", F.lit(1).alias("kind"), F.unix_micros("batch_time").alias("batch_time"), "batch_id", "word",
                                 F.col("n").cast("long").alias("n")))
        .unionByName(prefix.select(*keys, "block", F.lit(2).alias("kind"), no_time.alias("batch_time"),
                                   none_id.alias("batch_id"), "word", "n"))
    )
    out_schema = T.StructType(
        [*key_fields, T.StructField("batch_id", T.LongType()), T.StructField("is_empty", T.BooleanType()),
         T.StructField("rank", T.LongType()), T.StructField("word", T.StringType()),
         T.StructField("n", T.LongType())]
    )

    def block_fold(pdf: pd.DataFrame) -> pd.DataFrame:
        key_values = [pdf[c].iloc[0] for c in keys]
        start = pdf[pdf["kind"] == 2]
        state = {w: int(n) for w, n in zip(start["word"], start["n"])}
        cands: dict[int, list[tuple[str, int]]] = {}
        c = pdf[pdf["kind"] == 1]
        for b, w, n in zip(c["batch_id"], c["word"], c["n"]):
            cands.setdefault(int(b), []).append((w, int(n)))
        marks = pdf[pdf["kind"] == 0].sort_values(["batch_time", "batch_id"])
        out = []
        for b in marks["batch_id"]:
            b = int(b)
            for w, n in cands.get(b, ()):
                if n > state.get(w, 0):
                    state[w] = n
            top = _top(state, k)
            state = dict(top)
            if not top:
                out.append((*key_values, b, True, None, None, None))
            for r, (w, n) in enumerate(top, start=1):
                out.append((*key_values, b, False, r, w, n))
        res = pd.DataFrame(out, columns=[*keys, "batch_id", "is_empty", "rank", "word", "n"])
        return res.astype({"rank": "Int64", "n": "Int64"})

    return rows.groupBy(*keys, "block").applyInPandas(block_fold, out_schema)
