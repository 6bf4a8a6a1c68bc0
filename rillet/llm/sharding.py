"""Shards of near-equal bytes by histogram sort, in DataFrame operations only.

Rows are ordered by a 63-bit key. The boundaries between shards are found by counting the exact
bytes below candidate keys and refining the candidates around each target; then the rows move once.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.plans.stored import stored

KEY_LIMIT = 1 << 63
OWN_BITS = 24
PROBES = 1024
BLOCK_BYTES = 128 << 20


def _interval(key: Column, intervals: list[tuple[int, int]]) -> Column:
    """Index of the interval that holds the key; null outside all of them."""
    found = F.lit(None).cast("int")
    for i, (low, high) in enumerate(intervals):
        found = F.when((key >= low) & (key <= high - 1), i).otherwise(found)
    return found


def find_splitters(keys: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys where shards 1, 2, ... begin, so that each shard's bytes are within tolerance.

    `keys` has key and size. Each pass counts the bytes between at most PROBES candidates per
    open boundary; only those counts come to the driver. A boundary is closed when the bytes below
    it miss the target by no more than `tolerance` of a shard, or when one row lies between.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    targets = [total * i / shards for i in range(1, shards)]
    splitters: dict[int, int] = {}
    open_at = {i: (0, KEY_LIMIT, 0) for i in range(shards - 1)} if total else {}
    while open_at:
        intervals = sorted({(low, high) for low, high, _ in open_at.values()})
        steps = [-(-(high - low) // PROBES) for low, high in intervals]
        at = _interval(F.col("key"), intervals)
        part = F.coalesce(*[F.when(F.col("at") == i, F.expr(f"(key - {low}L) div {step}L")) for i, ((low, _), step) in enumerate(zip(intervals, steps))])
        counts = keys.withColumn("at", at).where("at is not null").groupBy("at", part.alias("part")).agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
        sizes = {(r["at"], r["part"]): r["size"] for r in counts}
        rows = {(r["at"], r["part"]): r["rows"] for r in counts}
        for i, (low, high, below) in list(open_at.items()):
            k = intervals.index((low, high))
            sums = [below]
            for j in range(-(-(high - low) // steps[k])):
                sums.append(sums[-1] + sizes.get((k, j), 0))
            best = min(range(len(sums)), key=lambda j: abs(sums[j] - targets[i]))
            j = next((j for j, (_, up_to) in enumerate(pairwise(sums)) if up_to > targets[i]), 0)
            if steps[k] == 1 or rows.get((k, j), 0) <= 1 or abs(sums[best] - targets[i]) <= tolerance * total / shards:
                splitters[i] = min(low + best * steps[k], high)
                del open_at[i]
            else:
                open_at[i] = (low + j * steps[k], min(low + (j + 1) * steps[k], high), sums[j])
    return [splitters[i] for i in sorted(splitters)]


def at_group_edges(keys: DataFrame, splitters: list[int], most_bytes: float) -> list[int]:
    """`splitters` moved to the nearer edge of the group of equal texts that they cut, unless it has over `most_bytes`."""
    cut = sorted({s >> OWN_BITS for s in splitters if s % (1 << OWN_BITS)})
    if not cut:
        return splitters
    group = F.shiftright("key", OWN_BITS)
    below = [F.sum(F.when(F.col("key") <= s - 1, F.col("size")).otherwise(0)).alias(f"below{i}") for i, s in enumerate(splitters)]
    sizes = {r["group"]: r for r in keys.where(group.isin(cut)).groupBy(group.alias("group")).agg(F.sum("size").alias("size"), *below).collect()}
    moved = []
    for i, s in enumerate(splitters):
        found = sizes.get(s >> OWN_BITS)
        if s % (1 << OWN_BITS) and found and found["size"] <= most_bytes:
            s = (s >> OWN_BITS) + (2 * found[f"below{i}"] > found["size"]) << OWN_BITS
        moved.append(s)
    return moved


def shard_by_bytes(docs: DataFrame, shards: int = 16, tolerance: float = 0.001) -> DataFrame:
    """Every row of `docs` with its place: row (a struct of all columns), size, shard, slot.

    size is the text's UTF-8 bytes plus 1, so null and empty texts count as 1. Equal texts have
    neighbouring keys and stay together unless their group has over a hundredth of a shard's bytes. Slots number a
    shard's rows from 0 without gaps; rows that repeat get slots of their own.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    own = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - OWN_BITS)
    key = F.shiftrightunsigned(F.xxhash64(text), 1 + OWN_BITS) * (1 << OWN_BITS) + own
    rows = docs.select(F.struct("*").alias("row"), (F.octet_length(text) + 1).cast("long").alias("size"), key.alias("key"))
    keys = stored(rows.select("key", "size"), "shard-keys")
    splitters = find_splitters(keys, shards, tolerance)
    total = keys.agg(F.sum("size")).first()[0] or 0
    splitters = at_group_edges(keys, splitters, total / shards / 100)
    blocks = total // (shards * BLOCK_BYTES) + 1

    def placed(frame: DataFrame) -> DataFrame:
        shard = F.lit(len(splitters))
        for i in reversed(range(len(splitters))):
            shard = F.when(F.col("key") <= splitters[i] - 1, i).otherwise(shard)
        return frame.withColumns({"shard": shard.cast("int"), "block": F.pmod(F.xxhash64("key"), F.lit(blocks))})

    counts = placed(keys).groupBy("shard", "block").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("block")) - F.col("rows")
    starts = counts.select("shard", "block", before.alias("start"))
    numbered = placed(rows).withColumn("place", F.row_number().over(Window.partitionBy("shard", "block").orderBy("key")))
    return numbered.join(starts, ["shard", "block"]).select("row", "size", "shard", (F.col("start") + F.col("place") - 1).alias("slot"))
