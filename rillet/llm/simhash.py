"""Near-duplicates by SimHash, with an unequal pigeonhole search over groups of bits.

Two fingerprints that differ in at most d bits differ, in some group of bits, by no more than that
group's threshold, as long as the thresholds plus one add up to d plus one. Bits that tend to
differ together share a group, and the thresholds are dealt out where they cost fewest candidates.
Candidates are compared bit by bit. Only the links that hold a group of neighbours together are
kept, so a large group of copies costs rows in proportion to its size.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.plans.components import connected_components
from rillet.plans.stored import stored
from .words import shingle_spans, text_slices, whole_texts

BITS = 64
SEED = 42
GROUP_COUNTS = (2, 3, 4)
SHIFTS = 16
BUCKET_ROWS = 2048
SMALL_BUCKET = 32
SLICE_BYTES = 2 << 20


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint) of whole texts, the 64 bits as a signed long.

    Texts are lower-cased in A-Z and cut at ASCII white space. A bit is set if it is set in over
    half of the shingles' XXH64 values, repeats included. Null or blank text has fingerprint 0.
    """

    def hashed(batches):
        digest = xxhash.xxh64_intdigest
        for batch in text_slices(batches, SLICE_BYTES):
            data, starts, ends, text_ends = shingle_spans(pa.compute.ascii_lower(whole_texts(batch.column(1))), shingle_words)
            hashes = np.fromiter((digest(data[a:z], SEED) for a, z in zip(starts.tolist(), ends.tolist())), np.uint64, len(starts))
            out, begin = [], 0
            for end in text_ends.tolist():
                ones = np.unpackbits(hashes[begin:end].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
                out.append(np.packbits(2 * ones > end - begin, bitorder="little").view(np.int64)[0])
                begin = end
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(hashed, "doc_id long, fingerprint long")


def _sampled_differences(distinct: DataFrame, groups: dict[int, list[np.ndarray]] | None = None) -> np.ndarray:
    """Statistics over differences between every fingerprint and SHIFTS others of its batch.

    Without groups: how often each two bits differ together. With groups: for each number of groups
    and each group, how often it has 0, 1, ... differing bits. Sums of small arrays, one per batch.
    """

    def count(batches):
        for batch in batches:
            values = np.random.default_rng(0).permutation(batch.column(0).to_numpy())
            total = 0
            for shift in range(1, SHIFTS + 1):
                bits = np.unpackbits((values ^ np.roll(values, shift)).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                if groups is None:
                    own = bits.T.astype(np.float32) @ bits.astype(np.float32)
                else:
                    own = np.array([np.bincount(bits[:, g].sum(axis=1), minlength=BITS + 1) for n in groups for g in groups[n]])
                total = total + own.astype(np.int64)
            flat = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["place", "n"])

    sums = distinct.select("fingerprint").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    return np.array([r["n"] for r in sums.orderBy("place").collect()])


def group_bits(together: np.ndarray, groups: int) -> list[np.ndarray]:
    """Cut the bits into groups of equal size, each grown from a bit by those that differ with it."""
    own = np.maximum(np.diag(together), 1)
    tie = together / np.sqrt(np.outer(own, own))
    left, out = list(range(BITS)), []
    for n in range(groups, 0, -1):
        group = [left.pop(0)]
        while len(group) < (len(left) + len(group)) / n:
            group.append(left.pop(int(tie[np.ix_(left, group)].sum(axis=1).argmax())))
        out.append(np.array(sorted(group)))
    return out


def allot_thresholds(costs: np.ndarray, budget: int) -> tuple[float, list[int]]:
    """Thresholds (-1: group unused) with thresholds + 1 adding up to `budget`, at least total cost.

    costs[g][k] is the cost of threshold k - 1 in group g. Dynamic program over groups.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for k in range(budget - spent + 1):
                option = (cost + row[k], [*chosen, k - 1])
                if spent + k not in step or option < step[spent + k]:
                    step[spent + k] = option
        best = step
    return best[budget]


def choose_search(distinct: DataFrame, rows: int, distance: int) -> list[tuple[np.ndarray, int]]:
    """Groups of bits and their thresholds with the fewest expected probes and candidates."""
    if not rows:
        return []
    together = _sampled_differences(distinct).reshape(BITS, BITS)
    groups = {n: group_bits(together, n) for n in GROUP_COUNTS}
    counts = iter(_sampled_differences(distinct, groups).reshape(-1, BITS + 1))
    plans = []
    for n, parts in groups.items():
        costs = np.zeros((n, distance + 2))
        for g, part in enumerate(parts):
            seen = next(counts)
            near = np.cumsum(seen[: distance + 1]) / max(seen.sum(), 1)
            balls = np.array([len(list(flips(part, k))) for k in range(distance + 1)])
            # A probe is a row to shuffle; a candidate is only compared.
            costs[g, 1:] = rows * balls + 0.05 * rows * rows * np.maximum(near, balls / 2.0 ** len(part))
        plans.append((*allot_thresholds(costs, distance + 1), n))
    _, thresholds, n = min(plans)
    return [(part, t) for part, t in zip(groups[n], thresholds) if t >= 0]


def flips(bits: np.ndarray, most: int):
    """Masks of at most `most` of these bits, as signed longs."""
    for k in range(most + 1):
        for chosen in combinations(bits.tolist(), k):
            mask = sum(1 << b for b in chosen)
            yield mask - (1 << BITS) if mask >> (BITS - 1) else mask


def links_in_bucket(members: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all of these fingerprints that are connected by steps of `distance` bits."""
    links, left = [], members
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count((left ^ at).view(np.uint64)) <= distance
            queue.extend(left[near])
            links.extend((int(at), int(b)) for b in left[near])
            left = left[~near]
    return links


def fingerprint_links(distinct: DataFrame, rows: int, distance: int) -> DataFrame:
    """(a, b): links between distinct fingerprints that connect all within `distance` bits."""

    def compare(batches):
        for batch in batches:
            lists = batch.column(0)
            values, ends = lists.flatten().to_numpy(), lists.offsets.to_numpy()[1:] - lists.offsets[0].as_py()
            sizes = np.diff(ends, prepend=0)
            owner = np.repeat(np.arange(len(ends)), sizes)
            found = [np.zeros((0, 2), np.int64)]
            small = np.flatnonzero(sizes[owner] <= SMALL_BUCKET)
            for shift in range(1, int(min(sizes.max(initial=0), SMALL_BUCKET))):
                a, b = small[:-shift], small[shift:]
                same = owner[a] == owner[b]
                a, b = values[a[same]], values[b[same]]
                near = np.bitwise_count((a ^ b).view(np.uint64)) <= distance
                found.append(np.stack([a[near], b[near]], axis=1))
            for i in np.flatnonzero(sizes > SMALL_BUCKET):
                found.append(np.array(links_in_bucket(values[ends[i] - sizes[i] : ends[i]], distance), np.int64).reshape(-1, 2))
            links = np.concatenate(found)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    probes = [
        F.struct(F.lit(g).alias("part"), F.col("fingerprint").bitwiseXOR(F.lit(flip)).bitwiseAND(F.lit(mask)).alias("value"))
        for g, (bits, threshold) in enumerate(choose_search(distinct, rows, distance))
        for mask in [sum(1 << b for b in bits.tolist()) - ((1 << BITS) if BITS - 1 in bits else 0)]
        for flip in flips(bits, threshold)
    ]
    if not probes:
        return distinct.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    placed = distinct.select("fingerprint", F.explode(F.array(*probes)).alias("at")).select("fingerprint", "at.part", "at.value")
    sizes = placed.groupBy("part", "value").agg(F.count("*").alias("size"))
    # A large bucket is cut into blocks, and every two of its blocks meet in a cell of their own.
    large = sizes.where(F.col("size") > BUCKET_ROWS).withColumn("blocks", F.ceil(F.col("size") / BUCKET_ROWS))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(F.col("blocks") - 1, F.lit(0).cast("long"))))
    cells = (
        placed.join(large, ["part", "value"], "left")
        .select("fingerprint", "part", "value", F.coalesce(own, F.lit(0)).alias("own"), other.alias("other"))
        .groupBy("part", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    return cells.where(F.size("members") > 1).select("members").mapInArrow(compare, "a long, b long")


def simhash_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id): which documents are near-duplicates of each other.

    Fingerprints are linked at `distance` or fewer differing bits; component_id is the smallest
    doc_id reachable over links, the document's own included. Rows that repeat a doc_id stay as
    they are; a null doc_id belongs to its component but never names it. Empty tables give no rows.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    components = connected_components(fingerprint_links(distinct, distinct.count(), distance))
    placed = distinct.join(components, distinct.fingerprint == components.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    named = placed.join(placed.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
    return prints.join(named.select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")
