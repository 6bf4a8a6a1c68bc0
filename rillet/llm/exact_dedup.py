"""Exact duplicates, found through minimal perfect hashes over digests already on record.

A history of distinct digests is cut into buckets by digest prefix. Each bucket is one row: a
minimal perfect hash, and per slot the full digest, the document that stays and the number of
copies. A digest is a repeat only if all of its bytes equal those in its slot; digests that are in
no slot are grouped among themselves.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.plans.stored import stored
from .words import text_slices, whole_texts

BUCKET_DIGESTS = 20_000
DIGEST_BYTES = 32
GROUPS = "digest binary, keep_id long, copies long, known boolean"
BUCKETS = "bucket long, sizes array<int>, bits binary, digests binary, keep_ids array<long>, copies array<long>"


def text_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, digest): SHA-256 of each whole text after lower-casing A-Z only; null counts as empty."""

    def digest(batches):
        for batch in text_slices(batches):
            texts = pc.ascii_lower(whole_texts(batch.column(1)))
            digests = [hashlib.sha256(t.as_buffer()).digest() for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary())], ["doc_id", "digest"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(digest, "doc_id long, digest binary")


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = keys[:, 0] + np.uint64(level) * (keys[:, 1] | np.uint64(1))
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return (mixed % np.uint64(size)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Level sizes and bits of a minimal perfect hash of distinct keys (rows of two 64-bit words).

    On each level the keys that have a place to themselves set its bit; the others go on to the
    next level. A key's slot is the number of bits set before its own.
    """
    sizes, bits, left = [], [np.zeros(0, bool)], keys
    while len(left):
        size = 2 * len(left)
        places = _places(left, len(sizes), size)
        alone = np.bincount(places, minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        left = left[~alone[places]]
    return sizes, np.concatenate(bits)


def hash_slots(keys: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The slot of each key, or -1. A key that was not hashed may get any slot."""
    slots, left, base = np.full(len(keys), -1), np.arange(len(keys)), 0
    before = np.cumsum(bits) - 1
    for level, size in enumerate(sizes):
        places = base + _places(keys[left], level, size)
        hit = bits[places]
        slots[left[hit]] = before[places[hit]]
        left, base = left[~hit], base + size
    return slots


def _bytes_table(digests) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint8).reshape(-1, DIGEST_BYTES)


def _keys(table: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(table).view(np.uint64)[:, 1:3]


def _bucketed(groups: DataFrame, buckets: int) -> DataFrame:
    bucket = F.pmod(F.conv(F.substring(F.hex("digest"), 1, 12), 16, 10).cast("long"), F.lit(buckets))
    return groups.groupBy(bucket.alias("bucket")).agg(F.collect_list(F.struct("digest", "keep_id", "copies")).alias("rows"))


def build_index(groups: DataFrame, buckets: int) -> DataFrame:
    """One row per bucket of distinct digests; `groups` has digest, keep_id and copies."""

    def build(batches):
        for batch in batches:
            out = []
            for bucket, rows in zip(*(c.to_pylist() for c in batch.columns)):
                table = _bytes_table(r["digest"] for r in rows)
                sizes, bits = perfect_hash(_keys(table))
                order = np.argsort(hash_slots(_keys(table), sizes, bits))
                out.append({
                    "bucket": bucket, "sizes": sizes, "bits": np.packbits(bits).tobytes(), "digests": table[order].tobytes(),
                    "keep_ids": [rows[i]["keep_id"] for i in order], "copies": [rows[i]["copies"] for i in order],
                })
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([
        ("bucket", pa.int64()), ("sizes", pa.list_(pa.int32())), ("bits", pa.binary()), ("digests", pa.binary()),
        ("keep_ids", pa.list_(pa.int64())), ("copies", pa.list_(pa.int64())),
    ])
    return _bucketed(groups, buckets).mapInArrow(build, BUCKETS)


def look_up(groups: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """`groups` with `known`: whether the index holds the very same digest, whose keep_id they take then."""

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                asked, table = row["rows"], _bytes_table(r["digest"] for r in row["rows"])
                keep, member = [r["keep_id"] for r in asked], [False] * len(asked)
                if row["sizes"]:
                    bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(row["sizes"])).astype(bool)
                    slots = hash_slots(_keys(table), row["sizes"], bits)
                    known = _bytes_table([row["digests"]])
                    for i in np.flatnonzero((slots >= 0) & (known[slots] == table).all(axis=1)):
                        keep[i], member[i] = row["keep_ids"][slots[i]], True
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["digest"] for r in asked], pa.binary()), pa.array(keep, pa.int64()), pa.array([r["copies"] for r in asked], pa.int64()), pa.array(member)],
                    ["digest", "keep_id", "copies", "known"],
                )

    return _bucketed(groups, buckets).join(index, "bucket", "left").mapInArrow(search, GROUPS)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which document stays for each text: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. The largest doc_id
    of a group stays. The newer half of the id range is the history, so its choice stands for all
    older copies. A null doc_id stays only in a group without other ids; rows that repeat a doc_id
    and its text count as copies and share one decision. An empty table gives an empty result.
    """
    digests = stored(text_digests(docs), "digests")
    rows, low, high = digests.agg(F.count("*"), F.min("doc_id"), F.max("doc_id")).first()
    buckets = rows // BUCKET_DIGESTS + 1
    recent = F.coalesce(F.col("doc_id") >= ((low or 0) + (high or 0)) // 2, F.lit(False))

    def grouped(part: DataFrame) -> DataFrame:
        return part.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies"))

    history = stored(grouped(digests.where(recent)), "history")
    found = stored(look_up(grouped(digests.where(~recent)), build_index(history, buckets), buckets), "found")
    # Copies of a digest on record are added to its slot; the others are groups of their own.
    added = found.where("known").select("digest", F.col("copies").alias("added"))
    on_record = history.join(added, "digest", "left").select("digest", "keep_id", (F.col("copies") + F.coalesce("added", F.lit(0))).alias("group_size"))
    groups = on_record.union(found.where("not known").select("digest", "keep_id", "copies"))
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )
