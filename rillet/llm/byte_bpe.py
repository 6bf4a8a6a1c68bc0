"""Byte-level BPE over a corpus that encodes each distinct word once.

Texts are cut into words no token crosses; a word is a run of white space and the run of other
characters after it. A block of texts keeps its words as positions into a list of distinct words.
Those words are shuffled over the whole corpus by hash, each is encoded once by the library, its ids
go back to every block that uses it, and the block puts its texts together by position.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import factorize, gather, raw_bytes, text_slices, whole_texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The characters that the split pattern counts as white space.
SPACES = r"\t-\r \x85\xa0  -     　"
WORD = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
# A space that follows other white space does not always start a word.
SPACE_RUN = r"[\s\v\x{85}\pZ] "
CUT = b"\xff"
BLOCK_BYTES = 16 << 20
BATCH_DOCS = 500


def split_for_bpe(texts: pa.Array) -> pa.ListArray:
    """Each text as its words, white space included, so that they join to the text's bytes."""
    runs = pc.match_substring_regex(texts, SPACE_RUN).to_numpy(zero_copy_only=False)
    cut = pc.replace_substring(texts.cast(pa.binary()), b" ", CUT + b" ")
    if runs.any():
        slow = [CUT.join(w.encode() for w in WORD.findall(t)) for t in texts.filter(pa.array(runs)).to_pylist()]
        cut = pc.replace_with_mask(cut, pa.array(runs), pa.array(slow, pa.binary()))
    return pc.split_pattern(cut, CUT)


@lru_cache(maxsize=2)
def token_bytes(ranks: str) -> list[bytes]:
    """The bytes of each token id, from a rank file."""
    with open(ranks, "rb") as file:
        table = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, file))
    return [token for _, token in table]


@lru_cache(maxsize=2)
def byte_bpe(ranks: str) -> tiktoken.Encoding:
    """The encoding of a rank file, without special tokens, loaded once per worker process."""
    table = {token: rank for rank, token in enumerate(token_bytes(ranks))}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def word_parts(words: pa.Array, parts: int) -> np.ndarray:
    """A part number for each word that depends on its bytes alone."""
    data, ends = raw_bytes(words)
    starts = np.concatenate(([0], ends[:-1]))
    powers = np.cumprod(np.full(int((ends - starts).max(initial=1)), 0x9E3779B97F4A7C15, np.uint64))
    place = np.arange(len(data)) - np.repeat(starts, ends - starts)
    sums = np.add.reduceat((data + np.uint64(1)) * powers[place], starts) if len(ends) else np.zeros(0, np.uint64)
    return (sums >> np.uint64(32)).astype(np.int64) % parts


def _blocks(docs: DataFrame, parts: int, words: bool) -> DataFrame:
    """Blocks of texts: their distinct words in packets by part, or their ids and word positions.

    A block's distinct words are numbered by part, so packets need no numbers. A block's key is a
    hash of its rows. Both sides read the same blocks as long as `docs` gives its rows in a fixed
    order, as a stored table does; otherwise assembly reports the difference.
    """

    def split(batches):
        for batch in text_slices(batches, BLOCK_BYTES):
            texts = whole_texts(batch.column(1))
            key = xxhash.xxh64(str(batch.column(0).to_pylist()))
            key.update(raw_bytes(texts)[0])
            block = key.intdigest() - (1 << 63)
            found = factorize(split_for_bpe(texts))
            part = word_parts(found.distinct, parts)
            order = np.argsort(part, kind="stable")
            if words:
                bounds = np.searchsorted(part[order], np.arange(parts + 1))
                ordered = found.distinct.take(pa.array(order))
                for n in np.flatnonzero(np.diff(bounds)):
                    packet = CUT.join(ordered.slice(bounds[n], bounds[n + 1] - bounds[n]).to_pylist())
                    yield pa.RecordBatch.from_pydict({"part": [int(n)], "block": [block], "words": [zstandard.compress(packet)]}, packets)
            else:
                number = np.empty(len(order), np.int32)
                number[order] = np.arange(len(order))
                codes = zstandard.compress(number[found.codes].tobytes())
                yield pa.RecordBatch.from_pylist([{"block": block, "doc_ids": batch.column(0).to_pylist(), "ends": found.ends.tolist(), "distinct": len(order), "codes": codes}], positions)

    packets = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("words", pa.binary())])
    positions = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("distinct", pa.int64()), ("codes", pa.binary())])
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(split, "part int, block long, words binary" if words else "block long, doc_ids array<long>, ends array<long>, distinct long, codes binary")


def encode_bytes_bpe(docs: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, ids) of every whole text, as the library encodes it; null counts as empty.

    `ranks` is the path of the rank file, readable by every executor. `docs` must be a stored table.
    """

    def encode(batches):
        encoding, known = byte_bpe(ranks), {}
        for batch in batches:
            for part, block, packet in zip(*(c.to_pylist() for c in batch.columns)):
                words = zstandard.decompress(packet).split(CUT)
                for word in words:
                    if word not in known:
                        known[word] = np.array(encoding.encode_ordinary(word.decode()), np.int32).tobytes()
                ids = [known[word] for word in words]
                sizes = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
                packed = {"block": [block], "part": [part], "sizes": [zstandard.compress(sizes.tobytes())], "ids": [zstandard.compress(b"".join(ids))]}
                yield pa.RecordBatch.from_pydict(packed, coded)

    def assemble(batches):
        for batch in batches:
            for row in batch.to_pylist():
                packets = sorted(row["packets"] or [], key=lambda p: p["part"])
                sizes, ids = (np.frombuffer(b"".join(zstandard.decompress(p[k]) for p in packets), np.int32) for k in ("sizes", "ids"))
                if len(sizes) != row["distinct"]:
                    raise ValueError("a block of texts changed between two reads; store the documents first")
                codes, ends, start = np.frombuffer(zstandard.decompress(row["codes"]), np.int32), np.cumsum(sizes), 0
                for first in range(0, len(row["doc_ids"]), BATCH_DOCS):
                    text_ends = np.array(row["ends"][first : first + BATCH_DOCS])
                    text_ids, word_ends = gather(ids, ends, codes[start : text_ends[-1]])
                    offsets = np.concatenate(([0], word_ends))[np.concatenate(([0], text_ends - start))]
                    lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(text_ids))
                    yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"][first : first + BATCH_DOCS], pa.int64()), lists], ["doc_id", "ids"])
                    start = text_ends[-1]

    coded = pa.schema([("block", pa.int64()), ("part", pa.int32()), ("sizes", pa.binary()), ("ids", pa.binary())])
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # All packets of a part meet in one task, so a word is encoded once.
    encoded = _blocks(docs, parts, words=True).repartition("part").mapInArrow(encode, "block long, part int, sizes binary, ids binary")
    by_block = encoded.groupBy("block").agg(F.collect_set(F.struct("part", "sizes", "ids")).alias("packets"))
    return _blocks(docs, parts, words=False).join(by_block, "block", "left").drop("block").mapInArrow(assemble, "doc_id long, ids array<int>")


def decode_bytes_bpe(encoded: DataFrame, ranks: str) -> DataFrame:
    """`encoded` (doc_id, ids) with each text's bytes in `decoded`, by a join with the token table.

    The table has one row per token of the vocabulary, so every task holds it whole.
    """

    def decode(batches):
        table = pa.array(token_bytes(ranks), pa.binary())
        for batch in batches:
            for first in range(0, len(batch), BATCH_DOCS):
                part = batch.slice(first, BATCH_DOCS)
                ids = part.column(1)
                data, ends = raw_bytes(table.take(ids.flatten()))
                at = ids.offsets.to_numpy().astype(np.int64) - ids.offsets[0].as_py()
                offsets = np.concatenate(([0], ends))[at].astype(np.int32)
                texts = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*part.columns, texts], ["doc_id", "ids", "decoded"])
            pa.default_memory_pool().release_unused()

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")
