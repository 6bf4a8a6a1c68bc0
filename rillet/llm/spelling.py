"""Spelling variants in a corpus: words one edit apart, each led to its more frequent form.

Every word's deletions and replacements are generated and looked up in Bloom filters of the
vocabulary, one for each word length. Only edits that a filter lets through are moved to a join
with the vocabulary itself, which removes the false ones. A replacement is tried with later letters
only and insertions not at all, since the other word of such a pair finds it from its side.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.plans.stored import stored
from .words import factorize, raw_bytes, split_words, text_slices, whole_texts

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BITS_PER_WORD = 24
# The largest set of filters that is broadcast at once, and the edits that are looked up at once.
FILTER_BYTES = 32 << 20
SLICE_EDITS = 1 << 21


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each run of the letters A-Z, a-z and U+00C0 to U+00FF occurs, lower-cased in A-Z only."""

    def count(batches):
        for batch in text_slices(batches):
            texts = pc.ascii_lower(whole_texts(batch.column(1)))
            data, ends = raw_bytes(texts)
            # In UTF-8 the letters beyond ASCII are the byte C3 and one more.
            accented = data == 0xC3
            letters = (data >= 97) & (data <= 122) | accented
            letters[1:] |= accented[:-1]
            offsets = np.concatenate(([0], ends)).astype(np.int32)
            spaced = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(np.where(letters, data, 32).astype(np.uint8)))
            words = factorize(split_words(spaced))
            counts = np.bincount(words.codes, minlength=len(words.distinct))
            yield pa.RecordBatch.from_arrays([words.distinct, pa.array(counts, pa.int64())], ["word", "n"])

    rows = docs.select(F.lit(0), F.col("text").cast("string")).where("text is not null")
    return rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def code_points(words: list[str]) -> np.ndarray:
    """One row of code points for each of some words of equal length."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint64)


def spell(codes: np.ndarray) -> list[str]:
    """The words of rows of code points."""
    text, size = codes.astype("<u4").tobytes().decode("utf-32-le"), codes.shape[1]
    return [text[i : i + size] for i in range(0, len(text), size)]


def powers(size: int) -> np.ndarray:
    return np.cumprod(np.array([1, *[BASE] * (size - 1)], np.uint64))


def filter_places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit block of each hash and the up to five bits that it has there."""
    mixed = (hashes ^ hashes >> np.uint64(32)) * np.uint64(BASE)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(INVERSE)
    bits = np.zeros_like(mixed)
    for shift in range(0, 30, 6):
        bits |= np.uint64(1) << (mixed >> np.uint64(shift) & np.uint64(63))
    return (mixed >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32), bits


def edits(codes: np.ndarray, letters: np.ndarray, filters: dict[int, np.ndarray]) -> list[tuple[np.ndarray, list[str]]]:
    """(rows, edited words) of words of equal length whose edits may be in the filters."""

    def known(hashes: np.ndarray, size: int) -> np.ndarray:
        at, bits = filter_places(hashes, len(filters[size]))
        return filters[size][at] & bits == bits

    size, found = codes.shape[1], []
    places, steps = np.arange(size), powers(size)
    sums = np.concatenate([np.zeros((len(codes), 1), np.uint64), np.cumsum(codes * steps, axis=1, dtype=np.uint64)], axis=1)
    if size - 1 in filters:
        shorter = sums[:, :-1] + (sums[:, -1:] - sums[:, 1:]) * np.uint64(INVERSE)
        # Of a letter that repeats, taking away any one gives the same word.
        first = np.concatenate([np.ones((len(codes), 1), bool), codes[:, 1:] != codes[:, :-1]], axis=1)
        row, at = np.nonzero(first & known(shorter, size - 1))
        found.append((row, spell(codes[row][places != at[:, None]].reshape(len(row), size - 1))))
    if size in filters:
        changed = sums[:, -1:, None] + (letters - codes[:, :, None]) * steps[:, None]
        row, at, letter = np.nonzero((letters > codes[:, :, None]) & known(changed, size))
        other = codes[row]
        other[np.arange(len(row)), at] = letters[letter]
        found.append((row, spell(other)))
    return found


def build_filters(words: DataFrame, blocks: dict[int, int]) -> dict[int, np.ndarray]:
    """A Bloom filter of `blocks` 64-bit words for each length; tasks make the bits, the driver only lays them out."""

    def place(batches):
        for batch in batches:
            sizes, texts = batch.column(1).to_numpy(), batch.column(0)
            for size in np.unique(sizes).tolist():
                codes = code_points(texts.filter(pa.array(sizes == size)).to_pylist())
                at, bits = filter_places((codes * powers(size)).sum(axis=1, dtype=np.uint64), blocks[size])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), size, np.int32)), pa.array(at.view(np.int64)), pa.array(bits.view(np.int64))], ["size", "block", "bits"])

    placed = words.select("word", "size").mapInArrow(place, "size int, block long, bits long")
    table = placed.groupBy("size", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    sizes, at, bits = (table[c].to_numpy() for c in ("size", "block", "bits"))
    filters = {size: np.zeros(n, np.uint64) for size, n in blocks.items()}
    for size, array in filters.items():
        array[at[sizes == size]] = bits[sizes == size].view(np.uint64)
    return filters


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all pairs of `words` (word, n) that differ by one inserted, deleted or replaced letter, from both sides."""
    words = words.withColumn("size", F.char_length("word"))
    sizes = {r["size"]: r["count"] for r in words.groupBy("size").count().collect()}
    letters = np.array(sorted(ord(r[0]) for r in words.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect() if r[0]), np.uint64)
    rounds: list[dict[int, int]] = [{}]
    for size in sorted(sizes):
        # Beyond FILTER_BYTES a filter only lets more edits through to the join.
        blocks = min(sizes[size] * BITS_PER_WORD // 64 + 1, FILTER_BYTES // 8)
        if 8 * (sum(rounds[-1].values()) + blocks) > FILTER_BYTES:
            rounds.append({})
        rounds[-1][size] = blocks

    def candidates(blocks: dict[int, int]) -> DataFrame:
        filters = words.sparkSession.sparkContext.broadcast(build_filters(words.where(F.col("size").isin(list(blocks))), blocks))

        def probe(batches):
            for batch in batches:
                lengths = batch.column(2).to_numpy()
                for size in np.unique(lengths).tolist():
                    part = batch.filter(pa.array(lengths == size))
                    step = max(SLICE_EDITS // (size * max(len(letters), 1)), 1)
                    for rows in (part.slice(i, step) for i in range(0, len(part), step)):
                        for at, edited in edits(code_points(rows.column(0).to_pylist()), letters, filters.value):
                            yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(at)), rows.column(1).take(pa.array(at)), pa.array(edited, pa.string())], ["word", "n", "near"])

        asked = words.where(F.col("size").isin(sorted({*blocks, *(size + 1 for size in blocks)})))
        return asked.mapInArrow(probe, "word string, n long, near string")

    found = reduce(DataFrame.unionAll, map(candidates, rounds))
    pairs = found.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each word's path along `forms` (word, form), which has no circles. Each pass doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        moved = stored(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        roots = moved.select("word", "root")


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, dominance: int = 2) -> DataFrame:
    """Each word of the corpus with its more frequent form: word, form, root, n, n_near, form_n.

    Words are runs of letters (see `word_counts`) of at least `least_letters` that occur at least
    `least_count` times. `n_near` counts the words one edit away. The most frequent of them, among
    equals the first by code point, is the word's form if it occurs at least `dominance` times as
    often; `root` is where the forms lead in the end, or the word itself. Texts that repeat count each time;
    null and empty texts hold no words, so a table without others gives an empty result.
    """
    words = stored(word_counts(docs).where((F.char_length("word") >= least_letters) & (F.col("n") >= least_count)), "vocabulary")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    joined = words.join(best, "word", "left")
    form_n = F.when(-F.col("best.less") >= dominance * F.col("n"), -F.col("best.less"))
    found = stored(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), form_n.alias("form_n"), F.when(form_n.isNotNull(), F.col("best.near")).alias("form")), "variants")
    roots = last_forms(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
