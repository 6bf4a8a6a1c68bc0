"""Passages that repeat across documents, exactly or with small edits, by collinear chaining.

Every run of SEED_WORDS words is a seed. Seeds are dealt into buckets by hash, packed so that they
take few bytes on the way. A seed that several documents share links each of them to the first one,
so a passage in many documents costs one link for each. Since that one may hold only a part of the passage,
a seed also links to the first document in which a whole passage from there on is the same. The matches of two
documents are chained in order with a Fenwick tree, where longer gaps cost more. Chains with unlike text on
both sides of every match are chance; the others are aligned word by word.
"""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.plans.id_sketch import split_by_ids
from rillet.plans.stored import stored
from .words import factorize, split_words, text_slices, whole_texts

SEED_WORDS = 5
GAP_COST = 0.1
FLANK = 48
RANGE_WORDS = 64
ALIGN_ROWS = 200
# Text whose seeds are found at once: they take some 20 times as much memory.
SLICE_BYTES = 2 << 20
WORD = re.compile(r"[^ \t-\r]+")
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# Words on each side of a seed of which one bit each is compared, and how many bits have to be equal.
SIDE_WORDS, LIKE_WORDS = 8, 7


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, lower-cased in A-Z, and where each text's words end."""
    words = factorize(split_words(pc.ascii_lower(texts)))
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words.distinct.to_pylist()], np.uint64)
    return hashes[words.codes] if len(hashes) else np.zeros(0, np.uint64), words.ends


def hash_seeds(words: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the SEED_WORDS words from each place on."""
    seeds = np.zeros(max(len(words) - SEED_WORDS + 1, 0), np.uint64)
    for i in range(SEED_WORDS):
        seeds = seeds * FACTOR + words[i : i + len(seeds)]
    seeds = (seeds ^ seeds >> np.uint64(32)) * FACTOR
    return seeds ^ seeds >> np.uint64(32)


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """16 bits of a hash of the `size` words from each place on; 0 where fewer are left."""
    count = len(words)
    powers = np.cumprod(np.append(np.uint64(1), np.full(count, FACTOR)))
    sums = np.append(np.uint64(0), np.cumsum(words * powers[:-1]))
    windows = np.zeros(count, np.uint16)
    if count >= size:
        whole = (sums[size:] - sums[:-size]) * np.cumprod(np.append(np.uint64(1), np.full(count - size, INVERSE)))
        whole = (whole ^ whole >> np.uint64(32)) * FACTOR
        windows[: count - size + 1] = (whole >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
    return windows


def surroundings(words: np.ndarray) -> np.ndarray:
    """One bit of each of the SIDE_WORDS words before a seed and after it, for each place."""
    bits = np.pad((words >> np.uint64(60) & np.uint64(1)).astype(np.uint16), (SIDE_WORDS, SIDE_WORDS + SEED_WORDS))
    found = np.zeros(len(words), np.uint16)
    for i in range(SIDE_WORDS):
        found |= bits[i : i + len(words)] << np.uint16(i)
        found |= bits[i + SIDE_WORDS + SEED_WORDS :][: len(words)] << np.uint16(i + SIDE_WORDS)
    return found


def pack(values: np.ndarray) -> bytes:
    """The first byte of every value, then the second ones and so on: bytes that hardly vary compress to nothing."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def unpack(packed: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    width = np.dtype(kind).itemsize
    return [np.ascontiguousarray(np.frombuffer(v.as_buffer(), np.uint8).reshape(width, -1).T).view(kind)[:, 0] for v in packed]


def packed_seeds(docs: DataFrame, least_words: int, buckets: int) -> DataFrame:
    """(bucket, seeds, doc_ids, places, sides, windows) of texts that are long enough to hold a passage; ids as differences.

    Of two neighbouring seeds the one with the larger hash is left out, which is the same one in equal texts.
    """

    def find(batches):
        for batch in text_slices(batches, SLICE_BYTES):
            hashes, ends = word_hashes(whole_texts(batch.column(1)))
            lengths = np.diff(ends, prepend=0)
            text, seeds = np.repeat(np.arange(len(ends)), lengths), hash_seeds(hashes)
            within = (text[: len(seeds)] == text[len(text) - len(seeds) :]) & (lengths[text[: len(seeds)]] >= least_words)
            inside = np.flatnonzero(within & (seeds <= np.append(seeds[1:], seeds[-1:])))
            bucket = (seeds[inside] % np.uint64(1 << 16) % np.uint64(buckets)).astype(np.uint16)
            order = np.argsort(bucket, kind="stable")
            at, bucket = inside[order], bucket[order]
            doc_ids, places = batch.column(0).to_numpy()[text[at]], (at - (ends - lengths)[text[at]]).astype(np.int32)
            sides = surroundings(hashes)[at]
            windows = np.where(places + least_words <= lengths[text[at]], hash_windows(hashes, least_words)[at], np.uint16(0))
            bounds = [*np.flatnonzero(np.diff(bucket.astype(np.int64), prepend=-1)).tolist(), len(at)]
            parts = [slice(*b) for b in pairwise(bounds)]
            columns = [
                pa.array([int(bucket[p.start]) for p in parts], pa.int32()), pa.array([pack(seeds[at[p]] >> np.uint64(16)) for p in parts], pa.binary()),
                pa.array([pack(np.diff(doc_ids[p], prepend=0)) for p in parts], pa.binary()), pa.array([pack(places[p]) for p in parts], pa.binary()),
                pa.array([pack(sides[p]) for p in parts], pa.binary()), pa.array([pack(windows[p]) for p in parts], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "seeds", "doc_ids", "places", "sides", "windows"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null and text is not null")
    return rows.mapInArrow(find, "bucket int, seeds binary, doc_ids binary, places binary, sides binary, windows binary")


def first_holders(keys: np.ndarray, doc_ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each row, a row of the first document with its key, or -1 if that is its own or the only one.

    All places in the later document count, so that each copy of a passage is found. Where one word
    goes on and on, its equal seeds are matched in turn with those of the source's first such run.
    """
    sources = np.full(len(keys), -1)
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    shared = order[np.append(same, False) | np.append(False, same)]
    if not len(shared):
        return sources
    shared = shared[np.lexsort((places[shared], doc_ids[shared], keys[shared]))]
    keys, doc_ids, places = keys[shared], doc_ids[shared], places[shared]
    new_key = np.append(True, np.diff(keys) != 0)
    new_doc = new_key | np.append(True, np.diff(doc_ids) != 0)
    # Rows that repeat a doc_id have the same places again.
    kept = new_doc | np.append(True, np.diff(places) != 0)
    shared, new_key, new_doc, doc_ids, places = shared[kept], new_key[kept], new_doc[kept], doc_ids[kept], places[kept]
    first = np.flatnonzero(new_key)[np.cumsum(new_key) - 1]
    heads = np.flatnonzero(new_doc | np.append(True, np.diff(places) != 1))
    run = np.searchsorted(heads, np.arange(len(places)), "right") - 1
    lengths = np.diff(heads, append=len(places))
    turn = (np.arange(len(places)) - heads[run]) % lengths[run[first]]
    later = doc_ids != doc_ids[first]
    sources[shared[later]] = shared[(first + turn)[later]]
    return sources


def link_seeds(seeds: np.ndarray, doc_ids: np.ndarray, places: np.ndarray, sides: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, ...]:
    """(doc_id, source_id, place, first_place, like) of each seed that an earlier document also has.

    `like` tells whether nearly all words on one side of the seed may be equal too.
    """
    sources = first_holders(seeds, doc_ids, places)
    whole = np.flatnonzero(windows)
    further = np.full(len(seeds), -1)
    found = first_holders(seeds[whole] << np.uint64(16) | windows[whole], doc_ids[whole], places[whole])
    further[whole[found >= 0]] = whole[found[found >= 0]]
    further[(further >= 0) & (doc_ids[further] == doc_ids[sources])] = -1
    own = np.concatenate([np.flatnonzero(sources >= 0), np.flatnonzero(further >= 0)])
    others = np.concatenate([sources[sources >= 0], further[further >= 0]])
    equal = np.unpackbits((~(sides[own] ^ sides[others])).view(np.uint8).reshape(-1, 2), axis=1).reshape(-1, 2, SIDE_WORDS).sum(axis=2)
    return doc_ids[own], doc_ids[others], places[own], places[others], (equal >= LIKE_WORDS).any(axis=1)


def seed_links(docs: DataFrame, least_words: int) -> DataFrame:
    """(doc_id, source_id, place, first_place, like): seeds of each document and where the first document with them has them."""

    def link(table: pa.Table) -> pa.Table:
        ids = [np.cumsum(d) for d in unpack(table["doc_ids"], np.int64)]
        columns = unpack(table["seeds"], np.uint64), ids, unpack(table["places"], np.int32), unpack(table["sides"], np.uint16), unpack(table["windows"], np.uint16)
        return pa.table(dict(zip(names, link_seeds(*map(np.concatenate, columns)))))

    names = ["doc_id", "source_id", "place", "first_place", "like"]
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    # Some MB of text for each bucket, and enough buckets for all tasks of a small corpus.
    buckets = min(max(size >> 24, min(size >> 20, 1000)) + 1, 1 << 16)
    return packed_seeds(docs, least_words, buckets).groupBy("bucket").applyInArrow(link, "doc_id long, source_id long, place int, first_place int, like boolean")


def chain_matches(places: np.ndarray, firsts: np.ndarray, like: np.ndarray) -> list[list[tuple[int, int]]]:
    """Chains of matches that ascend in both texts, each as (place, place in the first text) steps.

    A chain needs one match that is `like` its source in the words around it, too.

    Neighbouring matches at one distance form a run. The best chain up to a run is looked up in a
    Fenwick tree of prefix maxima over places in the first text; gap costs are linear, so a run's
    own part of them is added when it enters the tree.
    """
    order = np.argsort(places)
    places, firsts, like = places[order], firsts[order], like[order]
    heads = np.flatnonzero(np.diff(places - firsts, prepend=np.iinfo(np.int64).min // 2))
    tails = np.append(heads[1:], len(places)) - 1
    rank = np.argsort(np.argsort(firsts[heads])) + 1
    alike = np.logical_or.reduceat(like, heads)
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(heads) + 1)
    scores, before = [], []
    for i, (head, tail, at) in enumerate(zip(heads.tolist(), tails.tolist(), rank.tolist())):
        best, k = (-np.inf, -1), at - 1
        while k > 0:
            best, k = max(best, tree[k]), k & (k - 1)
        gain = best[0] - GAP_COST * float(places[head] + firsts[head])
        scores.append(float(places[tail] - places[head]) + SEED_WORDS + max(gain, 0.0))
        before.append(best[1] if gain > 0 else -1)
        entry, k = (scores[i] + GAP_COST * float(places[tail] + firsts[tail]), i), at
        while k < len(tree):
            tree[k], k = max(tree[k], entry), k + (k & -k)
    chains, used = [], set()
    for i in sorted(range(len(heads)), key=lambda i: -scores[i]):
        steps, found = [], False
        while i >= 0 and i not in used:
            used.add(i)
            found |= bool(alike[i])
            steps += [(int(places[e]), int(firsts[e])) for e in dict.fromkeys((tails[i], heads[i]))]
            i = before[i]
        if found:
            chains.append(steps[::-1])
    return chains


def align_chain(words: np.ndarray, others: np.ndarray, steps: list[tuple[int, int]]) -> np.ndarray:
    """For each word, 1 if it equals its partner along the chain, else 0.

    The distance between partners is that of the nearest steps; where two steps differ in it, the
    change comes where most words between them match.
    """

    def equal(start: int, end: int, shift: int) -> np.ndarray:
        at = np.arange(start, end) + shift
        inside = (at >= 0) & (at < len(others))
        return inside & (words[start:end] == others[np.where(inside, at, 0)])

    parts = [equal(0, steps[0][0], steps[0][1] - steps[0][0])]
    for (a, b), (c, d) in zip(steps, steps[1:]):
        left, right = equal(a, c, b - a), equal(a, c, d - c)
        total = np.concatenate(([0], np.cumsum(left))) + np.concatenate((np.cumsum(right[::-1])[::-1], [0]))
        cut = int(total.argmax())
        parts += [left[:cut], right[cut:]]
    a, b = steps[-1]
    return np.concatenate([*parts, equal(a, len(words), b - a)]).astype(np.int64)


def similar_spans(equal: np.ndarray, least_words: int, similarity: float) -> list[tuple[int, int]]:
    """Separate spans of at least `least_words` words of which a share `similarity` is equal.

    Each is the longest such stretch without the ends where most words differ, since those are text
    of its own. As a passage's outermost words may be edited too, a span that is a little short takes
    in up to SEED_WORDS - 1 words on each side.
    """
    spans, todo = [], [(0, len(equal))]
    # At the least share, what equal words add and others take away is even.
    worth = np.where(equal > 0, 1 - similarity, -similarity)
    while todo:
        start, end = todo.pop()
        if end - start < least_words:
            continue
        sums = np.concatenate(([0], np.cumsum(worth[start:end])))
        # The longest stretch up to each place starts at the first sum that is no larger.
        firsts = np.searchsorted(-np.minimum.accumulate(sums), -sums - 1e-6)
        last = int((np.arange(len(sums)) - firsts).argmax())
        low, high = start + int(firsts[last]), start + last
        if high - low < least_words:
            continue
        sums = np.concatenate(([0], np.cumsum(2 * equal[low:high] - 1)))
        gain = sums - np.minimum.accumulate(sums)
        last = len(gain) - 1 - int(gain[::-1].argmax())
        low, high = low + int(sums[: last + 1].argmin()), low + last
        short, most = max(least_words - (high - low), 0), SEED_WORDS - 1
        places = [low - i for i in range(max(short - most, 0), min(short, most) + 1) if start <= low - i and high + short - i <= end]
        first = max(places, key=lambda i: equal[i : i + high - low + short].sum(), default=None)
        if first is not None and worth[first : first + high - low + short].sum() > -1e-6:
            low, high = first, first + high - low + short
            spans.append((low, high))
        todo += [(start, low), (high, end)]
    return sorted(spans)


def _slices(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """(id, low, high, later, first, words): word hashes of the asked ranges of each text, and whether a later or the first document's are meant."""

    def cut(batches):
        for batch in text_slices(batches, SLICE_BYTES):
            hashes, ends = word_hashes(whole_texts(batch.column(1)))
            out = {"id": [], "low": [], "high": [], "later": [], "first": [], "words": []}
            for doc_id, asked, start, end in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), np.concatenate(([0], ends[:-1])), ends):
                for r in asked:
                    out["id"].append(doc_id)
                    for name in ("low", "high", "later", "first"):
                        out[name].append(r[name])
                    out["words"].append(hashes[start + r["low"] : min(start + r["high"], end)].astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_pydict(out, pa.schema([("id", pa.int64()), ("low", pa.int32()), ("high", pa.int32()), ("later", pa.bool_()), ("first", pa.bool_()), ("words", pa.binary())]))

    # Ranges end at multiples of RANGE_WORDS, so a text has few different ones however often it is asked for.
    asked = ranges.groupBy("id").agg(F.collect_set(F.struct("low", "high", "later", "first")).alias("ranges"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
    return texts.join(asked, "id").select("id", "text", "ranges").mapInArrow(cut, "id long, low int, high int, later boolean, first boolean, words binary")


def repeated_passages(docs: DataFrame, least_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """(doc_id, first_word, end_word, equal_words, source_id): passages an earlier document also has.

    Words are cut at ASCII white space and compared in lower case; places count from 0. A passage has
    at least `least_words` words, and a share `similarity` of them equals the source in order. Of
    documents that share a passage the one with the smallest doc_id is the source and has no row for
    it. Null ids and null, empty or shorter texts have no rows; rows that repeat a doc_id are one
    document.
    """

    def chain(batches):
        for batch in batches:
            rows, lists = [], batch.column(2)
            places, firsts, like = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in lists.flatten().flatten())
            ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            for doc_id, source_id, start, end in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), ends, ends[1:]):
                for steps in chain_matches(places[start:end], firsts[start:end], like[start:end] > 0):
                    (a, b), (c, d) = steps[0], steps[-1]
                    low, source_low = (max(x - FLANK, 0) // RANGE_WORDS * RANGE_WORDS for x in (a, b))
                    high, source_high = (-(-(x + SEED_WORDS + FLANK) // RANGE_WORDS) * RANGE_WORDS for x in (c, d))
                    rows.append((doc_id, source_id, low, high, source_low, source_high, [x for s in steps for x in s]))
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, chain_types)], chain_names)

    def align(batches):
        for batch in (b.slice(i, ALIGN_ROWS) for b in batches for i in range(0, len(b), ALIGN_ROWS)):
            out = {"doc_id": [], "first_word": [], "end_word": [], "equal_words": [], "source_id": []}
            for row in batch.to_pylist():
                words, others = (np.frombuffer(row[k], np.uint32) for k in ("words", "source_words"))
                steps = [(a - row["low"], b - row["source_low"]) for a, b in zip(row["steps"][::2], row["steps"][1::2])]
                equal = align_chain(words, others, steps)
                for start, end in similar_spans(equal, least_words, similarity):
                    found = (row["doc_id"], row["low"] + start, row["low"] + end, int(equal[start:end].sum()), row["source_id"])
                    for column, value in zip(out.values(), found):
                        column.append(value)
            yield pa.RecordBatch.from_pydict(out, pa.schema([("doc_id", pa.int64()), ("first_word", pa.int32()), ("end_word", pa.int32()), ("equal_words", pa.int32()), ("source_id", pa.int64())]))

    chain_names = ["doc_id", "source_id", "low", "high", "source_low", "source_high", "steps"]
    chain_types = [pa.int64(), pa.int64(), *[pa.int32()] * 4, pa.list_(pa.int32())]
    matches = seed_links(docs, least_words).groupBy("doc_id", "source_id").agg(F.collect_list(F.struct("place", "first_place", "like")).alias("matches"), F.bool_or("like").alias("like"))
    chains = stored(
        matches.where("like").drop("like").mapInArrow(chain, "doc_id long, source_id long, low int, high int, source_low int, source_high int, steps array<int>"), "chains"
    )
    yes, no = F.lit(True), F.lit(False)
    own = chains.select(F.col("doc_id").alias("id"), "low", "high", yes.alias("later"), no.alias("first"))
    ranges = own.union(chains.select("source_id", "source_low", "source_high", no, yes)).groupBy("id", "low", "high")
    slices = stored(_slices(docs, ranges.agg(F.bool_or("later").alias("later"), F.bool_or("first").alias("first"))).distinct(), "slices")
    own_words = slices.where("later").select(F.col("id").alias("doc_id"), "low", "high", "words")
    source_words = slices.where("first").select("id", "low", "high", "words").toDF("source_id", "source_low", "source_high", "source_words")
    both = chains.join(own_words, ["doc_id", "low", "high"]).join(source_words, ["source_id", "source_low", "source_high"])
    return both.select("doc_id", "source_id", "low", "source_low", "steps", "words", "source_words").mapInArrow(
        align, "doc_id long, first_word int, end_word int, equal_words int, source_id long"
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """`docs` without the words of `passages`; the rest of each text stays as it is.

    Documents without passages are unchanged; those with no word left are dropped.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([without_spans(t, s) if s else t for t, s in zip(texts.to_pylist(), spans.to_pylist())], pa.string())

    spans = passages.groupBy("doc_id").agg(F.collect_set(F.struct("first_word", "end_word")).alias("spans"))
    # Most texts have no passage and are not moved.
    docs, whole = split_by_ids(docs, "doc_id", passages.select("doc_id"))
    rows = docs.select(F.col("doc_id").cast("long").alias("key"), F.struct("*").alias("row"))
    joined = rows.join(spans, rows.key == spans.doc_id, "left").select("row", "spans", cut("row.text", "spans").alias("text"))
    cleaned = joined.where("spans is null or text <> ''").select(F.col("row").withField("text", F.col("text")).alias("row")).select("row.*")
    return cleaned.union(whole)


def without_spans(text: str, spans: list[dict]) -> str:
    """The text without these spans of words and the white space after each; empty if no word is left."""
    words = [m.start() for m in WORD.finditer(text)]
    kept, at = [], 0
    for first, end in sorted((s["first_word"], s["end_word"]) for s in spans):
        if at < len(words):
            kept.append(text[words[at] if at else 0 : words[first]] if first > at else "")
            at = max(at, end)
    rest = "".join(kept) + (text[words[at] :] if at < len(words) else "")
    return rest if WORD.search(rest) else ""
