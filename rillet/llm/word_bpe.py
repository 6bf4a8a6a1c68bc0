"""Byte-pair encoding with word ends over batches of texts, merged rank by rank in numpy.

The words of a batch are held as one ragged array of symbols. In each pass every word applies its
own lowest-ranked pair wherever it occurs, all words at once, until no word has a pair left.
Each distinct word of a batch is merged once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .words import factorize, gather, raw_bytes, split_words, text_slices, whole_texts

NO_PAIR = np.iinfo(np.int32).max
TABLE_BITS = 18
# Words of printable ASCII and Latin letters need no context for their lower case and composed form,
# and without an apostrophe they split wherever letters, single digits and other characters meet.
PLAIN = 0x250
UNUSUAL = r"[^!-~\x{A1}-\x{12F}\x{131}-\x{24F}]|<\||'"
SPECIAL = 0xFF


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take characters from 256 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class WordBpe:
    """A vocabulary file of a lower-casing BPE tokenizer with word ends, ready for batches."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        # Only the library's normal form and splitting are used, so it needs no vocabulary.
        rules = spec | {"added_tokens": [], "model": spec["model"] | {"vocab": {}, "merges": []}}
        self.library = Tokenizer.from_str(json.dumps(rules))
        vocabulary, merges, end = spec["model"]["vocab"], spec["model"]["merges"], spec["model"]["end_of_word_suffix"]
        self.size = len(vocabulary) + len(spec["added_tokens"])
        self.bytes_of = {c: b for b, c in enumerate(byte_characters())}
        self.inner = np.array([vocabulary[c] for c in byte_characters()], np.int32)
        self.last = np.array([vocabulary[c + end] for c in byte_characters()], np.int32)
        pairs = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        self.fill_table(pairs)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int32)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.kinds = np.array([2 if regex.match(r"\p{N}", chr(c)) else int(bool(regex.match(r"\p{L}", chr(c)))) for c in range(PLAIN)], np.int8)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def fill_table(self, pairs: np.ndarray) -> None:
        """Place every pair in an open-addressed table: at its own place or the next free one."""
        self.table, self.rank_at = np.full(1 << TABLE_BITS, -1), np.full(1 << TABLE_BITS, NO_PAIR)
        left, places = np.arange(len(pairs)), self.place(pairs)
        while len(left):
            free = self.table[places] == -1
            self.table[places[free]] = pairs[left[free]]
            settled = self.table[places] == pairs[left]
            self.rank_at[places[settled]] = left[settled]
            left, places = left[~settled], (places[~settled] + 1) % len(self.table)

    @staticmethod
    def place(pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)).view(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left.astype(np.int64) * self.size + right
        places = self.place(wanted)
        found = self.table[places]
        on = np.flatnonzero((found != wanted) & (found != -1))
        while len(on):
            places[on] = (places[on] + 1) % len(self.table)
            found = self.table[places[on]]
            on = on[(found != wanted[on]) & (found != -1)]
        return self.rank_at[places]

    def unusual_pieces(self, word: str) -> list[bytes]:
        """Pieces of a word whose normal form needs the library, special tokens among them."""
        pieces = []
        for part in self.special_pattern.split(word):
            if part in self.special:
                pieces.append(bytes([SPECIAL]) + self.special[part].to_bytes(4, "little"))
            elif part:
                split = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))
                pieces.extend(bytes(self.bytes_of[c] for c in piece) for piece, _ in split)
        return pieces

    def pieces(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The pieces of every word, one after the other, and where each word's pieces end."""
        odd = pc.match_substring_regex(words, UNUSUAL).to_numpy(zero_copy_only=False)
        data, word_ends = raw_bytes(pc.utf8_lower(pc.if_else(pa.array(odd), "", words)))
        lead = (data & 0xC0) != 0x80
        follow = np.append(data[1:], 0)
        kind = self.kinds[np.where(data < 0x80, data, ((data & 0x1F).astype(np.int16) << 6 | follow & 0x3F) % PLAIN)]
        starts = lead & ((kind == 2) | (kind != np.where(np.append(True, lead[:-1]), np.append(-1, kind[:-1]), np.append([-1, -1], kind)[: len(kind)])))
        starts[word_ends[word_ends < len(data)]] = True
        ends = np.concatenate(([0], np.cumsum(starts)))[word_ends]
        offsets = np.append(np.flatnonzero(starts), len(data)).astype(np.int32)
        found = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        if odd.any():
            own = [self.unusual_pieces(w) for w in words.filter(pa.array(odd)).to_pylist()]
            counts, at = np.diff(ends, prepend=0), np.flatnonzero(odd)
            base = len(found)
            found = pa.concat_arrays([found, pa.array([p for pieces in own for p in pieces], pa.binary())])
            starts = ends - counts
            own_counts = np.array([len(p) for p in own])
            counts[at], starts[at] = own_counts, base + np.cumsum(own_counts) - own_counts
            ends = np.cumsum(counts)
            found = found.take(pa.array(np.arange(counts.sum()) + np.repeat(starts - (ends - counts), counts)))
        return found, ends

    def merge(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of each piece, one after the other, and where each piece's ids end."""
        data, ends = raw_bytes(pieces)
        symbols = self.inner[data]
        symbols[ends - 1] = self.last[data[ends - 1]]
        owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        special = np.flatnonzero(data[ends - np.diff(ends, prepend=0)] == SPECIAL)
        done_ids, done_owner = [], []
        if len(special):
            ids = [int.from_bytes(pieces[int(i)].as_py()[1:], "little") for i in special]
            done_ids.append(np.array(ids, np.int32))
            done_owner.append(special)
            rest = ~np.isin(owner, special)
            symbols, owner = symbols[rest], owner[rest]
        # rank[i] is that of symbols i and i + 1; only pairs beside a merge need a new look.
        rank, fresh = np.full(len(symbols), NO_PAIR), np.arange(len(symbols))
        while len(symbols):
            rank[fresh] = NO_PAIR
            fresh = fresh[(fresh >= 0) & (fresh < len(symbols) - 1)]
            fresh = fresh[owner[fresh] == owner[fresh + 1]]
            rank[fresh] = self.ranks(symbols[fresh], symbols[fresh + 1])
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(symbols)))
            going = lowest < NO_PAIR
            done_ids.append(symbols[~going])
            done_owner.append(owner[~going])
            at = np.flatnonzero((rank == lowest) & going)
            # A pair of equal symbols may overlap the next one: of a run, take every other pair.
            run = np.cumsum(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.searchsorted(run, run)) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            going[at + 1] = False
            at = (np.cumsum(going) - 1)[at]
            symbols, owner, rank = symbols[going], owner[going], rank[going]
            fresh = np.concatenate((at - 1, at))
        if not done_ids:
            return np.zeros(0, np.int32), ends
        owner = np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(done_ids)[order], np.cumsum(np.bincount(owner, minlength=len(ends)))

    def word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of each of these words, one after the other, and where each word's ids end."""
        pieces, ends = self.pieces(words)
        coded = pieces.dictionary_encode()
        ids, id_ends = self.merge(coded.dictionary)
        ids, piece_ends = gather(ids, id_ends, coded.indices.to_numpy())
        return ids, np.concatenate(([0], piece_ends))[ends]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        words = factorize(split_words(texts))
        _, ends = self.word_ids(words.distinct)
        sums = np.concatenate(([0], np.cumsum(np.diff(ends, prepend=0)[words.codes])))
        return np.diff(sums[words.ends], prepend=0)

    def encode(self, texts: pa.Array, step: int = 1000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For `step` texts at a time: their token ids, one text after the other, and where each ends."""
        words = factorize(split_words(texts))
        ids, ends = self.word_ids(words.distinct)
        for first in range(0, len(texts), step):
            start = words.ends[first - 1] if first else 0
            text_ends = words.ends[first : first + step] - start
            text_ids, word_ends = gather(ids, ends, words.codes[start : start + text_ends[-1]])
            yield text_ids, np.concatenate(([0], word_ends))[text_ends]


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    """The vocabulary of a file, loaded once per worker process."""
    return WordBpe(path)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every whole text, without begin or end tokens; null counts as empty.

    `vocabulary` is the path of the tokenizer's file, readable by every executor.
    """

    def count(batches):
        for batch in text_slices(batches):
            texts = whole_texts(batch.column(1))
            columns = [batch.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(word_bpe(vocabulary).count(texts))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
