"""Arrow and numpy helpers for batches of whole texts, used inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


SLICE_BYTES = 8 << 20


class Words(NamedTuple):
    """The words of a batch of texts: text i has the codes from ends[i - 1] to ends[i]."""

    codes: np.ndarray
    ends: np.ndarray
    distinct: pa.Array


def text_slices(batches: Iterable[pa.RecordBatch], most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches whose texts (the second column) hold about `most_bytes` at most, or one longer text.

    Memory that earlier slices used goes back to the system, since idle workers keep it otherwise.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
        groups = np.cumsum(sizes, dtype=np.int64) // most_bytes
        bounds = [*np.flatnonzero(np.diff(groups, prepend=-1)).tolist(), len(batch)]
        for start, end in pairwise(bounds):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def factorize(pieces: pa.ListArray) -> Words:
    """Number the distinct words of each text's list of words; empty words are dropped."""
    flat = pieces.flatten()
    ends = pieces.offsets.to_numpy()[1:].astype(np.int64) - pieces.offsets[0].as_py()
    full = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    if not full.all():
        ends = np.concatenate(([0], np.cumsum(full)))[ends]
        flat = flat.filter(pa.array(full))
    coded = flat.dictionary_encode()
    return Words(coded.indices.to_numpy(), ends, coded.dictionary)


def whole_texts(column: pa.Array) -> pa.Array:
    """Text column of a batch with nulls as empty strings, addressable from offset 0."""
    column = pc.fill_null(column.cast(pa.string()), "")
    return pa.concat_arrays([column])


def split_words(texts: pa.Array) -> pa.ListArray:
    """Cut at runs of ASCII white space; leading or trailing runs leave an empty word."""
    return pc.ascii_split_whitespace(texts)


def raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary array, one string after the other, and where each ends."""
    _, offsets, data = strings.buffers()
    if not len(strings) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(strings), np.int64)
    offsets = np.frombuffer(offsets, np.int32)[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets[1:] - offsets[0]


def gather(values: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate rows `codes` of a ragged array (row i is values[ends[i-1]:ends[i]]).

    Returns the flat values and the end of each gathered row.
    """
    starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
    lengths = (ends - starts)[codes]
    out_ends = np.cumsum(lengths)
    shift = np.repeat(starts[codes] - (out_ends - lengths), lengths)
    return values[np.arange(len(shift)) + shift], out_ends


def shingle_spans(texts: pa.Array, size: int) -> tuple[memoryview, np.ndarray, np.ndarray, np.ndarray]:
    """Byte spans of every `size`-word shingle of each text, repeats included.

    The words of a text are joined by one space; a text of fewer words is one shingle, a text
    without words has none. Returns the joined bytes, each shingle's start and end there, and
    per text the end of its run of shingles.
    """
    pieces = split_words(texts)
    flat = pieces.flatten()
    lengths = pc.binary_length(flat).to_numpy().astype(np.int64)
    full = lengths > 0
    ends = pieces.offsets.to_numpy()[1:].astype(np.int64) - pieces.offsets[0].as_py()
    if not full.all():
        ends = np.concatenate(([0], np.cumsum(full)))[ends]
        flat, lengths = flat.filter(pa.array(full)), lengths[full]
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), flat), " ")
    data = memoryview(joined[0].as_buffer()) if len(flat) else memoryview(b"")
    word_end = np.cumsum(lengths + 1) - 1
    word_start = word_end - lengths
    counts = np.diff(ends, prepend=0)
    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    shingle_ends = np.cumsum(shingles)
    first = np.arange(shingles.sum()) + np.repeat((ends - counts) - (shingle_ends - shingles), shingles)
    last = np.minimum(first + size - 1, np.repeat(ends, shingles) - 1)
    return data, word_start[first], word_end[last], shingle_ends
