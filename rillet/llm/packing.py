"""Best-fit packing of token sequences by a configuration linear program over their lengths.

Only the histogram of lengths, at most one row per possible length, comes to the driver. Lengths
above an eighth of the capacity are grouped into size classes. A configuration says how many
pieces of each class share a sequence; multiplicative weights price the classes that are still
uncovered, and a knapsack dynamic program finds the best configuration at those prices. The amounts
are rounded down, and what is left, small pieces among it, goes where it leaves the least room.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.plans.stored import stored
from .word_bpe import word_bpe
from .words import text_slices, whole_texts

CLASSES = 128
STEPS = 200
STEP = 0.1
PRICE_GROWTH = 8.0
BLOCK_PIECES = 1_000_000
# Text whose tokens are found at once; smaller slices repeat more words and take longer.
SLICE_BYTES = 4 << 20
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def best_configuration(prices: np.ndarray, sizes: np.ndarray, room: int) -> np.ndarray:
    """How many items of each size to take into `room` for the highest total price."""
    best, taken = np.zeros(room + 1), np.full(room + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(room + 1), "right")
    for space in range(int(sizes[0]), room + 1):
        totals = best[space - sizes[: fitting[space]]] + prices[: fitting[space]]
        choice = int(totals.argmax())
        best[space], taken[space] = (totals[choice], choice) if totals[choice] > best[space - 1] else (best[space - 1], -1)
    counts, space = np.zeros(len(sizes), np.int64), room
    while space > 0:
        counts[taken[space]] += taken[space] >= 0
        space -= int(sizes[taken[space]]) if taken[space] >= 0 else 1
    return counts


def fractional_configurations(demand: np.ndarray, sizes: np.ndarray, room: int) -> Counter:
    """Amounts of configurations (item counts by size) that cover `demand` items of each size.

    Every step adds the best configuration at current prices, for a share STEP of the size that it
    covers fastest; prices fall exponentially with the share covered. The sum of all steps is then
    scaled until the size covered most is covered exactly.
    """
    covered, found = np.zeros(len(demand)), Counter()
    for _ in range(STEPS if len(demand) else 0):
        prices = np.exp(PRICE_GROWTH * (covered.min() - covered)) * sizes
        counts = best_configuration(prices, sizes, room)
        used = counts > 0
        amount = float((STEP * demand[used] / counts[used]).min())
        covered[used] += amount * counts[used] / demand[used]
        found[tuple(counts.tolist())] += amount
    return Counter({counts: amount / covered.max() for counts, amount in found.items()})


def size_classes(stock: Counter, room: int) -> list[list[int]]:
    """The lengths above an eighth of the room in at most CLASSES groups of similar counts."""
    lengths = sorted(n for n in stock if 8 * n > room)
    if len(lengths) <= CLASSES:
        return [[n] for n in lengths]
    place = np.cumsum([stock[n] for n in lengths])
    classes: dict[int, list[int]] = {}
    for n, upto in zip(lengths, place):
        classes.setdefault(int((upto - 1) * CLASSES // place[-1]), []).append(n)
    return list(classes.values())


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, Counter]]:
    """Groups of sequences that hold equal lengths: (number of sequences, pieces by length).

    Together the groups hold every piece of the histogram, and none exceeds the capacity.
    """
    stock = Counter(histogram)
    classes = size_classes(stock, capacity)
    demand, sizes = np.array([sum(stock[n] for n in c) for c in classes]), np.array([c[-1] for c in classes])
    groups: list[tuple[int, Counter]] = []
    lengths = sorted(stock)
    for counts, amount in fractional_configurations(demand, sizes, capacity).items():
        left = int(amount)
        while left:
            taken = Counter()
            *first, _ = np.repeat(np.arange(len(counts)), counts)[::-1]
            for at in first:
                taken.update([n for n in reversed(classes[at]) if stock[n] > taken[n]][:1])
            room = capacity - sum(n * k for n, k in taken.items())
            # The last piece is the longest that fits, be it of another class.
            lengths = [n for n in lengths if stock[n]]
            taken.update([n for n in reversed(lengths[: bisect_right(lengths, room)]) if stock[n] > taken[n]][:1])
            if not taken:
                break
            times = min(left, *(stock[n] // k for n, k in taken.items()))
            stock.subtract({n: k * times for n, k in taken.items()})
            groups.append((times, taken))
            left -= times
    return best_fit(groups, +stock, capacity)


def best_fit(groups: list[tuple[int, Counter]], stock: Counter, capacity: int) -> list[tuple[int, Counter]]:
    """Add the pieces of `stock`, longest first, each to the sequences with the least room for it."""
    rooms = sorted((capacity - sum(n * k for n, k in held.items()), i) for i, (_, held) in enumerate(groups))
    for length in sorted(stock, reverse=True):
        count = stock[length]
        while count:
            at = bisect_left(rooms, (length, -1))
            if at == len(rooms):
                each = min(capacity // length, count)
                groups.append((count // each, Counter({length: each})))
                insort(rooms, (capacity - each * length, len(groups) - 1))
                count -= count // each * each
                continue
            room, i = rooms.pop(at)
            times, held = groups[i]
            each = min(room // length, max(1, count // times))
            filled = min(times, count // each)
            if filled < times:
                groups.append((times - filled, held))
                insort(rooms, (room, len(groups) - 1))
            groups[i] = (filled, held + Counter({length: each}))
            insort(rooms, (room - each * length, i))
            count -= filled * each
    return groups


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's token ids plus `end_id`, cut into pieces of at most `capacity` tokens.

    Returns doc_id, piece, start, length and ids_crc32; null text counts as empty.
    """
    end = np.array([end_id], np.uint32).tobytes()

    def cut(batches):
        for batch in text_slices(batches, SLICE_BYTES):
            doc_ids, rows = batch.column(0).to_pylist(), []
            for ids, ends in word_bpe(vocabulary).encode(whole_texts(batch.column(1))):
                data, begin = memoryview(ids.astype(np.uint32).tobytes()), 0
                for until in ends.tolist():
                    doc_id, total = doc_ids[len(rows)], until - begin + 1
                    own = []
                    for piece, start in enumerate(range(0, total, capacity)):
                        length = min(capacity, total - start)
                        crc = zlib.crc32(data[4 * (begin + start) : 4 * min(begin + start + length, until)])
                        own.append((doc_id, piece, start, length, zlib.crc32(end, crc) if start + length == total else crc))
                    rows.append(own)
                    begin = until
            columns = list(zip(*(r for own in rows for r in own)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """`pieces` (a stored table with length, doc_id and piece) with sequence_id and offset.

    The pieces of a sequence lie end to end from offset 0. An empty table gives an empty result.
    """
    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(pieces.count() // BLOCK_PIECES + 1))
    counts = pieces.groupBy("length", block.alias("block")).agg(F.count("*").alias("rows"))
    histogram = {r["length"]: r["rows"] for r in counts.groupBy("length").agg(F.sum("rows").alias("rows")).collect()}
    slots, sequences, ranks = [], 0, Counter()
    for times, held in plan_sequences(histogram, capacity):
        offset = 0
        for length, each in held.items():
            slots.append((length, ranks[length], each, sequences, offset))
            ranks[length] += times * each
            offset += length * each
        sequences += times
    plan = np.array(sorted(slots), np.int64).reshape(-1, 5)

    def place(batches):
        first = plan[:, 0] << 48 | plan[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            length_, from_rank, each, sequence, offset = plan[np.searchsorted(first, length << 48 | rank, "right") - 1].T
            nth = rank - from_rank
            kept = [batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence + nth // each), pa.array(offset + nth % each * length_)], [*names, "sequence_id", "offset"])

    names = pieces.columns
    before = F.sum("rows").over(Window.partitionBy("length").orderBy("block")) - F.col("rows")
    starts = counts.select("length", "block", before.alias("before"))
    place_in_block = F.row_number().over(Window.partitionBy("length", "block").orderBy("doc_id", "piece"))
    numbered = pieces.withColumn("block", block).withColumn("place", place_in_block).join(starts, ["length", "block"])
    ranked = numbered.select(*names, (F.col("before") + F.col("place") - 1).alias("rank"))
    return ranked.mapInArrow(place, f"{PIECES}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack whole documents into few sequences of at most `capacity` tokens.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset. Only documents
    longer than a sequence are cut. `vocabulary` is a file that every executor can read.
    """
    return pack_pieces(stored(cut_documents(docs, vocabulary, capacity, end_id), "pieces"), capacity)
