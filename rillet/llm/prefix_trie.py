"""The trie of conversations that begin alike, built from vertical bitmaps.

Conversations are cut into shards by ranges of their ids. Within a shard every (position, turn)
has a bitmap of the conversations with that turn there; a node's bitmap and those of the next position
give its children by intersection, depth first. What the shards say of one node is added up. A second walk brings
totals over subtrees to their tops: each node is credited to its first conversation, and every node
sums what its conversations were credited with further down, so no pass per level is needed.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.plans.stored import stored

TOP = bytes(16)


class Node(NamedTuple):
    path: bytes
    parent: bytes | None
    depth: int
    members: int
    ends: int


def bits(bitmap: int) -> Iterator[int]:
    """The places of the bits that are set, in order."""
    while bitmap:
        low = bitmap & -bitmap
        yield low.bit_length() - 1
        bitmap ^= low


def walk(conversations: list[list[bytes]]) -> Iterator[Node]:
    """Every distinct beginning of some conversations (lists of turn keys), with bitmaps of those that have it and that end there."""
    postings: defaultdict[tuple[int, bytes | None], int] = defaultdict(int)
    for i, turns in enumerate(conversations):
        for at, turn in enumerate([*turns, None]):
            postings[at, turn] |= 1 << i
    todo = [(TOP, None, 0, (1 << len(conversations)) - 1)]
    while todo:
        path, parent, depth, members = todo.pop()
        ends = members & postings.get((depth, None), 0)
        yield Node(path, parent, depth, members, ends)
        rest = members ^ ends
        while rest:
            turn = conversations[next(bits(rest))][depth]
            child = rest & postings[depth, turn]
            rest ^= child
            todo.append((xxhash.xxh3_128_digest(path + turn), path, depth + 1, child))


def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by conversation (the first column), cut between conversations about once in each batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        ids = batch.column(0).to_numpy()
        cut = int(np.searchsorted(ids, ids[-1]))
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def local_nodes(batches):
    """Each shard's nodes: how many of its conversations have them, the first of these, and the ids of those that end there."""
    for rows in shards(batches):
        turns: dict[int, list[bytes]] = {}
        chars: dict[bytes, int] = {}
        for conv_id, turn, length in zip(*(rows[c].to_pylist() for c in ("conv_id", "key", "value"))):
            own = turns.setdefault(conv_id, [])
            if turn is not None:
                own.append(turn)
                chars[turn] = length
        ids, keys, out = list(turns), list(turns.values()), []
        for node in walk(keys):
            first = next(bits(node.members))
            length = chars[keys[first][node.depth - 1]] if node.depth else 0
            ends = ",".join(str(ids[i]) for i in bits(node.ends))
            out.append((node.path, node.parent, node.depth, ids[first], node.members.bit_count(), node.ends.bit_count(), length, ends))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), LOCAL.types)], schema=LOCAL)


LOCAL = pa.schema([
    ("path", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
    ("n_convs", pa.int64()), ("n_ends", pa.int64()), ("chars", pa.int64()), ("ends", pa.string()),
])
MERGED = "path binary, parent binary, depth long, conv_id long, n_convs long, n_ends long, chars long, ends_sha256 string"


def merge_nodes(batches):
    """One row for each run of rows of one node, sorted by conversation. Ids are hashed as they pass and never held together."""
    names, node, digest = [f.split()[0] for f in MERGED.split(", ")], None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            ends = row.pop("ends").encode()
            if node and node["path"] == row["path"]:
                digest.update(b"," + ends if node["n_ends"] and ends else ends)
                node["n_convs"] += row["n_convs"]
                node["n_ends"] += row["n_ends"]
            else:
                if node:
                    done.append(node | {"ends_sha256": digest.hexdigest()})
                node, digest = row, hashlib.sha256(ends)
        yield pa.RecordBatch.from_pylist(done, MERGED_SCHEMA)
    if node:
        yield pa.RecordBatch.from_pylist([node | {"ends_sha256": digest.hexdigest()}], MERGED_SCHEMA)


MERGED_SCHEMA = pa.schema([*(f for f in LOCAL if f.name != "ends"), ("ends_sha256", pa.string())])


def local_totals(batches):
    """Each shard's part of a node's children, leaves and repeated characters below, from the nodes credited to its conversations."""
    for rows in shards(batches):
        turns: dict[int, list[bytes]] = {}
        credits: dict[int, dict[int, int]] = {}
        known: defaultdict[int, int] = defaultdict(int)
        leaves = 0
        for conv_id, turn, depth, value, leaf in zip(*(rows[c].to_pylist() for c in ("conv_id", "key", "depth", "value", "leaf"))):
            own = turns.setdefault(conv_id, [])
            at = len(turns) - 1
            if turn is not None:
                own.append(turn)
            elif depth is not None:
                known[depth] |= 1 << at
                leaves |= leaf << at
                if value:
                    credits.setdefault(at, {})[depth] = value
        # What a conversation is credited with from each depth on.
        below: defaultdict[int, dict[int, int]] = defaultdict(dict)
        for at, own in credits.items():
            total = 0
            for depth in range(max(own), -1, -1):
                total += own.get(depth, 0)
                below[depth][at] = total
        paying = {depth: sum(1 << at for at in own) for depth, own in below.items()}
        out = []
        for node in walk(list(turns.values())):
            saved = sum(below[node.depth][i] for i in bits(node.members & paying.get(node.depth, 0)))
            out.append((node.path, (node.members & known[node.depth + 1]).bit_count(), (node.members & leaves).bit_count(), saved))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), [pa.binary(), *[pa.int64()] * 3])], ["path", "n_children", "n_leaves", "saved"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    `turns` has conv_id, turn, role and text. A conversation's turns are ordered by `turn`, null
    first; rows with equal `turn` follow each other in a fixed order and all count. Null roles and
    texts are empty ones, rows without conv_id belong to no conversation. `conversations` (conv_id) may name
    conversations without turns. Returns conv_id, the smallest with this beginning; depth, its
    turns; parent_conv_id; n_convs; n_children; n_leaves and saved_chars, the characters of repeated last
    turns, over the subtree; ends_sha256, the digest of the ids that end here in order, joined by commas. An
    empty table gives an empty result. The turns of one conversation, as 16 bytes each, fit into a task.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    key = F.substring(F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    none = {"turn": "long", "key": "binary", "depth": "long", "value": "long", "leaf": "int"}

    def rows(frame: DataFrame, **columns) -> DataFrame:
        return frame.select(F.col("conv_id").cast("long").alias("conv_id"), *[columns.get(c, F.lit(None)).cast(t).alias(c) for c, t in none.items()])

    keyed = rows(turns, turn=F.col("turn"), key=key, value=F.char_length(text))
    if conversations is not None:
        keyed = keyed.union(rows(conversations.distinct()))
    keyed = stored(keyed.where("conv_id is not null"), "turns")

    def sharded(frame: DataFrame) -> DataFrame:
        return frame.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "key", "depth")

    local = sharded(keyed).mapInArrow(local_nodes, "path binary, parent binary, depth long, conv_id long, n_convs long, n_ends long, chars long, ends string")
    nodes = stored(local.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(merge_nodes, MERGED), "nodes")
    credited = rows(nodes, depth=F.col("depth"), value=(F.col("n_convs") - 1) * F.col("chars"), leaf=F.col("n_convs") == F.col("n_ends"))
    parts = sharded(keyed.union(credited)).mapInArrow(local_totals, "path binary, n_children long, n_leaves long, saved long")
    totals = parts.groupBy("path").agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved")])
    above = nodes.select(F.col("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(totals, "path").join(above, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_chars"), "ends_sha256"
    )
