"""The conversation trie against brute force, on made-up conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from rillet.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, key string, depth int"


def trie(conversations):
    """The expected rows from {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    out = set()
    for path, ids in members.items():
        under = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in under if not any(len(q) == len(p) + 1 and q[:-1] == p for q in under)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in under if p)
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(path))
        out.add((ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), sum(len(p) == len(path) + 1 for p in under), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_nodes_equal_brute_force(spark, batch_rows):
    rng, conversations = random.Random(batch_rows), {}
    for conv_id in rng.sample(range(-50, 2000), 150):
        conversations[conv_id] = [(rng.choice(("user", "assistant", "")), rng.choice(("hi", "é😀", "", "x" * 300))) for _ in range(rng.choice((0, 1, 2, 3, 6)))]
    conversations |= {i: [("user", "same")] * 2 for i in range(3000, 3060)} | {5000: [("user", str(i)) for i in range(300)]}
    rows = [(c, None if t == 0 else t, role or None, text or None, "k", 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id", "k", 1)], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 3000]], "conv_id long")
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    try:
        got = list(map(tuple, prefix_trie(turns, ids).collect()))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    want = trie(conversations)
    assert len(got) == len(want) and set(got) == want


def test_repeated_rows_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a", "k", 1)] * 2 + [(2, 0, "user", "a", "k", 1)], SCHEMA)
    assert set(map(tuple, prefix_trie(turns).collect())) == trie({1: [("user", "a")] * 2, 2: [("user", "a")]})
    assert prefix_trie(turns.limit(0)).count() == 0
