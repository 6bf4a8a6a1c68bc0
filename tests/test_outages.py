"""Outages of recorded connections, compared with a walk over each run's attempts; all rows are made up for the test."""

from __future__ import annotations

import random
import re

from rillet.operators.outages import feed_outages
from tests.recorded import at


def _walk(connections, lines):
    out = set()
    for run_id in {c[1] for c in connections}:
        attempts = sorted((c for c in connections if c[1] == run_id), key=lambda c: (c[2], c[0]))
        numbers = [
            [int(t) for _, _, line, ended in sorted(x for x in lines if x[0] == c[0]) if ended for t in re.split("[ \n]+", line) if re.fullmatch("[+-]?[0-9]+", t)]
            for c in attempts
        ]
        for i, (conn_id, _, _, closed_at, ended) in enumerate(attempts[:-1]):
            if ended == "refused":
                continue
            nxt = next((j for j in range(i + 1, len(attempts)) if attempts[j][4] != "refused"), None)
            before, after = sum(numbers[: i + 1], []), sum(numbers[i + 1 :], [])
            out.add((conn_id, run_id, closed_at, attempts[nxt][2] if nxt else None, (nxt or len(attempts)) - i - 1,
                     before[-1] if before else None, after[0] if after else None))
    return out


def test_outages_equal_a_walk_over_attempts(spark):
    rng = random.Random(2)
    connections, lines = [], []
    for conn_id in range(120):
        ended = rng.choice(["refused", "refused", "reset", "closed", None])
        opened = rng.randrange(60)
        connections.append((conn_id, rng.randrange(12), at(opened).replace(tzinfo=None), rng.choice([at(opened + 1).replace(tzinfo=None), None]), ended))
        if ended != "refused":
            lines += [(conn_id, n, rng.choice(["", "x", "7", "12 -3", "5 1.5", f"{conn_id}"]), n < 3) for n in range(rng.randrange(5))]
    # A run with one attempt has no outage; a connection without text still has one.
    connections.append((900, 99, at(0).replace(tzinfo=None), None, "reset"))
    rng.shuffle(lines)
    got = feed_outages(
        spark.createDataFrame(connections, "conn_id long, run_id long, opened_at timestamp, closed_at timestamp, ended string"),
        spark.createDataFrame(lines, "conn_id long, line_no long, line string, ended boolean"),
    ).collect()
    want = _walk(connections, lines)
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 20
