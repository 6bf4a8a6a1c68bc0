"""Approximate results stay within their stated bounds of the exact ones."""

from __future__ import annotations

import math

import pytest

from rillet import queries as q
from tests.support import duck


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def test_distinct_estimates_within_five_percent(spark, folder):
    exact = {r.checkpoint_dir: r.n_distinct for r in q.distinct_count(spark, folder).collect()}
    est = {r.checkpoint_dir: r.n_estimate for r in q.approx_distinct_count(spark, folder).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[c] - n) <= 0.05 * n for c, n in exact.items())


def test_distinct_estimate_history_within_five_percent(spark, folder):
    exact = {r.batch_id: r.n_distinct for r in q.distinct_history(spark, folder).collect()}
    est = {r.batch_id: r.n_estimate for r in q.approx_distinct_count_history(spark, folder).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[b] - n) <= 0.05 * n for b, n in exact.items())


def test_vocabulary_estimate_within_five_percent(spark, folder):
    totals = q.word_totals(spark, folder)
    exact = {r.checkpoint_dir: r["count"] for r in totals.groupBy("checkpoint_dir").count().collect()}
    est = {r.checkpoint_dir: r.n_estimate for r in q.approx_vocabulary_size(spark, folder).collect()}
    assert all(abs(est[c] - n) <= 0.05 * n for c, n in exact.items())


def test_word_count_estimates_never_below_and_within_bound(spark, folder):
    exact = {(r.checkpoint_dir, r.word): r.n for r in q.word_totals(spark, folder).collect()}
    chain_total: dict[str, int] = {}
    for (c, _), n in exact.items():
        chain_total[c] = chain_total.get(c, 0) + n
    est = {(r.checkpoint_dir, r.word): r.n_estimate for r in q.approx_word_counts(spark, folder).collect()}
    assert est.keys() == exact.keys()
    assert all(n <= est[k] <= n + 0.001 * chain_total[k[0]] for k, n in exact.items())


def test_approximate_top_words_meet_the_rank_bounds(spark, folder):
    exact = {(r.checkpoint_dir, r.word): r.n for r in q.word_totals(spark, folder).collect()}
    rows = q.approx_top_k_words(spark, folder).collect()
    for chain in {c for c, _ in exact}:
        counts = sorted((n for (c, _), n in exact.items() if c == chain), reverse=True)
        total = sum(counts)
        c5 = counts[4] if len(counts) >= 5 else 0
        mine = [r for r in rows if r.checkpoint_dir == chain]
        assert [r.rank for r in mine] == list(range(1, min(5, len(counts)) + 1))
        for r in mine:
            c = exact[(chain, r.word)]
            assert c >= c5 - 0.002 * total and c <= r.n_estimate <= c + 0.001 * total
        must = {w for (c, w), n in exact.items() if c == chain and n > c5 + 0.002 * total}
        assert must <= {r.word for r in mine}


def test_delivery_lag_counts_are_exact_and_percentiles_close(spark, data_dir):
    folder = data_dir / "odd"
    got = {r.batch_id: r for r in q.post_delivery_lag(spark, str(folder)).collect()}
    con = duck(folder)
    rows = con.sql("""
        WITH b AS (SELECT m.batch_id FROM micro_batches m JOIN job_runs r USING (run_id) WHERE r.job = 'top_words'),
        l AS (SELECT batch_id, (epoch_us(received_at) - epoch_us(created_at)) / 1e6 AS lag FROM tweets)
        SELECT b.batch_id, count(l.lag), count(l.lag) FILTER (WHERE l.lag > 60), max(l.lag), list(l.lag ORDER BY l.lag)
        FROM b LEFT JOIN l USING (batch_id) GROUP BY b.batch_id
    """).fetchall()
    assert len(rows) == len(got)
    for batch_id, n, n_late, max_lag, lags in rows:
        r = got[batch_id]
        assert (r.n_posts, r.n_late) == (n, n_late)
        if n == 0:
            assert r.max_lag_s is None and r.p50_lag_s is None
            continue
        assert math.isclose(r.max_lag_s, max_lag)
        lags = [x for x in lags if x is not None]
        for p, value in ((0.5, r.p50_lag_s), (0.95, r.p95_lag_s)):
            below = sum(1 for x in lags if x < value)
            upto = sum(1 for x in lags if x <= value)
            slack = 1 + len(lags) / 10000
            assert below <= p * len(lags) + slack and upto >= p * len(lags) - slack


def test_heavy_hitters_bounds_hold_when_the_sketch_is_full(spark):
    from pyspark.sql import functions as F

    from rillet.operators import sketches

    capacity = 50
    # Words made up for the test: word i occurs about 20000 / (i + 1) times, over two chains.
    rows = [(f"cp{i % 2}", f"w{j}") for j in range(400) for i in range(max(1, 20000 // (j + 1)))]
    df = spark.createDataFrame(rows, "checkpoint_dir string, word string").repartition(8)
    top = sketches.heavy_hitters(df, 5, capacity).collect()
    exact = {(r.checkpoint_dir, r.word): r.n for r in df.groupBy("checkpoint_dir", "word").agg(F.count("*").alias("n")).collect()}
    for chain in ("cp0", "cp1"):
        counts = sorted((n for (c, _), n in exact.items() if c == chain), reverse=True)
        total, c5 = sum(counts), counts[4]
        bound = total * 3.5 / 128
        mine = [r for r in top if r.checkpoint_dir == chain]
        assert len(mine) == 5
        for r in mine:
            c = exact[(chain, r.word)]
            assert c <= r.n_estimate <= c + bound and c >= c5 - 2 * bound
        must = {w for (c, w), n in exact.items() if c == chain and n > c5 + 2 * bound}
        assert must <= {r.word for r in mine}
