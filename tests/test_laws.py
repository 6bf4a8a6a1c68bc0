"""Laws that tie the queries together, checked on the recorded tables with odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rillet import queries as q


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


def test_every_token_is_valid_or_rejected_exactly_once(spark, folder):
    key = ["line_id", "batch_id", "pos", "token"]
    tokens = q.tokenize(spark, folder)
    valid = q.valid_long_filter(spark, folder).select(*key)
    rejected = q.rejected_tokens(spark, folder).select(*key)
    assert tokens.count() == valid.count() + rejected.count()
    assert valid.intersect(rejected).count() == 0


def test_batch_word_counts_sum_to_the_words_of_each_batch(spark, folder):
    sums = {r.batch_id: r.s for r in q.batch_word_counts(spark, folder).groupBy("batch_id").agg(F.sum("n").alias("s")).collect()}
    words = {r.batch_id: r.n_words for r in q.matching_posts_per_batch(spark, folder).collect()}
    assert {b: n for b, n in words.items() if n} == sums


def test_new_numbers_add_up_to_the_reported_count(spark, folder):
    hist = {r.batch_id: r.n_distinct for r in q.distinct_history(spark, folder).collect()}
    new = {r.batch_id: (r.n_new, r.n_seen) for r in q.new_numbers_per_batch(spark, folder).collect()}
    batches = q.distinct_history(spark, folder).select("batch_id", "checkpoint_dir", "batch_time").collect()
    running: dict[str, int] = {}
    for b in sorted(batches, key=lambda r: (r.checkpoint_dir, r.batch_time, r.batch_id)):
        running[b.checkpoint_dir] = running.get(b.checkpoint_dir, 0) + new[b.batch_id][0]
        assert running[b.checkpoint_dir] == hist[b.batch_id]


def test_distinct_count_equals_the_distinct_set(spark, folder):
    counts = {r.checkpoint_dir: r.n_distinct for r in q.distinct_count(spark, folder).collect()}
    sets = {r.checkpoint_dir: r["count"] for r in q.running_distinct(spark, folder).groupBy("checkpoint_dir").count().collect()}
    assert {c: n for c, n in counts.items() if n} == sets
    positions = q.sorted_distinct(spark, folder).groupBy("checkpoint_dir").agg(F.max("position").alias("m")).collect()
    assert {r.checkpoint_dir: r.m for r in positions} == sets


def test_counting_posts_once_never_exceeds_counting_deliveries(spark, folder):
    once = q.exactly_once_word_counts(spark, folder).withColumnRenamed("n", "once")
    every = q.word_totals(spark, folder).select("checkpoint_dir", "word", "n")
    joined = once.join(every, ["checkpoint_dir", "word"], "left")
    assert joined.where(F.col("n").isNull() | (F.col("once") > F.col("n"))).count() == 0


def test_vocabulary_history_never_decreases(spark, folder):
    hist = {r.batch_id: (r.n_words, r.n_distinct_words) for r in q.vocabulary_size_history(spark, folder).collect()}
    batches = q.top_words_history(spark, folder).select("batch_id", "checkpoint_dir").distinct().collect()
    chain_of = {r.batch_id: r.checkpoint_dir for r in batches}
    last: dict[str, tuple[int, int]] = {}
    # Batch ids are ordered like batch times, so id order is the order within each chain.
    for b in sorted(hist):
        c = chain_of[b]
        prev = last.get(c, (0, 0))
        assert hist[b][0] >= prev[0] and hist[b][1] >= prev[1]
        last[c] = hist[b]
