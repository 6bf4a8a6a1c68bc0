"""Plan shape of the main queries: built-in expressions only, narrow scans, partial
aggregation before shuffles, and top-k cut before the final shuffle."""

from __future__ import annotations

import re

import pytest

from rillet import queries as q
from tests import recorded as rec


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = [
    q.tokenize, q.parse_long, q.running_distinct, q.distinct_count, q.distinct_history, q.sorted_distinct,
    q.new_numbers_per_batch, q.keyword_filter, q.batch_word_counts, q.running_word_counts, q.top_k_words,
    q.vocabulary_size_history, q.run_summary, q.empty_state, q.approx_distinct_count, q.approx_word_counts,
]


@pytest.mark.parametrize("fn", JVM_ONLY, ids=lambda f: f.__name__)
def test_no_python_in_plan(spark, data_dir, fn):
    p = plan(fn(spark, str(data_dir / "sf0.001")))
    assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_scan_reads_only_needed_columns(spark, data_dir):
    p = plan(q.top_k_words(spark, str(data_dir / "sf0.001")))
    tweets_scan = [line for line in p.splitlines() if "tweets.parquet" in line or "ReadSchema" in line]
    text = "\n".join(tweets_scan)
    for unused in ("hashtags", "place", "user_id", "reply_to_status_id"):
        assert unused not in text


def test_counts_aggregate_partially_before_the_shuffle(spark, data_dir):
    p = plan(q.batch_word_counts(spark, str(data_dir / "sf0.001")))
    assert "partial_count" in p


def test_top_k_is_cut_per_task_before_the_final_shuffle(spark, data_dir):
    p = plan(q.top_k_words(spark, str(data_dir / "sf0.001")))
    assert p.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("fn", [q.running_distinct, q.batch_word_counts, q.sorted_distinct, q.distinct_history],
                         ids=lambda f: f.__name__)
def test_no_single_partition_exchange(spark, data_dir, fn):
    assert "SinglePartition" not in plan(fn(spark, str(data_dir / "sf0.001")))


@pytest.fixture(scope="module")
def posts(tmp_path_factory) -> str:
    """Two runs of one chain and one of another, with a few made-up posts in each of their batches."""
    tables = rec.RecordedFolder(tmp_path_factory.mktemp("posts"))
    tables.write_runs([rec.run(i, "top_words", ["1000", "0", "velmo"], path, 100 * i) for i, path in ((1, "cp/a"), (2, "cp/b"), (3, "cp/a"))])
    batches = [(10 * run + b, run, 100 * run + b) for run in (1, 2, 3) for b in range(3)]
    words = ["velmo tari", "velmo tari tari", "kesu velmo", "tari"]
    tables.deliver(
        micro_batches=[rec.batch(*b) for b in batches],
        tweets=[rec.post(100 * b + i, b, t, text) for b, _, t in batches for i, text in enumerate(words[b % 3 :])],
    )
    return str(tables.root)


WORD_STATE = [q.top_words_state_at_stop, q.approx_word_counts, q.running_word_counts]


@pytest.mark.parametrize("fn", WORD_STATE, ids=lambda f: f.__name__)
def test_word_rows_are_shuffled_without_their_chains_path(spark, posts, fn):
    keys = re.findall(r"Exchange hashpartitioning\((.*?)\), ", plan(fn(spark, posts)))
    assert any("word#" in k for k in keys)
    assert not any("word#" in k and "checkpoint_dir#" in k for k in keys)


@pytest.mark.parametrize("fn", WORD_STATE, ids=lambda f: f.__name__)
def test_more_posts_are_dealt_over_more_tasks(spark, posts, fn, monkeypatch):
    want = sorted(fn(spark, posts).collect())
    monkeypatch.setattr(q, "POSTS_PER_TASK", 3)
    tasks = spark.read.parquet(f"{posts}/tweets.parquet").count() // 3 + 1
    spread = fn(spark, posts)
    assert re.search(rf"hashpartitioning\(batch_id#\d+L, {tasks}\)", plan(spread))
    assert want and sorted(spread.collect()) == want


def test_state_at_stop_counts_words_per_run_at_once(spark, posts):
    p = plan(q.top_words_state_at_stop(spark, posts))
    assert not re.search(r"HashAggregate\(keys=\[[^]]*batch_id#[^]]*word#", p)
