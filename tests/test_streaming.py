"""The streaming jobs: exact per-batch reports, restarts that resume the checkpoint, and
agreement with the table form of each job on the same recorded input."""

from __future__ import annotations

import uuid

import pytest

from rillet import queries as q
from rillet.plans.chains import DISTINCT_NUMBERS, chain_batches, keyword_batches
from rillet.sources.tables import Tables
from rillet.streaming import jobs
from rillet.streaming.io import stream_table
from tests.recorded import RecordedFolder, batch, line, post, run

REPLAY = {"availableNow": True}

# A dirty number feed made up for the test: blank lines, repeats, a word, signs, leading
# zeros and a decimal; the run stops after batch 4 and a second run resumes the same chain.
FEED = [
    (0, "\n"),
    (1, "0\n0\n1\n\n"),
    (2, "1\n2 x 3\n\n"),
    (3, "\n"),
    (4, "+3 003 -4 1.5\n"),
]
AFTER_RESTART = [(5, "2 9\n")]
EXPECTED_COUNTS = [0, 2, 4, 4, 5, 6]


def _number_folder(tmp_path, idle_last: bool = False) -> RecordedFolder:
    rec = RecordedFolder(tmp_path / "recorded")
    rec.write_runs([
        run(1, DISTINCT_NUMBERS, ["localhost", "9999", "1000", "0"], "cp/a", 0),
        run(2, DISTINCT_NUMBERS, ["localhost", "9999", "1000", "0"], "cp/a", 100),
    ])
    return rec


def _start_numbers(spark, rec: RecordedFolder, out: str) -> jobs.Job:
    return jobs.start_distinct_numbers_job(
        stream_table(spark, str(rec.root), "feed_lines", 1), stream_table(spark, str(rec.root), "micro_batches", 1),
        Tables(spark, str(rec.root)).job_runs, out, REPLAY,
    )


def test_distinct_numbers_job_reports_every_batch_and_resumes_after_restart(spark, tmp_path):
    rec = _number_folder(tmp_path)
    rec.deliver(feed_lines=[line(10 + b, b, b, v) for b, v in FEED[:2]],
                micro_batches=[batch(b, 1, b) for b, _ in FEED[:2]])
    rec.deliver(feed_lines=[line(10 + b, b, b, v) for b, v in FEED[2:]],
                micro_batches=[batch(b, 1, b) for b, _ in FEED[2:]])
    out = str(tmp_path / "out")
    _start_numbers(spark, rec, out).await_all()
    first = jobs.distinct_report(spark, out).orderBy("batch_id").collect()
    assert [r.n_distinct for r in first] == EXPECTED_COUNTS[:5]
    assert [r.is_empty for r in first] == [True, False, False, False, False]

    # The second run of the chain: its first batch repeats the previous run's last line.
    rec.deliver(feed_lines=[line(14, 5, 200, FEED[-1][1]), line(15, 5, 200, AFTER_RESTART[0][1])],
                micro_batches=[batch(5, 2, 200)])
    _start_numbers(spark, rec, out).await_all()
    report = jobs.distinct_report(spark, out).orderBy("batch_id").collect()
    assert [r.n_distinct for r in report] == EXPECTED_COUNTS
    numbers = {(r.number, r.first_batch_id) for r in jobs.new_numbers(spark, out).collect()}
    assert numbers == {(0, 1), (1, 1), (2, 2), (3, 2), (-4, 4), (9, 5)}
    rejected = sorted(r.token for r in spark.read.parquet(f"{out}/rejected").collect())
    assert rejected == ["1.5", "1.5", "x"]

    table = {r.batch_id: r.n_distinct for r in q.distinct_history(spark, str(rec.root)).collect()}
    assert table == {r.batch_id: r.n_distinct for r in report}


def test_distinct_numbers_job_counts_batches_that_arrive_while_it_runs(spark, tmp_path):
    rec = _number_folder(tmp_path)
    rec.deliver(feed_lines=[line(1, 0, 0, "1 2")], micro_batches=[batch(0, 1, 0)])
    out = str(tmp_path / "out")
    job = jobs.start_distinct_numbers_job(
        stream_table(spark, str(rec.root), "feed_lines", 1), stream_table(spark, str(rec.root), "micro_batches", 1),
        Tables(spark, str(rec.root)).job_runs, out, {"processingTime": "1 second"},
    )
    try:
        for query in job.queries:
            query.processAllAvailable()
        rec.deliver(feed_lines=[line(2, 1, 1, "3 4")], micro_batches=[batch(1, 1, 1)])
        for query in job.queries:
            query.processAllAvailable()
    finally:
        job.stop()
    assert {(r.batch_id, r.n_distinct) for r in jobs.distinct_report(spark, out).collect()} == {(0, 2), (1, 4)}


def test_distinct_numbers_job_corrects_reports_when_records_and_log_arrive_apart(spark, tmp_path):
    rec = _number_folder(tmp_path)
    # All batches are logged at once; then the records of the last come first. Batch 3 has no log entry.
    rec.deliver(feed_lines=[line(3, 2, 2, "7 8")], micro_batches=[batch(b, 1, b) for b in range(3)])
    rec.deliver(feed_lines=[line(4, 3, 3, "9")])
    rec.deliver(feed_lines=[line(2, 1, 1, "7 5 x")])
    out = str(tmp_path / "out")
    _start_numbers(spark, rec, out).await_all()
    assert {(r.batch_id, r.n_distinct, r.is_empty) for r in jobs.distinct_report(spark, out).collect()} == {(0, 0, True), (1, 2, False), (2, 3, False)}
    assert {(r.number, r.first_batch_id) for r in jobs.new_numbers(spark, out).collect()} == {(5, 1), (7, 1), (8, 2)}
    rec.deliver(micro_batches=[batch(3, 1, 3)])
    _start_numbers(spark, rec, out).await_all()
    assert {(r.batch_id, r.n_distinct) for r in jobs.distinct_report(spark, out).collect()} == {(0, 0), (1, 2), (2, 3), (3, 4)}


def test_distinct_count_stream_survives_restart_and_redelivery(spark, tmp_path):
    rec = _number_folder(tmp_path)
    rec.deliver(feed_lines=[line(10 + b, b, b, v) for b, v in FEED], micro_batches=[batch(b, 1, b) for b, _ in FEED])
    out = str(tmp_path / "out")
    t = Tables(spark, str(rec.root))

    def start():
        batches = chain_batches(t.job_runs, t.micro_batches, DISTINCT_NUMBERS)
        return jobs.start_distinct_count(
            stream_table(spark, str(rec.root), "feed_lines", 1), stream_table(spark, str(rec.root), "micro_batches", 1),
            batches, t.job_runs, out, REPLAY)

    start().awaitTermination()
    assert [tuple(r) for r in jobs.published_counts(spark, out).collect()] == [("cp/a", 5)]
    rec.deliver(feed_lines=[line(14, 5, 200, FEED[-1][1]), line(15, 5, 200, "2 9")],
                micro_batches=[batch(5, 2, 200)])
    start().awaitTermination()
    assert [tuple(r) for r in jobs.published_counts(spark, out).collect()] == [("cp/a", 6)]


# A word stream made up for the test: fewer than k words, ties, a tab, a word that stays ranked
# while absent from a batch.
WORD_BATCHES = [
    (0, "Poland poland Poland"),
    (1, "a b  a \t Poland, c"),
    (2, "b b d e"),
]
EXPECTED_TOP = {
    0: [("Poland", 2), ("poland", 1)],
    1: [("Poland", 2), ("a", 2), ("Poland,", 1), ("b", 1), ("c", 1)],
    2: [("b", 3), ("Poland", 2), ("a", 2), ("Poland,", 1), ("c", 1)],
}


def _word_folder(tmp_path) -> RecordedFolder:
    rec = RecordedFolder(tmp_path / "recorded")
    rec.write_runs([run(1, "top_words", ["1000", "0"], "cp/w", 0), run(2, "top_words", ["1000", "0"], "cp/w", 100)])
    return rec


def _start_words(spark, rec: RecordedFolder, out: str) -> jobs.Job:
    t = Tables(spark, str(rec.root))
    return jobs.start_top_words_job(
        stream_table(spark, str(rec.root), "tweets", 1), stream_table(spark, str(rec.root), "micro_batches", 1),
        t.job_runs, out, REPLAY,
    )


def test_top_words_job_publishes_exact_lists_per_batch_across_restart(spark, tmp_path):
    rec = _word_folder(tmp_path)
    rec.deliver(tweets=[post(100, 0, 0, WORD_BATCHES[0][1]), post(101, 1, 1, WORD_BATCHES[1][1])],
                micro_batches=[batch(0, 1, 0), batch(1, 1, 1), batch(3, 1, 1.5)])
    out = str(tmp_path / "out")
    _start_words(spark, rec, out).await_all()
    rec.deliver(tweets=[post(102, 2, 200, WORD_BATCHES[2][1])], micro_batches=[batch(2, 2, 200)])
    _start_words(spark, rec, out).await_all()
    rows = jobs.word_report(spark, out).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.batch_id, r.rank)):
        got.setdefault(r.batch_id, []).append((r.word, r.n))
    assert got[0] == EXPECTED_TOP[0]
    assert got[1] == EXPECTED_TOP[1]
    assert got[3] == EXPECTED_TOP[1], "an idle batch repeats the previous list"
    assert got[2] == EXPECTED_TOP[2]
    totals = {(r.word, r.n) for r in jobs.latest_totals(spark, out, "totals").collect()}
    table = {(r.word, r.n) for r in q.word_totals(spark, str(rec.root)).collect()}
    assert totals == table


def test_top_words_job_is_empty_until_the_first_word(spark, tmp_path):
    rec = _word_folder(tmp_path)
    rec.deliver(tweets=[post(100, 1, 1, " \t "), post(101, 2, 2, "hi")],
                micro_batches=[batch(0, 1, 0), batch(1, 1, 1), batch(2, 1, 2)])
    out = str(tmp_path / "out")
    _start_words(spark, rec, out).await_all()
    rows = {(r.batch_id, r.is_empty, r.word) for r in jobs.word_report(spark, out).collect()}
    assert rows == {(0, True, None), (1, True, None), (2, False, "hi")}


def test_top_words_job_corrects_lists_when_posts_and_log_arrive_apart(spark, tmp_path):
    rec = _word_folder(tmp_path)
    # Posts made up for the test. All batches are logged at once, the last one's posts come first.
    rec.deliver(tweets=[post(102, 2, 2, "a b b")], micro_batches=[batch(b, 1, b) for b in range(3)])
    rec.deliver(tweets=[post(103, 3, 3, "d d d d")])
    rec.deliver(tweets=[post(101, 1, 1, "a a c")])
    out = str(tmp_path / "out")
    _start_words(spark, rec, out).await_all()
    lists = {0: [None], 1: ["a2", "c1"], 2: ["a3", "b2", "c1"]}

    def published():
        got = {}
        for r in jobs.word_report(spark, out).orderBy("batch_id", "rank").collect():
            got.setdefault(r.batch_id, []).append(None if r.is_empty else f"{r.word}{r.n}")
        return got

    assert published() == lists
    rec.deliver(micro_batches=[batch(3, 1, 3)])
    _start_words(spark, rec, out).await_all()
    assert published() == lists | {3: ["d4", "a3", "b2", "c1"]}
    assert {(r.word, r.n, r.last_batch_id) for r in jobs.latest_totals(spark, out, "totals").collect()} == {("a", 3, 2), ("b", 2, 2), ("c", 1, 1), ("d", 4, 3)}


def test_jobs_take_batches_that_arrive_while_they_run(spark, tmp_path):
    rec = RecordedFolder(tmp_path / "recorded")
    rec.write_runs([run(1, DISTINCT_NUMBERS, ["h", "1", "1000", "0"], "cp/a", 0), run(2, "top_words", ["1000", "0"], "cp/w", 0)])
    rec.deliver(feed_lines=[line(1, 0, 0, "x")], tweets=[post(1, 10, 0, " ")], micro_batches=[batch(0, 1, 0), batch(10, 2, 0)])
    root, job_runs = str(rec.root), Tables(spark, str(rec.root)).job_runs
    lines, posts, log = (stream_table(spark, root, name) for name in ("feed_lines", "tweets", "micro_batches"))
    out, often = {n: str(tmp_path / n) for n in ("words", "status", "matching", "totals", "numbers")}, {"processingTime": "1 second"}
    queries = [
        *jobs.start_top_words_job(posts, log, job_runs, out["words"], often).queries,
        jobs.start_batch_status(lines, posts, log, job_runs, out["status"], often),
        jobs.start_matching_posts(posts, log, job_runs, out["matching"], often),
        jobs.start_word_totals_merge(posts, log, job_runs, out["totals"], often),
        jobs.start_distinct_numbers_merge(lines, log, job_runs, out["numbers"], often),
    ]
    try:
        for query in queries:
            query.processAllAvailable()
        # The log entries come first, then the records; the third batch of each run stays idle.
        rec.deliver(micro_batches=[batch(b, 1 + b // 10, b % 10) for b in (1, 2, 11, 12)])
        for query in queries:
            query.processAllAvailable()
        rec.deliver(feed_lines=[line(2, 1, 1, "7 7")], tweets=[post(2, 11, 1, "hi hi")])
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    words = {(r.batch_id, r.is_empty, r.word, r.n) for r in jobs.word_report(spark, out["words"]).collect()}
    assert words == {(10, True, None, None), (11, False, "hi", 2), (12, False, "hi", 2)}
    status = {(r.batch_id, r.n_records, r.is_empty) for r in jobs.batch_status(spark, out["status"]).collect()}
    assert status == {(0, 1, True), (1, 1, False), (2, 0, False), (10, 1, True), (11, 1, False), (12, 0, False)}
    assert {r.status_id for r in jobs.kept_posts(spark, out["matching"]).collect()} == {1, 2}
    assert [(r.word, r.n) for r in jobs.latest_totals(spark, out["totals"], "totals").collect()] == [("hi", 2)]
    assert [(r.number, r.first_batch_id) for r in jobs.new_numbers(spark, out["numbers"]).collect()] == [(7, 1)]


@pytest.mark.parametrize("start", ["new_numbers", "merge"])
def test_new_numbers_are_appended_once_with_their_first_batch(spark, tmp_path, start):
    rec = _number_folder(tmp_path)
    for b, v in FEED:
        rec.deliver(feed_lines=[line(10 + b, b, b, v), line(10 + b, b, b, v)], micro_batches=[batch(b, 1, b)])
    out = str(tmp_path / f"out-{uuid.uuid4().hex[:6]}")
    t = Tables(spark, str(rec.root))
    batches = chain_batches(t.job_runs, t.micro_batches, DISTINCT_NUMBERS)
    lines = stream_table(spark, str(rec.root), "feed_lines", 2)
    if start == "new_numbers":
        jobs.start_new_numbers(lines, batches, out, REPLAY).awaitTermination()
    else:
        log = stream_table(spark, str(rec.root), "micro_batches", 1)
        jobs.start_distinct_numbers_merge(lines, log, t.job_runs, out, REPLAY).awaitTermination()
    got = sorted(tuple(r) for r in jobs.new_numbers(spark, out).collect())
    assert got == sorted([("cp/a", 0, 1), ("cp/a", 1, 1), ("cp/a", 2, 2), ("cp/a", 3, 2), ("cp/a", -4, 4)])


def test_stored_tables_read_back_through_compacted_snapshots(spark, tmp_path, monkeypatch):
    from rillet.streaming import io

    monkeypatch.setattr(io, "COMPACT_EVERY", 2)
    rec = _word_folder(tmp_path)
    # Posts made up for the test; one delivery per batch, so every batch is its own epoch.
    texts = ["a b c", "b c", "c c d", "", "a a a a", "d e", "b"]
    for b, text in enumerate(texts):
        rec.deliver(tweets=[post(100 + b, b, b, text)], micro_batches=[batch(b, 1, b)])
    out = str(tmp_path / "out")
    _start_words(spark, rec, out).await_all()
    assert (tmp_path / "out" / "totals_snapshots" / "epoch=3").exists()
    report = {(r.batch_id, r.rank, r.word, r.n) for r in jobs.word_report(spark, out).collect() if not r.is_empty}
    table = {(r.batch_id, r.rank, r.word, r.n) for r in q.top_words_history(spark, str(rec.root)).collect()
             if not r.is_empty}
    assert report == table
    totals = {(r.word, r.n) for r in jobs.latest_totals(spark, out, "totals").collect()}
    assert totals == {(r.word, r.n) for r in q.word_totals(spark, str(rec.root)).collect()}

    merged = str(tmp_path / "merged")
    n_rec = _number_folder(tmp_path / "numbers")
    for b, v in FEED:
        n_rec.deliver(feed_lines=[line(10 + b, b, b, v)], micro_batches=[batch(b, 1, b)])
    t = Tables(spark, str(n_rec.root))
    jobs.start_distinct_numbers_merge(
        stream_table(spark, str(n_rec.root), "feed_lines", 1), stream_table(spark, str(n_rec.root), "micro_batches", 1),
        t.job_runs, merged, REPLAY,
    ).awaitTermination()
    got = sorted((r.number, r.first_batch_id) for r in jobs.new_numbers(spark, merged).collect())
    assert got == sorted([(0, 1), (1, 1), (2, 2), (3, 2), (-4, 4)])


@pytest.mark.parametrize("split", [[6], [1, 1, 1, 1, 1, 1], [2, 3, 1]], ids=str)
def test_reports_do_not_depend_on_how_deliveries_are_cut(spark, tmp_path, split):
    # Feed and posts made up for the test, delivered in differently sized files.
    feed = [*FEED, (5, "2 9 x\n")]
    texts = ["a b", "b c c", "", "c d", "a a", "e"]
    rec = RecordedFolder(tmp_path / "recorded")
    rec.write_runs([
        run(1, DISTINCT_NUMBERS, ["h", "1", "1000", "0"], "cp/a", 0),
        run(2, "top_words", ["1000", "0"], "cp/w", 0),
    ])
    start = 0
    for size in split:
        part = range(start, start + size)
        rec.deliver(
            feed_lines=[line(10 + b, b, b, feed[b][1]) for b in part],
            tweets=[post(100 + b, 100 + b, b, texts[b]) for b in part],
            micro_batches=[batch(b, 1, b) for b in part] + [batch(100 + b, 2, b) for b in part],
        )
        start += size
    t = Tables(spark, str(rec.root))
    out_n, out_w = str(tmp_path / "n"), str(tmp_path / "w")
    _start_numbers(spark, rec, out_n).await_all()
    _start_words(spark, rec, out_w).await_all()
    got_n = {r.batch_id: (r.n_distinct, r.is_empty) for r in jobs.distinct_report(spark, out_n).collect()}
    want_n = {r.batch_id: (r.n_distinct, r.is_empty) for r in q.distinct_history(spark, str(rec.root)).collect()}
    assert got_n == want_n
    got_w = {(r.batch_id, r.rank, r.word, r.n) for r in jobs.word_report(spark, out_w).collect()}
    want_w = {(r.batch_id, r.rank, r.word, r.n) for r in q.top_words_history(spark, str(rec.root)).collect()}
    assert got_w == want_w


def test_published_top_list_equals_the_table_query_after_every_micro_batch(spark, tmp_path):
    from rillet.streaming.io import read_epochs

    rec = _word_folder(tmp_path)
    # Posts made up for the test.
    texts = [["x y y"], ["z z z", "x"], ["y x"], ["w"], ["z"]]
    seen = []
    out = str(tmp_path / "out")
    for b, group in enumerate(texts):
        rec.deliver(tweets=[post(100 * b + j, b, b, t) for j, t in enumerate(group)], micro_batches=[batch(b, 1, b)])
    t = Tables(spark, str(rec.root))
    jobs.start_top_k_words(stream_table(spark, str(rec.root), "tweets", 1),
                           keyword_batches(t.job_runs, t.micro_batches), out, REPLAY, k=2).awaitTermination()
    published = read_epochs(spark, f"{out}/top", jobs.TOP_SCHEMA).collect()
    for epoch in range(len(texts)):
        seen.extend(w for text in texts[epoch] for w in text.split())
        counts = {w: seen.count(w) for w in set(seen)}
        want = sorted(counts.items(), key=lambda wn: (-wn[1], wn[0]))[:2]
        got = [(r.word, r.n) for r in sorted((r for r in published if r.epoch == epoch), key=lambda r: r.rank)]
        assert got == want, epoch


def test_word_totals_merge_upserts_each_micro_batch(spark, tmp_path):
    rec = _word_folder(tmp_path)
    # Posts made up for the test; the same post is delivered twice in batch 2 and again in 3.
    deliveries = [[(1, "a b a")], [(2, "b c"), (2, "b c")], [(3, "b c"), (3, "d")]]
    for b, group in enumerate(deliveries):
        rec.deliver(tweets=[post(200 + b + 10 * j, bb, bb, t) for j, (bb, t) in enumerate(group)],
                    micro_batches=[batch(bb, 1, bb) for bb in sorted({bb for bb, _ in group})])
    out = str(tmp_path / "out")
    t = Tables(spark, str(rec.root))
    jobs.start_word_totals_merge(stream_table(spark, str(rec.root), "tweets", 1), stream_table(spark, str(rec.root), "micro_batches", 1),
                                 t.job_runs, out, REPLAY).awaitTermination()
    got = {(r.word, r.n, r.last_batch_id) for r in jobs.latest_totals(spark, out, "totals").collect()}
    assert got == {("a", 2, 1), ("b", 4, 3), ("c", 3, 3), ("d", 1, 3)}
    table = {(r.word, r.n, r.last_batch_id) for r in q.word_totals(spark, str(rec.root)).collect()}
    assert got == table
