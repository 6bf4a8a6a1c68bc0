"""Lines from dropped connections and posts from a filtering service: any cut, any order, across restarts."""

from __future__ import annotations

import random
import re

import pytest

from rillet.plans.chains import DISTINCT_NUMBERS
from rillet.sources.tables import Tables
from rillet.streaming import deliveries, jobs, sockets
from rillet.streaming.io import stream_table
from tests.recorded import RecordedFolder, at, batch, line, post, run

REPLAY = {"availableNow": True}


def _read(read_id, conn_id, t, data):
    return {"read_id": read_id, "conn_id": conn_id, "received_at": at(t), "data": data}


def _delivery(delivery_id, run_id, t, status_id, text):
    return {"delivery_id": delivery_id, "run_id": run_id, "received_at": at(t), "status_id": status_id, "text": text}


@pytest.mark.parametrize("seed", [1, 2])
def test_lines_do_not_depend_on_how_text_is_cut(spark, tmp_path, monkeypatch, seed):
    monkeypatch.setattr(sockets, "BLOCK_READS", 3)
    rng, rec, out = random.Random(seed), RecordedFolder(tmp_path / "recorded"), str(tmp_path / "out")
    texts = {c: "".join(rng.choice(["12", "7 x", "", "é"]) + rng.choice(["\n", "\r", "\r\n", "\r\n\r\n"]) for _ in range(40)) + rng.choice(["", "9"]) for c in range(5)}
    texts[5] = "one line without an end " * 9
    reads, want = [], {}
    for conn, text in texts.items():
        ends = sorted(rng.sample(range(1, len(text)), 30)) + [len(text)]
        for i, (a, b) in enumerate(zip([0, *ends], ends)):
            reads.append((i, conn, text[a:b]))
        pieces = re.split("\r\n|\r|\n", text)
        want |= {(conn, i): (p, i < len(pieces) - 1) for i, p in enumerate(pieces) if p or i < len(pieces) - 1}
    rows = [_read(100 * i + conn, conn, i, data) for i, conn, data in sorted(reads)]
    # The job is stopped and started again between the files.
    for part in (rows[:1], rows[1:70], rows[70:]):
        rec.deliver(socket_reads=part)
        sockets.start_socket_ingest(stream_table(spark, str(rec.root), "socket_reads", 1), out, REPLAY).awaitTermination()
    found = sockets.socket_lines(spark, out).collect()
    assert {(r.conn_id, r.line_no): (r.line, r.ended) for r in found} == want and len(found) == len(want)


def test_live_numbers_resume_and_take_later_runs(spark, tmp_path):
    rec, out = RecordedFolder(tmp_path / "recorded"), str(tmp_path / "out")
    runs = [run(i, DISTINCT_NUMBERS, ["h", "1", "1000", "0"], "cp/a", i) for i in (1, 2)]
    connections = spark.createDataFrame([(10, 1), (11, 1), (20, 2)], "conn_id long, run_id long")

    def step(known, reads):
        rec.write_runs(runs[:known])
        rec.deliver(socket_reads=reads)
        source = stream_table(spark, str(rec.root), "socket_reads", 1)
        sockets.start_live_numbers_job(source, lambda: connections, lambda: Tables(spark, str(rec.root)).job_runs, out, REPLAY).awaitTermination()

    step(1, [_read(1, 10, 0.1, "5\n1"), _read(2, 20, 5.5, "7\n8 x\n")])
    step(1, [_read(3, 10, 1.2, "2\n5\n3"), _read(4, 11, 2.0, "\n")])
    step(2, [_read(5, 20, 6.0, "5\n")])
    report = sockets.interval_report(spark, out, connections, Tables(spark, str(rec.root)).job_runs).orderBy("batch_time").collect()
    # The connection that dropped after "3" leaves a line that may have been cut.
    assert [(r.run_id, r.batch_time.timestamp() - at(0).timestamp(), r.n_lines, r.n_distinct) for r in report] == [(1, 1, 1, 1), (1, 2, 3, 3), (1, 3, 1, 3), (2, 6, 2, 5), (2, 7, 1, 5)]
    assert [r.number for r in sockets.numbers_so_far(spark, out).collect()] == [5, 7, 8, 12]
    assert [r.token for r in spark.read.parquet(f"{out}/rejected").collect()] == ["x"]


def test_live_words_resume_and_take_late_posts(spark, tmp_path):
    rec, out = RecordedFolder(tmp_path / "recorded"), str(tmp_path / "out")
    rec.write_runs([run(1, "top_words", ["1000", "0"], "cp/w", 0), run(2, "top_words", ["x", "0"], "cp/w", 0)])
    files = [[_delivery(1, 1, 0.5, 1, " "), _delivery(2, 1, 3.5, 2, "b b a")], [_delivery(3, 1, 1.5, 3, "a c"), _delivery(4, 2, 1.5, 4, "no such run")], [_delivery(5, 1, 3.6, 2, "a"), _delivery(6, 1, 4, 5, None)]]
    for rows in files:
        rec.deliver(post_deliveries=rows)
        deliveries.start_live_top_words_job(stream_table(spark, str(rec.root), "post_deliveries", 1), Tables(spark, str(rec.root)).job_runs, out, REPLAY, k=2).awaitTermination()
    got = {(round(r.batch_time.timestamp() - at(0).timestamp()), r.is_empty, r["rank"], r.word, r.n) for r in deliveries.interval_words(spark, out, k=2).collect()}
    assert got == {(1, True, None, None, None), (2, False, 1, "a", 1), (2, False, 2, "c", 1), (4, False, 1, "a", 3), (4, False, 2, "b", 2), (5, False, 1, "a", 3), (5, False, 2, "b", 2)}
    assert {(r.word, r.n) for r in deliveries.published_words(spark, out).collect()} == {("a", 3), ("b", 2)}


def test_fates_of_posts_in_any_order(spark, tmp_path):
    rec, out = RecordedFolder(tmp_path / "recorded"), str(tmp_path / "out")
    rec.write_runs([run(1, "top_words", ["1000", "0", "cat"], "cp/w", 0)])
    texts = {1: "a cat", 2: "Cat!", 3: "cats", 4: "dog", 5: "cat cat"}
    rec.deliver(post_deliveries=[_delivery(i, 1, 1, s, "x") for i, s in enumerate((1, 3, 5, 6))], tweets=[post(s, 0, 0, t) for s, t in texts.items()])
    rec.deliver(micro_batches=[batch(0, 1, 1)], post_deliveries=[_delivery(9, 1, 2, 5, "x")])
    for _ in range(2):
        posts, log, sent = (stream_table(spark, str(rec.root), name, 1) for name in ("tweets", "micro_batches", "post_deliveries"))
        deliveries.start_post_feed(posts, log, sent, Tables(spark, str(rec.root)).job_runs, out, REPLAY).awaitTermination()
    assert {r.status_id: r.fate for r in deliveries.post_fates(spark, out).collect()} == {1: "received", 2: "lost", 3: "unasked", 5: "repeated", 6: "unknown"}


def test_jobs_take_runs_that_start_while_they_run(spark, tmp_path):
    rec = RecordedFolder(tmp_path / "recorded")
    runs = [run(1, DISTINCT_NUMBERS, ["h", "1", "1000", "0"], "cp/a", 0), run(2, "top_words", ["1000", "0"], "cp/w", 0)]
    later = [run(3, DISTINCT_NUMBERS, ["h", "1", "1000", "0"], "cp/a", 5), run(4, "top_words", ["1000", "0"], "cp/w", 5)]
    rec.write_runs(runs)
    rec.deliver(feed_lines=[line(1, 0, 0, "4")], tweets=[post(1, 10, 0, "hi")], micro_batches=[batch(0, 1, 0), batch(10, 2, 0)])
    root = str(rec.root)
    lines, posts, log = (stream_table(spark, root, name) for name in ("feed_lines", "tweets", "micro_batches"))
    out, often = {n: str(tmp_path / n) for n in ("distinct", "words", "status", "matching", "totals", "numbers", "tags")}, {"processingTime": "1 second"}

    def now():
        return Tables(spark, root).job_runs

    queries = [
        *jobs.start_distinct_numbers_job(lines, log, now, out["distinct"], often).queries, *jobs.start_top_words_job(posts, log, now, out["words"], often).queries,
        jobs.start_batch_status(lines, posts, log, now, out["status"], often), jobs.start_matching_posts(posts, log, now, out["matching"], often),
        jobs.start_word_totals_merge(posts, log, now, out["totals"], often), jobs.start_distinct_numbers_merge(lines, log, now, out["numbers"], often),
        jobs.start_trending_hashtags(posts, log, now, out["tags"], often),
    ]

    def settle():
        for query in queries:
            query.processAllAvailable()

    try:
        settle()
        # Batches of two runs arrive before the runs themselves are on record, then more of each.
        tagged = post(2, 11, 6, "hi ho") | {"hashtags": ["Tag"]}
        rec.deliver(micro_batches=[batch(1, 3, 6), batch(11, 4, 6)], feed_lines=[line(2, 1, 6, "4 9")], tweets=[tagged])
        settle()
        rec.write_runs(runs + later)
        rec.deliver(micro_batches=[batch(2, 3, 7), batch(12, 4, 7)], feed_lines=[line(3, 2, 7, "x")], tweets=[post(3, 12, 7, " ")])
        settle()
    finally:
        for query in queries:
            query.stop()
    assert {(r.batch_id, r.n_distinct) for r in jobs.distinct_report(spark, out["distinct"]).collect()} == {(0, 1), (1, 2), (2, 2)}
    words = {(r.batch_id, r.word, r.n) for r in jobs.word_report(spark, out["words"]).collect()}
    assert words == {(10, "hi", 1), *((b, w, n) for b in (11, 12) for w, n in (("hi", 2), ("ho", 1)))}
    status = {(r.batch_id, r.job, r.n_records, r.is_empty) for r in jobs.batch_status(spark, out["status"]).collect()}
    assert status == {*((b, DISTINCT_NUMBERS, 1, False) for b in (0, 1, 2)), *((b, "top_words", 1, False) for b in (10, 11, 12))}
    assert {r.status_id for r in jobs.kept_posts(spark, out["matching"]).collect()} == {1, 2, 3}
    assert {(r.word, r.n) for r in jobs.latest_totals(spark, out["totals"], "totals").collect()} == {("hi", 2), ("ho", 1)}
    assert {(r.number, r.first_batch_id) for r in jobs.new_numbers(spark, out["numbers"]).collect()} == {(4, 0), (9, 1)}
    assert {r.tag for r in jobs.trending_hashtags(spark, out["tags"]).collect()} == {"tag"}
