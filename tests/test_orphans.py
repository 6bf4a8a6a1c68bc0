"""A batch whose run is missing from job_runs still gets its one row where a query promises a
row per batch, and is quarantined as a batch of the wrong job."""

from __future__ import annotations

import pytest

from rillet import queries as q
from rillet.operators import reference_sql as sql
from rillet.streaming import replay
from tests.recorded import RecordedFolder, batch, line, post, run
from tests.support import diff, duck, spark_rows, sql_rows


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rec = RecordedFolder(tmp_path_factory.mktemp("orphans") / "recorded")
    rec.write_runs([
        run(1, "distinct_numbers", ["h", "1", "1000", "0"], "cp/n", 0),
        run(2, "top_words", ["1000", "0", "velmo"], "cp/w", 0),
    ])
    # Deliveries made up for the test; run 9 is not in job_runs.
    rec.deliver(
        micro_batches=[batch(1, 1, 1), batch(2, 2, 2), batch(3, 9, 3), batch(4, 1, 4)],
        feed_lines=[line(10, 1, 1, "1 2"), line(11, 3, 3, "5"), line(12, 7, 3, "6"), line(13, 4, 4, None)],
        tweets=[post(20, 2, 2, "velmo x"), post(21, 3, 3, "velmo y"), post(22, 2, 2, " \t "), post(23, 8, 3, "z")],
    )
    return rec.root


CASES = {
    "batch_report": (replay.batch_report, sql.BATCH_REPORT_SQL),
    "batch_report_table": (q.batch_report_table, sql.BATCH_REPORT_SQL),
    "empty_state": (q.empty_state, sql.EMPTY_STATE_SQL),
    "line_quarantine": (q.line_quarantine, sql.LINE_QUARANTINE_SQL),
    "post_quarantine": (q.post_quarantine, sql.POST_QUARANTINE_SQL),
    "run_summary": (q.run_summary, sql.RUN_SUMMARY_SQL),
    "distinct_count": (q.distinct_count, sql.DISTINCT_COUNT_SQL),
    "top_words_job": (replay.top_words_job, sql.TOP_WORDS_JOB_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_orphan_batches(spark, folder, name):
    fn, text = CASES[name]
    df = fn(spark, str(folder))
    got = spark_rows(df, df.columns)
    want = sql_rows(duck(folder), text, df.columns)
    assert got == want, diff(got, want)


def test_orphan_batch_is_reported_empty_with_no_job(spark, folder):
    rows = {r.batch_id: (r.job, r.n_records, r.is_empty) for r in replay.batch_report(spark, str(folder)).collect()}
    assert rows == {1: ("distinct_numbers", 1, False), 2: ("top_words", 2, False), 3: (None, 0, True),
                    4: ("distinct_numbers", 1, False)}
    reasons = {r.line_id: r.reason for r in q.line_quarantine(spark, str(folder)).collect()}
    assert reasons == {11: "wrong_job", 12: "unknown_batch", 13: "null_value"}
