"""The live form of both jobs (one batch per trigger) and the launcher's argument checks."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rillet.launch import parse, parse_int
from rillet.streaming import live
from rillet.streaming.live import LIVE_REPORT_SCHEMA, LIVE_TOP_SCHEMA
from rillet.streaming.io import read_epochs

REPLAY = {"availableNow": True}


def _drop_text(folder, i, content):
    path = folder / f"part-{i:04d}.txt"
    path.write_text(content)
    os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _run_numbers(spark, landing, out):
    lines = spark.readStream.option("maxFilesPerTrigger", 1).text(str(landing))
    live.start_live_distinct_numbers(lines, out, REPLAY).await_all()


def test_overlapping_counter_snapshots_and_restart(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Counter snapshots as a producer with a buffer of three sends them (made up for the test).
    snapshots = ["0\n0\n0\n\n", "0\n1\n2\n\n", "2\n3\n4\n\n", "7\n8\n9\n\n"]
    for i, s in enumerate(snapshots[:2]):
        _drop_text(landing, i, s)
    out = str(tmp_path / "out")
    _run_numbers(spark, landing, out)
    for i, s in enumerate(snapshots[2:], start=2):
        _drop_text(landing, i, s)
    _run_numbers(spark, landing, out)
    report = sorted(tuple(r)[:3] for r in read_epochs(spark, f"{out}/report", LIVE_REPORT_SCHEMA).collect())
    assert [r[1] for r in report] == [1, 3, 5, 8]
    assert [r[2] for r in report] == [False, False, False, False]
    assert [r.number for r in live.live_numbers(spark, out).collect()] == [0, 1, 2, 3, 4, 7, 8, 9]


def test_echo_prints_each_report(spark, tmp_path, capsys):
    landing = tmp_path / "landing"
    landing.mkdir()
    _drop_text(landing, 0, "1 2 2\n")
    lines = spark.readStream.option("maxFilesPerTrigger", 1).text(str(landing))
    live.start_live_distinct_numbers(lines, str(tmp_path / "out"), REPLAY, echo=True).await_all()
    assert "batch 0: 2 distinct numbers so far" in capsys.readouterr().out


def test_dirty_lines_report_rejects_and_empty_state(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # A dirty feed made up for the test.
    for i, s in enumerate(["\n", "0\n0\n1\n\n", "1\n2 x 3\n\n", "\n", "+3 003 -4 1.5\n"]):
        _drop_text(landing, i, s)
    out = str(tmp_path / "out")
    _run_numbers(spark, landing, out)
    report = sorted(tuple(r)[:3] for r in read_epochs(spark, f"{out}/report", LIVE_REPORT_SCHEMA).collect())
    assert [(r[1], r[2]) for r in report] == [(0, True), (2, False), (4, False), (4, False), (5, False)]
    rejected = sorted(r.token for r in spark.read.parquet(f"{out}/rejected").collect())
    assert rejected == ["1.5", "x"]


def _drop_posts(folder, i, texts):
    schema = pa.schema([("status_id", pa.int64()), ("text", pa.string())])
    path = folder / f"part-{i:04d}.parquet"
    pq.write_table(pa.Table.from_pylist([{"status_id": i * 10 + j, "text": t} for j, t in enumerate(texts)], schema), path)
    os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.mark.parametrize(
    "keywords,batches,expected_last",
    [
        (None, [["Poland poland Poland"], ["a b  a \t Poland, c"], ["b b d e"]],
         [("b", 3), ("Poland", 2), ("a", 2), ("Poland,", 1), ("c", 1)]),
        ("polska,poland",
         [["Poland poland Poland", "I like #Poland, a lot", "POLSKA\ngola  a", "Polandball is a meme", "a\tb \t a", "",
           None]],
         [("Poland", 2), ("a", 2), ("#Poland,", 1), ("I", 1), ("POLSKA", 1)]),
    ],
)
def test_live_top_words(spark, tmp_path, keywords, batches, expected_last):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Posts made up for the test.
    for i, texts in enumerate(batches):
        _drop_posts(landing, i, texts)
    out = str(tmp_path / "out")
    posts = spark.readStream.schema("status_id long, text string").option("maxFilesPerTrigger", 1).parquet(str(landing))
    live.start_live_top_words(posts, keywords, out, REPLAY).await_all()
    rows = read_epochs(spark, f"{out}/report", LIVE_TOP_SCHEMA).collect()
    last = max(r.batch_id for r in rows)
    got = [(r.word, r.n) for r in sorted((r for r in rows if r.batch_id == last), key=lambda r: r.rank)]
    assert got == expected_last


def test_live_top_words_reports_empty_until_a_word(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    _drop_posts(landing, 0, ["nothing about it"])
    _drop_posts(landing, 1, ["Poland!"])
    out = str(tmp_path / "out")
    posts = spark.readStream.schema("status_id long, text string").option("maxFilesPerTrigger", 1).parquet(str(landing))
    live.start_live_top_words(posts, "poland", out, REPLAY).await_all()
    rows = sorted((r.batch_id, r.is_empty, r.word) for r in read_epochs(spark, f"{out}/report", LIVE_TOP_SCHEMA).collect())
    assert rows == [(0, True, None), (1, False, "Poland!")]


@pytest.mark.parametrize(
    "text,value",
    [("1000", 1000), ("+5", 5), ("-1", -1), ("5ms", None), ("localhost", None), ("99999999999", None),
     ("2147483647", 2147483647), ("2147483648", None), ("", None)],
)
def test_integer_arguments(text, value):
    assert parse_int(text) == value


def test_launcher_validates_arguments():
    assert isinstance(parse(["distinct_numbers", "localhost", "9999", "1000", "--out", "o"]), str)
    assert isinstance(parse(["distinct_numbers", "h", "localhost", "1000", "1", "--out", "o"]), str)
    job, cfg = parse(["distinct_numbers", "feed-01", "9999", "1000", "1", "--out", "o"])
    assert (job, cfg["host"], cfg["port"], cfg["batch_ms"]) == ("distinct_numbers", "feed-01", 9999, 1000)
    job, cfg = parse(["top_words", "500", "5", "Pentorka,nuzurisdor ,kapenun", "--out", "o", "--landing", "l"])
    assert (job, cfg["batch_ms"], cfg["keywords"]) == ("top_words", 500, "Pentorka,nuzurisdor ,kapenun")
    assert isinstance(parse(["top_words", "1000", "5ms", "--out", "o", "--landing", "l"]), str)
    assert isinstance(parse(["top_words", "500", "--out", "o", "--landing", "l"]), str)
