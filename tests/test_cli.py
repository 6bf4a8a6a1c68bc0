"""The command-line runner writes a named query's result without collecting it."""

from __future__ import annotations

from rillet import launch, run


def test_runner_lists_and_writes_a_query(spark, data_dir, tmp_path, capsys):
    assert run.main(["--list"]) == 0
    assert "top_k_words:" in capsys.readouterr().out
    out = tmp_path / "top"
    assert run.main(["top_k_words", str(data_dir / "sf0.001"), str(out)]) == 0
    rows = spark.read.parquet(str(out)).collect()
    assert rows and {r["rank"] for r in rows} <= {1, 2, 3, 4, 5}


def test_runner_rejects_unknown_queries(capsys):
    assert run.main(["no_such_query", "a", "b"]) == 2


def test_launcher_reports_invalid_arguments_instead_of_failing(capsys):
    assert launch.main(["top_words", "1000", "5ms", "--out", "o", "--landing", "l"]) == 2
    assert "usage" in capsys.readouterr().err
