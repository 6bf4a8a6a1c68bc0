"""Helpers for tests: comparing a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = ("job_runs", "micro_batches", "feed_lines", "tweets", "accounts", "socket_connections", "socket_reads", "post_deliveries")


def duck(folder: Path) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the recorded tables of `folder` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.is_dir():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/*.parquet')")
        elif path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df: DataFrame, columns: list[str]) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in df.select(*columns).collect())


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    idx = [rel.columns.index(c) for c in columns]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rel.fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in spark ({sum((a - b).values())}): {only_a}\nonly in sql ({sum((b - a).values())}): {only_b}"
