"""Builds small recorded-run folders for tests: tables as Parquet, stream tables as folders of
files that can be extended, file by file, the way a landing folder receives deliveries."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

T0 = dt.datetime(2026, 3, 2, 12, 0, 0, tzinfo=dt.timezone.utc)

_ARROW = {
    "job_runs": pa.schema([("run_id", pa.int64()), ("job", pa.string()), ("argv", pa.list_(pa.string())),
                           ("checkpoint_dir", pa.string()), ("started_at", pa.timestamp("us", "UTC")),
                           ("stopped_at", pa.timestamp("us", "UTC"))]),
    "micro_batches": pa.schema([("batch_id", pa.int64()), ("run_id", pa.int64()),
                                ("batch_time", pa.timestamp("us", "UTC"))]),
    "feed_lines": pa.schema([("line_id", pa.int64()), ("batch_id", pa.int64()),
                             ("received_at", pa.timestamp("us", "UTC")), ("value", pa.string())]),
    "tweets": pa.schema([("status_id", pa.int64()), ("batch_id", pa.int64()),
                         ("created_at", pa.timestamp("us", "UTC")), ("received_at", pa.timestamp("us", "UTC")),
                         ("user_id", pa.int64()), ("lang", pa.string()), ("source", pa.string()),
                         ("text", pa.string()), ("reply_to_status_id", pa.int64()),
                         ("retweet_of_status_id", pa.int64()), ("hashtags", pa.list_(pa.string())),
                         ("place", pa.struct([("country_code", pa.string()), ("full_name", pa.string())]))]),
    "socket_reads": pa.schema([("read_id", pa.int64()), ("conn_id", pa.int64()),
                               ("received_at", pa.timestamp("us", "UTC")), ("data", pa.string())]),
    "post_deliveries": pa.schema([("delivery_id", pa.int64()), ("run_id", pa.int64()),
                                  ("received_at", pa.timestamp("us", "UTC")), ("status_id", pa.int64()), ("text", pa.string())]),
}


class RecordedFolder:
    """A folder of recorded tables; stream tables are folders that receive numbered files."""

    def __init__(self, root: Path):
        self.root = Path(root)
        self.root.mkdir(parents=True, exist_ok=True)
        self.parts = 0

    def write_runs(self, rows: list[dict]) -> None:
        pq.write_table(pa.Table.from_pylist(rows, schema=_ARROW["job_runs"]), self.root / "job_runs.parquet")

    def deliver(self, **tables: list[dict]) -> None:
        """Add one file per given table, newer than every earlier file."""
        self.parts += 1
        for name, rows in tables.items():
            folder = self.root / f"{name}.parquet"
            folder.mkdir(exist_ok=True)
            path = folder / f"part-{self.parts:05d}.parquet"
            pq.write_table(pa.Table.from_pylist(rows, schema=_ARROW[name]), path)
            stamp = 1_700_000_000 + self.parts
            os.utime(path, (stamp, stamp))
        for name in ("micro_batches", "feed_lines", "tweets"):
            folder = self.root / f"{name}.parquet"
            if not folder.exists():
                folder.mkdir()
                pq.write_table(pa.Table.from_pylist([], schema=_ARROW[name]), folder / "part-00000.parquet")
                os.utime(folder / "part-00000.parquet", (1_700_000_000, 1_700_000_000))


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def run(run_id: int, job: str, argv: list[str], checkpoint_dir: str, start: float) -> dict:
    return {"run_id": run_id, "job": job, "argv": argv, "checkpoint_dir": checkpoint_dir,
            "started_at": at(start), "stopped_at": None}


def batch(batch_id: int, run_id: int, t: float) -> dict:
    return {"batch_id": batch_id, "run_id": run_id, "batch_time": at(t)}


def line(line_id: int, batch_id: int, t: float, value: str | None) -> dict:
    return {"line_id": line_id, "batch_id": batch_id, "received_at": at(t), "value": value}


def post(status_id: int, batch_id: int, t: float, text: str | None) -> dict:
    return {"status_id": status_id, "batch_id": batch_id, "created_at": at(t), "received_at": at(t),
            "user_id": 1, "lang": None, "source": None, "text": text, "reply_to_status_id": None,
            "retweet_of_status_id": None, "hashtags": [], "place": None}
