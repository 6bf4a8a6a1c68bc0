"""Command-line launcher for the two live jobs, with positional arguments as below.

    python -m rillet.launch distinct_numbers <host> <port> <batch_ms> <sleep_ms> --out DIR
    python -m rillet.launch top_words <batch_ms> <sleep_ms> [keywords] --out DIR --landing DIR

distinct_numbers reads lines from a producer's TCP socket, or, with --landing, text files
arriving in a folder (replayable, and therefore preferred). top_words reads posts (Parquet
files with a `text` column) arriving in the landing folder. Each job triggers every `batch_ms`
milliseconds and runs until stopped; `--out` is its checkpoint and result folder, so starting
again with the same folder resumes the chain. The per-record sleep argument is a load simulator
setting; it is validated but not applied. Invalid arguments are reported, not raised. After
every batch the job prints its report.
"""

from __future__ import annotations

import argparse
import re
import sys

INT_LITERAL = re.compile(r"[+-]?[0-9]+")


USAGE = "usage: distinct_numbers <host> <port> <batch_ms> <sleep_ms> | top_words <batch_ms> <sleep_ms> [keywords]"


def parse_int(text: str) -> int | None:
    """A 32-bit integer argument: an optional sign and ASCII digits, within range."""
    if not INT_LITERAL.fullmatch(text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


def parse(argv: list[str]) -> tuple[str, dict] | str:
    """The job and its settings, or a usage message when the arguments are invalid."""
    opts = argparse.ArgumentParser(add_help=False)
    opts.add_argument("--out", required=True)
    opts.add_argument("--landing")
    known, rest = opts.parse_known_args(argv)
    if not rest or rest[0] not in ("distinct_numbers", "top_words"):
        return USAGE
    job, args = rest[0], rest[1:]
    if job == "distinct_numbers":
        if len(args) < 4 or any(parse_int(a) is None for a in args[1:4]):
            return USAGE
        return job, {"host": args[0], "port": parse_int(args[1]), "batch_ms": parse_int(args[2]),
                     "out": known.out, "landing": known.landing}
    if len(args) < 2 or any(parse_int(a) is None for a in args[:2]):
        return USAGE
    if not known.landing:
        return "top_words needs --landing, the folder that receives posts"
    return job, {"batch_ms": parse_int(args[0]), "keywords": args[2] if len(args) > 2 else None,
                 "out": known.out, "landing": known.landing}


def main(argv: list[str] | None = None) -> int:
    """Start the job named by the arguments and run it until stopped; 2 on invalid arguments."""
    parsed = parse(sys.argv[1:] if argv is None else argv)
    if isinstance(parsed, str):
        print(parsed, file=sys.stderr)
        return 2
    job, cfg = parsed

    from pyspark.sql import SparkSession

    from rillet.sources.tables import TWEETS_SCHEMA
    from rillet.streaming import live
    from rillet.streaming.io import socket_lines

    spark = SparkSession.builder.appName(f"rillet-{job}").getOrCreate()
    trigger = {"processingTime": f"{cfg['batch_ms']} milliseconds"}
    if job == "distinct_numbers":
        lines = spark.readStream.text(cfg["landing"]) if cfg["landing"] else socket_lines(spark, cfg["host"], cfg["port"])
        running = live.start_live_distinct_numbers(lines, cfg["out"], trigger, echo=True)
    else:
        posts = spark.readStream.schema(TWEETS_SCHEMA).parquet(cfg["landing"])
        running = live.start_live_top_words(posts, cfg["keywords"], cfg["out"], trigger, echo=True)
    running.await_all()
    return 0


if __name__ == "__main__":
    sys.exit(main())
