"""Run one named query over a folder of recorded tables and write its result as Parquet.

    python -m rillet.run <query> <tables folder> <output folder> [--show N]

Queries are the functions of `rillet.queries` and `rillet.streaming.replay`; `--list` prints
them. The result is written with Spark (never collected), so this works at any size.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rillet import queries
from rillet.streaming import replay


def available() -> dict:
    """Named queries: every public (spark, root) function of the two query modules."""
    out = {}
    for module in (queries, replay):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    """Run one named query and write its result; 2 on an unknown query."""
    parser = argparse.ArgumentParser(prog="rillet.run")
    parser.add_argument("query", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--show", type=int, default=0)
    args = parser.parse_args(argv)
    names = available()
    if args.list or not args.query:
        print("\n".join(f"{n}: {(f.__doc__ or '').strip().splitlines()[0] if f.__doc__ else ''}" for n, f in sorted(names.items())))
        return 0
    if args.query not in names or not args.root or not args.out:
        print(f"usage: rillet.run <query> <tables folder> <output folder>; unknown or missing: {args.query}", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"rillet-{args.query}").getOrCreate()
    result = names[args.query](spark, args.root)
    result.write.mode("overwrite").parquet(args.out)
    if args.show:
        spark.read.parquet(args.out).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
