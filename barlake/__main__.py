"""Run one bar-store job from the command line.

    python -m barlake daily_ohlcv /data/bars --show 20
    python -m barlake load_bars /data/bars --out /data/out/appended --shared /shared/barlake
    python -m barlake load_into /data/bars --table /data/stored_bars --shared /shared/barlake

The job reads the tables of the folder (``intraday_prices.parquet``,
``api_responses.parquet``, ...). ``--out`` writes the result as Parquet,
``--show`` prints rows; without either, the row count is printed. ``load_into``
appends the logged answers to the lasting bar table at ``--table`` and keeps
what it rejects in a folder beside it, named with ``-rejects`` at the end. Other tables
and folders that a job makes for itself go when it ends.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from barlake import queries
from barlake.session import build_session
from barlake.sources.files import temporary_work


def jobs() -> dict:
    """Every job of :mod:`barlake.queries` that takes a session and a folder and returns a DataFrame."""
    found = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        signature = inspect.signature(fn)
        takes_folder = list(signature.parameters)[:2] == ["spark", "base_dir"]
        returns_frame = signature.return_annotation in ("DataFrame", DataFrame)
        if fn.__module__ == queries.__name__ and takes_folder and returns_frame and not name.startswith("_"):
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m barlake", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding the Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master (default: that of spark-submit or the cluster)")
    parser.add_argument("--shared", help="shared folder for tables and checkpoints (spark.checkpoint.dir)")
    parser.add_argument("--table", help="location of the bar table that load_into appends to")
    args = parser.parse_args(argv)
    if (args.job == "load_into") != bool(args.table):
        parser.error("load_into needs --table, other jobs do not take it")
    extra = {"spark.checkpoint.dir": args.shared} if args.shared else {}
    spark = build_session(args.master, extra_conf=extra)
    with temporary_work(spark):
        result = available[args.job](spark, args.folder, *([args.table] if args.table else []))
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        if args.show:
            result.show(args.show, truncate=False)
        if not args.out and not args.show:
            print(result.count())


if __name__ == "__main__":
    main()
