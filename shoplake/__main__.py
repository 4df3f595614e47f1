"""Command line: run the daily job or any single job over a folder of tables.

    spark-submit --py-files shoplake.zip shoplake/__main__.py daily \
        --tables /data/retail --root /lake/retail
    python -m shoplake run sales_by_country --tables /data/retail --out /out/sbc
    python -m shoplake load --landing /landing --root /lake/retail --every "1 minute"
    python -m shoplake list

``run`` writes the job's result as Parquet to ``--out`` (a new folder) or
prints the first rows.  The session comes from ``spark-submit`` settings;
give ``spark.checkpoint.dir`` a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from shoplake.plans import analytics, current, daily, ingest, layers, reports, stored, validation
from shoplake.sources.schemas import ENTITIES
from shoplake.streaming import ingest as folders

_MODULES = (layers, validation, reports, ingest, analytics, daily, stored)


def jobs() -> dict:
    """Every job function ``(spark, folder, ...)`` of the plans modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            returns_frame = signature.return_annotation in ("DataFrame", DataFrame)
            if list(signature.parameters)[:2] == ["spark", "folder"] and returns_frame:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplake")
    sub = parser.add_subparsers(dest="command", required=True)
    run_daily = sub.add_parser("daily", help="load, rebuild silver, gate, rebuild gold")
    run_daily.add_argument("--tables", required=True)
    run_daily.add_argument("--root", required=True)
    run_daily.add_argument("--batch-date", default=layers.DEFAULT_BATCH_DATE.isoformat())
    run_one = sub.add_parser("run", help="run one job")
    run_one.add_argument("job")
    run_one.add_argument("--tables", required=True)
    run_one.add_argument("--out")
    load = sub.add_parser("load", help="load the files of a landing folder into bronze, each once")
    load.add_argument("--landing", required=True)
    load.add_argument("--root", required=True)
    load.add_argument("--every", help="keep running and look for new files at this interval, such as '1 minute'")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0

    spark = SparkSession.builder.appName(f"shoplake-{args.command}").getOrCreate()
    if args.command == "daily":
        day = dt.date.fromisoformat(args.batch_date)
        result = daily.run_daily_batch(spark, args.tables, day, args.root, fail_on_gate=False)
        result.report.show(truncate=False)
        if result.error:
            print(result.error, file=sys.stderr)
            return 1
        result.summary.show(truncate=False)
        return 0

    if args.command == "load":
        if args.every:
            for entity in ENTITIES:
                folders.start_ingest(spark, args.landing, entity, args.root, every=args.every)
            spark.streams.awaitAnyTermination()
        else:
            folders.ingest_until_caught_up(spark, args.landing, args.root)
            folders.load_report(spark, args.root).orderBy("entity", "batch_date").show(1000, truncate=False)
        return 0

    available = jobs()
    if args.job not in available:
        parser.error(f"unknown job {args.job}; see `python -m shoplake list`")
    df = available[args.job](spark, args.tables)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
