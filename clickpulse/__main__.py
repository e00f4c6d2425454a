"""Run one job from the command line.

    python -m clickpulse list
    python -m clickpulse traffic_daily /data/tables --show 20
    python -m clickpulse top_videos /data/tables --out hdfs:///reports/top_videos

``/data/tables`` is a folder with one Parquet file per input table.  Without
``--out`` the first rows are printed; with it the whole result is written as
Parquet.  Jobs that write or stream keep their files below the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from clickpulse.plans import (
    behavior_reports,
    log_reports,
    log_stream_reports,
    message_reports,
    message_stream_reports,
    shopper_reports,
)
from clickpulse.session import build_session

_PLAN_MODULES = (behavior_reports, message_reports, message_stream_reports, log_reports, log_stream_reports, shopper_reports)


def jobs() -> dict[str, object]:
    """Every public job of the plans: functions taking ``(spark, tables_dir)``."""
    found = {}
    for module in _PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            returns_frame = signature.return_annotation in ("DataFrame", DataFrame)
            if list(signature.parameters)[:2] == ["spark", "tables_dir"] and returns_frame:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickpulse", description="Run a clickstream job over a folder of tables.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder with one Parquet file per table")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    args = parser.parse_args(argv)

    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            print(name)
        return
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder; known jobs: {', '.join(sorted(available))}")
    spark = build_session(master=args.master)
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
