"""Run one job from the command line.

    python -m fleetpulse state_batch_build /data/export
    python -m fleetpulse history_batch_load /data/export --output /data/history_snapshot
    python -m fleetpulse --list

The job reads the exported tables in the given folder.  Without --output the
result's row count and first rows are printed; with it the result is written
there as a new Parquet version.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from fleetpulse.plans import audits, erasure, events, history, readings, reports, state, stored
from fleetpulse.sinks.tables import write_version
from fleetpulse.streaming import activity, changelog
from fleetpulse.streaming import events as stream_events
from fleetpulse.streaming import ingest

_MODULES = (events, state, history, stored, readings, reports, audits, erasure, ingest, stream_events, changelog, activity)


def jobs() -> dict:
    """Every public job: functions whose first two parameters are the
    session and the tables folder."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetpulse", description="Run one telemetry job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. state_batch_build")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the exported tables")
    parser.add_argument("--output", help="write the result here as a new Parquet version")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            print(name)
        return
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")
    spark = SparkSession.builder.appName(f"fleetpulse-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.output:
        print(write_version(result, args.output))
    else:
        print(f"{result.count()} rows")
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
