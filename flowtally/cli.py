"""Run one job over a folder of raw tables and write its result.

    spark-submit -m flowtally usage_backfill /data/usage /data/out/daily --partition-by event_date
    python -m flowtally --list
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowtally.jobs import catchup, repair, replay, step_graph, steps
from flowtally.plans import cursors, profiles, reports, runlog, usage
from flowtally.session import build_session
from flowtally.sources import validate
from flowtally.streaming import lateness, usage_stream

JOB_MODULES = (usage, profiles, reports, cursors, runlog, validate, steps, catchup, repair, replay, step_graph, usage_stream, lateness)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the library: public functions taking (spark, tables_dir)."""
    found = {}
    for mod in JOB_MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="flowtally", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the raw tables")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--partition-by", default="", help="comma-separated output partition columns")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--ui", action="store_true", help="serve the Spark web UI while the job runs")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        for name in sorted(registry):
            print(f"{name}: {(inspect.getdoc(registry[name]) or '').splitlines()[0]}")
        return
    if not (args.job and args.tables_dir and args.output):
        parser.error("job, tables_dir and output are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job}; see --list")
    spark = build_session(args.master, conf={"spark.ui.enabled": "true" if args.ui else "false"})
    result = registry[args.job](spark, args.tables_dir)
    writer = result.write.mode("overwrite").format(args.format)
    cols = [c for c in args.partition_by.split(",") if c]
    if cols:
        writer = writer.partitionBy(*cols)
    writer.save(args.output)
