"""The steps of a scheduled run: hourly enrichment, consolidation, daily partials, run log.

Each step reads its cursor once (a single driver-side value), builds its result as one
DataFrame plan, writes it, then appends its cursor commit and run-log row. The cursor is
always committed after the data write.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.columns import with_audit
from flowtally.functions.hours import add_hours, hour_range, since_hour
from flowtally.jobs.warehouse import StepTimer, Warehouse, logged_step
from flowtally.operators.aggregates import union_all
from flowtally.plans import enrich
from flowtally.plans.cursors import commit_from_max, commit_next_hour, cursor_row, read_position, start_position
from flowtally.plans.runlog import flatten_results
from flowtally.plans.usage import consolidated_rows, daily_totals, laid_out_by_date
from flowtally.schemas import (
    CONSOLIDATED_COLUMNS,
    CONSOLIDATED_SCHEMA,
    CURSOR_SCHEMA,
    DAILY_PARTIAL_COLUMNS,
    DAILY_STORED_SCHEMA,
    ENRICHED_COLUMNS,
    ENRICHED_SCHEMA,
)
from flowtally.session import fresh_folder
from flowtally.sources.tables import append_observed, inline_rows, replace_batch, replace_partitions
from flowtally.sources.usage import UsageTables
from flowtally.targets import (
    DAILY_STEP,
    DAILY_TARGET,
    DEFAULT_START_HOUR,
    REGION_STEPS,
    REGION_TARGETS,
    REPORT_LOAD_TS,
    REPORT_RUN_ID,
    UNION_STEP,
    UNION_TARGET,
)

LoadTime = str | datetime | None


def enriched_rows(pairs: DataFrame, run_id: str, step_id: str, load_ts: LoadTime) -> DataFrame:
    """Pairs with the audit columns, in the enriched table's column order."""
    return with_audit(pairs, run_id, step_id, load_ts).select(*ENRICHED_COLUMNS)


def region_hour_pairs(tables: UsageTables, region: str, first: str, last: str) -> DataFrame:
    """One region's pairs for flow hours `first..last` (one hour when they are equal).

    Over a day or more they can be written by hour as they lie.
    """
    by_period = enrich.spans_a_day(first, last)
    flows = enrich.dedup_flows(tables.flows(region), by_period=by_period, for_hours=by_period)
    quota = enrich.dedup_quota(tables.quota(), by_period, for_hours=by_period)
    return enrich.band_pairs(flows, quota, first, last)


def run_hourly_step(tables: UsageTables, wh: Warehouse, region: str, run_id: str, load_ts: LoadTime) -> str:
    """Enrich the hour after the region's cursor, append it, commit the cursor, log the step.

    The target must already have a committed hour. The cursor advances even when the hour has
    no flows or no matches. Returns the hour processed.
    """
    target, step = REGION_TARGETS[region], REGION_STEPS[region]
    with logged_step(wh, StepTimer(run_id, step, target)) as result:
        c = read_position(wh.cursors(), target)
        if c is None:
            raise ValueError(f"{target} has no committed hour; seed the cursor or run the catch-up with a start hour")
        hour = add_hours(c, 1)
        out = enriched_rows(region_hour_pairs(tables, region, hour, hour), run_id, step, load_ts)
        result["rows"] = append_observed(out, wh.table_path(target), ["event_date_hour"], rebalance=False)
        wh.commit(cursor_row(wh.spark, target, hour, f"{run_id}.{step}"))
    return hour


def run_consolidation(
    wh: Warehouse,
    run_id: str,
    load_ts: LoadTime,
    regions: tuple[str, ...] = ("A", "B"),
    upper: str | None = None,
    start_hour: str = DEFAULT_START_HOUR,
) -> tuple[str, str | None]:
    """Union the regions' enriched hours after the consolidation cursor into one table.

    Without `upper` this is the plain rule: append every hour after the cursor and commit the
    greatest hour present in the whole target, which jumps to the leading region. With `upper`
    (the lowest regional cursor) only hours up to it are taken, their partitions are replaced
    so a retry is safe, and `upper` is committed, so a lagging region never loses an hour.
    Returns the hour range (first, last) taken.
    """
    with logged_step(wh, StepTimer(run_id, UNION_STEP, UNION_TARGET)) as result:
        lo = add_hours(start_position(wh.cursors(), UNION_TARGET, start_hour), 1)
        parts = []
        for region in regions:
            rows = wh.table(REGION_TARGETS[region], ENRICHED_SCHEMA).where(since_hour("event_date_hour", lo))
            if upper is not None:
                rows = rows.where(F.col("event_date_hour") <= upper)
            parts.append(rows)
        out = with_audit(consolidated_rows(union_all(parts)), run_id, UNION_STEP, load_ts).select(*CONSOLIDATED_COLUMNS)
        job_id = f"{run_id}.{UNION_STEP}"
        path = wh.table_path(UNION_TARGET)
        if upper is None:
            result["rows"] = append_observed(out, path, ["event_date_hour"], rebalance=False)
            wh.commit(commit_from_max(wh.table(UNION_TARGET, CONSOLIDATED_SCHEMA), UNION_TARGET, job_id))
        elif upper >= lo:
            result["rows"] = replace_partitions(out, path, CONSOLIDATED_SCHEMA, "event_date_hour", hour_range(lo, upper), rebalance=False)
            wh.commit(cursor_row(wh.spark, UNION_TARGET, upper, job_id))
    return lo, upper


def write_daily_partials(wh: Warehouse, run_id: str, load_ts: LoadTime, lo: str, upper: str) -> int:
    """Write one run's partial daily totals over consolidated hours `lo..upper`.

    The rows go under their date and the run's first hour `lo`; writing the same batch again (a
    retry after a crash before the cursor commit) replaces them instead of adding them. A folder
    can't tell an empty date from NULL, so `event_date` is also kept as a column of the files.
    """
    consolidated = wh.table(UNION_TARGET, CONSOLIDATED_SCHEMA)
    rows = consolidated.where(F.col("event_date_hour").between(lo, upper))
    out = with_audit(daily_totals(laid_out_by_date(rows)), run_id, DAILY_STEP, load_ts).select(*DAILY_PARTIAL_COLUMNS)
    out = out.withColumn("date_folder", F.when(F.col("event_date") != "", F.col("event_date")))
    return replace_batch(out, wh.table_path(DAILY_TARGET), DAILY_STORED_SCHEMA, "date_folder", "first_hour", lo, rebalance=False)


def run_daily(
    wh: Warehouse,
    run_id: str,
    load_ts: LoadTime,
    upper: str | None = None,
    start_hour: str = DEFAULT_START_HOUR,
) -> tuple[str, str | None, int]:
    """Sum the consolidated hours after the daily cursor into this run's partial daily totals.

    The upper bound is fixed before reading (the greatest consolidated hour, unless given), and
    that bound is committed, so hours landing during the run are left for the next one. Two runs
    touching one date each add their own partial rows, and the final totals are their re-sum.
    Returns (first, last, rows written).
    """
    with logged_step(wh, StepTimer(run_id, DAILY_STEP, DAILY_TARGET)) as result:
        lo = add_hours(start_position(wh.cursors(), DAILY_TARGET, start_hour), 1)
        if upper is None:
            new_hours = wh.table(UNION_TARGET, CONSOLIDATED_SCHEMA).where(since_hour("event_date_hour", lo))
            upper = new_hours.agg(F.max("event_date_hour").alias("h")).first()["h"]
        if upper is not None and upper >= lo:
            result["rows"] = write_daily_partials(wh, run_id, load_ts, lo, upper)
            wh.commit(cursor_row(wh.spark, DAILY_TARGET, upper, f"{run_id}.{DAILY_STEP}"))
    return lo, upper, result["rows"]


def daily_partials(wh: Warehouse) -> DataFrame:
    """Every partial daily row appended so far."""
    return wh.table(DAILY_TARGET, DAILY_STORED_SCHEMA).select(*DAILY_PARTIAL_COLUMNS)


def append_run_results(wh: Warehouse, results: DataFrame) -> int:
    """Flatten a run's step results and append them to the run log; nothing when there are none."""
    if results.isEmpty():
        return 0
    rows = append_observed(flatten_results(results), wh.run_log_path)
    return rows


# Jobs over a folder of raw tables, each in a fresh warehouse seeded from the shipped history.


def seeded_warehouse(spark: SparkSession, tables: UsageTables, purpose: str) -> Warehouse:
    """A new warehouse whose cursor table and run log start as the shipped ones."""
    return Warehouse.create(spark, fresh_folder(spark, purpose), cursors=tables.cursors(), run_log=tables.run_log())


def _hourly_enrich(spark: SparkSession, tables_dir: str, region: str) -> DataFrame:
    tables = UsageTables(spark, tables_dir)
    wh = seeded_warehouse(spark, tables, f"hourly-{region.lower()}")
    hour = run_hourly_step(tables, wh, region, REPORT_RUN_ID, REPORT_LOAD_TS)
    target = wh.table(REGION_TARGETS[region], ENRICHED_SCHEMA)
    return target.where(F.col("event_date_hour") == hour).select(*ENRICHED_COLUMNS)


def hourly_enrich_region_a(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly job for region A: the rows it appended for the hour after its cursor."""
    return _hourly_enrich(spark, tables_dir, "A")


def hourly_enrich_region_b(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly job for region B: the rows it appended for the hour after its cursor."""
    return _hourly_enrich(spark, tables_dir, "B")


def cursor_commit_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The commit rows the hourly jobs append after a run, appended to the cursor table.

    Each regional target advances one hour, whether or not the hour had rows. The rows are
    computed before the append, so the cursor table is never read by the write that extends it.
    """
    tables = UsageTables(spark, tables_dir)
    wh = seeded_warehouse(spark, tables, "commit-step")
    steps = {REGION_TARGETS[r]: REGION_STEPS[r] for r in ("A", "B")}
    rows = [tuple(r) for r in commit_next_hour(wh.cursors(), steps, REPORT_RUN_ID).collect()]
    wh.commit(inline_rows(spark, rows, CURSOR_SCHEMA))
    job_ids = [r[3] for r in rows]
    return wh.cursors().where(F.col("lst_updtd_job_id").isin(job_ids))


def run_log_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-of-run job: the run log after appending the handed-over step results."""
    tables = UsageTables(spark, tables_dir)
    wh = seeded_warehouse(spark, tables, "run-log")
    append_run_results(wh, tables.run_results())
    return wh.run_log()
