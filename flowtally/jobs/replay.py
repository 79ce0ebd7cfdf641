"""Iterative replays: the hourly and daily jobs run step by step, as a scheduler would run them.

They exist to show that the incremental jobs add up: hour-by-hour enrichment followed by daily
partial totals and a final re-sum gives the same totals as the one-plan backfill.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowtally.functions.hours import add_hours, hour_range, in_hour, in_hour_window
from flowtally.jobs.steps import LoadTime, daily_partials, enriched_rows, run_consolidation, run_daily
from flowtally.jobs.warehouse import StepTimer, Warehouse
from flowtally.operators.aggregates import union_all
from flowtally.plans import enrich
from flowtally.plans.cursors import read_positions, ready_hours
from flowtally.plans.usage import daily_totals
from flowtally.schemas import CURSOR_SCHEMA, DAILY_PARTIAL_COLUMNS, DEDUP_FLOW_SCHEMA, DEDUP_QUOTA_SCHEMA
from flowtally.session import fresh_folder
from flowtally.sources.tables import append_observed, inline_rows, overwrite, rebalanced
from flowtally.sources.usage import UsageTables
from flowtally.targets import DEFAULT_START_HOUR, REGION_STEPS, REGION_TARGETS, REPORT_LOAD_TS, REPORT_RUN_ID


STAGED_FLOW_SCHEMA = T.StructType([T.StructField("region", T.StringType(), True), *DEDUP_FLOW_SCHEMA.fields])
STAGED_QUOTA_SCHEMA = DEDUP_QUOTA_SCHEMA


def stage_inputs(tables: UsageTables, folder: str, regions: tuple[str, ...]) -> tuple[str, str]:
    """Write the deduplicated flow tags and quota records once, partitioned by hour.

    Deduplicating the whole table and then taking one hour equals deduplicating that hour
    (the hour is one of the compared columns), so each round can read just its partitions. Flows
    without a subscriber pair with nothing and are left out. A subscriber's rows are written next to
    each other, which makes them small, in the files and whenever a round moves them.
    """
    flows_path, quota_path = f"{folder}/flow_tags", f"{folder}/quota"
    known = tables.all_flows(regions).where(F.col("tokenized_msisdn").isNotNull())
    flows = enrich.dedup_flows(known, extra_keys=("region",), by_period=True, for_hours=True).drop(enrich.PERIOD)
    overwrite(flows.sortWithinPartitions("region", "event_date_hour", "msisdn"), flows_path, ["region", "event_date_hour"], rebalance=False)
    quota = rebalanced(enrich.dedup_quota(tables.quota()), ["event_date_hour"])
    overwrite(quota.sortWithinPartitions("event_date_hour", "msisdn"), quota_path, ["event_date_hour"], rebalance=False)
    return flows_path, quota_path


def replay_hour_by_hour(
    tables: UsageTables,
    wh: Warehouse,
    run_id: str,
    load_ts: LoadTime,
    start_hour: str = DEFAULT_START_HOUR,
    regions: tuple[str, ...] = ("A", "B"),
) -> DataFrame:
    """Run rounds of one hourly step per region until every region reaches its ready hour.

    Each round enriches and appends one hour per region (the regions' steps run concurrently)
    and then commits both cursors. Whenever the slower region completes a date, and once at
    the end, the new hours are consolidated and summed into daily partials. Returns the
    re-sum of all partials: the final daily totals.
    """
    spark = wh.spark
    quota_raw = tables.quota()
    ready = {r: ready_hours(tables.flows(r), quota_raw).first()["ready_hour"] for r in regions}
    known = read_positions(wh.cursors(), [REGION_TARGETS[r] for r in regions])
    pos = {r: known[REGION_TARGETS[r]] or add_hours(start_hour, -1) for r in regions}
    flows_path, quota_path = stage_inputs(tables, f"{wh.root}/stage", regions)
    staged_flows = spark.read.schema(STAGED_FLOW_SCHEMA).parquet(flows_path)
    staged_quota = spark.read.schema(STAGED_QUOTA_SCHEMA).parquet(quota_path)
    logs: list[DataFrame] = []
    summed_through = None

    def roll_up(upper: str) -> None:
        nonlocal summed_through, logs
        if logs:
            wh.log(union_all(logs))
            logs = []
        run_consolidation(wh, run_id, load_ts, regions, upper=upper, start_hour=start_hour)
        run_daily(wh, run_id, load_ts, upper=upper, start_hour=start_hour)
        summed_through = upper

    def build(hours: dict[str, str]) -> list[tuple[str, str, DataFrame]]:
        """The round's enriched rows per region: driver-side planning only, no data is read."""
        built = []
        for region, hour in hours.items():
            flows = staged_flows.where((F.col("region") == region) & in_hour("event_date_hour", hour))
            quota = staged_quota.where(in_hour_window("event_date_hour", add_hours(hour, -1), add_hours(hour, 1)))
            pairs = enrich.band_pairs(flows.drop("region"), quota, hour, hour)
            built.append((region, hour, enriched_rows(pairs, run_id, REGION_STEPS[region], load_ts)))
        return built

    def write(item: tuple[str, str, DataFrame]) -> DataFrame:
        region, _, out = item
        timer = StepTimer(run_id, REGION_STEPS[region], REGION_TARGETS[region])
        rows = append_observed(out, wh.table_path(REGION_TARGETS[region]), ["event_date_hour"], rebalance=False)
        return timer.row(spark, rows)

    # Each region's hours are known up front: the cursor's next hour through the ready hour.
    schedule, ahead = [], dict(pos)
    while todo := [r for r in regions if ready[r] is not None and ahead[r] < ready[r]]:
        hours = {r: add_hours(ahead[r], 1) for r in todo}
        schedule.append(hours)
        ahead.update(hours)

    with ThreadPoolExecutor(max_workers=1) as planner, ThreadPoolExecutor(max_workers=len(regions)) as writers:
        planned = planner.submit(build, schedule[0]) if schedule else None
        for i, hours in enumerate(schedule):
            built = planned.result()
            # Plan the next round while this one writes; writes and commits stay in round order.
            planned = planner.submit(build, schedule[i + 1]) if i + 1 < len(schedule) else None
            logs.extend(writers.map(write, built))
            commits = [(REGION_TARGETS[r], h, h[:10], f"{run_id}.{REGION_STEPS[r]}") for r, h in hours.items()]
            wh.commit(inline_rows(spark, commits, CURSOR_SCHEMA))
            pos.update(hours)
            low = min(pos.values())
            if low.endswith("--23") and low != summed_through:
                roll_up(low)
    top = max(pos.values())
    if top != summed_through:
        roll_up(top)
    elif logs:
        wh.log(union_all(logs))
    return daily_totals(daily_partials(wh))


def replay_daily_runs(wh: Warehouse, dates: list[str], start_hour: str | None = None) -> DataFrame:
    """One daily run per date, in order, each over exactly that date's consolidated hours.

    Run `D` uses run id `run-D` and load time `D 00:00:00`, and commits the daily cursor at
    `D--23`. Returns every partial row written, with the `run_date` that wrote it.
    """
    start = start_hour or f"{dates[0]}--00"
    for d in dates:
        run_daily(wh, f"run-{d}", f"{d} 00:00:00", upper=f"{d}--23", start_hour=start)
    partials = daily_partials(wh)
    return partials.select(F.substring("wrkflw_exec_id", 5, 10).alias("run_date"), *DAILY_PARTIAL_COLUMNS)


def hour_by_hour_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-by-hour catch-up from an empty cursor table, re-summed to final daily totals."""
    tables = UsageTables(spark, tables_dir)
    wh = Warehouse.create(spark, fresh_folder(spark, "replay"))
    return replay_hour_by_hour(tables, wh, REPORT_RUN_ID, REPORT_LOAD_TS, start_hour=DEFAULT_START_HOUR)


def week_dates(first: str, last: str) -> list[str]:
    """The dates covered by an hour range, in order."""
    return sorted({h[:10] for h in hour_range(first, last)})
