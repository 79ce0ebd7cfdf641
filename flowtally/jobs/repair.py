"""Repair of what earlier runs wrote: hours whose inputs landed late, and published dates.

The hourly job enriches an hour once, over what has landed by then. A partition that lands later is
never read, so its flows or quota records are missing from the totals until the hours it feeds are
enriched again. Both jobs replace exactly the partitions they recompute and move no cursor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.columns import with_audit
from flowtally.functions.hours import add_hours, parse_hour_key, shift_hour_key, shift_hours
from flowtally.jobs.steps import LoadTime, enriched_rows, seeded_warehouse
from flowtally.jobs.warehouse import StepTimer, Warehouse, hours_of, logged_step
from flowtally.operators.aggregates import union_all
from flowtally.plans import enrich
from flowtally.plans.cursors import read_positions
from flowtally.plans.usage import daily_totals
from flowtally.schemas import DAILY_PARTIAL_COLUMNS, DAILY_STORED_SCHEMA, ENRICHED_COLUMNS, ENRICHED_SCHEMA
from flowtally.sources.tables import replace_partitions, replace_range
from flowtally.sources.usage import UsageTables
from flowtally.targets import (
    DAILY_STEP,
    DAILY_TARGET,
    REGION_STEPS,
    REGION_TABLES,
    REGION_TARGETS,
    REPORT_LOAD_TS,
    REPORT_RUN_ID,
)

# The hourly job enriches an hour this long after the hour began.
RUN_DELAY_HOURS = 3

# The daily table keeps each run's rows of a date apart; restated ones go under this name.
RESTATED = "restated"


def first_landings(landings: DataFrame) -> DataFrame:
    """When each partition landed for the first time: (table_name, event_date_hour, landed)."""
    return landings.groupBy("table_name", "event_date_hour").agg(F.min("landed_at").cast("timestamp").alias("landed"))


def late_hours(landed: DataFrame, region: str, through: str) -> DataFrame:
    """Flow hours up to `through` that a partition feeds which landed after their hourly run.

    A flow partition feeds its own hour, a quota partition also the hours before and after it.
    """
    key = F.col("event_date_hour")
    fed = F.when(F.col("table_name") == REGION_TABLES[region], F.array(key)).when(
        F.col("table_name") == "quota_records", F.array(shift_hour_key(key, -1), key, shift_hour_key(key, 1))
    )
    hours = landed.select("landed", F.explode(fed).alias("flow_hour")).where(F.col("flow_hour") <= through)
    late = F.col("landed") > shift_hours(parse_hour_key("flow_hour"), RUN_DELAY_HOURS)
    return hours.where(late).select("flow_hour").distinct()


def _landed_rows(table: DataFrame, name: str, landed: DataFrame, hours: set[str]) -> DataFrame:
    """A table's rows of these partition hours, without partitions that have not landed."""
    known = landed.where(F.col("table_name") == name).select("event_date_hour")
    return hours_of(table, sorted(hours)).join(known, "event_date_hour", "left_semi")


def repair_region(tables: UsageTables, wh: Warehouse, region: str, through: str, run_id: str, load_ts: LoadTime) -> list[str]:
    """Enrich a region's late hours again and replace their partitions, also those that end up empty.

    Returns the hours. Only hour keys reach the driver, at most one for each hour of the feed's history.
    """
    target, step = REGION_TARGETS[region], REGION_STEPS[region]
    with logged_step(wh, StepTimer(run_id, step, target)) as result:
        landed = first_landings(tables.feed_landings())
        hours = sorted(r["flow_hour"] for r in late_hours(landed, region, through).collect())
        if hours:
            window = {add_hours(h, shift) for h in hours for shift in (-1, 0, 1)}
            flows = enrich.dedup_flows(_landed_rows(tables.flows(region), REGION_TABLES[region], landed, set(hours)))
            quota = enrich.dedup_quota(_landed_rows(tables.quota(), "quota_records", landed, window))
            out = enriched_rows(enrich.band_pairs(flows, quota), run_id, step, load_ts)
            result["rows"] = replace_partitions(out, wh.table_path(target), ENRICHED_SCHEMA, "event_date_hour", hours)
    return hours


def run_repair(tables: UsageTables, wh: Warehouse, run_id: str, load_ts: LoadTime) -> dict[str, list[str]]:
    """Repair every region's late hours up to its cursor; returns the hours replaced.

    A region without a committed hour has nothing to repair. Later hours are left to the hourly job.
    """
    positions = read_positions(wh.cursors(), list(REGION_TARGETS.values()))
    regions = {r: positions[target] for r, target in REGION_TARGETS.items() if positions[target] is not None}
    return {r: repair_region(tables, wh, r, cursor, run_id, load_ts) for r, cursor in regions.items()}


def restated_totals(tables: UsageTables, first_date: str, last_date: str) -> DataFrame:
    """Final daily totals of the dates `first_date..last_date`, over every flow hour that feeds them.

    A date is that of the quota record, so flows filed under neighbouring dates take part. The range's
    quota records name the flow hours they can pair with, and only those are read.
    """
    in_range = F.col("event_date").between(first_date, last_date)
    quota = tables.quota().where(in_range)
    fed = quota.select("event_date_hour").distinct().select(F.explode(enrich.candidate_flow_hours("event_date_hour")).alias("hour"))
    first, last = fed.agg(F.min("hour"), F.max("hour")).first()
    flows = tables.all_flows().where(F.col("event_date_hour").between(first, last))
    flow_tags = enrich.dedup_flows(flows, extra_keys=("region",), by_period=True)
    pairs = enrich.band_pairs(flow_tags, enrich.dedup_quota(quota, by_period=True), extra_keys=("region",))
    return daily_totals(pairs)


def restate_dates(tables: UsageTables, wh: Warehouse, first_date: str, last_date: str, run_id: str, load_ts: LoadTime) -> int:
    """Replace the published totals of a range of dates, whichever runs wrote them; returns the rows.

    Restating again changes nothing. Restate dates that the daily job has passed: a later daily run
    over hours that feed them adds its partial totals to what is stored.
    """
    with logged_step(wh, StepTimer(run_id, DAILY_STEP, DAILY_TARGET)) as result:
        out = with_audit(restated_totals(tables, first_date, last_date), run_id, DAILY_STEP, load_ts)
        out = out.select(*DAILY_PARTIAL_COLUMNS, F.col("event_date").alias("date_folder"))
        path = wh.table_path(DAILY_TARGET)
        result["rows"] = replace_range(out, path, DAILY_STORED_SCHEMA, "date_folder", first_date, last_date, "first_hour", RESTATED)
    return result["rows"]


def repair_late_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair job from the shipped cursors: the rows it wrote for hours whose inputs landed late."""
    tables = UsageTables(spark, tables_dir)
    wh = seeded_warehouse(spark, tables, "repair")
    repaired = run_repair(tables, wh, REPORT_RUN_ID, REPORT_LOAD_TS)
    parts = [
        hours_of(wh.table(REGION_TARGETS[r], ENRICHED_SCHEMA), hours).select(*ENRICHED_COLUMNS, F.lit(REGION_TARGETS[r]).alias("tgt_tbl_name"))
        for r, hours in repaired.items()
    ]
    nothing = spark.createDataFrame([], ENRICHED_SCHEMA).withColumn("tgt_tbl_name", F.lit(""))
    return union_all(parts or [nothing])
