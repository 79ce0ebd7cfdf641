"""Load cursors: where each target's incremental load stands, and the rows that advance it.

The cursor table is an append-only commit history. A target's position is the greatest hour key
among its commits (NULL hours, from commits on empty targets, are ignored); repeated and
bootstrap rows change nothing beyond their hour. Positions are read with one aggregation and
only single values ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.columns import concat_job_id
from flowtally.functions.hours import add_hours, hour_key_date, hours_between, parse_hour_key, shift_hour_key
from flowtally.operators.aggregates import union_all
from flowtally.schemas import CURSOR_SCHEMA
from flowtally.sources.tables import inline_rows
from flowtally.sources.usage import UsageTables
from flowtally.targets import DAILY_TARGET, DEFAULT_START_HOUR, REGION_TARGETS, UNION_TARGET

CURSOR_COLUMNS = CURSOR_SCHEMA.fieldNames()


def positions(cursors: DataFrame) -> DataFrame:
    """Each target's current position: (tgt_tbl_name, last_hour)."""
    return cursors.groupBy("tgt_tbl_name").agg(F.max("lst_tgt_prtn_hr_val").alias("last_hour"))


def read_position(cursors: DataFrame, target: str) -> str | None:
    """One target's position as a driver-side value; None when it has no hour yet."""
    row = cursors.where(F.col("tgt_tbl_name") == target).agg(F.max("lst_tgt_prtn_hr_val").alias("c")).first()
    return None if row is None else row["c"]


def read_positions(cursors: DataFrame, targets: Sequence[str]) -> dict[str, str | None]:
    """Positions of several targets in one aggregation."""
    rows = positions(cursors.where(F.col("tgt_tbl_name").isin(list(targets)))).collect()
    found = {r["tgt_tbl_name"]: r["last_hour"] for r in rows}
    return {t: found.get(t) for t in targets}


def start_position(cursors: DataFrame, target: str, start_hour: str = DEFAULT_START_HOUR) -> str:
    """The hour a target's next batch starts after: its position, or the hour before `start_hour`."""
    c = read_position(cursors, target)
    return c if c is not None else add_hours(start_hour, -1)


def cursor_row(spark: SparkSession, target: str, hour: str | None, job_id: str) -> DataFrame:
    """A single commit row."""
    return inline_rows(spark, [(target, hour, None if hour is None else hour[:10], job_id)], CURSOR_SCHEMA)


def commit_from_max(df: DataFrame, target: str, job_id: str, hour_col: str = "event_date_hour") -> DataFrame:
    """The commit row recording the greatest hour present in `df` (NULL when it is empty)."""
    return df.agg(F.max(hour_col).alias("h")).select(
        F.lit(target).alias("tgt_tbl_name"),
        F.col("h").alias("lst_tgt_prtn_hr_val"),
        hour_key_date("h").alias("lst_tgt_prtn_dt_val"),
        F.lit(job_id).alias("lst_updtd_job_id"),
    )


def commit_next_hour(cursors: DataFrame, steps: dict[str, str], run_id: str) -> DataFrame:
    """For each target, the commit row advancing it one hour, whether or not data was written."""
    current = positions(cursors.where(F.col("tgt_tbl_name").isin(list(steps))))
    names = inline_rows(cursors.sparkSession, [(t, s) for t, s in steps.items()], "tgt_tbl_name string, step_id string")
    nxt = shift_hour_key("last_hour", 1)
    return names.join(current, "tgt_tbl_name", "left").select(
        "tgt_tbl_name",
        nxt.alias("lst_tgt_prtn_hr_val"),
        hour_key_date(nxt).alias("lst_tgt_prtn_dt_val"),
        concat_job_id(F.lit(run_id), F.col("step_id")).alias("lst_updtd_job_id"),
    )


# Jobs over a folder of raw tables.


def cursor_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current load position of every target in the cursor history."""
    pos = positions(UsageTables(spark, tables_dir).cursors())
    return pos.select("tgt_tbl_name", "last_hour", hour_key_date("last_hour").alias("last_date"))


def cursor_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every target, the hour keys of its next batch."""
    pos = positions(UsageTables(spark, tables_dir).cursors())
    current = shift_hour_key("last_hour", 1)
    return pos.select(
        "tgt_tbl_name",
        F.col("last_hour").alias("prev_hour"),
        current.alias("current_hour"),
        shift_hour_key("last_hour", 2).alias("next_hour"),
        hour_key_date(current).alias("current_date"),
    )


STANDARD_TARGETS = [REGION_TARGETS["A"], REGION_TARGETS["B"], UNION_TARGET, DAILY_TARGET]


def cursor_start(
    spark: SparkSession,
    tables_dir: str,
    targets: Sequence[str] = tuple(STANDARD_TARGETS),
    start_hour: str = DEFAULT_START_HOUR,
) -> DataFrame:
    """Each given target's starting bound: its position, or `start_hour` when it has none."""
    pos = positions(UsageTables(spark, tables_dir).cursors())
    names = inline_rows(spark, [(t,) for t in targets], "tgt_tbl_name string")
    return names.join(pos, "tgt_tbl_name", "left").select(
        "tgt_tbl_name",
        F.coalesce("last_hour", F.lit(start_hour)).alias("position"),
        F.when(F.col("last_hour").isNotNull(), "committed").otherwise("default").alias("origin"),
    )


def cursor_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many hours each regional cursor trails the newest flow hour of its region."""
    tables = UsageTables(spark, tables_dir)
    pos = positions(tables.cursors())
    latest = union_all(
        [
            tables.flows(r).agg(F.max("event_date_hour").alias("latest_hour")).select(
                F.lit(REGION_TARGETS[r]).alias("tgt_tbl_name"), "latest_hour"
            )
            for r in ("A", "B")
        ]
    )
    return latest.join(pos, "tgt_tbl_name", "left").select(
        "tgt_tbl_name",
        F.col("last_hour").alias("cursor_hour"),
        "latest_hour",
        hours_between(parse_hour_key("last_hour"), parse_hour_key("latest_hour")).alias("lag_hours"),
    )


def ready_hours(flows: DataFrame, quota: DataFrame) -> DataFrame:
    """The last flow hour whose following quota hour has landed, as one row (`ready_hour`)."""
    flow_hours = flows.select("event_date_hour").distinct().withColumn("next", shift_hour_key("event_date_hour", 1))
    quota_hours = quota.select(F.col("event_date_hour").alias("next")).distinct()
    return flow_hours.join(quota_hours, "next", "left_semi").agg(F.max("event_date_hour").alias("ready_hour"))


def ready_through_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, the last flow hour that can be enriched completely."""
    tables = UsageTables(spark, tables_dir)
    quota = tables.quota()
    parts = [
        ready_hours(tables.flows(r), quota).select(
            F.lit(r).alias("region"), "ready_hour", hour_key_date("ready_hour").alias("ready_date")
        )
        for r in ("A", "B")
    ]
    return union_all(parts)


def cursor_lineage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cursor commits whose job id matches no logged step of any run."""
    tables = UsageTables(spark, tables_dir)
    logged = tables.run_log().select(F.col("result_id").alias("lst_updtd_job_id"))
    return tables.cursors().join(logged, "lst_updtd_job_id", "left_anti").select(*CURSOR_COLUMNS)
