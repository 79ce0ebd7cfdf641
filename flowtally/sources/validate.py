"""Validated scans: rows that pass go on with their parsed time; the rest go to a quarantine table.

Every input row lands in exactly one of the two outputs. A rejected row keeps its raw columns
and carries the first reason that applies, in a fixed order: a partition key that is not a real
hour, a missing subscriber, then a time that does not parse. The files' schema is checked
against the declared one on read, every file's footer included, so a feed that changes a
column type fails loudly instead of turning into NULLs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowtally.functions.hours import is_hour_key, parse_flow_time, parse_quota_time
from flowtally.operators.aggregates import union_all
from flowtally.schemas import FLOW_COLUMNS, FLOW_SCHEMA, QUOTA_COLUMNS, QUOTA_SCHEMA
from flowtally.session import checkpoint_root
from flowtally.sources.tables import append_partitioned, read_back
from flowtally.sources.usage import UsageTables
from flowtally.targets import REGION_TABLES

FLOW_QUARANTINE_SCHEMA = T.StructType(
    [*FLOW_SCHEMA.fields, T.StructField("region", T.StringType(), True), T.StructField("reason", T.StringType(), True)]
)
QUOTA_QUARANTINE_SCHEMA = T.StructType([*QUOTA_SCHEMA.fields, T.StructField("reason", T.StringType(), True)])


def rejection(ts: Column, bad_time: str) -> Column:
    """The first failing check of a row, or NULL when it passes."""
    return (
        F.when(~is_hour_key("event_date_hour"), F.lit("bad_hour_key"))
        .when(F.col("tokenized_msisdn").isNull(), F.lit("null_subscriber"))
        .when(ts.isNull(), F.lit(bad_time))
    )


def checked_flows(tables: UsageTables) -> DataFrame:
    """Both regions' flow rows with `event_ts`, `region` and `reason` (NULL when valid)."""
    parts = []
    for region in ("A", "B"):
        df = tables.read(REGION_TABLES[region], all_files=True)
        ts = parse_flow_time("timestamp")
        parts.append(
            df.select(
                *FLOW_COLUMNS,
                ts.alias("event_ts"),
                F.lit(region).alias("region"),
                rejection(ts, "bad_timestamp").alias("reason"),
            )
        )
    return union_all(parts)


def checked_quota(tables: UsageTables) -> DataFrame:
    """Quota rows with `event_ts` and `reason` (NULL when valid)."""
    df = tables.read("quota_records", all_files=True)
    ts = parse_quota_time("time")
    return df.select(*QUOTA_COLUMNS, ts.alias("event_ts"), rejection(ts, "bad_time").alias("reason"))


def split_valid(checked: DataFrame, valid_columns: list[str], rejected_columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """The passing rows and the rejected rows of a checked scan."""
    ok = checked.where(F.col("reason").isNull()).select(*valid_columns)
    bad = checked.where(F.col("reason").isNotNull()).select(*rejected_columns)
    return ok, bad


def quarantine_path(spark: SparkSession, table: str) -> str:
    """Where the rejected rows of all runs are kept, `flow_quarantine` or `quota_quarantine`."""
    return f"{checkpoint_root(spark)}/flowtally/{table}"


def quarantine(rejected: DataFrame, table: str) -> str:
    """Add rejected rows to a quarantine table; returns the run id that its `run_id` column gives them."""
    run_id = uuid.uuid4().hex
    append_partitioned(rejected.withColumn("run_id", F.lit(run_id)), quarantine_path(rejected.sparkSession, table), ["run_id"])
    return run_id


def quarantined(spark: SparkSession, table: str) -> DataFrame:
    """Rejected rows of every run so far, with their reason and `run_id`."""
    schema = {"flow_quarantine": FLOW_QUARANTINE_SCHEMA, "quota_quarantine": QUOTA_QUARANTINE_SCHEMA}[table]
    return read_back(spark, quarantine_path(spark, table), T.StructType([*schema.fields, T.StructField("run_id", T.StringType(), True)]))


def scan_flows_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid flow rows of both regions with their parsed time; the rest are quarantined."""
    ok, bad = split_valid(
        checked_flows(UsageTables(spark, tables_dir)), [*FLOW_COLUMNS, "event_ts", "region"], [*FLOW_COLUMNS, "region", "reason"]
    )
    quarantine(bad, "flow_quarantine")
    return ok


def flow_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flow rows that fail validation, with their reason, as kept in the quarantine table."""
    _, bad = split_valid(checked_flows(UsageTables(spark, tables_dir)), [], [*FLOW_COLUMNS, "region", "reason"])
    run_id = quarantine(bad, "flow_quarantine")
    return quarantined(spark, "flow_quarantine").where(F.col("run_id") == run_id).drop("run_id")


def scan_quota_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid quota rows with their parsed time; the rest are quarantined with their reason."""
    ok, bad = split_valid(checked_quota(UsageTables(spark, tables_dir)), [*QUOTA_COLUMNS, "event_ts"], [*QUOTA_COLUMNS, "reason"])
    quarantine(bad, "quota_quarantine")
    return ok
