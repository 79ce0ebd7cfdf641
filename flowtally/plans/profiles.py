"""Data-quality profiles of the raw feeds.

The hourly load trusts the partition hour a row was filed under, the raw time strings and the
tag lists. These reports show where that trust fails: unparseable times, rows filed late or
early, repeats, malformed tag lists, rows both regions report, missing hours and NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.hours import (
    hour_floor,
    hour_key_date,
    hour_range,
    hours_between,
    is_hour_key,
    parse_flow_time,
    parse_hour_key,
    parse_quota_time,
    shift_hour_key,
)
from flowtally.functions.columns import split_list
from flowtally.operators.aggregates import union_all
from flowtally.schemas import FLOW_COLUMNS, RAW_SCHEMAS
from flowtally.sources.usage import UsageTables
from flowtally.targets import WEEK_FIRST_HOUR, WEEK_LAST_HOUR

RAW_NAMES = ["flow_records_a", "flow_records_b", "quota_records"]


def event_times(tables: UsageTables) -> DataFrame:
    """Every raw row as (table_name, event_date_hour, event_ts)."""
    parts = []
    for name in RAW_NAMES:
        df = tables.read(name)
        ts = parse_quota_time("time") if name == "quota_records" else parse_flow_time("timestamp")
        parts.append(df.select(F.lit(name).alias("table_name"), "event_date_hour", ts.alias("event_ts")))
    return union_all(parts)


def parse_flow_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw flow time of both regions, parsed, with a validity flag."""
    tables = UsageTables(spark, tables_dir)
    values = union_all([tables.flows(r).select("timestamp") for r in ("A", "B")]).distinct()
    ts = parse_flow_time("timestamp")
    return values.select("timestamp", ts.alias("event_ts"), ts.isNotNull().alias("valid"))


def parse_quota_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw quota time, parsed, with a validity flag."""
    values = UsageTables(spark, tables_dir).quota().select("time").distinct()
    ts = parse_quota_time("time")
    return values.select("time", ts.alias("event_ts"), ts.isNotNull().alias("valid"))


def hour_key_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every partition hour key in use, with its start, neighbours and date."""
    tables = UsageTables(spark, tables_dir)
    keys = union_all([tables.read(n).select("event_date_hour") for n in RAW_NAMES]).distinct()
    valid = is_hour_key("event_date_hour")
    return keys.select(
        "event_date_hour",
        parse_hour_key("event_date_hour").alias("hour_start"),
        shift_hour_key("event_date_hour", -1).alias("prev_hour"),
        shift_hour_key("event_date_hour", 1).alias("next_hour"),
        shift_hour_key("event_date_hour", 2).alias("next2_hour"),
        F.when(valid, hour_key_date("event_date_hour")).alias("event_date"),
    )


def misfiled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw table and partition hour: rows, unparseable times, and rows filed late or early."""
    rows = event_times(UsageTables(spark, tables_dir))
    event_hour, part = hour_floor("event_ts"), parse_hour_key("event_date_hour")
    return rows.groupBy("table_name", "event_date_hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("event_ts").isNull(), 1)).alias("unparsed"),
        F.count(F.when(event_hour < part, 1)).alias("late"),
        F.count(F.when(event_hour > part, 1)).alias("early"),
    )


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw table, how many rows lie each number of hours behind their partition hour."""
    rows = event_times(UsageTables(spark, tables_dir)).where(F.col("event_ts").isNotNull())
    lag = hours_between(hour_floor("event_ts"), parse_hour_key("event_date_hour"))
    counts = rows.groupBy("table_name", lag.alias("lag_hours")).agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("table_name").agg(F.sum("rows").alias("parsed"))
    return counts.join(totals, "table_name").select(
        "table_name", "lag_hours", "rows", (F.col("rows") / F.col("parsed")).cast("double").alias("share")
    )


def duplicate_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw table and partition hour: rows, distinct rows and exact repeats."""
    tables = UsageTables(spark, tables_dir)
    parts = []
    for name in RAW_NAMES:
        df = tables.read(name)
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        per_hour = copies.groupBy("event_date_hour").agg(
            F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        parts.append(per_hour.select(F.lit(name).alias("table_name"), "event_date_hour", "rows", "distinct_rows"))
    return union_all(parts).withColumn("repeats", F.col("rows") - F.col("distinct_rows"))


# Kinds of malformed monitoring-key lists, in report order.
TAG_ANOMALIES = ["null", "empty", "zero", "padded", "empty_item", "repeated"]


def tag_anomaly_flags(tag: Column) -> dict[str, Column]:
    """One boolean per kind of malformed list; a list may be of several kinds."""
    items = split_list(tag)
    flags = {
        "null": tag.isNull(),
        "empty": tag == F.lit(""),
        "zero": F.exists(items, lambda x: x == F.lit("0")),
        "padded": F.exists(items, lambda x: x.startswith(" ") | x.endswith(" ")),
        "empty_item": tag.contains(",") & F.exists(items, lambda x: x == F.lit("")),
        "repeated": F.size(items) != F.size(F.array_distinct(items)),
    }
    return {k: F.coalesce(v, F.lit(False)) for k, v in flags.items()}


def tag_list_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and kind of malformed tag list, the number of flow rows of that kind."""
    tables = UsageTables(spark, tables_dir)
    parts = []
    for region in ("A", "B"):
        flags = tag_anomaly_flags(F.col("monitoring_key_tag"))
        counts = tables.flows(region).agg(*[F.count(F.when(flags[k], 1)).alias(k) for k in TAG_ANOMALIES])
        parts.append(
            counts.unpivot([], TAG_ANOMALIES, "anomaly", "rows").select(F.lit(region).alias("region"), "anomaly", "rows")
        )
    return union_all(parts)


def cross_region_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow rows both regions report identically, with each region's number of copies."""
    tables = UsageTables(spark, tables_dir)
    a = tables.flows("A").groupBy(*FLOW_COLUMNS).agg(F.count(F.lit(1)).alias("rows_a")).alias("a")
    b = tables.flows("B").groupBy(*FLOW_COLUMNS).agg(F.count(F.lit(1)).alias("rows_b")).alias("b")
    cond = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in FLOW_COLUMNS]
    joined = a.join(b, cond, "inner")
    return joined.select(*[F.col(f"a.{c}").alias(c) for c in FLOW_COLUMNS], "rows_a", "rows_b")


def missing_hours(
    spark: SparkSession, tables_dir: str, first: str = WEEK_FIRST_HOUR, last: str = WEEK_LAST_HOUR
) -> DataFrame:
    """Hours of the week for which a raw table has no row filed at all."""
    tables = UsageTables(spark, tables_dir)
    present = union_all(
        [tables.read(n).select(F.lit(n).alias("table_name"), "event_date_hour") for n in RAW_NAMES]
    ).distinct()
    n_hours = len(hour_range(first, last))
    start = parse_hour_key(F.lit(first))
    calendar = spark.range(n_hours).select(
        F.explode(F.array(*[F.lit(n) for n in RAW_NAMES])).alias("table_name"),
        F.date_format(F.timestamp_add("HOUR", F.col("id"), start), "yyyy-MM-dd--HH").alias("event_date_hour"),
    )
    return calendar.join(present, ["table_name", "event_date_hour"], "left_anti")


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of every column of the three raw tables, one pass over each."""
    tables = UsageTables(spark, tables_dir)
    parts = []
    for name in RAW_NAMES:
        columns = RAW_SCHEMAS[name].fieldNames()
        counts = tables.read(name).agg(
            F.count(F.lit(1)).alias("__rows"), *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns]
        )
        long = counts.unpivot(["__rows"], columns, "column_name", "nulls")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name", F.col("__rows").alias("rows"), "nulls"))
    return union_all(parts)


def max_hour_per_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest partition hour filed in each raw table."""
    tables = UsageTables(spark, tables_dir)
    parts = [
        tables.read(n).agg(F.max("event_date_hour").alias("max_hour")).select(
            F.lit(n).alias("table_name"), "max_hour", hour_key_date("max_hour").alias("max_date")
        )
        for n in RAW_NAMES
    ]
    return union_all(parts)
