"""Where the streaming enrichment and the hourly cursor lose rows, per table and partition hour.

When files arrive in partition-hour order, each input's watermark at the arrival of hour H is
the latest event time seen in earlier hours minus the allowed delay; the streaming dedup drops a
row of hour H whose event time is at or below it. The hourly cursor never drops a row, but a row
filed two or more hours away from its event hour can no longer meet the records of its own hour,
since the hourly match only looks one hour either side. The profile is computed from those rules
over the whole tables, without replaying the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtally.functions.hours import hour_floor, hours_between, parse_hour_key
from flowtally.plans.profiles import event_times
from flowtally.sources.usage import UsageTables

DEFAULT_DELAY_HOURS = 3


def late_row_profile(rows: DataFrame, delay_hours: int = DEFAULT_DELAY_HOURS) -> DataFrame:
    """Per table and partition hour: rows, rows a stream drops as late, rows filed 2+ hours away.

    `rows` holds (table_name, event_date_hour, event_ts). The running maximum runs over one row
    per table and hour, so its window holds as many rows as there are hours.
    """
    per_hour = rows.groupBy("table_name", "event_date_hour").agg(F.max("event_ts").alias("hour_max"))
    earlier = Window.partitionBy("table_name").orderBy("event_date_hour").rowsBetween(Window.unboundedPreceding, -1)
    watermarks = per_hour.select(
        "table_name",
        "event_date_hour",
        F.timestamp_add("HOUR", F.lit(-delay_hours), F.max("hour_max").over(earlier)).alias("watermark"),
    )
    lag = hours_between(hour_floor("event_ts"), parse_hour_key("event_date_hour"))
    return (
        rows.join(watermarks, ["table_name", "event_date_hour"])
        .groupBy("table_name", "event_date_hour")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("event_ts") <= F.col("watermark"), 1)).alias("late_rows"),
            F.count(F.when(F.abs(lag) >= 2, 1)).alias("far_filed_rows"),
        )
    )


def stream_late_row_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the streaming enrichment would drop as late, next to rows the hourly cursor cannot match."""
    return late_row_profile(event_times(UsageTables(spark, tables_dir)))
