"""Streaming hourly traffic: flow rows counted and summed per region and event-time hour.

Windows are emitted once, in append mode, when the watermark passes their end. On a feed that
goes quiet the watermark stops moving, so the newest windows would wait for the next data; a
heartbeat stream (rows carrying only an event time, such as the periodic markers an ingest
system writes) advances the watermark without being counted, and lets those windows close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowtally.streaming.usage_stream import DEFAULT_DELAY, region_flow_stream

HEARTBEAT_SCHEMA = T.StructType([T.StructField("event_ts", T.TimestampType(), True)])
HOURLY_TRAFFIC_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType(), True),
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("rows", T.LongType(), True),
        T.StructField("vol_inc", T.LongType(), True),
        T.StructField("vol_out", T.LongType(), True),
    ]
)


def hourly_traffic_stream(
    flows: dict[str, DataFrame], delay: str = DEFAULT_DELAY, heartbeats: DataFrame | None = None
) -> DataFrame:
    """Rows and volumes per region and one-hour event-time window; unparseable times dropped."""
    rows = (
        region_flow_stream(flows)
        .where(F.col("timestamp_ts").isNotNull())
        .select("region", F.col("timestamp_ts").alias("event_ts"), "vol_inc", "vol_out", F.lit(False).alias("heartbeat"))
    )
    if heartbeats is not None:
        ticks = heartbeats.select(
            F.lit(None).cast("string").alias("region"),
            "event_ts",
            F.lit(None).cast("bigint").alias("vol_inc"),
            F.lit(None).cast("bigint").alias("vol_out"),
            F.lit(True).alias("heartbeat"),
        )
        rows = rows.unionByName(ticks)
    # One expression that names the event time, so the optimizer keeps it above the watermark;
    # a condition on other columns alone would be pushed below it and drop heartbeats uncounted.
    keep = F.when(F.col("heartbeat"), F.lit(False)).otherwise(F.col("event_ts").isNotNull())
    counted = rows.withWatermark("event_ts", delay).where(keep)
    per_hour = counted.groupBy("region", F.window("event_ts", "1 hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("vol_inc").alias("vol_inc"), F.sum("vol_out").alias("vol_out")
    )
    return per_hour.select("region", F.col("window.start").alias("window_start"), "rows", "vol_inc", "vol_out")
