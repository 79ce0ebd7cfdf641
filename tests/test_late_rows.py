"""The late-row profile agrees with what a real stream drops when hours arrive one at a time."""

from __future__ import annotations

from pyspark.sql import functions as F

from flowtally.functions.hours import parse_flow_time
from flowtally.schemas import FLOW_SCHEMA
from flowtally.streaming.lateness import late_row_profile
from flowtally.streaming.usage_stream import dedup_flow_stream, read_stream, region_flow_stream, run_to_end, start_file_sink

from tables import flow


def rows_by_hour():
    # With a three-hour delay: hour 04 arrives under a watermark of 21:50 the day before (00:50
    # minus 3 h), so its 21:00 row is late and its 00:40 row is not; hour 08 arrives under 01:00
    # (04:00 minus 3 h), so its 00:30 row is late.
    return {
        "2024-02-01--00": [flow("s1", "001000", "1", 1, 1), flow("s2", "005000", "1", 2, 2)],
        "2024-02-01--04": [
            flow("s3", "040000", "1", 3, 3),
            flow("s4", "004000", "1", 4, 4, hour="2024-02-01--04"),
            flow("s5", "210000", "1", 5, 5, hour="2024-02-01--04", day="20240131"),
        ],
        "2024-02-01--08": [flow("s6", "003000", "1", 6, 6, hour="2024-02-01--08"), flow("s7", "080000", "1", 7, 7)],
    }


def test_profile_matches_a_stream_fed_hour_by_hour(spark, tmp_path):
    folder, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    fed = 0
    for hour, rows in sorted(rows_by_hour().items()):
        spark.createDataFrame(rows, FLOW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/flow_records_a.parquet")
        fed += len(rows)
        stream = dedup_flow_stream(region_flow_stream({"A": read_stream(spark, folder, "flow_records_a")}), delay="3 hours")
        run_to_end(start_file_sink(stream, sink, ckpt, []))
    kept = spark.read.parquet(sink).count()

    raw = spark.read.parquet(f"{folder}/flow_records_a.parquet")
    events = raw.select(F.lit("flow_records_a").alias("table_name"), "event_date_hour", parse_flow_time("timestamp").alias("event_ts"))
    profile = late_row_profile(events, delay_hours=3).collect()
    late = sum(r.late_rows for r in profile)
    assert late == 2
    assert fed - kept == late
