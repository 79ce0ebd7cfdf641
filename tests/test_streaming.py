"""Streaming enrichment: a stop and restart from the checkpoint loses and repeats nothing."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from flowtally.operators.aggregates import union_all
from flowtally.plans import enrich
from flowtally.plans.usage import daily_totals
from flowtally.schemas import RAW_SCHEMAS
from flowtally.streaming.usage_stream import (
    REGION_PAIR_SCHEMA,
    hot_subscribers,
    pair_stream,
    pair_writer,
    read_stream,
    run_to_end,
    start_file_sink,
    start_partial_totals,
)
from flowtally.targets import REGION_TABLES

from tables import flow, quota, write_tables

FIRST_A = [flow("s1", "001000", "10,20", 100, 10), flow("s1", "002000", "10,10", 50, 5), flow("s2", "003000", None, 9, 9)]
FIRST_B = [flow("s3", "000000", "10", 20, 2)]
FIRST_Q = [
    quota("s1", "2024-02-01 00:15:00", "10", 2),
    quota("s1", "2024-02-01 01:10:00", "20", 4),
    quota("s3", "2024-02-01 00:30:00", "10", 32),
    quota("s2", "2024-02-01 00:00:00", None, 16),
]
# Arriving after the restart: new rows, plus a repeat of a row already seen.
SECOND_A = [flow("s1", "010500", "10", 1000, 100), flow("s1", "001000", "10,20", 100, 10), flow("s2", "003000", "0", 7, 1)]
SECOND_Q = [quota("s1", "2024-02-01 00:15:00", "10", 2), quota("s1", "2024-02-01 01:30:00", "10", 64)]


def append_files(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def streams(spark, folder):
    flows = {r: read_stream(spark, folder, REGION_TABLES[r]) for r in ("A", "B")}
    return flows, read_stream(spark, folder, "quota_records")


def batch_pairs(spark, folder):
    flows = union_all(
        [spark.read.parquet(f"{folder}/{REGION_TABLES[r]}.parquet").withColumn("region", F.lit(r)) for r in ("A", "B")]
    )
    quota = enrich.dedup_quota(spark.read.parquet(f"{folder}/quota_records.parquet"))
    return enrich.band_pairs(enrich.dedup_flows(flows, ("region",)), quota, "2024-01-31--00", "2024-02-06--23", ("region",))


def rows(df):
    return Counter(tuple(r) for r in df.select(*sorted(df.columns)).collect())


def test_pairs_survive_a_restart(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "in"), flow_records_a=FIRST_A, flow_records_b=FIRST_B, quota_records=FIRST_Q)
    sink, ckpt = str(tmp_path / "pairs"), str(tmp_path / "ckpt")
    run_to_end(start_file_sink(pair_stream(*streams(spark, folder)), sink, ckpt, ["event_date_hour"]))
    first = spark.read.schema(REGION_PAIR_SCHEMA).parquet(sink)
    assert rows(first) == rows(batch_pairs(spark, folder).select(*REGION_PAIR_SCHEMA.fieldNames()))
    append_files(spark, folder, flow_records_a=SECOND_A, quota_records=SECOND_Q)
    run_to_end(start_file_sink(pair_stream(*streams(spark, folder)), sink, ckpt, ["event_date_hour"]))
    got = spark.read.schema(REGION_PAIR_SCHEMA).parquet(sink)
    assert rows(got) == rows(batch_pairs(spark, folder).select(*REGION_PAIR_SCHEMA.fieldNames()))


def test_running_totals_survive_a_restart(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "in"), flow_records_a=FIRST_A, flow_records_b=FIRST_B, quota_records=FIRST_Q)
    partials, ckpt = str(tmp_path / "partials"), str(tmp_path / "ckpt")
    run_to_end(start_partial_totals(pair_stream(*streams(spark, folder)), partials, ckpt))
    append_files(spark, folder, flow_records_a=SECOND_A, quota_records=SECOND_Q)
    run_to_end(start_partial_totals(pair_stream(*streams(spark, folder)), partials, ckpt))
    got = daily_totals(spark.read.parquet(partials).drop("batch_id"))
    assert rows(got) == rows(daily_totals(batch_pairs(spark, folder)))


def test_a_hot_subscriber_is_split_and_survives_a_restart(spark, tmp_path):
    """One made-up subscriber has a third of all flows, each paired with several quota records."""
    hot = [flow("hot", f"00{i // 60:02d}{i % 60:02d}", "10,20", i, 1) for i in range(0, 600, 7)]
    rest = [flow(f"s{i}", "001500", "10", i, 1) for i in range(170)]
    records = [quota("hot", f"2024-02-01 00:{m:02d}:00", key, m) for m in (5, 40) for key in ("10", "20")]
    folder = write_tables(spark, str(tmp_path / "in"), flow_records_a=hot + rest, quota_records=[*records, quota("s7", "2024-02-01 00:20:00", "10", 3)])
    kept, sink, ckpt = (str(tmp_path / name) for name in ("hot", "pairs", "ckpt"))

    def run():
        tables = [spark.read.parquet(f"{folder}/{name}.parquet") for name in REGION_TABLES.values()]
        found = hot_subscribers(tables, kept)
        run_to_end(start_file_sink(pair_stream(*streams(spark, folder), hot=found), sink, ckpt, ["event_date_hour"]))
        return found

    assert run() == ["hot"]
    # Now another subscriber has most flows, but the stream keeps the keys that its state is stored under.
    append_files(spark, folder, flow_records_a=[flow("s7", f"0020{i:02d}", "10", i, 2) for i in range(60)] + [flow("hot", "005959", "20", 5, 5)], quota_records=[quota("hot", "2024-02-01 00:50:00", "10", 9)])
    assert run() == ["hot"]
    got = spark.read.schema(REGION_PAIR_SCHEMA).parquet(sink)
    assert got.count() > 400 and rows(got) == rows(batch_pairs(spark, folder).select(*REGION_PAIR_SCHEMA.fieldNames()))


def test_a_stream_keeps_only_what_its_watermark_leaves_open(spark, tmp_path):
    """Ten days arrive at once; then a repeat, a late row, and a record that pairs with an earlier flow."""
    days = [f"202402{d:02d}" for d in range(1, 11)]
    flows = [flow("s1", "001000", "10", i, 1, day=d) for i, d in enumerate(days)]
    records = [quota("s1", f"{d[:4]}-{d[4:6]}-{d[6:]} 00:30:00", "10", 1) for d in days]
    folder = write_tables(spark, str(tmp_path / "in"), flow_records_a=flows, quota_records=records)
    sink, ckpt = str(tmp_path / "pairs"), str(tmp_path / "ckpt")
    run_to_end(start_file_sink(pair_stream(*streams(spark, folder)), sink, ckpt, ["event_date_hour"]))
    assert spark.read.parquet(sink).count() == 10
    assert spark.read.parquet(f"{ckpt}/open_rows/0").count() == 2  # the last day's flow and record
    append_files(spark, folder, flow_records_a=[flows[-1], flows[0]], quota_records=[quota("s1", "2024-02-10 00:40:00", "10", 2)])
    run_to_end(start_file_sink(pair_stream(*streams(spark, folder)), sink, ckpt, ["event_date_hour"]))
    assert spark.read.parquet(sink).count() == 11


def test_a_batch_that_runs_again_adds_only_what_is_missing(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "in"), flow_records_a=FIRST_A, flow_records_b=FIRST_B, quota_records=FIRST_Q)
    pairs = batch_pairs(spark, folder).select(*REGION_PAIR_SCHEMA.fieldNames())
    pairs = pairs.unionByName(pairs)  # pairs can be alike
    sink = str(tmp_path / "pairs")
    pair_writer(sink, ["event_date_hour"])(pairs.where("region = 'A'"), 0)  # stopped before it was through
    for _ in range(2):
        pair_writer(sink, ["event_date_hour"])(pairs, 0)
        assert rows(spark.read.schema(REGION_PAIR_SCHEMA).parquet(sink)) == rows(pairs)
