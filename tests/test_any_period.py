"""Jobs work on data of any period and on rows filed under far-off hours; the rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowtally.plans import runlog, usage
from flowtally.schemas import RAW_SCHEMAS
from flowtally.sources.tables import replace_partitions


@pytest.fixture(scope="module")
def march(spark, tmp_path_factory):
    """One flow of March that meets a quota record, and flows filed under 1970 and 9999."""
    folder = str(tmp_path_factory.mktemp("march"))
    values = {"tokenized_msisdn": "s", "monitoring_key_tag": "7", "vol_inc": 10, "vol_out": 1}
    flows = [values | {"timestamp": "20240305101500", "event_date_hour": h} for h in ("2024-03-05--10", "1970-01-01--00", "9999-12-31--23")]
    quota = [{"tokenized_msisdn": "s", "reserved_2": "7", "time": "2024-03-05 10:30:00", "quota_usage": 5, "event_date": "2024-03-05", "event_date_hour": "2024-03-05--11"}]
    for name, rows in (("flow_records_a", flows), ("flow_records_b", []), ("quota_records", quota)):
        schema = RAW_SCHEMAS[name]
        spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_totals_of_another_month(spark, march):
    rows = usage.usage_backfill(spark, march).collect()
    assert [(r.event_date, r.vol_inc) for r in rows] == [("2024-03-05", 10)]
    assert usage.usage_backfill(spark, march, last="2024-02-29--23").count() == 0


def test_reports_finish_with_far_off_hours(spark, march):
    hours = {r.event_date_hour: (r.flow_tags, r.matched_tags, r.pairs) for r in usage.match_rate_by_hour(spark, march).collect()}
    assert hours == {"2024-03-05--10": (1, 1, 1), "1970-01-01--00": (1, 0, 0), "9999-12-31--23": (1, 0, 0)}
    assert {r.flow_date: r.enriched_vol_inc for r in usage.fanout_inflation(spark, march).collect()} == {"2024-03-05": 10, "1970-01-01": 0, "9999-12-31": 0}
    assert {r.flow_date: r.enriched_vol_inc for r in usage.usage_reconciliation_daily(spark, march).collect()} == {"2024-03-05": 10, "1970-01-01": 0, "9999-12-31": 0}
    assert usage.quota_key_coverage(spark, march).count() == 3


def test_counts_beyond_32_bits_are_logged_as_the_largest(spark):
    schema = RAW_SCHEMAS["run_results"]
    row = {"invocation_id": "r", "node_unique_id": "n", "status": "success", "rows_affected": 3_000_000_000}
    results = spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames())], schema)
    assert runlog.flatten_results(results).first().rows_affected == 2**31 - 1


def test_partitions_with_odd_names_are_cleared(spark, tmp_path):
    path = str(tmp_path / "table")
    table = spark.createDataFrame([(1, "a/b:c"), (2, "plain")], "x int, day string")
    replace_partitions(table, path, table.schema, "day", ["a/b:c", "plain"])
    replace_partitions(table.where(F.col("x") == 2), path, table.schema, "day", ["a/b:c", "plain"])
    assert [tuple(r) for r in spark.read.schema(table.schema).parquet(path).collect()] == [(2, "plain")]
