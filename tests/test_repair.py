"""Repairs of late hours and restated dates, on small made-up tables with hand-worked rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flowtally.jobs.repair import restate_dates, run_repair
from flowtally.jobs.steps import daily_partials, run_consolidation, run_daily, run_hourly_step
from flowtally.jobs.warehouse import Warehouse
from flowtally.schemas import ENRICHED_SCHEMA
from flowtally.sources.usage import UsageTables
from flowtally.targets import REGION_TARGETS

from tables import cursor, flow, quota, write_tables

A, B = REGION_TARGETS["A"], REGION_TARGETS["B"]
LOADED = "2024-02-07 00:00:00"


def hour(h: int) -> str:
    return f"2024-02-01--{h:02d}"


def landing(table: str, h: int, landed: str) -> tuple:
    return (table, hour(h), dt.datetime.fromisoformat(f"2024-02-01 {landed}"))


def pairs(wh: Warehouse) -> set[tuple]:
    rows = wh.table(A, ENRICHED_SCHEMA).collect()
    return {(r.event_date_hour[-2:], r.vol_inc, r.quota_usage, r.wrkflw_exec_id) for r in rows}


def test_only_hours_with_late_inputs_are_replaced(spark, tmp_path):
    flows = [flow("s1", f"{h:02d}3000", "10", 100 + h, 0) for h in (1, 2, 3, 6, 7)]
    records = [quota("s1", f"2024-02-01 {h:02d}:20:00", "10", h) for h in (1, 3, 6)]
    landings = [landing("flow_records_a", h, f"{h + 1:02d}:05:00") for h in (1, 2, 6, 7)]
    # The job for an hour runs three hours after the hour began. Quota hour 03 landed at 05:30, after the
    # run for flow hour 02 and before those for 03 and 04. It was delivered again much later.
    landings += [landing("quota_records", 1, "02:05:00"), landing("quota_records", 3, "05:30:00"), landing("quota_records", 3, "20:00:00")]
    landings += [landing("quota_records", 6, "23:00:00")]  # after the cursor's hour plus three: hours 05 to 07 are late
    root = write_tables(
        spark, str(tmp_path / "raw"), flow_records_a=flows, quota_records=records, feed_landings=landings, load_cursors=[cursor(A, hour(6))]
    )
    tables = UsageTables(spark, root)
    wh = Warehouse.create(spark, str(tmp_path / "wh"), cursors=tables.cursors())
    # What earlier runs left: a right row in hour 01, wrong ones in 02, and rows in 05 that nothing supports now.
    old = [(1, 101, 1), (2, 999, 9), (5, 999, 9)]
    stored = spark.createDataFrame([(hour(h), v, q) for h, v, q in old], "event_date_hour string, vol_inc long, quota_usage long")
    for field in ENRICHED_SCHEMA:
        if field.name not in stored.columns:
            stored = stored.withColumn(field.name, F.lit("old" if field.name == "wrkflw_exec_id" else None).cast(field.dataType))
    stored.select(ENRICHED_SCHEMA.fieldNames()).write.partitionBy("event_date_hour").parquet(wh.table_path(A))

    assert run_repair(tables, wh, "fix", LOADED) == {"A": [hour(2), hour(5), hour(6)]}
    # Flow 02:30 pairs with the quota records of 03:20 only: 01:20 is more than an hour away.
    expected = {("01", 101, 1, "old"), ("02", 102, 3, "fix"), ("06", 106, 6, "fix")}
    assert pairs(wh) == expected
    assert [tuple(r) for r in wh.cursors().collect()] == [cursor(A, hour(6))]
    assert [(r.result_id, r.status, r.rows_affected) for r in wh.run_log().collect()] == [("fix.model.usage_mart.flow_quota_joined_a", "success", 2)]
    run_repair(tables, wh, "fix", LOADED)
    assert pairs(wh) == expected


def test_partitions_that_have_not_landed_are_not_read(spark, tmp_path):
    flows = [flow("s1", "013000", "10", 1, 0), flow("s1", "023000", "10", 2, 0)]
    records = [quota("s1", "2024-02-01 01:40:00", "10", 4), quota("s1", "2024-02-01 02:10:00", "10", 8)]
    landings = [landing("flow_records_a", 1, "09:00:00"), landing("quota_records", 1, "02:00:00")]
    root = write_tables(spark, str(tmp_path / "raw"), flow_records_a=flows, quota_records=records, feed_landings=landings, load_cursors=[cursor(A, hour(5))])
    tables = UsageTables(spark, root)
    wh = Warehouse.create(spark, str(tmp_path / "wh"), cursors=tables.cursors())
    assert run_repair(tables, wh, "fix", LOADED) == {"A": [hour(1)]}
    assert pairs(wh) == {("01", 1, 4, "fix")}


def published(wh: Warehouse) -> list[tuple]:
    return sorted((r.event_date or "", r.msisdn, r.vol_inc, r.quota_usage, r.wrkflw_exec_id) for r in daily_partials(wh).collect())


def test_restated_dates_take_the_place_of_every_run_that_wrote_them(spark, tmp_path):
    # The flow filed at 23:30 pairs with a quota record of the next date, so it counts there.
    flows = [flow("s1", "100000", "10", 1, 0), flow("s1", "120000", "10", 2, 0), flow("s1", "233000", "10", 4, 0), flow("s2", "003000", "10", 8, 0, day="20240202")]
    records = [quota("s1", "2024-02-01 10:10:00", "10", 1), quota("s1", "2024-02-01 12:10:00", "10", 1), quota("s1", "2024-02-02 00:10:00", "10", 1), quota("s2", "2024-02-02 00:10:00", "10", 1)]
    start = [cursor(t, "2024-02-01--09") for t in (A, B)]
    root = write_tables(spark, str(tmp_path / "raw"), flow_records_a=flows, quota_records=records, load_cursors=start)
    tables = UsageTables(spark, root)
    wh = Warehouse.create(spark, str(tmp_path / "wh"), cursors=tables.cursors())
    for step in range(15):
        run_hourly_step(tables, wh, "A", "hourly", LOADED)
        if step in (0, 2, 14):  # three daily runs: through 10:00, 12:00 and 00:00 of the next date
            run_consolidation(wh, f"run{step}", LOADED, start_hour="2024-02-01--00")
            run_daily(wh, f"run{step}", LOADED, start_hour="2024-02-01--00")
    first, second = "2024-02-01", "2024-02-02"
    before = [(first, "s1", 1, 1, "run0"), (first, "s1", 2, 1, "run2"), (second, "s1", 4, 1, "run14"), (second, "s2", 8, 1, "run14")]
    assert published(wh) == before
    assert restate_dates(tables, wh, first, first, "restate", LOADED) == 1
    after = [(first, "s1", 3, 2, "restate"), *before[2:]]
    assert published(wh) == after
    restate_dates(tables, wh, first, first, "restate", LOADED)
    assert published(wh) == after
    restate_dates(tables, wh, second, "2024-02-09", "restate", LOADED)
    assert published(wh) == [after[0], (second, "s1", 4, 1, "restate"), (second, "s2", 8, 1, "restate")]
