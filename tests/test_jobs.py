"""Scheduled jobs: cursors, run log, safe retries and lagging regions, on small built tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowtally.jobs.catchup import HourlyCatchup
from flowtally.jobs.steps import append_run_results, daily_partials, run_daily, run_hourly_step, write_daily_partials
from flowtally.jobs.warehouse import Warehouse
from flowtally.plans.cursors import read_position
from flowtally.schemas import ENRICHED_SCHEMA, RUN_RESULTS_SCHEMA
from flowtally.sources.usage import UsageTables
from flowtally.targets import DAILY_TARGET, REGION_TARGETS, UNION_TARGET

from tables import cursor, flow, quota, write_tables

A, B = REGION_TARGETS["A"], REGION_TARGETS["B"]

FLOWS_A = [
    flow("s1", "001000", "10,20", 100, 10),
    flow("s1", "002000", "10", 50, 5),
    flow("s1", "010500", "10", 1000, 100),
    flow("s1", "030500", "10", 7, 7),
]
FLOWS_B = [flow("s3", "000000", "10", 20, 2), flow("s3", "020000", "10", 30, 3)]
QUOTA = [
    quota("s1", "2024-02-01 00:15:00", "10", 2),
    quota("s1", "2024-02-01 01:10:00", "20", 4),
    quota("s3", "2024-02-01 00:30:00", "10", 32),
    quota("s3", "2024-02-01 02:30:00", "10", 8),
    quota("s9", "2024-02-01 03:00:00", "10", 1),
    quota("s9", "2024-02-01 04:00:00", "10", 1),
]


@pytest.fixture()
def folder(tmp_path):
    return str(tmp_path)


def tables_with(spark, folder, cursors, flows_a=FLOWS_A, flows_b=FLOWS_B):
    root = write_tables(
        spark,
        f"{folder}/raw",
        flow_records_a=flows_a,
        flow_records_b=flows_b,
        quota_records=QUOTA,
        load_cursors=cursors,
    )
    tables = UsageTables(spark, root)
    wh = Warehouse.create(spark, f"{folder}/wh", cursors=tables.cursors(), run_log=tables.run_log())
    return tables, wh


def hour_rows(wh, target, hour):
    return wh.table(target, ENRICHED_SCHEMA).where(F.col("event_date_hour") == hour).count()


def test_hourly_step_appends_commits_and_logs(spark, folder):
    tables, wh = tables_with(spark, folder, [cursor(A, "2024-01-31--23")])
    assert run_hourly_step(tables, wh, "A", "run1", "2024-02-07 00:00:00") == "2024-02-01--00"
    assert hour_rows(wh, A, "2024-02-01--00") == 3
    assert read_position(wh.cursors(), A) == "2024-02-01--00"
    log = wh.run_log().collect()
    assert [(r.result_id, r.rows_affected) for r in log] == [("run1.model.usage_mart.flow_quota_joined_a", 3)]
    rows = wh.table(A, ENRICHED_SCHEMA).collect()
    assert {r.job_id for r in rows} == {"run1.model.usage_mart.flow_quota_joined_a"}
    assert {r.load_user for r in rows} == {"etl_user"}


def test_hour_without_matches_still_advances(spark, folder):
    tables, wh = tables_with(spark, folder, [cursor(A, "2024-02-01--01")])
    assert run_hourly_step(tables, wh, "A", "run1", None) == "2024-02-01--02"
    assert read_position(wh.cursors(), A) == "2024-02-01--02"
    assert hour_rows(wh, A, "2024-02-01--02") == 0


def test_hourly_step_needs_a_cursor(spark, folder):
    tables, wh = tables_with(spark, folder, [])
    with pytest.raises(ValueError):
        run_hourly_step(tables, wh, "A", "run1", None)
    # The failed step is still logged, with its status.
    assert [(r.job_id, r.status) for r in wh.run_log().collect()] == [("model.usage_mart.flow_quota_joined_a", "error")]


def test_catchup_stops_at_ready_hour_and_consolidates_from_the_lagging_region(spark, folder):
    tables, wh = tables_with(spark, folder, [cursor(A, "2024-02-01--01"), cursor(B, "2024-01-31--23"), cursor(UNION_TARGET, "2024-01-31--23")])
    job = HourlyCatchup(tables, wh, "run1", None)
    batches = job.run()
    # Quota hours land through 04, so flow hour 03 is the last ready one for A; B's last flow hour is 02.
    assert batches["A"] == ["2024-02-01--02", "2024-02-01--03"]
    assert batches["B"] == ["2024-02-01--00", "2024-02-01--01", "2024-02-01--02"]
    assert read_position(wh.cursors(), A) == "2024-02-01--03"
    assert read_position(wh.cursors(), B) == "2024-02-01--02"
    # The consolidation cursor stops at the lowest regional cursor, not the leader's hour.
    assert read_position(wh.cursors(), UNION_TARGET) == "2024-02-01--02"
    steps = sorted(r.job_id for r in wh.run_log().collect())
    assert steps == sorted(
        ["model.usage_mart.flow_quota_joined_a", "model.usage_mart.flow_quota_joined_b", "model.usage_mart.flow_quota_union"]
    )


def test_catchup_cold_start_begins_at_start_hour(spark, folder):
    tables, wh = tables_with(spark, folder, [])
    job = HourlyCatchup(tables, wh, "run1", None, start_hour="2024-02-01--01")
    assert job.plan()["A"][0] == "2024-02-01--01"


def batch_content(job):
    return sorted(tuple(r) for r in job.batch_rows().drop("load_ts").collect())


def test_rerun_after_stop_equals_one_clean_run(spark, folder):
    cursors = [cursor(A, "2024-01-31--23"), cursor(B, "2024-01-31--23")]
    # The first attempt sees an extra flow that is gone when the job is rerun.
    tables, wh = tables_with(spark, folder, cursors, flows_a=FLOWS_A + [flow("s9", "031000", "10", 9, 9)])
    stopped = HourlyCatchup(tables, wh, "run1", None)
    stopped.plan()
    stopped.write()
    assert hour_rows(wh, A, "2024-02-01--03") == 2
    second = write_tables(
        spark, f"{folder}/second", flow_records_a=FLOWS_A, flow_records_b=FLOWS_B, quota_records=QUOTA, load_cursors=cursors
    )
    tables2 = UsageTables(spark, second)
    rerun = HourlyCatchup(tables2, wh, "run2", "2024-02-07 00:00:00")
    rerun.run()
    clean_tables, clean_wh = tables_with(spark, f"{folder}/clean", cursors)
    clean = HourlyCatchup(clean_tables, clean_wh, "run2", "2024-02-07 00:00:00")
    clean.run()
    assert batch_content(rerun) == batch_content(clean)
    assert hour_rows(wh, A, "2024-02-01--03") == 0
    assert read_position(wh.cursors(), A) == read_position(clean_wh.cursors(), A)


def test_daily_run_commits_its_fixed_bound(spark, folder):
    tables, wh = tables_with(spark, folder, [cursor(A, "2024-01-31--23"), cursor(B, "2024-01-31--23"), cursor(UNION_TARGET, "2024-01-31--23"), cursor(DAILY_TARGET, "2024-01-31--23")])
    HourlyCatchup(tables, wh, "run1", None).run()
    lo, hi, written = run_daily(wh, "run1", None)
    assert (lo, hi) == ("2024-02-01--00", "2024-02-01--02")
    assert written > 0
    assert read_position(wh.cursors(), DAILY_TARGET) == "2024-02-01--02"


def test_daily_retry_before_commit_does_not_double_partials(spark, folder):
    tables, wh = tables_with(spark, folder, [cursor(A, "2024-01-31--23"), cursor(B, "2024-01-31--23"), cursor(UNION_TARGET, "2024-01-31--23"), cursor(DAILY_TARGET, "2024-01-31--23")])
    HourlyCatchup(tables, wh, "run1", None).run()
    # A first attempt writes its partials and stops before committing; the rerun writes them again.
    write_daily_partials(wh, "run1", "2024-02-07 00:00:00", "2024-02-01--00", "2024-02-01--02")
    once = sorted(tuple(r) for r in daily_partials(wh).collect())
    lo, hi, _ = run_daily(wh, "run1", "2024-02-07 00:00:00")
    assert (lo, hi) == ("2024-02-01--00", "2024-02-01--02")
    assert sorted(tuple(r) for r in daily_partials(wh).collect()) == once


def test_run_log_append_writes_nothing_without_results(spark, folder):
    tables, wh = tables_with(spark, folder, [])
    assert append_run_results(wh, spark.createDataFrame([], RUN_RESULTS_SCHEMA)) == 0
    assert wh.run_log().count() == 0
    results = spark.createDataFrame(
        [("inv", "model.x", "db", "sch", "x", "model", "success", 1.5, None), ("inv", None, None, None, None, None, "error", None, 3)],
        RUN_RESULTS_SCHEMA,
    )
    assert append_run_results(wh, results) == 2
    got = sorted((r.result_id, r.rows_affected) for r in wh.run_log().collect() if r.result_id)
    assert got == [("inv.model.x", 0)]


def test_daily_table_tells_an_empty_date_from_null(spark, folder):
    record = quota("s1", "2024-02-01 00:15:00", "10", 1)
    dated = [record[:10] + (date,) + record[11:] for date in ("", None, "2024-02-01")]
    start = [cursor(t, "2024-01-31--23") for t in (A, B, UNION_TARGET, DAILY_TARGET)]
    flows = {"flow_records_a": [flow("s1", "001000", "10", 100, 10)], "flow_records_b": FLOWS_B[:1]}
    quota_records = [*dated, quota("s9", "2024-02-01 01:00:00", "10", 1)]
    tables = UsageTables(spark, write_tables(spark, f"{folder}/raw", **flows, quota_records=quota_records, load_cursors=start))
    wh = Warehouse.create(spark, f"{folder}/wh", cursors=tables.cursors())
    HourlyCatchup(tables, wh, "run1", None).run()
    for _ in range(2):  # the second write stands for a retry
        write_daily_partials(wh, "run1", None, "2024-02-01--00", "2024-02-01--00")
        dates = [r.event_date for r in daily_partials(wh).collect()]
        assert sorted(dates, key=str) == ["", "2024-02-01", None]
