"""The daily chain on catalog tables, with one region behind the other and a run that stops half-way."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowtally.functions.columns import with_audit
from flowtally.jobs import catalog
from flowtally.jobs.catalog import CATALOG_TABLES, CURSOR_TABLE, RUN_LOG_TABLE, CatalogWarehouse, run_daily_chain
from flowtally.plans.cursors import cursor_row, read_position
from flowtally.plans.usage import region_pairs
from flowtally.sources.tables import insert_select
from flowtally.sources.usage import UsageTables
from flowtally.targets import DAILY_TARGET, REGION_TARGETS, UNION_TARGET

from tables import cursor, flow, quota, write_tables

LOADED = "2024-02-07 00:00:00"


def hour(h: int) -> str:
    return f"2024-02-01--{h:02d}"


@pytest.fixture()
def chain(spark, tmp_path):
    """Region A is enriched through 03, region B through 02; nothing is consolidated after 00."""
    flows = {name: [flow(sub, f"{h:02d}3000", "10", 10**h, 0) for h in range(1, 5)] for name, sub in (("flow_records_a", "a"), ("flow_records_b", "b"))}
    records = [quota(sub, f"2024-02-01 {h:02d}:30:00", "10", 1) for h in (1, 3) for sub in "ab"]
    start = [cursor(UNION_TARGET, hour(0)), cursor(DAILY_TARGET, hour(0))]
    tables = UsageTables(spark, write_tables(spark, str(tmp_path / "raw"), quota_records=records, load_cursors=start, **flows))
    for name in CATALOG_TABLES:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    wh = CatalogWarehouse.create(spark, str(tmp_path / "lake"), cursors=tables.cursors())
    for region in "AB":
        enrich_through(tables, wh, region, 0, 3 if region == "A" else 2)
    return tables, wh


def enrich_through(tables, wh, region, after, last):
    rows = region_pairs(tables).where((F.col("region") == region) & F.col("event_date_hour").between(hour(after + 1), hour(last)))
    insert_select(with_audit(rows, f"hourly{last}", region, LOADED), REGION_TARGETS[region], ["event_date_hour"])
    wh.commit(cursor_row(wh.spark, REGION_TARGETS[region], hour(last), f"hourly{last}.{region}"))


def volumes(df) -> dict[str, int]:
    return {r[0]: r[1] for r in df.groupBy("msisdn").agg(F.sum("vol_inc")).collect()}


def test_a_lagging_region_loses_no_hour(spark, chain):
    tables, wh = chain
    assert run_daily_chain(tables, wh, "run1", LOADED) == hour(2)
    # Flow 01:30 pairs with one record, 02:30 with two, 03:30 and 04:30 with one each.
    assert volumes(spark.table(DAILY_TARGET)) == {"a": 10 + 200, "b": 10 + 200}
    enrich_through(tables, wh, "B", 2, 4)
    assert run_daily_chain(tables, wh, "run2", LOADED) == hour(3)
    assert volumes(spark.table(DAILY_TARGET)) == {"a": 1210, "b": 1210}
    assert run_daily_chain(tables, wh, "run3", LOADED) == hour(3)
    assert volumes(wh.table(DAILY_TARGET)) == {"a": 1210, "b": 1210}
    assert {read_position(wh.cursors(), t) for t in (UNION_TARGET, DAILY_TARGET)} == {hour(3)}
    log = spark.table(RUN_LOG_TABLE).where("invocation_id = 'run1'").select("name", "rows_affected").collect()
    assert {tuple(r) for r in log} == {("flow_records_a", 0), ("flow_records_b", 0), ("quota_records", 0), ("flow_quota_union", 6), ("flow_quota_union", 0), ("flow_quota_daily", 2)}
    parts = {t: [f.name for f in spark.catalog.listColumns(t) if f.isPartition] for t in (UNION_TARGET, DAILY_TARGET, CURSOR_TABLE)}
    assert parts == {UNION_TARGET: ["event_date_hour"], DAILY_TARGET: ["event_date"], CURSOR_TABLE: []}


@pytest.mark.parametrize("stopped", [UNION_TARGET, DAILY_TARGET])
def test_rows_of_a_stopped_run_are_never_read(spark, chain, monkeypatch, stopped):
    tables, wh = chain

    def stop_before_commit(session, target, position, job_id):
        if target == stopped:
            raise RuntimeError("stopped")
        return cursor_row(session, target, position, job_id)

    with monkeypatch.context() as patch:
        patch.setattr(catalog, "cursor_row", stop_before_commit)
        with pytest.raises(RuntimeError):
            run_daily_chain(tables, wh, "run1", LOADED)
    assert spark.table(stopped).count() > 0 and wh.table(stopped).count() == 0
    run_daily_chain(tables, wh, "run2", LOADED)
    assert volumes(wh.table(DAILY_TARGET)) == {"a": 210, "b": 210}


def test_a_failed_data_test_keeps_rows_out_of_the_totals(spark, chain):
    tables, wh = chain
    enriched = spark.table(REGION_TARGETS["A"]).limit(1).withColumn("msisdn", F.lit(None).cast("string")).withColumn("event_date_hour", F.lit(hour(2)))
    insert_select(enriched, REGION_TARGETS["A"])
    run_daily_chain(tables, wh, "run1", LOADED)
    assert spark.table(DAILY_TARGET).count() == 0 and read_position(wh.cursors(), DAILY_TARGET) == hour(0)
    log = {r.job_id.split(".")[-1]: (r.resource_type, r.status, r.rows_affected) for r in wh.run_log().where("name in ('flow_quota_union', 'flow_quota_daily')").collect()}
    assert log == {"flow_quota_union": ("model", "success", 7), "not_null_flow_quota_union_msisdn": ("test", "fail", 1), "flow_quota_daily": ("model", "skipped", 0)}


def test_raw_feeds_are_views_for_sql(spark, chain):
    for name in catalog.STAGED_TABLES:
        catalog.create_staging_view(*chain, name)
    found = spark.sql("SELECT f.tokenized_msisdn, count(*) AS n FROM staging.flow_records_a f JOIN staging.quota_records q USING (tokenized_msisdn) GROUP BY 1")
    assert [tuple(r) for r in found.collect()] == [("a", 8)]
    assert spark.table("staging.flow_records_b").schema == chain[0].flows("B").schema


def test_inserts_go_by_name_into_the_stored_order(spark, chain):
    insert_select(spark.createDataFrame([("job", hour(9), "t", "2024-02-01")], "lst_updtd_job_id string, lst_tgt_prtn_hr_val string, tgt_tbl_name string, lst_tgt_prtn_dt_val string"), CURSOR_TABLE)
    assert [tuple(r) for r in spark.table(CURSOR_TABLE).where("tgt_tbl_name = 't'").collect()] == [("t", hour(9), "2024-02-01", "job")]


def test_a_target_without_a_position_stops_the_chain(spark, chain):
    tables, wh = chain
    spark.sql(f"DROP TABLE {CURSOR_TABLE}")
    wh = CatalogWarehouse.create(spark, f"{wh.root}/other")
    with pytest.raises(ValueError, match=DAILY_TARGET):
        run_daily_chain(tables, wh, "run1", LOADED)
