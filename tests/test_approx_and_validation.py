"""Approximate reports stay within their stated error; validation splits rows and checks schemas."""

from __future__ import annotations

import os

import duckdb
import pytest

from flowtally.plans import reports
from flowtally.schemas import FLOW_SCHEMA
from flowtally.sources import validate
from flowtally.sources.tables import SchemaMismatch, read_table

from support import tables_dir

FOLDERS = ["sf0.01", "odd"]


def con(folder):
    c = duckdb.connect()
    for name in ("flow_records_a", "flow_records_b", "quota_records"):
        c.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir(folder), name + '.parquet')}')")
    c.execute(
        "CREATE VIEW f AS SELECT 'A' AS region, * FROM flow_records_a UNION ALL SELECT 'B' AS region, * FROM flow_records_b"
    )
    return c


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_subscribers_within_five_percent(spark, folder):
    exact = dict(
        ((r, d), n)
        for r, d, n in con(folder)
        .sql("SELECT region, substr(event_date_hour,1,10), count(DISTINCT tokenized_msisdn) FROM f GROUP BY ALL")
        .fetchall()
    )
    got = {(r.region, r.flow_date): r.subscribers for r in reports.approx_distinct_subscribers_daily(spark, tables_dir(folder)).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_volume_quantiles_meet_rank_error(spark, folder):
    values = {}
    for app, v in con(folder).sql("SELECT application, vol_inc FROM f WHERE application IS NOT NULL AND vol_inc IS NOT NULL").fetchall():
        values.setdefault(app, []).append(v)
    rows = reports.approx_volume_quantiles_by_app(spark, tables_dir(folder)).collect()
    assert {r.application for r in rows} == set(values)
    for r in rows:
        vs = values[r.application]
        n = len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vs
            assert sum(x <= v for x in vs) >= (q - 0.01) * n
            assert sum(x < v for x in vs) <= (q + 0.01) * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_complete_and_tight(spark, folder):
    c = con(folder)
    totals = dict(c.sql("SELECT region, count(*) FROM f GROUP BY region").fetchall())
    counts = {(r, m): n for r, m, n in c.sql("SELECT region, tokenized_msisdn, count(*) FROM f WHERE tokenized_msisdn IS NOT NULL GROUP BY ALL").fetchall()}
    got = {(r.region, r.msisdn): r.est_rows for r in reports.approx_heavy_hitters(spark, tables_dir(folder)).collect()}
    for (region, m), n in counts.items():
        if n >= 0.01 * totals[region]:
            assert (region, m) in got
    for (region, m), est in got.items():
        assert counts[(region, m)] >= 0.009 * totals[region]
        assert abs(est - counts[(region, m)]) <= 0.001 * totals[region]


def test_validation_puts_every_row_in_exactly_one_output(spark):
    folder = tables_dir("odd")
    ok = validate.scan_flows_validated(spark, folder)
    bad = validate.flow_quarantine(spark, folder)
    total = sum(read_table(spark, folder, n).count() for n in ("flow_records_a", "flow_records_b"))
    assert ok.count() + bad.count() == total
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= {"bad_hour_key", "null_subscriber", "bad_timestamp"}


def test_quarantine_table_keeps_the_rows_of_every_run(spark):
    before = {r.run_id for r in validate.quarantined(spark, "flow_quarantine").select("run_id").distinct().collect()}
    validate.scan_flows_validated(spark, tables_dir("odd"))
    bad = validate.flow_quarantine(spark, tables_dir("odd")).count()
    runs = validate.quarantined(spark, "flow_quarantine").groupBy("run_id").count().collect()
    assert [r["count"] for r in runs if r.run_id not in before] == [bad, bad]


def test_schema_mismatch_fails_the_read(spark, tmp_path):
    wrong = FLOW_SCHEMA.simpleString().replace("client_port:int", "client_port:string")
    spark.createDataFrame([], wrong).write.parquet(str(tmp_path / "flow_records_a.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "flow_records_a")
    missing = ", ".join(f.name + " " + f.dataType.simpleString() for f in FLOW_SCHEMA.fields if f.name != "location")
    spark.createDataFrame([], missing).write.parquet(str(tmp_path / "flow_records_b.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "flow_records_b", all_files=True)


def test_one_file_without_a_column_fails_the_read_and_is_named(spark, tmp_path):
    """Made-up volumes and ports of -1 and NULL are ordinary values."""
    path = str(tmp_path / "flow_records_a.parquet")
    whole = spark.createDataFrame([("s", "20240201000000", None, "a", "c", -1, None, "ip", -1, "l", "10", "2024-02-01--00")], FLOW_SCHEMA).coalesce(1)
    whole.write.parquet(path)
    assert read_table(spark, str(tmp_path), "flow_records_a", all_files=True).collect() == whole.collect()
    for column in ("location", "vol_out", "client_port"):
        known = {f for f in os.listdir(path)}
        whole.drop(column).write.mode("append").parquet(path)
        added = next(f for f in os.listdir(path) if f not in known and f.endswith(".parquet"))
        with pytest.raises(Exception, match=f"missing column {column} in .*{added}"):
            read_table(spark, str(tmp_path), "flow_records_a", all_files=True).select(column).collect()


def test_partitioned_raw_tables_pass_the_schema_check(spark, tmp_path):
    from pyspark.sql import functions as F

    flows = read_table(spark, tables_dir("sf0.001"), "flow_records_a")
    flows.write.partitionBy("event_date_hour").parquet(str(tmp_path / "flow_records_a.parquet"))
    quota = read_table(spark, tables_dir("sf0.001"), "quota_records")
    # A date-like partition value would be inferred as a date; the declared type is string.
    quota.write.partitionBy("event_date").parquet(str(tmp_path / "quota_records.parquet"))
    back = read_table(spark, str(tmp_path), "flow_records_a", all_files=True)
    assert back.count() == flows.count() and dict(back.dtypes)["event_date_hour"] == "string"
    q = read_table(spark, str(tmp_path), "quota_records")
    assert q.where(F.col("event_date") == "2024-02-01").count() == quota.where(F.col("event_date") == "2024-02-01").count()
