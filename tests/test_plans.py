"""Physical plans: filters reach the scans, pairs come from equi-joins, and nothing runs in Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from flowtally.plans import profiles, reports, usage

from support import tables_dir

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _report_jobs():
    import inspect

    from flowtally.plans import cursors, runlog
    from flowtally.sources import validate
    from flowtally.streaming import lateness

    jobs = []
    for mod in (usage, profiles, reports, cursors, runlog, validate, lateness):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and params[:2] == ["spark", "tables_dir"]:
                jobs.append(pytest.param(fn, id=name))
    return jobs


@pytest.mark.parametrize("job", _report_jobs())
def test_no_cross_join_or_python(spark, job):
    text = plan_text(job(spark, tables_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in text, op


def test_hour_range_is_pushed_into_both_scans(spark):
    text = plan_text(usage.usage_backfill(spark, tables_dir("sf0.001"), first="2024-01-31--00", last="2024-02-06--23"))
    assert "GreaterThanOrEqual(event_date_hour,2024-01-31--00)" in text
    assert "GreaterThanOrEqual(event_date_hour,2024-01-30--23)" in text
    assert "LessThanOrEqual(event_date_hour,2024-02-07--00)" in text


def test_one_hour_job_reads_only_its_hours(spark):
    text = plan_text(usage.band_join_one_hour(spark, tables_dir("sf0.001"), "A", "2024-02-02--11"))
    assert "EqualTo(event_date_hour,2024-02-02--11)" in text or "LessThanOrEqual(event_date_hour,2024-02-02--11)" in text
    assert "GreaterThanOrEqual(event_date_hour,2024-02-02--10)" in text


def test_projection_is_pruned(spark):
    text = plan_text(reports.hot_key_share_by_hour(spark, tables_dir("sf0.001")))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("vol_inc" not in s and "application" not in s for s in schemas)


def test_top_k_limits_each_group_before_the_shuffle(spark):
    text = plan_text(reports.top_applications_daily(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_hot_subscriber_is_salted_without_changing_totals(spark):
    from datetime import datetime, timedelta

    from flowtally.plans import enrich
    from flowtally.plans.usage import daily_totals
    from flowtally.schemas import DEDUP_FLOW_SCHEMA, DEDUP_QUOTA_SCHEMA

    base = datetime(2024, 2, 1, 0, 0)
    hour = "2024-02-01--00"
    # One subscriber-hour holds a third of all flow tags.
    hot = [("hot", None, base + timedelta(seconds=i), "4G", "app", "cat", i, 1, "ip", 1, "loc", "1", "1", hour) for i in range(300)]
    cold = [(f"s{i}", None, base, "4G", "app", "cat", i, 1, "ip", 1, "loc", "1", "1", hour) for i in range(600)]
    flows = spark.createDataFrame(hot + cold, DEDUP_FLOW_SCHEMA)
    quota_rows = [(s, "p", None, base, "k", "c", "plan", "active", "1", "cell", 5, "2024-02-01", hour) for s in ["hot", "s1", "s2"]]
    quota = spark.createDataFrame(quota_rows, DEDUP_QUOTA_SCHEMA)
    salted = enrich.band_pairs(flows, quota, hour, hour, hot_rows=100)
    assert "_salt" in plan_text(salted)
    plain = enrich.band_pairs(flows, quota, hour, hour)
    assert sorted(map(tuple, daily_totals(salted).collect())) == sorted(map(tuple, daily_totals(plain).collect()))
    assert salted.count() == 302


def test_hour_filters_prune_partitioned_tables(spark, tmp_path):
    from flowtally.sources.tables import read_table

    folder = str(tmp_path)
    for name in ("flow_records_a", "quota_records"):
        read_table(spark, tables_dir("sf0.001"), name).write.partitionBy("event_date_hour").parquet(f"{folder}/{name}.parquet")
    text = plan_text(usage.band_join_one_hour(spark, folder, "A", "2024-02-02--11"))
    filters = [line for line in text.splitlines() if line.startswith("PartitionFilters")]
    assert len(filters) == 2
    assert any("2024-02-02--11" in f and "2024-02-02--10" not in f for f in filters)
    assert any("2024-02-02--10" in f and "2024-02-02--12" in f for f in filters)
