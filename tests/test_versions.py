"""Versions of the daily table: published whole with their cursor, or not at all, and kept as they were."""

from __future__ import annotations

import pytest

from flowtally.jobs.versions import DailyVersions, publish_daily_run
from flowtally.schemas import CONSOLIDATED_SCHEMA, DAILY_PARTIAL_SCHEMA

START = "2024-02-01--00"


def table_rows(spark, schema, *rows):
    """Made-up rows; columns that are not given stay NULL."""
    return spark.createDataFrame([tuple(row.get(name) for name in schema.fieldNames()) for row in rows], schema)


def totals(df):
    return sorted((r.event_date or "", r.vol_inc) for r in df.collect())


@pytest.fixture()
def table(spark, tmp_path):
    return DailyVersions(spark, str(tmp_path / "daily"))


def test_earlier_versions_stay_as_they_were(spark, table):
    day = lambda date, volume: table_rows(spark, DAILY_PARTIAL_SCHEMA, {"event_date": date, "vol_inc": volume})
    assert table.read().count() == 0 and table.history().count() == 0
    assert table.publish(day("2024-02-01", 1).union(day(None, 5)), "one", "2024-02-01--23") == 1
    assert table.publish(day("2024-02-01", 2).union(day("2024-02-02", 3)), "two", "2024-02-02--23") == 2
    assert table.publish(day("2024-02-01", 0).limit(0), "none", "2024-02-03--23") == 3
    assert table.publish(day("2024-02-01", 30), "fix", "2024-02-03--23", ("2024-02-01", "2024-02-01")) == 4
    first, second = [("", 5), ("2024-02-01", 1)], [("", 5), ("2024-02-01", 1), ("2024-02-01", 2), ("2024-02-02", 3)]
    assert [totals(table.read(v)) for v in (1, 2, 3)] == [first, second, second]
    assert totals(table.read()) == [("", 5), ("2024-02-01", 30), ("2024-02-02", 3)]
    history = {(r.version, r.event_date): (r.run_id, r.through_hour[:10], r["rows"], r.vol_inc, r.vol_out) for r in table.history().collect()}
    assert len(history) == 2 + 3 + 3 + 3
    assert history[2, "2024-02-01"] == ("two", "2024-02-02", 2, 3, None)
    assert history[4, "2024-02-01"] == ("fix", "2024-02-03", 1, 30, None)


def test_a_run_that_stops_before_publishing_changes_nothing(spark, table, monkeypatch):
    consolidated = table_rows(spark, CONSOLIDATED_SCHEMA, *[{"event_date_hour": f"2024-02-01--{h:02d}", "event_date": "2024-02-01", "vol_inc": 10**h} for h in range(4)])
    run = lambda upper, run_id: publish_daily_run(table, consolidated, f"2024-02-01--{upper:02d}", run_id, None, START)
    run(1, "one")

    def stop(*version):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(table, "_announce", stop)
        with pytest.raises(RuntimeError):
            run(2, "two")
    assert totals(table.read()) == [("2024-02-01", 11)] and table.latest()["through_hour"] == "2024-02-01--01"
    assert run(3, "three") == 2  # takes up the hours of the stopped run too
    assert totals(table.read()) == [("2024-02-01", 11), ("2024-02-01", 1100)]


def test_two_runs_cannot_publish_the_same_version(spark, table):
    table._announce(1, "other", None, [])
    with pytest.raises(Exception, match="(?i)exists"):
        table._announce(1, "late", None, [])
    assert table.latest()["run_id"] == "other"
