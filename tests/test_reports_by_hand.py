"""Reports over a few made-up rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from flowtally.plans import cursors, runlog, usage
from flowtally.targets import REGION_TARGETS

from tables import cursor, flow, quota, write_tables

A, B = REGION_TARGETS["A"], REGION_TARGETS["B"]
DAY, NEXT = "2024-02-01", "2024-02-02"


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def app(row: tuple, name: str) -> tuple:
    return row[:3] + (name,) + row[4:]


def status(row: tuple, value: str | None) -> tuple:
    return row[:6] + (value,) + row[7:]


def logged(run: str, step: str, outcome: str, seconds: float, rows: int) -> tuple:
    return (f"{run}.{step}", run, step, "db", "s", step, "model", outcome, seconds, rows)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    flows = [
        app(flow("s1", "233000", "10", 100, 1), "maps"),  # meets the records of 23:40 and 00:20
        app(flow("s1", "233000", "10", 100, 1), "maps"),  # repeated row
        app(flow("s1", "100000", "10", 7, 2), "mail"),  # no record near
        app(flow("s2", "101500", "20", 30, 3), "maps"),
    ]
    records = [
        status(quota("s1", f"{DAY} 23:40:00", "10", 5), "exhausted"),
        quota("s1", f"{NEXT} 00:20:00", "10", 6),
        status(quota("s2", f"{DAY} 10:00:00", "20", 1), "exhausted"),
        quota("s2", f"{DAY} 10:00:00", "20", 2),  # at the same time active: still exhausted
        status(quota("s2", f"{DAY} 10:10:00", "20", 1), "exhausted"),  # the spell goes on
        status(quota("s2", f"{DAY} 10:20:00", "20", 1), None),  # an unknown state changes nothing
    ]
    log = [logged("r1", "a", "success", 2.0, 10), logged("r1", "b", "error", 1.0, 0), logged("r1", "b", "error", 1.0, 0), logged("r2", "a", "success", 5.0, 3)]
    commits = [cursor(A, f"{DAY}--20", "r1.a"), cursor(A, f"{DAY}--21", "gone.a"), cursor(B, None, "r2.a")]
    return write_tables(
        spark, str(tmp_path_factory.mktemp("raw")), flow_records_a=flows, flow_records_b=flows[2:3], quota_records=records, run_log=log, load_cursors=commits
    )


CASES = {
    usage.date_boundary_pairs: {("A", DAY, NEXT, 1, 100)},
    usage.geography_daily_totals: {(DAY, "prov", "kab", 100 + 4 * 30, 1 + 4 * 3, 5 + 5), (NEXT, "prov", "kab", 100, 1, 6)},
    usage.fanout_inflation: {("A", DAY, 137, 320, 320 / 137), ("B", DAY, 7, 0, 0.0)},
    usage.quota_key_coverage: {("A", DAY, 3, 3, 2), ("B", DAY, 1, 1, 0)},
    usage.traffic_after_exhaustion: {
        ("s1", "10", at(f"{DAY} 23:40:00"), at(f"{NEXT} 00:20:00"), 0, None, None),
        ("s2", "20", at(f"{DAY} 10:00:00"), None, 1, 30, 3),
    },
    cursors.cursor_lag: {(A, f"{DAY}--21", f"{DAY}--23", 2), (B, None, f"{DAY}--10", None)},
    cursors.cursor_lineage_check: {cursor(A, f"{DAY}--21", "gone.a")},
    runlog.run_health_summary: {("r1", 2, 1, 3.0, 10), ("r2", 1, 0, 5.0, 3)},
    runlog.slowest_steps_top_k: {("a", 1, "r2.a", 5.0, "success"), ("a", 2, "r1.a", 2.0, "success"), ("b", 1, "r1.b", 1.0, "error")},
}


@pytest.mark.parametrize("report", CASES, ids=lambda r: r.__name__)
def test_report(spark, folder, report):
    rows = [tuple(r) for r in report(spark, folder).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == CASES[report]
