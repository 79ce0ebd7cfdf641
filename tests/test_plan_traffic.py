"""Each flow counts once, for the quota record nearest in time."""

from __future__ import annotations

from flowtally.plans.usage import plan_traffic_daily

from tables import flow, quota, write_tables


def plan(row, name, status="active"):
    return row[:5] + (name, status) + row[7:]


def test_flows_belong_to_the_nearest_record(spark, tmp_path):
    flows = [
        flow("s1", "001000", "10,20", 100, 1),  # 5 minutes from `near`, 30 from `far`
        flow("s1", "001000", "10,20", 100, 1),  # repeated row
        flow("s2", "003000", "10", 10, 1),  # `a` and `b` are equally near, before and after
        flow("s3", "003000", "10", 7, None),  # a NULL name comes last
        flow("s4", "003000", None, None, None),  # no tags
        flow("s1", "050000", "10", 1000, 1),  # no record within an hour
    ]
    records = [
        plan(quota("s1", "2024-02-01 00:15:00", "20", 1), "near"),
        plan(quota("s1", "2024-02-01 00:40:00", "10", 1), "far"),
        plan(quota("s2", "2024-02-01 00:20:00", "10", 1), "b"),
        plan(quota("s2", "2024-02-01 00:40:00", "10", 1), "a"),
        plan(quota("s3", "2024-02-01 00:30:00", "10", 1), None),
        plan(quota("s3", "2024-02-01 00:30:00", "10", 2), "z", None),
    ]
    folder = write_tables(spark, str(tmp_path), flow_records_a=flows, quota_records=records)
    day = ("A", "2024-02-01")
    assert {tuple(r) for r in plan_traffic_daily(spark, folder).collect()} == {
        (*day, True, "near", "active", 1, 100, 1),
        (*day, True, "a", "active", 1, 10, 1),
        (*day, True, "z", None, 1, 7, None),
        (*day, False, None, None, 2, 1000, 1),
    }
