"""A hand-built case with one row for each rule of the enrichment and the daily totals.

Times are on 2024-02-01 unless dated; each row is filed under its own hour except q9.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowtally.plans import enrich
from flowtally.plans.usage import daily_totals
from flowtally.schemas import FLOW_SCHEMA, QUOTA_SCHEMA

D = "20240201"


def flow(sub, hhmmss, tags, vin, vout, region="A"):
    hour = f"2024-02-01--{hhmmss[:2]}"
    return (region, (sub, D + hhmmss, "4G", "app", "cat", vin, vout, "10.0.0.1", 40000, "loc", tags, hour))


FLOWS = [
    flow("s1", "001000", "10,20", 100, 10),  # f1: fans out to three quota rows
    flow("s1", "001000", "10,20", 100, 10),  # f2: exact repeat of f1
    flow("s1", "002000", "10,10", 50, 5),  # f3: a repeated tag counts once
    flow("s2", "003000", "0", 7, 1),  # f4: matches a NULL key defaulted to '0'
    flow("s2", "003000", None, 9, 9),  # f5: NULL list, no tag at all
    flow("s2", "003000", "", 8, 8),  # f6: empty tag, no match
    flow("s1", "004000", "30, 20", 3, 3),  # f7: ' 20' is not trimmed, no match
    flow("s1", "010500", "10", 1000, 100),  # f8: next hour
    flow("s3", "000000", "10", 20, 2, region="B"),  # f9: second region
]


def quota(sub, time, key, usage, hour=None):
    hour = hour or f"{time[:10]}--{time[11:13]}"
    return (sub, "prov", time, "kab", "kec", "plan", "active", key, "cell", usage, time[:10], hour)


QUOTA = [
    quota("s1", "2024-01-31 23:10:00", "10", 1),  # q1: exactly one hour before f1, earlier date
    quota("s1", "2024-02-01 00:15:00", "10", 2),  # q2: matches f1, f3 and f8
    quota("s1", "2024-02-01 00:15:00", "10", 2),  # q3: repeat of q2
    quota("s1", "2024-02-01 01:10:00", "20", 4),  # q4: exactly one hour after f1
    quota("s1", "2024-02-01 01:10:01", "20", 8),  # q5: one second too late
    quota("s2", "2024-02-01 00:00:00", None, 16),  # q6: NULL key becomes '0'
    quota("s2", "2024-02-01 00:00:00", "0", 16),  # q7: then equals q6
    quota("s3", "2024-02-01 00:30:00", "10", 32),  # q8: matches f9
    quota("s3", "2024-02-01 00:31:00", "10", 64, hour="2024-02-01--02"),  # q9: filed two hours away
]


@pytest.fixture(scope="module")
def inputs(spark):
    flows = spark.createDataFrame([(r, *row) for r, row in FLOWS], "region string, " + FLOW_SCHEMA.simpleString()[7:-1])
    q = spark.createDataFrame(QUOTA, QUOTA_SCHEMA)
    return enrich.dedup_flows(flows, extra_keys=("region",)), enrich.dedup_quota(q)


def pair_keys(df):
    return sorted((r.region, r.msisdn, r.vol_inc, r.monitoring_key_tag_exploded, r.quota_usage) for r in df.collect())


def test_hour_00_pairs(spark, inputs):
    flows, quota = inputs
    pairs = enrich.band_pairs(flows, quota, "2024-02-01--00", "2024-02-01--00", extra_keys=("region",))
    assert pair_keys(pairs) == sorted(
        [
            ("A", "s1", 100, "10", 1),  # f1-q1
            ("A", "s1", 100, "10", 2),  # f1-q2
            ("A", "s1", 100, "20", 4),  # f1-q4
            ("A", "s1", 50, "10", 2),  # f3-q2
            ("A", "s2", 7, "0", 16),  # f4-q6
            ("B", "s3", 20, "10", 32),  # f9-q8
        ]
    )


def test_hour_01_pairs(spark, inputs):
    flows, quota = inputs
    pairs = enrich.band_pairs(flows, quota, "2024-02-01--01", "2024-02-01--01", extra_keys=("region",))
    assert pair_keys(pairs) == [("A", "s1", 1000, "10", 2)]


def totals(df):
    return sorted(
        (r.msisdn, r.monitoring_key_tag_exploded, r.event_date, r.vol_inc, r.vol_out, r.quota_usage)
        for r in df.collect()
    )


def test_daily_partials_per_run_and_their_resum(spark, inputs):
    flows, quota = inputs
    run_00 = daily_totals(enrich.band_pairs(flows, quota, "2024-02-01--00", "2024-02-01--00"))
    run_01 = daily_totals(enrich.band_pairs(flows, quota, "2024-02-01--01", "2024-02-01--01"))
    assert totals(run_00) == sorted(
        [
            ("s1", "10", "2024-01-31", 100, 10, 1),
            ("s1", "10", "2024-02-01", 150, 15, 4),
            ("s1", "20", "2024-02-01", 100, 10, 4),
            ("s2", "0", "2024-02-01", 7, 1, 16),
            ("s3", "10", "2024-02-01", 20, 2, 32),
        ]
    )
    assert totals(run_01) == [("s1", "10", "2024-02-01", 1000, 100, 2)]
    both = daily_totals(enrich.band_pairs(flows, quota, "2024-02-01--00", "2024-02-01--01"))
    resum = daily_totals(run_00.unionByName(run_01))
    assert totals(both) == totals(resum)
    merged = [t for t in totals(both) if t[:3] == ("s1", "10", "2024-02-01")]
    assert merged == [("s1", "10", "2024-02-01", 1150, 115, 6)]


def test_quota_key_defaults_before_dedup(spark, inputs):
    _, quota = inputs
    s2 = quota.where(F.col("msisdn") == "s2").collect()
    assert [(r.reserved_2, r.quota_usage) for r in s2] == [("0", 16)]


def test_flow_dedup_rules(spark, inputs):
    flows, _ = inputs
    tags = sorted((r.msisdn, r.vol_inc, r.monitoring_key_tag_exploded) for r in flows.where(F.col("region") == "A").collect())
    assert ("s1", 50, "10") in tags and tags.count(("s1", 50, "10")) == 1
    assert tags.count(("s1", 100, "10")) == 1
    assert ("s1", 3, " 20") in tags
    assert ("s2", 8, "") in tags
    assert not [t for t in tags if t[1] == 9]


def test_identical_flow_in_both_regions_counts_twice(spark):
    row = flow("s1", "001500", "10", 40, 4)[1]
    flows = spark.createDataFrame([("A", *row), ("B", *row)], "region string, " + FLOW_SCHEMA.simpleString()[7:-1])
    q = spark.createDataFrame([quota("s1", "2024-02-01 00:15:00", "10", 2)], QUOTA_SCHEMA)
    pairs = enrich.band_pairs(enrich.dedup_flows(flows, ("region",)), enrich.dedup_quota(q), "2024-02-01--00", "2024-02-01--00", ("region",))
    assert totals(daily_totals(pairs)) == [("s1", "10", "2024-02-01", 80, 8, 4)]
