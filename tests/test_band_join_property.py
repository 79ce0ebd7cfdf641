"""The many-hour band join equals a brute-force loop over hours that follows the one-hour rule."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flowtally.functions.hours import add_hours, hour_range
from flowtally.plans import enrich
from flowtally.schemas import DEDUP_FLOW_SCHEMA, DEDUP_QUOTA_SCHEMA

BASE = datetime(2024, 2, 1, 0, 0, 0)
FIRST, LAST = "2024-02-01--00", "2024-02-01--05"
# Partition keys: real hours around the batch plus malformed ones that still sort inside it.
KEYS = hour_range("2024-01-31--22", "2024-02-01--07") + ["2024-02-01--1", "2024-02-01--99", "2024-02-01 03"]

subs = st.sampled_from(["s1", "s2", None])
tags = st.sampled_from(["1", "2", "0", "", " 2"])
minutes = st.integers(min_value=-130, max_value=7 * 60).map(lambda m: BASE + timedelta(minutes=m))
edge = st.sampled_from([BASE + timedelta(hours=h, seconds=s) for h in range(0, 6) for s in (0, 1, -1)])
times = st.one_of(minutes, edge, st.none())

flow_rows = st.lists(st.tuples(subs, times, tags, st.sampled_from(KEYS), st.integers(1, 5)), max_size=14)
quota_rows = st.lists(st.tuples(subs, times, st.sampled_from(["1", "2", "0", ""]), st.sampled_from(KEYS), st.integers(1, 5)), max_size=14)


def flows_df(spark, rows):
    data = [(s, None, t, "4G", "app", "cat", v, 0, "ip", 1, "loc", tag, tag, h) for s, t, tag, h, v in rows]
    return spark.createDataFrame(data, DEDUP_FLOW_SCHEMA)


def quota_df(spark, rows):
    data = [(s, "p", None, t, "k", "c", "plan", "active", key, "cell", u, "d", h) for s, t, key, h, u in rows]
    return spark.createDataFrame(data, DEDUP_QUOTA_SCHEMA)


def brute_force(frows, qrows):
    out = Counter()
    for hour in hour_range(FIRST, LAST):
        lo, hi = add_hours(hour, -1), add_hours(hour, 1)
        for s, t, tag, h, v in frows:
            if h != hour:
                continue
            for qs, qt, key, qh, u in qrows:
                if not (lo <= qh <= hi):
                    continue
                if s is None or qs is None or t is None or qt is None:
                    continue
                if s == qs and tag == key and qt - timedelta(hours=1) <= t <= qt + timedelta(hours=1):
                    out[(s, tag, v, u, hour)] += 1
    return out


# Salting every key, salting keys with two or more rows, and no salting give the same pairs.
SHARES = st.sampled_from([1, 2, None])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(frows=flow_rows, qrows=quota_rows, share=SHARES)
def test_band_pairs_equal_brute_force(spark, frows, qrows, share):
    pairs = enrich.band_pairs(flows_df(spark, frows), quota_df(spark, qrows), FIRST, LAST, hot_rows=share)
    got = Counter(
        (r.msisdn, r.monitoring_key_tag_exploded, r.vol_inc, r.quota_usage, r.event_date_hour) for r in pairs.collect()
    )
    assert got == brute_force(frows, qrows)


def test_match_counts_count_each_flow_once_when_salted(spark):
    frows = [("s1", BASE, "1", "2024-02-01--00", 1), ("s1", BASE, "2", "2024-02-01--00", 2), (None, BASE, "1", "2024-02-01--00", 3)]
    qrows = [("s1", BASE, "1", "2024-02-01--00", 7), ("s1", BASE + timedelta(minutes=5), "1", "2024-02-01--00", 8)]
    for share in (1, None):
        counts = enrich.flow_match_counts(flows_df(spark, frows), quota_df(spark, qrows), FIRST, LAST, hot_rows=share)
        assert sorted((r.vol_inc, r.matches) for r in counts.collect()) == [(1, 2), (2, 0), (3, 0)]


def test_event_time_pairs_ignore_partitions(spark):
    frows = [("s1", BASE, "1", "2024-02-01--00", 1), ("s1", BASE + timedelta(hours=3), "1", "2024-02-01--00", 2)]
    qrows = [("s1", BASE + timedelta(hours=2), "1", "2024-02-01--06", 7), ("s1", BASE - timedelta(hours=1), "1", "x", 8)]
    for share in (1, None):
        pairs = enrich.event_time_pairs(flows_df(spark, frows), quota_df(spark, qrows), hot_rows=share)
        got = sorted((r.vol_inc, r.quota_usage) for r in pairs.collect())
        assert got == [(1, 8), (2, 7)]
