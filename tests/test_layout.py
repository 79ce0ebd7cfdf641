"""Both feeds are moved once for pairing, and what is then found in place is what a join by hour finds."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowtally.plans import enrich
from flowtally.plans.usage import daily_totals, laid_out_by_date
from flowtally.schemas import CONSOLIDATED_SCHEMA, FLOW_SCHEMA, QUOTA_SCHEMA

# Made up for the test: repeated rows and tags, no subscriber, a broken hour key, pairs across periods.
FLOWS = [
    ("s1", "20240201095500", "4G", "app", "cat", 5, 1, "ip", 1, "loc", "k1,k2,k1", "2024-02-01--09"),
    ("s1", "20240201095500", "4G", "app", "cat", 5, 1, "ip", 1, "loc", "k1,k2,k1", "2024-02-01--09"),
    ("s1", "20240201235900", "4G", "app", "cat", 7, 1, "ip", 1, "loc", "k1", "2024-02-01--23"),
    ("s1", "20240201120000", "4G", "app", "cat", 7, 1, "ip", 1, "loc", "k1", "broken"),
    ("s2", "20240201120000", "4G", "app", "cat", 9, 1, "ip", 1, "loc", "0", "2024-02-01--12"),
    (None, "20240201120000", "4G", "app", "cat", 9, 1, "ip", 1, "loc", "0", "2024-02-01--12"),
    (None, "20240201120000", "4G", "app", "cat", 9, 1, "ip", 1, "loc", "0", "2024-02-01--12"),
]
QUOTA = [
    ("s1", "p", "2024-02-01 10:05:00", "b", "c", "q", "active", "k1", "cgi", 3, "2024-02-01", "2024-02-01--10"),
    ("s1", "p", "2024-02-01 10:05:00", "b", "c", "q", "active", "k1", "cgi", 3, "2024-02-01", "2024-02-01--10"),
    ("s1", "p", "2024-02-01 09:30:00", "b", "c", "q", "active", "k2", "cgi", 3, "2024-02-01", "2024-02-01--11"),
    ("s1", "p", "2024-02-02 00:10:00", "b", "c", "q", "active", "k1", "cgi", 4, "2024-02-02", "2024-02-02--00"),
    ("s2", "p", "2024-02-01 12:30:00", "b", "c", "q", "active", None, "cgi", 4, "2024-02-01", "2024-02-01--12"),
    ("s2", "p", "2024-02-01 12:30:00", "b", "c", "q", "active", None, "cgi", 4, "2024-02-01", "2024-02-01--12x"),
    (None, "p", "2024-02-01 12:30:00", "b", "c", "q", "active", "0", "cgi", 4, "2024-02-01", "2024-02-01--12"),
]


def sides(spark, by_period):
    flows, quota = spark.createDataFrame(FLOWS, FLOW_SCHEMA), spark.createDataFrame(QUOTA, QUOTA_SCHEMA)
    return enrich.dedup_flows(flows, by_period=by_period), enrich.dedup_quota(quota, by_period=by_period)


def rows(df):
    return Counter(tuple(r) for r in df.drop(enrich.PERIOD).collect())


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def moves(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


@pytest.mark.parametrize("step", [enrich.band_pairs, enrich.flow_match_counts, enrich.unmatched_tags])
def test_each_feed_is_moved_once_with_the_same_result(spark, no_broadcast, step):
    in_place, by_hour = step(*sides(spark, True)), step(*sides(spark, False))
    assert moves(in_place) == 2
    assert rows(in_place) == rows(by_hour) and in_place.count() > 0


def consolidated(spark):
    pairs = enrich.band_pairs(*sides(spark, True))
    return pairs.select(*[F.col(f.name) if f.name in pairs.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in CONSOLIDATED_SCHEMA])


def test_daily_totals_are_summed_where_the_rows_lie(spark):
    stored = consolidated(spark)
    assert moves(daily_totals(laid_out_by_date(stored))) - moves(stored) == 1
    assert rows(daily_totals(laid_out_by_date(stored))) == rows(daily_totals(stored))
