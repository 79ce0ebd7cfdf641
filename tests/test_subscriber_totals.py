"""Totals are summed where a subscriber's rows lie; only the largest subscribers are spread and moved."""

import pytest
from pyspark.sql import functions as F

from flowtally.operators.aggregates import union_all
from flowtally.plans import enrich
from flowtally.plans.usage import daily_totals
from flowtally.schemas import FLOW_SCHEMA, QUOTA_SCHEMA
from test_layout import FLOWS, QUOTA, moves, no_broadcast, rows, sides


def parts(spark, hot):
    return enrich.subscriber_pairs(spark.createDataFrame(FLOWS, FLOW_SCHEMA), spark.createDataFrame(QUOTA, QUOTA_SCHEMA), hot)


def test_pairs_are_not_moved_for_their_totals(spark, no_broadcast):
    (pairs,) = parts(spark, [])
    assert moves(daily_totals(pairs)) == 2


@pytest.mark.parametrize("hot", [[], ["s1"], ["s1", "s2"]])
def test_parts_add_up_to_all_totals(spark, hot):
    expected = daily_totals(enrich.band_pairs(*sides(spark, False)))
    assert rows(union_all([daily_totals(part) for part in parts(spark, hot)])) == rows(expected)


def test_large_subscribers_are_found_in_any_feed(spark):
    flows = spark.range(300).select(F.when(F.col("id") < 10, "large").otherwise(F.concat(F.lit("s"), "id")).alias("tokenized_msisdn"))
    quota = spark.range(300).select(F.when(F.col("id") > 200, None).when(F.col("id") < 9, "s7").otherwise(F.concat(F.lit("q"), "id")).alias("tokenized_msisdn"))
    assert {r["msisdn"] for r in enrich.hot_subscribers([flows, quota]).collect()} == {"large", "s7"}
