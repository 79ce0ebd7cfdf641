"""Pairs that fill tables partitioned by hour are written as they lie, and so is what a replay starts from."""

from pyspark.sql import functions as F

from flowtally.jobs.replay import stage_inputs
from flowtally.plans import enrich
from flowtally.schemas import FLOW_SCHEMA, QUOTA_SCHEMA
from flowtally.sources.usage import UsageTables
from support import tables_dir
from test_layout import FLOWS, QUOTA, moves, no_broadcast, rows, sides


def test_pairs_lie_by_period_with_the_same_result(spark, no_broadcast):
    flows = enrich.dedup_flows(spark.createDataFrame(FLOWS, FLOW_SCHEMA), by_period=True, for_hours=True)
    quota = enrich.dedup_quota(spark.createDataFrame(QUOTA, QUOTA_SCHEMA), by_period=True, for_hours=True)
    pairs = enrich.band_pairs(flows, quota)
    assert moves(pairs) == 2
    assert rows(pairs) == rows(enrich.band_pairs(*sides(spark, False))) and pairs.count() > 0


def test_a_place_holds_the_hours_of_one_period(spark):
    # Made up for the test: many subscribers over three days.
    hour = F.concat(F.lit("2024-02-0"), F.col("id") % 3 + 1, F.lit("--"), F.lpad((F.col("id") % 24).cast("string"), 2, "0"))
    made = {"tokenized_msisdn": F.concat(F.lit("s"), "id"), "monitoring_key_tag": F.lit("k"), "event_date_hour": hour}
    raw = spark.range(3000).select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in FLOW_SCHEMA])
    flows = enrich.dedup_flows(raw, by_period=True, for_hours=True)
    places = flows.groupBy(enrich.PERIOD).agg(F.countDistinct(F.substring("event_date_hour", 1, 13)).alias("periods"))
    assert {r["periods"] for r in places.collect()} == {1}
    assert places.count() <= 3 * 3 * enrich.PLACES


def test_a_replay_starts_from_every_flow_tag_that_can_pair(spark, tmp_path):
    tables = UsageTables(spark, tables_dir("odd"))
    flows, quota = (spark.read.parquet(path) for path in stage_inputs(tables, str(tmp_path), ("A", "B")))
    expected = enrich.dedup_flows(tables.all_flows(), extra_keys=("region",)).where("msisdn is not null")
    columns = [F.col(c).cast("string") for c in expected.columns if c != "event_date_hour"]
    assert rows(flows.select(*columns)) == rows(expected.select(*columns))
    assert quota.count() == enrich.dedup_quota(tables.quota()).count()
