"""Traffic and quota reports over the raw and deduplicated feeds, without quota matching.

They reconcile the enriched totals with raw traffic and watch the hot keys (the gateway line,
bursty subscribers) that decide how the band join partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.hours import hour_key_date, parse_flow_time
from flowtally.operators.ranking import arg_max_count, top_k_per_group
from flowtally.plans import enrich
from flowtally.sources.usage import UsageTables


def hot_subscribers_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per region, the `k` subscribers with the most flow rows and their share of the region."""
    flows = UsageTables(spark, tables_dir).all_flows()
    counts = flows.groupBy("region", F.col("tokenized_msisdn").alias("msisdn")).agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("region").agg(F.sum("rows").alias("region_rows"))
    top = top_k_per_group(counts.where(F.col("msisdn").isNotNull()), ["region"], [F.desc("rows"), F.asc("msisdn")], k)
    return top.join(F.broadcast(totals), "region").select(
        "region",
        "rank",
        "msisdn",
        "rows",
        (F.col("rows") / F.col("region_rows")).cast("double").alias("share"),
    )


def top_applications_daily(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per region and flow date, the `k` applications with the most raw traffic."""
    rows = UsageTables(spark, tables_dir).all_flows().distinct().where(F.col("application").isNotNull())
    traffic = rows.groupBy("region", hour_key_date("event_date_hour").alias("flow_date"), "application").agg(
        (F.sum(F.coalesce("vol_inc", F.lit(0))) + F.sum(F.coalesce("vol_out", F.lit(0)))).alias("traffic")
    )
    top = top_k_per_group(traffic, ["region", "flow_date"], [F.desc("traffic"), F.asc("application")], k)
    return top.select("region", "flow_date", "rank", "application", "traffic")


def subscriber_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw traffic per subscriber, region and event day, from distinct raw rows."""
    rows = UsageTables(spark, tables_dir).all_flows().distinct()
    ts = parse_flow_time("timestamp")
    rows = rows.where(F.col("tokenized_msisdn").isNotNull() & ts.isNotNull())
    return rows.groupBy(
        "region", F.col("tokenized_msisdn").alias("msisdn"), F.date_format(ts, "yyyy-MM-dd").alias("event_day")
    ).agg(F.count(F.lit(1)).alias("flows"), F.sum("vol_inc").alias("vol_inc"), F.sum("vol_out").alias("vol_out"))


def quota_usage_by_plan_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily deduplicated quota records, subscribers and usage per quota plan and status."""
    quota = enrich.dedup_quota(UsageTables(spark, tables_dir).quota())
    return quota.groupBy("event_date", "quota_name", "quota_status").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("msisdn").alias("subscribers"),
        F.sum("quota_usage").alias("quota_usage"),
    )


def hot_key_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and partition hour, the subscriber with the most flow rows and its share."""
    flows = UsageTables(spark, tables_dir).all_flows()
    counts = flows.groupBy("region", "event_date_hour", "tokenized_msisdn").agg(F.count(F.lit(1)).alias("n"))
    per_hour = counts.groupBy("region", "event_date_hour").agg(
        F.sum("n").alias("rows"), arg_max_count("n", "tokenized_msisdn").alias("top")
    )
    top_rows = -F.col("top.n")
    return per_hour.select(
        "region",
        "event_date_hour",
        "rows",
        F.col("top.key").alias("top_msisdn"),
        top_rows.alias("top_rows"),
        (top_rows / F.col("rows")).cast("double").alias("share"),
    )


def approx_distinct_subscribers_daily(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct subscribers per region and flow date (HyperLogLog++, `rsd` relative error)."""
    flows = UsageTables(spark, tables_dir).all_flows()
    return flows.groupBy("region", hour_key_date("event_date_hour").alias("flow_date")).agg(
        F.approx_count_distinct("tokenized_msisdn", rsd).alias("subscribers")
    )


def approx_volume_quantiles_by_app(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of inbound volume per application.

    Quantile sketches merge map-side, so a popular application never gathers its values in one
    task; the rank error is at most `1 / accuracy` of the application's rows.
    """
    flows = UsageTables(spark, tables_dir).all_flows()
    flows = flows.where(F.col("application").isNotNull() & F.col("vol_inc").isNotNull())
    q = F.percentile_approx("vol_inc", [0.5, 0.9, 0.99], accuracy)
    return flows.groupBy("application").agg(q.alias("q")).select(
        "application", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def approx_heavy_hitters(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Subscribers holding at least `share` of a region's flow rows, with their row counts.

    Counts are combined map-side per subscriber, so the answer is exact at the cost of one
    shuffle of (subscriber, count) pairs; the region totals are two rows.
    """
    flows = UsageTables(spark, tables_dir).all_flows()
    counts = flows.groupBy("region", F.col("tokenized_msisdn").alias("msisdn")).agg(F.count(F.lit(1)).alias("est_rows"))
    totals = counts.groupBy("region").agg(F.sum("est_rows").alias("n"))
    return (
        counts.where(F.col("msisdn").isNotNull())
        .join(F.broadcast(totals), "region")
        .where(F.col("est_rows") >= F.lit(share) * F.col("n"))
        .select("region", "msisdn", "est_rows")
    )
