"""Usage totals and the enrichment reports built on the flow/quota pairs.

Each public function taking `(spark, tables_dir)` is a complete job over the raw tables in
`tables_dir` and returns a DataFrame; the other functions are the DataFrame steps they compose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtally.functions.columns import default_null
from flowtally.functions.hours import hour_key_date
from flowtally.operators.aggregates import grouped_sums, union_all
from flowtally.plans import enrich
from flowtally.schemas import (
    CONSOLIDATED_DATA_COLUMNS,
    DAILY_KEYS,
    DAILY_MEASURES,
    DAILY_TOTAL_COLUMNS,
    DEDUP_FLOW_COLUMNS,
    FLOW_COLUMNS,
)
from flowtally.sources.usage import UsageTables


def regional_inputs(tables: UsageTables, by_period: bool = False, for_hours: bool = False) -> tuple[DataFrame, DataFrame]:
    """Deduplicated flow tags of both regions (with `region`) and deduplicated quota records.

    Flows are deduplicated per region, so a row reported by both regions counts in both. With
    `by_period` both are laid out for pairing (see :func:`flowtally.plans.enrich.dedup_quota`).
    """
    flows = enrich.dedup_flows(tables.all_flows(), extra_keys=("region",), by_period=by_period, for_hours=for_hours)
    return flows, enrich.dedup_quota(tables.quota(), by_period, for_hours=for_hours)


def region_pairs(
    tables: UsageTables, first: str | None = None, last: str | None = None, hot_rows: int | None = None
) -> DataFrame:
    """All pairs of both regions for flow hours `first..last` (by default every hour), with `region` first.

    Over a day or more they lie so that a table partitioned by hour can be written without moving them.
    `hot_rows` salts subscriber-hours with at least that many flow tags (see
    :func:`flowtally.plans.enrich.salt_hot_keys`).
    """
    by_period = hot_rows is None and enrich.spans_a_day(first, last)
    flows, quota = regional_inputs(tables, by_period, for_hours=by_period)
    return enrich.band_pairs(flows, quota, first, last, extra_keys=("region",), hot_rows=hot_rows)


def pairs_by_subscriber(tables: UsageTables, first: str | None = None, last: str | None = None) -> list[DataFrame]:
    """The pairs of :func:`region_pairs`, in parts to be summed one by one (see :func:`flowtally.plans.enrich.subscriber_pairs`)."""
    flows, quota = tables.all_flows(), tables.quota()
    hot = enrich.hot_subscribers([tables.flows("A"), tables.flows("B"), quota])
    return enrich.subscriber_pairs(flows, quota, sorted(r["msisdn"] for r in hot.collect()), first, last, ("region",))


def daily_totals(rows: DataFrame) -> DataFrame:
    """Traffic and quota usage summed per the sixteen daily keys, in published column order."""
    return grouped_sums(rows, DAILY_KEYS, DAILY_MEASURES).select(*DAILY_TOTAL_COLUMNS)


def laid_out_by_date(rows: DataFrame) -> DataFrame:
    """Consolidated rows in ranges of dates and, within a date, of subscribers.

    Their :func:`daily_totals` are then summed in place, and a table partitioned by date can be written
    from them as they are: a task holds few dates, and a large date is spread over many tasks.
    """
    return rows.repartitionByRange("event_date", "msisdn", "application", "client_ip", "client_port")


def consolidated_rows(pairs: DataFrame) -> DataFrame:
    """Pairs as consolidated rows: the raw tag list dropped, the partition hour last."""
    return pairs.select(*CONSOLIDATED_DATA_COLUMNS, "event_date_hour")


# Jobs over a folder of raw tables.


def explode_flow_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region A's flow rows exploded to one row per monitoring key, raw list kept."""
    return enrich.explode_flow_tags(UsageTables(spark, tables_dir).flows("A")).select(*FLOW_COLUMNS, enrich.TAG)


def dedup_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region A's exploded flow tags with exact repeats removed."""
    return enrich.dedup_flows(UsageTables(spark, tables_dir).flows("A"))


def dedup_quota(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quota records with the key defaulted and exact repeats removed."""
    return enrich.dedup_quota(UsageTables(spark, tables_dir).quota())


# The hour region A's hourly job would take next in the shipped cursor history.
DEFAULT_ONE_HOUR = "2024-02-02--11"


def band_join_one_hour(spark: SparkSession, tables_dir: str, region: str = "A", hour: str = DEFAULT_ONE_HOUR) -> DataFrame:
    """One region's pairs for one flow hour: what the hourly job appends for that hour."""
    tables = UsageTables(spark, tables_dir)
    flows = enrich.dedup_flows(tables.flows(region))
    quota = enrich.dedup_quota(tables.quota())
    return enrich.pair_rows(enrich.band_pairs(flows, quota, hour, hour))


def band_join_all_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region A's pairs by event time alone, ignoring the hours rows were filed under."""
    tables = UsageTables(spark, tables_dir)
    flows = enrich.dedup_flows(tables.flows("A"))
    quota = enrich.dedup_quota(tables.quota())
    return enrich.pair_rows(enrich.event_time_pairs(flows, quota))


def usage_backfill(
    spark: SparkSession, tables_dir: str, first: str | None = None, last: str | None = None, hot_rows: int | None = None
) -> DataFrame:
    """Final daily totals over flow hours `first..last` (by default every hour) of both regions, in one plan.

    Equals running the hourly enrichment for every hour and region, consolidating, and
    re-summing the daily partials. Pass `hot_rows` to salt known hot subscriber-hours.
    """
    tables = UsageTables(spark, tables_dir)
    if hot_rows is not None or not enrich.spans_a_day(first, last):
        return daily_totals(region_pairs(tables, first, last, hot_rows))
    return union_all([daily_totals(part) for part in pairs_by_subscriber(tables, first, last)])


def geography_daily_totals(
    spark: SparkSession, tables_dir: str, first: str | None = None, last: str | None = None
) -> DataFrame:
    """Daily enriched traffic and quota usage per province and regency.

    Summing the daily totals again by fewer keys equals summing the pairs by those keys, so
    the pairs are aggregated directly, in one shuffle.
    """
    pairs = region_pairs(UsageTables(spark, tables_dir), first, last)
    return grouped_sums(pairs, ["event_date", "provinsi", "kabupaten"], DAILY_MEASURES)


def unmatched_flows(
    spark: SparkSession, tables_dir: str, first: str | None = None, last: str | None = None
) -> DataFrame:
    """Deduplicated flow tags of either region, filed under `first..last`, that found no quota record."""
    flows, quota = regional_inputs(UsageTables(spark, tables_dir), by_period=enrich.spans_a_day(first, last))
    return enrich.unmatched_tags(flows, quota, first, last, extra_keys=("region",))


def band_candidates_per_flow(
    spark: SparkSession, tables_dir: str, first: str | None = None, last: str | None = None
) -> DataFrame:
    """Histogram per region of how many quota records each flow tag filed under `first..last` pairs with."""
    flows, quota = regional_inputs(UsageTables(spark, tables_dir), by_period=enrich.spans_a_day(first, last))
    counts = enrich.flow_match_counts(flows, quota, first, last, extra_keys=("region",))
    return counts.groupBy("region", "matches").agg(F.count(F.lit(1)).alias("flow_tags"))


def match_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and flow hour: flow tags, tags with a match, and pairs formed."""
    flows, quota = regional_inputs(UsageTables(spark, tables_dir), by_period=True)
    counts = enrich.flow_match_counts(flows, quota, extra_keys=("region",))
    return counts.groupBy("region", "event_date_hour").agg(
        F.count(F.lit(1)).alias("flow_tags"),
        F.count(F.when(F.col("matches") > 0, 1)).alias("matched_tags"),
        F.sum("matches").alias("pairs"),
    )


def fanout_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and flow date, raw inbound volume against the volume the pairs carry."""
    tables = UsageTables(spark, tables_dir)
    raw = tables.all_flows()
    keys = ["region", "flow_date"]
    raw_vol = (
        raw.distinct()
        .groupBy("region", hour_key_date("event_date_hour").alias("flow_date"))
        .agg(F.coalesce(F.sum("vol_inc"), F.lit(0)).alias("raw_vol_inc"))
    )
    flows, quota = regional_inputs(tables, by_period=True)
    counts = enrich.flow_match_counts(flows, quota, extra_keys=("region",))
    enriched = counts.groupBy("region", hour_key_date("event_date_hour").alias("flow_date")).agg(
        F.sum(F.col("vol_inc") * F.col("matches")).alias("enriched_vol_inc")
    )
    result = raw_vol.join(enriched, keys, "left")
    enriched_vol = F.coalesce(F.col("enriched_vol_inc"), F.lit(0)).cast("bigint")
    return result.select(
        *keys,
        F.col("raw_vol_inc").cast("bigint").alias("raw_vol_inc"),
        enriched_vol.alias("enriched_vol_inc"),
        F.when(F.col("raw_vol_inc") != 0, enriched_vol.cast("double") / F.col("raw_vol_inc").cast("double")).alias(
            "inflation"
        ),
    )


def quota_key_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and flow date: flow tags, tags whose key the subscriber has any quota record
    for, and tags that found a record in their band.

    Separates keys no quota record ever carries (a provisioning gap) from timing misses (a record
    exists but outside the hour windows), the two reasons traffic drops out of the totals.
    """
    tables = UsageTables(spark, tables_dir)
    flows, quota = regional_inputs(tables, by_period=True)
    counts = enrich.flow_match_counts(flows, quota, extra_keys=("region",))
    known = tables.quota().select(F.col("tokenized_msisdn").alias("msisdn"), default_null("reserved_2", "0").alias(enrich.TAG))
    keys = known.distinct().withColumn("_known", F.lit(True))
    # Counted per key first, so that a subscriber with many flows brings few rows to the join.
    per_key = counts.groupBy("region", hour_key_date("event_date_hour").alias("flow_date"), "msisdn", enrich.TAG).agg(
        F.count(F.lit(1)).alias("flow_tags"), F.count(F.when(F.col("matches") > 0, 1)).alias("matched_tags")
    )
    return per_key.join(keys, ["msisdn", enrich.TAG], "left").groupBy("region", "flow_date").agg(
        F.sum("flow_tags").alias("flow_tags"),
        F.sum(F.when(F.col("_known"), F.col("flow_tags")).otherwise(0)).alias("known_key_tags"),
        F.sum("matched_tags").alias("matched_tags"),
    )


# The columns of a deduplicated flow tag that identify its raw row: all but the parsed time and tag.
RAW_IDENTITY = ["region", *[c for c in DEDUP_FLOW_COLUMNS if c not in ("timestamp_ts", enrich.TAG)]]


def usage_reconciliation_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and flow date: raw inbound volume, the volume of raw rows that found a quota
    record, and the volume carried into pairs.

    `match_share` = matched / raw shows what the totals lose to unmatched traffic and `fanout` =
    enriched / matched what they gain from counting a flow once per tag and matching record.
    A raw row counts as matched when any of its tags has a pair; each raw row counts once.
    """
    tables = UsageTables(spark, tables_dir)
    raw = tables.all_flows()
    keys = ["region", "flow_date"]
    flow_date = hour_key_date("event_date_hour").alias("flow_date")
    raw_vol = raw.distinct().groupBy("region", flow_date).agg(F.coalesce(F.sum("vol_inc"), F.lit(0)).alias("raw_vol_inc"))
    flows, quota = regional_inputs(tables, by_period=True)
    counts = enrich.flow_match_counts(flows, quota, extra_keys=("region",))
    # One row per raw row first, so that its volume counts once as matched and once for each pair.
    rows = counts.groupBy(*RAW_IDENTITY, enrich.PERIOD).agg(F.sum("matches").alias("pairs")).where(F.col("pairs") > 0)
    matched = rows.groupBy("region", flow_date).agg(
        F.sum("vol_inc").alias("matched_vol_inc"), F.sum(F.col("vol_inc") * F.col("pairs")).alias("enriched_vol_inc")
    )
    result = raw_vol.join(matched, keys, "left")
    raw_v = F.col("raw_vol_inc").cast("bigint")
    matched_v = F.coalesce(F.col("matched_vol_inc"), F.lit(0)).cast("bigint")
    enriched_v = F.coalesce(F.col("enriched_vol_inc"), F.lit(0)).cast("bigint")
    return result.select(
        *keys,
        raw_v.alias("raw_vol_inc"),
        matched_v.alias("matched_vol_inc"),
        enriched_v.alias("enriched_vol_inc"),
        F.when(raw_v != 0, matched_v.cast("double") / raw_v.cast("double")).alias("match_share"),
        F.when(matched_v != 0, enriched_v.cast("double") / matched_v.cast("double")).alias("fanout"),
    )


def date_boundary_pairs(
    spark: SparkSession, tables_dir: str, first: str | None = None, last: str | None = None
) -> DataFrame:
    """Pairs whose quota date differs from the flow's partition date, per region and both dates."""
    pairs = region_pairs(UsageTables(spark, tables_dir), first, last)
    flow_date = hour_key_date("event_date_hour")
    return (
        pairs.withColumn("flow_date", flow_date)
        .where(F.col("event_date").isNull() | (F.col("event_date") != F.col("flow_date")))
        .groupBy("region", "flow_date", "event_date")
        .agg(F.count(F.lit(1)).alias("pairs"), F.sum("vol_inc").alias("vol_inc"))
    )


def plan_traffic_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily traffic per region, quota plan and status, every flow counted once.

    Pairing copies a flow's volume to each matching quota record. Here a flow belongs to the nearest
    one alone, and flows without any keep a row of their own, so the totals equal the raw traffic.
    """
    tables = UsageTables(spark, tables_dir)
    rows = enrich.nearest_quota(tables.all_flows(), enrich.dedup_quota(tables.quota()), extra_keys=("region",))
    keys = ["region", hour_key_date("event_date_hour").alias("flow_date"), "matched", "quota_name", "quota_status"]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("flows"), F.sum("vol_inc").alias("vol_inc"), F.sum("vol_out").alias("vol_out"))


def exhausted_spells(quota: DataFrame) -> DataFrame:
    """Spells (msisdn, reserved_2, spell_start, spell_end) in which a subscriber's quota was used up.

    `quota` is the output of :func:`flowtally.plans.enrich.dedup_quota`. A spell ends at the next record
    that is not exhausted; without one `spell_end` is NULL and it goes on.
    """
    known = quota.where("msisdn IS NOT NULL AND time_ts IS NOT NULL AND quota_status IS NOT NULL")
    keys = ["msisdn", "reserved_2"]
    states = known.groupBy(*keys, "time_ts").agg(F.max(F.col("quota_status") == "exhausted").alias("exhausted"))
    in_order = Window.partitionBy(*keys).orderBy("time_ts")
    # Only changes of state are kept, so the row after a spell's start is its end.
    changes = states.withColumn("before", F.lag("exhausted", 1, False).over(in_order)).where(F.col("exhausted") != F.col("before"))
    spells = changes.withColumn("spell_end", F.lead("time_ts").over(in_order)).where("exhausted")
    return spells.select(*keys, F.col("time_ts").alias("spell_start"), "spell_end")


def traffic_after_exhaustion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spell without quota, with the traffic of both regions that still flowed under its key.

    Shows what enforcement lets through. Spells and flows meet per day, so that neither a long spell nor
    a subscriber with much traffic is compared with all of the other side.
    """
    flows, quota = regional_inputs(UsageTables(spark, tables_dir))
    spells = exhausted_spells(quota)
    used = flows.where("msisdn IS NOT NULL AND timestamp_ts IS NOT NULL").groupBy("msisdn", F.col(enrich.TAG).alias("reserved_2"), "timestamp_ts")
    used = used.agg(F.count(F.lit(1)).alias("flows"), F.sum("vol_inc").alias("vol_inc"), F.sum("vol_out").alias("vol_out"))
    last = used.agg(F.max("timestamp_ts")).first()[0]
    end = F.greatest("spell_start", F.least("spell_end", F.lit(last)))  # NULLs are skipped
    days = F.sequence(F.to_date("spell_start"), F.to_date(end))
    keys = ["msisdn", "reserved_2"]
    met = spells.withColumn("day", F.explode(days)).join(used.withColumn("day", F.to_date("timestamp_ts")), [*keys, "day"])
    met = met.where((F.col("timestamp_ts") >= F.col("spell_start")) & (F.col("spell_end").isNull() | (F.col("timestamp_ts") < F.col("spell_end"))))
    traffic = met.groupBy(*keys, "spell_start").agg(*[F.sum(c).alias(c) for c in ("flows", "vol_inc", "vol_out")])
    return spells.join(traffic, [*keys, "spell_start"], "left").select(
        *keys, "spell_start", "spell_end", F.coalesce("flows", F.lit(0)).alias("flows"), "vol_inc", "vol_out"
    )
