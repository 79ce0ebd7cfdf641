"""Hourly enrichment: explode tags, deduplicate, and pair flows with quota records.

A flow row filed under hour H is matched with the same subscriber's quota records for the same
monitoring key that are filed under hours H-1 to H+1 and whose time lies within one hour of the
flow time, both ends inclusive. Every match is kept: a flow's volume counts once per tag and per
matching quota record, and unmatched flows drop out.

To run many hours in one plan, each quota record is copied to the (at most three) flow hours
whose window holds its partition hour, and the flow hour joins as a third equality key. Pairs
are therefore only formed within neighbouring hours, exactly as hour-by-hour runs would form
them, and a subscriber's candidates never grow with the length of the history.

Over a day or more both feeds are dealt out once, by subscriber and part of the day (`by_period`), and
repeats, pairs and a flow's matches are all found where the rows then are. For sums per subscriber, all
periods of a subscriber can lie together (:func:`subscriber_pairs`). Shorter ranges are dealt out anew for the join, so that adaptive execution can split a subscriber who fills
most of an hour.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.columns import default_null, split_list
from flowtally.functions.hours import (
    HOUR_KEY_FORMAT,
    add_hours,
    is_hour_key,
    parse_flow_time,
    parse_quota_time,
    shift_hour_key,
)
from flowtally.operators.aggregates import union_all
from flowtally.operators.generators import explode_list
from flowtally.operators.joins import LEFT, RIGHT, band_join
from flowtally.schemas import (
    DEDUP_FLOW_COLUMNS,
    DEDUP_QUOTA_COLUMNS,
    FLOW_COLUMNS,
    PAIR_COLUMNS,
    PAIR_FLOW_COLUMNS,
    PAIR_QUOTA_COLUMNS,
)
from flowtally.session import join_where_rows_lie

BAND = timedelta(hours=1)
TAG = "monitoring_key_tag_exploded"


# A period is the hours of a day whose keys have the same first hour digit: 00-09, 10-19 or 20-23.
# It is kept as a hash, to move less; two periods with one hash would only lie together.
PERIOD = "_period"


def _period_of(hour: Column) -> Column:
    return F.xxhash64(F.substring(hour, 1, 13))


def _share_of(period: Column, bucket: Column) -> Column:
    """One of the SALT_BUCKETS shares that a hot subscriber's rows of a period are dealt out to."""
    return F.xxhash64(period, bucket.cast("int"))


# With `for_hours`, the number of places that the subscribers of a period are dealt out to.
PLACES = 32


def _place_of(subscriber: str, for_hours: bool) -> Callable[[Column], Column]:
    """Turns a period into a subscriber's place in it, or leaves it as it is."""
    return (lambda period: _share_of(period, F.pmod(F.xxhash64(subscriber), F.lit(PLACES)))) if for_hours else (lambda period: period)


def spans_a_day(first: str | None, last: str | None) -> bool:
    """Whether flow hours `first..last` are at least a day; an open side counts as one."""
    return first is None or last is None or add_hours(first, 23) <= last


def explode_flow_tags(flows: DataFrame) -> DataFrame:
    """One row per item of each flow's tag list, raw columns unchanged, repeats kept."""
    return explode_list(flows, "monitoring_key_tag", TAG)


def _flow_projection(tag: Column | str = TAG) -> list[Column]:
    return [
        F.col("tokenized_msisdn").alias("msisdn"),
        F.col("timestamp"),
        parse_flow_time("timestamp").alias("timestamp_ts"),
        *[F.col(c) for c in FLOW_COLUMNS[2:11]],
        F.col(tag).alias(TAG) if isinstance(tag, str) else tag.alias(TAG),
        F.col("event_date_hour"),
    ]


def dedup_flows(
    flows: DataFrame, extra_keys: Sequence[str] = (), by_period: bool = False, hot: Sequence[str] = (), together: bool = False, for_hours: bool = False
) -> DataFrame:
    """Exploded flow tags with exact repeats removed over the fourteen kept columns.

    Equivalent to exploding and then deduplicating, but cheaper: whole rows are deduplicated
    first (two equal rows explode to equal tags) and each list's repeated items are collapsed
    while exploding, so fewer rows cross the shuffle. `extra_keys` (such as `region`) are kept
    and take part in the comparison. With `by_period` the tags lie by subscriber and period, which is
    added as a last column, ready to be joined with quota records laid out the same way. The periods
    of `hot` subscribers are then split further, for which both sides need the same list. With
    `together` the periods of a subscriber all lie in one place. With `for_hours` a place holds a share of
    the subscribers of one period, so that a table partitioned by hour can be written from the pairs as they lie.
    """
    raw = flows.select(*extra_keys, *FLOW_COLUMNS)
    if by_period:
        join_where_rows_lie(flows.sparkSession)
        place_of = _place_of("tokenized_msisdn", for_hours)
        # Rows without a subscriber pair with nothing and are spread by their content.
        period = F.when(F.col("tokenized_msisdn").isNull(), F.xxhash64(*raw.columns)).otherwise(place_of(_period_of(F.col("event_date_hour"))))
        if hot:
            share = _share_of(period, F.pmod(F.xxhash64(*raw.columns), F.lit(SALT_BUCKETS)))
            period = F.when(F.col("tokenized_msisdn").isin(list(hot)), share).otherwise(period)
        raw = raw.withColumn(PERIOD, period).repartition(*["tokenized_msisdn"] * (not for_hours), *[PERIOD] * (not together))
    exploded = explode_list(raw.distinct(), "monitoring_key_tag", TAG, distinct_items=True)
    return exploded.select(*[F.col(k) for k in extra_keys], *_flow_projection(), *[PERIOD] * by_period)


def dedup_quota(
    quota: DataFrame, by_period: bool = False, hot: Sequence[str] = (), together: bool = False, for_hours: bool = False
) -> DataFrame:
    """Quota records with a NULL key defaulted to `'0'`, then deduplicated over thirteen columns.

    With `by_period` each record is copied to every period (one or two) that holds flow hours it can
    pair with, and the rows lie by subscriber and period; records that no flow hour can use drop out.
    Those of `hot` subscribers are copied to every share of a period. With `together` the rows lie by
    subscriber alone, and are copied there. For `for_hours` see :func:`dedup_flows`.
    """
    projected = quota.select(
        F.col("tokenized_msisdn").alias("msisdn"),
        "provinsi",
        "time",
        "kabupaten",
        "kecamatan",
        "quota_name",
        "quota_status",
        default_null("reserved_2", "0").alias("reserved_2"),
        "cgi",
        "quota_usage",
        "event_date",
        "event_date_hour",
    )
    if by_period:
        place_of = _place_of("msisdn", for_hours)
        periods = F.array_distinct(F.transform(candidate_flow_hours("event_date_hour"), lambda h: place_of(_period_of(h))))
        if hot:
            buckets = F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))
            shares = F.flatten(F.transform(periods, lambda p: F.transform(buckets, lambda b: _share_of(p, b))))
            periods = F.when(F.col("msisdn").isin(list(hot)), shares).otherwise(periods)
        if together:
            projected = projected.repartition("msisdn").distinct().withColumn(PERIOD, F.explode(periods))
        else:
            projected = projected.withColumn(PERIOD, F.explode(periods)).repartition(*["msisdn"] * (not for_hours), PERIOD).distinct()
    else:
        projected = projected.distinct()
    return projected.withColumn("time_ts", parse_quota_time("time")).select(*DEDUP_QUOTA_COLUMNS, *[PERIOD] * by_period)


def candidate_flow_hours(hour: str) -> Column:
    """Flow hours H whose quota window `H-1 .. H+1` holds this partition hour.

    Windows compare hour keys as strings. For a real hour key P that is P-1, P and P+1. A malformed
    key (rare) that begins with a date is compared with the hours of that date and its neighbours;
    one without a date is in no window.
    """
    c = F.col(hour)
    midnight = F.try_to_timestamp(F.substring(c, 1, 10), F.lit("yyyy-MM-dd"))
    keys = F.transform(F.sequence(F.lit(-2), F.lit(26)), lambda i: F.date_format(F.timestamp_add("HOUR", i, midnight), HOUR_KEY_FORMAT))
    inside = F.filter(keys, lambda k, i: (F.get(keys, i - 1) <= c) & (c <= F.get(keys, i + 1)))
    return F.when(is_hour_key(c), F.array(shift_hour_key(c, -1), c, shift_hour_key(c, 1))).otherwise(inside)


def within_hours(column: str, first: str | None, last: str | None) -> Column:
    """Whether an hour key lies in `first..last`; a bound that is None leaves that side open."""
    bounds = [F.col(column) >= F.lit(first)] * (first is not None) + [F.col(column) <= F.lit(last)] * (last is not None)
    return reduce(Column.__and__, bounds, F.lit(True))


def _hour_batches(
    flows: DataFrame, quota: DataFrame, first: str | None, last: str | None, hot_rows: int | None
) -> tuple[DataFrame, DataFrame]:
    f = flows.where(within_hours("event_date_hour", first, last))
    if first is not None or last is not None:
        f = f.where(is_hour_key("event_date_hour"))
    q = quota.where(within_hours("event_date_hour", first and add_hours(first, -1), last and add_hours(last, 1)))
    if first is not None and first == last:
        # One flow hour: the filter above is exactly its quota window.
        q = q.withColumn("flow_hour", F.lit(first))
    elif PERIOD in q.columns:
        q = q.withColumn("flow_hours", candidate_flow_hours("event_date_hour"))
    else:
        q = q.withColumn("flow_hour", F.explode(candidate_flow_hours("event_date_hour"))).where(within_hours("flow_hour", first, last))
    if hot_rows is not None:
        f, q = salt_hot_keys(f, q, ["msisdn", "event_date_hour"], ["msisdn", "flow_hour"], hot_rows)
    return f, q


def _match(flows: DataFrame, quota: DataFrame, how: str = "inner") -> DataFrame:
    """The band join of what :func:`_hour_batches` returns."""
    if "flow_hours" in quota.columns:
        # These are the keys that both sides lie by, so neither is moved again.
        keys, hours = [*PAIR_KEYS[:2], (PERIOD, PERIOD)], F.array_contains(f"{RIGHT}.flow_hours", F.col(f"{LEFT}.event_date_hour"))
    else:
        keys, hours = PAIR_KEYS + [("_salt", "_salt")] * ("_salt" in flows.columns), None
    return band_join(flows, quota, keys, "timestamp_ts", "time_ts", BAND, BAND, how, hours)


def _pair_columns(extra_keys: Sequence[str]) -> list[Column]:
    return (
        [F.col(f"{LEFT}.{k}").alias(k) for k in extra_keys]
        + [F.col(f"{LEFT}.{c}").alias(c) for c in PAIR_FLOW_COLUMNS]
        + [F.col(f"{RIGHT}.{c}").alias(c) for c in PAIR_QUOTA_COLUMNS]
        + [F.col(f"{LEFT}.event_date_hour").alias("event_date_hour")]
    )


PAIR_KEYS = [("msisdn", "msisdn"), (TAG, "reserved_2"), ("event_date_hour", "flow_hour")]

# Hot-key salting, off unless a threshold is given: a (subscriber, hour) with at least that many
# flow tags has its flows spread over SALT_BUCKETS join keys and its quota rows copied to each.
SALT_BUCKETS = 16


def hot_keys(rows: DataFrame, keys: list[str], min_rows: int) -> DataFrame:
    """Key combinations holding at least `min_rows` rows.

    At most `rows / min_rows` combinations can qualify, which bounds what is broadcast: pick
    `min_rows` so that ratio is small (a billion flow tags and a million-row threshold give at most
    a thousand keys). Counted inside the same plan, with a map-side partial count.
    """
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= F.lit(min_rows)).select(*keys)


def salt_hot_keys(
    flows: DataFrame,
    quota: DataFrame,
    flow_keys: list[str],
    quota_keys: list[str],
    min_rows: int,
    buckets: int = SALT_BUCKETS,
) -> tuple[DataFrame, DataFrame]:
    """Add a `_salt` join key that splits hot keys over `buckets` tasks; results are unchanged.

    A hot key's flows get a bucket from a hash of the whole row (deterministic, so a retried
    task routes rows the same way) and its quota rows are copied to every bucket; other keys
    keep bucket 0 on both sides.
    """
    hot = F.broadcast(hot_keys(flows, flow_keys, min_rows).withColumn("_hot", F.lit(True)))
    f = flows.join(hot, flow_keys, "left")
    f = f.withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in flows.columns]), F.lit(buckets))).otherwise(0)
    ).drop("_hot")
    renamed = hot.select(*[F.col(a).alias(b) for a, b in zip(flow_keys, quota_keys)], "_hot")
    q = quota.join(renamed, quota_keys, "left")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    q = q.withColumn("_salt", F.explode(copies)).drop("_hot")
    return f, q


def band_pairs(
    flows: DataFrame,
    quota: DataFrame,
    first: str | None = None,
    last: str | None = None,
    extra_keys: Sequence[str] = (),
    hot_rows: int | None = None,
) -> DataFrame:
    """Pairs of deduplicated flow tags filed under hours `first..last` with their quota records.

    Equals running the one-hour match for every hour of the range and combining the results
    as a bag. `flows` and `quota` are outputs of :func:`dedup_flows` and :func:`dedup_quota`, both
    `by_period` or neither.
    Hot keys are split at run time by adaptive skew-join splitting; with `hot_rows`, every
    subscriber-hour with at least that many flow tags is also salted explicitly.
    """
    f, q = _hour_batches(flows, quota, first, last, hot_rows)
    joined = _match(f, q)
    return joined.select(*_pair_columns(extra_keys))


# A subscriber with at least this share of a feed's rows is split; no more than 100 a feed can have it.
HOT_SHARE = 0.01


def hot_subscribers(feeds: Sequence[DataFrame]) -> DataFrame:
    """Subscribers (`msisdn`) with at least HOT_SHARE of the rows of one of the raw feeds."""
    found = []
    for feed in feeds:
        counts = feed.where("tokenized_msisdn is not null").groupBy(F.col("tokenized_msisdn").alias("msisdn")).count()
        found.append(counts.where(F.col("count") >= HOT_SHARE * feed.count()).select("msisdn"))
    return union_all(found).distinct()


def subscriber_pairs(
    flows: DataFrame,
    quota: DataFrame,
    hot: Sequence[str],
    first: str | None = None,
    last: str | None = None,
    extra_keys: Sequence[str] = (),
) -> list[DataFrame]:
    """Pairs of raw flows and quota records in parts that share no subscriber.

    What is grouped by subscriber can be grouped part by part. In the first part every subscriber lies in
    one place, so the pairs, which are far more than the rows they come from, aren't moved for it. The
    `hot` subscribers (see :func:`hot_subscribers`) are too large for that. They are spread over many
    tasks and make up the second part, if there are any.
    """
    subscriber = F.col("tokenized_msisdn")
    layouts = [(subscriber.isNotNull() & ~subscriber.isin(list(hot)), {"together": True})]
    if hot:
        layouts.append((subscriber.isin(list(hot)), {"hot": hot}))
    return [
        band_pairs(
            dedup_flows(flows.where(those), extra_keys, by_period=True, **layout),
            dedup_quota(quota.where(those), by_period=True, **layout),
            first,
            last,
            extra_keys,
        )
        for those, layout in layouts
    ]


def flow_match_counts(
    flows: DataFrame,
    quota: DataFrame,
    first: str | None = None,
    last: str | None = None,
    extra_keys: Sequence[str] = (),
    hot_rows: int | None = None,
) -> DataFrame:
    """Every deduplicated flow tag filed under `first..last` with its number of pairs (`matches`).

    One left outer band join (flows are never copied by salting, only quota rows, so each flow
    row is counted once), then a count grouped by the flow columns, the period included if there is one.
    """
    f, q = _hour_batches(flows, quota, first, last, hot_rows)
    joined = _match(f, q, "left")
    group = [F.col(f"{LEFT}.{c}").alias(c) for c in [*extra_keys, *DEDUP_FLOW_COLUMNS, *[PERIOD] * (PERIOD in f.columns)]]
    return joined.groupBy(*group).agg(F.count(F.col(f"{RIGHT}.msisdn")).alias("matches"))


def unmatched_tags(
    flows: DataFrame, quota: DataFrame, first: str | None = None, last: str | None = None, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Deduplicated flow tags filed under `first..last` that pair with no quota record."""
    f, q = _hour_batches(flows, quota, first, last, None)
    return _match(f, q, "left_anti").select(*extra_keys, *DEDUP_FLOW_COLUMNS)


def nearest_quota(flows: DataFrame, quota: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Every distinct raw flow row once, with the plan and status of the quota record nearest in time.

    `flows` are raw rows, `quota` is the output of :func:`dedup_quota`. A flow's candidates are the
    records that any of its tags pairs with. Among equally near ones the lowest `quota_name`, then
    `quota_status`, wins, NULL last. `matched` tells whether there was a candidate. The grouping that
    picks the nearest also removes repeated rows, so they need no shuffle of their own.
    """
    f = flows.withColumn("timestamp_ts", parse_flow_time("timestamp")).withColumn("msisdn", F.col("tokenized_msisdn"))
    f = f.withColumn(TAG, F.explode_outer(F.array_distinct(split_list("monitoring_key_tag"))))
    f, q = _hour_batches(f, quota, None, None, None)
    joined = band_join(f, q, PAIR_KEYS, "timestamp_ts", "time_ts", BAND, BAND, how="left")
    name, status = F.col(f"{RIGHT}.quota_name"), F.col(f"{RIGHT}.quota_status")
    apart = F.abs(F.unix_seconds(f"{LEFT}.timestamp_ts") - F.unix_seconds(f"{RIGHT}.time_ts"))
    candidate = F.struct(apart.alias("apart"), name.isNull().alias("no_name"), name, status.isNull().alias("no_status"), status)
    nearest = F.min(F.when(F.col(f"{RIGHT}.msisdn").isNotNull(), candidate)).alias("nearest")
    rows = joined.groupBy(*[F.col(f"{LEFT}.{c}").alias(c) for c in [*extra_keys, *FLOW_COLUMNS]]).agg(nearest)
    return rows.select(
        *extra_keys, *FLOW_COLUMNS, F.col("nearest").isNotNull().alias("matched"), "nearest.quota_name", "nearest.quota_status"
    )


def _hour_of(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(3600))


def event_time_pairs(
    flows: DataFrame, quota: DataFrame, extra_keys: Sequence[str] = (), hot_rows: int | None = None
) -> DataFrame:
    """Pairs by event time alone: same subscriber and key, times within one hour, any partition.

    Flows are bucketed by the hour their time falls in and each quota record is copied to the
    buckets one hour either side of its own, so a pair is always found in exactly one bucket.
    Rows without a parseable time can never match and are left out before the shuffle.
    """
    f = flows.where(F.col("timestamp_ts").isNotNull()).withColumn("bucket", _hour_of(F.col("timestamp_ts")))
    q = quota.where(F.col("time_ts").isNotNull()).withColumn(
        "bucket", F.explode(F.sequence(_hour_of(F.col("time_ts")) - 1, _hour_of(F.col("time_ts")) + 1))
    )
    keys = [("msisdn", "msisdn"), (TAG, "reserved_2"), ("bucket", "bucket")]
    if hot_rows is not None:
        f, q = salt_hot_keys(f, q, ["msisdn", "bucket"], ["msisdn", "bucket"], hot_rows)
        keys.append(("_salt", "_salt"))
    joined = band_join(f, q, keys, "timestamp_ts", "time_ts", BAND, BAND)
    return joined.select(*_pair_columns(extra_keys))


def pair_rows(pairs: DataFrame) -> DataFrame:
    """The 21 pair columns in their published order."""
    return pairs.select(*PAIR_COLUMNS)
