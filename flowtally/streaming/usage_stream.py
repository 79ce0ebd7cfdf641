"""Structured Streaming versions of the enrichment: the checkpoint replaces the load cursor.

Files of the three feeds are read as they arrive. Each micro-batch is paired by the same plan as stored
tables are, with what earlier batches left open: the rows that the watermark on event time still lets
a later row repeat or pair with. Only those are kept, beside the checkpoint, so what a stream remembers
is bounded by its delay and not by how much has passed through it. A restart resumes from the
checkpoint. A batch that is run again adds only the pairs that its first run had not written, and
replaces its own partial totals, so no pair is emitted or counted twice.

Subscribers with a large share of all flows are dealt out to several tasks.

Rows the watermark judges late are dropped, while the hourly cursor drops rows by the
partition they were filed under; the two agree when no row is late.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flowtally.functions.columns import default_null
from flowtally.functions.hours import is_hour_key, parse_flow_time, parse_hour_key, parse_quota_time
from flowtally.operators.aggregates import grouped_sums, union_all
from flowtally.operators.generators import explode_list
from flowtally.plans import enrich
from flowtally.plans.enrich import BAND, TAG, within_hours
from flowtally.plans.usage import daily_totals
from flowtally.schemas import DAILY_KEYS, DAILY_MEASURES, DAILY_TOTAL_COLUMNS, FLOW_COLUMNS, FLOW_SCHEMA, PAIR_SCHEMA, QUOTA_COLUMNS, QUOTA_SCHEMA, RAW_SCHEMAS
from flowtally.session import fresh_folder, use_utc
from flowtally.sources.tables import overwrite, read_back, read_table, rebalanced, try_read
from flowtally.targets import REGION_TABLES

DEFAULT_DELAY = "3 hours"
HOT_SCHEMA = T.StructType([T.StructField("msisdn", T.StringType(), True)])
REGION = T.StructField("region", T.StringType(), True)
REGION_PAIR_SCHEMA = T.StructType([*PAIR_SCHEMA.fields, REGION])
# What a pairing stream carries: either a flow or a quota record, and its event time.
FEEDS = {"flow": T.StructType([REGION, *FLOW_SCHEMA.fields]), "quota": QUOTA_SCHEMA}
ARRIVED_SCHEMA = T.StructType([*[T.StructField(c, kind, True) for c, kind in FEEDS.items()], T.StructField("event_ts", T.TimestampType(), True)])


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table `<name>.parquet` under `folder` as a file stream with its declared schema.

    The table may be one file or a folder that new files keep arriving in. The path is given
    as a glob (a one-letter class on the last character), which the file source accepts for
    both layouts.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def region_flow_stream(flows: dict[str, DataFrame]) -> DataFrame:
    """Regional flow streams as one stream with `region`, and the parsed time as `timestamp_ts`."""
    parts = [df.select(F.lit(r).alias("region"), *FLOW_COLUMNS) for r, df in flows.items()]
    return union_all(parts).withColumn("timestamp_ts", parse_flow_time("timestamp"))


def dedup_flow_stream(flows: DataFrame, delay: str = DEFAULT_DELAY, event_time: str = "timestamp_ts") -> DataFrame:
    """Streaming flow-tag dedup: each distinct (region, fourteen-column) row once.

    Whole rows are deduplicated under a watermark on `event_time`, then each list's distinct
    items are exploded, which gives the same rows as exploding first. With the default, rows
    without a parseable time are never evicted from the dedup state; `"state_ts"` watermarks on
    the time or, when it does not parse, the start of the partition hour, both derived from the
    row, so the same rows come out and the state of malformed rows is evicted too.
    """
    if event_time == "state_ts":
        flows = flows.withColumn("state_ts", F.coalesce(F.col("timestamp_ts"), parse_hour_key("event_date_hour")))
    unique = flows.withWatermark(event_time, delay).dropDuplicates(["region", *FLOW_COLUMNS, event_time])
    exploded = explode_list(unique, "monitoring_key_tag", TAG, distinct_items=True)
    return exploded.select(
        "region",
        F.col("tokenized_msisdn").alias("msisdn"),
        "timestamp",
        "timestamp_ts",
        *FLOW_COLUMNS[2:11],
        TAG,
        "event_date_hour",
    )


def hot_subscribers(feeds: Sequence[DataFrame], path: str) -> list[str]:
    """Subscribers with a large share of a table's rows, as found when a stream first started.

    The list is written to `path` and read from there on every later start, which saves counting the
    tables again (see :func:`flowtally.plans.enrich.hot_subscribers`).
    """
    spark = feeds[0].sparkSession
    if try_read(spark, path, HOT_SCHEMA) is None:
        overwrite(enrich.hot_subscribers(feeds), path)
    return sorted(r["msisdn"] for r in read_back(spark, path, HOT_SCHEMA).collect())


@dataclass(frozen=True)
class PairStream:
    """Arriving flows and quota records, to be paired in each micro-batch; made by :func:`pair_stream`."""

    rows: DataFrame
    delay: str
    first: str | None
    last: str | None
    hot: tuple[str, ...]

    def pairs(self, flows: DataFrame, quota: DataFrame) -> DataFrame:
        by_period = enrich.spans_a_day(self.first, self.last)
        f = enrich.dedup_flows(flows, ("region",), by_period, self.hot)
        q = enrich.dedup_quota(quota, by_period, self.hot)
        return enrich.band_pairs(f, q, self.first, self.last, ("region",)).select(*REGION_PAIR_SCHEMA.fieldNames())

    def pairs_by_subscriber(self, flows: DataFrame, quota: DataFrame) -> list[DataFrame]:
        """The same pairs in parts, to be summed one by one."""
        return enrich.subscriber_pairs(flows, quota, self.hot, self.first, self.last, ("region",))

    def watermark(self, rows: DataFrame) -> Column | None:
        """The latest event time of the feed that is behind, less the delay; None until both have one."""
        latest = rows.agg(*[F.max(F.when(F.col(c).isNotNull(), F.col("event_ts"))).cast("string") for c in FEEDS]).first()
        return None if None in latest else F.lit(min(latest)).cast("timestamp") - F.expr(f"INTERVAL {self.delay}")

    def start(self, checkpoint: str, write: Callable[[DataFrame, int], None], totals: bool = False) -> StreamingQuery:
        """Pair what is available now; `write` gets the new pairs of each micro-batch, or their daily totals, and its id."""

        def new_rows(*sides: tuple[DataFrame, DataFrame]) -> DataFrame:
            if not totals:
                return union_all([self.pairs(*side) for side in sides])
            parts = zip(*[self.pairs_by_subscriber(*side) for side in sides])
            return union_all([daily_totals(union_all(part)) for part in parts])

        def open_rows(batch_id: int) -> str:
            # Two places in turn, so that a batch that runs again finds what it first began with.
            return f"{checkpoint}/open_rows/{batch_id % 2}"

        def of(feed: str, rows: DataFrame) -> DataFrame:
            return rows.where(F.col(feed).isNotNull()).select(f"{feed}.*")

        def pair_batch(batch: DataFrame, batch_id: int) -> None:
            if batch_id == 0:
                rows, new = batch, new_rows((of("flow", batch), of("quota", batch)))
            else:
                seen = read_back(batch.sparkSession, open_rows(batch_id - 1), ARRIVED_SCHEMA)
                late = self.watermark(seen)
                rows = batch if late is None else batch.where(F.col("event_ts") > late)
                flows, quota = (of(feed, rows).subtract(of(feed, seen)) for feed in FEEDS)
                rows = rows.unionByName(seen)
                new = new_rows((flows, of("quota", rows)), (of("flow", seen), quota))
            write(new, batch_id)
            passed = self.watermark(rows)
            overwrite(rows if passed is None else rows.where(F.col("event_ts") >= passed - F.lit(BAND)), open_rows(batch_id))

        stream = self.rows.writeStream.foreachBatch(pair_batch).option("checkpointLocation", checkpoint)
        return stream.trigger(availableNow=True).start()


def pair_stream(
    flows: dict[str, DataFrame],
    quota: DataFrame,
    delay: str = DEFAULT_DELAY,
    first: str | None = None,
    last: str | None = None,
    hot: Sequence[str] = (),
) -> PairStream:
    """Stream of flow/quota pairs for flow hours `first..last` (by default every hour), with `region` last.

    The flows of the `hot` subscribers are joined in several tasks (see :func:`hot_subscribers`).
    """
    f = region_flow_stream(flows).where(F.col("tokenized_msisdn").isNotNull() & within_hours("event_date_hour", first, last) & is_hour_key("event_date_hour"))
    f = f.select(F.struct(*FEEDS["flow"].fieldNames()).alias("flow"), F.lit(None).cast(QUOTA_SCHEMA).alias("quota"), F.col("timestamp_ts").alias("event_ts"))
    # With the key that repeats are judged by.
    q = quota.where(F.col("tokenized_msisdn").isNotNull()).withColumn("reserved_2", default_null("reserved_2", "0"))
    q = q.select(F.lit(None).cast(FEEDS["flow"]).alias("flow"), F.struct(*QUOTA_COLUMNS).alias("quota"), parse_quota_time("time").alias("event_ts"))
    return PairStream(union_all([f, q]), delay, first, last, tuple(hot))


def start_file_sink(stream: DataFrame | PairStream, path: str, checkpoint: str, partition_cols: list[str]) -> StreamingQuery:
    """Append a stream to Parquet, every row exactly once, reading what is available now."""
    if isinstance(stream, PairStream):
        return stream.start(checkpoint, pair_writer(path, partition_cols))
    writer = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    return writer.outputMode("append").trigger(availableNow=True).start()


def pair_writer(path: str, partition_cols: list[str]) -> Callable[[DataFrame, int], None]:
    """Appends each micro-batch's pairs to one table, whose files also name the batch.

    Only the first batch after a start can have been written before, in whole or in part. What is there
    of it is then left out. Files are committed task by task: a stopped job leaves nothing behind that
    the next one would add to its own files.
    """
    stored = T.StructType([*REGION_PAIR_SCHEMA.fields, T.StructField("batch_id", T.LongType(), True)])
    started = []

    def write(pairs: DataFrame, batch_id: int) -> None:
        out = pairs.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if not started:
            before = try_read(pairs.sparkSession, path, stored)
            before = before and before.where(F.col("batch_id") == batch_id).select(*out.columns)
            out = out if before is None or before.isEmpty() else out.exceptAll(before)
        writer = rebalanced(out, partition_cols).write.mode("append").partitionBy(*partition_cols)
        writer.option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(path)
        started.append(batch_id)

    return write


def partial_totals_writer(path: str):
    """Puts each micro-batch's partial daily totals into its own batch partition.

    Re-running a batch after a restart replaces that batch's partition, so it is counted once.
    """

    def write(partial: DataFrame, batch_id: int) -> None:
        partial.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)

    return write


def start_partial_totals(stream: PairStream, path: str, checkpoint: str) -> StreamingQuery:
    """Running daily totals kept as per-batch partial sums; their re-sum is the current total."""
    return stream.start(checkpoint, partial_totals_writer(path), totals=True)


def _streams(spark: SparkSession, tables_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    use_utc(spark)
    flows = {r: read_stream(spark, tables_dir, REGION_TABLES[r]) for r in ("A", "B")}
    return flows, read_stream(spark, tables_dir, "quota_records")


def _started_with(spark: SparkSession, tables_dir: str, folder: str) -> list[str]:
    feeds = [read_table(spark, tables_dir, name) for name in (*REGION_TABLES.values(), "quota_records")]
    return hot_subscribers(feeds, f"{folder}/hot_subscribers")


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def enrich_stream(
    spark: SparkSession, tables_dir: str, first: str | None = None, last: str | None = None
) -> DataFrame:
    """Stream both regions' flows and the quota records through the enrichment; read the sink."""
    flows, quota = _streams(spark, tables_dir)
    folder = fresh_folder(spark, "enrich-stream")
    pairs = pair_stream(flows, quota, first=first, last=last, hot=_started_with(spark, tables_dir, folder))
    run_to_end(start_file_sink(pairs, f"{folder}/pairs", f"{folder}/checkpoint", ["event_date_hour"]))
    return read_back(spark, f"{folder}/pairs", REGION_PAIR_SCHEMA).select(*REGION_PAIR_SCHEMA.fieldNames())


def stream_dedup_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream both regions' flows through the tag dedup; read the sink."""
    flows, _ = _streams(spark, tables_dir)
    folder = fresh_folder(spark, "dedup-stream")
    deduped = dedup_flow_stream(region_flow_stream(flows), event_time="state_ts")
    run_to_end(start_file_sink(deduped, f"{folder}/tags", f"{folder}/checkpoint", []))
    return spark.read.schema(deduped.schema).parquet(f"{folder}/tags")


def stream_usage_totals(
    spark: SparkSession, tables_dir: str, first: str | None = None, last: str | None = None
) -> DataFrame:
    """Stream the enrichment into running daily totals; return the final totals."""
    flows, quota = _streams(spark, tables_dir)
    folder = fresh_folder(spark, "usage-stream")
    pairs = pair_stream(flows, quota, first=first, last=last, hot=_started_with(spark, tables_dir, folder))
    run_to_end(start_partial_totals(pairs, f"{folder}/partials", f"{folder}/checkpoint"))
    # Declared, since a stream that paired nothing leaves no file to infer the columns from.
    partials = grouped_sums(spark.createDataFrame([], REGION_PAIR_SCHEMA), DAILY_KEYS, DAILY_MEASURES).schema.add("batch_id", T.IntegerType())
    stored = read_back(spark, f"{folder}/partials", partials)
    if len(stored.select("batch_id").distinct().take(2)) < 2:
        return stored.select(*DAILY_TOTAL_COLUMNS)  # one batch read everything, so its totals are final
    return daily_totals(stored)

