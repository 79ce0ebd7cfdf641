"""Declared schemas and column lists of every table the usage jobs read or write.

The raw feeds carry no schema of their own that the jobs could trust, so each table is
read with the schema declared here and checked against the files on read
(see :func:`flowtally.sources.tables.read_table`).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Traffic records of one region, one row per reported flow.
FLOW_SCHEMA = _struct(
    ("tokenized_msisdn", S),
    ("timestamp", S),
    ("rat", S),
    ("application", S),
    ("application_category", S),
    ("vol_inc", L),
    ("vol_out", L),
    ("client_ip", S),
    ("client_port", I),
    ("location", S),
    ("monitoring_key_tag", S),
    ("event_date_hour", S),
)

# Quota ("policy") records, shared by all regions.
QUOTA_SCHEMA = _struct(
    ("tokenized_msisdn", S),
    ("provinsi", S),
    ("time", S),
    ("kabupaten", S),
    ("kecamatan", S),
    ("quota_name", S),
    ("quota_status", S),
    ("reserved_2", S),
    ("cgi", S),
    ("quota_usage", L),
    ("event_date", S),
    ("event_date_hour", S),
)

# Append-only commit history of load positions.
CURSOR_SCHEMA = _struct(
    ("tgt_tbl_name", S),
    ("lst_tgt_prtn_hr_val", S),
    ("lst_tgt_prtn_dt_val", S),
    ("lst_updtd_job_id", S),
)

# One row per executed step of a run.
RUN_LOG_SCHEMA = _struct(
    ("result_id", S),
    ("invocation_id", S),
    ("job_id", S),
    ("database_name", S),
    ("schema_name", S),
    ("name", S),
    ("resource_type", S),
    ("status", S),
    ("execution_time", T.FloatType()),
    ("rows_affected", I),
)

# Step results handed over at the end of a run, already flattened to one level.
RUN_RESULTS_SCHEMA = _struct(
    ("invocation_id", S),
    ("node_unique_id", S),
    ("node_database", S),
    ("node_schema", S),
    ("node_name", S),
    ("node_resource_type", S),
    ("status", S),
    ("execution_time", T.DoubleType()),
    ("rows_affected", L),
)

# Deliveries of the hourly partitions of the raw feeds, each with all rows of its partition.
LANDING_SCHEMA = _struct(("table_name", S), ("event_date_hour", S), ("landed_at", T.TimestampNTZType()))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "flow_records_a": FLOW_SCHEMA,
    "flow_records_b": FLOW_SCHEMA,
    "quota_records": QUOTA_SCHEMA,
    "load_cursors": CURSOR_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
    "run_results": RUN_RESULTS_SCHEMA,
    "feed_landings": LANDING_SCHEMA,
}

FLOW_COLUMNS = FLOW_SCHEMA.fieldNames()
QUOTA_COLUMNS = QUOTA_SCHEMA.fieldNames()

# The fourteen columns a deduplicated flow tag keeps.
DEDUP_FLOW_COLUMNS = [
    "msisdn",
    "timestamp",
    "timestamp_ts",
    "rat",
    "application",
    "application_category",
    "vol_inc",
    "vol_out",
    "client_ip",
    "client_port",
    "location",
    "monitoring_key_tag",
    "monitoring_key_tag_exploded",
    "event_date_hour",
]

# The thirteen columns a deduplicated quota record keeps.
DEDUP_QUOTA_COLUMNS = [
    "msisdn",
    "provinsi",
    "time",
    "time_ts",
    "kabupaten",
    "kecamatan",
    "quota_name",
    "quota_status",
    "reserved_2",
    "cgi",
    "quota_usage",
    "event_date",
    "event_date_hour",
]

# Columns of a flow/quota pair, in output order: flow side, quota side, flow hour.
PAIR_FLOW_COLUMNS = [
    "msisdn",
    "rat",
    "application",
    "application_category",
    "vol_inc",
    "vol_out",
    "client_ip",
    "client_port",
    "location",
    "monitoring_key_tag",
    "monitoring_key_tag_exploded",
]
PAIR_QUOTA_COLUMNS = [
    "provinsi",
    "kabupaten",
    "kecamatan",
    "quota_name",
    "quota_status",
    "reserved_2",
    "cgi",
    "quota_usage",
    "event_date",
]
PAIR_COLUMNS = PAIR_FLOW_COLUMNS + PAIR_QUOTA_COLUMNS + ["event_date_hour"]

AUDIT_COLUMNS = ["load_ts", "load_user", "wrkflw_exec_id", "job_id"]

# Enriched regional table: pair columns with the audit columns before the partition hour.
ENRICHED_COLUMNS = PAIR_FLOW_COLUMNS + PAIR_QUOTA_COLUMNS + AUDIT_COLUMNS + ["event_date_hour"]

# Consolidated table: the enriched columns without the raw tag list.
CONSOLIDATED_DATA_COLUMNS = [c for c in PAIR_FLOW_COLUMNS if c != "monitoring_key_tag"] + PAIR_QUOTA_COLUMNS
CONSOLIDATED_COLUMNS = CONSOLIDATED_DATA_COLUMNS + AUDIT_COLUMNS + ["event_date_hour"]

# Keys and measures of the daily totals.
DAILY_KEYS = [
    "msisdn",
    "rat",
    "application",
    "application_category",
    "client_ip",
    "client_port",
    "location",
    "monitoring_key_tag_exploded",
    "provinsi",
    "kabupaten",
    "kecamatan",
    "quota_name",
    "quota_status",
    "reserved_2",
    "cgi",
    "event_date",
]
DAILY_MEASURES = ["vol_inc", "vol_out", "quota_usage"]
# Column order of the daily totals without audit columns.
DAILY_TOTAL_COLUMNS = [c for c in CONSOLIDATED_DATA_COLUMNS if c != "event_date"] + ["event_date"]
# Column order of the appended daily partials: audit columns sit before event_date.
DAILY_PARTIAL_COLUMNS = [c for c in CONSOLIDATED_DATA_COLUMNS if c != "event_date"] + AUDIT_COLUMNS + ["event_date"]

AUDIT_SCHEMA_FIELDS = [
    T.StructField("load_ts", T.TimestampType(), True),
    T.StructField("load_user", S, True),
    T.StructField("wrkflw_exec_id", S, True),
    T.StructField("job_id", S, True),
]


def _pair_type(name: str) -> T.DataType:
    if name in ("vol_inc", "vol_out", "quota_usage"):
        return L
    if name == "client_port":
        return I
    return S


def _with_audit(columns: list[str]) -> T.StructType:
    audit = {f.name: f for f in AUDIT_SCHEMA_FIELDS}
    return T.StructType([audit[c] if c in audit else T.StructField(c, _pair_type(c), True) for c in columns])


PAIR_SCHEMA = _with_audit(PAIR_COLUMNS)
ENRICHED_SCHEMA = _with_audit(ENRICHED_COLUMNS)
CONSOLIDATED_SCHEMA = _with_audit(CONSOLIDATED_COLUMNS)
DAILY_PARTIAL_SCHEMA = _with_audit(DAILY_PARTIAL_COLUMNS)
DAILY_TOTAL_SCHEMA = _with_audit(DAILY_TOTAL_COLUMNS)


def _dedup_type(name: str) -> T.DataType:
    if name in ("timestamp_ts", "time_ts"):
        return T.TimestampType()
    return _pair_type(name)


DEDUP_FLOW_SCHEMA = T.StructType([T.StructField(c, _dedup_type(c), True) for c in DEDUP_FLOW_COLUMNS])
DEDUP_QUOTA_SCHEMA = T.StructType([T.StructField(c, _dedup_type(c), True) for c in DEDUP_QUOTA_COLUMNS])

# The daily table as stored: partitioned by event_date, then by the first hour of the run that
# wrote the rows, so a retried run replaces its own rows and nothing else.
DAILY_STORED_SCHEMA = T.StructType(
    [*DAILY_PARTIAL_SCHEMA.fields, T.StructField("date_folder", S, True), T.StructField("first_hour", S, True)]
)
