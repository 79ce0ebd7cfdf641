"""Names of the tables and steps the usage jobs maintain, and run-wide defaults.

Cursor rows and run-log rows refer to targets and steps by these names, so a job
that writes under other names would not find its own history.
"""

from __future__ import annotations

# Regional enriched tables, their cursor names and the step ids that write them.
REGION_TARGETS = {
    "A": "proc_temp.flow_quota_joined_a",
    "B": "proc_temp.flow_quota_joined_b",
}
REGION_STEPS = {
    "A": "model.usage_mart.flow_quota_joined_a",
    "B": "model.usage_mart.flow_quota_joined_b",
}
REGION_TABLES = {"A": "flow_records_a", "B": "flow_records_b"}

UNION_TARGET = "processed_target.flow_quota_union"
UNION_STEP = "model.usage_mart.flow_quota_union"
DAILY_TARGET = "processed_target.flow_quota_daily"
DAILY_STEP = "model.usage_mart.flow_quota_daily"

# Where SQL users find the raw feeds as views.
STAGING_SCHEMA = "staging"

# Catalog and schema names recorded in the run log for each target.
DATABASE_NAME = "spark_catalog"

# The constant user written into every audit column set.
LOAD_USER = "etl_user"

# First hour a target loads when it has no commit yet.
DEFAULT_START_HOUR = "2024-01-31--00"

# The week the usage feeds cover: first and last partition hour.
WEEK_FIRST_HOUR = "2024-01-31--00"
WEEK_LAST_HOUR = "2024-02-06--23"

# Fixed run identity used by the reproducible report entry points; scheduled runs pass their own.
REPORT_RUN_ID = "00000000-0000-4000-8000-000000000000"
REPORT_LOAD_TS = "2024-02-07 00:00:00"


def schema_and_name(target: str) -> tuple[str, str]:
    """Split a `schema.table` target name into its two parts."""
    schema, _, name = target.rpartition(".")
    return schema, name
