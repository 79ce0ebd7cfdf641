"""Time parsing and hour-key arithmetic.

Three time encodings meet in the usage feeds: flow times `yyyyMMddHHmmss`, quota times
`yyyy-MM-dd HH:mm:ss` and partition **hour keys** `yyyy-MM-dd--HH` (two dashes). Hour keys are
zero-padded, so for valid keys string order equals time order and the first ten characters
are the date.

All parsers are lenient by default: a value that does not have exactly the expected shape,
or that is not a real calendar time, becomes NULL instead of failing the job. Every
function here is a built-in Spark expression, so it runs inside whole-stage codegen.
The session time zone must be UTC (see :func:`flowtally.session.use_utc`).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the three encodings, as Spark datetime patterns.
FLOW_TIME_FORMAT = "yyyyMMddHHmmss"
QUOTA_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
HOUR_KEY_FORMAT = "yyyy-MM-dd--HH"
# The same hour-key pattern for Python's datetime.
HOUR_KEY_PY_FORMAT = "%Y-%m-%d--%H"

# Exact shapes, ASCII digits only and every field zero-padded.
FLOW_TIME_SHAPE = r"\A[0-9]{14}\z"
QUOTA_TIME_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
HOUR_KEY_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}--[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parse(value: str | Column, shape: str, fmt: str, strict: bool) -> Column:
    c = _col(value)
    well_formed = c.rlike(shape)
    parsed = F.try_to_timestamp(c, F.lit(fmt))
    if not strict:
        return F.when(well_formed, parsed)
    return F.when(c.isNull(), F.lit(None).cast("timestamp")).when(well_formed & parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"malformed time for pattern {fmt}: "), c))
    )


def parse_flow_time(value: str | Column, strict: bool = False) -> Column:
    """A flow time `yyyyMMddHHmmss` as a timestamp; NULL when malformed (an error when strict)."""
    return _parse(value, FLOW_TIME_SHAPE, FLOW_TIME_FORMAT, strict)


def parse_quota_time(value: str | Column, strict: bool = False) -> Column:
    """A quota time `yyyy-MM-dd HH:mm:ss`, every field padded; NULL when malformed."""
    return _parse(value, QUOTA_TIME_SHAPE, QUOTA_TIME_FORMAT, strict)


def parse_hour_key(value: str | Column) -> Column:
    """The start of the hour an hour key names; NULL when the key is not a real hour."""
    return _parse(value, HOUR_KEY_SHAPE, HOUR_KEY_FORMAT, False)


def is_hour_key(value: str | Column) -> Column:
    """True when the value is a real hour key; false (never NULL) otherwise."""
    return F.coalesce(parse_hour_key(value).isNotNull(), F.lit(False))


def format_hour_key(ts: str | Column) -> Column:
    """The hour key of the hour a timestamp falls in."""
    return F.date_format(_col(ts), HOUR_KEY_FORMAT)


def shift_hours(ts: str | Column, hours: int) -> Column:
    """A timestamp moved by whole hours."""
    return F.timestamp_add("HOUR", F.lit(hours), _col(ts))


def shift_hour_key(key: str | Column, hours: int) -> Column:
    """The hour key `hours` hours after (or before) a key; NULL for invalid keys."""
    return format_hour_key(shift_hours(parse_hour_key(key), hours))


def hour_key_date(key: str | Column) -> Column:
    """The date part of an hour key: its first ten characters."""
    return F.substring(_col(key), 1, 10)


def in_hour(key: str | Column, hour: str) -> Column:
    """Rows filed under exactly one hour; a plain comparison, so it prunes partitions."""
    return _col(key) == F.lit(hour)


def in_hour_window(key: str | Column, first: str, last: str) -> Column:
    """Rows filed under hours `first..last`, both included, comparing keys as strings."""
    return _col(key).between(first, last)


def since_hour(key: str | Column, first: str) -> Column:
    """Rows filed under `first` or any later hour, with no upper bound."""
    return _col(key) >= F.lit(first)


def hour_floor(ts: str | Column) -> Column:
    """The start of the hour a timestamp falls in."""
    return F.date_trunc("hour", _col(ts))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Whole hours from one hour start to another, as int; negative when end is earlier."""
    seconds = F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))
    return F.floor(seconds / F.lit(3600)).cast("int")


# Driver-side helpers for single cursor values.


def hour_key_to_datetime(key: str) -> datetime:
    return datetime.strptime(key, HOUR_KEY_PY_FORMAT)


def add_hours(key: str, hours: int) -> str:
    """Hour-key arithmetic on one driver-side value."""
    return (hour_key_to_datetime(key) + timedelta(hours=hours)).strftime(HOUR_KEY_PY_FORMAT)


def hour_range(first: str, last: str) -> list[str]:
    """Every hour key from `first` to `last`, both included; empty when last < first."""
    start, end = hour_key_to_datetime(first), hour_key_to_datetime(last)
    n = int((end - start).total_seconds() // 3600)
    return [(start + timedelta(hours=i)).strftime(HOUR_KEY_PY_FORMAT) for i in range(n + 1)]
