"""Epoch nanosecond conversions and trailing day windows. All use UTC, regardless of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, timestamp_micros
from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

NANOS_PER_MICRO = 1_000
NANOS_PER_DAY = 86_400 * 10**9
TIME_TYPES = (DateType, TimestampType, TimestampNTZType)

_EPOCH = datetime(1970, 1, 1)
_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01'"


def day_start_nanos(day: date) -> int:
    """Return midnight at the start of `day` as epoch nanoseconds."""
    return (day - _EPOCH.date()).days * NANOS_PER_DAY


def nanos_to_datetime(nanos: int) -> datetime:
    """Convert epoch nanoseconds to a naive UTC datetime, truncated to microseconds."""
    return _EPOCH + timedelta(microseconds=nanos // NANOS_PER_MICRO)


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal from a naive datetime, which `lit` would interpret in the system time zone."""
    return lit(dt.isoformat()).cast(TimestampNTZType())


def _floor_div_sql(nanos: str, divisor: int) -> str:
    # Use integer arithmetic: a double lacks nanosecond precision and would round 23:59:59.9999999 to the next day.
    return f"(({nanos}) - pmod({nanos}, {divisor})) div {divisor}"


def nanos_to_micros(nanos: str) -> Column:
    """Convert epoch nanoseconds to epoch microseconds, always rounding down."""
    return expr(_floor_div_sql(nanos, NANOS_PER_MICRO))


def nanos_to_timestamp(nanos: str) -> Column:
    """Convert epoch nanoseconds to a TIMESTAMP_NTZ, truncated to microseconds."""
    return expr(
        f"timestampadd(MICROSECOND, {_floor_div_sql(nanos, NANOS_PER_MICRO)}, {_EPOCH_SQL})"
    )


def nanos_to_date(nanos: str) -> Column:
    """Convert epoch nanoseconds to a UTC date."""
    return expr(f"date_from_unix_date(int({_floor_div_sql(nanos, NANOS_PER_DAY)}))")


def timestamp_to_micros(timestamp: str) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch microseconds."""
    return expr(f"bigint(CAST({timestamp} - {_EPOCH_SQL} AS DECIMAL(19, 6)) * 1000000)")


def _timestamp_to_nanos_sql(timestamp: str) -> str:
    return f"CAST({timestamp} - {_EPOCH_SQL} AS DECIMAL(19, 6)) * 1000000000"


def to_nanos(value: str, data_type: DataType) -> Column:
    """Convert a date, a timestamp, a nanosecond count, or a string containing any of these to epoch nanoseconds.

    Strings are parsed as UTC with up to nine fractional digits. Unparseable strings return null.
    """
    if isinstance(data_type, DateType):
        return expr(f"unix_date({value}) * {NANOS_PER_DAY}")
    if isinstance(data_type, TimestampType):
        return expr(f"unix_micros({value}) * {NANOS_PER_MICRO}")
    if isinstance(data_type, TimestampNTZType):
        return expr(f"bigint({_timestamp_to_nanos_sql(value)})")
    if isinstance(data_type, StringType):
        parsed = _timestamp_to_nanos_sql(f"try_cast({value} AS TIMESTAMP_NTZ)")
        nanos_of_micro = (
            f"int(rpad(regexp_extract({value}, '[.][0-9]{{6}}([0-9]+)'), 3, '0'))"
        )
        return expr(
            f"coalesce(try_cast({value} AS BIGINT), try_cast({parsed} + {nanos_of_micro} AS BIGINT))"
        )
    return expr(f"bigint({value})")


def is_after(value: str, data_type: DataType, nanos: int) -> Column:
    """Check whether a time is after `nanos`, comparing in the column's native type to allow predicate pushdown.

    A database may store higher precision than the microseconds Spark reads, so a timestamp must be at
    or after the next microsecond to match. Otherwise the latest row would be fetched again.
    """
    cutoff = nanos_to_datetime(nanos)
    if isinstance(data_type, DateType):
        return expr(value) > cutoff.date()
    if isinstance(data_type, TimestampType):
        return expr(value) >= timestamp_micros(lit(nanos // NANOS_PER_MICRO + 1))
    if isinstance(data_type, TimestampNTZType):
        return expr(value) >= timestamp_ntz_literal(cutoff + timedelta(microseconds=1))
    return to_nanos(value, data_type) > nanos


def in_trailing_days(day: str, as_of: date, days: int) -> Column:
    """Check whether a date is between `as_of - days` and `as_of` inclusive, so `days=7` spans eight dates."""
    return expr(day).between(as_of - timedelta(days=days), as_of)


def nanos_in_trailing_days(nanos: str, as_of: date, days: int | None) -> Column:
    """Like `in_trailing_days`, but on raw nanoseconds for Parquet pushdown. `days=None` means no lower bound."""
    column = expr(nanos)
    before_end = column < day_start_nanos(as_of + timedelta(days=1))
    if days is None:
        return before_end
    return (column >= day_start_nanos(as_of - timedelta(days=days))) & before_end
