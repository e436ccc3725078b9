"""Date and time expressions that are independent of the session time zone.

Timestamps are ``timestamp_ntz`` in shop-local time. Spark's formatting and epoch functions convert
them through the session time zone, which shifts values around daylight saving transitions, so these
expressions use only casts and interval arithmetic.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MILLIS = 60 * 60 * 1000

# The Unix epoch in shop-local time (UTC+8).
_SHOP_EPOCH = "TIMESTAMP_NTZ '1970-01-01 08:00:00'"

# Timestamps are 64-bit microsecond counts, which limits them to about 290,000 years on either side of the epoch.
_MAX_EPOCH_MILLIS = 290_000 * 365 * 24 * HOUR_MILLIS


def format_day(timestamp: Column | str) -> Column:
    """Format a timestamp or date as ``yyyy-MM-dd``."""
    return _to_column(timestamp).cast("date").cast("string")


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(_to_column(timestamp).cast("string"), ".", 1)


def to_iso_day(compact_day: Column | str) -> Column:
    """Convert a ``yyyyMMdd`` string to ``yyyy-MM-dd``."""
    text = _to_column(compact_day)
    return F.concat(
        text.substr(1, 4), F.lit("-"), text.substr(5, 2), F.lit("-"), text.substr(7, 2)
    )


def days_before(end_date: date, start: Column | str) -> Column:
    """Return the number of calendar days from ``start``, a date or timestamp column, to ``end_date``."""
    return F.datediff(
        F.lit(end_date.isoformat()).cast("date"), _to_column(start).cast("date")
    )


def millis_to_shop_time(epoch_millis: Column | str) -> Column:
    """Convert epoch milliseconds to a shop-local timestamp; null if outside the supported timestamp range."""
    millis = _to_column(epoch_millis)
    timestamp = F.expr(_SHOP_EPOCH) + F.expr("INTERVAL '0.001' SECOND") * millis
    return F.when(millis.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), timestamp)


def to_whole_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole seconds since 0001-01-01, for computing differences or bucketing."""
    return (_to_column(timestamp) - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast(
        "bigint"
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
