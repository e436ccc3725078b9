"""Business dates and date ranges.

The warehouse always stores dates as ``yyyy-MM-dd`` strings. Bounds are computed in Python and
compared with the untransformed column, so that Spark can prune partitions and row groups.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DateLike = date | str

# A set of ds values, such as the partitions changed by a load. None represents rows with a null ds.
DaySet = frozenset[str | None]

# Used when a query is called without a business date.
DEFAULT_BUSINESS_DATE = date(2025, 6, 25)

# Default training cutoff (inclusive): a week before the business date, so that outcomes are known.
DEFAULT_CUT_OFF = DEFAULT_BUSINESS_DATE - timedelta(days=7)

# Sentinel end date and partition value for open records: current user versions and unfinished orders.
OPEN_END_DATE = "9999-12-31"

_DATE_PATTERN = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}")


def parse_date(value: DateLike) -> date:
    """Parse a date or a ``yyyy-MM-dd`` or ``yyyyMMdd`` string; raise ``ValueError`` for anything else."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    if isinstance(value, str) and _DATE_PATTERN.fullmatch(value):
        return date.fromisoformat(value)
    raise ValueError(f"a date must be written as yyyy-MM-dd or yyyyMMdd, not {value!r}")


def add_days(day: date, num_days: int) -> date:
    """Return ``day`` shifted by ``num_days``, which may be negative."""
    return day + timedelta(days=num_days)


@dataclass(frozen=True)
class Days:
    """An inclusive date range from ``first`` to ``last``. A bound of ``None`` leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def only(cls, day: date) -> Days:
        return cls(day, day)

    @classmethod
    def one_or_all(cls, day: DateLike | None) -> Days:
        """Return a single-day range, or an unbounded range if ``day`` is ``None``."""
        return cls() if day is None else cls.only(parse_date(day))

    @classmethod
    def up_to(cls, day: date) -> Days:
        return cls(None, day)

    @classmethod
    def since(cls, day: date) -> Days:
        return cls(day, None)

    @classmethod
    def trailing(cls, day: date, num_days: int) -> Days:
        """Return the trailing window of ``num_days`` days that ends on ``day``."""
        return cls(add_days(day, 1 - num_days), day)

    def __and__(self, other: Days) -> Days:
        """Return the intersection of the two ranges."""
        return Days(
            max(filter(None, (self.first, other.first)), default=None),
            min(filter(None, (self.last, other.last)), default=None),
        )

    def __iter__(self) -> Iterator[date]:
        if self.first is None or self.last is None:
            raise ValueError("an unbounded range of days cannot be listed")
        return (
            add_days(self.first, offset)
            for offset in range((self.last - self.first).days + 1)
        )

    @property
    def is_single(self) -> bool:
        return self.first is not None and self.first == self.last

    def holds(self, column: str = "ds", *, compact: bool = False) -> Column:
        """Return a predicate testing whether a date string column (``yyyyMMdd`` if ``compact``) is in this range."""
        date_format = "%Y%m%d" if compact else "%Y-%m-%d"
        condition = F.lit(True)
        if self.first:
            condition &= F.col(column) >= self.first.strftime(date_format)
        if self.last:
            condition &= F.col(column) <= self.last.strftime(date_format)
        return condition

    def holds_time(self, column: str) -> Column:
        """Return a predicate testing whether a timestamp column, in shop-local time, is in this range."""
        condition = F.lit(True)
        if self.first:
            condition &= F.col(column) >= _start_of_day(self.first)
        if self.last:
            condition &= F.col(column) < _start_of_day(add_days(self.last, 1))
        return condition


ALL_DAYS = Days()


def collect_distinct_days(df: DataFrame) -> DaySet:
    """Collect the distinct ``ds`` values to the driver. The result is small, with at most one value per day."""
    return frozenset(row.ds for row in df.select("ds").distinct().collect())


def isin_null_safe(column: str, values: Collection) -> Column:
    """Like ``Column.isin``, but ``None`` among the values matches null."""
    is_in_values = F.col(column).isin(
        sorted(value for value in values if value is not None)
    )
    return is_in_values | F.isnull(column) if None in values else is_in_values


def _start_of_day(day: date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")
