"""Numeric expressions that return the same result, and never raise, with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(16,2)"

# Wide enough to sum bigints without overflow, such as client-reported dwell times, which can be arbitrarily large.
WIDE_COUNT_TYPE = "decimal(38,0)"


def whole_number(text: Column) -> Column:
    """Parse digits with an optional minus sign as a bigint; null for any other string or on overflow."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_amount(amount: Column | str) -> Column:
    """Sum amounts exactly and cast the result to ``AMOUNT_TYPE``; null if all inputs are null."""
    return F.sum(amount).cast(AMOUNT_TYPE)


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio of two numbers as a double; null if ``denominator`` is 0."""
    return F.try_divide(F.call_function("double", numerator), denominator)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts, rounded half up to two decimal places; null if ``denominator`` is 0.

    Uses decimal division because a floating-point result can fall just below an exact half and round down.
    """
    return F.try_divide(
        numerator.cast("decimal(20,0)"), denominator.cast("decimal(20,0)")
    ).cast(AMOUNT_TYPE)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, truncated toward zero; null if ``divisor`` is 0."""
    return F.call_function("div", dividend, F.when(divisor != 0, divisor))


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))
