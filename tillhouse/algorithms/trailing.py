"""Aggregations over trailing windows of days.

All window lengths are aggregated in a single pass, as columns named ``<measure>_<n>d``. They are
unpivoted to one row per window only afterwards, so no rows are duplicated before a shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.days import Days

# Window lengths, in days, for the reports and the trailing summaries.
REPORT_WINDOWS = (1, 7, 30)
SUMMARY_WINDOWS = (7, 30)


def compute_trailing_totals(
    daily_summary: DataFrame,
    keys: Sequence[str],
    day: date,
    windows: Sequence[int] = SUMMARY_WINDOWS,
) -> DataFrame:
    """Sum each ``<measure>_1d`` column of a daily summary over each window, as ``<measure>_<n>d``.

    A key is included if it has any row in the longest window. Rows outside a shorter window
    contribute 0 to it, so a week without activity shows 0. A one-day window holds that day's value, or null.
    """
    measures = [
        name.removesuffix("_1d")
        for name in daily_summary.columns
        if name.endswith("_1d")
    ]

    def build_sums(window_days: int) -> dict[str, Column]:
        in_window = Days.trailing(day, window_days).holds()
        default = None if window_days == 1 else 0
        return {
            name: F.sum(F.when(in_window, F.col(f"{name}_1d")).otherwise(default))
            for name in measures
        }

    return (
        daily_summary.filter(Days.trailing(day, max(windows)).holds())
        .groupBy(*keys)
        .agg(*build_window_columns(windows, build_sums))
    )


def build_window_columns(
    windows: Sequence[int], build_measures: Callable[[int], Mapping[str, Column]]
) -> list[Column]:
    """Call ``build_measures`` for each window length ``n`` and alias the resulting columns as ``<measure>_<n>d``."""
    return [
        column.alias(f"{name}_{n}d")
        for n in windows
        for name, column in build_measures(n).items()
    ]


def unpivot_windows(windows: Sequence[int], *measures: str) -> Column:
    """Return a generator column that produces one row per window, with ``recent_days`` and that window's measures."""
    window_structs = (
        F.struct(
            F.lit(n).alias("recent_days"),
            *(F.col(f"{name}_{n}d").alias(name) for name in measures),
        )
        for n in windows
    )
    return F.inline(F.array(*window_structs))
