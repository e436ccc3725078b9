from datetime import date, datetime

import pytest

from tests.support import create_df, collect_sorted_rows
from tillhouse.days import ALL_DAYS, Days, isin_null_safe, parse_date

LEAP_DAY = date(2024, 2, 29)


@pytest.mark.parametrize("value", ["2024-02-29", "20240229", LEAP_DAY])
def test_parse_date_accepts_supported_formats(value):
    assert parse_date(value) == LEAP_DAY


@pytest.mark.parametrize(
    "value",
    [
        "2025-02-29",
        "2025-6-25",
        "2025/06/25",
        "2025-W26-3",
        "20250625 ",
        "２０２５０６２５",
        "",
        None,
        20250625,
    ]
    + [datetime(2025, 6, 25, 12)],
)
def test_parse_date_rejects_invalid_values(value):
    with pytest.raises(ValueError):
        parse_date(value)


def test_trailing_range_includes_both_bounds():
    assert list(Days.trailing(date(2024, 3, 1), 3)) == [
        date(2024, 2, 28),
        LEAP_DAY,
        date(2024, 3, 1),
    ]


def test_ranges_intersect():
    assert Days.up_to(LEAP_DAY) & Days.since(LEAP_DAY) & ALL_DAYS == Days.only(LEAP_DAY)
    assert list(Days.only(LEAP_DAY) & Days.only(date(2024, 3, 1))) == []


def test_timestamp_filter_includes_start_of_day_and_excludes_next_midnight(spark):
    in_range = [datetime(2024, 2, 29), datetime(2024, 2, 29, 23, 59, 59, 999_999)]
    out_of_range = [
        datetime(2024, 2, 28, 23, 59, 59, 999_999),
        datetime(2024, 3, 1),
        None,
    ]
    timestamps_df = create_df(
        spark, "at timestamp_ntz", [(ts,) for ts in in_range + out_of_range]
    )
    assert collect_sorted_rows(
        timestamps_df.filter(Days.only(LEAP_DAY).holds_time("at"))
    ) == [(ts,) for ts in in_range]
    assert timestamps_df.filter(ALL_DAYS.holds_time("at")).count() == 5


def test_isin_null_safe_handles_null_and_empty_set(spark):
    df = create_df(spark, "ds string", [("a",), ("b",), (None,)])
    assert collect_sorted_rows(df.filter(isin_null_safe("ds", {"a", None}))) == [
        ("a",),
        (None,),
    ]
    assert collect_sorted_rows(df.filter(isin_null_safe("ds", set()))) == []
