from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import to_epoch_millis, create_df, collect_sorted_rows
from tillhouse import codes
from tillhouse.functions.numbers import (
    floor_to_multiple,
    integer_divide,
    rounded_ratio,
    whole_number,
)
from tillhouse.functions.ordering import first_row, last_row
from tillhouse.functions.text import (
    mask_email,
    mask_name,
    mask_phone,
    render_template_by_code,
)
from tillhouse.functions.times import (
    format_timestamp,
    millis_to_shop_time,
    to_whole_seconds,
)


def assert_maps_values(spark, data_type, func, expected):
    """Assert that ``func`` maps each key of ``expected``, in a column of type ``data_type``, to its value."""
    input_df = create_df(spark, f"value {data_type}", [(value,) for value in expected])
    assert dict(input_df.select("value", func(F.col("value"))).collect()) == expected


# The names, phone numbers and email addresses below are synthetic test data.
@pytest.mark.parametrize(
    ("mask", "expected"),
    [
        (
            mask_name,
            {
                "Ann": "A*",
                "": "*",
                " Bo": " *",
                "\U0002000b苓": "\U0002000b*",
                None: None,
            },
        ),
        (
            mask_phone,
            {
                "13800000000": "138*",
                "15400000000": None,
                "1380000000": None,
                "13800000000\n": None,
            },
        ),
        (
            mask_email,
            {
                "a_b@Mail.example": "*@Mail.example",
                "a@mailxexample": None,
                "a@b.example\n": None,
            },
        ),
    ],
)
def test_masks_redact_valid_values_and_return_null_for_invalid_values(
    spark, mask, expected
):
    assert_maps_values(spark, "string", mask, expected)


def test_whole_number_parses_only_plain_integer_strings(spark):
    valid = {"12": 12, "-3": -3, "007": 7, str(2**63 - 1): 2**63 - 1}
    invalid = dict.fromkeys(
        ["", " 1", "1\n", "+1", "1.0", "1e3", "１", str(2**63), None]
    )
    assert_maps_values(spark, "string", whole_number, valid | invalid)


def test_rounded_ratio_rounds_half_up_and_returns_null_for_zero_denominator(spark):
    expected = {200: Decimal("0.15"), 3: Decimal("9.67"), 0: None}
    assert_maps_values(
        spark,
        "bigint",
        lambda denominator: rounded_ratio(F.lit(29), denominator),
        expected,
    )


def test_integer_divide_truncates_toward_zero_and_floor_to_multiple_rounds_down(spark):
    assert_maps_values(
        spark,
        "bigint",
        lambda divisor: integer_divide(F.lit(7), divisor),
        {2: 3, -2: -3, 0: None},
    )
    assert_maps_values(
        spark,
        "bigint",
        lambda value: floor_to_multiple(value, 10),
        {19: 10, 20: 20, -1: -10},
    )


def test_timestamps_in_session_time_zone_dst_gap_are_preserved(spark):
    # The test session's time zone is Los Angeles, where DST skipped from 02:00 to 03:00 on this date.
    expected = {
        to_epoch_millis("2025-03-09 02:30:00.999"): "2025-03-09 02:30:00",
        2**62: None,
        -(2**62): None,
    }
    assert_maps_values(
        spark,
        "bigint",
        lambda millis: format_timestamp(millis_to_shop_time(millis)),
        expected,
    )

    dst_df = create_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(datetime(2025, 3, 9, 1), datetime(2025, 3, 9, 4))],
    )
    assert (
        dst_df.select(to_whole_seconds("b") - to_whole_seconds("a")).first()[0]
        == 3 * 3600
    )


def test_benefit_template_requires_known_code_and_non_null_values(spark):
    coupons_df = create_df(
        spark,
        """id int, code string, condition_amount decimal(16,2), condition_num bigint,
        benefit_amount decimal(16,2), benefit_discount decimal(16,2)""",
        [
            (1, "3201", Decimal("100.00"), None, Decimal("0.50"), None),
            (2, "3202", None, 3, None, Decimal("8.50")),
            (3, "3201", None, 3, Decimal("5.00"), Decimal("8.50")),
            (4, "3209", Decimal("100.00"), 3, Decimal("5.00"), Decimal("8.50")),
        ],
    )
    rendered_df = coupons_df.select(
        "id",
        render_template_by_code("code", codes.COUPON_BENEFIT_TEMPLATES).alias("text"),
    )
    assert collect_sorted_rows(rendered_df) == [
        (1, "满100.00元减0.50元"),
        (2, "满3件打8.50 折"),
        (3, None),
        (4, None),
    ]


def test_first_and_last_rows_sort_nulls_last(spark):
    df = create_df(
        spark,
        "at int, page string, note string",
        [(None, "a", "z"), (1, None, "y"), (1, "b", "x")],
    )
    result_df = df.agg(
        first_row("at", "page", carry=["note"])["note"],
        last_row("at", "page", carry=["note"])["note"],
    )
    assert tuple(result_df.first()) == ("x", "z")
