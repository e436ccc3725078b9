"""Parsing of the JSON event log sent by the app and the website.

A *page view* is a line containing exactly one valid JSON object whose ``page`` is an object. Numeric
fields may arrive unquoted, quoted or as words, so every field is read as a string and cast
afterwards. A bad value then nulls a single column rather than the whole record.
"""

import secrets
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import whole_number
from tillhouse.functions.times import format_timestamp, format_day, millis_to_shop_time

LINE_SCHEMA = """struct<
    common: struct<ar: string, ba: string, ch: string, is_new: string, md: string, mid: string,
                   os: string, uid: string, vc: string, sid: string>,
    page: struct<page_id: string, last_page_id: string, item_type: string, item: string,
                 from_pos_id: string, from_pos_seq: string, refer_id: string, during_time: string>,
    ts: string>"""

# Page-view column names mapped to their JSON field paths.
STRING_FIELDS = {
    "brand": "common.ba",
    "channel": "common.ch",
    "is_new": "common.is_new",
    "model": "common.md",
    "mid_id": "common.mid",
    "operate_system": "common.os",
    "version_code": "common.vc",
    "session_id": "common.sid",
    "page_id": "page.page_id",
    "last_page_id": "page.last_page_id",
    "page_item_type": "page.item_type",
    "page_item": "page.item",
}
NUMERIC_FIELDS = {
    "province_id": "common.ar",
    "user_id": "common.uid",
    "from_pos_id": "page.from_pos_id",
    "from_pos_seq": "page.from_pos_seq",
    "refer_id": "page.refer_id",
    "during_time": "page.during_time",
    "ts": "ts",
}

# JSON key that is present only for signed-in users.
USER_KEY = "uid"

# Marks the start and end of the JSON envelope around each line. It is random, so clients cannot forge either marker.
_SENTINEL = f"s{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "irregular",
}


def parse_lines(log_df: DataFrame) -> DataFrame:
    """Add a ``line`` column with the parsed ``log``, or null if it is not exactly one valid JSON object.

    Spark's parser stops after the first value and would accept trailing garbage, so each line is
    wrapped in a two-element array that ends with a sentinel. A record flagged as corrupt is either
    malformed JSON or valid JSON with a type mismatch. To tell these apart, only those few records are
    parsed again with a permissive schema that matches any object.
    """

    def parse_envelope(envelope: Column, item_schema: str) -> Column:
        return F.from_json(
            envelope,
            f"{_SENTINEL} array<{item_schema}>, irregular string",
            _STRICT_JSON_OPTIONS,
        )

    wrapped_line = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), "log", F.lit(f',{{"ts":"{_SENTINEL}"}}]}}')
    )
    # Wrapping both parses in generators stops the optimizer from duplicating them in every filter on a parsed field.
    parsed_df = log_df.select(
        "*",
        F.inline(F.array(parse_envelope(wrapped_line, LINE_SCHEMA))).alias(
            "items", "irregular"
        ),
    )
    is_valid_json = F.isnull(
        parse_envelope(F.col("irregular"), "struct<ts: string>")["irregular"]
    )
    is_single_value = (F.size("items") == 2) & (F.get("items", 1)["ts"] == _SENTINEL)
    flagged_df = parsed_df.withColumn(
        "is_sound", F.explode(F.array(is_single_value & is_valid_json))
    )
    return flagged_df.select(
        *log_df.columns, F.when(F.col("is_sound"), F.get("items", 0)).alias("line")
    )


def page_views(log_df: DataFrame) -> DataFrame:
    """Return one flattened row per page view, without deduplicating. Supports batch and streaming input.

    ``ts`` remains in epoch milliseconds, ``date_id`` and ``view_time`` are the same instant in the shop's
    time zone, and ``ds`` remains the load date. Columns other than ``log`` are passed through.
    """
    views_df = parse_lines(log_df).filter(F.isnotnull("line.page"))
    field_cols, time_cols = _page_view_columns()
    return views_df.select(
        *(name for name in log_df.columns if name != "log"), *field_cols
    ).withColumns(time_cols)


def prefilter_lines(log_df: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Drop lines that cannot contain any of the plain-text keywords as a key or value, without parsing them.

    A substring search is much cheaper than parsing. There are no false negatives: the only other way
    JSON can encode a keyword is with Unicode escapes, and lines containing those are kept.
    """
    may_match = F.col("log").contains("\\u00")
    for keyword in keywords:
        may_match |= F.col("log").contains(keyword)
    return log_df.filter(may_match)


@cache
def _page_view_columns() -> tuple[list[Column], dict[str, Column]]:
    """Return the columns extracted from ``line`` and the time columns derived from ``ts``."""
    field_cols = [
        F.col(f"line.{field_path}").alias(name)
        for name, field_path in STRING_FIELDS.items()
    ]
    field_cols += [
        whole_number(F.col(f"line.{field_path}")).alias(name)
        for name, field_path in NUMERIC_FIELDS.items()
    ]
    return field_cols, {
        "date_id": format_day(millis_to_shop_time("ts")),
        "view_time": format_timestamp(millis_to_shop_time("ts")),
    }
