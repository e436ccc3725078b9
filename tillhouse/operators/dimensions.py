"""Dimension tables built from a daily snapshot of the catalogue and the small lookup sources.

Every lookup is a left join, so rows with an unmatched foreign key are kept with null lookup columns.
No join hints are used; Spark broadcasts a side when its statistics show that it is small enough.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import codes
from tillhouse.functions.ordering import first_row
from tillhouse.functions.text import render_template_by_code
from tillhouse.functions.times import format_day
from tillhouse.sources.schemas import filter_by_kind

_BENEFIT_TERMS = (
    "condition_amount",
    "condition_num",
    "benefit_amount",
    "benefit_discount",
)
_ATTRIBUTE_FIELDS = ("attr_id", "value_id", "attr_name", "value_name")
_SALE_ATTRIBUTE_FIELDS = (
    "sale_attr_id",
    "sale_attr_value_id",
    "sale_attr_name",
    "sale_attr_value_name",
)


def get_name_lookup(
    base: DataFrame, kind: str, prefix: str, *, parent: str | None = None
) -> DataFrame:
    """Return the lookup rows of one ``kind`` as ``<prefix>_id``, ``<prefix>_name`` and optionally ``<parent>_id``."""
    columns = [F.col("id").alias(f"{prefix}_id"), F.col("name").alias(f"{prefix}_name")]
    if parent:
        columns.append(F.col("parent_id").alias(f"{parent}_id"))
    return filter_by_kind(base, kind).select(*columns)


def get_code_lookup(base: DataFrame, parent_code: str, prefix: str) -> DataFrame:
    """Return the code dictionary entries under ``parent_code`` as ``<prefix>_code`` and ``<prefix>_name``.

    Codes are deduplicated by keeping the name with the smallest id, so joins on them cannot fan out.
    """
    entries = filter_by_kind(base, "base_dic").filter(
        F.col("parent_code") == parent_code
    )
    by_code = entries.groupBy(F.col("dic_code").alias(f"{prefix}_code"))
    return by_code.agg(first_row("id", carry=["name"])["name"].alias(f"{prefix}_name"))


def build_activity_dim(base: DataFrame) -> DataFrame:
    """Return one row per promotion rule, with its activity, type name and benefit description."""
    rules = filter_by_kind(base, "activity_rule").select(
        F.col("id").alias("rule_id"),
        "parent_id",
        "type_code",
        *_BENEFIT_TERMS,
        "benefit_level",
        render_template_by_code("type_code", codes.ACTIVITY_BENEFIT_TEMPLATES).alias(
            "benefit_rule"
        ),
    )
    activities = filter_by_kind(base, "activity_info").select(
        F.col("id").alias("activity_id"),
        F.col("name").alias("activity_name"),
        F.col("description").alias("activity_desc"),
        "start_time",
        "end_time",
        "create_time",
    )
    return (
        rules.join(activities, F.col("parent_id") == F.col("activity_id"), "left")
        .join(get_code_lookup(base, codes.ACTIVITY_TYPES, "type"), "type_code", "left")
        .drop("parent_id")
    )


def build_coupon_dim(base: DataFrame) -> DataFrame:
    """Return one row per coupon, with its type name, range name and benefit description."""
    coupons = filter_by_kind(base, "coupon_info").select(
        "id",
        F.col("name").alias("coupon_name"),
        F.col("parent_id").alias("activity_id"),
        F.col("type_code").alias("coupon_type_code"),
        F.col("range_type").alias("range_type_code"),
        *_BENEFIT_TERMS,
        render_template_by_code("type_code", codes.COUPON_BENEFIT_TEMPLATES).alias(
            "benefit_rule"
        ),
        "limit_num",
        "taken_count",
        "create_time",
        "start_time",
        "end_time",
        "operate_time",
        "expire_time",
    )
    coupons_with_type = coupons.join(
        get_code_lookup(base, codes.COUPON_TYPES, "coupon_type"),
        "coupon_type_code",
        "left",
    )
    return coupons_with_type.join(
        get_code_lookup(base, codes.COUPON_RANGES, "range_type"),
        "range_type_code",
        "left",
    )


def build_date_dim(base: DataFrame) -> DataFrame:
    """Return one row per staged calendar row, with its ISO week and other date parts."""
    calendar_date = F.col("calendar_date")
    return filter_by_kind(base, "date_info").select(
        "id",
        format_day(calendar_date).alias("date_id"),
        F.weekofyear(calendar_date).alias("week_id"),
        (F.weekday(calendar_date) + 1).alias("week_day"),
        F.dayofmonth(calendar_date).alias("day_of_month"),
        F.month(calendar_date).alias("month_num"),
        F.quarter(calendar_date).alias("quarter_num"),
        F.year(calendar_date).alias("year_num"),
        "is_workday",
        F.col("name").alias("holiday_name"),
    )


def build_promotion_position_dim(base: DataFrame) -> DataFrame:
    """Return the on-site positions where promotions are displayed."""
    return filter_by_kind(base, "promotion_pos").select(
        "id",
        "pos_location",
        "pos_type",
        "promotion_type",
        "create_time",
        "operate_time",
    )


def build_promotion_referrer_dim(base: DataFrame) -> DataFrame:
    """Return the external sites and campaigns that refer visitors."""
    return filter_by_kind(base, "promotion_refer").select(
        "id", F.col("name").alias("refer_name"), "create_time", "operate_time"
    )


def build_province_dim(base: DataFrame) -> DataFrame:
    """Return one row per province, with its codes and region."""
    provinces = filter_by_kind(base, "base_province").select(
        "id",
        F.col("name").alias("province_name"),
        "area_code",
        "iso_code",
        "iso_3166_2",
        F.col("parent_id").alias("region_id"),
    )
    return provinces.join(
        get_name_lookup(base, "base_region", "region"), "region_id", "left"
    )


def with_categories(products: DataFrame, base: DataFrame) -> DataFrame:
    """Add the ids and names of all three category levels, joining on ``category3_id``."""
    return (
        products.join(
            get_name_lookup(base, "base_category3", "category3", parent="category2"),
            "category3_id",
            "left",
        )
        .join(
            get_name_lookup(base, "base_category2", "category2", parent="category1"),
            "category2_id",
            "left",
        )
        .join(
            get_name_lookup(base, "base_category1", "category1"), "category1_id", "left"
        )
    )


def skus(
    sku_info: DataFrame, attribute_values: DataFrame, base: DataFrame
) -> DataFrame:
    """Return one row per SKU, with its SPU (product line), categories, brand, attributes and sale attributes."""
    attributes = attribute_values.groupBy(F.col("sku_id").alias("id")).agg(
        _collect_attributes("attr", _ATTRIBUTE_FIELDS).alias("attrs"),
        _collect_attributes("sale_attr", _SALE_ATTRIBUTE_FIELDS).alias("sale_attrs"),
    )
    return (
        with_categories(sku_info, base)
        .join(get_name_lookup(base, "base_trademark", "tm"), "tm_id", "left")
        .join(get_name_lookup(base, "spu_info", "spu"), "spu_id", "left")
        .join(attributes, "id", "left")
    )


def _collect_attributes(kind: str, field_names: Sequence[str]) -> Column:
    """Aggregate a SKU's distinct attributes of one ``kind`` into a sorted array, or null if there are none."""
    fields = (
        F.col(source).alias(name)
        for source, name in zip(_ATTRIBUTE_FIELDS, field_names, strict=True)
    )
    values = F.sort_array(
        F.collect_set(F.when(F.col("kind") == kind, F.struct(*fields)))
    )
    return F.when(F.size(values) > 0, values)
