"""Declared schemas of the raw tables.

The last column of every table is ``ds``, the load date, which can be well after the event time. Sources
with similar schemas share one table, with ``kind`` as the discriminator column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.storage.table import Table

LOG = Table("ods_log", "log string, ds string")

USER_INFO = Table(
    "ods_user_info",
    """id bigint, name string, phone_num string, email string, user_level string, birthday date,
    gender string, create_time timestamp_ntz, operate_time timestamp_ntz, ds string""",
)

ORDER_INFO = Table(
    "ods_order_info",
    """id bigint, user_id bigint, province_id bigint, create_time timestamp_ntz,
    original_total_amount decimal(16,2), activity_reduce_amount decimal(16,2),
    coupon_reduce_amount decimal(16,2), total_amount decimal(16,2), ds string""",
)

ORDER_DETAIL = Table(
    "ods_order_detail",
    """id bigint, order_id bigint, sku_id bigint, create_time timestamp_ntz, sku_num bigint,
    order_price decimal(16,2), split_total_amount decimal(16,2), split_activity_amount decimal(16,2),
    split_coupon_amount decimal(16,2), ds string""",
)

ORDER_DETAIL_PROMO = Table(
    "ods_order_detail_promo",
    """order_detail_id bigint, kind string, activity_id bigint, activity_rule_id bigint,
    coupon_id bigint, ds string""",
)

PAYMENT_INFO = Table(
    "ods_payment_info",
    """id bigint, order_id bigint, user_id bigint, payment_type string, callback_time timestamp_ntz,
    total_amount decimal(16,2), payment_status string, ds string""",
)

ORDER_STATUS_LOG = Table(
    "ods_order_status_log",
    "id bigint, order_id bigint, order_status string, create_time timestamp_ntz, ds string",
)

CART_FAVOR_INFO = Table(
    "ods_cart_favor_info",
    """id bigint, kind string, user_id bigint, sku_id bigint, sku_name string, sku_num bigint,
    is_ordered string, create_time timestamp_ntz, ds string""",
)

COUPON_USE = Table(
    "ods_coupon_use",
    "id bigint, coupon_id bigint, user_id bigint, order_id bigint, used_time timestamp_ntz, ds string",
)

# The next three are snapshot tables: each load date holds a full copy.

SKU_INFO = Table(
    "ods_sku_info",
    """id bigint, price decimal(16,2), sku_name string, sku_desc string, weight decimal(16,2),
    is_sale string, spu_id bigint, category3_id bigint, tm_id bigint, create_time timestamp_ntz,
    ds string""",
)

SKU_ATTR_VALUE = Table(
    "ods_sku_attr_value",
    """sku_id bigint, kind string, attr_id bigint, value_id bigint, attr_name string,
    value_name string, ds string""",
)

BASE_INFO = Table(
    "ods_base_info",
    """id bigint, kind string, name string, parent_id bigint, dic_code string, parent_code string,
    area_code string, iso_code string, iso_3166_2 string, type_code string, description string,
    condition_amount decimal(16,2), condition_num bigint, benefit_amount decimal(16,2),
    benefit_discount decimal(16,2), benefit_level bigint, range_type string, limit_num bigint,
    taken_count bigint, pos_location string, pos_type string, promotion_type string,
    calendar_date date, is_workday string, start_time timestamp_ntz, end_time timestamp_ntz,
    expire_time timestamp_ntz, create_time timestamp_ntz, operate_time timestamp_ntz, ds string""",
)

ALL_SOURCES = (
    LOG,
    USER_INFO,
    ORDER_INFO,
    ORDER_DETAIL,
    ORDER_DETAIL_PROMO,
    PAYMENT_INFO,
    ORDER_STATUS_LOG,
    CART_FAVOR_INFO,
    COUPON_USE,
    SKU_INFO,
    SKU_ATTR_VALUE,
    BASE_INFO,
)

# Sources that receive a full load every day.
SNAPSHOT_SOURCES = (SKU_INFO, SKU_ATTR_VALUE, BASE_INFO)


def filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
    """Return the rows of one ``kind`` from a table that combines several sources."""
    return df.filter(F.col("kind") == kind)
