"""The dimension layer (``dim``): descriptive attributes for the foreign keys in the fact tables.

Each query function runs one job standalone; see :func:`tillhouse.plans.job.run_standalone` for the options.
"""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import dimensions, user_history
from tillhouse.plans.job import Grain, Job, JobOptions, run_standalone
from tillhouse.registry import query
from tillhouse.sources import schemas
from tillhouse.sources.reader import Origin
from tillhouse.storage.table import Table

ACTIVITY = Job(
    Table(
        "dim_activity",
        """rule_id bigint, activity_id bigint, activity_name string, type_code string, type_name string,
        activity_desc string, start_time timestamp_ntz, end_time timestamp_ntz, create_time timestamp_ntz,
        condition_amount decimal(16,2), condition_num bigint, benefit_amount decimal(16,2),
        benefit_discount decimal(16,2), benefit_rule string, benefit_level bigint, ds string""",
        key=("rule_id",),
        required=("rule_id",),
    ),
    Grain.SNAPSHOT,
    lambda run: dimensions.build_activity_dim(run.snapshot(schemas.BASE_INFO)),
)

COUPON = Job(
    Table(
        "dim_coupon",
        """id bigint, coupon_name string, coupon_type_code string, coupon_type_name string,
        condition_amount decimal(16,2), condition_num bigint, activity_id bigint, benefit_amount decimal(16,2),
        benefit_discount decimal(16,2), benefit_rule string, create_time timestamp_ntz, range_type_code string,
        range_type_name string, limit_num bigint, taken_count bigint, start_time timestamp_ntz,
        end_time timestamp_ntz, operate_time timestamp_ntz, expire_time timestamp_ntz, ds string""",
        key=("id",),
        required=("id",),
    ),
    Grain.SNAPSHOT,
    lambda run: dimensions.build_coupon_dim(run.snapshot(schemas.BASE_INFO)),
)

DATE = Job(
    Table(
        "dim_date",
        """id bigint, date_id string, week_id int, week_day int, day_of_month int, month_num int,
        quarter_num int, year_num int, is_workday string, holiday_name string, ds string""",
        key=("id",),
        required=("id",),
    ),
    Grain.SNAPSHOT,
    lambda run: dimensions.build_date_dim(run.snapshot(schemas.BASE_INFO)),
)

PROMOTION_POS = Job(
    Table(
        "dim_promotion_pos",
        """id bigint, pos_location string, pos_type string, promotion_type string, create_time timestamp_ntz,
        operate_time timestamp_ntz, ds string""",
        key=("id",),
        required=("id",),
    ),
    Grain.SNAPSHOT,
    lambda run: dimensions.build_promotion_position_dim(
        run.snapshot(schemas.BASE_INFO)
    ),
)

PROMOTION_REFER = Job(
    Table(
        "dim_promotion_refer",
        "id bigint, refer_name string, create_time timestamp_ntz, operate_time timestamp_ntz, ds string",
        key=("id",),
        required=("id",),
    ),
    Grain.SNAPSHOT,
    lambda run: dimensions.build_promotion_referrer_dim(
        run.snapshot(schemas.BASE_INFO)
    ),
)

PROVINCE = Job(
    Table(
        "dim_province",
        """id bigint, province_name string, area_code string, iso_code string, iso_3166_2 string,
        region_id bigint, region_name string, ds string""",
        key=("id",),
        required=("id",),
    ),
    Grain.SNAPSHOT,
    lambda run: dimensions.build_province_dim(run.snapshot(schemas.BASE_INFO)),
)

SKU = Job(
    Table(
        "dim_sku",
        """id bigint, price decimal(16,2), sku_name string, sku_desc string, weight decimal(16,2), is_sale string,
        spu_id bigint, spu_name string, category3_id bigint, category3_name string, category2_id bigint,
        category2_name string, category1_id bigint, category1_name string, tm_id bigint, tm_name string,
        attrs array<struct<attr_id: bigint, value_id: bigint, attr_name: string, value_name: string>>,
        sale_attrs array<struct<sale_attr_id: bigint, sale_attr_value_id: bigint, sale_attr_name: string,
                                sale_attr_value_name: string>>,
        create_time timestamp_ntz, ds string""",
        key=("id",),
        required=("id",),
    ),
    Grain.SNAPSHOT,
    lambda run: dimensions.skus(
        run.snapshot(schemas.SKU_INFO),
        run.snapshot(schemas.SKU_ATTR_VALUE),
        run.snapshot(schemas.BASE_INFO),
    ),
)

USER_ZIP = Job(
    Table(
        "dim_user_zip",
        """id bigint, name string, phone_num string, email string, user_level string, birthday date,
        gender string, create_time timestamp_ntz, operate_time timestamp_ntz, start_date string,
        end_date string, ds string""",
        key=("id", "end_date"),
        required=("id", "end_date"),
    ),
    Grain.OPEN_ENDED,
    lambda run: user_history.build_initial_history(
        run.sources.read(schemas.USER_INFO, run.so_far), run.date
    ),
)

JOBS = (ACTIVITY, COUPON, DATE, PROMOTION_POS, PROMOTION_REFER, PROVINCE, SKU, USER_ZIP)


@query
def dim_activity(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Build the activity dimension: promotion rules with their activity, type name and benefit description."""
    return run_standalone(ACTIVITY, spark, origin, **options)


@query
def dim_coupon(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Build the coupon dimension with type name, range name and benefit description."""
    return run_standalone(COUPON, spark, origin, **options)


@query
def dim_date(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Build the date dimension with weeks, quarters, workdays and holidays."""
    return run_standalone(DATE, spark, origin, **options)


@query
def dim_promotion_pos(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Build the promotion position dimension: the placements where promotions are displayed."""
    return run_standalone(PROMOTION_POS, spark, origin, **options)


@query
def dim_promotion_refer(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Build the promotion referrer dimension: the shop's traffic sources."""
    return run_standalone(PROMOTION_REFER, spark, origin, **options)


@query
def dim_province(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Build the province dimension with area code, ISO codes and region."""
    return run_standalone(PROVINCE, spark, origin, **options)


@query
def dim_sku(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Build the SKU dimension with SPU, three category levels, brand and attributes."""
    return run_standalone(SKU, spark, origin, **options)


@query
def dim_user_zip(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Build the initial SCD Type 2 user load: one open-ended version per user, with name, phone and email masked."""
    return run_standalone(USER_ZIP, spark, origin, **options)
