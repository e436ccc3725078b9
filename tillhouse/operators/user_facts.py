"""Registration and login fact tables, derived from page views so that the log is parsed only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import codes
from tillhouse.algorithms.sequences import repeat_rows
from tillhouse.days import ALL_DAYS, Days
from tillhouse.functions.ordering import first_row
from tillhouse.functions.times import format_timestamp, format_day, millis_to_shop_time
from tillhouse.operators.user_history import get_latest_users

# Client attributes of a page view. Their order is the tie-break order for views with the same timestamp.
CLIENT_COLUMNS = (
    "channel",
    "province_id",
    "version_code",
    "mid_id",
    "brand",
    "model",
    "operate_system",
)


def logins(page_views: DataFrame) -> DataFrame:
    """Return the first logged-in view per session and load date. Null session ids are treated as one session."""
    first_views = (
        page_views.filter(F.isnotnull("user_id"))
        .groupBy("session_id", "ds")
        .agg(first_row("ts", "user_id", *CLIENT_COLUMNS).alias("first"))
    )
    return first_views.select(
        "first.user_id",
        format_day(millis_to_shop_time("first.ts")).alias("date_id"),
        format_timestamp(millis_to_shop_time("first.ts")).alias("login_time"),
        *(f"first.{name}" for name in CLIENT_COLUMNS),
        "ds",
    )


def filter_register_views(page_views: DataFrame) -> DataFrame:
    """Return the registration page views that have a non-null ``user_id``."""
    return page_views.filter(
        (F.col("page_id") == codes.REGISTER_PAGE) & F.isnotnull("user_id")
    )


def register_clients(page_views: DataFrame) -> DataFrame:
    """Return only the page view rows and columns that :func:`build_registrations` needs."""
    return filter_register_views(page_views).select(
        "page_id", "user_id", *CLIENT_COLUMNS
    )


def build_registrations(
    user_info: DataFrame, page_views: DataFrame, registration_dates: Days = ALL_DAYS
) -> DataFrame:
    """Return one row per user and registration page view. Users with no view get one row with null client columns."""
    users = get_latest_users(user_info, "create_time").filter(
        registration_dates.holds_time("create_time")
    )
    # Collapse duplicate views to a count before the join and expand them afterwards, to avoid skew from a hot key.
    view_counts = (
        filter_register_views(page_views)
        .groupBy("user_id", *CLIENT_COLUMNS)
        .agg(F.count("*").alias("views"))
    )
    registrations = users.join(view_counts, "user_id", "left").fillna({"views": 1})
    dated_registrations = registrations.withColumns(
        {"date_id": format_day("create_time"), "ds": format_day("create_time")}
    )
    return repeat_rows(dated_registrations, "views").drop("views", "copy_no")
