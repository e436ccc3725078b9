"""Page view and login summaries. Their ``ds`` is the load date of the log line.

Dwell time sums return null on overflow, so extreme client-reported values cannot fail a job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import format_day

DEVICE_COLUMNS = ("mid_id", "brand", "model", "operate_system")


def aggregate_visitor_page_views(page_views: DataFrame) -> DataFrame:
    """Aggregate dwell time and view count per day, device and page."""
    return page_views.groupBy("ds", *DEVICE_COLUMNS, "page_id").agg(
        F.try_sum("during_time").alias("during_time_1d"),
        F.count("*").alias("view_count_1d"),
    )


def aggregate_session_page_views(page_views: DataFrame) -> DataFrame:
    """Aggregate dwell time and page count per day and session."""
    return page_views.groupBy(
        "ds", "session_id", *DEVICE_COLUMNS, "version_code", "channel"
    ).agg(
        F.try_sum("during_time").alias("during_time_1d"),
        F.count("*").alias("page_count_1d"),
    )


def aggregate_logins(logins: DataFrame) -> DataFrame:
    """Return the ``last_login`` date and ``login_count`` for each user who has logged in."""
    return logins.groupBy("user_id").agg(
        F.max(F.to_date("ds")).alias("last_login"), F.count("*").alias("login_count")
    )


def aggregate_user_logins_to_date(users: DataFrame, logins: DataFrame) -> DataFrame:
    """Return the first login date, last login date and login count for each row of the user dimension."""
    accounts = users.select(F.col("id").alias("user_id"), "create_time")
    return finalize_login_totals(
        accounts.join(aggregate_logins(logins), "user_id", "left")
    )


def finalize_login_totals(user_login_stats: DataFrame) -> DataFrame:
    """Project login stats to the output schema. For users with no logins, registration counts as the only login."""
    return user_login_stats.select(
        "user_id",
        F.coalesce(format_day("last_login"), format_day("create_time")).alias(
            "login_date_last"
        ),
        format_day("create_time").alias("login_date_first"),
        F.coalesce("login_count", F.lit(1)).alias("login_count_td"),
    )
