"""Reports on new, active, retained, churned and reactivated users for one business date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.algorithms.joins import union_by_name
from tillhouse.algorithms.trailing import (
    REPORT_WINDOWS,
    build_window_columns,
    unpivot_windows,
)
from tillhouse.functions.numbers import rounded_ratio
from tillhouse.functions.times import days_before

# A user is considered churned after this many days without a login.
CHURN_DAYS = 7


def compute_user_stats(
    login_totals: DataFrame, day: date, windows: Sequence[int] = REPORT_WINDOWS
) -> DataFrame:
    """Count active users and new active users per trailing window, omitting windows with no active users."""

    def build_count_columns(window_days: int) -> dict[str, Column]:
        is_active = days_before(day, "login_date_last") < window_days
        is_new = days_before(day, "login_date_first") < window_days
        return {
            "new_user_count": F.count_if(is_active & is_new),
            "active_user_count": F.count_if(is_active),
        }

    return (
        login_totals.agg(*build_window_columns(windows, build_count_columns))
        .select(unpivot_windows(windows, "new_user_count", "active_user_count"))
        .filter(F.col("active_user_count") > 0)
    )


def compute_retention(
    login_totals: DataFrame, day: date, num_cohorts: int = 7
) -> DataFrame:
    """Compute retention on ``day`` for the registration cohort of each of the previous ``num_cohorts`` days."""
    users = login_totals.withColumn(
        "retention_day", days_before(day, "login_date_first")
    )
    retained_count = F.count_if(F.col("login_date_last") == day.isoformat())
    return (
        users.filter(F.col("retention_day").between(1, num_cohorts))
        .groupBy(F.col("login_date_first").alias("create_date"), "retention_day")
        .agg(
            retained_count.alias("retention_count"),
            F.count("*").alias("new_user_count"),
            rounded_ratio(retained_count * 100, F.count("*")).alias("retention_rate"),
        )
    )


def compute_user_change(
    user_info: DataFrame, logins: DataFrame, day: date
) -> DataFrame:
    """Return one row with the counts of users who churned and who were reactivated on ``day``.

    Compares each user's last activity as of ``day`` and as of the previous day. Both are computed
    in a single aggregation, so the report does not need the previous day's snapshot.
    """
    age_days = days_before(day, "ds")
    history = union_by_name(
        user_info.select(
            F.col("id").alias("user_id"), age_days.alias("row_age"), "create_time"
        ),
        logins.select("user_id", age_days.alias("login_age")),
    )

    def days_inactive(min_age_days: int) -> Column:
        """Return days from the last login (falling back to registration) to ``day``; null for unknown users."""
        row_age = F.col("row_age")
        login_age = F.col("login_age")
        registered_at = F.min_by(
            "create_time", F.when(row_age >= min_age_days, row_age)
        )
        days_since_login = F.min(F.when(login_age >= min_age_days, login_age))
        return F.when(
            registered_at.isNotNull(),
            F.coalesce(days_since_login, days_before(day, registered_at)),
        )

    return _count_changes(
        history.groupBy("user_id").agg(
            days_inactive(0).alias("today"), days_inactive(1).alias("yesterday")
        )
    )


def compute_user_change_from_totals(
    previous_totals: DataFrame, current_totals: DataFrame, day: date
) -> DataFrame:
    """Compute the same counts as :func:`compute_user_change` from the login totals of ``day`` and the day before."""
    days_inactive = days_before(day, "login_date_last")
    previous_inactivity = previous_totals.select(
        "user_id", days_inactive.alias("yesterday")
    )
    return _count_changes(
        current_totals.select("user_id", days_inactive.alias("today")).join(
            previous_inactivity, "user_id", "left"
        )
    )


def _count_changes(users: DataFrame) -> DataFrame:
    return users.agg(
        F.count_if(F.col("today") == CHURN_DAYS).alias("user_churn_count"),
        F.count_if((F.col("today") == 0) & (F.col("yesterday") > CHURN_DAYS)).alias(
            "user_back_count"
        ),
    )
