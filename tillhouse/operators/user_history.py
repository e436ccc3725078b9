"""User history (SCD Type 2). The source has one row per user for each day the user was created or updated.

Names, phone numbers and emails are masked first, so raw PII never reaches a shuffle, checkpoint or table.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.days import OPEN_END_DATE
from tillhouse.functions.text import mask_email, mask_name, mask_phone
from tillhouse.functions.times import format_day

PROFILE_COLUMNS = (
    "name",
    "phone_num",
    "email",
    "user_level",
    "birthday",
    "gender",
    "create_time",
    "operate_time",
)


def get_latest_users(user_info: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``user_id`` with the most recently loaded values of the given columns."""
    by_user = user_info.groupBy(F.col("id").alias("user_id"))
    return by_user.agg(
        *(F.max_by(name, F.col("ds").cast("date")).alias(name) for name in columns)
    )


def build_initial_history(user_info: DataFrame, day: date) -> DataFrame:
    """Build the initial load: each user's latest record as an open-ended version starting on ``day``."""
    latest_users = get_latest_users(
        _mask_pii(user_info), *PROFILE_COLUMNS
    ).withColumnRenamed("user_id", "id")
    return latest_users.withColumns(
        {
            "start_date": F.lit(day.isoformat()),
            "end_date": F.lit(OPEN_END_DATE),
            "ds": F.lit(OPEN_END_DATE),
        }
    )


def build_history(
    user_info: DataFrame, existing_versions: DataFrame | None = None
) -> DataFrame:
    """Build one version per user and load date, ending the day before the next; the latest is open-ended.

    If ``existing_versions`` is given, new versions are upserted into it by user and start date.
    A user has at most one version per day, so the number of days bounds each window partition.
    """
    new_versions = _mask_pii(user_info).withColumnRenamed("ds", "start_date").distinct()
    versions = new_versions.withColumn("is_new", F.lit(True))
    if existing_versions is not None:
        versions = versions.unionByName(
            existing_versions.select(
                *new_versions.columns, F.lit(False).alias("is_new")
            )
        )
    version_window = Window.partitionBy("id").orderBy("start_date", "is_new")
    end_date = F.coalesce(
        format_day(F.date_sub(F.to_date("next_start"), 1)), F.lit(OPEN_END_DATE)
    )
    return (
        versions.withColumn("next_start", F.lead("start_date").over(version_window))
        .filter(~F.equal_null("next_start", "start_date"))
        .select(*new_versions.columns, end_date.alias("end_date"), end_date.alias("ds"))
    )


def get_versions_as_of(versions: DataFrame, day: date) -> DataFrame:
    """Return the version of each user that was effective on ``day``."""
    return versions.filter(
        (F.col("ds") >= day.isoformat()) & (F.col("start_date") <= day.isoformat())
    )


def _mask_pii(user_info: DataFrame) -> DataFrame:
    return user_info.withColumns(
        {
            "name": mask_name(F.col("name")),
            "phone_num": mask_phone(F.col("phone_num")),
            "email": mask_email(F.col("email")),
        }
    )
