"""Predict which recently active users will churn, defined as being inactive for the next week.

A logistic regression is trained on the previous week's cohort, whose labels are known at the cut-off,
and scores the current cohort. To avoid leakage, features use only rows loaded by their cohort's cut-off.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.algorithms.joins import union_by_name
from tillhouse.days import DEFAULT_CUT_OFF, DateLike, Days, add_days, parse_date
from tillhouse.functions.numbers import coalesce_zero
from tillhouse.functions.times import days_before
from tillhouse.registry import query
from tillhouse.sources.applog import USER_KEY
from tillhouse.sources.reader import Origin, open_sources
from tillhouse.sources.schemas import ORDER_INFO
from tillhouse.storage.scratch import materialize, materialize_with_metrics

# Window lengths: inactivity that counts as churn, the "recently active" window, and the feature lookback.
HORIZON_DAYS = 7
RECENT_DAYS = 14
HISTORY_DAYS = 28


def aggregate_daily_activity(page_views: DataFrame, orders: DataFrame) -> DataFrame:
    """Count page views and orders per user and load date."""
    events = union_by_name(
        page_views.select("user_id", "ds", F.lit(1).alias("view")),
        orders.select("user_id", "ds", F.lit(1).alias("order")),
    )
    by_user_day = events.filter(F.isnotnull("user_id")).groupBy("user_id", "ds")
    return by_user_day.agg(
        F.count("view").alias("views"), F.count("order").alias("orders")
    )


def examples(activity: DataFrame, cut_off: date) -> DataFrame:
    """Return each recently active user's ``features`` as of the cut-off and ``churned`` label for the next week."""
    days_ago = days_before(cut_off, "ds")
    active_days_ago = F.when(F.col("views") > 0, days_ago)

    def count_active_days(min_days_ago: int, max_days_ago: int) -> Column:
        return F.count_if(active_days_ago.between(min_days_ago, max_days_ago))

    def sum_recent(column: str) -> Column:
        return coalesce_zero(
            F.sum(F.when(days_ago.between(0, RECENT_DAYS - 1), F.col(column)))
        )

    features = (
        count_active_days(0, HORIZON_DAYS - 1),
        count_active_days(0, RECENT_DAYS - 1),
        count_active_days(RECENT_DAYS, HISTORY_DAYS - 1),
        F.min(F.when(active_days_ago >= 0, active_days_ago)),
        sum_recent("views"),
        sum_recent("orders"),
    )
    users = activity.groupBy("user_id").agg(
        F.array(*map(F.log1p, features)).alias("features"),
        (count_active_days(-HORIZON_DAYS, -1) == 0).alias("churned"),
        count_active_days(0, RECENT_DAYS - 1).alias("recent_days"),
    )
    return users.filter(F.col("recent_days") > 0).drop("recent_days")


def predict_churn(activity: DataFrame, cut_off: date) -> DataFrame:
    """Return each recently active user's ``churn_probability`` at the cut-off, along with the observed label."""
    activity = materialize(activity)
    training_set = examples(activity, add_days(cut_off, -HORIZON_DAYS))
    training_set, counts = materialize_with_metrics(
        training_set, users=F.count("*"), churned=F.count_if("churned")
    )
    if 0 < counts["churned"] < counts["users"]:
        probability = _fit_churn_model(training_set)
    else:
        # Training needs both classes, so fall back to the Laplace-smoothed base rate.
        probability = F.lit((counts["churned"] + 1) / (counts["users"] + 2))
    return examples(activity, cut_off).select(
        "user_id", probability.alias("churn_probability"), "churned"
    )


def _fit_churn_model(training_set: DataFrame) -> Column:
    """Fit the logistic regression and return its predicted probability as a column expression over ``features``."""
    labelled = training_set.select(
        array_to_vector("features").alias("features"), F.col("churned").cast("double")
    )
    model = LogisticRegression(labelCol="churned", regParam=0.001, tol=1e-5).fit(
        labelled
    )
    terms = (
        F.col("features")[index] * weight
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


@query
def user_churn_model(
    spark: SparkSession, origin: Origin, *, cut_off: DateLike = DEFAULT_CUT_OFF
) -> DataFrame:
    """Predict next week's churn probability for users active in the two weeks up to the cut-off."""
    sources = open_sources(spark, origin)
    cut_off_date = parse_date(cut_off)
    load_dates = Days.trailing(
        add_days(cut_off_date, HORIZON_DAYS), HISTORY_DAYS + 2 * HORIZON_DAYS
    )
    activity = aggregate_daily_activity(
        sources.page_views(load_dates, mentioning=[USER_KEY]),
        sources.read(ORDER_INFO, load_dates),
    )
    return predict_churn(activity, cut_off_date)
