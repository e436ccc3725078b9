"""Bot detection based on each device's browsing behaviour.

Four signals are compared with baselines derived from the shop's own devices, so no threshold needs
per-shop tuning. The score is the mean of the signal scores, so a bot must trigger most of them: a public
terminal is as busy as a crawler, but has normal dwell times and follows links. Only a view rate above
the human limit is enough to flag a device on its own.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.algorithms.trailing import REPORT_WINDOWS
from tillhouse.days import DEFAULT_BUSINESS_DATE, DateLike, Days, parse_date
from tillhouse.functions.numbers import share
from tillhouse.functions.times import HOUR_MILLIS
from tillhouse.operators.traffic_reports import aggregate_traffic_by_channel
from tillhouse.operators.traffic_summaries import DEVICE_COLUMNS
from tillhouse.registry import query
from tillhouse.sources.reader import Origin, open_sources
from tillhouse.storage.scratch import materialize, materialize_with_metrics

BOT_SCORE_THRESHOLD = 0.6

# Dwell times below this are too short for a person to have read the page.
SHORT_VIEW_MILLIS = 1_000

# Limit on sustained human views per second. Elapsed time is padded by BURST_SECONDS to tolerate short bursts.
MAX_HUMAN_VIEW_RATE = 1.0
BURST_SECONDS = 300

# Additive smoothing: shares include this many extra normal views, so small samples do not inflate them.
SMOOTHING_PRIOR = 20

# Minimum baseline for each signal. Values up to this are considered normal in any shop.
SIGNAL_BASELINES = {
    "views_per_day": 20.0,
    "hours_per_day": 3.0,
    "hurried_share": 0.1,
    "unlinked_share": 0.3,
}

# A signal's baseline is raised to this quantile of the shop's devices when that is higher.
BASELINE_QUANTILE = 0.9


def aggregate_hourly_views(page_views: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate view counts, dwell time and first/last timestamps by load date, hour, device and ``extra_keys``."""
    return page_views.groupBy(
        "ds", F.floor(F.col("ts") / HOUR_MILLIS).alias("hour"), "mid_id", *extra_keys
    ).agg(
        F.count("*").alias("views"),
        F.count_if(F.col("during_time") < SHORT_VIEW_MILLIS).alias("hurried"),
        F.count_if(F.isnull("last_page_id")).alias("unlinked"),
        F.try_sum("during_time").alias("during_time"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def compute_device_features(hourly_views: DataFrame) -> DataFrame:
    """Compute each device's view count, active days, signal values and view rate from hourly aggregates.

    ``unlinked_share`` is the share of views with no referring page. ``views_per_second`` is the peak
    hourly view rate, measured from event timestamps rather than client-reported dwell times.
    """
    elapsed_seconds = F.coalesce(
        F.max("last_ts") / 1000 - F.min("first_ts") / 1000,
        F.lit(24 * HOUR_MILLIS / 1000),
    )
    device_hours = (
        hourly_views.filter(F.isnotnull("mid_id"))
        .groupBy("mid_id", "ds", "hour")
        .agg(
            *(F.sum(name).alias(name) for name in ("views", "hurried", "unlinked")),
            elapsed_seconds.alias("seconds"),
        )
    )
    view_count = F.sum("views")
    active_days = F.count_distinct("ds")
    return device_hours.groupBy("mid_id").agg(
        view_count.alias("view_count"),
        active_days.alias("active_days"),
        share(view_count, active_days).alias("views_per_day"),
        share(F.count("*"), active_days).alias("hours_per_day"),
        share(F.sum("hurried"), view_count + SMOOTHING_PRIOR).alias("hurried_share"),
        share(F.sum("unlinked"), view_count + SMOOTHING_PRIOR).alias("unlinked_share"),
        F.max(F.col("views") / (F.col("seconds") + BURST_SECONDS)).alias(
            "views_per_second"
        ),
    )


def compute_bot_scores(page_views: DataFrame) -> DataFrame:
    """Return each device's features, a ``robot_score`` from 0 (normal) toward 1, and an ``is_robot`` flag."""
    return _score_devices(aggregate_hourly_views(page_views))


def _score_devices(hourly_views: DataFrame) -> DataFrame:
    quantile_exprs = {
        signal: F.percentile_approx(signal, BASELINE_QUANTILE)
        for signal in SIGNAL_BASELINES
    }
    devices, quantiles = materialize_with_metrics(
        compute_device_features(hourly_views), **quantile_exprs
    )
    signal_scores = [
        _excess_ratio(signal, max(min_baseline, quantiles[signal] or 0.0))
        for signal, min_baseline in SIGNAL_BASELINES.items()
    ]
    rate_score = BOT_SCORE_THRESHOLD + (1 - BOT_SCORE_THRESHOLD) * _excess_ratio(
        "views_per_second", MAX_HUMAN_VIEW_RATE
    )
    score = F.greatest(
        sum(signal_scores) / len(signal_scores),
        F.when(F.col("views_per_second") >= MAX_HUMAN_VIEW_RATE, rate_score),
    )
    return devices.withColumn("robot_score", score).withColumn(
        "is_robot", F.col("robot_score") >= BOT_SCORE_THRESHOLD
    )


def _excess_ratio(signal: str, baseline: float) -> Column:
    """Return the fraction of a value that exceeds ``baseline``: 0 up to the baseline, 0.5 at twice the baseline."""
    return 1 - baseline / F.greatest(signal, F.lit(baseline))


@query
def robot_device_scores(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return every device with its bot signals, a score from 0 to 1, and a bot flag."""
    return compute_bot_scores(open_sources(spark, origin).page_views())


@query
def human_traffic_by_channel(
    spark: SparkSession,
    origin: Origin,
    *,
    business_date: DateLike = DEFAULT_BUSINESS_DATE,
) -> DataFrame:
    """Return the channel traffic report, excluding devices flagged as bots in its 30-day window."""
    report_date = parse_date(business_date)
    page_views = open_sources(spark, origin).page_views(
        Days.trailing(report_date, max(REPORT_WINDOWS))
    )
    session_keys = (
        "session_id",
        *(name for name in DEVICE_COLUMNS if name != "mid_id"),
        "version_code",
        "channel",
    )
    hourly_views = materialize(aggregate_hourly_views(page_views, *session_keys))
    sessions = hourly_views.groupBy("ds", "mid_id", *session_keys).agg(
        F.try_sum("during_time").alias("during_time_1d"),
        F.sum("views").alias("page_count_1d"),
    )
    return aggregate_traffic_by_channel(
        sessions.join(
            _score_devices(hourly_views).filter("is_robot"), "mid_id", "left_anti"
        ),
        report_date,
    )
