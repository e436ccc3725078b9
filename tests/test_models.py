"""Evaluate the models on holdout data after the cutoff date and on synthetic edge cases."""

from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal
from itertools import islice

import numpy
import pandas
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    run_sql,
    get_sample_dir,
    fetch_sql_rows,
)
from tillhouse.days import DEFAULT_BUSINESS_DATE, DEFAULT_CUT_OFF, Days, add_days
from tillhouse.models import churn, demand, recommendations, robots, segments
from tillhouse.operators.traffic_reports import aggregate_traffic_by_channel
from tillhouse.operators.traffic_summaries import aggregate_session_page_views
from tillhouse.sources.reader import FileSources
from tillhouse.sources.schemas import ORDER_INFO


def area_under_curve(labels, scores):
    labels = numpy.array(labels)
    ranks = pandas.Series(scores).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_churn_model_auc_beats_active_days_baseline(spark):
    source_dir = get_sample_dir("sf0.1")
    user_days = fetch_sql_rows(
        "page_views", source_dir, "DISTINCT user_id, ds", "WHERE user_id NOTNULL"
    )
    active_days = Counter(
        user for user, day in user_days if "2025-06-05" <= day <= "2025-06-18"
    )
    retained_users = {
        user for user, day in user_days if "2025-06-19" <= day <= "2025-06-25"
    }

    users, probabilities, labels = zip(
        *churn.user_churn_model(spark, source_dir).collect(), strict=True
    )
    assert sorted(zip(users, labels, strict=True)) == [
        (user, user not in retained_users) for user in sorted(active_days)
    ]
    assert all(0 <= probability <= 1 for probability in probabilities)
    baseline_auc = area_under_curve(labels, [-active_days[user] for user in users])
    assert area_under_curve(labels, probabilities) > baseline_auc


def test_churn_probabilities_do_not_leak_data_after_cutoff(spark, odd_dir):
    def predict_probabilities(sources):
        activity_df = churn.aggregate_daily_activity(
            sources.page_views(), sources.read(ORDER_INFO)
        )
        return dict(
            churn.predict_churn(activity_df, DEFAULT_CUT_OFF).drop("churned").collect()
        )

    sources = FileSources(spark, odd_dir)
    full_data_probabilities = predict_probabilities(sources)
    assert len(set(full_data_probabilities.values())) > 1
    assert predict_probabilities(sources.loaded_by(DEFAULT_CUT_OFF)) == pytest.approx(
        full_data_probabilities
    )


def test_churn_falls_back_to_constant_probability_without_churned_training_users(spark):
    visits = [
        (user, day, user, 0) for user in (1, 2) for day in ("2025-06-10", "2025-06-17")
    ]
    activity_df = create_df(
        spark, "user_id bigint, ds string, views bigint, orders bigint", visits
    )
    assert collect_sorted_rows(churn.predict_churn(activity_df, DEFAULT_CUT_OFF)) == [
        (1, 0.25, True),
        (2, 0.25, True),
    ]


def get_products_by_buyer(source_dir, start_date, end_date):
    clauses = f"WHERE user_id NOTNULL AND ds BETWEEN '{start_date}' AND '{end_date}' GROUP BY ALL"
    return {
        user: set(skus)
        for user, skus in fetch_sql_rows(
            "dwd_order_detail", source_dir, "user_id, list(sku_id)", clauses
        )
    }


def get_checked_recommendations(spark, source_dir, purchases):
    """Validate each user's recommendation list and return the recommended SKUs by user."""
    rows_by_user = defaultdict(list)
    for row in sorted(recommendations.sku_recommendations(spark, source_dir).collect()):
        rows_by_user[row.user_id].append(row)
    catalog = set().union(*purchases.values())
    assert set(rows_by_user) <= set(purchases)
    for user, products in purchases.items():
        rows, candidates = rows_by_user[user], catalog - products
        assert [row.rk for row in rows] == list(range(1, min(10, len(candidates)) + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.sku_id))
        assert len({row.sku_id for row in rows} & candidates) == len(rows)
    return {user: {row.sku_id for row in rows} for user, rows in rows_by_user.items()}


def test_recommendation_hit_rate_beats_popularity_baseline(spark):
    source_dir = get_sample_dir("sf0.1")
    train_purchases = get_products_by_buyer(source_dir, "", "2025-06-18")
    holdout_purchases = get_products_by_buyer(source_dir, "2025-06-19", "2025-06-25")
    buyer_counts = Counter(
        sku for products in train_purchases.values() for sku in products
    )
    bestsellers = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))

    def count_hits(recommended):
        return sum(
            bool(products & holdout_purchases.get(user, set()))
            for user, products in recommended.items()
        )

    baseline = {
        user: set(
            islice((sku for sku in bestsellers if sku not in train_purchases[user]), 10)
        )
        for user in train_purchases
    }
    assert count_hits(
        get_checked_recommendations(spark, source_dir, train_purchases)
    ) > count_hits(baseline)


def test_recommends_remaining_skus_when_buyer_has_purchased_most_of_catalog(
    spark, odd_dir
):
    recommended = get_checked_recommendations(
        spark, odd_dir, get_products_by_buyer(odd_dir, "", "2025-06-18")
    )
    assert (
        min(map(len, recommended.values())) < 10 == max(map(len, recommended.values()))
    )


def test_segments_have_lower_inertia_than_spend_quintiles(spark):
    source_dir = get_sample_dir("sf0.01")
    result_df = segments.buyer_segments(spark, source_dir)
    rfm_query = """SELECT user_id, DATE '2025-06-25' - max(create_time)::DATE, count(*), greatest(sum(total_amount), 0)
        FROM ods_order_info WHERE user_id NOTNULL AND create_time < DATE '2025-06-26' GROUP BY ALL"""
    assert_same_rows(
        result_df.drop("segment").collect(), run_sql(rfm_query, source_dir)[1]
    )

    buyers_pdf = (
        result_df.toPandas()
        .astype(float)
        .sort_values(["spend", "user_id"], ignore_index=True)
    )
    features = numpy.log1p(buyers_pdf[list(segments.RFM_COLUMNS)])
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2).sum().sum()
        )

    centroids = features.groupby(buyers_pdf.segment).mean()
    nearest_segment = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    ).argmin(axis=1) + 1
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert buyers_pdf.groupby("segment").spend.mean().is_monotonic_increasing
    assert (nearest_segment == buyers_pdf.segment).mean() >= 0.95
    assert compute_inertia(buyers_pdf.segment) <= 0.8 * compute_inertia(
        buyers_pdf.index * 5 // len(buyers_pdf)
    )


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [([None, "-5", "0"], [1, 1, 1]), (["9", "1", "9", "500"], [2, 1, 2, 3])],
)
def test_identical_buyers_share_segment_with_fewer_distinct_points_than_clusters(
    spark, amounts, expected
):
    orders = [
        (user, datetime(2025, 6, 1), amount and Decimal(amount))
        for user, amount in enumerate(amounts)
    ]
    schema = "user_id bigint, create_time timestamp_ntz, total_amount decimal(16,2)"
    rfm_df = segments.compute_rfm_features(
        create_df(spark, schema, orders), DEFAULT_BUSINESS_DATE
    )
    assert collect_sorted_rows(
        segments.with_segments(rfm_df), "user_id", "segment"
    ) == list(enumerate(expected))


def test_forecast_beats_seasonal_naive_baseline(spark):
    source_dir = get_sample_dir("sf0.1")
    select_list = "category1_id, date_id::DATE, sum(sku_num)"
    sales = fetch_sql_rows(
        "month_of_lines",
        source_dir,
        select_list,
        "WHERE category1_id NOTNULL GROUP BY ALL",
    )
    units = {(category, day): count for category, day, count in sales}

    result = demand.category_demand_forecast(spark, source_dir).collect()
    forecasts = {
        (row.category1_id, date.fromisoformat(row.date_id)): row for row in result
    }
    assert {key: row.actual_units for key, row in forecasts.items()} == {
        key: count for key, count in units.items() if key[1] > DEFAULT_CUT_OFF
    }
    naive_error = sum(
        abs(units[category, add_days(day, -7)] - units[category, day])
        for category, day in forecasts
    )
    assert (
        sum(abs(row.forecast_units - row.actual_units) for row in result) < naive_error
    )


def test_forecast_keeps_weekly_seasonality_and_ignores_outliers_and_future_data(spark):
    def get_typical_units(day):
        return 20 if day.weekday() >= 5 else 10

    horizon = list(Days.trailing(DEFAULT_BUSINESS_DATE, 7))
    history = [
        (1, day, 500 if day == DEFAULT_CUT_OFF else get_typical_units(day))
        for day in Days.trailing(DEFAULT_CUT_OFF, 40)
    ]
    future = [(1, horizon[0], 999), (2, horizon[0], 5)]
    daily_df = create_df(
        spark, "category1_id int, day date, units bigint", history + future
    )
    result_df = demand.forecast(daily_df, DEFAULT_CUT_OFF)
    assert collect_sorted_rows(result_df) == [
        (1, day.isoformat(), get_typical_units(day), 999 if day == horizon[0] else 0)
        for day in horizon
    ]


def test_flags_crawler_as_bot_but_not_busy_terminal_or_fast_visitor(spark):
    def make_page_views(device, view_count, step_millis, dwell_millis, last_page):
        return [
            (device, "2025-06-25", index * step_millis, dwell_millis, last_page)
            for index in range(view_count)
        ]

    views = make_page_views("crawler", 500, 170_000, 200, None) + make_page_views(
        "terminal", 500, 170_000, 9_000, "home"
    )
    views += make_page_views("hasty", 3, 300, 200, None) + make_page_views(
        None, 500, 170_000, 200, None
    )
    views += [
        view
        for user in range(40)
        for view in make_page_views(f"p{user}", 6, 9_000, 9_000, "home")
    ]
    views += [("untimed", "2025-06-25", None, None, None)]
    schema = (
        "mid_id string, ds string, ts bigint, during_time bigint, last_page_id string"
    )

    scores = {
        row.mid_id: row
        for row in robots.compute_bot_scores(create_df(spark, schema, views)).collect()
    }
    assert [device for device, row in scores.items() if row.is_robot] == ["crawler"]
    assert (
        1
        > scores["crawler"].robot_score
        > scores["terminal"].robot_score
        > scores["hasty"].robot_score
    )
    assert scores["p0"].robot_score == scores["untimed"].robot_score == 0


def test_extreme_page_view_rate_alone_flags_device_as_bot(spark):
    def make_page_views(device, view_count):
        timestamps_df = spark.range(view_count).selectExpr(
            f"id * 86400000 div {view_count} AS ts", "bigint(NULL) AS during_time"
        )
        return timestamps_df.selectExpr(
            "*", f"'{device}' AS mid_id", "'2025-06-25' AS ds", "'home' AS last_page_id"
        )

    scores_df = robots.compute_bot_scores(
        make_page_views("crawler", 500_000).union(make_page_views("terminal", 10_000))
    )
    assert dict(scores_df.select("mid_id", "is_robot").collect()) == {
        "crawler": True,
        "terminal": False,
    }


def test_human_traffic_matches_channel_report_excluding_crawler(spark):
    source_dir = get_sample_dir("sf0.01")
    ((crawler_id,),) = fetch_sql_rows("page_views", source_dir, "mode(mid_id)")
    human_views_df = (
        FileSources(spark, source_dir)
        .page_views()
        .where(~F.col("mid_id").eqNullSafe(crawler_id))
    )
    expected_df = aggregate_traffic_by_channel(
        aggregate_session_page_views(human_views_df), DEFAULT_BUSINESS_DATE
    )
    assert_same_rows(
        robots.human_traffic_by_channel(spark, source_dir).collect(),
        expected_df.collect(),
    )
