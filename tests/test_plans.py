"""Tests for the physical plan properties that determine whether the jobs scale."""

import io
import re
from contextlib import redirect_stdout
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    create_df,
    collect_sorted_rows,
    get_sample_dir,
    settings,
    write_sources,
)
from tillhouse.algorithms import joins
from tillhouse.algorithms.joins import IdSet, lookup_join
from tillhouse.analytics.products import build_browse_graph
from tillhouse.analytics.traffic import new_returning_visitors
from tillhouse.days import DEFAULT_BUSINESS_DATE
from tillhouse.plans import ads, dim, dwd, dws
from tillhouse.plans.job import Run
from tillhouse.plans.runner import ALL_JOBS
from tillhouse.sources.built import MaterializedSources
from tillhouse.sources.reader import FileSources
from tillhouse.sources.schemas import ORDER_INFO
from tillhouse.storage.table import MissingSnapshot


def get_plan_text(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_full_parses(plan):
    """Count a plan's full JSON parses of the log. Each may include one fallback parse of the few irregular lines."""
    fallback_parses = len(re.findall(r"isnull\(from_json\(.*?, irregular#", plan))
    return max(plan.count("from_json") - fallback_parses, fallback_parses)


def get_detailed_plan_text(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.fixture
def run(spark, warehouse):
    return Run(
        FileSources(spark, get_sample_dir("sf0.001")),
        warehouse,
        DEFAULT_BUSINESS_DATE,
        from_sources=True,
    )


@pytest.mark.parametrize("job", ALL_JOBS, ids=lambda job: job.name)
def test_jobs_avoid_cross_joins_python_udfs_and_repeated_json_parsing(run, job):
    df = run.rows(job)
    if job is ads.PAGE_PATH:
        # Both branches share one shuffle, but the plan only shows the exchange reuse after execution.
        df.collect()
    plan = get_plan_text(df).partition("== Initial Plan ==")[0]
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan)
    assert count_full_parses(plan) <= 1


def test_browse_graph_parses_json_at_most_once(run):
    graph_df = build_browse_graph(run.sources.page_views())
    graph_df.collect()
    assert (
        count_full_parses(get_plan_text(graph_df).partition("== Initial Plan ==")[0])
        <= 1
    )


def test_date_and_kind_filters_are_pushed_down(run):
    last_month_filter = "GreaterThanOrEqual(ds,20250527), LessThanOrEqual(ds,20250625)"
    assert last_month_filter in get_detailed_plan_text(run.rows(ads.TRAFFIC_BY_CHANNEL))
    assert "EqualTo(kind,date_info)" in get_detailed_plan_text(run.rows(dim.DATE))


def test_standalone_job_prunes_unused_tables_and_columns(run):
    plan = get_detailed_plan_text(run.rows(dws.USER_SKU_ORDER_ND))
    assert not re.search("ods_order_detail_promo|ods_sku_attr_value|sku_desc", plan)


def test_materialized_inputs_are_partition_pruned_to_date_window(run):
    df = Run(run.sources, run.warehouse, run.date).rows(ads.TRAFFIC_BY_CHANNEL)
    assert re.search(
        r"PartitionFilters: .*>= 2025-05-27.*<= 2025-06-25", get_detailed_plan_text(df)
    )


def test_id_set_range_filter_is_pushed_down(spark, run):
    df = IdSet(spark.range(5, 9)).among(run.sources.read(ORDER_INFO), "id")
    assert "GreaterThanOrEqual(id,5), LessThanOrEqual(id,8)" in get_detailed_plan_text(
        df
    )


def test_rankings_apply_window_group_limit_before_shuffle(run):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_plan_text(run.rows(ads.SKU_CART_TOP_THREE_BY_CATEGORY)),
    )


def test_user_login_plan_has_no_window_operator(run):
    assert "Window" not in get_plan_text(run.rows(dwd.USER_LOGIN))


def test_lookup_join_between_aggregates_splits_skewed_key_unlike_plain_join(spark):
    session = spark.newSession()
    for conf_key, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "32",
    }.items():
        session.conf.set(conf_key, value)
    skewed_df = session.range(90_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    key_counts_df = skewed_df.groupBy("key").count()

    def uses_skew_join(joined_df):
        totals_df = (
            joined_df.groupBy("key")
            .agg(F.sum(F.col("id") * F.col("count")).alias("total"))
            .agg(F.max("total"))
        )
        totals_df.collect()
        return "skew=true" in get_plan_text(totals_df)

    assert uses_skew_join(lookup_join(skewed_df, key_counts_df, "key"))
    assert not uses_skew_join(skewed_df.join(key_counts_df, "key", "left"))


@pytest.mark.parametrize("first", [0, 7 * 10**12])
def test_outlier_ids_do_not_cause_full_scan(spark, first):
    target_ids = (
        first + 3,
        -(2**63),
        2**63 - 1,
        None,
        *range(first + 9000, first + 9900),
    )
    id_set = IdSet(create_df(spark, "id bigint", [(n,) for n in target_ids]))
    assert id_set.near(spark.range(first, first + 10_000), "id").count() == 901


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_id_set_matches_all_sparse_ids(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "BROADCAST_IDS", broadcast_limit)
    id_rows = [(n * n - 500,) for n in range(100)]
    assert (
        collect_sorted_rows(
            IdSet(create_df(spark, "id bigint", id_rows * 2)).among(
                spark.range(-999, 9999), "id"
            )
        )
        == id_rows
    )
    assert IdSet(spark.range(0)).among(spark.range(9), "id").count() == 0


def test_retention_scans_one_day_of_logs(run):
    (pushed_filters,) = re.findall(
        r"ods_log.parquet\]\nPushedFilters: (.*)",
        get_detailed_plan_text(run.rows(ads.USER_RETENTION)),
    )
    assert (
        "GreaterThanOrEqual(ds,20250625), LessThanOrEqual(ds,20250625)"
        in pushed_filters
    )


@pytest.mark.parametrize(
    "job",
    [dwd.PAY_DETAIL, ads.ORDER_TO_PAY_INTERVAL, ads.USER_ACTION_FUNNEL],
    ids=lambda job: job.name,
)
def test_single_day_payment_jobs_avoid_full_order_table_scans(run, job):
    plan = get_detailed_plan_text(replace(run, days=run.today).rows(job))
    scans = [
        scan
        for scan in plan.split("\n\n")
        if re.search(r"ods_(order|payment)_\w+.parquet", scan)
    ]
    assert len(scans) >= 3 and all("GreaterThanOrEqual(" in scan for scan in scans)


def test_paid_lines_are_shuffled_by_order_id_only_once(spark, run):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_detailed_plan_text(run.rows(dwd.PAY_DETAIL))
    shuffle_keys = re.findall(
        r"Exchange\nInput .*sku_num.*\nArguments: hashpartitioning\((?:coalesce\()?(\w+)",
        plan,
    )
    assert shuffle_keys == ["id", "order_id"]


def test_analysis_on_materialized_sources_skips_json_parsing(spark, run):
    with pytest.raises(MissingSnapshot):
        new_returning_visitors(spark, MaterializedSources(run.sources, run.warehouse))
    run.execute(dwd.PAGE_VIEW)
    result_df = new_returning_visitors(
        spark, MaterializedSources(run.sources, run.warehouse)
    )
    assert "from_json" not in get_plan_text(result_df)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        new_returning_visitors(spark, get_sample_dir("sf0.001"))
    )


def test_load_marks_aggregate_before_reformatting_dates(spark, tmp_path):
    orders = [
        {"id": order_id, "ds": day}
        for order_id, day in enumerate(["20250624", "20250624", "20250625", "20250626"])
    ]
    sources = FileSources(spark, write_sources(tmp_path, {ORDER_INFO: orders}))
    load_marks_df = sources.loaded_by(DEFAULT_BUSINESS_DATE).load_marks(ORDER_INFO)
    assert "concat" not in get_plan_text(load_marks_df).partition("Exchange")[2]
    assert collect_sorted_rows(load_marks_df, "ds", "mark") == [
        ("2025-06-24", 2),
        ("2025-06-25", 1),
    ]
