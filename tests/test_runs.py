"""End-to-end tests for full builds, single-day reruns, resumed runs and nightly incremental loads."""

from dataclasses import replace

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    executed_plans,
    list_files_by_partition,
    collect_sorted_rows,
    count_table_scans,
    fetch_sql_rows,
)
from tillhouse.analytics.merchandising import (
    catalog_attribute_sales,
    remarketing_audience,
)
from tillhouse.days import DEFAULT_BUSINESS_DATE, Days, add_days
from tillhouse.plans import ads, dim, dwd, dws
from tillhouse.plans.job import Grain, Run
from tillhouse.plans.runner import (
    ALL_JOBS,
    RunProgress,
    build,
    finished_jobs,
    run_in_dependency_order,
    get_jobs_by_name,
)
from tillhouse.plans.runs import TRADE_JOBS, warehouse_full_run
from tillhouse.sources.reader import FileSources
from tillhouse.storage.table import MissingSnapshot, SchemaMismatch
from tillhouse.storage.warehouse import Warehouse

TODAY = DEFAULT_BUSINESS_DATE
YESTERDAY = add_days(TODAY, -1)


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.name)


@pytest.fixture(scope="module")
def built(spark, odd_dir):
    context = Run(FileSources(spark, odd_dir), Warehouse.scratch(spark), TODAY)
    build(context)
    return context


@pytest.mark.slow
@parametrize_jobs([job for job in ALL_JOBS if job.grain is Grain.DAILY])
def test_single_day_run_from_sources_matches_backfill(built, job):
    daily_context = replace(built, days=Days.only(YESTERDAY), from_sources=True)
    expected = built.warehouse.read(job.table, daily_context.days).collect()
    assert expected
    assert_same_rows(job.table.conform(daily_context.rows(job)).collect(), expected)


@pytest.mark.slow
def test_jobs_read_only_declared_dependencies(built, monkeypatch):
    tables_read, read = [], built.warehouse.read
    monkeypatch.setattr(
        built.warehouse,
        "read",
        lambda table, days: tables_read.append(table) or read(table, days),
    )
    for job in ALL_JOBS:
        tables_read.clear()
        built.rows(job)
        assert set(tables_read) <= {
            dependency.table for dependency in job.needs
        }, job.name


def test_report_write_preserves_other_date_partitions(spark, odd_dir, warehouse):
    table = ads.COUPON_STATS.table
    previous_rows = ads.ads_coupon_stats(
        spark, odd_dir, business_date="20250624", warehouse=warehouse
    ).collect()
    files = list_files_by_partition(warehouse, table)["2025-06-24"]
    ads.ads_coupon_stats(spark, odd_dir, warehouse=warehouse)
    ads.ads_coupon_stats(spark, odd_dir, warehouse=warehouse)

    assert_same_rows(
        warehouse.read(table).collect(),
        previous_rows + fetch_sql_rows("ads_coupon_stats", odd_dir),
    )
    assert list_files_by_partition(warehouse, table)["2025-06-24"] == files


def test_running_job_by_name_includes_dependencies_and_is_idempotent(
    spark, odd_dir, warehouse
):
    first, second = (
        collect_sorted_rows(
            warehouse_full_run(
                spark, odd_dir, jobs=["dws_user_cart_add_1d"], warehouse=warehouse
            )
        )
        for _ in range(2)
    )
    assert [row[0] for row in first] == ["dwd_cart_add", "dws_user_cart_add_1d"]
    assert second == first
    assert_matches_sql(
        warehouse.read(dws.USER_CART_ADD_1D.table), "dws_user_cart_add_1d", odd_dir
    )


@pytest.mark.parametrize("tables", ["odd_dir", "sparse_dir", "empty_dir"])
def test_user_register_scans_page_views_only_during_write_verification(
    spark, request, warehouse, tables
):
    source_dir = request.getfixturevalue(tables)
    with executed_plans(spark) as plans:
        warehouse_full_run(
            spark, source_dir, jobs=["dwd_user_register"], warehouse=warehouse
        )
    assert count_table_scans(dwd.PAGE_VIEW.table, plans) <= 1
    assert_matches_sql(
        warehouse.published(dwd.USER_REGISTER.table), "dwd_user_register", source_dir
    )


def test_user_register_includes_stored_page_views_from_partitions_not_rewritten(
    spark, odd_dir, warehouse
):
    sources = FileSources(spark, odd_dir)
    jobs = [dwd.PAGE_VIEW, dwd.USER_REGISTER]
    build(Run(sources, warehouse, TODAY), jobs)
    recent_context = Run(sources, warehouse, TODAY, Days.since(YESTERDAY), excerpts={})
    recent_context.execute(dwd.PAGE_VIEW)
    replace(recent_context, days=Days()).execute(dwd.USER_REGISTER)
    assert_matches_sql(
        warehouse.published(dwd.USER_REGISTER.table), "dwd_user_register", odd_dir
    )


def test_rejects_invalid_arguments(spark, odd_dir):
    with pytest.raises(ValueError, match="no such job: dim_nothing"):
        get_jobs_by_name(["dim_sku", "dim_nothing"])
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        warehouse_full_run(spark, odd_dir, business_date="25.06.2025")
    with pytest.raises(ValueError, match="not computed day by day"):
        dim.dim_sku(spark, odd_dir, day=TODAY)


def test_job_fails_when_dimension_snapshot_is_missing(spark, odd_dir, warehouse):
    with pytest.raises(MissingSnapshot, match="dim_sku"):
        Run(FileSources(spark, odd_dir), warehouse, TODAY).execute(dws.SKU_FAVOR_1D)


def test_jobs_run_in_dependency_order(spark):
    completed = []
    run_in_dependency_order(spark, ALL_JOBS[::-1], completed.append)
    assert len(completed) == len(ALL_JOBS)
    assert all(
        completed.index(dependency) < completed.index(job)
        for job in ALL_JOBS
        for dependency in job.needs
    )


def test_only_resumed_runs_skip_finished_jobs(warehouse):
    def fail_on_third_job(job):
        if job is dws.USER_SKU_ORDER_1D:
            raise OSError("made up for the test")

    RunProgress(warehouse, TODAY, resume=False).run(TRADE_JOBS, str)
    with pytest.raises(OSError):
        RunProgress(warehouse, TODAY, resume=False).run(TRADE_JOBS, fail_on_third_job)
    assert finished_jobs(warehouse, TODAY) == {"dim_sku", "dwd_order_detail"}

    assert (
        tuple(RunProgress(warehouse, TODAY, resume=True).run(TRADE_JOBS, str))
        == TRADE_JOBS[2:]
    )
    assert finished_jobs(warehouse, YESTERDAY) == set()


def test_missing_snapshot_fails_before_any_write(spark, odd_dir, warehouse):
    with pytest.raises(MissingSnapshot, match="no copy for 2025-06-20"):
        ads.ads_order_stats_by_brand(
            spark, odd_dir, business_date="2025-06-20", warehouse=warehouse
        )
    early_date = add_days(TODAY, -5)
    with pytest.raises(MissingSnapshot):
        build(
            Run(
                FileSources(spark, odd_dir).loaded_by(early_date), warehouse, early_date
            )
        )
    assert spark.catalog.listTables(warehouse.namespace) == []


def test_single_job_rejects_renamed_column_in_latest_source_file(
    spark, odd_dir, tmp_path
):
    carts_df = spark.read.parquet(f"{odd_dir}/ods_cart_favor_info.parquet")
    for df in (carts_df, carts_df.withColumnRenamed("sku_num", "quantity")):
        df.write.mode("append").parquet(f"{tmp_path}/ods_cart_favor_info.parquet")
    with pytest.raises(SchemaMismatch, match="quantity"):
        dwd.dwd_cart_add(spark, str(tmp_path))


@pytest.mark.parametrize("report", [catalog_attribute_sales, remarketing_audience])
def test_report_on_built_warehouse_does_not_require_sources(
    spark, built, odd_dir, tmp_path, report
):
    assert_matches_sql(
        report(spark, str(tmp_path), warehouse=built.warehouse),
        report.__name__,
        odd_dir,
    )
