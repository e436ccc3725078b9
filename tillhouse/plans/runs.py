"""Multi-job pipelines in which each job reads the tables written by its upstream jobs."""

from collections.abc import Mapping, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from tillhouse.days import DEFAULT_BUSINESS_DATE, DateLike, Days, add_days, parse_date
from tillhouse.plans import ads, dim, dwd, dws
from tillhouse.plans.job import Job, Run
from tillhouse.plans.runner import (
    ALL_JOBS,
    RunProgress,
    build,
    run_in_dependency_order,
    get_jobs_by_name,
    with_upstream,
)
from tillhouse.registry import query
from tillhouse.session import create_small_df
from tillhouse.sources.reader import Origin, open_sources
from tillhouse.storage.warehouse import WriteResult, Warehouse

TRADE_JOBS = (
    dim.SKU,
    dwd.ORDER_DETAIL,
    dws.USER_SKU_ORDER_1D,
    dws.USER_SKU_ORDER_ND,
    ads.ORDER_STATS_BY_BRAND,
)
TRAFFIC_LOADS = (dwd.PAGE_VIEW, dws.SESSION_PAGE_VIEW_1D)


class SimulatedFailure(Exception):
    """A failure injected to test recovery."""


def summarize_run(
    spark: SparkSession, write_results: Mapping[Job, WriteResult]
) -> DataFrame:
    """Return one row per job with the counts of rows and non-null date partitions read back from its table."""
    rows = [
        (job.name, job.layer, result.row_count, len(result.days - {None}))
        for job, result in write_results.items()
    ]
    return create_small_df(
        spark,
        sorted(rows),
        "job string, layer string, row_count bigint, partition_count bigint",
    )


@query
def warehouse_full_run(
    spark: SparkSession,
    origin: Origin,
    *,
    business_date: DateLike = DEFAULT_BUSINESS_DATE,
    jobs: Sequence[str] = (),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the full warehouse from the raw sources and return each job's row and partition counts.

    The sources are validated against their declared schemas before anything is written. If
    ``jobs`` is given, only the named jobs and their upstream dependencies are run.
    """
    run_date = parse_date(business_date)
    selected_jobs = with_upstream(get_jobs_by_name(jobs)) if jobs else ALL_JOBS
    ctx = Run(
        open_sources(spark, origin), warehouse or Warehouse.scratch(spark), run_date
    )
    return summarize_run(spark, build(ctx, selected_jobs))


@query
def warehouse_resume_run(
    spark: SparkSession,
    origin: Origin,
    *,
    business_date: DateLike = DEFAULT_BUSINESS_DATE,
    stop_in: Job = dws.USER_SKU_ORDER_1D,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Inject a failure into the trade jobs, resume the run, and return the brand report.

    The failure occurs at the worst point: after ``stop_in`` writes its table but before it is checkpointed.
    The resumed run relies only on the persisted checkpoint to skip finished jobs and run the rest.
    """
    ctx = Run(
        open_sources(spark, origin),
        warehouse or Warehouse.scratch(spark),
        parse_date(business_date),
    )

    def execute_with_injected_failure(job: Job) -> None:
        ctx.execute(job)
        if job is stop_in:
            raise SimulatedFailure(job.name)

    with suppress(SimulatedFailure):
        RunProgress(ctx.warehouse, ctx.date, resume=False).run(
            TRADE_JOBS, execute_with_injected_failure
        )
    RunProgress(ctx.warehouse, ctx.date, resume=True).run(TRADE_JOBS, ctx.execute)
    return ctx.read(ads.ORDER_STATS_BY_BRAND)


@query
def traffic_daily_run(
    spark: SparkSession,
    origin: Origin,
    *,
    business_date: DateLike = DEFAULT_BUSINESS_DATE,
    nights: int = 3,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run the traffic jobs incrementally up to the business date and return all channel report snapshots.

    Log data before the last ``nights`` days is backfilled in one batch. Each nightly run then parses
    only its own log partition, and the report reads the other dates from the session table.
    """
    sources = open_sources(spark, origin)
    warehouse = warehouse or Warehouse.scratch(spark)
    backfill_end = add_days(parse_date(business_date), -nights)
    run_in_dependency_order(
        spark,
        TRAFFIC_LOADS,
        Run(sources, warehouse, backfill_end, Days.up_to(backfill_end)).execute,
    )
    for run_date in Days.trailing(parse_date(business_date), nights):
        ctx = Run(sources, warehouse, run_date, Days.only(run_date))
        run_in_dependency_order(
            spark, (*TRAFFIC_LOADS, ads.TRAFFIC_BY_CHANNEL), ctx.execute
        )
    return warehouse.read(ads.TRAFFIC_BY_CHANNEL.table)
