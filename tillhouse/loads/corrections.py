"""Reprocess individual dates of a stored summary or report for late-arriving rows, leaving other dates unchanged."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.days import DEFAULT_BUSINESS_DATE, DateLike, Days, add_days, parse_date
from tillhouse.operators.trade_reports import compute_coupon_stats
from tillhouse.plans import ads, dws
from tillhouse.plans.job import Run
from tillhouse.registry import query
from tillhouse.sources.reader import Origin, Sources, open_sources
from tillhouse.storage.warehouse import Warehouse

# Default date to reprocess: one week back, by which time most late rows have arrived.
DEFAULT_CORRECTED_DAY = add_days(DEFAULT_BUSINESS_DATE, -7)


@query
def cart_summary_partition_rerun(
    spark: SparkSession,
    origin: Origin,
    *,
    day: DateLike = DEFAULT_CORRECTED_DAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the cart summary as of ``day``, recompute that partition with its late rows, and return the table.

    The partition is recomputed twice to simulate a retry; the rerun is idempotent.
    """
    job = dws.USER_CART_ADD_1D
    corrected_date = parse_date(day)
    run = Run(
        open_sources(spark, origin),
        warehouse or Warehouse.scratch(spark),
        corrected_date,
        from_sources=True,
    )
    replace(run, sources=run.sources.loaded_by(corrected_date)).execute(job)
    rerun = replace(run, days=run.today)
    rerun.execute(job)
    rerun.execute(job)
    return run.warehouse.read(job.table)


@query
def report_history_merge(
    spark: SparkSession,
    origin: Origin,
    *,
    business_date: DateLike = DEFAULT_BUSINESS_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write the coupon report history as of the previous day, merge in newer reports, and return the table.

    The previous day's report is recomputed to include late rows, and the business date's report is
    written twice to simulate a retry. Each write overwrites only the rows for its own date.
    """
    job = ads.COUPON_STATS
    today = parse_date(business_date)
    run = Run(
        open_sources(spark, origin),
        warehouse or Warehouse.scratch(spark),
        today,
        from_sources=True,
    )
    yesterday = add_days(today, -1)

    def build_reports(sources: Sources, dates: Days) -> DataFrame:
        return run.labelled(
            job,
            compute_coupon_stats(
                replace(run, sources=sources).read(dws.USER_COUPON_USED_1D, dates)
            ),
        )

    run.warehouse.write(
        job.table,
        build_reports(run.sources.loaded_by(yesterday), Days.up_to(yesterday)),
    )
    for day in (yesterday, today, today):
        run.warehouse.write_snapshot(
            job.table, day, build_reports(run.sources, Days.only(day))
        )
    return run.warehouse.read(job.table)
