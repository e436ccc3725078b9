"""Nightly incremental run: apply one load date to the whole warehouse, including late-arriving rows.

Each fact table ingests the new rows and reports which of its partitions they affect. Daily summaries
recompute only those partitions, and snapshots and reports are computed for the new business date.
The results match a full rebuild, but unaffected partitions are not rewritten.

Each run also records the state of every source's load partitions. Partitions that have grown since
the previous run hold late deliveries, and are ingested along with the new load date.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.algorithms.joins import union_by_name
from tillhouse.days import (
    DEFAULT_BUSINESS_DATE,
    DateLike,
    Days,
    DaySet,
    add_days,
    isin_null_safe,
    parse_date,
)
from tillhouse.loads.catch_up import DailyLoad
from tillhouse.loads.orders import load_order_lines, load_paid_lines, merge_order_flow
from tillhouse.loads.running_totals import (
    LOGIN_STATE,
    advance_login_totals,
    advance_order_totals,
    start_login_totals,
)
from tillhouse.loads.users import load_registrations, merge_users
from tillhouse.plans import dim, dwd, dws
from tillhouse.plans.job import Grain, Job, Run
from tillhouse.plans.runner import (
    ALL_JOBS,
    RunProgress,
    build,
    validate_sources,
    finished_jobs,
)
from tillhouse.registry import query
from tillhouse.session import create_small_df
from tillhouse.sources.intake import find_late_loads, record_intake
from tillhouse.sources.reader import Origin, Sources, open_sources
from tillhouse.sources.schemas import CART_FAVOR_INFO, COUPON_USE, LOG, USER_INFO
from tillhouse.storage.table import Table
from tillhouse.storage.upsert import upsert
from tillhouse.storage.warehouse import Warehouse


class NightlyRunOutOfOrder(RuntimeError):
    """Raised when a run skips a date or repeats one after a later run began; each run depends on the previous one."""


def _make_event_loader(job: Job, source: Table) -> DailyLoad:
    """Create the daily load for a fact table whose rows each derive from a single ``source`` row."""

    def load(sources: Sources, warehouse: Warehouse, day: date) -> DaySet:
        batches = (
            sources.loaded_on(Days.only(load_date))
            for load_date in sources.arrival_days(source, day)
        )
        return upsert(
            warehouse,
            job.table,
            union_by_name(*(Run(batch, warehouse, day).rows(job) for batch in batches)),
        )

    return load


def _load_page_views(sources: Sources, warehouse: Warehouse, day: date) -> DaySet:
    load_dates = sources.arrival_days(LOG, day)
    for load_date in load_dates:
        Run(sources, warehouse, day, Days.only(load_date)).execute(dwd.PAGE_VIEW)
    return frozenset(load_date.isoformat() for load_date in load_dates)


def _load_login_totals(sources: Sources, warehouse: Warehouse, day: date) -> DaySet:
    """Roll the previous day's login totals forward, rebuilding them first if they missed a late load."""
    previous_day = add_days(day, -1)
    has_late_loads = any(
        sources.arrival_days(table, day) != [day] for table in (LOG, USER_INFO)
    )
    if has_late_loads:
        start_login_totals(Run(sources, warehouse, previous_day))
    (
        advance_login_totals
        if warehouse.has_day(LOGIN_STATE, previous_day)
        else start_login_totals
    )(Run(sources, warehouse, day))
    return frozenset(
        snapshot_date.isoformat()
        for snapshot_date in ([previous_day, day] if has_late_loads else [day])
    )


# Incremental loads for jobs that would otherwise scan their full history on every nightly run.
DAILY_LOADS: dict[Job, DailyLoad] = {
    dim.USER_ZIP: merge_users,
    dwd.PAGE_VIEW: _load_page_views,
    dwd.FAVOR_ADD: _make_event_loader(dwd.FAVOR_ADD, CART_FAVOR_INFO),
    dwd.CART_ADD: _make_event_loader(dwd.CART_ADD, CART_FAVOR_INFO),
    dwd.COUPON_USED: _make_event_loader(dwd.COUPON_USED, COUPON_USE),
    dwd.ORDER_DETAIL: load_order_lines,
    dwd.PAY_DETAIL: load_paid_lines,
    dwd.TRADE_FLOW: merge_order_flow,
    dwd.USER_REGISTER: load_registrations,
    dws.USER_LOGIN_TD: _load_login_totals,
}


def run_nightly_load(
    sources: Sources, warehouse: Warehouse, day: date
) -> dict[Job, DaySet]:
    """Load ``day`` into a warehouse that is complete for the previous day; return each job's refreshed dates.

    Nothing is written if a source's columns differ from its declared schema or its snapshot for
    ``day`` is missing. A failed run is safe to retry.
    """
    if len(finished_jobs(warehouse, add_days(day, -1))) < len(ALL_JOBS):
        raise NightlyRunOutOfOrder(f"the run for {add_days(day, -1)} has not finished")
    if finished_jobs(warehouse, add_days(day, 1)):
        raise NightlyRunOutOfOrder(f"the run for {add_days(day, 1)} has already begun")
    as_of_sources = sources.loaded_by(day)
    validate_sources(as_of_sources, day)
    progress = RunProgress(warehouse, day, resume=False)
    progress.forget(ALL_JOBS)
    record_intake(as_of_sources, warehouse, day)
    run = Run(
        as_of_sources.with_overdue(find_late_loads(warehouse, day)), warehouse, day
    )
    refreshed_days: dict[Job, DaySet] = {}

    def refresh_job(job: Job) -> None:
        if job in DAILY_LOADS:
            refreshed_days[job] = DAILY_LOADS[job](run.sources, warehouse, day)
        elif job.grain is Grain.DAILY:
            affected_days = frozenset().union(
                *(refreshed_days[upstream] for upstream in job.reads)
            )
            df = run.rows(job).filter(isin_null_safe("ds", affected_days))
            warehouse.write(
                job.table, df, covering=affected_days, regroup=len(affected_days) > 1
            )
            refreshed_days[job] = affected_days
        elif job is dws.USER_ORDER_TD:
            advance_order_totals(
                run, corrected=refreshed_days[dws.USER_ORDER_1D] - {day.isoformat()}
            )
            refreshed_days[job] = frozenset({day.isoformat()})
        else:
            run.execute(job)
            refreshed_days[job] = frozenset({day.isoformat()})

    progress.run(ALL_JOBS, refresh_job)
    return refreshed_days


def summarize_nightly_load(
    spark: SparkSession, refreshed_days: Mapping[Job, DaySet]
) -> DataFrame:
    """Return one row per job and partition date refreshed by a nightly run."""
    rows = [
        (job.name, job.layer, day)
        for job, days in refreshed_days.items()
        for day in days
    ]
    return create_small_df(spark, rows, "job string, layer string, ds string").orderBy(
        "job", "ds"
    )


@query
def warehouse_nightly_run(
    spark: SparkSession,
    origin: Origin,
    *,
    business_date: DateLike = DEFAULT_BUSINESS_DATE,
) -> DataFrame:
    """Build the warehouse as of the previous day, run the business date's nightly load, and list the refreshed dates."""
    sources = open_sources(spark, origin)
    warehouse = Warehouse.scratch(spark)
    day = parse_date(business_date)
    previous_day = add_days(day, -1)
    build(Run(sources.loaded_by(previous_day), warehouse, previous_day))
    return summarize_nightly_load(spark, run_nightly_load(sources, warehouse, day))
