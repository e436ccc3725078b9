"""Cumulative summaries rolled forward from the previous snapshot, so a nightly run reads only one day of facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.algorithms.joins import IdSet, union_by_name
from tillhouse.days import (
    DEFAULT_BUSINESS_DATE,
    DateLike,
    Days,
    DaySet,
    add_days,
    isin_null_safe,
    parse_date,
)
from tillhouse.operators.trade_summaries import aggregate_user_orders_to_date
from tillhouse.operators.traffic_summaries import (
    aggregate_logins,
    finalize_login_totals,
)
from tillhouse.plans import dwd, dws
from tillhouse.plans.job import Run
from tillhouse.registry import query
from tillhouse.sources.reader import Origin, Sources, open_sources
from tillhouse.sources.schemas import USER_INFO
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import WriteResult, Warehouse

# The published login summary cannot be updated incrementally: it imputes a login for users with none and
# omits logins whose user has not been loaded yet. This table stores the underlying unadjusted aggregates.
LOGIN_STATE = Table(
    "user_login_state",
    "user_id bigint, create_time timestamp_ntz, last_login date, login_count bigint, ds string",
)


def advance_order_totals(run: Run, corrected: DaySet = frozenset()) -> WriteResult:
    """Write the business date's order totals from the previous day's totals plus the business date's orders.

    Users with orders on the earlier dates in ``corrected`` are re-aggregated from full history. So are
    rows with a null ``user_id``, because a correction may have assigned some of them to a user.
    """
    table = dws.USER_ORDER_TD.table
    previous_totals = run.warehouse.snapshot(table, add_days(run.date, -1))
    daily_orders = run.read(dws.USER_ORDER_1D, run.today)
    if corrected:
        history = run.read(dws.USER_ORDER_1D, Days.up_to(add_days(run.date, -1)))
        affected_users = history.filter(isin_null_safe("ds", corrected)).select(
            "user_id"
        )
        previous_totals = previous_totals.filter(F.isnotnull("user_id")).join(
            affected_users, "user_id", "left_anti"
        )
        daily_orders = union_by_name(
            daily_orders,
            IdSet(affected_users).among(history, "user_id"),
            history.filter(F.isnull("user_id")),
        )
    return run.warehouse.write_snapshot(
        table, run.date, aggregate_user_orders_to_date(daily_orders, previous_totals)
    )


def start_login_totals(run: Run) -> WriteResult:
    """Write the business date's login state and totals from the full user and login history."""
    return _write_login_totals(run, _get_login_updates(run, run.so_far))


def advance_login_totals(run: Run) -> WriteResult:
    """Write the business date's login state and totals from the previous day's state plus the new rows."""
    previous_state = run.warehouse.snapshot(LOGIN_STATE, add_days(run.date, -1))
    return _write_login_totals(
        run, union_by_name(previous_state, _get_login_updates(run, run.today))
    )


def _get_login_updates(run: Run, load_dates: Days) -> DataFrame:
    accounts = run.sources.read(USER_INFO, load_dates).select(
        F.col("id").alias("user_id"), "create_time", "ds"
    )
    return union_by_name(
        accounts, aggregate_logins(run.read(dwd.USER_LOGIN, load_dates))
    )


def _write_login_totals(run: Run, partial_aggregates: DataFrame) -> WriteResult:
    state = partial_aggregates.groupBy("user_id").agg(
        F.max_by("create_time", F.to_date("ds")).alias("create_time"),
        F.max("last_login").alias("last_login"),
        F.sum("login_count").alias("login_count"),
    )
    run.warehouse.write_snapshot(LOGIN_STATE, run.date, state)
    known_users = run.warehouse.snapshot(LOGIN_STATE, run.date).filter(
        F.isnotnull("create_time")
    )
    return run.warehouse.write_snapshot(
        dws.USER_LOGIN_TD.table, run.date, finalize_login_totals(known_users)
    )


def _build_daily_runs(
    sources: Sources,
    warehouse: Warehouse | None,
    business_date: DateLike,
    num_days: int,
) -> list[Run]:
    """Return a run context for each of the ``num_days`` days ending on the business date, sharing one warehouse."""
    warehouse = warehouse or Warehouse.scratch(sources.spark)
    return [
        Run(sources, warehouse, day, from_sources=True)
        for day in Days.trailing(parse_date(business_date), num_days)
    ]


@query
def user_order_td_increment(
    spark: SparkSession,
    origin: Origin,
    *,
    business_date: DateLike = DEFAULT_BUSINESS_DATE,
    snapshots: int = 3,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build daily snapshots of per-user order totals: the first from full history, the rest incrementally."""
    initial_run, *incremental_runs = _build_daily_runs(
        open_sources(spark, origin), warehouse, business_date, snapshots
    )
    initial_run.execute(dws.USER_ORDER_TD)
    for run in incremental_runs:
        advance_order_totals(run)
    return initial_run.warehouse.read(dws.USER_ORDER_TD.table)


@query
def user_login_td_increment(
    spark: SparkSession,
    origin: Origin,
    *,
    business_date: DateLike = DEFAULT_BUSINESS_DATE,
    snapshots: int = 3,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build daily snapshots of per-user login totals: the first from full history, the rest incrementally."""
    initial_run, *incremental_runs = _build_daily_runs(
        open_sources(spark, origin), warehouse, business_date, snapshots
    )
    start_login_totals(initial_run)
    for run in incremental_runs:
        advance_login_totals(run)
    return initial_run.warehouse.read(dws.USER_LOGIN_TD.table)
