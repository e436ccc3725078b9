"""Daily loads for the user history, a type 2 slowly changing dimension (SCD2), and for user registrations."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.algorithms.joins import IdSet, union_by_name
from tillhouse.days import DateLike, Days, DaySet, add_days, isin_null_safe, parse_date
from tillhouse.loads.catch_up import DEFAULT_FIRST_LOAD, catch_up
from tillhouse.operators import user_history
from tillhouse.operators.user_facts import filter_register_views, build_registrations
from tillhouse.plans import dim, dwd
from tillhouse.registry import query
from tillhouse.sources.reader import Origin, Sources, open_sources
from tillhouse.sources.schemas import LOG, USER_INFO
from tillhouse.storage.upsert import PartitionMovement, upsert
from tillhouse.storage.warehouse import Warehouse

USER_HISTORY = dim.USER_ZIP.table

# Registration page views are rare, so they are stored separately to avoid a nightly scan of all page views.
REGISTER_VIEWS = replace(dwd.PAGE_VIEW.table, name="register_page_view")


def merge_users(sources: Sources, warehouse: Warehouse, day: date) -> DaySet:
    """Insert a new version for each user loaded on ``day`` and close the previous version.

    The table is partitioned by end date, so versions that expired earlier are neither read nor written.
    """
    earliest_load = sources.arrival_days(USER_INFO, day)[0]
    updates = sources.arrivals(USER_INFO, day)
    existing_versions = warehouse.read(
        USER_HISTORY, Days.since(add_days(earliest_load, -1))
    )
    history_start = (
        warehouse.read(USER_HISTORY).agg(F.min("start_date")).first()[0]
        if earliest_load < day
        else None
    )
    if history_start and earliest_load <= (first_day := parse_date(history_start)):
        # The history starts from each user's latest state. Late rows dated up to then only correct that initial state.
        initial_versions = user_history.build_initial_history(
            sources.read(USER_INFO, Days.up_to(first_day)), first_day
        )
        existing_versions = union_by_name(
            initial_versions,
            existing_versions.filter(F.col("start_date") > history_start),
        )
        updates = updates.filter(F.col("ds") > history_start)
    return warehouse.write(
        USER_HISTORY, user_history.build_history(updates, existing_versions)
    ).days


def load_registrations(sources: Sources, warehouse: Warehouse, day: date) -> DaySet:
    """Upsert registrations of users whose account or registration view arrived on ``day``. Load page views first."""
    load_dates = [load_date.isoformat() for load_date in sources.arrival_days(LOG, day)]
    is_new = isin_null_safe("ds", load_dates)
    needs_extraction = (
        is_new
        if warehouse.has_day(REGISTER_VIEWS, add_days(day, -1))
        else Days.up_to(day).holds()
    )
    new_views = filter_register_views(
        warehouse.read(dwd.PAGE_VIEW.table).filter(needs_extraction)
    )
    warehouse.write(REGISTER_VIEWS, new_views, covering=load_dates)

    views = warehouse.read(REGISTER_VIEWS)
    affected_ids = IdSet(
        sources.arrivals(USER_INFO, day)
        .select("id")
        .union(views.filter(is_new).select("user_id"))
    )
    updates = build_registrations(
        affected_ids.among(sources.read(USER_INFO), "id"),
        affected_ids.among(views, "user_id"),
    )
    return upsert(
        warehouse,
        dwd.USER_REGISTER.table,
        updates,
        by=["user_id"],
        moves=PartitionMovement.ANYWHERE,
    )


@query
def user_history_merge(
    spark: SparkSession,
    origin: Origin,
    *,
    first_load: DateLike = DEFAULT_FIRST_LOAD,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write all masked user versions up to ``first_load``, merge in each later date, and return the history."""
    sources = open_sources(spark, origin)
    first_load_date = parse_date(first_load)
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.write(
        USER_HISTORY,
        user_history.build_history(
            sources.read(USER_INFO, Days.up_to(first_load_date))
        ),
    )
    catch_up(merge_users, sources, [USER_INFO], warehouse, first_load_date)
    return warehouse.read(USER_HISTORY)
