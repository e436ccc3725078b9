"""Replay the daily incremental loads that follow a table's initial load."""

from collections.abc import Callable, Sequence
from datetime import date

from tillhouse.days import DEFAULT_BUSINESS_DATE, Days, DaySet, add_days
from tillhouse.sources.reader import Sources
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse

# Default last load date included in the initial load.
DEFAULT_FIRST_LOAD = add_days(DEFAULT_BUSINESS_DATE, -2)

# A daily load applies one load date to one table and returns the affected partition dates.
DailyLoad = Callable[[Sources, Warehouse, date], DaySet]


def catch_up(
    load_fn: DailyLoad,
    sources: Sources,
    tables: Sequence[Table],
    warehouse: Warehouse,
    last_loaded: date,
) -> None:
    """Run ``load_fn``, in order, for each date after ``last_loaded`` on which ``tables`` received rows.

    Each run sees the sources as of its load date. The last date is loaded twice to simulate a
    scheduler retry after a lost acknowledgement; every load is designed to be idempotent.
    """
    load_dates = sources.load_days(tables, Days.since(add_days(last_loaded, 1)))
    for day in [*load_dates, *load_dates[-1:]]:
        load_fn(sources.loaded_by(day), warehouse, day)
