"""Sources that read page views already materialized in the warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.days import ALL_DAYS, Days
from tillhouse.plans import dwd
from tillhouse.sources.reader import Sources
from tillhouse.sources.schemas import LOG
from tillhouse.storage.table import MissingSnapshot, Table
from tillhouse.storage.warehouse import Warehouse


class MaterializedSources(Sources):
    """Sources that read the materialized page-view table instead of parsing the log.

    Pass to any query in place of a folder. Page views cover only the load dates the warehouse has ingested.
    """

    def __init__(self, raw_sources: Sources, warehouse: Warehouse) -> None:
        super().__init__(raw_sources.spark)
        self._raw = raw_sources
        self._warehouse = warehouse

    def check(self, table: Table) -> None:
        self._raw.check(table)

    def page_views(
        self, load_range: Days = ALL_DAYS, *, mentioning: Sequence[str] = ()
    ) -> DataFrame:
        if (
            not self._warehouse.days(dwd.PAGE_VIEW.table)
            and not self.read(LOG).isEmpty()
        ):
            raise MissingSnapshot(
                f"{dwd.PAGE_VIEW.name} has not been built in {self._warehouse.location}"
            )
        return self._warehouse.read(dwd.PAGE_VIEW.table, load_range & self._visible)

    def _scan(self, table: Table, load_range: Days) -> DataFrame:
        return self._raw.read(table, load_range)
