"""Landing layer: copies the raw tables unchanged into date-partitioned warehouse tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.algorithms.joins import union_by_name
from tillhouse.days import ALL_DAYS, DateLike, Days
from tillhouse.registry import query
from tillhouse.session import map_concurrently
from tillhouse.sources.reader import Origin, Sources, open_sources
from tillhouse.sources.schemas import ALL_SOURCES
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse


def get_landing_table(source: Table) -> Table:
    """Return the definition of a source's ORC landing table."""
    return replace(source, file_format="orc")


def land(sources: Sources, warehouse: Warehouse, load_range: Days = ALL_DAYS) -> None:
    """Copy the given load dates of every source. Nothing is written unless all sources pass schema validation."""

    def copy_source(source: Table) -> None:
        warehouse.write(
            get_landing_table(source), sources.read(source, load_range), regroup=False
        )

    map_concurrently(sources.spark, sources.check, ALL_SOURCES)
    map_concurrently(sources.spark, copy_source, ALL_SOURCES)


class LandedSources(Sources):
    """Sources backed by the landing tables, so that jobs scan only the partitions they need."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse.spark)
        self._warehouse = warehouse

    def check(self, table: Table) -> None:
        self._warehouse.create(get_landing_table(table))

    def _scan(self, table: Table, load_range: Days) -> DataFrame:
        return self._warehouse.read(get_landing_table(table), load_range)


@query
def source_partitioned_landing(
    spark: SparkSession,
    origin: Origin,
    *,
    day: DateLike | None = None,
    warehouse: Warehouse | None = None
) -> DataFrame:
    """Land the raw sources for all load dates, or a single ``day``, and return row counts per table and partition."""
    load_range = Days.one_or_all(day)
    warehouse = warehouse or Warehouse.scratch(spark)
    land(open_sources(spark, origin), warehouse, load_range)
    landed_dfs = (
        warehouse.read(get_landing_table(source), load_range).select(
            F.lit(source.name).alias("table_name"), "ds"
        )
        for source in ALL_SOURCES
    )
    return (
        union_by_name(*landed_dfs)
        .groupBy("table_name", "ds")
        .agg(F.count("*").alias("row_count"))
    )
