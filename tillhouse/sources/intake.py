"""Tracking of what each run ingested, so that the next run can detect late-arriving data."""

from datetime import date

from pyspark.sql import functions as F

from tillhouse.algorithms.joins import union_by_name
from tillhouse.days import Days, add_days, parse_date
from tillhouse.sources.reader import Sources
from tillhouse.sources.schemas import ALL_SOURCES
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse

INTAKE = Table(
    "source_intake", "source string, load_day string, mark bigint, ds string"
)


def record_intake(sources: Sources, warehouse: Warehouse, day: date) -> None:
    """Store a fingerprint per source and load date. Call before the run for ``day`` reads any source."""
    fingerprints_df = union_by_name(
        *(
            sources.load_marks(table).withColumn("source", F.lit(table.name))
            for table in ALL_SOURCES
        )
    )
    warehouse.write_snapshot(
        INTAKE, day, fingerprints_df.withColumnRenamed("ds", "load_day").coalesce(1)
    )


def find_late_loads(warehouse: Warehouse, day: date) -> dict[Table, list[date]]:
    """Return, per source, the load dates before ``day`` that are new or changed since the previous day's run."""
    previous_day = add_days(day, -1)
    if not warehouse.has_day(INTAKE, previous_day):
        return {}
    current_df, previous_df = (
        warehouse.snapshot(INTAKE, run_day).drop("ds")
        for run_day in (day, previous_day)
    )
    changed_rows = (
        current_df.subtract(previous_df)
        .filter(Days.up_to(previous_day).holds("load_day"))
        .collect()
    )
    return {
        table: [
            parse_date(row.load_day) for row in changed_rows if row.source == table.name
        ]
        for table in ALL_SOURCES
    }
