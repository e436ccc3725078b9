"""Migrate an existing fact table that was populated by append-only runs."""

import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.days import Days, collect_distinct_days, isin_null_safe
from tillhouse.plans.job import Job, Run
from tillhouse.sources.reader import Sources
from tillhouse.storage import compaction
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse


def repair(warehouse: Warehouse, table: Table) -> None:
    """Move rows from legacy load-date partitions (``yyyyMMdd``) to their ``date_id`` partition, deduplicating by key.

    A row already in the correct partition takes precedence. Legacy partitions are removed only after
    the rewritten ones are verified, so an interrupted repair is safe to retry.
    """
    compaction.recover_partitions(warehouse, table)
    legacy_days = [
        day for day in warehouse.days(table) if re.fullmatch("[0-9]{8}", day or "")
    ]
    existing = warehouse.read(table)
    if target_days := collect_distinct_days(
        existing.filter(isin_null_safe("ds", legacy_days)).withColumn(
            "ds", F.col("date_id")
        )
    ):
        precedence = F.struct(~F.equal_null("ds", "date_id"), *table.data_columns)
        deduplicated = (
            existing.filter(isin_null_safe("ds", {*legacy_days, *target_days}))
            .groupBy(*table.key)
            .agg(F.min(precedence))
        )
        repaired = deduplicated.toDF(*table.key, "row").select(
            "row.*", F.col("row.date_id").alias("ds")
        )
        compaction.rewrite_partitions(warehouse, table, repaired, target_days)
    warehouse.retire(table, legacy_days)


def adopt_existing_table(
    sources: Sources, warehouse: Warehouse, job: Job, days: Iterable[date]
) -> DataFrame:
    """Repair a job's existing table in place, load ``days`` into it, and return the table."""
    repair(warehouse, job.table)
    for day in days:
        Run(sources, warehouse, day, Days.only(day), from_sources=True).execute(job)
    return warehouse.read(job.table)
