"""Small-file compaction and recoverable partition rewrites for tables that cannot be recomputed."""

from collections.abc import Callable, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.algorithms.joins import lookup_join
from tillhouse.days import Days, DaySet, collect_distinct_days, isin_null_safe
from tillhouse.session import create_small_df
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse

TARGET_FILE_BYTES = 128 * 2**20

# The staging table's only partition, which holds the rows of an in-progress rewrite.
_PENDING = "pending"


def get_file_stats(
    warehouse: Warehouse, table: Table, partition_filter: Column
) -> DataFrame:
    """Return the count (``files``) and total size (``bytes``) of non-empty files per matching ``ds`` partition."""
    table_df = warehouse.spark.table(warehouse.create(table)).filter(partition_filter)
    files_df = table_df.select(
        "ds", "_metadata.file_name", "_metadata.file_size"
    ).distinct()
    return files_df.groupBy("ds").agg(
        F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def compact(
    warehouse: Warehouse,
    table: Table,
    partition_filter: Column,
    target_bytes: int = TARGET_FILE_BYTES,
    tolerance: int = 1,
    layout: DataFrame | None = None,
) -> DaySet:
    """Compact matching partitions with more than ``tolerance`` times their target file count and return their dates.

    The data is unchanged, and an interrupted run is safe to retry. To save a scan, pass the result of
    :func:`get_file_stats` as ``layout``; it must have been computed after :func:`recover_partitions`.
    """
    recover_partitions(warehouse, table)
    layout = (
        get_file_stats(warehouse, table, partition_filter)
        if layout is None
        else layout.filter(partition_filter)
    )
    layout = layout.withColumn("needed", F.ceil(F.col("bytes") / target_bytes))
    target_counts = dict(
        layout.filter(F.col("files") > tolerance * F.col("needed"))
        .select("ds", "needed")
        .collect()
    )
    if target_counts:
        task_ranges = list(
            zip(
                target_counts,
                target_counts.values(),
                accumulate(target_counts.values(), initial=0),
            )
        )
        task_ranges_df = F.broadcast(
            create_small_df(
                warehouse.spark, task_ranges, "ds string, _files int, _first int"
            )
        )
        task_id = F.col("_first") + F.pmod(F.hash(*table.data_columns), "_files")

        def repartition_by_file(df: DataFrame) -> DataFrame:
            return lookup_join(df, task_ranges_df, "ds").repartitionById(
                sum(target_counts.values()), task_id
            )

        fragmented_df = warehouse.read(table).filter(
            isin_null_safe("ds", target_counts)
        )
        rewrite_partitions(
            warehouse,
            table,
            fragmented_df,
            frozenset(target_counts),
            repartition_by_file,
        )
    return frozenset(target_counts)


def compact_up_to(
    warehouse: Warehouse,
    table: Table,
    last_day: date,
    target_bytes: int = TARGET_FILE_BYTES,
    metrics: Sequence[Column] = (),
) -> DataFrame:
    """Compact closed partitions through ``last_day`` and report every partition's file count before and after.

    ``metrics`` are per-partition aggregates computed after compaction; the default is a row count.
    """
    recover_partitions(warehouse, table)
    before_df = materialize(get_file_stats(warehouse, table, F.lit(True)))
    compact(
        warehouse, table, Days.up_to(last_day).holds(), target_bytes, layout=before_df
    )
    table_df = warehouse.spark.table(warehouse.create(table))
    agg_exprs = metrics or [F.count("*").alias("row_count")]
    after_df = table_df.groupBy("ds").agg(
        *agg_exprs, _file_count(table_df).alias("_files")
    )
    report_df = lookup_join(
        after_df, before_df.toDF("ds", "files_before", "bytes_before"), "ds"
    )
    return report_df.withColumn("files_after", F.col("_files")).drop("_files")


def rewrite_partitions(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    days: DaySet,
    repartition_func: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Overwrite the ``days`` partitions with ``df``. Call :func:`recover_partitions` before reading it from the table.

    Spark deletes a partition's files just before moving the new ones in. The rows are therefore first written
    to a staging table and verified, and the staged copy is dropped only once the target is verified too.
    """
    staging_table = _staging_table(table)
    packed_df = table.conform(df).select(
        F.struct("*").alias("row"), F.lit(_PENDING).alias("ds")
    )
    warehouse.write(staging_table, packed_df, covering=[_PENDING], regroup=False)
    staged_df = warehouse.read(staging_table).select("row.*")
    warehouse.write(
        table,
        repartition_func(staged_df) if repartition_func else staged_df,
        covering=days,
        regroup=repartition_func is None,
    )
    warehouse.retire(staging_table, [_PENDING])


def recover_partitions(warehouse: Warehouse, table: Table) -> None:
    """Restore from the staging table any partitions left empty by an interrupted :func:`rewrite_partitions`."""
    staging_table = _staging_table(table)
    if warehouse.days(staging_table):
        staged_df = warehouse.read(staging_table).select("row.*")
        staged_days = collect_distinct_days(staged_df)
        missing_days = staged_days - collect_distinct_days(
            warehouse.read(table).filter(isin_null_safe("ds", staged_days))
        )
        warehouse.write(table, staged_df.filter(isin_null_safe("ds", missing_days)))
        warehouse.retire(staging_table, [_PENDING])


def _file_count(df: DataFrame) -> Column:
    """Return an aggregate that counts non-empty files, by counting first rows if the format exposes a row index."""
    if "row_index" in df.select("_metadata.*").columns:
        return F.count_if(F.col("_metadata.row_index") == 0)
    return F.count_distinct("_metadata.file_name", "_metadata.file_size")


def _staging_table(table: Table) -> Table:
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in table.types.items()
    )
    return Table(f"{table.name}_rewrite", f"row struct<{fields}>, ds string")
