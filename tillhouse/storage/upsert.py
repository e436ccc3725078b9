"""Key-based upserts into date-partitioned tables."""

from collections.abc import Sequence
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.algorithms.joins import BROADCAST_IDS, lookup_join, union_by_name
from tillhouse.days import DaySet, collect_distinct_days, isin_null_safe
from tillhouse.storage.scratch import materialize_with_metrics
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse


class PartitionMovement(Enum):
    """How a key can move between partitions, which determines the partitions scanned for existing rows."""

    NEVER = auto()
    TO_EARLIER_DAYS = auto()
    ANYWHERE = auto()

    def origins(self, days: DaySet) -> Column:
        """Return a filter for the partitions that may contain existing rows for keys now in ``days``."""
        if self is PartitionMovement.NEVER:
            return isin_null_safe("ds", days)
        return (
            F.col("ds") >= min(days)
            if self is PartitionMovement.TO_EARLIER_DAYS
            else F.lit(True)
        )


def upsert(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    *,
    by: Sequence[str] = (),
    moves: PartitionMovement = PartitionMovement.NEVER,
) -> DaySet:
    """Upsert ``df``, replacing all existing rows with a matching key, and return the affected days.

    Rows are matched on the table's key, or on the columns ``by``, which need not be unique. Only
    partitions whose data changes are rewritten, so repeating an upsert writes nothing. The days in
    ``df`` are still returned, so that a retried run refreshes its downstream dependencies.
    """
    key_columns = list(by or table.key)
    df, metrics = materialize_with_metrics(
        table.conform(df),
        days=F.collect_set(F.struct("ds")),
        size=F.count("*"),
        ids=F.count(key_columns[0]),
    )
    days = frozenset(day for (day,) in metrics["days"])
    if not days:
        return frozenset()
    existing_df = warehouse.read(table).filter(moves.origins(days))
    keys_df = df.select(*key_columns).distinct() if by else df.select(*key_columns)
    can_broadcast = [table.types[name] for name in key_columns] == [
        "bigint"
    ] and metrics["ids"] == metrics["size"] <= BROADCAST_IDS

    def join_existing_to_keys(how: str) -> DataFrame:
        # Broadcast explicitly: Spark has no size estimate for a checkpoint and would shuffle all existing rows.
        return (
            existing_df.join(F.broadcast(keys_df), key_columns, how)
            if can_broadcast
            else lookup_join(existing_df, keys_df, key_columns, how)
        )

    matched_df = join_existing_to_keys("left_semi")
    signed_df = union_by_name(
        df.withColumn("_sign", F.lit(1)), matched_df.withColumn("_sign", F.lit(-1))
    )
    changed_days = collect_distinct_days(
        signed_df.groupBy(*table.types)
        .agg(F.sum("_sign").alias("_net"))
        .filter(F.col("_net") != 0)
    )
    if changed_days:
        merged_df = union_by_name(join_existing_to_keys("left_anti"), df)
        warehouse.write(
            table,
            merged_df.filter(isin_null_safe("ds", changed_days)),
            covering=changed_days,
        )
    return days | changed_days


def delete_moved_rows(warehouse: Warehouse, table: Table, written_days: DaySet) -> None:
    """Delete stale rows from other partitions whose keys were just written to ``written_days``."""
    if other_days := warehouse.days(table) - written_days:
        keys_df = (
            warehouse.read(table)
            .filter(isin_null_safe("ds", written_days))
            .select(*table.key)
        )
        other_days_df = warehouse.read(table).filter(isin_null_safe("ds", other_days))
        if stale_days := collect_distinct_days(
            lookup_join(other_days_df, keys_df, table.key, "left_semi")
        ):
            retained_df = lookup_join(
                other_days_df.filter(isin_null_safe("ds", stale_days)),
                keys_df,
                table.key,
                "left_anti",
            )
            warehouse.write(table, retained_df, covering=stale_days)
