"""Checkpointed writers and idempotent sinks for the streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.days import DaySet, collect_distinct_days, isin_null_safe
from tillhouse.storage import compaction
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse

# Every N batches, compact the modified partitions that have N times their target file count.
FILE_TOLERANCE = 16


def create_checkpointed_writer(
    stream_df: DataFrame, warehouse: Warehouse, output: Table
) -> DataStreamWriter:
    """Create a stream writer that checkpoints under the warehouse location so it can resume after a restart."""
    warehouse.create(output)
    return stream_df.writeStream.option(
        "checkpointLocation", f"{warehouse.location}/_progress/{output.name}"
    )


class IdempotentBatchSink:
    """Appends each micro-batch exactly once to a table with a ``batch_id`` column. Use one instance per stream run."""

    def __init__(self, warehouse: Warehouse, table: Table) -> None:
        self._warehouse = warehouse
        self._table = table
        self._is_under_way = False
        self._touched: set[str | None] = set()
        self.name = warehouse.create(table)
        compaction.recover_partitions(warehouse, table)

    def read(self, days: DaySet) -> DataFrame:
        return self._warehouse.read(self._table).filter(isin_null_safe("ds", days))

    def add(
        self, df: DataFrame, days: DaySet, batch_id: int, *, regroup: bool = True
    ) -> bool:
        """Append a micro-batch whose rows fall in ``days``. Return whether it replaced rows from an interrupted run.

        Disable ``regroup`` for data that is already partitioned by day.
        """
        is_current_batch = F.col("batch_id") == batch_id
        rollback_days = (
            frozenset()
            if self._is_under_way
            else collect_distinct_days(self.read(days).filter(is_current_batch))
        )
        if rollback_days:
            compaction.rewrite_partitions(
                self._warehouse,
                self._table,
                self.read(rollback_days).filter(~is_current_batch),
                rollback_days,
            )
        self._is_under_way = True
        batch_df = df.withColumn("batch_id", F.lit(batch_id))
        self._warehouse.append(
            self._table, batch_df, known_by=is_current_batch, regroup=regroup
        )
        self._touched |= days
        if (batch_id + 1) % FILE_TOLERANCE == 0:
            compaction.compact(
                self._warehouse,
                self._table,
                isin_null_safe("ds", self._touched),
                tolerance=FILE_TOLERANCE,
            )
            self._touched.clear()
        return bool(rollback_days)
