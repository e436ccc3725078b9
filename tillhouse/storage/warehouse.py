"""A namespace of date-partitioned tables with idempotent, verified writes."""

from __future__ import annotations

import json
import logging
import os
import re
import threading
from collections.abc import Callable, Collection, Iterable
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse.days import ALL_DAYS, Days, DaySet, isin_null_safe
from tillhouse.session import holding
from tillhouse.storage.scratch import ensure_folder, materialize, create_scratch_folder
from tillhouse.storage.table import MissingSnapshot, SchemaMismatch, Table

logger = logging.getLogger(__name__)

FILE_FORMATS = ("parquet", "orc")

# Maximum partitions a task writes concurrently. Beyond this, it buffers and sorts the remaining rows first.
STREAMED_PARTITIONS = 7
_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Tables created here enable dynamic partition overwrite as a table option. Others need it set on the session.
_DYNAMIC_OVERWRITE_CONF = {
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "hive.exec.dynamic.partition.mode": "nonstrict",
}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Row hashes are summed in chunks of this many bits, so a bigint sum fits two trillion rows without overflow.
_PIECE_BITS = 22

# Single-day writes of up to this many rows are verified in one task, as shuffle overhead would dominate.
_SMALL_ROW_COUNT = 5_000

# Selects a small subset of a table's rows and columns without a shuffle.
Excerpt = Callable[[DataFrame], DataFrame]


class VerificationError(RuntimeError):
    """The data read back after a write failed verification."""


@dataclass(frozen=True)
class WriteResult:
    """The result of a write: the verified row count, the days written, and the excerpt if requested."""

    row_count: int
    days: DaySet
    excerpt: DataFrame | None = None


class Warehouse:
    """Tables in one namespace of the session's catalog, stored under ``location``.

    The namespace and its tables are created on first use. Partitions written to the location by an
    earlier session are recovered, so a warehouse works with or without a persistent metastore.
    An externally created table is used if its schema and partitioning match, and keeps its
    own location, format and column order.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        location: str,
        file_format: str = "parquet",
    ) -> None:
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", namespace):
            raise ValueError(
                f"a namespace consists of letters, digits and underscores, not {namespace!r}"
            )
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"the file format must be one of {FILE_FORMATS}, not {file_format!r}"
            )
        self.spark = spark
        self.namespace = namespace
        self.location = (
            location.rstrip("/")
            if urlparse(location).scheme
            else os.path.abspath(location)
        )
        self._file_format = file_format
        self._ready: set[str] = set()
        self._adopted: dict[str, str] = {}
        # Jobs run concurrently and must not read a table while its partitions are being recovered.
        self._creating = threading.Lock()
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION {_quote_sql_string(self.location)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory for a trial run or ad hoc query.

        It persists until ``drop_scratch`` is called, because results are read from it lazily.
        """
        return cls(spark, *create_scratch_folder(spark))

    def path(self, table: Table) -> str:
        """Return the table's storage location."""
        return self._adopted.get(table.name, f"{self.location}/{table.name}")

    def create(self, table: Table) -> str:
        """Create the table or validate its existing definition, and return its qualified name."""
        name = self._full_name(table.name)
        with self._creating:
            if table.name not in self._ready:
                if self.spark.catalog.tableExists(name):
                    self._check_definition(table, name)
                else:
                    self._define(table, name)
                self._ready.add(table.name)
        return name

    def refresh(self) -> None:
        """Refresh the session's cached file listings to pick up files added by streaming jobs."""
        for table_name in self._ready:
            self.spark.catalog.refreshTable(self._full_name(table_name))

    def read(self, table: Table, days: Days = ALL_DAYS) -> DataFrame:
        """Read the given date range, with columns in declared order."""
        return (
            self.spark.table(self.create(table))
            .filter(days.holds())
            .select(*table.types)
        )

    def published(self, table: Table, days: Days = ALL_DAYS) -> DataFrame:
        """Like :meth:`read`, but drop the table's internal columns."""
        return self.read(table, days).drop(*table.internal)

    def has_day(self, table: Table, day: date) -> bool:
        """Return whether a partition exists for ``day``, even if it is empty."""
        return bool(
            self.spark.sql(
                f"SHOW PARTITIONS {self.create(table)} PARTITION (ds = '{day}')"
            ).collect()
        )

    def days(self, table: Table) -> DaySet:
        """Return the table's partition dates, including those of empty partitions."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.create(table)}").collect()
        ds_values = (
            unquote(spec.partition("/")[0].removeprefix("ds="))
            for (spec,) in partitions
        )
        return frozenset(None if ds == _NULL_PARTITION else ds for ds in ds_values)

    def define_view(self, name: str, statement: str) -> None:
        """Create or replace a view in the warehouse's namespace."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._full_name(name)} AS {statement}")

    def read_view(self, name: str) -> DataFrame:
        return self.spark.table(self._full_name(name))

    def snapshot(self, table: Table, day: date) -> DataFrame:
        """Read one day's partition. A missing partition raises ``MissingSnapshot`` instead of reading as empty."""
        if not self.has_day(table, day):
            raise MissingSnapshot(f"{table.name} has not been written for {day}")
        return self.read(table, Days.only(day))

    def write_snapshot(self, table: Table, day: date, df: DataFrame) -> WriteResult:
        """Overwrite the partition for ``day`` with ``df``, setting ``ds`` to that day."""
        ds = day.isoformat()
        return self.write(
            table, df.withColumn("ds", F.lit(ds)), covering=[ds], regroup=False
        )

    def write(
        self,
        table: Table,
        df: DataFrame,
        *,
        covering: Collection[str | None] = (),
        regroup: bool = True,
        excerpt: Excerpt | None = None,
    ) -> WriteResult:
        """Write ``df`` using dynamic partition overwrite and verify the result.

        Columns are matched by name. ``df`` may be derived from the table itself, because Spark
        commits the new partitions only after every task has succeeded.

        Args:
            covering: days that this write must overwrite. Any that receive no rows are truncated,
                so that a rerun leaves no stale data.
            regroup: rebalance the rows into evenly sized files per day, splitting large partitions.
                Disable for single-day data or data that is already partitioned by day.
            excerpt: selects a subset to materialize during verification, saving downstream readers a scan.
        """
        if excerpt and table.key:
            raise ValueError(
                f"{table.name} has a key, which cannot be checked in the same scan as an excerpt is taken"
            )
        write_metrics = self._insert(table, df, regroup, overwrite=True)
        is_small_partition = (
            len(covering) == 1 and write_metrics["row_count"] <= _SMALL_ROW_COUNT
        )
        result = self._verify(
            table, write_metrics, F.lit(True), excerpt, in_one_task=is_small_partition
        )
        self.clear(table, set(covering) - result.days)
        return result

    def append(
        self, table: Table, df: DataFrame, *, known_by: Column, regroup: bool = True
    ) -> WriteResult:
        """Append ``df`` and verify the result. The ``known_by`` predicate must match exactly the appended rows."""
        return self._verify(
            table, self._insert(table, df, regroup, overwrite=False), known_by
        )

    def clear(self, table: Table, days: Collection[str | None]) -> None:
        """Truncate the partitions for the given days."""
        nulls = ", ".join("NULL" for _ in table.data_columns)
        for day in days:
            target = f"{self.create(table)} PARTITION (ds = {'NULL' if day is None else _quote_sql_string(day)})"
            self.spark.sql(f"INSERT OVERWRITE {target} SELECT {nulls} WHERE false")

    def retire(self, table: Table, days: Collection[str]) -> None:
        """Truncate the partitions for the given days and drop them from the catalog."""
        self.clear(table, days)
        if partitions := ", ".join(
            f"PARTITION (ds = {_quote_sql_string(day)})" for day in days
        ):
            self.spark.sql(f"ALTER TABLE {self.create(table)} DROP {partitions}")

    def _insert(
        self, table: Table, df: DataFrame, regroup: bool, overwrite: bool
    ) -> dict:
        """Write ``df`` and return the row count, checksum and partition values observed during the write."""
        name = self.create(table)
        df = table.conform(df)
        if regroup:
            df = df.hint("rebalance", *table.partitioned_by)
        observation = Observation()
        partition_aggs = (
            _collect_distinct_values(column).alias(column)
            for column in table.partitioned_by
        )
        df = df.withColumn("_row_hash", _hash_of(table.types)).observe(
            observation, *_checksum_aggregates(), *partition_aggs
        )
        if table.sorted_by:
            df = df.sortWithinPartitions(*table.partitioned_by, *table.sorted_by)
        columns = [*table.data_columns, *table.partitioned_by]
        with ExitStack() as stack:
            stack.enter_context(
                holding(df.sparkSession, _MAX_WRITERS_KEY, str(STREAMED_PARTITIONS + 1))
            )
            if table.name in self._adopted:
                columns = self.spark.table(name).columns
                for setting in _DYNAMIC_OVERWRITE_CONF.items():
                    stack.enter_context(holding(df.sparkSession, *setting))
            df.select(*columns).write.insertInto(name, overwrite=overwrite)
        if df.sparkSession is not self.spark:
            # A micro-batch writes through a separate session with its own file listing cache.
            self.spark.catalog.refreshTable(name)
        return observation.get

    def _full_name(self, table_name: str) -> str:
        return f"`{self.namespace}`.`{table_name}`"

    def _define(self, table: Table, name: str) -> None:
        path_existed = ensure_folder(self.spark, self.path(table))
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({table.columns}) USING {table.file_format or self._file_format}
            OPTIONS (partitionOverwriteMode 'dynamic', compression 'snappy')
            PARTITIONED BY ({", ".join(table.partitioned_by)}) LOCATION {_quote_sql_string(self.path(table))}"""
        )
        if path_existed:
            self.spark.catalog.recoverPartitions(name)

    def _check_definition(self, table: Table, name: str) -> None:
        table.check(self.spark.table(name).schema)
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
        )
        if tuple(metadata.get("partition_columns", ())) != table.partitioned_by:
            raise SchemaMismatch(
                f"{name} is not partitioned by {', '.join(table.partitioned_by)}"
            )
        if (
            metadata.get("storage_properties", {})
            .get("partitionOverwriteMode", "dynamic")
            .lower()
            != "dynamic"
        ):
            raise SchemaMismatch(
                f"{name} insists on static partitionOverwriteMode; a write would wipe it"
            )
        if "partitionOverwriteMode" not in metadata.get("storage_properties", {}):
            self._adopted[table.name] = metadata["location"]
        elif urlparse(metadata["location"]).path != urlparse(self.path(table)).path:
            raise SchemaMismatch(
                f"{name} belongs to another warehouse, at {metadata['location']}"
            )

    def _verify(
        self,
        table: Table,
        write_metrics: dict,
        predicate: Column,
        excerpt: Excerpt | None = None,
        in_one_task: bool = False,
    ) -> WriteResult:
        """Read back the written rows and check row count, checksum, key uniqueness and non-null constraints."""
        partition_values = {
            column: frozenset(write_metrics[column]) for column in table.partitioned_by
        }
        stored_df = self.read(table).filter(predicate)
        for column, values in partition_values.items():
            stored_df = stored_df.filter(isin_null_safe(column, values))
        if in_one_task:
            stored_df = stored_df.coalesce(1)
        key_count = F.count_distinct(_hash_of(table.key)) if table.key else F.count("*")
        non_null_counts = F.array(*map(F.count, table.required))
        hashed_df = stored_df.withColumn("_row_hash", _hash_of(table.types))
        actual, excerpt_df = _aggregate_with_excerpt(
            hashed_df,
            [
                *_checksum_aggregates(),
                key_count.alias("key_count"),
                non_null_counts.alias("filled"),
            ],
            excerpt,
        )
        if (actual.row_count, actual.checksum) != (
            write_metrics["row_count"],
            write_metrics["checksum"],
        ):
            raise VerificationError(
                f"{table.name}: the {actual.row_count} rows read back are not the {write_metrics['row_count']} rows written"
            )
        # Distinct hashes imply distinct keys, so the keys themselves are shuffled only when hashes collide.
        if actual.key_count != actual.row_count:
            if (
                duplicate_count := actual.row_count
                - stored_df.select(*table.key).distinct().count()
            ):
                raise VerificationError(
                    f"{table.name}: {duplicate_count} rows repeat a key {table.key}"
                )
        if columns_with_nulls := [
            name
            for name, count in zip(table.required, actual.filled)
            if count < actual.row_count
        ]:
            raise VerificationError(
                f"{table.name}: {', '.join(columns_with_nulls)} may not be null"
            )
        logger.info(
            "%s: %d rows in %d days",
            table.name,
            actual.row_count,
            len(partition_values["ds"]),
        )
        return WriteResult(actual.row_count, partition_values["ds"], excerpt_df)


def _aggregate_with_excerpt(
    df: DataFrame, aggregates: list[Column], excerpt: Excerpt | None
) -> tuple[Row, DataFrame | None]:
    """Compute global aggregates and materialize the optional excerpt in a single scan."""
    if excerpt is None:
        return df.agg(*aggregates).collect()[0], None
    observation = Observation()
    excerpt_df = materialize(
        excerpt(df.observe(observation, *aggregates).drop("_row_hash"))
    )
    return Row(**observation.get), excerpt_df


def _checksum_aggregates() -> list[Column]:
    """Return a row count and an order-independent checksum to detect missing, extra or modified rows.

    ``_row_hash`` is summed so that duplicate rows do not cancel out. Summing in chunks avoids a slow decimal sum.
    """
    chunk_sums = (
        f"sum(shiftrightunsigned(_row_hash, {offset}) & {2**_PIECE_BITS - 1})"
        for offset in range(0, 64, _PIECE_BITS)
    )
    return [
        F.count("*").alias("row_count"),
        F.expr(f"array({', '.join(chunk_sums)})").alias("checksum"),
    ]


def _hash_of(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of the columns. ``xxhash64`` skips nulls, so null flags are hashed too."""
    hash_args = ", ".join(f"`{name}` IS NULL, `{name}`" for name in columns)
    return F.expr(f"xxhash64({hash_args})")


def _collect_distinct_values(column: str) -> Column:
    """Return an aggregate that collects a column's distinct values, including null."""
    values = f"collect_set(`{column}`)"
    return F.expr(
        f"if(count(`{column}`) < count(1), array_append({values}, NULL), {values})"
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
