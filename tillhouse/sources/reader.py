"""Readers for the raw source tables."""

from __future__ import annotations

import copy
import re
import zlib
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.algorithms.joins import union_by_name
from tillhouse.days import ALL_DAYS, Days, collect_distinct_days, parse_date
from tillhouse.functions.times import to_iso_day
from tillhouse.session import create_small_df
from tillhouse.sources import applog, schemas
from tillhouse.storage.scratch import list_entries
from tillhouse.storage.table import MissingSnapshot, SchemaMismatch, Table

# Maximum input bytes per micro-batch, so that a large backlog is processed incrementally.
MAX_BATCH_BYTES = 256 * 2**30

# By default Spark silently skips files a week older than the newest one. This effectively disables that limit.
_UNLIMITED_FILE_AGE = "100000000d"

_DAY_FOLDER_PATTERN = re.compile("/ds=([0-9]{4})-?([0-9]{2})-?([0-9]{2})/")


class Sources(ABC):
    """Storage-independent interface for reading the raw tables.

    Tables are read with their declared schema, and ``ds`` is normalized to ``yyyy-MM-dd`` so that
    downstream code handles a single date format.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._visible = ALL_DAYS
        self._overdue: Mapping[Table, Collection[date]] = {}
        self._found_snapshots: set[tuple[Table, date]] = set()

    @abstractmethod
    def check(self, table: Table) -> None:
        """Raise ``SchemaMismatch`` if the stored table cannot be read with its declared schema."""

    @abstractmethod
    def _scan(self, table: Table, load_range: Days) -> DataFrame:
        """Read the stored rows for the given load dates using the declared schema."""

    def loaded_by(self, day: date) -> Self:
        """Return a view of the sources as of the end of ``day``, excluding later loads."""
        return self.loaded_on(Days.up_to(day))

    def loaded_on(self, load_range: Days) -> Self:
        """Return a view of the sources restricted to the given load dates."""
        sources = copy.copy(self)
        sources._visible = self._visible & load_range
        return sources

    def with_overdue(self, late_days: Mapping[Table, Collection[date]]) -> Self:
        """Return a view of the sources with late-arriving load dates marked for ingestion. See :meth:`arrivals`."""
        sources = copy.copy(self)
        sources._overdue = late_days
        return sources

    def arrival_days(self, table: Table, day: date) -> list[date]:
        """Return the sorted load dates the run for ``day`` must ingest: any late-arriving ones, plus its own."""
        return sorted({*self._overdue.get(table, ()), day})

    def arrivals(self, table: Table, day: date) -> DataFrame:
        """Read the rows loaded on the dates returned by :meth:`arrival_days`."""
        return union_by_name(
            *(
                self.read(table, Days.only(load_day))
                for load_day in self.arrival_days(table, day)
            )
        )

    def read(self, table: Table, load_range: Days = ALL_DAYS) -> DataFrame:
        """Read the rows loaded on the given dates."""
        return self._scan(table, load_range & self._visible)

    def snapshot(self, table: Table, day: date) -> DataFrame:
        """Read the full snapshot for ``day``. Raise ``MissingSnapshot`` if the table has data only for other dates."""
        df = self.read(table, Days.only(day))
        if (table, day) not in self._found_snapshots:
            if df.isEmpty() and not self._scan(table, ALL_DAYS).isEmpty():
                raise MissingSnapshot(f"{table.name} has no copy for {day}")
            self._found_snapshots.add((table, day))
        return df.drop("ds")

    def events(self, table: Table, time_column: str, event_range: Days) -> DataFrame:
        """Read the rows whose event time falls in ``event_range``, regardless of load date."""
        return self.read(table).filter(event_range.holds_time(time_column))

    def log(
        self, load_range: Days = ALL_DAYS, *, mentioning: Sequence[str] = ()
    ) -> DataFrame:
        """Read raw log lines, optionally prefiltered by keyword. See :func:`applog.prefilter_lines`."""
        log_df = self.read(schemas.LOG, load_range)
        return applog.prefilter_lines(log_df, mentioning) if mentioning else log_df

    def page_views(
        self, load_range: Days = ALL_DAYS, *, mentioning: Sequence[str] = ()
    ) -> DataFrame:
        """Parse the log and return its page views."""
        return applog.page_views(self.log(load_range, mentioning=mentioning))

    def load_days(
        self, tables: Sequence[Table], load_range: Days = ALL_DAYS
    ) -> list[date]:
        """Return the sorted load dates on which any of the tables received rows."""
        days_df = union_by_name(
            *(self.read(table, load_range).select("ds") for table in tables)
        )
        return sorted(map(parse_date, collect_distinct_days(days_df)))

    def load_marks(self, table: Table) -> DataFrame:
        """Return a fingerprint (``mark``) per load date (``ds``) that changes when rows are added.

        For tables with a partition folder per date, it is a checksum of the file names, so no file is
        opened. Otherwise it falls back to a row count.
        """
        df = self.read(table)
        partition_matches = [
            _DAY_FOLDER_PATTERN.search(path) for path in df.inputFiles()
        ]
        if not partition_matches or not all(partition_matches):
            return self._rows_per_load(table).withColumnRenamed("count", "mark")
        checksums: Counter[str] = Counter()
        for match in partition_matches:
            checksums["-".join(match.groups())] += zlib.crc32(
                match.string[match.end() :].encode()
            )
        return create_small_df(
            self.spark, list(checksums.items()), "ds string, mark bigint"
        ).filter(self._visible.holds())

    def _rows_per_load(self, table: Table) -> DataFrame:
        return self.read(table).groupBy("ds").count()


class FileSources(Sources):
    """Raw tables in a folder, each a Parquet file or folder named ``<table>.parquet``, with ``ds`` as ``yyyyMMdd``.

    A table may be partitioned into ``ds=<day>`` subfolders, which is recommended for large tables. Files are
    validated and listed on first use, so all jobs in a run see the same rows even while new files arrive.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self._folder = folder
        self._listed: dict[Table, DataFrame] = {}
        self._streamed: Mapping[Table, Sequence[str]] = {}

    def check(self, table: Table) -> None:
        self._scan(table, ALL_DAYS)

    def entries(self, table: Table, limit: int) -> list[str] | None:
        """List up to ``limit`` file and subfolder names of a table, or return ``None`` if it is a single file."""
        return list_entries(self.spark, self._path(table), limit)

    def streaming_only(self, entries: Mapping[Table, Sequence[str]]) -> Self:
        """Return a view of the sources that streams only the given :meth:`entries` of each listed table."""
        sources = copy.copy(self)
        sources._streamed = entries
        return sources

    def stream(self, table: Table) -> DataFrame:
        """Read a table's file or folder as a stream, regardless of file age."""
        self.check(table)
        reader = self.spark.readStream.schema(table.columns)
        reader.options(
            maxBytesPerTrigger=MAX_BATCH_BYTES, maxFileAge=_UNLIMITED_FILE_AGE
        )
        path = self._path(table)
        if table in self._streamed:
            reader.option("basePath", path)
            path = _build_glob(path, self._streamed[table])
        elif self.entries(table, 0) is None:
            # Spark's file stream source accepts a folder or a glob, but not a single file.
            path = _build_glob(self._folder, [f"{table.name}.parquet"])
        return (
            reader.parquet(path)
            .filter(self._visible.holds(compact=True))
            .withColumn("ds", to_iso_day("ds"))
        )

    def deliver(self, table: Table, df: DataFrame) -> None:
        """Append rows, as returned by :meth:`read`, to the table's folder in the raw format a collector writes."""
        df.withColumn("ds", F.translate("ds", "-", "")).write.mode("append").parquet(
            self._path(table)
        )

    def _scan(self, table: Table, load_range: Days) -> DataFrame:
        return self._as_stored(table, load_range).withColumn("ds", to_iso_day("ds"))

    def _rows_per_load(self, table: Table) -> DataFrame:
        """Count rows per load date. Reformatting ``ds`` per row costs more than counting, so it is done afterwards."""
        return (
            self._as_stored(table, self._visible)
            .groupBy("ds")
            .count()
            .withColumn("ds", to_iso_day("ds"))
        )

    def _as_stored(self, table: Table, load_range: Days) -> DataFrame:
        if table not in self._listed:
            self._check_files(table)
            self._listed[table] = self.spark.read.schema(table.columns).parquet(
                self._path(table)
            )
        return self._listed[table].filter(load_range.holds(compact=True))

    def _check_files(self, table: Table) -> None:
        """Validate the schema merged from all Parquet footers, since a renamed column would otherwise read as null."""
        sample_entries = self.entries(table, 1)
        if sample_entries == []:
            return
        try:
            inferred_df = self.spark.read.parquet(self._path(table), mergeSchema=True)
        except Py4JJavaError as error:
            if "CANNOT_MERGE" in str(error):
                raise SchemaMismatch(
                    f"the files of {table.name} disagree on the type of a column"
                ) from error
            raise
        if sample_entries and sample_entries[0].startswith("ds="):
            # Partition folder names are untyped, and Spark infers yyyyMMdd as an integer.
            inferred_df = inferred_df.withColumn("ds", F.col("ds").cast("string"))
        table.check(inferred_df.schema)

    def _path(self, table: Table) -> str:
        return f"{self._folder}/{table.name}.parquet"


# A query's input: the path of the raw tables' folder, or any Sources instance.
Origin = str | Sources


def open_sources(spark: SparkSession, origin: Origin) -> Sources:
    return origin if isinstance(origin, Sources) else FileSources(spark, origin)


def _build_glob(folder: str, names: Sequence[str]) -> str:
    """Build a Hadoop glob that matches only the named entries of a folder."""
    return (
        folder
        + "/{"
        + ",".join(re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", name) for name in names)
        + "}"
    )
