"""Job definitions and the context used to execute them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import date
from enum import Enum, auto
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.days import (
    ALL_DAYS,
    DEFAULT_BUSINESS_DATE,
    OPEN_END_DATE,
    DateLike,
    Days,
    parse_date,
)
from tillhouse.sources.reader import Origin, Sources, open_sources
from tillhouse.storage.table import Table
from tillhouse.storage.upsert import delete_moved_rows
from tillhouse.storage.warehouse import Excerpt, WriteResult, Warehouse


class Grain(Enum):
    """The meaning of the ``ds`` partition column in a job's table."""

    # The date a row belongs to. The job can backfill all partitions or reprocess a single one.
    DAILY = auto()
    # The business date. Each run writes a full snapshot for its date and leaves other partitions untouched.
    SNAPSHOT = auto()
    # The date a row was closed, or ``OPEN_END_DATE`` while it is still open.
    OPEN_ENDED = auto()


@dataclass(frozen=True)
class DimensionLookup:
    """The dimension and join key used to enrich a table with attributes such as names and categories."""

    dimension: Job
    id_column: str


@dataclass(frozen=True, eq=False)
class Job:
    """A warehouse table and the transformation that computes it.

    Attributes:
        build: computes the output from the run's sources and the tables of the upstream jobs in ``reads``.
        labels: the dimension lookup that supplies the remaining columns. These are descriptive only;
            downstream jobs group by id, so renaming a product or province never splits a group.
        shortcut: a cheaper equivalent of ``build``, used when computing directly from the sources.
        follows_load_days: whether the output is already partitioned by ``ds``, so the write needs no shuffle.
        excerpt: selects a small subset of this daily table, saving a downstream job a full table scan.
    """

    table: Table
    grain: Grain
    build: Callable[[Run], DataFrame]
    reads: tuple[Job, ...] = ()
    labels: DimensionLookup | None = None
    shortcut: Callable[[Run], DataFrame] | None = None
    follows_load_days: bool = False
    excerpt: Excerpt | None = None

    @property
    def name(self) -> str:
        return self.table.name

    @property
    def layer(self) -> str:
        return self.name.partition("_")[0]

    @property
    def needs(self) -> tuple[Job, ...]:
        """The upstream jobs whose tables must be written before this job runs."""
        return (*self.reads, self.labels.dimension) if self.labels else self.reads


@dataclass(frozen=True)
class Run:
    """The execution context shared by the jobs in a run.

    Attributes:
        date: the business date, used to select snapshots and as the end date of every window.
        days: the date range that daily jobs process.
        from_sources: compute upstream inputs directly from the sources, in the same Spark plan,
            instead of reading the tables written by upstream jobs.
        excerpts: a per-run cache of excerpts for downstream jobs. If ``None``, none are captured on write.
    """

    sources: Sources
    warehouse: Warehouse
    date: date
    days: Days = ALL_DAYS
    from_sources: bool = False
    excerpts: dict[Job, DataFrame] | None = field(default=None, compare=False)

    @property
    def today(self) -> Days:
        return Days.only(self.date)

    @property
    def so_far(self) -> Days:
        return Days.up_to(self.date)

    def last(self, num_days: int) -> Days:
        return Days.trailing(self.date, num_days)

    def snapshot(self, source: Table) -> DataFrame:
        """Read a source's snapshot for the business date."""
        return self.sources.snapshot(source, self.date)

    def events(self, source: Table, time_column: str) -> DataFrame:
        """Read the source rows whose event time falls in the date range being processed."""
        return self.sources.events(source, time_column, self.days)

    def read(self, job: Job, days: Days | None = None) -> DataFrame:
        """Read an upstream job's output for ``days``, defaulting to the partitions it writes in this run."""
        days = days or self.days_of(job)
        if self.from_sources:
            return replace(self, days=days)._build(job)
        if job.grain is Grain.SNAPSHOT:
            return self.warehouse.snapshot(job.table, self.date)
        return self.warehouse.read(job.table, days)

    def read_excerpt(self, job: Job) -> DataFrame:
        """Return an upstream job's excerpt across all dates, computing it from the job's output if not cached."""
        if self.excerpts and job in self.excerpts:
            return self.excerpts[job]
        return job.excerpt(self.read(job, ALL_DAYS))

    def days_of(self, job: Job) -> Days:
        """Return the range of partitions this run covers in the job's table."""
        return {
            Grain.DAILY: self.days,
            Grain.SNAPSHOT: self.today,
            Grain.OPEN_ENDED: ALL_DAYS,
        }[job.grain]

    def rows(self, job: Job) -> DataFrame:
        """Return the job's output as a lazy DataFrame, without writing it."""
        return self.labelled(job, self._build(job))

    def labelled(self, job: Job, df: DataFrame) -> DataFrame:
        """Left-join the job's dimension attributes as of the business date."""
        if job.labels is None:
            return df
        id_column = job.labels.id_column
        missing_columns = [
            name for name in job.table.types if name not in (*df.columns, "ds")
        ]
        dimension_df = self.read(job.labels.dimension).select(
            F.col("id").alias(id_column), *missing_columns
        )
        return df.join(dimension_df, id_column, "left")

    def execute(self, job: Job) -> WriteResult:
        """Compute the job's output, overwrite the affected partitions and verify the write."""
        days = self.days_of(job)
        if days.is_single:
            return self.warehouse.write_snapshot(job.table, days.last, self.rows(job))
        if job.grain is Grain.DAILY:
            return self._write_days(job)
        result = self.warehouse.write(
            job.table, self.rows(job), covering=[OPEN_END_DATE]
        )
        delete_moved_rows(self.warehouse, job.table, result.days | {OPEN_END_DATE})
        return result

    def _write_days(self, job: Job) -> WriteResult:
        excerpt = None if self.excerpts is None else job.excerpt
        result = self.warehouse.write(
            job.table,
            self.rows(job),
            regroup=not job.follows_load_days,
            excerpt=excerpt,
        )
        # Only partitions written by this run are read back, so cache the excerpt only if they cover the whole table.
        if excerpt and result.days == self.warehouse.days(job.table):
            self.excerpts[job] = result.excerpt
        return result

    def _build(self, job: Job) -> DataFrame:
        return (
            job.shortcut(self)
            if self.from_sources and job.shortcut
            else job.build(self)
        )


class JobOptions(TypedDict, total=False):
    """Keyword arguments of :func:`run_standalone`, accepted by every job's entry point."""

    business_date: DateLike
    day: DateLike | None
    warehouse: Warehouse | None


def run_standalone(
    job: Job,
    spark: SparkSession,
    origin: Origin,
    *,
    business_date: DateLike = DEFAULT_BUSINESS_DATE,
    day: DateLike | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Compute one job from the raw sources, write its table, and return the rows read back from it.

    No other warehouse table is read or written.

    Args:
        business_date: the snapshot date and the end date of every window.
        day: the single date that a daily job processes. Defaults to all dates.
        warehouse: the target warehouse. Defaults to a new scratch warehouse in shared storage.
    """
    if day is not None and job.grain is not Grain.DAILY:
        raise ValueError(
            f"{job.name} is not computed day by day; give it a business_date instead"
        )
    days = Days.one_or_all(day)
    run_date = parse_date(business_date)
    ctx = Run(
        open_sources(spark, origin),
        warehouse or Warehouse.scratch(spark),
        run_date,
        days,
        from_sources=True,
    )
    ctx.execute(job)
    return ctx.warehouse.published(job.table, ctx.days_of(job))
