"""Run jobs in dependency order and resume interrupted runs."""

import logging
import threading
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from dataclasses import replace
from datetime import date
from graphlib import TopologicalSorter

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tillhouse.days import ALL_DAYS, Days
from tillhouse.plans import ads, dim, dwd, dws
from tillhouse.plans.job import Job, Run
from tillhouse.session import CONCURRENT_JOBS, map_concurrently, create_small_df
from tillhouse.sources.intake import INTAKE, record_intake
from tillhouse.sources.reader import Sources
from tillhouse.sources.schemas import ALL_SOURCES, SNAPSHOT_SOURCES
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import WriteResult, Warehouse

logger = logging.getLogger(__name__)

ALL_JOBS = (*dwd.JOBS, *dim.JOBS, *dws.JOBS, *ads.JOBS)

FINISHED_JOBS = Table("finished_jobs", "job string, ds string")


def get_jobs_by_name(names: Iterable[str]) -> list[Job]:
    """Return the jobs with the given names, raising ``ValueError`` if any name is unknown."""
    requested_names = set(names)
    if unknown_names := requested_names - {job.name for job in ALL_JOBS}:
        raise ValueError(f"no such job: {', '.join(sorted(unknown_names))}")
    return [job for job in ALL_JOBS if job.name in requested_names]


def with_upstream(jobs: Iterable[Job]) -> list[Job]:
    """Return the jobs and their transitive dependencies in topological order."""
    return list(
        dict.fromkeys(
            required_job
            for job in jobs
            for required_job in (*with_upstream(job.needs), job)
        )
    )


def run_in_dependency_order[R](
    spark: SparkSession,
    jobs: Sequence[Job],
    action: Callable[[Job], R],
    max_workers: int = CONCURRENT_JOBS,
) -> dict[Job, R]:
    """Apply ``action`` to each job once its dependencies within ``jobs`` have finished.

    Independent jobs run concurrently so that small jobs do not leave the cluster idle. After a
    failure no new jobs are submitted, and the error is raised once the running jobs have finished.
    """
    sorter = TopologicalSorter(
        {job: [dep for dep in job.needs if dep in jobs] for job in jobs}
    )
    sorter.prepare()
    ready: list[Job] = []
    running: dict[Future[R], Job] = {}
    results = {}
    with ThreadPoolExecutor(max_workers) as pool:
        while sorter.is_active():
            ready.extend(sorter.get_ready())
            while ready and len(running) < max_workers:
                job = ready.pop(0)
                running[pool.submit(inheritable_thread_target(spark)(action), job)] = (
                    job
                )
            for future in wait(running, return_when=FIRST_COMPLETED).done:
                job = running.pop(future)
                results[job] = future.result()
                sorter.done(job)
    return results


def finished_jobs(warehouse: Warehouse, day: date) -> set[str]:
    """Return the names of the jobs recorded as finished for a business date."""
    return {row.job for row in warehouse.read(FINISHED_JOBS, Days.only(day)).collect()}


class RunProgress:
    """Checkpoints the progress of one business date's run in the ``finished_jobs`` table."""

    def __init__(self, warehouse: Warehouse, day: date, *, resume: bool) -> None:
        """Load the checkpoint. Finished jobs are skipped if ``resume`` is set, and rerun otherwise."""
        self._warehouse = warehouse
        self._day = day
        self._resume = resume
        self._lock = threading.Lock()
        self._stored = finished_jobs(warehouse, day)
        self._finished = set(self._stored)

    def run[R](self, jobs: Sequence[Job], action: Callable[[Job], R]) -> dict[Job, R]:
        """Apply ``action`` to the pending jobs and checkpoint each one as it finishes.

        A job interrupted between its write and its checkpoint is rerun. This is idempotent because
        the write overwrites the same partitions.
        """

        def run_and_checkpoint(job: Job) -> R:
            result = action(job)
            self._finished.add(job.name)
            self._store()
            return result

        if not self._resume:
            self.forget(jobs)
        pending = [job for job in jobs if job.name not in self._finished]
        logger.info(
            "%s: %d jobs to run, %d finished before",
            self._day,
            len(pending),
            len(jobs) - len(pending),
        )
        return run_in_dependency_order(
            self._warehouse.spark, pending, run_and_checkpoint
        )

    def forget(self, jobs: Sequence[Job]) -> None:
        """Remove the jobs from the checkpoint so that they count as pending."""
        self._finished -= {job.name for job in jobs}
        self._store()

    def _store(self) -> None:
        """Persist the checkpoint if it changed. Jobs that finish during a write are batched into the next one."""
        with self._lock:
            finished_names = self._finished.copy()
            if finished_names != self._stored:
                checkpoint_df = create_small_df(
                    self._warehouse.spark,
                    [(name,) for name in finished_names],
                    "job string",
                )
                self._warehouse.write_snapshot(
                    FINISHED_JOBS, self._day, checkpoint_df.coalesce(1)
                )
                self._stored = finished_names


def validate_sources(sources: Sources, day: date) -> None:
    """Raise if a source does not match its declared schema or a snapshot source has no snapshot for ``day``."""
    map_concurrently(sources.spark, sources.check, ALL_SOURCES)
    map_concurrently(
        sources.spark, lambda table: sources.snapshot(table, day), SNAPSHOT_SOURCES
    )


def build(
    ctx: Run, jobs: Sequence[Job] = ALL_JOBS, *, resume: bool = False
) -> dict[Job, WriteResult]:
    """Validate the sources, then run the jobs and checkpoint each one as it finishes."""
    validate_sources(ctx.sources, ctx.date)
    is_full_build = set(jobs) == set(ALL_JOBS) and ctx.days == ALL_DAYS
    if is_full_build and not (resume and ctx.warehouse.has_day(INTAKE, ctx.date)):
        record_intake(ctx.sources, ctx.warehouse, ctx.date)
    return RunProgress(ctx.warehouse, ctx.date, resume=resume).run(
        jobs, replace(ctx, excerpts={}).execute
    )
