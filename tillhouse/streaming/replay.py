"""Replay historical data through a streaming job, simulating incremental arrival."""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import batched

from pyspark.sql.streaming import DataStreamWriter

from tillhouse.algorithms.joins import repartition_for_explode
from tillhouse.days import Days
from tillhouse.sources.reader import FileSources, Sources
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse

# A streaming job returns an unstarted writer so that the caller can choose the trigger.
StreamingJob = Callable[[FileSources, Warehouse], DataStreamWriter]

# An in-place replay lists up to this many files or partition directories per table and restarts after half of them.
_MAX_DIRECTORY_ENTRIES = 200
_MAX_REPLAY_BATCHES = 3


def process_available(
    job: StreamingJob, sources: FileSources, warehouse: Warehouse
) -> None:
    """Resume a job from its checkpoint, process all available files, and stop."""
    job(sources, warehouse).trigger(availableNow=True).start().awaitTermination()
    warehouse.refresh()


def replay(job: StreamingJob, sources: Sources, tables: Sequence[Table]) -> Warehouse:
    """Run a job over all rows of ``tables``, restarting between batches, and return the output warehouse.

    Directories of files are streamed in place. Spark cannot stream a catalog table or split one file
    across batches, so those sources are copied to a staging directory a few load dates at a time.
    """
    warehouse = Warehouse.scratch(sources.spark)
    for available_sources in _get_in_place_sources(
        sources, tables
    ) or _stage_source_batches(sources, tables, f"{warehouse.location}/inbox"):
        process_available(job, available_sources, warehouse)
    return warehouse


def _get_in_place_sources(
    sources: Sources, tables: Sequence[Table]
) -> list[FileSources]:
    if not isinstance(sources, FileSources):
        return []
    entries = {
        table: names
        for table in tables
        if len(names := sources.entries(table, _MAX_DIRECTORY_ENTRIES) or []) > 1
    }
    initial_entries = {
        table: names[: len(names) // 2] for table, names in entries.items()
    }
    return [sources.streaming_only(initial_entries), sources] if initial_entries else []


def _stage_source_batches(
    sources: Sources, tables: Sequence[Table], staging_dir: str
) -> Iterator[FileSources]:
    staged_sources = FileSources(sources.spark, staging_dir)
    days = sources.load_days(tables)
    for batch_days in list(
        batched(days, max(1, math.ceil(len(days) / _MAX_REPLAY_BATCHES)))
    ) or [(None,)]:
        for table in tables:
            staged_sources.deliver(
                table,
                repartition_for_explode(
                    sources.read(table, Days(batch_days[0], batch_days[-1])), "ds"
                ),
            )
        yield staged_sources
