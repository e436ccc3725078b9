"""Helpers for creating a Spark session and submitting jobs to it.

The settings here only affect performance; jobs produce the same results in any session.
"""

import os
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Maximum number of independent jobs submitted to Spark concurrently.
CONCURRENT_JOBS = 8

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join keys even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A small result may still be written to many daily partitions, which benefits from many tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Parsing costs far more than opening a file, so even a few megabytes are worth splitting across all cores.
    "spark.sql.files.openCostInBytes": "1m",
    # Iterative jobs checkpoint every few steps; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A warehouse run compiles far more distinct stages than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # No job adds artifacts to its session, and artifact isolation slows down codegen for every stage.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Reference count and original value of each temporarily overridden setting, keyed by (session, setting).
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_conf_values: dict[tuple[SparkSession, str], str | None] = {}
_conf_lock = threading.Lock()


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def persistent_catalog_config(folder: str | None = None) -> dict[str, str]:
    """Return the settings for a new session with a persistent catalog.

    Tables are registered in Spark's configured Hive metastore or, given a local ``folder``, in an
    embedded Derby metastore there, which needs no server but supports only one process at a time.
    """
    settings = {"spark.sql.catalogImplementation": "hive"}
    if folder:
        metastore_path = os.path.join(os.path.abspath(folder), "metastore")
        settings["spark.hadoop.javax.jdo.option.ConnectionURL"] = (
            f"jdbc:derby:{metastore_path};create=true"
        )
    return settings


@contextmanager
def holding(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting, restoring it when the last thread using it exits its ``with`` block."""
    key = spark, setting
    with _conf_lock:
        if not _conf_ref_counts[key]:
            _original_conf_values[key] = spark.conf.get(setting, None)
            spark.conf.set(setting, value)
        _conf_ref_counts[key] += 1
    try:
        yield
    finally:
        with _conf_lock:
            _conf_ref_counts[key] -= 1
            if not _conf_ref_counts[key]:
                del _conf_ref_counts[key]
                if (original_value := _original_conf_values.pop(key)) is None:
                    spark.conf.unset(setting)
                else:
                    spark.conf.set(setting, original_value)


def map_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply a function that runs Spark jobs to each item in a thread pool, returning results in input order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows of metadata, using Arrow so that no Python worker is needed."""
    schema = StructType.fromDDL(schema_ddl)
    data = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pyarrow.table(data), schema)
