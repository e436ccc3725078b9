"""Scratch storage for intermediate results, kept in the cluster's shared folder to survive executor loss."""

import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from itertools import islice
from pathlib import Path
from typing import Any

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.days import DaySet
from tillhouse.session import holding

# Writes a DataFrame to storage, partitioned by any given columns, and returns it read back from there.
Stage = Callable[..., DataFrame]

# Scratch folders created by this process, keyed by name. Cleanup must never delete anything else.
_scratch_folders: dict[str, str] = {}

# Spark contexts whose executors have already received this package.
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A single row can be megabytes in size, so Parquet must check its buffer sizes starting from the first row.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}
_FAST_ZSTD_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where that is unset, a session on a single machine gets a temporary folder. On a cluster no
    local folder will do, so the setting is required.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="tillhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_name() -> str:
    """Generate a folder or namespace name that is unique across runs."""
    return f"tillhouse_{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> tuple[str, str]:
    """Create a subfolder of the shared folder and return its name and path. It persists until :func:`drop_scratch`."""
    name = unique_name()
    _scratch_folders[name] = f"{get_shared_folder(spark)}/{name}"
    ensure_folder(spark, _scratch_folders[name])
    return name, _scratch_folders[name]


def drop_scratch(spark: SparkSession) -> None:
    """Delete the scratch folders and warehouses created by this process. Call after their results are consumed."""
    while _scratch_folders:
        name, folder = _scratch_folders.popitem()
        spark.sql(f"DROP NAMESPACE IF EXISTS {name} CASCADE")
        fs, path = _get_fs_and_path(spark, folder)
        fs.delete(path, True)


def ship_package(spark: SparkSession) -> None:
    """Ship this package via the shared folder, once per context, so executors can import it without installing it."""
    sc = spark.sparkContext
    if sc not in _shipped_contexts:
        package_dir = Path(__file__).parents[1]
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        fs, path = _get_fs_and_path(
            spark, f"{get_shared_folder(spark)}/{unique_name()}.zip"
        )
        with closing(fs.create(path)) as stream:
            stream.write(zip_buffer.getvalue())
        sc.addPyFile(fs.makeQualified(path).toString())
        _shipped_contexts.add(sc)


def ensure_folder(spark: SparkSession, folder: str) -> bool:
    """Create a folder on any Hadoop-compatible file system and return whether it already existed."""
    fs, path = _get_fs_and_path(spark, folder)
    existed = fs.exists(path)
    fs.mkdirs(path)
    return existed


def get_qualified_uri(spark: SparkSession, folder: str) -> str:
    """Return a folder's fully qualified URI, for libraries that do not know Spark's default file system."""
    fs, path = _get_fs_and_path(spark, folder)
    return fs.makeQualified(path).toUri().toASCIIString()


def list_entries(spark: SparkSession, folder: str, limit: int) -> list[str] | None:
    """List up to ``limit`` names in a folder, skipping those Spark treats as hidden. Return ``None`` for a file."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.getFileStatus(path).isDirectory():
        return None
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(
        islice((name for name in names if not name.startswith(("_", "."))), limit)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for reuse by multiple consumers or by the next step of an iteration."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df), observation.get


def materialize_with_days(rows: DataFrame) -> tuple[DataFrame, DaySet]:
    """Like :func:`materialize`, but also return the distinct ``ds`` values."""
    rows, metrics = materialize_with_metrics(rows, days=F.collect_set(F.struct("ds")))
    return rows, frozenset(day for (day,) in metrics["days"])


def materialize_as_files(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet files so that Spark gets accurate size statistics.

    A checkpoint inherits the size estimate of its source plan, which for a join is the product of its
    input sizes. In an iterative self-join, that estimate quickly grows to millions of digits.
    """
    _, folder = create_scratch_folder(rows.sparkSession)
    return store(rows, f"{folder}/rows")


def store(rows: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write a DataFrame as Parquet to a folder that must not exist yet, and read it back.

    Upstream shuffle files are no longer needed after the write, so they are cleaned up immediately.
    """
    with holding(rows.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
        rows.write.options(**LARGE_ROW_OPTIONS, **_FAST_ZSTD_OPTIONS).parquet(
            folder, partitionBy=list(partition_by) or None
        )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like :func:`materialize_as_files` whose files are deleted when the ``with`` block exits."""
    name, folder = create_scratch_folder(spark)
    try:
        yield lambda rows, *partition_by: store(
            rows, f"{folder}/{unique_name()}", *partition_by
        )
    finally:
        fs, path = _get_fs_and_path(spark, _scratch_folders.pop(name))
        fs.delete(path, True)


def _get_fs_and_path(spark: SparkSession, folder: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` through the JVM gateway, as PySpark has no public API for them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
