"""Shared test helpers for locating sample data, building small tables and comparing results with reference SQL."""

import json
import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.registry import get_sql
from tillhouse.session import build_session, create_small_df
from tillhouse.sources.schemas import ALL_SOURCES
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory under ``TEST_DATA_DIR`` for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_local_session(warehouse_dir: Path) -> SparkSession:
    """Create a local SparkSession that retries a failed task once.

    The session time zone deliberately differs from the shop's, because results must not depend on it.
    """
    spark = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            # Test queries are tiny, so the optimising JIT compiler (C2) would cost more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(warehouse_dir),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session configs for the duration of a ``with`` block."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of queries run in a ``with`` block. The yielded list is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    plans: list[str] = []
    first_id = get_latest_execution_id() + 1
    yield plans
    executions = map(
        status_store.execution, range(first_id, get_latest_execution_id() + 1)
    )
    plans.extend(
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    )


def count_table_scans(table: Table, plans: Iterable[str]) -> int:
    """Count the scans of a warehouse table in plans captured by :func:`executed_plans`."""
    final_plans = (plan.partition("== Initial Plan ==")[0] for plan in plans)
    return sum(
        len(re.findall(rf"Scan \w+ \S+\.{table.name} \(", final_plan))
        for final_plan in final_plans
    )


def write_sources(source_dir: Path, tables: Mapping[Table, Sequence[dict]]) -> str:
    """Write all raw tables to a directory. Omitted tables are empty and omitted columns are null."""
    for table in ALL_SOURCES:
        write_parquet_file(
            source_dir / f"{table.name}.parquet", table, tables.get(table, ())
        )
    return str(source_dir)


def write_parquet_file(path: Path, table: Table, rows: Sequence[dict]) -> Path:
    """Write rows of a raw table to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(table.columns))
    pyarrow.parquet.write_table(pyarrow.Table.from_pylist(list(rows), schema), path)
    return path


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame from a DDL schema string and rows."""
    return create_small_df(spark, list(rows), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def to_epoch_millis(shop_time: datetime | str) -> int:
    """Convert shop local time (UTC+8) to epoch milliseconds, as used in the log."""
    local_time = (
        datetime.fromisoformat(shop_time) if isinstance(shop_time, str) else shop_time
    )
    return (local_time - datetime(1970, 1, 1, 8)) // timedelta(milliseconds=1)


def log_row(
    ts: int | str,
    loaded: str = "20250625",
    sid: str = "s",
    mid: str = "d",
    **page: object,
) -> dict:
    """Build a synthetic page view log row. ``ts`` is either a shop local time string or epoch milliseconds."""
    millis = to_epoch_millis(ts) if isinstance(ts, str) else ts
    event = {
        "common": {"sid": sid, "mid": mid, "ch": "web"},
        "page": {"page_id": "home", **page},
        "ts": millis,
    }
    return {"log": json.dumps(event), "ds": loaded}


def list_files_by_partition(
    warehouse: Warehouse, table: Table
) -> dict[str | None, set[str]]:
    """Return the data file names in each ``ds`` partition. Rewriting a partition changes its file names."""
    partition_dirs = Path(urlparse(warehouse.path(table)).path).glob("ds=*")
    files = {
        path.name.removeprefix("ds="): {file.name for file in path.rglob("part-*")}
        for path in partition_dirs
    }
    return {ds if ds[0].isdigit() else None: names for ds, names in files.items()}


def run_sql(statement: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a statement in DuckDB over the raw tables in ``source_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in ALL_SOURCES:
            conn.read_parquet(f"{source_dir}/{table.name}.parquet").create_view(
                table.name
            )
        result = conn.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, name: str, source_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the named query's reference SQL, ignoring row order."""
    columns, expected = run_sql(get_sql(name), source_dir)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def fetch_sql_rows(
    name: str, source_dir: str, projection: str = "*", rest: str = ""
) -> list[tuple]:
    """Select rows from one of the library's named SQL statements, such as ``page_views``."""
    return run_sql(f"SELECT {projection} FROM ({get_sql(name)}) {rest}", source_dir)[1]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs hold the same multiset of rows, comparing floats with a small tolerance."""
    actual_counts = Counter(map(_normalize_value, actual))
    expected_counts = Counter(map(_normalize_value, expected))
    extra, missing = (
        sorted(rows.elements(), key=_non_float_sort_key)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    is_close = len(extra) == len(missing) and all(
        map(_rows_almost_equal, extra, missing)
    )
    assert (
        is_close
    ), f"{len(extra)} unexpected rows, as {extra[:3]}; {len(missing)} missing, as {missing[:3]}"


def _normalize_value(value: object) -> object:
    if isinstance(value, Mapping):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _rows_almost_equal(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )
