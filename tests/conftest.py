from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_shop import generate_edge_case_tables
from tests.support import create_local_session, write_sources
from tillhouse.storage.scratch import drop_scratch
from tillhouse.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_local_session(tmp_path_factory.mktemp("catalog"))
    yield session
    drop_scratch(session)
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small raw tables with many nulls, ties, duplicates and late-arriving rows."""
    return write_sources(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def sparse_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Like ``odd_dir``, but with fewer rows and more nulls so that entire groups are missing or null."""
    tables = {
        table: rows[::3]
        for table, rows in generate_edge_case_tables(seed=2, null_share=0.5).items()
    }
    return write_sources(tmp_path_factory.mktemp("sparse"), tables)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of empty raw tables."""
    return write_sources(tmp_path_factory.mktemp("empty"), {})
