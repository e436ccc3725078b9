"""Test sources stored as separate catalog tables, with every column typed as string."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql
from tillhouse.days import DEFAULT_BUSINESS_DATE
from tillhouse.plans import dim, dwd
from tillhouse.plans.job import Run
from tillhouse.session import map_concurrently
from tillhouse.sources.catalog import SOURCE_PARTS, CatalogSources
from tillhouse.sources.schemas import ALL_SOURCES, LOG, filter_by_kind
from tillhouse.storage.table import SchemaMismatch
from tillhouse.storage.warehouse import Warehouse


@pytest.fixture(scope="module")
def namespace(spark, odd_dir):
    """Save the edge-case tables to a scratch namespace, split by ``kind``, with a non-default log table name."""
    scratch_namespace = Warehouse.scratch(spark).namespace
    tables = {}
    for table in ALL_SOURCES:
        df = spark.read.parquet(f"{odd_dir}/{table.name}.parquet")
        df = df.select(*(F.col(column).cast("string") for column in df.columns))
        if table not in SOURCE_PARTS:
            tables["app_log" if table is LOG else table.name] = df
        for part in SOURCE_PARTS.get(table, ()):
            column_mapping = {
                canonical_name: source_name
                for source_name, canonical_name in part.renamed.items()
            }
            tables[part.table] = (
                filter_by_kind(df, part.kind)
                .drop("kind")
                .withColumnsRenamed(column_mapping)
            )
    map_concurrently(
        spark,
        lambda table: tables[table].write.saveAsTable(f"{scratch_namespace}.{table}"),
        tables,
    )
    return scratch_namespace


@pytest.mark.parametrize(
    "job",
    [*dim.JOBS, dwd.FAVOR_ADD, dwd.CART_SNAPSHOT, dwd.PAY_DETAIL, dwd.PAGE_VIEW],
    ids=lambda job: job.name,
)
def test_jobs_produce_same_rows_from_catalog_and_file_sources(
    spark, namespace, odd_dir, warehouse, job
):
    sources = CatalogSources(spark, namespace, {"ods_log": "app_log"})
    Run(sources, warehouse, DEFAULT_BUSINESS_DATE, from_sources=True).execute(job)
    assert_matches_sql(warehouse.published(job.table), job.name, odd_dir)


def test_missing_table_error_includes_table_name(spark, namespace):
    with pytest.raises(SchemaMismatch, match="ods_log"):
        CatalogSources(spark, namespace).check(LOG)
