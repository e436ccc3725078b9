import pytest

from tests.support import collect_sorted_rows
from tillhouse.days import DEFAULT_BUSINESS_DATE
from tillhouse.plans import dwd
from tillhouse.plans.job import Grain, Run
from tillhouse.plans.runner import ALL_JOBS, run_in_dependency_order, with_upstream
from tillhouse.quality.layer_audit import audit
from tillhouse.sources.reader import FileSources


@pytest.mark.slow
def test_audit_detects_missing_partition_in_every_daily_table(
    spark, odd_dir, warehouse
):
    def get_mismatched_partitions():
        return collect_sorted_rows(
            audit(sources, warehouse)
            .filter("NOT agrees")
            .select("table_name", "ds")
            .distinct()
        )

    sources = FileSources(spark, odd_dir)
    jobs = [dwd.TRADE_FLOW, *(job for job in ALL_JOBS if job.grain is Grain.DAILY)]
    run_in_dependency_order(
        spark,
        with_upstream(jobs),
        Run(sources, warehouse, DEFAULT_BUSINESS_DATE).execute,
    )
    assert get_mismatched_partitions() == []
    for job in jobs:
        warehouse.clear(job.table, ["2025-06-24"])
    assert get_mismatched_partitions() == sorted(
        (job.name, "2025-06-24") for job in jobs
    )
