import pytest

from tests.support import list_files_by_partition, collect_sorted_rows
from tillhouse.loads.takeover import repair
from tillhouse.storage.table import Table

FACTS = Table("facts", "id bigint, text string, date_id string, ds string", key=("id",))
MONDAY, TUESDAY = "2025-06-23", "2025-06-24"


def test_retrying_interrupted_repair_deduplicates_rows_into_correct_partitions(
    spark, warehouse, monkeypatch
):
    def fail(*_):
        raise OSError("made up for the test")

    table_name = f"{warehouse.namespace}.facts"
    spark.sql(
        f"CREATE TABLE {table_name} (date_id string, id bigint, text string, ds string) USING orc PARTITIONED BY (ds)"
    )
    rows = [(MONDAY, 1, "a", "20250623")] * 2 + [
        (MONDAY, 2, "b", "20250624"),
        (TUESDAY, 3, "a", "20250624"),
    ]
    spark.sql(
        f"INSERT INTO {table_name} VALUES {', '.join(map(str, [*rows, (TUESDAY, 3, 'newer', TUESDAY)]))}"
    )

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(warehouse, "retire", fail)
        repair(warehouse, FACTS)
    repair(warehouse, FACTS)
    files = list_files_by_partition(warehouse, FACTS)
    repair(warehouse, FACTS)

    assert collect_sorted_rows(spark.table(table_name), "id", "text", "ds") == [
        (1, "a", MONDAY),
        (2, "b", MONDAY),
        (3, "newer", TUESDAY),
    ]
    assert warehouse.days(FACTS) == {MONDAY, TUESDAY}
    assert list_files_by_partition(warehouse, FACTS) == files
