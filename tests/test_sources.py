from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    list_files_by_partition,
    create_df,
    collect_sorted_rows,
    write_parquet_file,
)
from tillhouse.days import Days
from tillhouse.quality.log_validation import ACCEPTED, QUARANTINE, validate, with_status
from tillhouse.sources import applog, schemas
from tillhouse.sources.intake import find_late_loads, record_intake
from tillhouse.sources.landing import LandedSources, land, get_landing_table
from tillhouse.sources.reader import FileSources
from tillhouse.storage.table import SchemaMismatch

# All log lines in this module, valid or malformed, are synthetic test data.
VALID_LOG_LINE = '{"common":{"mid":"d","sid":"s"},"page":{"page_id":"home"},"ts":0}'


def create_log_df(spark, lines):
    return create_df(
        spark, "log string, ds string", [(line, "2025-06-25") for line in lines]
    )


def test_assigns_first_matching_status_to_each_line(spark):
    malformed = [
        None,
        "",
        "null",
        "5",
        f"[{VALID_LOG_LINE}]",
        VALID_LOG_LINE[:-1],
        VALID_LOG_LINE + "}",
        VALID_LOG_LINE + " x",
        f"{VALID_LOG_LINE},{VALID_LOG_LINE}",
    ]
    malformed += [
        VALID_LOG_LINE.replace('"', "'"),
        VALID_LOG_LINE.replace('"d"', "d"),
        VALID_LOG_LINE.replace(":0", ":NaN"),
    ]
    malformed += [
        VALID_LOG_LINE + '],"x":[1',
        VALID_LOG_LINE + '],"closed":true} junk',
        VALID_LOG_LINE + ',{"ts":""}]}',
        '1],"items":[' + VALID_LOG_LINE,
    ]
    expected = dict.fromkeys(malformed, "malformed") | {
        "{}": "no_page",
        '{"page":"home","ts":0}': "no_page",
        '{"page":{}}': "bad_ts",
        VALID_LOG_LINE.replace(":0", ":0.5"): "bad_ts",
        '{"common":"none","page":{},"ts":"0"}': "no_session",
        '{"common":"x","page":{"page_id":"home"},"ts":1,"a":1,"a":2}': "no_session",
        VALID_LOG_LINE.replace('"s"', "null"): "no_session",
        f" {VALID_LOG_LINE}\n": "ok",
        VALID_LOG_LINE.replace('"ts"', '"extra":[{"page":1}], "ts"'): "ok",
    }
    assert (
        dict(
            with_status(create_log_df(spark, expected))
            .select("log", "status")
            .collect()
        )
        == expected
    )


def test_invalid_number_nulls_only_its_own_column(spark):
    line = '{"ts":"1750867199999","page":{"during_time":"n/a","refer_id":7},"common":{"uid":"42","ba":"\\u5c9a"}}'
    views_df = applog.page_views(create_log_df(spark, [line]))
    assert collect_sorted_rows(
        views_df, "during_time", "refer_id", "user_id", "brand", "view_time"
    ) == [(None, 7, 42, "岚", "2025-06-25 23:59:59")]


def test_prefilter_keeps_lines_with_unicode_escaped_keyword(spark):
    log_df = create_log_df(
        spark,
        [
            VALID_LOG_LINE,
            VALID_LOG_LINE.replace("home", "cart"),
            VALID_LOG_LINE.replace("home", "c\\u0061rt"),
        ],
    )
    assert collect_sorted_rows(
        applog.page_views(applog.prefilter_lines(log_df, ["cart"])), "page_id"
    ) == [("cart",), ("cart",)]


def test_revalidating_corrected_day_clears_quarantine(spark, warehouse):
    validate(create_log_df(spark, [VALID_LOG_LINE, VALID_LOG_LINE, "oops"]), warehouse)
    assert collect_sorted_rows(warehouse.read(QUARANTINE), "log", "status") == [
        ("oops", "malformed")
    ]
    validate(create_log_df(spark, [VALID_LOG_LINE] * 3), warehouse)
    assert collect_sorted_rows(warehouse.read(QUARANTINE)) == []
    assert (
        collect_sorted_rows(warehouse.read(ACCEPTED), "log") == [(VALID_LOG_LINE,)] * 3
    )
    validate(create_log_df(spark, ["oops"]), warehouse)
    assert collect_sorted_rows(warehouse.read(ACCEPTED)) == []


def test_as_of_date_excludes_later_loads(spark, odd_dir):
    as_of_sources = (
        FileSources(spark, odd_dir)
        .loaded_by(date(2025, 6, 24))
        .loaded_by(date(2025, 6, 26))
    )
    assert as_of_sources.load_days([schemas.LOG], Days.since(date(2025, 6, 23))) == [
        date(2025, 6, 23),
        date(2025, 6, 24),
    ]


def test_reads_source_partitioned_by_load_date(spark, tmp_path):
    create_log_df(spark, [VALID_LOG_LINE]).withColumn(
        "ds", F.lit("20250625")
    ).write.partitionBy("ds").parquet(f"{tmp_path}/ods_log.parquet")
    sources = FileSources(spark, str(tmp_path))
    sources.check(schemas.LOG)
    assert collect_sorted_rows(
        sources.read(schemas.LOG, Days.only(date(2025, 6, 25)))
    ) == [(VALID_LOG_LINE, "2025-06-25")]


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        (["ds"], "log should be string but is absent"),
        (["1 AS log", "ds"], "log should be string but is int"),
        (["log", "ds", "ds AS extra"], "extra should be absent but is string"),
    ],
)
def test_rejects_source_with_schema_mismatch(spark, tmp_path, columns, complaint):
    create_log_df(spark, [VALID_LOG_LINE]).selectExpr(*columns).write.parquet(
        f"{tmp_path}/ods_log.parquet"
    )
    with pytest.raises(SchemaMismatch, match=complaint):
        FileSources(spark, str(tmp_path)).check(schemas.LOG)
    with pytest.raises(SchemaMismatch, match=complaint):
        FileSources(spark, str(tmp_path)).stream(schemas.LOG)


def test_reads_empty_directory_and_rejects_conflicting_file_schemas(spark, tmp_path):
    (tmp_path / "ods_log.parquet").mkdir()
    assert FileSources(spark, str(tmp_path)).read(schemas.LOG).count() == 0
    for column in ("log", "1 AS log"):
        create_log_df(spark, [VALID_LOG_LINE]).selectExpr(column, "ds").write.mode(
            "append"
        ).parquet(f"{tmp_path}/ods_log.parquet")
    with pytest.raises(SchemaMismatch, match="disagree"):
        FileSources(spark, str(tmp_path)).read(schemas.LOG)


def test_landing_preserves_values_and_rewrites_only_requested_partition(
    spark, odd_dir, warehouse
):
    sources = FileSources(spark, odd_dir)
    log_table = get_landing_table(schemas.LOG)
    land(sources, warehouse)
    before = list_files_by_partition(warehouse, log_table)
    land(sources, warehouse, Days.only(date(2025, 6, 25)))
    after = list_files_by_partition(warehouse, log_table)

    assert [day for day in before if before[day] != after[day]] == ["2025-06-25"]
    assert all(name.endswith(".snappy.orc") for name in after["2025-06-25"])
    for table in schemas.ALL_SOURCES:
        assert_same_rows(
            LandedSources(warehouse).read(table).collect(),
            sources.read(table).collect(),
        )


def test_detects_late_arriving_file_in_partition_by_name(spark, tmp_path, warehouse):
    def write_log_file(day, name):
        path = tmp_path / "ods_log.parquet" / f"ds=202506{day}" / name
        write_parquet_file(
            path, replace(schemas.LOG, columns="log string"), [{"log": VALID_LOG_LINE}]
        )

    def record_and_find_late_loads(day):
        record_intake(FileSources(spark, str(tmp_path)).loaded_by(day), warehouse, day)
        return {
            table: days
            for table, days in find_late_loads(warehouse, day).items()
            if days
        }

    for table in schemas.ALL_SOURCES:
        (tmp_path / f"{table.name}.parquet").mkdir()
    for day in (20, 21, 25):
        write_log_file(day, "first")
    assert record_and_find_late_loads(date(2025, 6, 24)) == {}
    write_log_file(20, "second")
    assert record_and_find_late_loads(date(2025, 6, 25)) == {
        schemas.LOG: [date(2025, 6, 20)]
    }
    assert FileSources(spark, str(tmp_path)).load_marks(schemas.LOG).inputFiles() == []
