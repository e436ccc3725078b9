import os
import subprocess
import sys
from pathlib import Path

import pytest

import tillhouse
from tests.support import assert_matches_sql
from tillhouse.cli import main
from tillhouse.registry import all_queries
from tillhouse.storage.scratch import unique_name


@pytest.fixture
def namespace():
    return unique_name()


@pytest.fixture
def place(spark, tmp_path, namespace):
    return ["--warehouse", str(tmp_path / "warehouse"), "--namespace", namespace]


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


def test_build_from_landed_sources_runs_selected_jobs_and_resumes(
    spark, odd_dir, place, namespace, capsys
):
    build_args = [
        "build",
        "--landed",
        *place,
        "--format",
        "orc",
        "--date",
        "20250625",
        "--loaded-by",
        "2025-06-26",
    ]
    main(["land", "--sources", odd_dir, *place])
    main([*build_args, "--job", "dwd_cart_add"])
    capsys.readouterr()
    main(
        [
            *build_args,
            "--job",
            "dwd_cart_add",
            "--job",
            "dws_user_cart_add_1d",
            "--resume",
        ]
    )

    summary_df = spark.table(f"{namespace}.dws_user_cart_add_1d")
    assert "dwd_cart_add" not in capsys.readouterr().out
    assert all(path.endswith(".orc") for path in summary_df.inputFiles())
    assert_matches_sql(summary_df, "dws_user_cart_add_1d", odd_dir)


def test_audit_fails_and_reports_only_stale_tables(odd_dir, place, capsys):
    main(
        [
            "build",
            "--sources",
            odd_dir,
            *place,
            "--date",
            "20250626",
            "--job",
            "dwd_cart_add",
        ]
    )
    capsys.readouterr()
    with pytest.raises(SystemExit):
        main(["audit", "--sources", odd_dir, *place])
    reported_tables = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert "dws_user_cart_add_1d" in reported_tables
    assert "dwd_cart_add" not in reported_tables


def test_stream_processes_single_file_source(spark, odd_dir, place, namespace):
    main(["stream", "sessions", "--sources", odd_dir, *place])
    assert_matches_sql(
        spark.table(f"{namespace}.live_session"), "stream_session_summary", odd_dir
    )


def test_query_reads_page_views_from_built_warehouse(
    spark, odd_dir, empty_dir, tmp_path, place
):
    main(
        [
            "build",
            "--sources",
            odd_dir,
            *place,
            "--date",
            "20250626",
            "--job",
            "dwd_page_view",
        ]
    )
    main(
        [
            "query",
            "rolling_active_users",
            "--sources",
            empty_dir,
            *place,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), "rolling_active_users", odd_dir
    )


@pytest.mark.slow
def test_metastore_persists_tables_across_processes(
    odd_dir, tmp_path, place, namespace
):
    def run_cli(*args):
        command = [
            sys.executable,
            "-m",
            "tillhouse",
            *args,
            "--metastore",
            str(tmp_path / "catalog"),
        ]
        env = os.environ | {"PYTHONPATH": str(Path(tillhouse.__file__).parents[1])}
        return subprocess.run(
            command,
            cwd=tmp_path,
            env=env,
            check=True,
            stdout=subprocess.PIPE,
            text=True,
        )

    for day in ("20250624", "20250625"):
        run_cli(
            "build",
            "--sources",
            odd_dir,
            *place,
            "--date",
            day,
            "--job",
            "dim_province",
        )
    summary_expr = "concat(count(*), ' rows in ', count(DISTINCT ds), ' days')"
    assert (
        "10 rows in 2 days"
        in run_cli("sql", f"SELECT {summary_expr} FROM {namespace}.dim_province").stdout
    )


def test_query_stores_table_and_compaction_preserves_rows(
    spark, odd_dir, place, namespace
):
    main(["query", "dwd_cart_add", "--sources", odd_dir, *place, "--store"])
    main(["compact", "dwd_cart_add", *place, "--date", "20250625"])
    main(["repair", "dwd_cart_add", *place])
    assert_matches_sql(
        spark.table(f"{namespace}.dwd_cart_add"), "dwd_cart_add", odd_dir
    )


def test_query_accepts_date_parameter_and_writes_full_result(spark, odd_dir, tmp_path):
    main(
        [
            "query",
            "dwd_cart_add",
            "day=20250624",
            "--sources",
            odd_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert {
        row.ds for row in spark.read.parquet(str(tmp_path / "result")).collect()
    } == {"2025-06-24"}


def test_rejects_unsupported_date_format(odd_dir, place):
    with pytest.raises(SystemExit):
        main(["build", "--sources", odd_dir, *place, "--date", "2025/06/25"])
