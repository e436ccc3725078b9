"""The command line: land sources, build and advance a warehouse, run streams and one-off queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.days import Days, parse_date
from tillhouse.loads.nightly import summarize_nightly_load, run_nightly_load
from tillhouse.loads.takeover import repair
from tillhouse.plans import dwd
from tillhouse.plans.job import Run
from tillhouse.plans.runner import ALL_JOBS, build, get_jobs_by_name
from tillhouse.plans.runs import summarize_run
from tillhouse.quality.layer_audit import audit
from tillhouse.registry import all_queries
from tillhouse.session import build_session, persistent_catalog_config
from tillhouse.sources.built import MaterializedSources
from tillhouse.sources.catalog import CatalogSources
from tillhouse.sources.landing import LandedSources, land
from tillhouse.sources.reader import FileSources, Sources
from tillhouse.storage.compaction import compact_up_to
from tillhouse.storage.scratch import drop_scratch
from tillhouse.storage.warehouse import FILE_FORMATS, Warehouse
from tillhouse.streaming import orders, page_views, traffic
from tillhouse.streaming.replay import StreamingJob, process_available

STREAMING_JOBS: dict[str, StreamingJob] = {
    "page-views": page_views.load_page_views,
    "distinct-page-views": page_views.load_distinct_page_views,
    "channel-hours": traffic.track_channel_hours,
    "sessions": traffic.track_sessions,
    "order-payments": orders.match_payments,
    "province-orders": orders.track_province_orders,
}

# Fact tables that have a primary key and whose partition value is their date_id.
REPAIRABLE_JOBS = [
    job.name for job in (dwd.ORDER_DETAIL, dwd.FAVOR_ADD, dwd.CART_ADD, dwd.COUPON_USED)
]

MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.action(options)


def _cmd_list(_: argparse.Namespace) -> None:
    for name, query_fn in all_queries().items():
        print(f"{name:36} {inspect.getdoc(query_fn).splitlines()[0]}")


def _cmd_land(options: argparse.Namespace) -> None:
    land(*_open(options), Days.one_or_all(options.day))


def _build(options: argparse.Namespace) -> None:
    sources, warehouse = _open(options)
    sources_as_of = sources.loaded_by(options.loaded_by or options.date)
    context = Run(sources_as_of, warehouse, options.date, Days.one_or_all(options.day))
    job_results = build(
        context,
        get_jobs_by_name(options.job) if options.job else ALL_JOBS,
        resume=options.resume,
    )
    _show(summarize_run(warehouse.spark, job_results))


def _cmd_nightly(options: argparse.Namespace) -> None:
    sources, warehouse = _open(options)
    refreshed = summarize_nightly_load(
        warehouse.spark, run_nightly_load(sources, warehouse, options.date)
    )
    _show(refreshed.groupBy("job").count().toDF("job", "refreshed_days").orderBy("job"))


def _cmd_audit(options: argparse.Namespace) -> None:
    mismatches = (
        audit(*_open(options))
        .filter("NOT agrees")
        .drop("agrees")
        .orderBy("table_name", "ds")
        .collect()
    )
    for row in mismatches:
        print(
            f"{row.table_name} {row.ds}: {row.measure} is {row.stored_total}, but {row.source_total} in the source"
        )
    if mismatches:
        raise SystemExit(1)


def _cmd_compact(options: argparse.Namespace) -> None:
    warehouse = Warehouse(
        _get_session(options), options.namespace, options.warehouse, options.format
    )
    (job,) = get_jobs_by_name([options.table])
    _show(
        compact_up_to(
            warehouse, job.table, options.date, options.file_mb * 2**20
        ).orderBy("ds")
    )


def _cmd_repair(options: argparse.Namespace) -> None:
    (job,) = get_jobs_by_name([options.table])
    repair(
        Warehouse(
            _get_session(options), options.namespace, options.warehouse, options.format
        ),
        job.table,
    )


def _cmd_stream(options: argparse.Namespace) -> None:
    job = STREAMING_JOBS[options.name]
    if options.every:
        job(*_open(options)).trigger(
            processingTime=options.every
        ).start().awaitTermination()
    else:
        process_available(job, *_open(options))


def _cmd_query(options: argparse.Namespace) -> None:
    sources, warehouse = _open(options)
    query_fn = all_queries()[options.name]
    kwargs = dict(options.dates)
    if options.store:
        if not warehouse or not {"warehouse", "options"} & set(
            inspect.signature(query_fn).parameters
        ):
            raise SystemExit(
                "--store needs --warehouse and a query that works with tables"
            )
        kwargs["warehouse"] = warehouse
    elif warehouse:
        sources = MaterializedSources(sources, warehouse)
    try:
        result = query_fn(sources.spark, sources, **kwargs)
        if options.output:
            result.write.parquet(options.output)
        else:
            _show(result)
    finally:
        drop_scratch(sources.spark)


def _cmd_sql(options: argparse.Namespace) -> None:
    _show(_get_session(options).sql(options.statement))


def _get_session(options: argparse.Namespace) -> SparkSession:
    return build_session(
        overrides=(
            None
            if options.metastore is None
            else persistent_catalog_config(options.metastore)
        )
    )


def _open(options: argparse.Namespace) -> tuple[Sources, Warehouse | None]:
    spark = _get_session(options)
    warehouse = options.warehouse and Warehouse(
        spark, options.namespace, options.warehouse, options.format
    )
    if options.sources:
        return FileSources(spark, options.sources), warehouse
    if options.source_namespace:
        return (
            CatalogSources(spark, options.source_namespace, dict(options.source_table)),
            warehouse,
        )
    if not warehouse:
        raise SystemExit("--landed needs --warehouse")
    return LandedSources(warehouse), warehouse


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        subparser.add_argument(
            "--metastore",
            nargs="?",
            const="",
            metavar="FOLDER",
            help="keep the catalog in Spark's Hive metastore, or in an embedded one in this folder",
        )
        return subparser

    add_command("list", _cmd_list, "name and describe every query")

    land_cmd = add_command(
        "land", _cmd_land, "store the raw sources as day-partitioned ORC tables"
    )
    _add_location_args(land_cmd, any_sources=False)
    land_cmd.add_argument("--day", type=parse_date, help="land only this load day")

    build_cmd = add_command(
        "build",
        _build,
        "build the warehouse, or some of its tables, for a business date",
    )
    _add_location_args(build_cmd, any_sources=True)
    build_cmd.add_argument(
        "--date",
        type=parse_date,
        required=True,
        help="business date, yyyy-MM-dd or yyyyMMdd",
    )
    build_cmd.add_argument(
        "--loaded-by",
        type=parse_date,
        help="last load day to use (default: the business date)",
    )
    build_cmd.add_argument(
        "--job",
        action="append",
        help="run only this job, on the stored tables; may be repeated",
    )
    build_cmd.add_argument(
        "--day", type=parse_date, help="let daily jobs redo only this day"
    )
    build_cmd.add_argument(
        "--resume",
        action="store_true",
        help="skip the jobs that have finished for this date",
    )

    nightly_cmd = add_command(
        "nightly",
        _cmd_nightly,
        "advance the warehouse by one load day, late rows included",
    )
    _add_location_args(nightly_cmd, any_sources=True)
    nightly_cmd.add_argument(
        "--date",
        type=parse_date,
        required=True,
        help="business date, yyyy-MM-dd or yyyyMMdd",
    )

    audit_cmd = add_command(
        "audit",
        _cmd_audit,
        "list stored days whose totals differ from the sources, and fail if any do",
    )
    _add_location_args(audit_cmd, any_sources=True)

    compact_cmd = add_command(
        "compact",
        _cmd_compact,
        "merge the small files of a table, without changing a row",
    )
    compact_cmd.add_argument("table")
    _add_warehouse_args(compact_cmd)
    compact_cmd.add_argument(
        "--date", type=parse_date, required=True, help="the last day to compact"
    )
    compact_cmd.add_argument(
        "--file-mb", type=int, default=128, help="the size to aim at (default: 128)"
    )

    repair_cmd = add_command(
        "repair",
        _cmd_repair,
        "move a fact table's rows out of yyyyMMdd partitions, once each",
    )
    repair_cmd.add_argument("table", choices=REPAIRABLE_JOBS)
    _add_warehouse_args(repair_cmd)

    stream_cmd = add_command(
        "stream",
        _cmd_stream,
        "keep a table current from the files that arrive in the source folders",
    )
    stream_cmd.add_argument("name", choices=STREAMING_JOBS)
    _add_location_args(stream_cmd, any_sources=False)
    stream_cmd.add_argument(
        "--every",
        help="keep running at this interval, as in '10 minutes' (default: catch up once)",
    )

    query_cmd = add_command(
        "query",
        _cmd_query,
        "run one query; given a built warehouse, on its stored page views",
    )
    query_cmd.add_argument("name", choices=all_queries(), metavar="NAME")
    query_cmd.add_argument(
        "dates",
        nargs="*",
        type=_parse_key_value,
        metavar="ARGUMENT=DATE",
        help="as in day=20250625",
    )
    _add_location_args(query_cmd, any_sources=True, needs_warehouse=False)
    query_cmd.add_argument(
        "--store",
        action="store_true",
        help="keep its tables in the warehouse, not in a scratch one",
    )
    query_cmd.add_argument(
        "--output",
        help="new folder for the whole result as Parquet (default: print its start)",
    )

    add_command(
        "sql", _cmd_sql, "run a statement on the tables of a lasting catalog"
    ).add_argument("statement")
    return parser


def _add_location_args(
    parser: argparse.ArgumentParser, *, any_sources: bool, needs_warehouse: bool = True
) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--sources", help="read the raw tables from this folder")
    if any_sources:
        source_group.add_argument(
            "--landed",
            action="store_true",
            help="read the raw tables that were landed before",
        )
        source_group.add_argument(
            "--source-namespace",
            help="read the raw tables from this namespace of the catalog",
        )
        parser.add_argument(
            "--source-table",
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="USUAL=ACTUAL",
            help="another name for a table of the source namespace; may be repeated",
        )
    _add_warehouse_args(parser, needs_warehouse)


def _add_warehouse_args(
    parser: argparse.ArgumentParser, is_required: bool = True
) -> None:
    parser.add_argument(
        "--warehouse", required=is_required, help="folder for the warehouse's tables"
    )
    parser.add_argument(
        "--namespace",
        default="shop",
        help="the tables' namespace in the catalog (default: shop)",
    )
    parser.add_argument(
        "--format",
        choices=FILE_FORMATS,
        default="parquet",
        help="the tables' file format",
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value
