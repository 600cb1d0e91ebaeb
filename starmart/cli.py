"""Command-line interface. See ``python -m starmart --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from starmart.catalog import discover_jobs, parameters
from starmart.olap.browsing import CUBES, browse
from starmart.plans.drops import load_csv_drop
from starmart.plans.incremental import IncrementalRun
from starmart.plans.ingest import ingest_csv_files, build_ingestion_report
from starmart.plans.refresh import refresh
from starmart.plans.reviews import refresh_reviews
from starmart.plans.upsert import merge_new_order_updates
from starmart.runtime import build_session
from starmart.sources.export import Sources
from starmart.sources.schemas import SOURCE_TABLES
from starmart.warehouse.schema import ORDER_ROLES
from starmart.warehouse.star import Period, open_star
from starmart.warehouse.storage import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmart", description="Build and query a marketplace warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="show all jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", help="run a job and show or save its result"
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument(
        "folder",
        help="the source tables or, for cubes and reports, also a loaded warehouse",
    )
    run_parser.add_argument(
        "--target", help="where the job keeps its tables; by default a new folder"
    )
    run_parser.add_argument(
        "--output",
        help="save the result as Parquet in this new folder instead of showing it",
    )
    run_parser.set_defaults(command=_run)

    browse_parser = subparsers.add_parser(
        "browse", help="show a cube along chosen axes, with all subtotals"
    )
    browse_parser.add_argument("cube", choices=CUBES)
    browse_parser.add_argument(
        "folder", help="a loaded warehouse, or the source tables"
    )
    browse_parser.set_defaults(command=_browse)

    for query_parser in (run_parser, browse_parser):
        query_parser.add_argument(
            "--axes",
            nargs="+",
            required=query_parser is browse_parser,
            help="the attributes that span a cube",
        )
        query_parser.add_argument(
            "--years", type=int, nargs="+", default=(), help="the Year slicer"
        )
        query_parser.add_argument(
            "--months", type=int, nargs="+", default=(), help="the Month slicer"
        )
        query_parser.add_argument(
            "--role",
            choices=ORDER_ROLES,
            help="the date that is sliced; by default the purchase",
        )

    sql_parser = subparsers.add_parser(
        "sql", help="run a SQL query on the tables of a warehouse"
    )
    sql_parser.add_argument("warehouse", help="the folder of the warehouse")
    sql_parser.add_argument("query")
    sql_parser.set_defaults(command=_run_sql)

    ingest_parser = subparsers.add_parser(
        "ingest", help="read CSV files into typed source tables"
    )
    ingest_parser.add_argument("target", help="the folder for the source tables")
    ingest_parser.add_argument(
        "files", nargs="+", type=_parse_table_path, metavar="table=path"
    )
    ingest_parser.set_defaults(command=_ingest)

    file_drop_parser = subparsers.add_parser(
        "load-drop", help="take a folder of CSV files straight into a warehouse"
    )
    file_drop_parser.add_argument(
        "drop",
        help="the folder with a file or folder for each raw table that was delivered",
    )
    file_drop_parser.add_argument("warehouse", help="the folder of the warehouse")
    file_drop_parser.set_defaults(command=_load_file_drop)

    refresh_parser = subparsers.add_parser(
        "refresh", help="load the source files that are new, updates included"
    )
    refresh_parser.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        help="leave out later orders and updates",
    )
    refresh_parser.set_defaults(command=_refresh)

    increment_parser = subparsers.add_parser(
        "increment", help="load the orders bought after the watermark"
    )
    increment_parser.add_argument(
        "--lookback-days",
        type=int,
        default=0,
        help="also look this far behind the watermark",
    )
    increment_parser.set_defaults(command=_load_incremental)

    for load_parser in (refresh_parser, increment_parser):
        load_parser.add_argument("sources", help="the folder of the source tables")
        load_parser.add_argument("warehouse", help="the folder of the warehouse")
    for csv_parser in (ingest_parser, file_drop_parser):
        csv_parser.add_argument(
            "--crlf",
            action="store_true",
            help="review records end in CR LF instead of LF",
        )
    for load_parser in (refresh_parser, file_drop_parser):
        load_parser.add_argument(
            "--extracted-at",
            type=datetime.fromisoformat,
            help="the date of the customers; default now",
        )
    return parser


def _parse_table_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in SOURCE_TABLES or not path:
        raise argparse.ArgumentTypeError(
            f"expected table=path, with one of the tables {', '.join(SOURCE_TABLES)}"
        )
    return name, path


def _show(result: DataFrame) -> None:
    result.show(50, truncate=60)


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:30} {job.__doc__.splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    job_kwargs = {
        name: value
        for name, value in {"target_dir": options.target, "axes": options.axes}.items()
        if value
    }
    if "period" in parameters(job):
        job_kwargs["period"] = _build_period(options)
    else:
        job_kwargs |= (
            {"years": options.years, "months": options.months}
            if options.years or options.months
            else {}
        )
        job_kwargs |= {"roles": [options.role]} if options.role else {}
    if unsupported := sorted(set(job_kwargs) - set(parameters(job))):
        raise SystemExit(f"{options.job} takes no {' or '.join(unsupported)}.")
    result = job(build_session(), options.folder, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _build_period(options: argparse.Namespace) -> Period:
    return Period(options.years, options.months, options.role or "purchase")


def _browse(options: argparse.Namespace) -> None:
    cells = browse(
        open_star(build_session(), options.folder),
        options.cube,
        options.axes,
        _build_period(options),
    )
    _show(cells.orderBy(cells.totalled_mask.desc(), *cells.columns[1:]))


def _run_sql(options: argparse.Namespace) -> None:
    spark = build_session()
    Warehouse(spark, options.warehouse).create_views()
    _show(spark.sql(options.query))


def _ingest(options: argparse.Namespace) -> None:
    paths = dict(options.files)
    ingested = ingest_csv_files(
        build_session(), paths, options.target, line_end=_get_line_separator(options)
    )
    _show(build_ingestion_report(ingested, paths))


def _get_line_separator(options: argparse.Namespace) -> str:
    return "\r\n" if options.crlf else "\n"


def _load_file_drop(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), options.warehouse)
    load_csv_drop(
        warehouse,
        options.drop,
        options.extracted_at,
        line_end=_get_line_separator(options),
    )
    _print_state(warehouse)


def _refresh(options: argparse.Namespace) -> None:
    spark = build_session()
    sources = Sources(spark, options.sources)
    warehouse = Warehouse(spark, options.warehouse)
    refresh(warehouse, sources, options.cutoff, extracted_at=options.extracted_at)
    merge_new_order_updates(warehouse, sources, options.cutoff)
    refresh_reviews(warehouse, sources, options.cutoff)
    _print_state(warehouse)


def _load_incremental(options: argparse.Namespace) -> None:
    spark = build_session()
    sources = Sources(spark, options.sources)
    warehouse = Warehouse(spark, options.warehouse)
    IncrementalRun(warehouse, sources, timedelta(days=options.lookback_days)).complete()
    _print_state(warehouse)


def _print_state(warehouse: Warehouse) -> None:
    state = warehouse.load_state()
    print(
        f"Run {state.run_no} finished. The latest purchase loaded is from {state.high_water}."
    )
