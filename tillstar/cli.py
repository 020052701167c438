"""Command-line interface: `python -m tillstar ingest | load | run | unused | list`."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstar.jobs import JOBS, JOB_MODULES
from tillstar.plans.gold.dimension_loads import LoadMode
from tillstar.plans.ingest.csv_batches import (
    CSV_QUARANTINE,
    SALES_TABLE,
    load_csv_batches,
)
from tillstar.plans.ingest.watermark import get_current_watermark
from tillstar.plans.mart.load import (
    MartPaths,
    load_in_ranges,
    load_mart,
    get_mart_inputs,
)
from tillstar.schema import SALE_COLUMNS, SOURCE, WATERMARK
from tillstar.session import build_session
from tillstar.sources.inputs import (
    Inputs,
    MissingInputError,
    conform_to_sales_schema,
    read_input,
)
from tillstar.sources.warehouse import Warehouse


class UsageError(ValueError):
    """Raised for an invalid combination of command-line options."""


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except (UsageError, MissingInputError, FileNotFoundError) as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstar", description="An incremental retail-sales mart on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    ingest = subparsers.add_parser(
        "ingest",
        help="add CSV deliveries to the operational table that a mart keeps itself",
    )
    ingest.add_argument("--deliveries", required=True, help="a folder of new CSV files")
    ingest.add_argument(
        "--mart", required=True, help="the folder that holds bronze and the warehouse"
    )
    ingest.set_defaults(command=_ingest)

    load = subparsers.add_parser(
        "load", help="bring a mart up to date with the operational sales table"
    )
    load.add_argument(
        "--mart", required=True, help="the folder that holds bronze and the warehouse"
    )
    load.add_argument(
        "--mode", choices=[mode.value for mode in LoadMode], default=LoadMode.AUTO.value
    )
    load.add_argument(
        "--block-rows",
        type=_parse_positive_int,
        help="about how many sales a correction rewrites; remembered",
    )
    range_group = load.add_mutually_exclusive_group()
    range_group.add_argument(
        "--up-to", help="leave the sales above this transaction id to a later load"
    )
    range_group.add_argument(
        "--ranges",
        type=_parse_positive_int,
        help="take the source in this many resumable loads of equal size",
    )
    load.set_defaults(command=_load)

    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job", choices=JOBS, metavar="job")
    input_group = run.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--data-dir", help="a folder with the input tables, each as <name>.parquet"
    )
    input_group.add_argument(
        "--mart", help="a mart whose bronze and newest release are the input tables"
    )
    run.add_argument(
        "--work-dir",
        help="where the job keeps its tables; give the mart's folder to change the mart",
    )
    run.add_argument(
        "--output",
        help="a new folder for the result, as Parquet; without it, the first rows are shown",
    )
    run.add_argument(
        "--set",
        type=_parse_job_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, as plain text or a Python literal: category=Audio, first=2024,1,31",
    )
    run.set_defaults(command=_run_job)

    for subparser in (ingest, load):
        subparser.add_argument(
            "--database",
            help="the catalog database for the mart's tables; it is remembered",
        )
    for subparser in (load, run):
        subparser.add_argument(
            "--source",
            help="the operational table as Parquet, unless the mart keeps it itself",
        )
        subparser.add_argument(
            "--column",
            type=_parse_column_mapping,
            action="append",
            default=[],
            metavar="OURS=THEIRS",
            help="a sales column that the operational table calls otherwise, as in sale_day=Day",
        )

    unused = subparsers.add_parser(
        "unused",
        help="list the folders that a mart no longer reads; nothing is removed",
    )
    unused.add_argument("--mart", required=True)
    unused.add_argument(
        "--keep",
        type=_parse_positive_int,
        default=14,
        help="how many releases must stay readable",
    )
    unused.set_defaults(command=_list_unused_folders)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a whole number of at least 1"
        )
    return int(text)


def _parse_column_mapping(text: str) -> tuple[str, str]:
    target_column, _, source_column = text.partition("=")
    if target_column not in SALE_COLUMNS or not source_column:
        raise argparse.ArgumentTypeError(
            f"{text!r} does not give one of {', '.join(SALE_COLUMNS)} another name"
        )
    return target_column, source_column


def _parse_job_parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _ingest(options: argparse.Namespace) -> None:
    warehouse = Warehouse(
        build_session(), MartPaths.under(options.mart).warehouse, options.database
    )
    load_csv_batches(warehouse, options.deliveries)
    release = warehouse.release()
    sales_count, quarantined_count = (
        release.read(table).count() for table in (SALES_TABLE, CSV_QUARANTINE)
    )
    print(
        f"the operational table now holds {sales_count} sales, and the quarantine {quarantined_count} lines"
    )


def _load(options: argparse.Namespace) -> None:
    if options.ranges and options.mode == LoadMode.INITIAL:
        raise UsageError(
            "--ranges adds to a mart or starts a new one; it cannot replace one"
        )
    spark = build_session()
    paths = MartPaths.under(options.mart, options.database)
    source_df = (
        _read_source(spark, options)
        if options.source
        else read_input(spark, get_mart_inputs(spark, paths), SOURCE)
    )
    if options.ranges:
        warehouse = load_in_ranges(source_df, paths, options.ranges, options.block_rows)
    else:
        warehouse = load_mart(
            source_df,
            paths,
            options.mode,
            up_to=options.up_to,
            block_rows=options.block_rows,
        )
    release = warehouse.release()
    print(
        f"release {release.number} is loaded up to {get_current_watermark(release.read(WATERMARK))}"
    )


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    _spark, _tables, *accepted_params = inspect.signature(job).parameters
    job_params = dict(options.set)
    if unknown := sorted(job_params.keys() - accepted_params):
        raise UsageError(
            f"{options.job} has no parameter {unknown[0]}; it has {', '.join(accepted_params) or 'none'}"
        )
    if options.work_dir:
        if "work_dir" not in accepted_params:
            raise UsageError(
                f"{options.job} writes no tables, so it takes no --work-dir"
            )
        job_params["work_dir"] = options.work_dir
    if options.source and not options.mart:
        raise UsageError(
            "--source goes with --mart; a data folder has its own operational table"
        )

    spark = build_session()
    result_df = job(spark, _inputs(spark, options), **job_params)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _read_source(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return conform_to_sales_schema(
        spark.read.parquet(options.source), dict(options.column)
    )


def _inputs(spark: SparkSession, options: argparse.Namespace) -> Inputs:
    if options.data_dir:
        return options.data_dir
    tables = get_mart_inputs(spark, MartPaths.under(options.mart))
    if options.source:
        tables[SOURCE.name] = _read_source(spark, options)
    return tables


def _list_unused_folders(options: argparse.Namespace) -> None:
    for folder in Warehouse(
        build_session(), MartPaths.under(options.mart).warehouse
    ).unused_folders(options.keep):
        print(folder)


def _list_jobs(_: argparse.Namespace) -> None:
    for module in JOB_MODULES:
        print(module.__doc__)
        for name in module.__all__:
            print(f"  {name:32}{JOBS[name].__doc__.splitlines()[0]}")
