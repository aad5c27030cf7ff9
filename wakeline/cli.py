"""Command-line interface. Options are generated from each job's keyword parameters, and help text from its docstring."""

import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline import catalog
from wakeline.folders import Folder
from wakeline.functions.geo import Box
from wakeline.plans.build import publish_relations
from wakeline.plans.loads import LOADS
from wakeline.reports import fleet, vessels, weather
from wakeline.schemas import RAW_TABLES
from wakeline.session import build_session, tune_shuffle_partitions, materialize
from wakeline.sinks.warehouse import Warehouse
from wakeline.sources.messages import Subscription
from wakeline.sources.sheets import list_files
from wakeline.sources.tables import has_table, read_delivery, read_table
from wakeline.streaming.runner import Pace

SUCCESS, FAILURE = 0, 1

# Reports that can be served from a stored mart: report name -> (mart, report function).
MART_REPORTS = {
    "list_vessels": ("vessel_efficiency", vessels.fleet_list),
    "search_vessels": ("vessel_efficiency", vessels.vessel_page),
    "vessel_detail": ("vessel_efficiency", vessels.vessel_particulars),
    "vessel_emissions": ("vessel_efficiency", vessels.emission_series),
    "vessel_positions": ("vessel_voyages", vessels.newest_positions),
    "fleet_efficiency": ("fleet_overview", fleet.fleet_table),
    "hull_comparison": ("vessel_efficiency", fleet.compare_hulls),
    "weather_forecast": ("weather_conditions", weather.regional_outlook),
}

# Job name -> SQL aggregate over the job's result. The command exits with a failure code if it is true.
FAILURE_CONDITIONS = {
    "quality_report": "any(NOT passed)",
    "checked_build": "any(status != 'passed')",
    "full_refresh": "sum(rows_loaded) = 0 OR sum(failed_checks) > 0",
}

# Parameters injected by the command handler and excluded from the generated options.
_INJECTED_PARAMS = ("spark", "data_dir", "warehouse")


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [
        param
        for param in parameters
        if param.name not in _INJECTED_PARAMS and param.annotation is not DataFrame
    ]


def _add_option(parser: ArgumentParser, param: inspect.Parameter) -> None:
    flag = "--" + param.name.removesuffix("_dir").replace("_", "-")
    default = param.default
    value_type = (*get_args(param.annotation), param.annotation)[0]
    if value_type is Subscription:
        parser.add_argument(
            "--box", type=float, nargs=4, metavar=Box._fields, default=default.box
        )
        parser.add_argument(
            "--message-types",
            nargs="*",
            default=default.message_types,
            help="none means all",
        )
        parser.add_argument(
            "--mmsis", nargs="*", default=default.mmsis, help="none means all"
        )
    elif value_type is Pace:
        parser.add_argument(
            "--interval",
            help="keep running, with a micro-batch this often, such as '10 minutes'",
        )
        parser.add_argument("--files-per-batch", type=int)
    elif value_type is bool:
        parser.add_argument(flag, action=BooleanOptionalAction, default=default)
    else:
        nargs = "+" if get_origin(param.annotation) is Sequence else None
        parser.add_argument(
            flag,
            dest=param.name,
            type=value_type,
            nargs=nargs,
            default=default,
            help="default: %(default)s",
        )


def _build_kwargs(arguments: Namespace) -> dict[str, object]:
    def resolve_value(param: inspect.Parameter) -> object:
        if param.annotation is Subscription:
            return Subscription(
                Box(*arguments.box),
                tuple(arguments.message_types),
                tuple(arguments.mmsis),
            )
        if param.annotation is Pace:
            return Pace(arguments.interval, arguments.files_per_batch)
        return getattr(arguments, param.name)

    return {
        param.name: resolve_value(param)
        for param in _get_cli_parameters(arguments.function)
    }


def _write_or_show(result: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        result.write.format(arguments.format).option("header", True).save(
            arguments.output
        )
    else:
        result.show(arguments.show, truncate=False)


def _run_job(spark: SparkSession, arguments: Namespace) -> int:
    result = arguments.function(spark, arguments.data, **_build_kwargs(arguments))
    failure_condition = FAILURE_CONDITIONS.get(arguments.function.__name__)
    if failure_condition:
        result = materialize(result)
    _write_or_show(result, arguments)
    return (
        FAILURE
        if failure_condition and result.agg(F.expr(failure_condition)).first()[0]
        else SUCCESS
    )


def _run_load(spark: SparkSession, arguments: Namespace) -> int:
    if arguments.files:
        source_df = list_files(spark, arguments.files)
    else:
        source_df = read_delivery(spark, arguments.data, arguments.delivery)
    result = arguments.function(
        source_df, Warehouse(spark, arguments.warehouse), **_build_kwargs(arguments)
    )
    vessel_note = (
        "" if result.vessel_count is None else f" of {result.vessel_count} vessels"
    )
    print(
        f"Loaded {result.row_count} rows{vessel_note}: {result.written} new, {result.already_stored} stored before;"
        f" {result.failed_inputs} inputs skipped"
    )
    return SUCCESS if result.row_count else FAILURE


def _run_report(spark: SparkSession, arguments: Namespace) -> int:
    mart = Warehouse(spark, arguments.warehouse).read(arguments.mart)
    _write_or_show(arguments.function(mart, **_build_kwargs(arguments)), arguments)
    return SUCCESS


def _run_sql(spark: SparkSession, arguments: Namespace) -> int:
    data_dir = arguments.data or arguments.warehouse
    raw_tables = {
        name: read_table(spark, data_dir, name)
        for name in RAW_TABLES
        if has_table(spark, data_dir, name)
    }
    publish_relations(raw_tables, Warehouse(spark, arguments.warehouse))
    _write_or_show(
        spark.sql(
            arguments.query, dict(binding.split("=", 1) for binding in arguments.bind)
        ),
        arguments,
    )
    return SUCCESS


def _list_superseded(spark: SparkSession, arguments: Namespace) -> int:
    for folder in Warehouse(spark, arguments.warehouse).superseded_folders():
        print(folder)
    return SUCCESS


def _add_command(
    subparsers, name: str, function: Callable, **defaults: object
) -> ArgumentParser:
    description = inspect.getdoc(function)
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    parser.set_defaults(function=function, **defaults)
    for param in _get_cli_parameters(function):
        _add_option(parser, param)
    return parser


def _add_result_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="write the whole result to this new folder instead of showing its first rows",
    )
    parser.add_argument(
        "--format", default="parquet", choices=("parquet", "csv", "json")
    )
    parser.add_argument("--show", type=int, default=100, metavar="ROWS")


def add_jobs(subparsers, jobs: dict[str, catalog.Job]) -> None:
    """Register a subcommand for each job."""
    for name, job in jobs.items():
        parser = _add_command(subparsers, name, job, run=_run_job)
        parser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        _add_result_options(parser)


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="wakeline",
        description="Vessel emission, position and sea-weather analytics.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    for table, (source_name, load_fn) in LOADS.items():
        command = _add_command(
            subparsers,
            table.replace("raw_", "ingest_"),
            load_fn,
            run=_run_load,
            delivery=source_name,
            files=None,
        )
        command.add_argument("--warehouse", required=True)
        source_group = command.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--data", help=f"the folder that holds {source_name}.parquet"
        )
        if source_name.endswith("_files"):
            source_group.add_argument(
                "--files", help="a folder of the delivered files themselves"
            )
    add_jobs(
        subparsers,
        {
            name: job
            for name, job in catalog.get_all_jobs().items()
            if name not in subparsers.choices
        },
    )

    step_parser = subparsers.add_parser(
        "step", help="Run a single step of a job on its own."
    )
    add_jobs(step_parser.add_subparsers(required=True, metavar="STEP"), catalog.steps())

    report_parser = subparsers.add_parser(
        "report", help="Serve a report from the stored marts, without rebuilding them."
    )
    report_subparsers = report_parser.add_subparsers(required=True, metavar="REPORT")
    for name, (mart, function) in MART_REPORTS.items():
        command = _add_command(
            report_subparsers, name, function, run=_run_report, mart=mart
        )
        command.add_argument("--warehouse", required=True)
        _add_result_options(command)

    sql_parser = subparsers.add_parser(
        "sql", help="Query the staging views and stored marts by name."
    )
    sql_parser.set_defaults(run=_run_sql)
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--bind",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="the value of :NAME",
    )
    sql_parser.add_argument("--warehouse", required=True)
    sql_parser.add_argument(
        "--data",
        help="the folder of the raw tables, if the warehouse does not hold them",
    )
    _add_result_options(sql_parser)

    superseded_parser = subparsers.add_parser(
        "superseded",
        help="List the folders of old writes that no table needs any more.",
    )
    superseded_parser.set_defaults(run=_list_superseded)
    superseded_parser.add_argument("--warehouse", required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    return execute(build_parser().parse_args(argv))


def execute(arguments: Namespace) -> int:
    """Run a parsed command in the active Spark session, creating one if needed."""
    logging.basicConfig(level=logging.WARNING)
    spark = SparkSession.getActiveSession() or build_session()
    if data_dir := getattr(arguments, "data", None):
        tune_shuffle_partitions(spark, Folder(spark, data_dir).size())
    return arguments.run(spark, arguments)
