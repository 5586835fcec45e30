"""Command-line interface for scheduled jobs and ad hoc analysis."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from rulegauge.functions.days import DateRange
from rulegauge.options import LoadOptions
from rulegauge.plans.backfill import backfill_tables
from rulegauge.plans.daily import refresh_day
from rulegauge.plans.landing import ingest_logs
from rulegauge.reports.stored import REPORTS
from rulegauge.session import build_session
from rulegauge.sources import files
from rulegauge.sources.logs import Logs
from rulegauge.sources.schemas import LOG_SCHEMAS
from rulegauge.sources.warehouse import Warehouse
from rulegauge.streaming import appends, bursts, monitoring, reviews
from rulegauge.streaming.feeds import read_log_stream

QUERY_PACKAGES = (
    "plans",
    "sources",
    "operators",
    "quality",
    "reports",
    "models",
    "streaming",
)

STREAMS = {
    job.name: job
    for job in (
        appends.AutoRejects,
        appends.DistinctDecisions,
        bursts.ResubmissionBursts,
        monitoring.FilterFirings,
        monitoring.FilterRedundancy,
        monitoring.RunawayFilterAlerts,
        reviews.ActionAttribution,
        reviews.OverdueReviews,
        reviews.ReviewSamples,
    )
}

_SOURCES = (*LOG_SCHEMAS, "site_zones")
_TABLE_PREFIX = "table:"
_PARSERS_BY_TYPE = {
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    DateRange: DateRange.parse,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every package's `queries` module, keyed by name."""
    modules = [
        import_module(f"rulegauge.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _parse_assignments(assignments: Sequence[str]) -> dict[str, str]:
    return {
        name: value for name, _, value in (item.partition("=") for item in assignments)
    }


def _resolve_logs(spark: SparkSession, args: argparse.Namespace) -> Logs:
    def resolve_source(source: str) -> DataFrame | str:
        is_table = source.startswith(_TABLE_PREFIX)
        return spark.table(source.removeprefix(_TABLE_PREFIX)) if is_table else source

    overrides = {
        name: resolve_source(source)
        for name in _SOURCES
        if (source := getattr(args, name))
    }
    defaults = Logs.in_folder(spark, args.logs) if args.logs else Logs(spark)
    return dataclasses.replace(defaults, **overrides)


def _build_load_options(args: argparse.Namespace) -> LoadOptions:
    return LoadOptions(
        *(getattr(args, field.name) for field in dataclasses.fields(LoadOptions))
    )


def _refresh(logs: Logs, target: Warehouse, args: argparse.Namespace) -> None:
    refresh_day(logs, target, args.date, _build_load_options(args))


def _backfill(logs: Logs, target: Warehouse, args: argparse.Namespace) -> None:
    backfill_tables(
        logs, target, DateRange(args.first, args.last), _build_load_options(args)
    )


def _land(logs: Logs, target: Warehouse, args: argparse.Namespace) -> None:
    ingest_logs(
        logs, target, [name for name in LOG_SCHEMAS if getattr(logs, name) is not None]
    )


def _stream(logs: Logs, target: Warehouse, args: argparse.Namespace) -> None:
    job = STREAMS[args.job](target)
    folders = {name: getattr(logs, name) for name in job.reads}
    if not all(isinstance(folder, str) for folder in folders.values()):
        raise SystemExit(
            f"{args.job} needs a folder for each of: {', '.join(job.reads)}"
        )
    streams = {
        name: read_log_stream(logs.spark, name, folder)
        for name, folder in folders.items()
    }
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(dataclasses.replace(logs, **streams), **trigger).awaitTermination()


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    if not files.exists(spark, args.warehouse):
        raise SystemExit(f"There is no warehouse at {args.warehouse}")
    warehouse = Warehouse(spark, args.warehouse, args.database)
    _write_or_show(
        REPORTS[args.name](warehouse, DateRange(args.first, args.last)), args
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = discover_queries()[args.name]
    _, _, *optional_params = inspect.signature(query).parameters.values()
    param_types = {
        parameter.name: parameter.annotation for parameter in optional_params
    }
    settings = {}
    for name, raw_value in _parse_assignments(args.set).items():
        if name not in param_types:
            raise SystemExit(
                f"{args.name} has no setting {name}; it has: {list(param_types)}"
            )
        settings[name] = _PARSERS_BY_TYPE[param_types[name]](raw_value)
    _write_or_show(query(spark, args.logs, **settings), args)


def _build_parser() -> argparse.ArgumentParser:
    locations = argparse.ArgumentParser(add_help=False)
    locations.add_argument(
        "--logs", help="a folder that holds each source as <name>.parquet"
    )
    for name in _SOURCES:
        locations.add_argument(
            _to_flag(name), help=f"a Parquet path, or {_TABLE_PREFIX}<catalog table>"
        )
    locations.add_argument(
        "--target", required=True, help="the folder of the tables to write"
    )
    locations.add_argument(
        "--database", help="the catalog database in which to register them"
    )

    options = argparse.ArgumentParser(add_help=False)
    for field in dataclasses.fields(LoadOptions):
        type_kwargs = (
            {"action": "store_true"} if field.type is bool else {"type": field.type}
        )
        options.add_argument(_to_flag(field.name), default=field.default, **type_kwargs)

    date_range = argparse.ArgumentParser(add_help=False)
    date_range.add_argument("--first", type=date.fromisoformat)
    date_range.add_argument("--last", type=date.fromisoformat)

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output", help="a new Parquet folder; by default some rows are shown"
    )

    parser = argparse.ArgumentParser("rulegauge", description=__doc__)
    parser.add_argument(
        "--conf", action="append", default=[], help="a Spark setting, KEY=VALUE"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    refresh = commands.add_parser(
        "refresh", parents=[locations, options], help="load one day"
    )
    refresh.add_argument("--date", type=date.fromisoformat, required=True)
    refresh.set_defaults(run=_refresh)

    backfill = commands.add_parser(
        "backfill", parents=[locations, options, date_range], help="load a range"
    )
    backfill.set_defaults(run=_backfill)

    land = commands.add_parser(
        "land", parents=[locations], help="store raw logs partitioned by day"
    )
    land.set_defaults(run=_land)

    stream = commands.add_parser(
        "stream", parents=[locations], help="keep a table current"
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--every", help="such as '5 minutes'; by default catch up and stop"
    )
    stream.set_defaults(run=_stream)

    report = commands.add_parser(
        "report", parents=[date_range, output], help="report on stored days"
    )
    report.add_argument("name", choices=REPORTS)
    report.add_argument(
        "--warehouse", required=True, help="the folder of the loaded tables"
    )
    report.add_argument(
        "--database", help="the catalog database in which they are registered"
    )

    query = commands.add_parser(
        "query", parents=[output], help="run a ready-made query"
    )
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("--logs", required=True)
    query.add_argument(
        "--set", action="append", default=[], help="such as run_date=2024-04-02"
    )

    commands.add_parser("list", help="name the ready-made queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rulegauge").setLevel(logging.INFO)
    spark = build_session(settings=_parse_assignments(args.conf))
    if args.command == "query":
        _run_query(spark, args)
    elif args.command == "report":
        _run_report(spark, args)
    else:
        args.run(
            _resolve_logs(spark, args),
            Warehouse(spark, args.target, args.database),
            args,
        )
