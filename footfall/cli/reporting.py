"""Reporting commands: the dashboard, exports, built-in queries and ad hoc SQL."""

import importlib
import inspect
import pkgutil
from argparse import Namespace
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall import fs, plans
from footfall.cli import options as o
from footfall.errors import BadArgument
from footfall.jobs import exports
from footfall.jobs.dashboard import refresh_dashboard
from footfall.operators.star import slice_events
from footfall.reports.feeds import profile_schema
from footfall.schemas import REALTIME_EVENTS, VISITS
from footfall.sinks.warehouse import Warehouse, lake_table
from footfall.sources.files import read_raw_location
from footfall.streaming.quality import corrected_reject_rates
from footfall.streaming.sales import corrected_sales
from footfall.streaming.traffic import corrected_page_views, corrected_traffic_alerts

commands = o.CommandGroup()

_CORRECTED = {
    "reject-rates": corrected_reject_rates,
    "sales": corrected_sales,
    "traffic-alerts": corrected_traffic_alerts,
}
_SAVE = o.path_option(
    "--save", "new folder for the whole result; else its top is shown", required=False
)


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions in :mod:`footfall.plans`, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, func in inspect.getmembers(module, inspect.isfunction):
            is_module_api = func.__module__ == module_info.name and not name.startswith(
                "_"
            )
            if is_module_api and "data_dir" in inspect.signature(func).parameters:
                queries[name] = func
    return dict(sorted(queries.items()))


_QUERIES = get_builtin_queries()


@commands.command(o.EXISTING_WAREHOUSE, o.FIRST_DAY, o.LAST_DAY, o.OUTPUT)
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dashboard reports for a date range."""
    star = Warehouse(spark, args.warehouse).read(args.first_day, args.last_day)
    refresh_dashboard(star, args.first_day, args.last_day, args.output)


@commands.command(
    o.EXISTING_WAREHOUSE,
    o.FIRST_DAY,
    o.LAST_DAY,
    o.option("--user-id", "only this user"),
    o.option("--session-id", "only sessions with this id"),
    o.option("--session-key", "only this session"),
    _SAVE,
)
def events(spark: SparkSession, args: Namespace) -> None:
    """Fetch events in a date range, optionally filtered by user or session."""
    date_range = args.first_day, args.last_day
    star = Warehouse(spark, args.warehouse).read(*date_range)
    _write_or_show(
        slice_events(
            star, *date_range, args.user_id, args.session_id, args.session_key
        ),
        args.save,
    )


@commands.command(
    o.EXISTING_WAREHOUSE,
    o.existing("--salt-file", "file that holds the secret salt"),
    o.OUTPUT,
)
def export_sessions(spark: SparkSession, args: Namespace) -> None:
    """Export sessions with pseudonymous ids and coarse locations."""
    salt = fs.read_text(spark, args.salt_file).strip()
    if not salt:
        raise BadArgument(f"{args.salt_file} is empty")
    sessions = Warehouse(spark, args.warehouse).read().sessions
    exports.export_shared_sessions(sessions, salt, args.output)


@commands.command(
    o.EXISTING_LAKE,
    o.OUTPUT,
    o.option("--rate", "share of the users (default: 0.1)", type=float, default=0.1),
    o.option("--salt", "another salt draws other users", default="sample"),
)
def export_sample(spark: SparkSession, args: Namespace) -> None:
    """Export all visits for a deterministic sample of users as a smaller lake."""
    visits = lake_table(spark, args.lake).read()
    exports.export_user_sample(visits, args.output, args.rate, args.salt)


@commands.command(
    o.option(
        "name", f"one of: {', '.join(_QUERIES)}", choices=_QUERIES, metavar="NAME"
    ),
    o.existing(
        "--data", "dataset folder, or the folder that holds lake/ and warehouse/"
    ),
    o.option(
        "--set",
        "a parameter of the query",
        action="append",
        default=[],
        metavar="NAME=VALUE",
    ),
    _SAVE,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in report, check or model."""
    run = _QUERIES[args.name]
    _write_or_show(
        run(
            spark,
            args.data,
            **dict(_parse_parameter(run, setting) for setting in args.set),
        ),
        args.save,
    )


@commands.command(o.EXISTING_WAREHOUSE, _SAVE)
def minute_counts(spark: SparkSession, args: Namespace) -> None:
    """Report streamed page views per minute, newest first, including late-arriving data."""
    counts = corrected_page_views(Warehouse(spark, args.warehouse))
    _write_or_show(counts.orderBy("timestamp", ascending=False), args.save)


@commands.command(
    o.option("table", "a table that monitor keeps", choices=_CORRECTED),
    o.existing("--monitored", "the --output of monitor"),
    _SAVE,
)
def corrected(spark: SparkSession, args: Namespace) -> None:
    """Report a live table's closed windows, newest first, corrected for late-arriving data."""
    windows = _CORRECTED[args.table](spark, args.monitored)
    _write_or_show(windows.orderBy("window_end", ascending=False), args.save)


@commands.command(o.SOURCE, _SAVE)
def census(spark: SparkSession, args: Namespace) -> None:
    """List JSON paths and types in raw files, rarest first, to spot schema drift before loading."""
    profile_df = profile_schema(read_raw_location(spark, args.source))
    _write_or_show(profile_df.orderBy("lines", "path", "json_type"), args.save)


@commands.command(
    o.option("statement", "a Spark SQL query", metavar="STATEMENT"),
    o.existing("--lake", "makes the table visits available", required=False),
    o.existing(
        "--warehouse",
        "makes the star tables and realtime_events available",
        required=False,
    ),
    _SAVE,
)
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run ad hoc SQL on the stored tables. Filter on the month column to prune partitions."""
    tables = {VISITS: lake_table(spark, args.lake)} if args.lake else {}
    if args.warehouse:
        warehouse = Warehouse(spark, args.warehouse)
        tables |= {**warehouse.tables, REALTIME_EVENTS: warehouse.realtime_events}
    for name, table in tables.items():
        table.scan().createOrReplaceTempView(name)
    _write_or_show(spark.sql(args.statement), args.save)


def _parse_parameter(run: Callable, setting: str) -> tuple[str, object]:
    """Parse ``name=value``, inferring the value's type from the parameter's default."""
    name, _, raw_value = setting.partition("=")
    _, _, *optional_params = inspect.signature(run).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in optional_params}
    if name not in defaults:
        raise BadArgument(
            f"{run.__name__} has no parameter {name}, only {list(defaults)}"
        )
    parse = {date: date.fromisoformat, int: int, float: float}.get(
        type(defaults[name]), str
    )
    try:
        return name, parse(raw_value)
    except ValueError as error:
        raise BadArgument(f"{name}: {error}") from error


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)
