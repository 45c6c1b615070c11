"""Table maintenance commands."""

from argparse import SUPPRESS, Namespace
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from footfall.cli import options as o
from footfall.jobs import maintenance, merges, nesting, retention
from footfall.jobs.redrive import redrive_run
from footfall.schemas import PURCHASES, SESSIONS, STAR_SCHEMAS
from footfall.sinks.dead_letters import DeadLetterStore
from footfall.sinks.tables import Layout, Table, read_table_layout
from footfall.sinks.warehouse import EVENT_LAYOUT, SESSION_LAYOUT, Warehouse, lake_table
from footfall.sources.files import read_raw_location, read_visit_files

commands = o.CommandGroup()


@commands.command(
    o.SOURCE,
    o.path_option("--table", "sessions table, made if it is missing"),
    o.DEAD_LETTERS,
)
def upsert_sessions(spark: SparkSession, args: Namespace) -> None:
    """Upsert visits from raw files into a table with one row per session."""
    table = Table(spark, args.table, STAR_SCHEMAS[SESSIONS], SESSION_LAYOUT)
    dead_letters = DeadLetterStore(spark, args.dead_letters)
    sessions = merges.upsert_sessions(
        read_visit_files(spark, args.source), table, dead_letters
    )
    sessions.groupBy("action").count().show()


@commands.command(
    o.SOURCE,
    o.path_option("--table", "orders table"),
    o.path_option("--quarantine", "table for purchases without an order id"),
    o.LOAD_ID,
)
def merge_orders(spark: SparkSession, args: Namespace) -> None:
    """Merge purchases from raw files into a table with one row per order."""
    table = Table(spark, args.table, STAR_SCHEMAS[PURCHASES], EVENT_LAYOUT)
    quarantine = replace(table, path=args.quarantine, layout=Layout())
    raw_df = read_visit_files(spark, args.source)
    orders = merges.merge_orders(raw_df, table, quarantine, args.load_id)
    orders.groupBy("action").count().show()


@commands.command(
    o.SOURCE,
    o.EXISTING_WAREHOUSE,
    o.option("--month", "UTC month, YYYY-MM", required=True),
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Reload one month of the event tables from raw files and archives."""
    raw_df = read_raw_location(spark, args.source)
    maintenance.backfill_month(raw_df, Warehouse(spark, args.warehouse), args.month)


@commands.command(
    o.existing("--table", "table or plain Parquet folder"),
    o.path_option("--target", "where to write; in place by default", required=False),
    o.grain("as stored, or day"),
    o.option(
        "--cluster-by",
        "columns to sort by (default: as stored, or session_key)",
        nargs="*",
        default=SUPPRESS,
        metavar="COLUMN",
    ),
    o.option("--keep-copies", "do not drop identical rows", action="store_true"),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table into fewer, clustered files, dropping duplicate rows."""
    layout = o.layout_from_args(
        args, read_table_layout(spark, args.table) or Layout("day", "session_key")
    )
    maintenance.compact(spark, args.table, layout, args.target, not args.keep_copies)


@commands.command(
    o.EXISTING_LAKE,
    o.EXISTING_WAREHOUSE,
    o.option("user_ids", "whose data", nargs="+", metavar="USER_ID"),
)
def purge(spark: SparkSession, args: Namespace) -> None:
    """Delete users from the lake and star tables, and list superseded files with their data."""
    lake = lake_table(spark, args.lake)
    warehouse = Warehouse(spark, args.warehouse)
    maintenance.purge_users(lake, warehouse, args.user_ids)
    print("The tables no longer hold these users. To complete an erasure, delete:")
    for table in (lake, *warehouse.tables.values()):
        _print_superseded(table)


@commands.command(
    o.EXISTING_WAREHOUSE,
    o.option(
        "--before", "first UTC day to keep", type=date.fromisoformat, required=True
    ),
)
def expire(spark: SparkSession, args: Namespace) -> None:
    """Delete expired events and any sessions left empty, keeping their daily totals."""
    warehouse = Warehouse(spark, args.warehouse)
    retention.apply_retention(warehouse, args.before)
    retention.expired_totals(warehouse).groupBy("table_name").sum().show()


@commands.command(o.existing("--table", "a stored table"))
def superseded(spark: SparkSession, args: Namespace) -> None:
    """List the paths a table no longer references, for deletion with your storage tools."""
    _print_superseded(Table.open(spark, args.table))


@commands.command(
    o.EXISTING_WAREHOUSE,
    o.OUTPUT,
    o.option(
        "--events-per-row",
        f"further events go to further rows (default: {nesting.EVENTS_PER_ROW})",
        type=int,
        default=nesting.EVENTS_PER_ROW,
        metavar="N",
    ),
)
def nest(spark: SparkSession, args: Namespace) -> None:
    """Denormalize the star tables into sessions with the lake's nested structure."""
    nesting.rebuild_nested(spark, args.warehouse, args.output, args.events_per_row)


@commands.command(
    o.DEAD_LETTERS,
    o.EXISTING_WAREHOUSE,
    o.option("run_ids", "folders in --dead-letters", nargs="+", metavar="RUN_ID"),
)
def redrive(spark: SparkSession, args: Namespace) -> None:
    """Repair dead letters from the given runs and append the recovered rows to the star tables.

    Only pass runs whose rows are still in the tables: the latest batch load and later appends.
    """
    dead_letters = DeadLetterStore(spark, args.dead_letters)
    warehouse = Warehouse(spark, args.warehouse)
    for run_id in args.run_ids:
        print(f"Recovered from {run_id}:")
        redrive_run(dead_letters, run_id, warehouse).groupBy(
            "table_name"
        ).count().show()


def _print_superseded(table: Table) -> None:
    for path in table.superseded():
        print(path)
