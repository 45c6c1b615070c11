"""Backfill, compaction and purge jobs. Stop any streams appending to a table before running them."""

import re
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import fs
from footfall.errors import BadArgument, TableMismatch
from footfall.functions.events import event_values
from footfall.functions.times import month_of
from footfall.operators import routing
from footfall.operators.joins import Dimension
from footfall.operators.parsing import is_valid, parse_visits
from footfall.runtime import run_concurrently, staged
from footfall.schemas import EVENT_TABLES, SESSIONS
from footfall.sinks.tables import Layout, Table, read_table_or_parquet
from footfall.sinks.warehouse import Warehouse


def backfill_month(lines: DataFrame, warehouse: Warehouse, month: str) -> None:
    """Overwrite one UTC month (``YYYY-MM``) of the event tables with the valid events in ``lines``.

    The month's partition is emptied if no event falls in it. Other partitions are not modified.
    """
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month):
        raise BadArgument(f"month must look like 2025-04: {month}")
    tables = {name: warehouse.table(name).as_stored() for name in EVENT_TABLES}
    for name, table in tables.items():
        table.check_schema(warehouse.table(name).schema)
        if table.layout.grain != "month":
            raise TableMismatch(f"{table.path} is not stored by month")
    has_event_in_month = F.exists(
        event_values("timestamp"), lambda time: month_of(time) == month
    )
    month_visits = parse_visits(lines).filter(is_valid() & has_event_in_month)
    with staged(month_visits.select("session_key", "reason", "events")) as visits:
        writes = [
            partial(
                table.replace_periods, routing.build_event_rows(visits, name), [month]
            )
            for name, table in tables.items()
        ]
        run_concurrently(warehouse.spark, writes)


def compact(
    spark: SparkSession,
    source: str,
    layout: Layout,
    target: str | None = None,
    deduplicate: bool = True,
) -> Table:
    """Compact a table or plain Parquet directory into a few clustered files using ``layout``.

    If ``deduplicate`` is set, exact duplicate rows are dropped. The result is written to ``target``
    and the source is left unchanged. Without a target the source is rewritten in place, and
    readers see the old data until the write completes.
    """
    in_place = target is None or fs.is_same_path(spark, source, target)
    df = read_table_or_parquet(spark, source)
    if deduplicate:
        df = df.distinct()
    table = Table(spark, source if in_place else target, df.schema, layout)
    table.replace(df, force=in_place)
    return table


def purge_users(lake: Table, warehouse: Warehouse, user_ids: Collection[str]) -> None:
    """Delete the visits, sessions and events of the given users, preserving each table's layout.

    Events are looked up by session key, so sessions are deleted last to let a retry find any
    remaining events. Only partitions with matching events are rewritten. Erasure is complete once
    the tables' superseded files are deleted. Raw files, archives and dead letters are not purged.
    """
    sessions = warehouse.table(SESSIONS)
    user_sessions = sessions.read().filter(F.col("user_id").isin(list(user_ids)))
    keys = Dimension(user_sessions.select("session_key").distinct(), "session_key")
    purge_tasks = [
        partial(_purge_table, warehouse.table(name), user_ids, keys)
        for name in EVENT_TABLES
    ]
    run_concurrently(
        warehouse.spark, [*purge_tasks, partial(_purge_table, lake, user_ids, keys)]
    )
    _purge_table(sessions, user_ids, keys)


def _purge_table(table: Table, user_ids: Collection[str], keys: Dimension) -> None:
    def filter_by_users(df: DataFrame, keep_matches: bool) -> DataFrame:
        if "user_id" in df.columns:
            return df.filter(
                F.col("user_id").isin(list(user_ids)).eqNullSafe(True) == keep_matches
            )
        return keys.join(df, "left_semi" if keep_matches else "left_anti")

    table = table.as_stored()
    rows_to_delete = filter_by_users(table.read(), True)
    if table.layout.grain is None:
        if not rows_to_delete.isEmpty():
            table.replace(filter_by_users(table.read(), False))
    elif (
        affected_periods := rows_to_delete.select(table.layout.period())
        .distinct()
        .collect()
    ):
        periods = [period for (period,) in affected_periods]
        partition_rows = table.scan(periods).drop(*table.layout.folder_columns)
        table.replace_periods(filter_by_users(partition_rows, False), periods)
