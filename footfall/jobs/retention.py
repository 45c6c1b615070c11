"""Data retention: delete expired events and fully expired sessions, but keep their daily totals."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from footfall.functions import money
from footfall.functions.times import day_of, start_of_day
from footfall.operators.joins import Dimension
from footfall.runtime import checkpointed, run_concurrently
from footfall.schemas import (
    EVENT_TABLES,
    INTEGER,
    DOUBLE,
    SESSIONS,
    STRING,
    TIME,
    make_struct,
)
from footfall.sinks.tables import Table
from footfall.sinks.warehouse import Warehouse

DAILY_TOTALS_SCHEMA = make_struct(
    table_name=STRING, day=DateType(), expired_rows=INTEGER, expired_revenue=DOUBLE
)


def apply_retention(warehouse: Warehouse, cutoff: date) -> None:
    """Delete events before the UTC date ``cutoff``, and sessions whose events have all expired.

    Events with a null timestamp and sessions that never had events are retained. Partitions with
    no expired events are not rewritten. Rows are added to :func:`expired_totals` before they are
    deleted. If the job is interrupted, rerun it with the same cutoff.

    Sessions are deleted first, because their events are needed to identify them.
    """
    is_expired = (F.col("timestamp") < start_of_day(cutoff)).eqNullSafe(True)
    expiry_by_key = (
        warehouse.read()
        .events()
        .groupBy("session_key")
        .agg(F.bool_and(is_expired).alias("all"))
    )
    expired_keys = Dimension(
        expiry_by_key.filter(F.col("all")).drop("all"), "session_key"
    )
    sessions = warehouse.table(SESSIONS).as_stored()
    if _record_expired_totals(
        warehouse, SESSIONS, expired_keys.join(sessions.read(), "left_semi")
    ):
        sessions.replace(expired_keys.join(sessions.read(), "left_anti"))

    def expire_events(table_name: str) -> None:
        table = warehouse.table(table_name).as_stored()
        expired_rows = table.read(last_day=cutoff).filter(is_expired)
        if not _record_expired_totals(warehouse, table_name, expired_rows):
            return
        if table.layout.grain is None:
            table.replace(table.read().filter(~is_expired))
        else:
            affected_periods = (
                expired_rows.select(table.layout.period()).distinct().collect()
            )
            retained_rows = table.read(last_day=cutoff).filter(~is_expired)
            table.replace_periods(
                retained_rows, [period for (period,) in affected_periods]
            )

    run_concurrently(
        warehouse.spark, [partial(expire_events, name) for name in EVENT_TABLES]
    )


def expired_totals(warehouse: Warehouse) -> DataFrame:
    """Return the expired row count and revenue per table and UTC day, across all runs."""
    return (
        _expired_totals_table(warehouse)
        .read()
        .groupBy("table_name", "day")
        .agg(
            F.sum("expired_rows").alias("expired_rows"),
            money.total(money.cents(F.col("expired_revenue"))).alias("expired_revenue"),
        )
    )


def _expired_totals_table(warehouse: Warehouse) -> Table:
    return Table(
        warehouse.spark, f"{warehouse.root}/expired_totals", DAILY_TOTALS_SCHEMA
    )


def _record_expired_totals(
    warehouse: Warehouse, table_name: str, expired_rows: DataFrame
) -> bool:
    """Write the daily totals of the rows about to be deleted, and return whether there are any.

    The load id is derived from the source table's revision. If a run fails before replacing that
    revision, the retry overwrites its totals instead of double counting.
    """
    time, amount = (
        F.col(column) if column in expired_rows.columns else F.lit(None).cast(data_type)
        for column, data_type in (("timestamp", TIME), ("amount", DOUBLE))
    )
    by_day = expired_rows.groupBy(F.lit(table_name), day_of(time))
    totals = by_day.agg(F.count("*"), money.total(money.cents(amount))).toDF(
        *DAILY_TOTALS_SCHEMA.names
    )
    totals = checkpointed(totals)
    if totals.isEmpty():
        return False
    revision = warehouse.table(table_name).as_stored().revisions[-1]
    _expired_totals_table(warehouse).append(totals, f"{table_name}-{revision.name}")
    return True
