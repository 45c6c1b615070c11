"""Table listings and counts for validating a load. ``tables`` maps table names to DataFrames."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall import schemas
from footfall.functions.times import day_of, truncate_to_hour, month_of
from footfall.operators.star import DETAIL_COLUMNS, Star


def union_tables(
    tables: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union all tables, labelling rows with their table name. Missing columns become null."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label_column), "*") for name, df in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled_dfs)


def full_listing(star: Star) -> DataFrame:
    """List all star schema rows and columns, with ``item_count`` in place of the nested items."""
    detail_columns = [name for name in schemas.DETAILS.names if name != "items"]
    return union_tables(star.tables).select(
        "table_name",
        "session_key",
        *schemas.SESSION_FIELDS,
        "timestamp",
        *detail_columns,
        F.array_size("items").alias("item_count"),
    )


def short_listing(star: Star, dead_letters: DataFrame) -> DataFrame:
    """List every star schema row and dead letter with its main text field and monetary value."""
    return union_tables({**star.tables, schemas.DEAD_LETTERS: dead_letters}).select(
        "table_name",
        "session_key",
        "timestamp",
        F.coalesce("user_id", *DETAIL_COLUMNS.values(), "reason").alias("detail"),
        F.coalesce("price", "amount").alias("value"),
    )


def table_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, distinct key count and last event time of each table, even if empty."""

    def compute_totals(df: DataFrame) -> DataFrame:
        event_time = (
            F.col("timestamp")
            if "timestamp" in df.columns
            else F.lit(None).cast(schemas.TIME)
        )
        key_count = F.count_distinct("session_key").alias("session_keys")
        return df.agg(
            F.count("*").alias("row_count"),
            key_count,
            F.max(event_time).alias("last_time"),
        )

    return union_tables({name: compute_totals(df) for name, df in tables.items()})


def count_rows_by_day(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and distinct keys per table and UTC day (null for rows without a timestamp)."""
    return (
        union_tables(tables)
        .groupBy("table_name", day_of("timestamp").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("session_key").alias("session_keys"),
        )
    )


def count_rows_by_month(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per table and UTC month (null for rows without a timestamp)."""
    return (
        union_tables(tables)
        .groupBy("table_name", month_of("timestamp").alias("month"))
        .agg(F.count("*").alias("row_count"))
    )


def count_rows_by_key(star: Star) -> DataFrame:
    """Return the row count in each table and the last event time per session key."""
    aliases = dict(
        zip(star.tables, ("sessions", "page_views", "cart_adds", "purchases"))
    )
    counts = [
        F.count_if(F.col("table_name") == table).alias(name)
        for table, name in aliases.items()
    ]
    last_event = F.max("timestamp").alias("last_event")
    return union_tables(star.tables).groupBy("session_key").agg(*counts, last_event)


def compare_row_counts(before: DataFrame, after: DataFrame, *keys: str) -> DataFrame:
    """Compare two sets of row counts for the same tables, as ``rows_before`` and ``rows_after``.

    Any additional count columns come from ``after``.
    """
    extra_columns = [name for name in after.columns if name not in (*keys, "row_count")]
    before_counts = before.select(*keys, F.col("row_count").alias("rows_before"))
    after_counts = after.withColumnRenamed("row_count", "rows_after")
    return (
        before_counts.unionByName(after_counts, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *[
                F.zeroifnull(F.sum(n)).alias(n)
                for n in ("rows_before", "rows_after", *extra_columns)
            ]
        )
    )


def stream_totals(
    archive: DataFrame, star: Star, realtime_events: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Return totals for each output of the main streaming job, by window, minute or hour."""
    unit_count = F.lit(1).alias("total")
    hour = truncate_to_hour("timestamp").alias("period")
    minute_counts = realtime_events.select("timestamp", "count").toDF("period", "total")
    outputs = {
        "archive": archive.select(F.col("window_start").alias("period"), unit_count),
        schemas.REALTIME_EVENTS: minute_counts,
        **{
            name: events.select(hour, unit_count)
            for name, events in star.event_tables.items()
        },
        schemas.SESSIONS: star.sessions.select(unit_count),
        schemas.DEAD_LETTERS: dead_letters.select(unit_count),
    }
    return (
        union_tables(outputs, "output")
        .groupBy("output", "period")
        .agg(F.sum("total").alias("total"))
    )
