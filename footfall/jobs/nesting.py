"""Rebuild nested sessions from the star tables, which also include visits missing from the lake."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.errors import BadArgument
from footfall.operators.joins import Dimension
from footfall.operators.ordered import with_places
from footfall.operators.star import (
    DETAIL_COLUMNS,
    SESSION_ATTRIBUTES,
    Star,
    count_events_per_session,
    unique_sessions,
    with_sessions,
)
from footfall.schemas import (
    DETAILS,
    EVENT_TABLES,
    INT32,
    STAR_SCHEMAS,
    STRING,
    VISIT,
    make_struct,
)
from footfall.sinks.tables import Table
from footfall.sinks.warehouse import Warehouse

EVENTS_PER_ROW = 1_000
NESTED_SESSION = StructType([*make_struct(session_key=STRING, part=INT32), *VISIT])


def rebuild_nested(
    spark: SparkSession,
    warehouse: str,
    output: str,
    events_per_row: int = EVENTS_PER_ROW,
) -> Table:
    """Overwrite the table at ``output`` with :func:`build_nested_sessions` applied to a warehouse."""
    table = Table(spark, output, NESTED_SESSION)
    table.replace(
        build_nested_sessions(Warehouse(spark, warehouse).read(), events_per_row)
    )
    return table


def build_nested_sessions(
    star: Star, events_per_row: int = EVENTS_PER_ROW
) -> DataFrame:
    """Denormalize the star tables into lake-style rows, nesting each event row under its session key.

    Events are sorted by timestamp, type, then page, product or order, with nulls last. A new
    ``part`` starts every ``events_per_row`` events, so no single row or task holds all of a hot
    key. Keys without events get an empty array, and keys without a session get null session fields.

    Events are counted first to detect hot keys. Only those keys' events need row numbers; all
    others are shuffled just once, by session key.
    """
    if events_per_row < 1:
        raise BadArgument(f"A row must hold at least one event, not {events_per_row}")
    event_counts = count_events_per_session(star.events(), "events")
    hot_keys = Dimension(
        event_counts.filter(F.col("events") > events_per_row).drop("events"),
        "session_key",
    )
    single_row = _nest_single_row(
        Star(lambda name: hot_keys.join(star.table(name), "left_anti"))
    )
    chunked = _nest_chunked(
        Star(lambda name: hot_keys.join(star.table(name), "left_semi")), events_per_row
    )
    return single_row.unionByName(chunked).select(*NESTED_SESSION.names)


def _nest_single_row(star: Star) -> DataFrame:
    """Nest keys whose events fit in one row. Events are shuffled with only their own table's columns."""
    event_dfs = [
        df.select("session_key", F.struct(*STAR_SCHEMAS[name].names[1:]).alias(name))
        for name, df in star.event_tables.items()
    ]
    # A null join key matches neither events nor a session.
    has_key = F.col("session_key").isNotNull()
    attributes = [
        F.when(has_key, F.col(name)).alias(name) for name in SESSION_ATTRIBUTES
    ]
    events_by_session = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), event_dfs)
        .filter(has_key)
        .groupBy("session_key")
        .agg(*[F.collect_list(name).alias(name) for name in EVENT_TABLES])
    )

    def to_sortable_events(name: str) -> Column:
        return F.transform(
            F.coalesce(name, F.array()),
            lambda row: F.struct(*_sortable_event_columns(name, row)),
        )

    events = F.sort_array(F.concat(*map(to_sortable_events, EVENT_TABLES)))["element"]
    # Both sides are already grouped by the join key, so this join needs no shuffle and has no skew.
    return events_by_session.join(
        unique_sessions(star.sessions), "session_key", "full"
    ).select("session_key", F.lit(0).alias("part"), events.alias("events"), *attributes)


def _nest_chunked(star: Star, events_per_row: int) -> DataFrame:
    """Nest each key's events in chunks of up to ``events_per_row``, omitting keys without events."""
    event_dfs = [
        df.select("session_key", *_sortable_event_columns(name, df))
        for name, df in star.event_tables.items()
    ]
    events = reduce(DataFrame.unionByName, event_dfs)
    tiebreakers = [
        F.col(name) for name in ("type_rank", "lacks_detail", "detail", "element")
    ]
    chunk_index = F.floor(F.col("place") / events_per_row).cast(INT32)
    chunks = (
        with_places(events, ["session_key"], "timestamp", tiebreakers, "place")
        .groupBy("session_key", chunk_index.alias("part"))
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "element")))["element"].alias(
                "events"
            )
        )
    )
    return with_sessions(chunks, star.sessions)


def _sortable_event_columns(table_name: str, row: Column | DataFrame) -> list[Column]:
    """Return an event row's sort keys, followed by the row as an ``element`` of a visit's events."""
    details = [
        (
            row[f.name]
            if f.name in STAR_SCHEMAS[table_name].names
            else F.lit(None).cast(f.dataType)
        ).alias(f.name)
        for f in DETAILS
    ]
    time = row["timestamp"]
    detail = row[DETAIL_COLUMNS[table_name]]
    event_type = F.lit(EVENT_TABLES[table_name]).alias("event_type")
    event = F.struct(
        event_type, time.alias("timestamp"), F.struct(*details).alias("details")
    )
    return [
        time.isNull().alias("lacks_time"),
        time.alias("timestamp"),
        F.lit(list(EVENT_TABLES).index(table_name)).alias("type_rank"),
        detail.isNull().alias("lacks_detail"),
        detail.alias("detail"),
        F.struct(event.alias("event")).alias("element"),
    ]
