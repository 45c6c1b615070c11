"""The star schema, plus the joins and filters shared by reports.

Reloaded visits and resumed sessions produce duplicate keys in ``sessions``. Every join therefore
deduplicates with :func:`unique_sessions` to avoid fanning out event rows.
"""

from collections.abc import Callable, Mapping
from datetime import UTC, date, datetime, time
from functools import cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall import schemas
from footfall.functions import money
from footfall.operators.joins import join_dimension

SESSION_ATTRIBUTES = tuple(schemas.STAR_SCHEMAS[schemas.SESSIONS].names[1:])

# The main descriptive column of each event table.
DETAIL_COLUMNS = {
    schemas.PAGEVIEWS: "page_url",
    schemas.CART_ADDS: "product_id",
    schemas.PURCHASES: "order_id",
}

# The count column name that reports use for each event type.
COUNT_NAMES = {
    schemas.PAGE_VIEW: "page_views",
    schemas.CART_ADD: "cart_adds",
    schemas.PURCHASE: "purchases",
}


class Star:
    """The four star schema tables, each loaded by name with ``read_table`` on first access."""

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self.table = cache(read_table)

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> "Star":
        return cls(lambda name: tables[name])

    @property
    def sessions(self) -> DataFrame:
        return self.table(schemas.SESSIONS)

    @property
    def pageviews(self) -> DataFrame:
        return self.table(schemas.PAGEVIEWS)

    @property
    def cart_adds(self) -> DataFrame:
        return self.table(schemas.CART_ADDS)

    @property
    def purchases(self) -> DataFrame:
        return self.table(schemas.PURCHASES)

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in schemas.STAR_SCHEMAS}

    @property
    def event_tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in schemas.EVENT_TABLES}

    def between(self, start_date: date | None, end_date: date | None) -> "Star":
        """Filter events, but not sessions, to an inclusive UTC date range (``None``: unbounded)."""
        in_range = F.lit(True)
        if start_date:
            in_range &= F.col("timestamp") >= datetime.combine(
                start_date, time.min, UTC
            )
        if end_date:
            in_range &= F.col("timestamp") <= datetime.combine(end_date, time.max, UTC)

        def read_table(name: str) -> DataFrame:
            return (
                self.sessions
                if name == schemas.SESSIONS
                else self.table(name).filter(in_range)
            )

        return Star(read_table)

    def events(self) -> DataFrame:
        """Union all events as ``event_type``, ``session_key``, ``timestamp`` and ``detail``."""
        event_dfs = [
            df.select(
                F.lit(schemas.EVENT_TABLES[table]).alias("event_type"),
                "session_key",
                "timestamp",
                F.col(DETAIL_COLUMNS[table]).alias("detail"),
            )
            for table, df in self.event_tables.items()
        ]
        return reduce(DataFrame.unionByName, event_dfs)


def unique_sessions(sessions: DataFrame, *attributes: str) -> DataFrame:
    """Deduplicate sessions by key, keeping the smallest row's ``attributes`` (all by default).

    Rows are compared column by column, nulls first. Columns after the last requested attribute
    cannot affect the result and are not read.
    """
    attributes = attributes or SESSION_ATTRIBUTES
    order_cols = SESSION_ATTRIBUTES[
        : max(map(SESSION_ATTRIBUTES.index, attributes)) + 1
    ]
    return (
        sessions.groupBy("session_key")
        .agg(F.min(F.struct(*order_cols)).alias("least"))
        .select(
            "session_key", *[F.col("least")[name].alias(name) for name in attributes]
        )
    )


def with_sessions(
    events: DataFrame, sessions: DataFrame, *attributes: str, how: str = "left"
) -> DataFrame:
    """Join session ``attributes`` onto events. By default, unmatched events get nulls."""
    joined = join_dimension(
        events, unique_sessions(sessions, *attributes), "session_key", how
    )
    return joined.select(*events.columns, *(attributes or SESSION_ATTRIBUTES))


def count_events_per_session(events: DataFrame, name: str) -> DataFrame:
    """Count events per session key. Joining on these counts avoids skew from hot keys."""
    return events.groupBy("session_key").agg(F.count("*").alias(name))


def slice_events(
    star: Star,
    start_date: date | None,
    end_date: date | None,
    user_id: str | None = None,
    session_id: str | None = None,
    session_key: str | None = None,
) -> DataFrame:
    """Return the events in an inclusive UTC date range, optionally for one user or session.

    Read a stored warehouse with the same dates to prune the months outside the range.
    """
    events = star.between(start_date, end_date).events()
    if session_key is not None:
        events = events.filter(F.col("session_key") == session_key)
    if user_id is None and session_id is None:
        return events
    sessions = star.sessions
    if user_id is not None:
        sessions = sessions.filter(F.col("user_id") == user_id)
    if session_id is not None:
        sessions = sessions.filter(F.col("session_id") == session_id)
    session_keys = sessions.select("session_key").distinct()
    return join_dimension(events, session_keys, "session_key", "left_semi").select(
        *events.columns
    )


def explode_purchase_items(purchases: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per item. Do not sum the order amount at this grain."""
    purchase_cols = ["session_key", "timestamp", "order_id"]
    return purchases.select(
        *purchase_cols, F.posexplode("items").alias("item_index", "item")
    ).select(*purchase_cols, "item_index", "item.*")


def sold_items(purchases: DataFrame) -> DataFrame:
    """Explode items like :func:`explode_purchase_items`, omitting indexes and null elements.

    Distinguishing a null element from an all-null struct forces Spark to read every item field.
    """
    purchase_cols = ["session_key", "timestamp", "order_id"]
    return purchases.select(*purchase_cols, F.inline(F.array_compact("items")))


def get_sold_products(purchases: DataFrame) -> DataFrame:
    """Return one row per item with a non-null ``product_id``, reading no other item fields."""
    products = F.explode(F.array_compact("items.product_id")).alias("product_id")
    return purchases.select("session_key", "timestamp", "order_id", products)


def with_rounded_amounts(purchases: DataFrame) -> DataFrame:
    """Round ``amount`` to remove floating-point error introduced by clients."""
    return purchases.withColumn("amount", money.rounded(F.col("amount")))


def with_item_count(purchases: DataFrame) -> DataFrame:
    """Flatten purchases by replacing the ``items`` array with ``item_count``."""
    return purchases.withColumn("item_count", F.array_size("items")).drop("items")
