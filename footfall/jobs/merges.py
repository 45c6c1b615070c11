"""Upsert new visits into tables with one row per session or order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import money
from footfall.operators import routing
from footfall.operators.joins import join_dimension
from footfall.operators.parsing import parse_sessions
from footfall.operators.star import SESSION_ATTRIBUTES
from footfall.runtime import checkpointed, run_concurrently, staged
from footfall.schemas import PURCHASES
from footfall.sinks.dead_letters import DeadLetterStore, new_run_id
from footfall.sinks.tables import STORED_IN_COLUMN, Table
from footfall.sources.files import add_line_numbers

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
KEPT = "kept"

ORDER_KEY = ["session_key", "order_id"]


def upsert_sessions(
    lines: DataFrame, table: Table, dead_letter_store: DeadLetterStore
) -> DataFrame:
    """Upsert the valid visits in ``lines`` into a sessions table, leaving one row per key.

    Duplicate keys in the table, such as after a batch load, are first deduplicated to the row that
    sorts lowest. For each incoming key, the last visit by file name and line number replaces the
    entire existing row. Only files containing a changed or duplicate key are rewritten. Returns
    the updated table, with the ``action`` taken on each row.
    """
    existing = table.read_with_files()
    with staged(parse_sessions(lines)) as parsed:
        visits = add_line_numbers(parsed)
        affected_sessions, _ = run_concurrently(
            table.spark,
            [
                partial(checkpointed, _get_session_changes(visits, existing)),
                partial(
                    dead_letter_store.write,
                    routing.get_rejected_visits(visits),
                    new_run_id(),
                ),
            ],
        )
    changed_rows = affected_sessions.filter("is_changed")
    if not changed_rows.isEmpty():
        # Safe to collect: bounded by the number of files in the table.
        files = [
            file
            for (file,) in changed_rows.select(F.explode("files")).distinct().collect()
        ]
        retained_rows = existing.filter(F.col(STORED_IN_COLUMN).isin(files)).drop(
            STORED_IN_COLUMN
        )
        retained_rows = join_dimension(
            retained_rows,
            changed_rows.select("session_key"),
            "session_key",
            "left_anti",
        )
        table.replace_files(
            retained_rows.unionByName(changed_rows.select(*retained_rows.columns)),
            files,
        )
    actions = affected_sessions.select("session_key", "action")
    return table.read().join(actions, "session_key", "left").fillna({"action": KEPT})


def merge_orders(
    lines: DataFrame, table: Table, quarantine: Table, load_id: str
) -> DataFrame:
    """Merge the valid purchases in ``lines`` into a time-partitioned orders table.

    The merge key is the session key and order id. The latest version is kept, with ties going to
    the existing row, then the larger amount. Only partitions that gain or lose a row are rewritten.
    Purchases without an order id are appended to ``quarantine``, once per ``load_id``. Returns the
    updated table, with the number of ``versions`` seen and the ``action`` taken for each order.
    """
    table = table.as_stored()
    existing = table.read()
    has_order_id = F.col("order_id").isNotNull()
    with staged(routing.build_star_table(lines, PURCHASES)) as incoming:
        orders, *_ = run_concurrently(
            table.spark,
            [
                partial(
                    checkpointed, _resolve_order_versions(table, existing, incoming)
                ),
                partial(
                    quarantine.append,
                    existing.filter(~has_order_id),
                    f"{load_id}-stored",
                ),
                partial(
                    quarantine.append,
                    incoming.filter(~has_order_id),
                    f"{load_id}-incoming",
                ),
            ],
        )
    affected_periods = orders.select(F.explode("touched")).union(
        existing.filter(~has_order_id).select(table.layout.period())
    )
    # Safe to collect: bounded by the number of partitions in the table.
    periods = [period for (period,) in affected_periods.distinct().collect()]
    if periods:
        table.replace_periods(orders.select(*table.schema.names), periods)
    amount = money.rounded(F.col("amount")).alias("amount")
    actions = orders.select(*ORDER_KEY, "versions", "action")
    return (
        table.read()
        .select(*ORDER_KEY, "timestamp", amount)
        .join(actions, ORDER_KEY, "left")
    )


def _get_session_changes(visits: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the row to keep for each incoming or duplicate key, and the ``files`` containing the key."""
    attributes = F.struct(*SESSION_ATTRIBUTES)
    sequenced_row = F.struct("file_name", "line_no", attributes.alias("row")).alias(
        "arrival"
    )
    incoming = routing.build_session_rows(visits, "file_name", "line_no").select(
        "session_key", sequenced_row
    )
    old = F.col("old")
    new = F.col("new")
    has_duplicates = F.col("copies") > 1
    action = (
        F.when(new.isNull(), KEPT)
        .when(old.isNull(), INSERTED)
        .when(old == new, UNCHANGED)
        .otherwise(UPDATED)
    )
    return (
        existing.select("session_key", attributes.alias("old"), STORED_IN_COLUMN)
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy("session_key")
        .agg(
            F.min("old").alias("old"),
            F.count("old").alias("copies"),
            F.collect_set(STORED_IN_COLUMN).alias("files"),
            F.max("arrival")["row"].alias("new"),
        )
        .filter(new.isNotNull() | has_duplicates)
        .withColumns({"row": F.coalesce(new, old), "action": action})
        .withColumn("is_changed", has_duplicates | (F.col("action") != UNCHANGED))
        .select("session_key", "row.*", "action", "is_changed", "files")
    )


def _resolve_order_versions(
    table: Table, existing: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return the latest version of each order, with the partitions to rewrite in ``touched``."""
    versions = existing.withColumn("is_stored", F.lit(True)).unionByName(
        incoming.withColumn("is_stored", F.lit(False))
    )
    is_stored = F.col("is_stored")
    period = table.layout.period()
    stored_versions = F.col("stored_versions")
    action = (
        F.when(stored_versions == 0, INSERTED).when(is_stored, KEPT).otherwise(UPDATED)
    )
    needs_rewrite = ~is_stored | (stored_versions > 1)
    return (
        versions.filter(F.col("order_id").isNotNull())
        .groupBy(*ORDER_KEY)
        .agg(
            F.max(
                F.struct("timestamp", "is_stored", "amount", "currency", "items")
            ).alias("kept"),
            F.count("*").alias("versions"),
            F.count_if(is_stored).alias("stored_versions"),
            F.collect_set(F.when(is_stored, period)).alias("stored_periods"),
        )
        .select(*ORDER_KEY, "kept.*", "versions", "stored_versions", "stored_periods")
        .select(
            *table.schema.names,
            "versions",
            action.alias("action"),
            F.when(needs_rewrite, F.array_append("stored_periods", period)).alias(
                "touched"
            ),
        )
    )
