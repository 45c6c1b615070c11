"""Plans that join and filter the star schema tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import star
from footfall.plans import sql
from footfall.sources import datasets

# Shared account used by the in-store terminals.
KIOSK_USER = "UID-kiosk"


def purchase_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode purchases into one row per item."""
    return star.explode_purchase_items(datasets.star(spark, data_dir).purchases)


PURCHASE_ITEMS_SQL = """
SELECT session_key, timestamp, order_id, item_index, unnest(item)
FROM (
    SELECT *, unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INTEGER AS item_index
    FROM dw_purchases
)
"""


def events_with_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join events to their session attributes, keeping exactly one row per event."""
    tables = datasets.star(spark, data_dir)
    return star.with_sessions(tables.events(), tables.sessions)


EVENTS_WITH_SESSIONS_SQL = f"""
WITH {sql.STAR_EVENTS}, {sql.UNIQUE_SESSIONS}
FROM star_events LEFT JOIN unique_sessions USING (session_key)
"""


def slice_events(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 2, 20),
    last_day: date = date(2025, 3, 10),
    user_id: str | None = KIOSK_USER,
    session_id: str | None = None,
) -> DataFrame:
    """Filter events by date range and by user or session."""
    tables = datasets.star(spark, data_dir, first_day, last_day)
    return star.slice_events(tables, first_day, last_day, user_id, session_id)


SLICE_EVENTS_SQL = f"""
WITH {sql.STAR_EVENTS}
FROM star_events
WHERE timestamp::DATE BETWEEN '2025-02-20' AND '2025-03-10'
    AND session_key IN (SELECT session_key FROM dw_sessions WHERE user_id = '{KIOSK_USER}')
"""
