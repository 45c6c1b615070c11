"""Flatten nested lake data and derive star schema rows without validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas
from footfall.operators import lake
from footfall.operators.star import with_item_count
from footfall.plans import sql
from footfall.sources import datasets

_KEY_AND_IDS = f"sha1({sql.KEY_TEXT}) AS session_key, session_id, user_id"


def unnest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten events of all types into one wide row per event."""
    return lake.unnest_events(datasets.lake(spark, data_dir))


UNNEST_EVENTS_SQL = f"""
WITH {sql.LAKE_EVENTS}
SELECT * EXCLUDE (visit, geolocation, user_agent, items), len(items)::INTEGER AS item_count
FROM lake_events
"""


def elt_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one session row per visit, with its SHA-1 session key."""
    return _build_star_table(spark, data_dir, schemas.SESSIONS)


ELT_SESSIONS_SQL = (
    f"SELECT {_KEY_AND_IDS}, user_agent, geolocation, device_type FROM lake_visits"
)


def session_key_sha1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct session's visit count and SHA-1 key (null if any key field is null)."""
    grouped = elt_sessions(spark, data_dir).groupBy(*schemas.KEY_FIELDS, "session_key")
    return grouped.agg(F.count("*").alias("visits"))


SESSION_KEY_SHA1_SQL = f"""
SELECT session_id, user_id, device_type, sha1({sql.KEY_TEXT}) AS session_key, count(*) AS visits
FROM lake_visits GROUP BY ALL
"""


def elt_pageview_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all page views with their session and user IDs."""
    return _build_star_table(spark, data_dir, schemas.PAGEVIEWS)


ELT_PAGEVIEW_EVENTS_SQL = f"""
WITH {sql.LAKE_EVENTS}
SELECT {_KEY_AND_IDS}, {sql.PAGEVIEW_FIELDS} FROM lake_events WHERE event_type = 'page_view'
"""


def elt_addtocart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all add-to-cart events with their session and user IDs."""
    return _build_star_table(spark, data_dir, schemas.CART_ADDS)


ELT_ADDTOCART_EVENTS_SQL = f"""
WITH {sql.LAKE_EVENTS}
SELECT {_KEY_AND_IDS}, {sql.CART_ADD_FIELDS} FROM lake_events WHERE event_type = 'add_item_to_cart'
"""


def elt_purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all purchases with their session and user IDs, rounded amounts and item counts."""
    return with_item_count(_build_star_table(spark, data_dir, schemas.PURCHASES))


ELT_PURCHASE_EVENTS_SQL = f"""
WITH {sql.LAKE_EVENTS}
SELECT {_KEY_AND_IDS}, timestamp, order_id, currency, {sql.round_to_cents("amount")}::DOUBLE AS amount,
    len(items)::INTEGER AS item_count
FROM lake_events WHERE event_type = 'purchase'
"""


def _build_star_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return lake.build_star_table(datasets.lake(spark, data_dir), table_name)
