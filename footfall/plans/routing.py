"""Decode the raw feeds, validate their visits, and determine each record's destination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas
from footfall.operators import decoding, routing
from footfall.operators.parsing import parse_sessions, parse_visits
from footfall.operators.star import Star, with_item_count
from footfall.plans import sql
from footfall.reports import inventory
from footfall.runtime import StagingArea, new_scratch_dir
from footfall.sinks.dead_letters import DeadLetterStore, new_run_id
from footfall.sources import datasets
from footfall.streaming.visits import explode_raw_page_views


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one session row, with its session key, per valid visit in the raw files."""
    return routing.build_star_table(
        datasets.visit_lines(spark, data_dir), schemas.SESSIONS
    )


SESSIONS_SQL = (
    f"WITH {sql.VALIDATED_FILES} SELECT {sql.SESSION_COLUMNS} FROM valid_visits"
)


def session_key_sha256(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SHA-256 key and visit count of each distinct session in the raw files."""
    grouped = sessions(spark, data_dir).groupBy(*schemas.KEY_FIELDS, "session_key")
    return grouped.agg(F.count("*").alias("visits"))


SESSION_KEY_SHA256_SQL = f"""
WITH {sql.VALIDATED_FILES}
SELECT session_id, user_id, device_type, session_key, count(*) AS visits
FROM valid_visits GROUP BY ALL
"""


def pageview_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid page views from the raw files."""
    return routing.build_star_table(
        datasets.visit_lines(spark, data_dir), schemas.PAGEVIEWS
    )


PAGEVIEW_EVENTS_SQL = f"""
WITH {sql.VALIDATED_FILES}
SELECT session_key, {sql.PAGEVIEW_FIELDS} FROM valid_events WHERE event_type = 'page_view'
"""


def addtocart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid add-to-cart events from the raw files."""
    return routing.build_star_table(
        datasets.visit_lines(spark, data_dir), schemas.CART_ADDS
    )


ADDTOCART_EVENTS_SQL = f"""
WITH {sql.VALIDATED_FILES}
SELECT session_key, {sql.CART_ADD_FIELDS} FROM valid_events WHERE event_type = 'add_item_to_cart'
"""


def purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid purchases from the raw files, with item counts and unrounded amounts."""
    lines = datasets.visit_lines(spark, data_dir)
    return with_item_count(routing.build_star_table(lines, schemas.PURCHASES))


PURCHASE_EVENTS_SQL = f"""
WITH {sql.VALIDATED_FILES}
SELECT session_key, {sql.PURCHASE_FIELDS} FROM valid_events WHERE event_type = 'purchase'
"""


def invalid_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid lines and their rejection reasons as dead letters, then read them back."""
    visits = parse_sessions(datasets.visit_lines(spark, data_dir))
    rejected = _round_trip_dead_letters(routing.get_rejected_visits(visits))
    return rejected.select("file_name", "line_no", "reason", "payload")


INVALID_SESSIONS_SQL = f"""
WITH {sql.VALIDATED_FILES}
SELECT file_name, line_no, visit_reason AS reason, line AS payload
FROM visits WHERE visit_reason IS NOT NULL
"""


def invalid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid events of valid visits as dead letters with reasons, then read them back."""
    visits = parse_visits(datasets.visit_lines(spark, data_dir), details=())
    rejected = _round_trip_dead_letters(routing.rejected_events(visits))
    return rejected.select(
        "file_name", "line_no", "event_index", "session_key", "reason", "payload"
    )


# The same payload can be serialized in different ways, so compare it as parsed JSON.
INVALID_EVENTS_SQL = f"""
WITH {sql.VALIDATED_FILES}
SELECT file_name, line_no, event_index, session_key, event_reason AS reason,
    coalesce(element::VARCHAR, 'null') AS payload
FROM elements WHERE visit_reason IS NULL AND event_reason IS NOT NULL
"""


def route_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw files once and split them into four star schema tables and dead letters."""
    visits = StagingArea(parse_visits(datasets.visit_lines(spark, data_dir))).rows
    return inventory.short_listing(
        Star.of(routing.build_star_rows(visits)), routing.dead_letters(visits)
    )


ROUTE_VISITS_SQL = f"WITH {sql.VALIDATED_FILES} {sql.SHORT_LISTING}"


def decode_push_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the visit payload of each push request. The payload is null if decoding fails."""
    return decoding.decode_push_requests(datasets.push_requests(spark, data_dir)).drop(
        "undecoded"
    )


DECODE_PUSH_ENVELOPES_SQL = f"WITH {sql.PUSHED_LINES} FROM lines"


def extract_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per page view event in each message, without validation."""
    return explode_raw_page_views(datasets.messages(spark, data_dir))


EXTRACT_PAGE_VIEWS_SQL = f"""
WITH {sql.VALIDATED_MESSAGES}
SELECT message_id, publish_time, event_type FROM elements WHERE event_type = 'page_view'
"""


def _round_trip_dead_letters(dead_letters: DataFrame) -> DataFrame:
    spark = dead_letters.sparkSession
    run_id = new_run_id()
    store = DeadLetterStore(spark, new_scratch_dir(spark, "dead-letters"))
    store.write(dead_letters, run_id)
    return store.read(run_id)
