"""Data quality checks for the raw feeds, the lake and the star schema tables."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import sql
from footfall.reports import feeds, quality
from footfall.sources import datasets


def session_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find session IDs shared by multiple users or devices."""
    return quality.session_id_collisions(datasets.star(spark, data_dir).sessions)


SESSION_ID_COLLISIONS_SQL = """
SELECT session_id, count(DISTINCT user_id) AS users, count(DISTINCT session_key) AS session_keys
FROM dw_sessions GROUP BY ALL HAVING session_keys > 1
"""


def session_key_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each lake session to its SHA-1 and SHA-256 keys."""
    return quality.session_key_crosswalk(datasets.lake(spark, data_dir))


SESSION_KEY_CROSSWALK_SQL = f"""
SELECT session_id, user_id, device_type, sha1(key_text) AS sha1_key, sha256(key_text) AS sha256_key,
    count(*) AS visits, count(*) OVER (PARTITION BY key_text) > 1 AS ambiguous
FROM (SELECT *, {sql.KEY_TEXT} AS key_text FROM lake_visits)
WHERE key_text IS NOT NULL GROUP BY 1, 2, 3, key_text
"""


def purchase_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's amount against the sum of its line items."""
    return quality.purchase_amount_audit(datasets.star(spark, data_dir).purchases)


PURCHASE_AMOUNT_AUDIT_SQL = f"""
SELECT session_key, order_id, amount, exact::VARCHAR::DOUBLE AS items_total,
    CASE WHEN amount = items_total THEN 'ok' WHEN {sql.round_to_cents("amount")} = exact THEN 'float_noise'
        ELSE 'mismatch' END AS status
FROM (
    SELECT *,
        coalesce(list_sum([{sql.line_total("i.price", "i.quantity")} FOR i IN items]), 0) AS exact
    FROM dw_purchases
)
"""


def reconcile_visit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each candidate join key preserves the total page view count."""
    return quality.reconcile_visit_totals(datasets.lake(spark, data_dir))


RECONCILE_VISIT_TOTALS_SQL = f"""
WITH {sql.LAKE_EVENTS},
views AS (
    SELECT session_id, {sql.KEY_TEXT} AS key_text FROM lake_events WHERE event_type = 'page_view'
),
sessions AS (SELECT session_id, {sql.KEY_TEXT} AS key_text FROM lake_visits),
joins(join_key, joined_total) AS (
    SELECT 'session_id', count(*) FROM views LEFT JOIN sessions USING (session_id)
    UNION ALL SELECT 'session_key', count(*) FROM views LEFT JOIN sessions USING (key_text)
    UNION ALL SELECT 'unique_session_key', count(*)
        FROM views LEFT JOIN (SELECT DISTINCT key_text FROM sessions) USING (key_text)
)
SELECT join_key, page_total, joined_total, page_total = joined_total AS matches
FROM (SELECT *, (SELECT count(*) FROM views) AS page_total FROM joins)
"""


def lake_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty and distinct values of each event field, per event type."""
    return quality.lake_null_profile(datasets.lake(spark, data_dir))


LAKE_NULL_PROFILE_SQL = f"""
WITH {sql.LAKE_EVENTS}
SELECT event_type, field, count(*) AS event_count, count(*) - count(value) AS null_count,
    count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count
FROM (SELECT COLUMNS(*)::VARCHAR FROM lake_events)
UNPIVOT INCLUDE NULLS (value FOR field IN (timestamp, page_url, referrer_url, product_id,
    product_name, category, price, quantity, order_id, amount, currency))
GROUP BY ALL
"""


def api_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lake records that violate each rule of the published visit schema."""
    return quality.api_rule_violations(datasets.lake(spark, data_dir))


def _build_rule_sql(rule_name: str, condition: str, table: str) -> str:
    violations = f"count(*) FILTER (({condition}) IS NOT TRUE) AS violations"
    return (
        f"SELECT '{rule_name}' AS rule, count(*) AS checked, {violations} FROM {table}"
    )


_KNOWN_CATEGORY = "category IN ('hardware', 'software', 'peripherals')"
_HAS_CART_FIELDS = (
    "product_id NOTNULL AND product_name NOTNULL AND price NOTNULL AND quantity NOTNULL"
)
_HAS_PURCHASE_FIELDS = (
    "order_id NOTNULL AND amount NOTNULL AND currency NOTNULL AND items NOTNULL"
)
_KNOWN_TYPE = "event_type IN ('page_view', 'add_item_to_cart', 'purchase')"

API_RULE_VIOLATIONS_SQL = f"""
WITH {sql.LAKE_EVENTS},
views AS (FROM lake_events WHERE event_type = 'page_view'),
carts AS (FROM lake_events WHERE event_type = 'add_item_to_cart'),
purchases AS (FROM lake_events WHERE event_type = 'purchase'),
bought AS (SELECT unnest(items).category AS category FROM purchases)
{_build_rule_sql("device_type", "device_type IN ('desktop', 'mobile', 'tablet')", "lake")}
UNION ALL {_build_rule_sql("geolocation", sql.IS_VALID_LOCATION, "lake")}
UNION ALL {_build_rule_sql("event_type", _KNOWN_TYPE, "lake_events")}
UNION ALL {_build_rule_sql("timestamp", "timestamp NOTNULL", "lake_events")}
UNION ALL {_build_rule_sql("page_url", "page_url NOTNULL", "views")}
UNION ALL {_build_rule_sql("cart_category", _KNOWN_CATEGORY, "carts")}
UNION ALL {_build_rule_sql("cart_fields", _HAS_CART_FIELDS, "carts")}
UNION ALL {_build_rule_sql("purchase_fields", _HAS_PURCHASE_FIELDS, "purchases")}
UNION ALL {_build_rule_sql("item_category", _KNOWN_CATEGORY, "bought")}
"""


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, orphaned rows and null timestamps in each star schema table."""
    metrics = quality.star_integrity(datasets.star(spark, data_dir))
    return metrics.replace(datasets.STAR_TABLE_NAMES, subset="table_name")


def _build_integrity_sql(
    table: str, ref_table: str, no_time: str = "timestamp IS NULL"
) -> str:
    return f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
        count(DISTINCT session_key) AS session_keys,
        coalesce((SELECT count(*) FROM {table} GROUP BY session_key ORDER BY 1 DESC LIMIT 1), 0)
            AS largest_key_rows,
        count(*) FILTER (session_key NOT IN (SELECT session_key FROM {ref_table})) AS unmatched_rows,
        count(*) FILTER ({no_time}) AS null_times
    FROM {table}"""


STAR_INTEGRITY_CHECK_SQL = f"""
WITH {sql.STAR_EVENTS}
{_build_integrity_sql("dw_sessions", "star_events", no_time="false")}
UNION ALL {_build_integrity_sql("dw_pageviews", "dw_sessions")}
UNION ALL {_build_integrity_sql("dw_cart_adds", "dw_sessions")}
UNION ALL {_build_integrity_sql("dw_purchases", "dw_sessions")}
"""


def suspected_bot_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions whose peak page view rate suggests bot traffic."""
    return quality.suspected_bot_sessions(datasets.star(spark, data_dir).pageviews)


SUSPECTED_BOT_SESSIONS_SQL = """
WITH bursts AS (
    SELECT *, count(*) OVER (
        PARTITION BY session_key ORDER BY epoch_us(timestamp)
        RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
    ) AS burst
    FROM (SELECT DISTINCT * FROM dw_pageviews) WHERE timestamp IS NOT NULL
)
SELECT session_key, max(burst) AS peak_views,
    first(timestamp ORDER BY burst DESC, timestamp) AS peak_start,
    count(*) AS views, count(DISTINCT page_url) AS distinct_pages
FROM bursts GROUP BY ALL HAVING peak_views >= 20
"""


def visit_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every JSON path and type in the raw files."""
    return feeds.profile_schema(datasets.visit_lines(spark, data_dir))


VISIT_SCHEMA_CENSUS_SQL = f"""
WITH RECURSIVE {sql.FILE_LINES},
nodes AS (
    SELECT file_name, line_no, NULL::VARCHAR AS path, {sql.json_object("line")} AS node FROM lines
    UNION ALL
    SELECT file_name, line_no,
        if(json_type(node) = 'ARRAY', n.path || '[]', concat_ws('.', n.path, child.key)),
        coalesce(child.value, 'null'::JSON)
    FROM nodes n, json_each(node) child WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT path,
    CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE replace(lower(json_type(node)), 'varchar', 'string') END AS json_type,
    count(*) AS occurrences, count(DISTINCT (file_name, line_no)) AS lines,
    min(file_name) AS first_file
FROM nodes WHERE path IS NOT NULL GROUP BY ALL
"""


def push_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly delivery lag and redelivery counts for push messages."""
    return feeds.push_delivery_report(datasets.push_requests(spark, data_dir))


PUSH_DELIVERY_REPORT_SQL = f"""
WITH headers AS (
    SELECT *, json_extract_string(doc, '$.message.messageId') AS message_id,
        {sql.json_time("doc", "message.publishTime")} AS published,
        (json_type(doc, '$.message.messageId') = 'VARCHAR' AND published NOTNULL) IS TRUE
            AS readable
    FROM (SELECT *, {sql.json_object("body")} AS doc FROM push_requests)
),
deliveries AS (
    SELECT *,
        CASE WHEN readable AND row_number() OVER (
            PARTITION BY readable, message_id ORDER BY received_at, request_id) = 1
        THEN (epoch_us(received_at) - epoch_us(published)) / 1e6 END AS delay
    FROM headers
)
SELECT date_trunc('hour', received_at) AS hour, count(*) AS requests,
    count(*) FILTER (NOT readable) AS unreadable,
    count(*) FILTER (readable AND delay IS NULL) AS redeliveries,
    count(*) FILTER (delay > 60) AS late, median(delay) AS median_lag, max(delay) AS max_lag
FROM deliveries GROUP BY ALL
"""
