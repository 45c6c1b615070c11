"""User journey and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import sql
from footfall.reports import journeys, paths, patterns
from footfall.sources import datasets


def visit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one flat row of behavioural features per lake visit."""
    return journeys.visit_features(datasets.lake(spark, data_dir))


VISIT_FEATURES_SQL = f"""
WITH {sql.LAKE_EVENTS}
SELECT l.session_id, l.user_id, l.device_type,
    (count(*) FILTER (event_type = 'page_view'))::INTEGER AS page_views,
    (count(*) FILTER (event_type = 'add_item_to_cart'))::INTEGER AS cart_adds,
    (count(*) FILTER (event_type = 'purchase'))::INTEGER AS purchases,
    (count(DISTINCT page_url) FILTER (event_type = 'page_view'))::INTEGER AS distinct_pages,
    sum(if(event_type = 'add_item_to_cart', {sql.line_total()}, 0))::DOUBLE AS cart_value,
    min(timestamp) AS started_at,
    (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1e6 AS duration_seconds,
    first(page_url ORDER BY timestamp NULLS LAST, event_index)
        FILTER (event_type = 'page_view') AS landing_url,
    first(referrer_url ORDER BY timestamp NULLS LAST, event_index)
        FILTER (event_type = 'page_view') AS entry_referrer
FROM lake l LEFT JOIN lake_events USING (visit) GROUP BY visit, 1, 2, 3
"""


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per device at each step of the ordered view, cart, purchase funnel."""
    return journeys.conversion_funnel(datasets.star(spark, data_dir))


CONVERSION_FUNNEL_SQL = f"""
WITH {sql.UNIQUE_SESSIONS},
one AS (SELECT session_key, min(timestamp) AS t1 FROM dw_pageviews GROUP BY 1),
two AS (
    SELECT session_key, min(timestamp) AS t2
    FROM dw_cart_adds JOIN one USING (session_key) WHERE timestamp >= t1 GROUP BY 1
),
three AS (
    SELECT session_key, min(timestamp) AS t3
    FROM dw_purchases JOIN two USING (session_key) WHERE timestamp >= t2 GROUP BY 1
)
SELECT device_type, count(*) AS sessions, count(t1) AS viewed, count(t2) AS carted,
    count(t3) AS purchased, median((epoch_us(t3) - epoch_us(t1)) / 1e6) AS median_seconds
FROM unique_sessions LEFT JOIN one USING (session_key) LEFT JOIN two USING (session_key)
LEFT JOIN three USING (session_key) GROUP BY ALL
"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions within sessions."""
    return journeys.page_transitions(datasets.star(spark, data_dir).pageviews)


PAGE_TRANSITIONS_SQL = f"""
WITH {sql.VIEW_SEQUENCE}
SELECT page_url AS from_url, next_url AS to_url, count(*) AS moves,
    count(DISTINCT session_key) AS session_keys,
    count(*) / sum(count(*)) OVER (PARTITION BY page_url) AS share
FROM view_sequence WHERE stay IS NOT NULL GROUP BY page_url, next_url
"""


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entries, exits, bounces and mean time on page per URL."""
    return journeys.page_engagement(datasets.star(spark, data_dir).pageviews)


PAGE_ENGAGEMENT_SQL = f"""
WITH {sql.VIEW_SEQUENCE}
SELECT page_url, count(*) AS views, count(*) FILTER (is_entry) AS entries,
    count(*) FILTER (stay IS NULL) AS exits, count(*) FILTER (is_entry AND stay IS NULL) AS bounces,
    sum((stay * 1e6)::BIGINT) / count(stay) / 1e6 AS mean_seconds
FROM view_sequence GROUP BY ALL
"""


def resessionize_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, splitting on inactivity gaps longer than 30 minutes."""
    return journeys.resessionize_by_inactivity(datasets.star(spark, data_dir))


RESESSIONIZE_BY_INACTIVITY_SQL = f"""
WITH {sql.STAR_EVENTS}, {sql.UNIQUE_SESSIONS},
cuts AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp)
        + INTERVAL 30 MINUTES AS is_cut
    FROM star_events JOIN unique_sessions USING (session_key) WHERE timestamp IS NOT NULL
),
spells AS (
    SELECT *, count(*) FILTER (is_cut) OVER (PARTITION BY user_id ORDER BY timestamp) AS spell
    FROM cuts
)
SELECT user_id, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    count(*) FILTER (event_type = 'page_view') AS page_views,
    count(*) FILTER (event_type = 'add_item_to_cart') AS cart_adds,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT session_key) AS session_keys
FROM spells GROUP BY user_id, spell
"""


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each URL in the observed click graph."""
    return paths.page_rank(datasets.star(spark, data_dir).pageviews)


def click_depth(
    spark: SparkSession, data_dir: str, start_url: str = "https://shop.example/"
) -> DataFrame:
    """Compute the minimum number of clicks from ``start_url`` to each page."""
    return paths.click_depth(datasets.star(spark, data_dir).pageviews, start_url)


def page_conversion_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the conversion probability for a visitor on each page."""
    return paths.page_conversion_chance(datasets.lake(spark, data_dir))


def source_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the drop in conversion from removing each traffic source."""
    return paths.source_removal_effects(datasets.lake(spark, data_dir))


def frequent_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent page sequences across visits."""
    return patterns.frequent_page_sequences(datasets.lake(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of products purchased together."""
    return patterns.frequent_baskets(datasets.star(spark, data_dir).purchases)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-purchased products for each product."""
    return patterns.products_bought_together(datasets.star(spark, data_dir).purchases)


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {sql.SOLD_ITEMS},
contents AS (
    SELECT session_key, order_id, product_id, count(*) OVER (PARTITION BY product_id) AS holders
    FROM sold_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT a.product_id,
    (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INTEGER
        AS rank,
    b.product_id AS other_id, count(*) AS baskets, count(*) / a.holders AS confidence,
    confidence * (SELECT count(DISTINCT (session_key, order_id)) FROM contents) / b.holders AS lift
FROM contents a JOIN contents b USING (session_key, order_id) WHERE a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.holders, b.holders HAVING count(*) >= 2 QUALIFY rank <= 5
"""
