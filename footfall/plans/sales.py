"""Product and sales reports."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import sql
from footfall.reports import sales
from footfall.sources import datasets


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units sold and revenue by category."""
    return sales.sales_by_category(datasets.star(spark, data_dir).purchases)


SALES_BY_CATEGORY_SQL = f"""
WITH {sql.SOLD_ITEMS}
SELECT category, coalesce(sum(quantity), 0)::BIGINT AS units,
    sum({sql.line_total()})::DOUBLE AS revenue
FROM sold_items GROUP BY ALL
"""


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales for every combination of month, device and category."""
    star = datasets.star(spark, data_dir)
    return sales.sales_cube(star.purchases, star.sessions)


SALES_CUBE_SQL = f"""
WITH {sql.SOLD_ITEMS}, {sql.UNIQUE_SESSIONS}
SELECT grouping(month) = 1 AS all_months, grouping(device_type) = 1 AS all_devices,
    grouping(category) = 1 AS all_categories, month, device_type, category,
    coalesce(sum(quantity), 0)::BIGINT AS units, sum({sql.line_total()})::DOUBLE AS revenue,
    count(DISTINCT session_key) AS buying_sessions
FROM (SELECT *, strftime(timestamp, '%Y-%m') AS month FROM sold_items)
LEFT JOIN unique_sessions USING (session_key)
GROUP BY CUBE (month, device_type, category) HAVING count(*) > 0
"""


def popular_items(spark: SparkSession, data_dir: str, top_n: int = 14) -> DataFrame:
    """Rank the top products by three popularity metrics, grouping the rest under "Others"."""
    star = datasets.star(spark, data_dir)
    return sales.popular_items(star.cart_adds, star.purchases, top_n)


POPULAR_ITEMS_SQL = f"""
WITH {sql.SOLD_ITEMS},
amounts AS (
    SELECT 'cart_events' AS measure, product_name AS name, 1 AS amount FROM dw_cart_adds
    UNION ALL SELECT 'cart_units', product_name, coalesce(quantity, 0) FROM dw_cart_adds
    UNION ALL SELECT 'sold_units', product_name, coalesce(quantity, 0) FROM sold_items
),
places AS (
    SELECT measure, name, sum(amount) AS total,
        row_number() OVER (PARTITION BY measure ORDER BY sum(amount) DESC, name NULLS LAST) AS place
    FROM amounts GROUP BY 1, 2
)
SELECT measure, least(place, 15)::INTEGER AS rank, if(place < 15, name, 'Others') AS product_name,
    sum(total)::BIGINT AS value
FROM places GROUP BY ALL
"""


def cart_preview(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return a deterministic preview of add-to-cart events in the lake."""
    return sales.cart_preview(datasets.lake(spark, data_dir), limit)


CART_PREVIEW_SQL = f"""
WITH {sql.LAKE_EVENTS}
SELECT session_id, product_name AS product, coalesce(len(items), 0)::INTEGER AS item_count
FROM lake_events WHERE event_type = 'add_item_to_cart' ORDER BY ALL NULLS LAST LIMIT 10
"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's price history as validity intervals (SCD Type 2)."""
    return sales.product_price_history(datasets.star(spark, data_dir).cart_adds)


PRODUCT_PRICE_HISTORY_SQL = f"""
WITH seen AS (
    SELECT product_id, timestamp, min({sql.round_to_cents("price")})::DOUBLE AS price FROM dw_cart_adds
    WHERE product_id IS NOT NULL AND timestamp IS NOT NULL AND price IS NOT NULL GROUP BY ALL
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY timestamp)
        - row_number() OVER (PARTITION BY product_id, price ORDER BY timestamp) AS island
    FROM seen
)
SELECT product_id, min(timestamp) AS valid_from,
    lead(min(timestamp)) OVER (PARTITION BY product_id ORDER BY min(timestamp)) AS valid_to,
    price, count(*) AS observations
FROM islands GROUP BY product_id, price, island
"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cart abandonment rate and value per product, using a 24-hour purchase window."""
    star = datasets.star(spark, data_dir)
    return sales.abandoned_carts(star.cart_adds, star.purchases)


ABANDONED_CARTS_SQL = f"""
WITH {sql.SOLD_ITEMS},
additions AS (
    SELECT *, NOT EXISTS (
        FROM sold_items s
        WHERE s.session_key = a.session_key AND s.product_id = a.product_id
            AND s.timestamp BETWEEN a.timestamp AND a.timestamp + INTERVAL 24 HOURS
    ) AS left_behind
    FROM (SELECT DISTINCT * FROM dw_cart_adds) a
    WHERE product_id IS NOT NULL AND timestamp IS NOT NULL
)
SELECT product_id, count(*) AS cart_adds, count(*) FILTER (left_behind) AS abandoned,
    abandoned / cart_adds AS abandoned_share,
    sum(if(left_behind, {sql.line_total()}, 0))::DOUBLE AS abandoned_value
FROM additions GROUP BY product_id
"""


def purchase_attribution(
    spark: SparkSession, data_dir: str, own_host: str = "shop.example"
) -> DataFrame:
    """Attribute purchases and revenue to the last-touch external referrer (7-day lookback)."""
    return sales.purchase_attribution(datasets.star(spark, data_dir), own_host)


PURCHASE_ATTRIBUTION_SQL = f"""
WITH {sql.UNIQUE_SESSIONS},
touches AS (
    SELECT user_id, timestamp, {sql.host("referrer_url")} AS site
    FROM dw_pageviews JOIN unique_sessions USING (session_key) WHERE site <> 'shop.example'
),
credited AS (
    SELECT amount, (
        SELECT site FROM touches t
        WHERE t.user_id = s.user_id
            AND t.timestamp BETWEEN p.timestamp - INTERVAL 168 HOURS AND p.timestamp
        ORDER BY t.timestamp DESC, site LIMIT 1
    ) AS site
    FROM (SELECT DISTINCT * FROM dw_purchases) p LEFT JOIN unique_sessions s USING (session_key)
)
SELECT coalesce(site, '(direct)') AS source, count(*) AS purchases,
    coalesce(sum({sql.round_to_cents("amount")}), 0)::DOUBLE AS revenue
FROM credited GROUP BY ALL
"""
