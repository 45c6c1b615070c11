"""Plans for the traffic reports and the dashboard refresh."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.dashboard import refresh_dashboard
from footfall.plans import sql
from footfall.reports import traffic
from footfall.runtime import new_scratch_dir
from footfall.sources import datasets


def visits_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per URL in the data lake, sorted by count descending."""
    return traffic.visits_by_page(datasets.lake(spark, data_dir))


VISITS_BY_PAGE_SQL = f"""
WITH {sql.LAKE_EVENTS}
SELECT page_url AS url, count(*) AS visits FROM lake_events WHERE event_type = 'page_view'
GROUP BY ALL ORDER BY visits DESC, url NULLS LAST
"""


def visits_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per device type."""
    star = datasets.star(spark, data_dir)
    return traffic.visits_by_device(star.pageviews, star.sessions)


VISITS_BY_DEVICE_SQL = f"""
WITH {sql.UNIQUE_SESSIONS}
SELECT device_type, count(*) AS visits
FROM dw_pageviews LEFT JOIN unique_sessions USING (session_key) GROUP BY ALL
"""


def visits_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per page and per device, with a total row for each dimension."""
    star = datasets.star(spark, data_dir)
    return traffic.visits_with_total(star.pageviews, star.sessions)


VISITS_WITH_TOTAL_SQL = f"""
SELECT 'page' AS dimension, false AS is_total, page_url AS value, count(*) AS visits
FROM dw_pageviews GROUP BY page_url
UNION ALL SELECT 'device', false, * FROM ({VISITS_BY_DEVICE_SQL})
UNION ALL SELECT unnest(['page', 'device']), true, NULL, count(*) FROM dw_pageviews
"""


def visits_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per day."""
    return traffic.visits_over_time(datasets.star(spark, data_dir).pageviews)


VISITS_OVER_TIME_SQL = """
SELECT timestamp::DATE AS day, count(*) AS visits FROM dw_pageviews GROUP BY ALL
"""


def traffic_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits, bounces, conversions and revenue by referrer host."""
    return traffic.traffic_sources(datasets.lake(spark, data_dir))


TRAFFIC_SOURCES_SQL = f"""
WITH {sql.LAKE_EVENTS},
per_visit AS (
    SELECT visit, user_id,
        first(referrer_url ORDER BY event_index) FILTER (event_type = 'page_view') AS referrer,
        count(*) FILTER (event_type = 'page_view') AS views,
        count(*) FILTER (event_type = 'purchase') AS purchases,
        sum({sql.round_to_cents("amount")}) FILTER (event_type = 'purchase') AS spent
    FROM lake_events GROUP BY ALL
)
SELECT coalesce({sql.host("referrer")}, '(direct)') AS source, count(*) AS sessions,
    count(DISTINCT user_id) AS users, count(*) FILTER (views = 1) AS bounces,
    count(*) FILTER (purchases > 0) AS buying_sessions, coalesce(sum(spent), 0)::DOUBLE AS revenue
FROM per_visit WHERE views > 0 GROUP BY ALL
"""


def browser_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and converting sessions by browser and major version."""
    star = datasets.star(spark, data_dir)
    return traffic.browser_share(star.sessions, star.purchases)


BROWSER_SHARE_SQL = f"""
WITH {sql.UNIQUE_SESSIONS}
SELECT CASE WHEN contains(user_agent, '/') THEN split_part(user_agent, '/', 1) END AS browser,
    nullif(regexp_extract(split_part(user_agent, '/', 2), '^[0-9]*'), '') AS major,
    count(*) AS sessions,
    count(*) FILTER (session_key IN (SELECT session_key FROM dw_purchases)) AS buying_sessions,
    count(*) / (SELECT count(*) FROM unique_sessions) AS share
FROM unique_sessions GROUP BY 1, 2
"""


def geo_grid_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions, users, page views and purchases per one-degree grid cell."""
    return traffic.geo_grid_traffic(datasets.star(spark, data_dir))


GEO_GRID_TRAFFIC_SQL = f"""
WITH {sql.UNIQUE_SESSIONS}, {sql.STAR_EVENTS}
SELECT {sql.GRID_CELL},
    count(DISTINCT session_key) AS sessions, count(DISTINCT user_id) AS users,
    count(*) FILTER (event_type = 'page_view') AS page_views,
    count(*) FILTER (event_type = 'purchase') AS purchases
FROM unique_sessions LEFT JOIN star_events USING (session_key) GROUP BY ALL
"""


def peak_concurrent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent visits in each hour."""
    return traffic.peak_concurrent_visits(datasets.lake(spark, data_dir))


PEAK_CONCURRENT_VISITS_SQL = f"""
WITH {sql.LAKE_EVENTS},
spans AS (
    SELECT visit, min(timestamp) AS opens, max(timestamp) AS closes FROM lake_events GROUP BY 1
),
crowds AS (
    SELECT a.visit, a.opens, count(*) AS crowd
    FROM spans a JOIN spans b ON a.opens BETWEEN b.opens AND b.closes GROUP BY ALL
)
SELECT date_trunc('hour', opens) AS hour, count(*) AS opened, max(crowd) AS peak,
    first(opens ORDER BY crowd DESC, opens) AS peak_at
FROM crowds GROUP BY ALL
"""


def dashboard_refresh_job(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 2, 1),
    last_day: date = date(2025, 3, 15),
    output: str | None = None,
) -> DataFrame:
    """Write the dashboard's chart data for a date range and read it back."""
    star = datasets.star(spark, data_dir, first_day, last_day)
    output = output or new_scratch_dir(spark, "dashboard")
    return refresh_dashboard(star, first_day, last_day, output)


_DATE_RANGE_FILTER = "timestamp::DATE BETWEEN '2025-02-01' AND '2025-03-15'"

DASHBOARD_REFRESH_JOB_SQL = f"""
WITH {sql.UNIQUE_SESSIONS}, {sql.SOLD_ITEMS},
views AS (FROM dw_pageviews LEFT JOIN unique_sessions USING (session_key) WHERE {_DATE_RANGE_FILTER}),
carted AS (FROM dw_cart_adds WHERE {_DATE_RANGE_FILTER}),
sold AS (FROM sold_items WHERE {_DATE_RANGE_FILTER})
SELECT 'page' AS chart, page_url AS label, count(*)::DOUBLE AS value FROM views GROUP BY 2
UNION ALL SELECT 'device', device_type, count(*) FROM views GROUP BY 2
UNION ALL SELECT 'day', timestamp::DATE::VARCHAR, count(*) FROM views GROUP BY 2
UNION ALL SELECT 'total', NULL, count(*) FROM views
UNION ALL SELECT 'product', product_name, count(*) FROM carted GROUP BY 2
UNION ALL SELECT 'category_units', category, coalesce(sum(quantity), 0) FROM sold GROUP BY 2
UNION ALL SELECT 'category_revenue', category, sum({sql.line_total()}) FROM sold GROUP BY 2
"""
