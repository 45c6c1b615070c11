"""User reports and user data exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.counts import sum_or_zero
from footfall.functions.events import event_values
from footfall.jobs import exports
from footfall.plans import sql
from footfall.reports import audience, history
from footfall.runtime import new_scratch_dir
from footfall.sources import datasets

_ACTIVE_DAYS_CTE = f"""{sql.UNIQUE_SESSIONS},
active_days AS (
    SELECT DISTINCT user_id, timestamp::DATE AS day
    FROM dw_pageviews JOIN unique_sessions USING (session_key) WHERE timestamp IS NOT NULL
)"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, 7-day and 28-day active user counts."""
    return audience.rolling_active_users(datasets.star(spark, data_dir))


ROLLING_ACTIVE_USERS_SQL = f"""
WITH {_ACTIVE_DAYS_CTE}
SELECT d.day, count(DISTINCT user_id) FILTER (a.day = d.day) AS users_1d,
    count(DISTINCT user_id) FILTER (a.day > d.day - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT day FROM active_days) d
JOIN active_days a ON a.day BETWEEN d.day - 27 AND d.day GROUP BY ALL
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention rates for each weekly cohort of new users."""
    return audience.cohort_retention(datasets.star(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH {_ACTIVE_DAYS_CTE},
cohorts AS (
    SELECT user_id, date_trunc('week', min(day))::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM active_days GROUP BY user_id
)
SELECT cohort_week, ((day - cohort_week) // 7)::INTEGER AS weeks_since,
    count(DISTINCT user_id) AS users, users / any_value(cohort_size) AS share
FROM active_days JOIN cohorts USING (user_id) GROUP BY 1, 2
"""


def customer_rfm(
    spark: SparkSession, data_dir: str, before: date = date(2025, 4, 14)
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each customer."""
    return audience.customer_rfm(datasets.star(spark, data_dir), before)


CUSTOMER_RFM_SQL = f"""
WITH {sql.UNIQUE_SESSIONS},
buyers AS (
    SELECT user_id, max(timestamp) AS last_purchase, count(*) AS purchases,
        coalesce(sum({sql.round_to_cents("amount")}), 0) AS spent, count(*) OVER () AS n
    FROM (SELECT DISTINCT * FROM dw_purchases) JOIN unique_sessions USING (session_key)
    WHERE timestamp::DATE < '2025-04-14' GROUP BY user_id
)
SELECT user_id, last_purchase, purchases, spent::DOUBLE AS revenue,
    (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // n)::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // n)::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // n)::INTEGER AS spend_score
FROM buyers
"""


def user_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time user history features as of the start of each visit."""
    return history.user_history_features(datasets.lake(spark, data_dir))


USER_HISTORY_FEATURES_SQL = f"""
WITH visits AS (
    SELECT user_id, list_min([e.event.timestamp FOR e IN events]) AS started_at,
        list_max([e.event.timestamp FOR e IN events]) AS ended_at,
        len([1 FOR e IN events IF e.event.event_type = 'page_view']) AS viewed,
        [{sql.round_to_cents("e.event.details.amount")} FOR e IN events IF e.event.event_type = 'purchase']
            AS amounts
    FROM (SELECT DISTINCT * FROM lake_visits WHERE user_id IS NOT NULL)
),
history AS (
    SELECT s.*, ended_at, viewed, amounts, ended_at >= s.started_at - INTERVAL 30 DAYS AS is_recent
    FROM (SELECT DISTINCT user_id, started_at FROM visits WHERE started_at IS NOT NULL) s
    LEFT JOIN visits v ON v.user_id = s.user_id AND ended_at < s.started_at
)
SELECT user_id, started_at, count(*) FILTER (is_recent) AS visits_30d,
    coalesce(sum(viewed) FILTER (is_recent), 0)::BIGINT AS page_views_30d,
    coalesce(sum(len(amounts)) FILTER (is_recent), 0)::BIGINT AS purchases_30d,
    coalesce(sum(list_sum(amounts)) FILTER (is_recent), 0)::DOUBLE AS revenue_30d,
    max(ended_at) AS last_visit_end, max(ended_at) FILTER (len(amounts) > 0) AS last_buying_end
FROM history GROUP BY user_id, started_at
"""


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user IDs into households, linked transitively by shared browser and location."""
    return audience.linked_user_groups(datasets.star(spark, data_dir).sessions)


def shared_sessions_export(
    spark: SparkSession, data_dir: str, salt: str = "share-1", output: str | None = None
) -> DataFrame:
    """Export pseudonymized sessions for other teams. Use a secret salt when sharing real data."""
    output = output or new_scratch_dir(spark, "shared-sessions")
    return exports.export_shared_sessions(
        datasets.star(spark, data_dir).sessions, salt, output
    )


SHARED_SESSIONS_EXPORT_SQL = f"""
WITH {sql.UNIQUE_SESSIONS},
located AS (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY lat_cell, lng_cell) >= 5 AS is_crowded
    FROM (SELECT *, {sql.GRID_CELL} FROM unique_sessions)
)
SELECT sha256('share-1:' || session_key) AS session_token,
    sha256('share-1:' || user_id) AS user_token, device_type,
    if(is_crowded, lat_cell, NULL) AS lat_cell, if(is_crowded, lng_cell, NULL) AS lng_cell
FROM located
"""


def sample_users_export(
    spark: SparkSession,
    data_dir: str,
    rate: float = 0.1,
    salt: str = "sample",
    output: str | None = None,
) -> DataFrame:
    """Export lake data for a deterministic user sample and count visits and events per user."""
    output = output or new_scratch_dir(spark, "user-sample")
    sample = exports.export_user_sample(
        datasets.lake(spark, data_dir), output, rate, salt
    )
    events = sum_or_zero(F.array_size(event_values("event_type")))
    return sample.groupBy("user_id").agg(
        F.count("*").alias("visits"), events.alias("event_count")
    )


SAMPLE_USERS_EXPORT_SQL = """
SELECT user_id, count(*) AS visits, coalesce(sum(len(events)), 0)::BIGINT AS event_count
FROM lake_visits WHERE sha256('sample:' || user_id) < '199999999999a' GROUP BY ALL
"""
