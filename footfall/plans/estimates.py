"""Approximate aggregations with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from footfall.reports import estimates
from footfall.runtime import new_scratch_dir
from footfall.sinks.results import publish
from footfall.sources import datasets


def approx_unique_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily summaries, then use them to estimate daily, monthly and total unique users."""
    summaries = estimates.daily_user_summaries(datasets.star(spark, data_dir))
    stored_summaries = publish(
        summaries, output or new_scratch_dir(spark, "daily-users")
    )
    return estimates.unique_users(stored_summaries)


def approx_time_on_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of time on page per URL."""
    return estimates.time_on_page(datasets.star(spark, data_dir).pageviews)


def approx_heavy_referrers(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find referrer URLs that account for at least ``min_share`` of referred page views."""
    return estimates.heavy_referrers(
        datasets.star(spark, data_dir).pageviews, min_share
    )


APPROX_HEAVY_REFERRERS_SQL = """
SELECT referrer_url, count(*) AS views, (sum(count(*)) OVER ())::BIGINT AS total_views
FROM dw_pageviews WHERE referrer_url <> '' GROUP BY 1 QUALIFY views * 500 >= total_views
"""


def approx_audience_overlap(
    spark: SparkSession, data_dir: str, top_n: int = 20
) -> DataFrame:
    """Estimate the session overlap between each pair of the ``top_n`` most visited pages."""
    return estimates.audience_overlap(datasets.star(spark, data_dir).pageviews, top_n)
