"""Train and apply models. Each model and its evaluation metrics are saved under ``output``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.models import (
    forecast,
    next_page,
    propensity,
    recommendations,
    segments,
    unusual,
)
from footfall.runtime import new_scratch_dir
from footfall.sources import datasets

HOLDOUT_FROM = date(2025, 3, 17)


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    holdout_from: date = HOLDOUT_FROM,
    output: str | None = None,
) -> DataFrame:
    """Predict each holdout session's purchase probability as of its first page view."""
    output = output or new_scratch_dir(spark, "propensity")
    return propensity.train_and_score(
        datasets.star(spark, data_dir), holdout_from, output
    )


def next_page_prediction(
    spark: SparkSession,
    data_dir: str,
    holdout_from: date = HOLDOUT_FROM,
    output: str | None = None,
) -> DataFrame:
    """Predict the three most likely next pages for each referrer in the holdout transitions."""
    output = output or new_scratch_dir(spark, "next-page")
    pageviews = datasets.star(spark, data_dir).pageviews
    return next_page.predict_next_pages(pageviews, holdout_from, output)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    holdout_from: date = HOLDOUT_FROM,
    output: str | None = None,
) -> DataFrame:
    """Recommend ten new products for each user with at least one add-to-cart event."""
    output = output or new_scratch_dir(spark, "recommendations")
    return recommendations.recommend_products(
        datasets.star(spark, data_dir), holdout_from, output
    )


def user_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute activity features per user and assign each user to one of five segments."""
    output = output or new_scratch_dir(spark, "segments")
    return segments.segment_users(datasets.star(spark, data_dir), output)


def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    train_from: date = date(2025, 1, 6),
    forecast_from: date = date(2025, 4, 7),
    output: str | None = None,
) -> DataFrame:
    """Return forecast and actual hourly page views for one week."""
    output = output or new_scratch_dir(spark, "forecast")
    pageviews = datasets.star(spark, data_dir).pageviews
    return forecast.forecast_traffic(pageviews, train_from, forecast_from, output)


def unusual_visits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each lake visit's anomaly score and most anomalous feature."""
    output = output or new_scratch_dir(spark, "unusual-visits")
    return unusual.find_unusual_visits(datasets.lake(spark, data_dir), output)
