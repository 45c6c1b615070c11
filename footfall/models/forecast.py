"""Forecast hourly page views from the daily and weekly seasonality of past traffic.

Each forecast is the product of the recent level, a weekday factor and the hour's share of daily
traffic. Levels and factors are medians and shares are averaged across days, which makes them robust
to crawler spikes. After the initial aggregation, all steps work on one row per calendar hour.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import day_of, truncate_to_hour, start_of_day
from footfall.models.quality import report_metrics
from footfall.sinks.results import publish

HOUR = timedelta(hours=1)
LEVEL_DAYS = 21


def forecast_traffic(
    pageviews: DataFrame,
    train_start: date,
    forecast_start: date,
    output_path: str,
    days: int = 7,
) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` views for ``days`` days from ``forecast_start``.

    Only earlier hours are used for training. The error is reported alongside that of a seasonal
    naive baseline that repeats the previous week.
    """
    hourly_counts = hourly_views(
        pageviews, train_start, forecast_start + timedelta(days)
    )
    hour_of_week_window = Window.partitionBy(
        F.weekday(day_of("hour")), _time_of_day()
    ).orderBy("hour")
    forecast = publish(
        _with_forecast(hourly_counts, forecast_start)
        .withColumn("week_before", F.lag("actual", default=0).over(hour_of_week_window))
        .filter(F.col("hour") >= start_of_day(forecast_start)),
        f"{output_path}/forecast",
    )
    metrics = forecast.agg(
        F.sum("actual").alias("actual"),
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("absolute_error"),
        F.sum(F.abs(F.col("week_before") - F.col("actual"))).alias("week_before_error"),
    )
    report_metrics(pageviews.sparkSession, output_path, metrics.first().asDict())
    return forecast.drop("week_before")


def hourly_views(pageviews: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count ``actual`` views per ``hour`` in ``[start_date, end_date)``, filling gaps with 0."""
    start = start_of_day(start_date)
    end = start_of_day(end_date)
    all_hours = pageviews.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.sequence(start, end - HOUR, F.lit(HOUR))).alias("hour"),
        F.lit(0).alias("views"),
    )
    return (
        pageviews.filter((F.col("timestamp") >= start) & (F.col("timestamp") < end))
        .select(truncate_to_hour("timestamp").alias("hour"), F.lit(1).alias("views"))
        .unionByName(all_hours)
        .groupBy("hour")
        .agg(F.sum("views").alias("actual"))
    )


def _with_forecast(hourly_counts: DataFrame, forecast_start: date) -> DataFrame:
    day = day_of("hour")
    weekday = F.weekday(day)
    global_window = Window.partitionBy()
    train_views = F.col("known")
    daily_views = F.col("daily")
    weekday_factor = F.col("factor")
    is_recent = day >= forecast_start - timedelta(LEVEL_DAYS)
    hourly_share = F.avg(F.try_divide(train_views, daily_views)).over(
        Window.partitionBy(weekday >= 5, _time_of_day())
    )
    level = F.median(F.when(is_recent, F.try_divide(daily_views, weekday_factor))).over(
        global_window
    )
    return (
        hourly_counts.withColumn("known", F.when(day < forecast_start, F.col("actual")))
        .withColumn("daily", F.sum(train_views).over(Window.partitionBy(day)))
        .withColumn("factor", F.median(daily_views).over(Window.partitionBy(weekday)))
        .select(
            "hour",
            "actual",
            F.zeroifnull(level * weekday_factor * hourly_share).alias("forecast"),
        )
    )


def _time_of_day() -> Column:
    return F.pmod(F.unix_seconds("hour"), F.lit(86400))
