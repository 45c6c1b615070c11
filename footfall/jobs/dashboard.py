"""Refresh the stored reports behind the traffic, product and category dashboard."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.errors import TotalsMismatchError
from footfall.functions.times import day_of
from footfall.operators.star import Star
from footfall.reports import sales, traffic
from footfall.runtime import staged
from footfall.schemas import DOUBLE, STRING, make_struct
from footfall.sinks.results import publish

CHART_SCHEMA = make_struct(chart=STRING, label=STRING, value=DOUBLE)

# Charts that aggregate the same page views by different dimensions.
VIEW_CHARTS = ("page", "device", "day", "total")


def refresh_dashboard(
    star: Star, first_day: date, last_day: date, output_path: str
) -> DataFrame:
    """Overwrite the reports at ``output_path``, partitioned by chart, for a range of full UTC days.

    Totals are reconciled before publishing. Returns the published data.
    """
    with staged(build_charts(star.between(first_day, last_day))) as chart_points:
        check_totals(chart_points)
        return publish(
            chart_points.hint("rebalance", "chart"), output_path, partition_by="chart"
        )


def read_dashboard(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the chart data points written by the last refresh."""
    return (
        spark.read.schema(CHART_SCHEMA).parquet(output_path).select(*CHART_SCHEMA.names)
    )


def build_charts(star: Star) -> DataFrame:
    """Build the data points of all charts, with columns ``chart``, ``label`` and ``value``."""
    pageviews = star.pageviews
    charts = [
        _views_by_page_and_day(pageviews),
        _to_chart_points(
            traffic.visits_by_device(pageviews, star.sessions),
            "device_type",
            device="visits",
        ),
        _to_chart_points(
            star.cart_adds.groupBy("product_name").count(),
            "product_name",
            product="count",
        ),
        _to_chart_points(
            sales.sales_by_category(star.purchases),
            "category",
            category_units="units",
            category_revenue="revenue",
        ),
    ]
    return reduce(DataFrame.unionByName, charts)


def check_totals(chart_points: DataFrame) -> None:
    """Raise :class:`TotalsMismatchError` unless all page view charts have the same total."""
    chart_sums = (
        chart_points.filter(F.col("chart").isin(*VIEW_CHARTS))
        .groupBy("chart")
        .sum("value")
    )
    totals = {**dict.fromkeys(VIEW_CHARTS, 0), **dict(chart_sums.collect())}
    if len(set(totals.values())) > 1:
        raise TotalsMismatchError(f"Page views by chart: {totals}")


def _views_by_page_and_day(pageviews: DataFrame) -> DataFrame:
    """Compute the ``page``, ``day`` and ``total`` charts in a single scan."""
    chart = F.when(F.grouping("page_url") == 0, "page").when(
        F.grouping("day") == 0, "day"
    )
    counts = (
        pageviews.withColumn("day", day_of("timestamp").cast("string"))
        .groupingSets([["page_url"], ["day"], []], "page_url", "day")
        .agg(
            chart.otherwise("total").alias("chart"),
            F.count("*").cast("double").alias("value"),
        )
        .select("chart", F.coalesce("page_url", "day").alias("label"), "value")
    )
    # Grouping sets produce no grand total row for empty input.
    zero_total = pageviews.sparkSession.range(0, 1, 1, 1).select(
        F.lit("total"), F.lit(None), F.lit(0.0)
    )
    return (
        counts.union(zero_total)
        .groupBy("chart", "label")
        .agg(F.sum("value").alias("value"))
    )


def _to_chart_points(
    report: DataFrame, label_column: str, **value_column_by_chart: str
) -> DataFrame:
    points = [
        F.struct(F.lit(chart), label_column, value_column).cast(CHART_SCHEMA)
        for chart, value_column in value_column_by_chart.items()
    ]
    return report.select(F.inline(F.array(*points)))
