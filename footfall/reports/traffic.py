"""Reports on page traffic and its sources. A "visit" in these reports is one page view."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import money
from footfall.functions.counts import sum_or_zero
from footfall.functions.events import (
    count_events,
    events_of_type,
    first_time,
    last_time,
    visit_source,
)
from footfall.functions.times import MICROSECOND, day_of, truncate_to_hour
from footfall.functions.web import browser, grid_cell, major_version
from footfall.operators.lake import get_events_by_type
from footfall.operators.ordered import with_running_sum
from footfall.operators.star import Star, count_events_per_session, unique_sessions
from footfall.schemas import PAGE_VIEW, PURCHASE


def visits_by_url(pageviews: DataFrame) -> DataFrame:
    """Count page views per raw, unnormalized URL. Also supports streaming DataFrames."""
    return pageviews.groupBy(F.col("page_url").alias("url")).agg(
        F.count("*").alias("visits")
    )


def visits_by_page(visits: DataFrame) -> DataFrame:
    """Count page views per URL directly from the lake, most viewed first."""
    counts = visits_by_url(get_events_by_type(visits, PAGE_VIEW, "page_url"))
    return counts.orderBy(F.desc("visits"), F.asc_nulls_last("url"))


def visits_by_device(pageviews: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count page views per device type. Views without a matching session are grouped under null."""
    return (
        count_events_per_session(pageviews, "visits")
        .join(unique_sessions(sessions, "device_type"), "session_key", "left")
        .groupBy("device_type")
        .agg(F.sum("visits").alias("visits"))
    )


def visits_with_total(pageviews: DataFrame, sessions: DataFrame) -> DataFrame:
    """Union the per-page and per-device counts, each with a total row. The totals should match."""

    def add_total_row(dimension: str, counts: DataFrame) -> DataFrame:
        counts = counts.toDF("value", "visits")
        total = counts.agg(
            sum_or_zero("visits").alias("visits"), F.lit(True).alias("is_total")
        )
        return (
            counts.withColumn("is_total", F.lit(False))
            .unionByName(total, allowMissingColumns=True)
            .select(F.lit(dimension).alias("dimension"), "is_total", "value", "visits")
        )

    return add_total_row("page", visits_by_url(pageviews)).unionByName(
        add_total_row("device", visits_by_device(pageviews, sessions))
    )


def visits_over_time(pageviews: DataFrame) -> DataFrame:
    """Count page views per UTC day.

    Timestamps from skewed client clocks are kept, and missing timestamps are grouped under null.
    """
    return pageviews.groupBy(day_of("timestamp").alias("day")).agg(
        F.count("*").alias("visits")
    )


def traffic_sources(visits: DataFrame) -> DataFrame:
    """Aggregate lake visits, users, bounces, buying sessions and revenue by traffic source."""
    amounts = F.transform(events_of_type(PURCHASE, "amount")["amount"], money.cents)
    visit_metrics = visits.filter(count_events(PAGE_VIEW) > 0).select(
        "user_id",
        visit_source().alias("source"),
        (count_events(PAGE_VIEW) == 1).alias("bounced"),
        (count_events(PURCHASE) > 0).alias("bought"),
        money.sum_array(amounts).alias("revenue"),
    )
    return visit_metrics.groupBy("source").agg(
        F.count("*").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.count_if("bounced").alias("bounces"),
        F.count_if("bought").alias("buying_sessions"),
        money.total("revenue").alias("revenue"),
    )


def browser_share(sessions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute sessions, buying sessions and session share by browser and major version."""
    user_agent = F.col("user_agent")
    counts = (
        unique_sessions(sessions, "user_agent")
        .join(count_events_per_session(purchases, "purchases"), "session_key", "left")
        .groupBy(
            browser(user_agent).alias("browser"),
            major_version(user_agent).alias("major"),
        )
        .agg(
            F.count("*").alias("sessions"),
            F.count("purchases").alias("buying_sessions"),
        )
    )
    total_sessions = sessions.select(F.count_distinct("session_key")).scalar()
    return counts.withColumn("share", F.col("sessions") / total_sessions)


def geo_grid_traffic(star: Star) -> DataFrame:
    """Count sessions, users, page views and purchases per one-degree grid cell.

    Unparseable geolocations are grouped under null.
    """
    cell_columns = grid_cell(F.col("geolocation"))
    return (
        unique_sessions(star.sessions, "user_id", "geolocation")
        .join(
            count_events_per_session(star.pageviews, "page_views"),
            "session_key",
            "left",
        )
        .join(
            count_events_per_session(star.purchases, "purchases"), "session_key", "left"
        )
        .withColumns(cell_columns)
        .groupBy(*cell_columns)
        .agg(
            F.count("*").alias("sessions"),
            F.count_distinct("user_id").alias("users"),
            sum_or_zero("page_views").alias("page_views"),
            sum_or_zero("purchases").alias("purchases"),
        )
    )


def peak_concurrent_visits(visits: DataFrame) -> DataFrame:
    """Compute the number of lake visits started and the peak concurrency per hour.

    A visit is active from its first event to its last. Concurrency is a running sum of visit
    starts minus visit ends (a sweep line), which avoids a self-join.
    """

    def build_boundary(timestamp: Column, is_start: bool) -> Column:
        return F.struct(timestamp.alias("instant"), F.lit(is_start).alias("opens"))

    start = build_boundary(first_time(), True)
    end = build_boundary(last_time() + MICROSECOND, False)
    boundary_counts = (
        visits.select(F.inline(F.array(start, end)))
        .filter(F.col("instant").isNotNull())
        .groupBy("instant")
        .agg(
            F.count_if("opens").alias("opened"),
            F.count_if(~F.col("opens")).alias("closed"),
        )
    )
    return (
        with_running_sum(
            boundary_counts, [], "instant", F.col("opened") - F.col("closed"), "open"
        )
        .filter(F.col("opened") > 0)
        .groupBy(truncate_to_hour("instant").alias("hour"))
        .agg(
            F.sum("opened").alias("opened"),
            F.max("open").alias("peak"),
            F.min_by("instant", F.struct(-F.col("open"), "instant")).alias("peak_at"),
        )
    )
