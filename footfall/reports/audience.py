"""Audience reports: active users, cohort retention, RFM scoring and identity resolution."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import money
from footfall.functions.counts import sum_or_zero
from footfall.functions.times import day_of, micros_between, start_of_day, week_of
from footfall.functions.web import is_valid_location
from footfall.operators.graph import connected_components
from footfall.operators.joins import join_dimension
from footfall.operators.ordered import rank_values, value_at_rank
from footfall.operators.star import (
    COUNT_NAMES,
    Star,
    count_events_per_session,
    unique_sessions,
)
from footfall.runtime import checkpointed

ACTIVE_WINDOW_DAYS = (1, 7, 28)
NUM_SCORE_BUCKETS = 5


def count_user_views(star: Star, period: Column) -> DataFrame:
    """Return ``user_id``, ``period`` and ``page_views``, with one row per session and period.

    Views with a null timestamp or no matching session are excluded. Aggregating before the join
    limits skew, since even a high-traffic session contributes at most one row per period.
    """
    return (
        star.pageviews.filter(F.col("timestamp").isNotNull())
        .groupBy("session_key", period.alias("period"))
        .agg(F.count("*").alias("page_views"))
        .join(unique_sessions(star.sessions, "user_id"), "session_key")
        .drop("session_key")
    )


def rolling_active_users(
    star: Star, window_days: tuple[int, ...] = ACTIVE_WINDOW_DAYS
) -> DataFrame:
    """Return exact distinct user counts over the trailing ``window_days`` for each day with traffic.

    Each user's latest active day is carried forward until their next one. This turns overlapping
    distinct counts into plain sums over a table whose size is bounded by the date range.
    """
    max_window_days = max(window_days)
    next_active_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    return (
        count_user_views(star, day_of("timestamp"))
        .select("user_id", F.col("period").alias("day"))
        .distinct()
        .select(
            "day",
            F.least(F.datediff(next_active_day, "day"), F.lit(max_window_days)).alias(
                "days_as_latest"
            ),
        )
        .groupBy("day", "days_as_latest")
        .agg(F.count("*").alias("users"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days_as_latest") - 1)))
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            F.min("age").alias("quiet_days"),
            *[
                F.sum(F.when(F.col("age") < n, F.col("users"))).alias(f"users_{n}d")
                for n in window_days
            ],
        )
        .filter(F.col("quiet_days") == 0)
        .drop("quiet_days")
    )


def cohort_retention(star: Star) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week.

    The set collected per user and the rows per cohort are both bounded by the number of weeks.
    """
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    cohort_size = F.max("users").over(Window.partitionBy("cohort_week"))
    return (
        count_user_views(star, week_of("timestamp"))
        .groupBy("user_id")
        .agg(F.collect_set("period").alias("weeks"))
        .select(
            F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")
        )
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("users"))
        .withColumn("share", F.col("users") / cohort_size)
    )


def customer_rfm(star: Star, cutoff_date: date) -> DataFrame:
    """Score buyers from 1 to 5 on recency, frequency and spend for purchases before ``cutoff_date``.

    Each score is the value's quintile across all buyers, and ties get the same score.
    Only the twelve quintile boundaries are computed, which avoids a global sort of the buyers.
    """
    cutoff = start_of_day(cutoff_date)
    agg_exprs = [
        F.max("last_purchase").alias("last_purchase"),
        F.sum("purchases").alias("purchases"),
        money.subtotal("revenue").alias("revenue"),
    ]
    buyers = checkpointed(
        star.purchases.filter(F.col("timestamp") < cutoff)
        .distinct()
        .select(
            "session_key",
            F.col("timestamp").alias("last_purchase"),
            F.lit(1).alias("purchases"),
            money.cents(F.col("amount")).alias("revenue"),
        )
        .groupBy("session_key")
        .agg(*agg_exprs)
        .join(unique_sessions(star.sessions, "user_id"), "session_key")
        .groupBy("user_id")
        .agg(*agg_exprs)
        .withColumn("revenue", money.as_double(F.col("revenue")))
    )
    rfm_metrics = {
        "recency_score": micros_between(cutoff, "last_purchase"),
        "frequency_score": F.col("purchases"),
        "spend_score": F.col("revenue"),
    }
    metric_values = buyers.withColumns(rfm_metrics).unpivot(
        [], list(rfm_metrics), "score", "value"
    )
    boundary_ranks = [
        F.ceil(F.col("total") * k / NUM_SCORE_BUCKETS) - 1
        for k in range(1, NUM_SCORE_BUCKETS)
    ]
    boundaries = dict(
        rank_values(metric_values, ["score"], "value")
        .groupBy("score")
        .agg(F.array(*[value_at_rank("value", rank) for rank in boundary_ranks]))
        .collect()
    )
    scores = {
        name: sum(
            ((metric > boundary).cast("int") for boundary in boundaries.get(name, ())),
            F.lit(1),
        )
        for name, metric in rfm_metrics.items()
    }
    return buyers.withColumns(scores)


def user_activity(star: Star) -> DataFrame:
    """Count ``session_keys``, ``page_views``, ``cart_adds`` and ``purchases`` per user."""
    sessions = unique_sessions(star.sessions, "user_id")
    for count_col, events in zip(COUNT_NAMES.values(), star.event_tables.values()):
        sessions = sessions.join(
            count_events_per_session(events, count_col), "session_key", "left"
        )
    return sessions.groupBy("user_id").agg(
        F.count("*").alias("session_keys"),
        *[
            sum_or_zero(count_col).alias(count_col)
            for count_col in COUNT_NAMES.values()
        ],
    )


def user_statuses(star: Star) -> DataFrame:
    """Return each known user's ``status``: ``buyer`` if they have a purchase, else ``returning``."""
    has_purchased = F.count("purchases") > 0
    return (
        star.sessions.select("session_key", "user_id")
        .distinct()
        .join(
            count_events_per_session(star.purchases, "purchases"), "session_key", "left"
        )
        .groupBy("user_id")
        .agg(F.when(has_purchased, "buyer").otherwise("returning").alias("status"))
    )


def linked_user_groups(sessions: DataFrame) -> DataFrame:
    """Group user IDs linked, directly or transitively, by a shared user agent and location.

    Each user of a device is linked to that device's minimum user ID instead of to every other
    user. This keeps the edge count linear, rather than quadratic, in the users per device.
    """
    identified_sessions = sessions.filter(F.col("user_id") != "")
    device_fingerprint = F.unhex(
        F.sha2(F.concat_ws("@", "geolocation", "user_agent"), 256)
    )
    device_users = checkpointed(
        identified_sessions.filter(
            (F.col("user_agent") != "") & is_valid_location(F.col("geolocation"))
        )
        .select(device_fingerprint.alias("machine"), "user_id")
        .distinct()
    )
    shared_devices = (
        device_users.groupBy("machine")
        .agg(F.min("user_id").alias("least_user"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    edges = join_dimension(device_users, shared_devices, "machine", "inner").select(
        "user_id", "least_user"
    )
    groups = connected_components(edges).toDF("user_id", "group_id")
    group_sizes = groups.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    members = (
        identified_sessions.select("user_id")
        .distinct()
        .join(groups, "user_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "user_id"))
    )
    return join_dimension(members, group_sizes, "group_id").select(
        "user_id", "group_id", F.coalesce("group_size", F.lit(1)).alias("group_size")
    )
