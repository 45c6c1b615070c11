"""Streaming user metrics: activity sessions, running totals, active users and new vs. returning."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall import fs
from footfall.functions import money
from footfall.functions.events import valid_events_of_type
from footfall.functions.sketches import estimate_distinct, distinct_sketch
from footfall.operators.star import COUNT_NAMES, Star
from footfall.reports.audience import user_statuses
from footfall.schemas import PURCHASE
from footfall.sinks.keyed import KeyedTable
from footfall.sinks.tables import Table
from footfall.streaming.runner import (
    LateDeliveries,
    StreamJob,
    format_interval,
    window_end,
    time_window,
)
from footfall.streaming.visits import valid_visits

INACTIVITY_GAP = timedelta(minutes=30)
ACTIVE_WINDOW_DURATION = timedelta(minutes=30)
ACTIVE_SLIDE_DURATION = timedelta(minutes=5)


def record_activity_spells(job: StreamJob, messages: DataFrame, folder: str) -> Table:
    """Sessionize visits per user and append each session after over 30 minutes of inactivity."""
    visits = valid_visits(messages).select(
        "message_id", "publish_time", "user_id", "page_views", "purchases"
    )
    sessions = (
        job.settled(visits)
        .groupBy(
            "user_id", F.session_window("publish_time", format_interval(INACTIVITY_GAP))
        )
        .agg(
            F.min("publish_time").alias("started_at"),
            F.max("publish_time").alias("ended_at"),
            F.count("*").alias("visits"),
            *_sum_columns("page_views", "purchases"),
        )
        .drop("session_window")
    )
    return job.append_to(
        "activity_spells", sessions, "ended_at", LateDeliveries(messages, folder)
    )


def keep_user_totals(job: StreamJob, messages: DataFrame, folder: str) -> KeyedTable:
    """Upsert one row of running totals per user.

    Messages are deduplicated however late they are redelivered, so state holds every ID seen.
    """
    amounts = F.transform(
        valid_events_of_type(PURCHASE, "amount")["amount"], money.cents
    )
    count_columns = COUNT_NAMES.values()
    totals = (
        valid_visits(messages, "amount")
        .withColumn("revenue", money.sum_array(amounts))
        .select(
            "message_id",
            "publish_time",
            "user_id",
            "device_type",
            *count_columns,
            "revenue",
        )
        .dropDuplicates(["message_id"])
        .groupBy("user_id")
        .agg(
            F.count("*").alias("visits"),
            *_sum_columns(*count_columns),
            money.total("revenue").alias("revenue"),
            F.min("publish_time").alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
            F.max_by("device_type", F.struct("publish_time", "message_id")).alias(
                "last_device"
            ),
        )
    )
    return job.upsert_to(folder, "user_totals", totals, "user_id")


def estimate_active_users(job: StreamJob, messages: DataFrame, folder: str) -> Table:
    """Append delivery and approximate user counts for the last 30 minutes, every five minutes.

    Each window's state is one count and one sketch, regardless of traffic volume.
    """
    estimates = (
        job.watermarked(valid_visits(messages).select("publish_time", "user_id"))
        .groupBy(time_window(ACTIVE_WINDOW_DURATION, every=ACTIVE_SLIDE_DURATION))
        .agg(
            F.count("*").alias("deliveries"),
            estimate_distinct(distinct_sketch("user_id")).alias("users"),
        )
        .select(F.col("window.end").alias("window_end"), "deliveries", "users")
    )
    late_deliveries = LateDeliveries(
        messages, folder, window_end(ACTIVE_SLIDE_DURATION)
    )
    return job.append_to("active_users", estimates, "window_end", late_deliveries)


def split_new_and_returning(
    job: StreamJob, messages: DataFrame, folder: str, star: Star
) -> Table:
    """Append hourly visit totals by user status: ``new``, ``returning`` or ``buyer``.

    Statuses are snapshotted from the warehouse into the checkpoint when the job first starts.
    Otherwise, a visit loaded in the meantime would cause its own user to count as returning.
    Visits are pre-aggregated per user before the join to avoid skew from very active users.
    """
    snapshot_path = f"{job.checkpoint}/user-statuses"
    statuses = user_statuses(star)
    if not fs.exists(job.spark, f"{snapshot_path}/_SUCCESS"):
        statuses.write.mode("overwrite").parquet(snapshot_path)
    statuses = job.spark.read.schema(statuses.schema).parquet(snapshot_path)

    def aggregate_by_status(user_counts: DataFrame) -> DataFrame:
        return (
            user_counts.join(statuses, "user_id", "left")
            .groupBy("hour", F.coalesce("status", F.lit("new")).alias("status"))
            .agg(*_sum_columns("visits", "page_views", "purchases"))
        )

    visits = valid_visits(messages).select(
        "message_id", "publish_time", "user_id", "page_views", "purchases"
    )
    user_counts = (
        job.settled(visits)
        .groupBy(time_window(timedelta(hours=1)), "user_id")
        .agg(F.count("*").alias("visits"), *_sum_columns("page_views", "purchases"))
        .select(
            F.col("window.start").alias("hour"),
            "user_id",
            "visits",
            "page_views",
            "purchases",
        )
    )
    late_deliveries = LateDeliveries(messages, folder)
    return job.append_to(
        "new_vs_returning", user_counts, "hour", late_deliveries, aggregate_by_status
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
