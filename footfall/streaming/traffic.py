"""Streaming traffic metrics: page views per minute and per page, alerts, and event-time counts."""

import logging
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import fs
from footfall.functions.binding import let
from footfall.functions.events import event_fields
from footfall.functions.times import MICROSECOND, window_start
from footfall.operators.parsing import is_valid
from footfall.reports.traffic import visits_by_url
from footfall.runtime import run_concurrently
from footfall.schemas import INTEGER, DOUBLE, PAGE_VIEW, TIME, make_struct
from footfall.sinks.keyed import KeyedTable
from footfall.sinks.tables import Layout, Table
from footfall.sinks.warehouse import Warehouse
from footfall.streaming.runner import (
    MicroBatch,
    LateDeliveries,
    StreamJob,
    read_late_messages,
    window_end,
    time_window,
)
from footfall.streaming.visits import raw_page_view_count, parse_messages, valid_events

MINUTE = timedelta(minutes=1)
METRIC_PREFIX = "stats:pageviews:"

# Alert when a minute's views reach the minimum and exceed a multiple of the trailing mean.
BASELINE_MINUTES = 30
ALERT_MIN_VIEWS = 20
ALERT_FACTOR = 3

# How far event time may lag or lead publish time and still be trusted.
MAX_EVENT_LAG = timedelta(hours=1)
MAX_EVENT_LEAD = timedelta(minutes=10)

_DAILY_LAYOUT = Layout("day", time_column="window_end")
_ALERT_SCHEMA = make_struct(window_end=TIME, page_views=INTEGER, baseline=DOUBLE)
_MINUTE_VIEWS_SCHEMA = make_struct(window_end=TIME, page_views=INTEGER)
_MINUTE_COUNTS_OUTPUT = "minute_counts"
_ALERTS_OUTPUT = "traffic_alerts"

log = logging.getLogger(__name__)


def page_views_per_minute(messages: DataFrame) -> DataFrame:
    """Return ``window_end`` and ``page_views`` for each publish-time minute that has a message."""
    return (
        messages.select("publish_time", raw_page_view_count().alias("views"))
        .groupBy(time_window(MINUTE))
        .agg(F.sum("views").alias("page_views"))
        .select(F.col("window.end").alias("window_end"), "page_views")
    )


def count_page_views(
    job: StreamJob, messages: DataFrame, warehouse: Warehouse, metrics_path: str
) -> Table:
    """Append nonzero page view counts per closed minute to ``realtime_events``, by window end.

    The same rows are logged, and written to ``metrics_path`` as text lines for a log shipper.
    """
    table = warehouse.realtime_events

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        minute_counts = batch_df.hint("rebalance", "event_type")
        metrics_writer = format_metric_lines(minute_counts).write.mode("overwrite")
        writes = [
            partial(table.append, minute_counts, batch.load_id),
            partial(metrics_writer.text, f"{metrics_path}/{batch.load_id}"),
        ]
        run_concurrently(job.spark, writes)
        if log.isEnabledFor(logging.INFO):
            for (line,) in format_metric_lines(
                batch_df.orderBy("timestamp")
            ).toLocalIterator():
                log.info(line)

    late_deliveries = LateDeliveries(messages, warehouse.root, window_end(MINUTE))
    job.on_closed(
        _MINUTE_COUNTS_OUTPUT,
        _minute_counts(job.watermarked(messages)),
        write_batch,
        late_deliveries,
    )
    return table


def corrected_page_views(warehouse: Warehouse) -> DataFrame:
    """Return ``realtime_events`` with page views from late deliveries added to the counts."""
    late_counts = _minute_counts(
        read_late_messages(warehouse.spark, warehouse.root, _MINUTE_COUNTS_OUTPUT)
    )
    counts = warehouse.realtime_events.read().unionByName(late_counts)
    corrected = counts.groupBy("event_type", "timestamp").agg(
        F.sum("count").alias("count")
    )
    return corrected.select(*counts.columns)


def format_metric_lines(df: DataFrame, prefix: str = METRIC_PREFIX) -> DataFrame:
    """Format each row as a ``line`` containing the prefix followed by the row as JSON."""
    row_json = F.to_json(F.struct(*df.columns), {"timeZone": "UTC"})
    return df.select(F.concat(F.lit(prefix), row_json).alias("line"))


def read_metric_lines(spark: SparkSession, metrics_path: str) -> DataFrame:
    paths = [metrics_path] if fs.exists(spark, metrics_path) else []
    return spark.read.text(paths, recursiveFileLookup=True).toDF("line")


def keep_clicks_per_page(
    job: StreamJob, messages: DataFrame, folder: str
) -> KeyedTable:
    """Upsert a running count of valid page views per URL. Redeliveries are not deduplicated."""
    views = valid_events(messages, PAGE_VIEW, "page_url")
    return job.upsert_to(folder, "clicks_per_page", visits_by_url(views), "url")


def count_by_event_time(job: StreamJob, messages: DataFrame, folder: str) -> Table:
    """Append valid event counts per type and event-time minute, deduplicating messages.

    Client timestamps are trusted only near the publish time. Events that are ``untimed``, ``late``
    or ``early`` fall back to their publish time, so bad timestamps cannot advance the watermark.
    """
    min_event_time = F.col("publish_time") - MAX_EVENT_LAG
    summaries = (
        parse_messages(messages)
        .filter(is_valid())
        .select(
            "message_id",
            min_event_time.alias("earliest"),
            _event_counts().alias("tallies"),
        )
    )
    deduplicated = job.settled(summaries, "earliest")
    # No event is counted before its message's earliest time, so that watermark can be reused.
    counted_at = F.col("tally.last").alias(
        "last", metadata=deduplicated.schema["earliest"].metadata
    )
    counts = (
        deduplicated.select(F.explode("tallies").alias("tally"))
        .select(counted_at, "tally.event_type", "tally.status", "tally.events")
        .groupBy(time_window(MINUTE, time="last"), "event_type", "status")
        .agg(F.sum("events").alias("event_count"))
        .select(
            F.col("window.end").alias("window_end"),
            "event_type",
            "status",
            "event_count",
        )
    )
    late_deliveries = LateDeliveries(messages, folder, min_event_time)
    return job.append_to("event_time_counts", counts, "window_end", late_deliveries)


def raise_traffic_alerts(job: StreamJob, messages: DataFrame, folder: str) -> Table:
    """Append an alert for each minute whose page views spike above the trailing baseline.

    Counts for closed minutes are stored and form the baseline for later ones. Alerts are
    suppressed until the data spans a full baseline period.
    """
    minute_counts = page_views_per_minute(job.watermarked(messages))
    history = _traffic_history_table(job.spark, folder)
    alerts = Table(
        job.spark, f"{folder}/{_ALERTS_OUTPUT}", _ALERT_SCHEMA, _DAILY_LAYOUT
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        history.append(batch_df, batch.load_id)
        end_seconds = F.unix_seconds("window_end")
        bounds = batch_df.agg(F.min(end_seconds), F.max(end_seconds)).first()
        first_end, last_end = (
            datetime.fromtimestamp(seconds, UTC) for seconds in bounds
        )
        history_start = datetime.fromisoformat(
            job.remembered("first-minute", first_end.isoformat)
        )
        lookback = BASELINE_MINUTES * MINUTE
        is_eligible = F.col("window_end").between(
            max(first_end, history_start + lookback), last_end
        )
        recent_counts = history.read((first_end - lookback).date(), last_end.date())
        alerts.append(
            detect_traffic_spikes(recent_counts).filter(is_eligible), batch.load_id
        )

    late_deliveries = LateDeliveries(messages, folder, window_end(MINUTE))
    job.on_closed(_ALERTS_OUTPUT, minute_counts, write_batch, late_deliveries)
    return alerts


def corrected_traffic_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute traffic alerts for closed minutes, including late deliveries.

    Late views can add an alert, or remove one by raising its baseline.
    """
    late_counts = page_views_per_minute(
        read_late_messages(spark, folder, _ALERTS_OUTPUT)
    )
    minute_counts = (
        _traffic_history_table(spark, folder).read().unionByName(late_counts)
    )
    history_start = minute_counts.agg(F.min("window_end")).scalar()
    is_eligible = F.col("window_end") >= history_start + BASELINE_MINUTES * MINUTE
    return detect_traffic_spikes(minute_counts).filter(is_eligible)


def detect_traffic_spikes(minute_counts: DataFrame) -> DataFrame:
    """Return the minutes whose views spike above their ``baseline``. Missing minutes count as 0."""
    offset = F.col("ahead")
    views = F.col("page_views")
    return (
        minute_counts.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_MINUTES)))
        )
        .groupBy((F.col("window_end") + F.lit(MINUTE) * offset).alias("window_end"))
        .agg(
            F.sum(F.when(offset == 0, views)).alias("page_views"),
            F.sum(F.when(offset > 0, views).otherwise(0)).alias("before"),
        )
        .filter(views >= ALERT_MIN_VIEWS)
        .filter(views * BASELINE_MINUTES > ALERT_FACTOR * F.col("before"))
        .select(
            "window_end",
            "page_views",
            (F.col("before") / BASELINE_MINUTES).alias("baseline"),
        )
    )


def _traffic_history_table(spark: SparkSession, folder: str) -> Table:
    return Table(
        spark, f"{folder}/traffic_minutes", _MINUTE_VIEWS_SCHEMA, _DAILY_LAYOUT
    )


def _minute_counts(messages: DataFrame) -> DataFrame:
    return (
        page_views_per_minute(messages)
        .filter(F.col("page_views") > 0)
        .select(
            F.lit(PAGE_VIEW).alias("event_type"),
            F.col("page_views").alias("count"),
            F.col("window_end").alias("timestamp"),
        )
    )


def _event_counts() -> Column:
    """Count a visit's valid ``events`` by type, status and minute (its ``last`` microsecond)."""
    publish_time = F.col("publish_time")

    def build_group_key(event: Column) -> Column:
        event_time = event["timestamp"]
        status = (
            F.when(event_time.isNull(), "untimed")
            .when(event_time < publish_time - MAX_EVENT_LAG, "late")
            .when(event_time > publish_time + MAX_EVENT_LEAD, "early")
            .otherwise("on_time")
        )
        minute_start = window_start(
            F.when(status == "on_time", event_time).otherwise(publish_time), MINUTE
        )
        last_instant = (minute_start + (MINUTE - MICROSECOND)).alias("last")
        return F.struct(
            last_instant,
            event["event_type"].alias("event_type"),
            status.alias("status"),
        )

    def count_by_key(keys: Column) -> Column:
        return F.transform(
            F.array_distinct(keys),
            lambda key: key.withField(
                "events", F.size(keys) - F.size(F.array_remove(keys, key))
            ),
        )

    events = event_fields("reason", "event_type", "timestamp")
    return let(
        F.transform(F.filter(events, lambda e: e["reason"].isNull()), build_group_key),
        count_by_key,
    )
