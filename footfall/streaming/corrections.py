"""Per-minute page view counts from push requests, with corrections for late-arriving data.

Each request records when it was received, so whether a message is late depends only on the data
and not on micro-batch boundaries.
"""

from collections.abc import Collection
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.counts import sum_or_zero
from footfall.functions.events import count_valid_events
from footfall.functions.times import micros, micros_between
from footfall.operators.decoding import decode_push_requests, with_push_header
from footfall.operators.parsing import is_valid, parse_visits
from footfall.runtime import run_concurrently
from footfall.schemas import INTEGER, PAGE_VIEW, STRING, TIME, make_struct
from footfall.sinks.keyed import KeyedTable
from footfall.sinks.tables import Layout, Table
from footfall.streaming.runner import MicroBatch, StreamJob, window_end
from footfall.streaming.traffic import MINUTE

_MESSAGE_SCHEMA = make_struct(
    message_id=STRING, window_end=TIME, batch=INTEGER, views=INTEGER, received_at=TIME
)
_MINUTE_SCHEMA = make_struct(
    window_end=TIME, first_count=INTEGER, corrected_count=INTEGER, corrected_at=TIME
)
_HOURLY_LAYOUT = Layout("hour", time_column="window_end")


class MinuteCounts:
    """The per-minute counts table and the on-time and late message tables it is derived from.

    In each message table, the latest ``batch`` takes precedence for a given message and minute.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.timely = Table(
            spark, f"{output_dir}/timely_messages", _MESSAGE_SCHEMA, _HOURLY_LAYOUT
        )
        self.late = Table(
            spark, f"{output_dir}/late_messages", _MESSAGE_SCHEMA, _HOURLY_LAYOUT
        )
        self.minutes = KeyedTable.declare(
            spark, f"{output_dir}/minute_counts", _MINUTE_SCHEMA, "window_end"
        )

    def read(self) -> DataFrame:
        """Return the on-time count, total and last late arrival time for each minute with views."""
        return self.minutes.read().filter("corrected_count > 0")

    def correct(self, hours: Collection[str] | None = None) -> None:
        """Recompute counts for the given hours (default: all) from stored messages. Idempotent."""
        on_time_df, late_df = (
            table.scan(hours).withColumn("is_late", F.lit(table is self.late))
            for table in (self.timely, self.late)
        )
        is_late = F.col("is_late")
        views = F.col("last.views")
        counts = (
            on_time_df.unionByName(late_df)
            .groupBy("message_id", "window_end", "is_late")
            .agg(F.max(F.struct("batch", "views", "received_at")).alias("last"))
            .groupBy("window_end")
            .agg(
                sum_or_zero(F.when(~is_late, views)).alias("first_count"),
                F.sum(views).alias("corrected_count"),
                F.max(F.when(is_late & (views > 0), F.col("last.received_at"))),
            )
            .toDF(*_MINUTE_SCHEMA.names)
        )
        self.minutes.upsert(counts, self.minutes.next_version())


def count_pushed_views(
    job: StreamJob, requests: DataFrame, output_dir: str
) -> MinuteCounts:
    """Maintain valid page view counts per minute of publish time, deduplicated by message ID.

    Each message is counted from its earliest valid request, and is late if that request arrived
    more than ``job.lateness`` after its window ended. A batch recomputes only the affected hours.
    State holds one small row per message, since redeliveries can arrive at any time. Requests
    without a message ID, a publish time or a valid visit go to the ``unusable_requests`` table.
    """
    counts = MinuteCounts(job.spark, output_dir)
    visits = parse_visits(
        decode_push_requests(
            with_push_header(requests).withColumn("sent", F.col("body"))
        ),
        (),
    )
    is_usable = is_valid() & F.isnotnull("message_id") & F.isnotnull("publish_time")
    reason = F.coalesce("reason", F.lit("bad_header")).alias("reason")
    rejected_df = visits.filter(~is_usable).select(
        "request_id", "received_at", F.col("sent").alias("body"), reason
    )
    daily_layout = Layout("day", time_column="received_at")
    quarantine_table = Table(
        job.spark, f"{output_dir}/unusable_requests", rejected_df.schema, daily_layout
    )
    job.on_batch(
        "unusable",
        rejected_df,
        lambda df, batch: quarantine_table.append(df, batch.load_id),
    )

    def write_batch(updates_df: DataFrame, batch: MicroBatch) -> None:
        df = updates_df.withColumn("batch", F.lit(batch.number).cast(INTEGER))
        writes = [
            partial(
                table.append,
                df.filter(predicate).select(*_MESSAGE_SCHEMA.names),
                batch.load_id,
            )
            for table, predicate in (
                (counts.timely, "NOT is_late"),
                (counts.late, "is_late"),
            )
        ]
        hours, *_ = run_concurrently(
            job.spark, [df.select(_HOURLY_LAYOUT.period()).distinct().collect, *writes]
        )
        counts.correct([hour for (hour,) in hours])

    job.on_batch(
        "messages",
        _message_view_updates(visits.filter(is_usable), job.lateness),
        write_batch,
        "update",
    )
    return counts


def _message_view_updates(visits: DataFrame, allowed_lateness: timedelta) -> DataFrame:
    """For each message with a new request, emit ``views`` for every minute it has been assigned to.

    If an earlier request arrives out of order, this retracts the count from the later request.
    """
    minute_end = window_end(MINUTE).alias("window_end")
    is_late = (
        micros_between(minute_end, "received_at") > micros(allowed_lateness)
    ).alias("is_late")
    views = count_valid_events(PAGE_VIEW).cast(INTEGER)
    matches_first_request = F.col("claim") == F.col("first.claim")
    return (
        visits.withColumns({"views": views, "claim": F.struct(minute_end, is_late)})
        .groupBy("message_id")
        .agg(
            F.min(F.struct("received_at", "request_id", "views", "claim")).alias(
                "first"
            ),
            F.collect_set("claim").alias("claims"),
        )
        .withColumn("claim", F.explode("claims"))
        .select(
            "message_id",
            "claim.*",
            "first.received_at",
            F.when(matches_first_request, F.col("first.views"))
            .otherwise(0)
            .alias("views"),
        )
    )
