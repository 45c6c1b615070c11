"""Ingest a feed into the raw archive, the star schema tables and the dead-letter store."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.encoding import replace_newlines
from footfall.functions.times import format_time, window_start
from footfall.operators import routing
from footfall.operators.decoding import decode_messages, decode_push_requests
from footfall.operators.parsing import BAD_ENCODING, parse_visits
from footfall.runtime import run_concurrently
from footfall.sinks.dead_letters import DeadLetterStore
from footfall.sinks.warehouse import Warehouse
from footfall.sources.files import (
    ARCHIVE_DIR,
    ARCHIVE_WINDOW_COLUMN,
    ARCHIVE_WINDOW_PATTERN,
)
from footfall.streaming.runner import MicroBatch, StreamJob
from footfall.streaming.traffic import count_page_views

ARCHIVE_INTERVAL = timedelta(seconds=300)


def add_main_outputs(
    job: StreamJob,
    messages: DataFrame,
    raw_dir: str,
    warehouse: Warehouse,
    dead_letters: DeadLetterStore,
    metrics_dir: str,
    archive_interval: timedelta = ARCHIVE_INTERVAL,
) -> None:
    """Register a feed's main outputs: the archive, star schema tables and per-minute page views.

    Each is a query with its own checkpoint, so slow warehouse writes do not block monitoring.
    """
    archive_messages(job, messages, raw_dir, archive_interval)
    ingest_messages(job, messages, warehouse, dead_letters)
    count_page_views(job, messages, warehouse, metrics_dir)


def archive_messages(
    job: StreamJob,
    messages: DataFrame,
    raw_dir: str,
    interval: timedelta = ARCHIVE_INTERVAL,
    dead_letters: DeadLetterStore | None = None,
) -> None:
    """Archive all payloads, including invalid and late ones, as text lines for the batch load.

    Output is partitioned by publish time window. A micro-batch writes one file per affected window,
    or more if it would be too large. Non-UTF-8 payloads go to ``dead_letters``, which can be
    omitted if the job also ingests the feed.
    """
    lines = decode_messages(messages)
    window = format_time(window_start("publish_time", interval), ARCHIVE_WINDOW_PATTERN)
    writer = (
        lines.filter(F.col("line").isNotNull())
        .select(
            replace_newlines(F.col("line")).alias("value"),
            window.alias(ARCHIVE_WINDOW_COLUMN),
        )
        .hint("rebalance", ARCHIVE_WINDOW_COLUMN)
        .writeStream.format("text")
        .partitionBy(ARCHIVE_WINDOW_COLUMN)
    )
    # The file sink skips already committed batch IDs, so each checkpoint needs its own directory.
    job.add(
        "archive",
        writer.option("path", f"{raw_dir}/{ARCHIVE_DIR}/{job.id}"),
        every=interval,
    )
    if dead_letters is not None:
        undecodable = lines.filter(F.col("line").isNull()).select(
            "message_id",
            F.lit(BAD_ENCODING).alias("reason"),
            F.col("undecoded").alias("payload"),
        )
        job.on_batch(
            "undecodable",
            routing.to_dead_letters(undecodable, routing.SESSION_LEVEL),
            lambda df, batch: dead_letters.write(df, batch.load_id),
        )


def ingest_messages(
    job: StreamJob,
    messages: DataFrame,
    warehouse: Warehouse,
    dead_letters: DeadLetterStore,
) -> None:
    """Append visits from a pull subscription's messages to the star schema tables."""
    ingest_lines(job, decode_messages(messages), warehouse, dead_letters)


def ingest_push_requests(
    job: StreamJob,
    requests: DataFrame,
    warehouse: Warehouse,
    dead_letters: DeadLetterStore,
) -> None:
    """Append visits from a push subscription's request envelopes to the star schema tables."""
    ingest_lines(job, decode_push_requests(requests), warehouse, dead_letters)


def ingest_lines(
    job: StreamJob,
    lines: DataFrame,
    warehouse: Warehouse,
    dead_letters: DeadLetterStore,
) -> None:
    """Append valid visits and events to the star schema tables and dead-letter the rest.

    Late and duplicate deliveries are not dropped. The source offset is committed only after all
    five writes succeed, and a replayed batch overwrites its own files.
    """

    def write_batch(visits: DataFrame, batch: MicroBatch) -> None:
        writes = [
            *warehouse.appends(routing.build_star_rows(visits), batch.load_id),
            partial(dead_letters.write, routing.dead_letters(visits), batch.load_id),
        ]
        run_concurrently(job.spark, writes)

    job.on_batch("ingest", parse_visits(lines), write_batch)
