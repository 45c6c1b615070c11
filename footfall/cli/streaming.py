"""Commands that consume a streaming feed."""

from argparse import Namespace
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from footfall.cli import options as o
from footfall.errors import BadArgument
from footfall.sinks.dead_letters import DeadLetterStore
from footfall.sinks.warehouse import Warehouse
from footfall.sources import feeds
from footfall.streaming import corrections, ingest, quality, sales, traffic, users
from footfall.streaming.runner import (
    DEFAULT_LATENESS,
    DEFAULT_TRIGGER_INTERVAL,
    StreamJob,
)

commands = o.CommandGroup()

_KAFKA = "kafka://"
_MONITORS = {
    "clicks-per-page": traffic.keep_clicks_per_page,
    "event-time-counts": traffic.count_by_event_time,
    "traffic-alerts": traffic.raise_traffic_alerts,
    "reject-rates": quality.report_reject_rates,
    "sales": sales.report_sales,
    "trending-products": sales.rank_trending_products,
    "cart-recovery": sales.track_cart_recovery,
    "activity-spells": users.record_activity_spells,
    "user-totals": users.keep_user_totals,
    "active-users": users.estimate_active_users,
    "new-vs-returning": users.split_new_and_returning,
}


def _duration_option(flag: str, help: str, default: timedelta) -> o.Option:
    return o.option(
        flag,
        f"{help} (default: {default.total_seconds():.0f})",
        type=lambda text: timedelta(seconds=int(text)),
        default=default,
        metavar="SECONDS",
    )


_MESSAGES = o.path_option(
    "--source", f"folder of Parquet deliveries, or {_KAFKA}SERVERS/TOPIC"
)
_REQUESTS = o.path_option("--source", "folder of Parquet push requests")
_RAW = o.path_option("--raw", "raw location to archive into; the batch load's --source")
_ARCHIVE_INTERVAL = _duration_option(
    "--archive-interval", "length of an archive window", ingest.ARCHIVE_INTERVAL
)
_RUNNING = (
    o.CHECKPOINT,
    o.option(
        "--until",
        "when to end; 'drained' also closes all windows, for good (default: stopped)",
        choices=["stopped", "caught-up", "drained"],
        default="stopped",
    ),
    _duration_option(
        "--every", "time between micro-batches until stopped", DEFAULT_TRIGGER_INTERVAL
    ),
    o.option(
        "--batch-limit",
        "most files, or Kafka messages, per micro-batch",
        type=int,
        metavar="N",
    ),
)
_WINDOWED = (
    _duration_option(
        "--lateness", "how long a window waits for late deliveries", DEFAULT_LATENESS
    ),
    o.option(
        "--state-partitions", "fixed at the job's first start", type=int, metavar="N"
    ),
)


@commands.command(
    _MESSAGES,
    _RAW,
    o.WAREHOUSE,
    o.DEAD_LETTERS,
    o.path_option("--metrics", "folder for the per-minute metric lines"),
    _ARCHIVE_INTERVAL,
    *_RUNNING,
    *_WINDOWED,
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Archive a message feed, append it to the star tables and count page views per minute."""
    with _stream_job(spark, args) as job:
        ingest.add_main_outputs(
            job,
            _read_messages(spark, args),
            args.raw,
            *_open_stores(spark, args),
            args.metrics,
            args.archive_interval,
        )


@commands.command(_MESSAGES, _RAW, o.DEAD_LETTERS, _ARCHIVE_INTERVAL, *_RUNNING)
def archive(spark: SparkSession, args: Namespace) -> None:
    """Archive a message feed for replay by the batch load, without loading any tables."""
    with _stream_job(spark, args) as job:
        dead_letters = DeadLetterStore(spark, args.dead_letters)
        ingest.archive_messages(
            job,
            _read_messages(spark, args),
            args.raw,
            args.archive_interval,
            dead_letters,
        )


@commands.command(_MESSAGES, o.WAREHOUSE, o.DEAD_LETTERS, *_RUNNING)
def pull_subscriber(spark: SparkSession, args: Namespace) -> None:
    """Append a message feed to the star tables, without archiving or metrics."""
    with _stream_job(spark, args) as job:
        ingest.ingest_messages(
            job, _read_messages(spark, args), *_open_stores(spark, args)
        )


@commands.command(_REQUESTS, o.WAREHOUSE, o.DEAD_LETTERS, *_RUNNING)
def push_subscriber(spark: SparkSession, args: Namespace) -> None:
    """Unwrap push request envelopes and append their visits to the star tables."""
    with _stream_job(spark, args) as job:
        requests = feeds.stream_push_request_files(spark, args.source, args.batch_limit)
        ingest.ingest_push_requests(job, requests, *_open_stores(spark, args))


@commands.command(_REQUESTS, o.OUTPUT, *_RUNNING, *_WINDOWED)
def pushed_views(spark: SparkSession, args: Namespace) -> None:
    """Count page views per minute from push requests, correcting closed windows for late data."""
    with _stream_job(spark, args) as job:
        requests = feeds.stream_push_request_files(spark, args.source, args.batch_limit)
        corrections.count_pushed_views(job, requests, args.output)


@commands.command(
    o.option(
        "tables",
        f"any of: {', '.join(_MONITORS)}",
        nargs="+",
        choices=_MONITORS,
        metavar="TABLE",
    ),
    _MESSAGES,
    o.OUTPUT,
    o.existing("--warehouse", "star tables, for new-vs-returning", required=False),
    *_RUNNING,
    *_WINDOWED,
)
def monitor(spark: SparkSession, args: Namespace) -> None:
    """Maintain live tables of traffic, sales, user and data quality metrics."""
    with _stream_job(spark, args) as job:
        messages = _read_messages(spark, args)
        for name in args.tables:
            add_output = _MONITORS[name]
            if add_output is not users.split_new_and_returning:
                add_output(job, messages, args.output)
            elif args.warehouse:
                add_output(
                    job, messages, args.output, Warehouse(spark, args.warehouse).read()
                )
            else:
                raise BadArgument(f"{name} needs --warehouse")


@contextmanager
def _stream_job(spark: SparkSession, args: Namespace) -> Iterator[StreamJob]:
    """Yield a streaming job, then run it after the ``with`` block has registered its outputs."""
    window_args = (args.lateness, args.state_partitions) if "lateness" in args else ()
    job = StreamJob(spark, args.checkpoint, *window_args)
    yield job
    if args.until == "stopped":
        job.follow(args.every, rate_limited=bool(args.batch_limit))
    elif args.until == "caught-up":
        job.catch_up()
    else:
        job.drain()


def _read_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.source.startswith(_KAFKA):
        servers, _, topic = args.source.removeprefix(_KAFKA).partition("/")
        return feeds.stream_kafka_messages(spark, servers, topic, args.batch_limit)
    return feeds.stream_message_files(spark, args.source, args.batch_limit)


def _open_stores(
    spark: SparkSession, args: Namespace
) -> tuple[Warehouse, DeadLetterStore]:
    return Warehouse(spark, args.warehouse), DeadLetterStore(spark, args.dead_letters)
