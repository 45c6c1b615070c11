"""Start, monitor and stop a group of streaming queries that share a checkpoint directory."""

import json
import logging
import threading
import uuid
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall import fs
from footfall.errors import BadArgument, JobDrainedError
from footfall.functions.times import micros, window_start
from footfall.runtime import (
    cached,
    is_local,
    empty_dataframe,
    settings,
    get_unset_defaults,
)
from footfall.schemas import LATE_DELIVERY, MESSAGE
from footfall.sinks.keyed import KeyedTable
from footfall.sinks.tables import Layout, Table

DEFAULT_LATENESS = timedelta(minutes=10)
DEFAULT_TRIGGER_INTERVAL = timedelta(seconds=30)

# Effectively unlimited allowed lateness: every window stays open until the job is drained.
UNTIL_DRAINED = timedelta(days=365_000)

LATE_DELIVERIES = "late_deliveries"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MAX_TIMESTAMP = datetime(9999, 1, 1, tzinfo=UTC)
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_POLL_SECONDS = 1

_DEFAULT_STREAMING_CONF = {
    # State grows with traffic, so use RocksDB to keep it off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_REQUIRED_SETTINGS = {
    # Windows close one batch after the watermark advances, so that batch must run even if empty.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    # Merge session windows before the shuffle to avoid skew from very active users.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# A query copies the session config at startup, so jobs must not start queries concurrently.
_QUERY_START_LOCK = threading.Lock()

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MicroBatch:
    """Identifies an output's micro-batch and the load ID of its writes. Stable across replays."""

    output: str
    number: int
    load_id: str


@dataclass(frozen=True)
class LateDeliveries:
    """The source ``messages`` of a windowed output and the folder where late ones are stored.

    A message is late once the watermark has reached its ``deadline``.
    """

    messages: DataFrame
    folder: str
    deadline: Column | str = "publish_time"


BatchHandler = Callable[[DataFrame, MicroBatch], None]


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{micros(duration)} microseconds"


def time_window(
    duration: timedelta, every: timedelta | None = None, time: str = "publish_time"
) -> Column:
    """Return an epoch-aligned, end-exclusive window: tumbling, or sliding by ``every`` if given."""
    return F.window(time, format_interval(duration), format_interval(every or duration))


def window_end(duration: timedelta) -> Column:
    """Return the end of the tumbling window that contains a message's publish time."""
    return window_start("publish_time", duration) + duration


def late_deliveries_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of raw deliveries that arrived too late for an ``output`` in ``folder``.

    They are missing from that output's windows up to ``closed_until``.
    """
    layout = Layout("day", time_column="publish_time")
    return Table(spark, f"{folder}/{LATE_DELIVERIES}", LATE_DELIVERY, layout)


def read_late_messages(spark: SparkSession, folder: str, output_name: str) -> DataFrame:
    """Read the messages that arrived too late for the named output in ``folder``."""
    late_df = late_deliveries_table(spark, folder).read()
    return late_df.filter(F.col("output") == output_name).select(*MESSAGE.names)


class StreamJob:
    """A group of streaming outputs. Register the outputs, then run the job in one of three modes.

    * :meth:`follow` processes the feed continuously until stopped.
    * :meth:`catch_up` processes the available data and returns without forcing windows to close.
    * :meth:`drain` catches up, then closes all windows because the feed has ended.

    A window closes once the feed is ``lateness`` past its end. Later deliveries still reach
    non-windowed outputs; windowed outputs store them in a :func:`late_deliveries_table`.
    ``state_partitions`` is stored in the checkpoint on the first run and cannot change afterwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        lateness: timedelta = DEFAULT_LATENESS,
        state_partitions: int | None = None,
    ):
        self.spark = spark
        self.checkpoint = checkpoint
        self.lateness = lateness
        self.state_partitions = state_partitions
        self.late_rows = 0
        self.id = self.remembered("job-id", lambda: uuid.uuid4().hex[:12])
        self._outputs: dict[str, tuple[DataStreamWriter, timedelta | None]] = {}
        self._end_folder = f"{checkpoint}/end-of-feed"

    def remembered(self, name: str, default_factory: Callable[[], str]) -> str:
        """Return a string persisted in the checkpoint, computing and storing it on first use."""
        path = f"{self.checkpoint}/{name}"
        value = fs.read_text(self.spark, path)
        if not value:
            value = default_factory()
            fs.write_text(self.spark, path, value)
        return value

    def watermarked(self, df: DataFrame, time: str = "publish_time") -> DataFrame:
        """Apply the job's watermark to ``df``. :meth:`drain` can advance it past all windows."""
        fs.make_dirs(self.spark, self._end_folder)
        sentinel_df = self.spark.readStream.text(self._end_folder).select(
            F.lit(_MAX_TIMESTAMP).alias(time)
        )
        is_data = F.col(time) < _MAX_TIMESTAMP
        # Making every column depend on the time column blocks predicate pushdown below the
        # watermark, which would drop the end-of-feed sentinel. It also makes the columns nullable
        # with or without the sentinel in the batch, so the state schema stays the same.
        guarded_columns = {
            name: F.when(is_data, F.col(name)) for name in df.columns if name != time
        }
        return (
            df.unionByName(sentinel_df, allowMissingColumns=True)
            .withWatermark(time, format_interval(self.lateness))
            .filter(is_data)
            .withColumns(guarded_columns)
        )

    def settled(self, summaries: DataFrame, time: str = "publish_time") -> DataFrame:
        """Deduplicate message summaries, emitting each when the watermark passes its ``time``.

        State holds one small row per message for the allowed lateness. Unlike ``dropDuplicates``,
        this merges duplicates before the shuffle, so a burst of redeliveries does not overload
        a single task.
        """
        return (
            self.watermarked(summaries, time)
            .groupBy(*summaries.columns)
            .count()
            .drop("count")
        )

    def closed_by(self, batch: MicroBatch) -> tuple[datetime, datetime]:
        """Return the ``(start, end]`` time range in which a batch closes windows.

        The bounds are the watermarks of the previous and current batches in Spark's offset log.
        """

        def read_watermark(batch_id: int) -> datetime:
            if batch_id < 0:
                return _EPOCH
            entry = fs.read_text(
                self.spark, f"{self.checkpoint}/{batch.output}/offsets/{batch_id}"
            )
            metadata = json.loads(entry.splitlines()[1])
            return _EPOCH + timedelta(milliseconds=metadata["batchWatermarkMs"])

        return read_watermark(batch.number - 1), read_watermark(batch.number)

    def add(
        self, name: str, writer: DataStreamWriter, every: timedelta | None = None
    ) -> None:
        """Register an output. If given, ``every`` is its trigger interval in :meth:`follow`."""
        if name in self._outputs:
            raise BadArgument(f"The job has an output named {name} already")
        writer = writer.option("checkpointLocation", f"{self.checkpoint}/{name}")
        self._outputs[name] = writer.queryName(f"{name}-{self.id}"), every

    def on_raw_batch(
        self, name: str, df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> None:
        """Register an output that passes every micro-batch to ``handler``.

        A batch is committed only when ``handler`` returns, and is replayed otherwise.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(
                batch_df, MicroBatch(name, batch_id, f"{name}-{self.id}-{batch_id:08d}")
            )

        self.add(name, df.writeStream.outputMode(mode).foreachBatch(process_batch))

    def on_batch(
        self, name: str, df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> None:
        """Like :meth:`on_raw_batch`, but cache each batch and skip empty ones."""

        def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
            with self._computed(batch_df) as cached_df:
                if cached_df.count():
                    handler(cached_df, batch)

        self.on_raw_batch(name, df, process_batch, mode)

    def on_closed(
        self,
        name: str,
        df: DataFrame,
        handler: BatchHandler,
        late_deliveries: LateDeliveries,
        even_if_empty: bool = False,
    ) -> None:
        """Like :meth:`on_batch` for finalized window results, but also store late deliveries.

        The messages pass through the same query, so they are checked against the same watermark
        that drops them from the windows.
        """
        table = late_deliveries_table(self.spark, late_deliveries.folder)
        results = df.select(F.struct("*").alias("row"))
        message_struct = F.struct(*MESSAGE.names)
        deliveries = late_deliveries.messages.select(
            message_struct, late_deliveries.deadline
        ).toDF("message", "deadline")
        if self.lateness < UNTIL_DRAINED:
            results = results.unionByName(deliveries, allowMissingColumns=True)
        else:
            # Nothing can be late, so avoid reading the feed a second time.
            null_columns = {
                field.name: F.lit(None).cast(field.dataType)
                for field in deliveries.schema
            }
            results = results.withColumns(null_columns)

        def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
            closed_until, _ = self.closed_by(batch)
            is_late = F.col("deadline") <= closed_until
            with self._computed(
                batch_df.filter(F.col("row").isNotNull() | is_late)
            ) as cached_df:
                result_count, late_count = cached_df.agg(
                    F.count("row"), F.count("message")
                ).first()
                if late_count:
                    audit_columns = {
                        "output": F.lit(name),
                        "closed_until": F.lit(closed_until),
                    }
                    late_df = (
                        cached_df.filter(is_late)
                        .select("message.*")
                        .withColumns(audit_columns)
                    )
                    table.append(late_df, batch.load_id)
                if result_count or even_if_empty:
                    handler(cached_df.dropna(subset="row").select("row.*"), batch)

        self.on_raw_batch(name, results, process_batch)

    def append_to(
        self,
        name: str,
        df: DataFrame,
        time: str,
        late_deliveries: LateDeliveries,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> Table:
        """Transform finalized rows and append them to a day-partitioned table in the late-data folder."""
        schema = transform(empty_dataframe(self.spark, df.schema)).schema
        table = Table(
            self.spark,
            f"{late_deliveries.folder}/{name}",
            schema,
            Layout("day", time_column=time),
        )

        def append_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
            table.append(transform(batch_df), batch.load_id)

        self.on_closed(name, df, append_batch, late_deliveries)
        return table

    def upsert_to(
        self, folder: str, name: str, totals: DataFrame, key: str
    ) -> KeyedTable:
        """Upsert the rows of a running aggregate into a table as they change."""
        table = KeyedTable.declare(self.spark, f"{folder}/{name}", totals.schema, key)
        # Batch IDs start at 0, so offset them to supersede versions written by an earlier job.
        base_version = int(
            self.remembered(f"{name}-first-version", lambda: str(table.next_version()))
        )

        def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
            table.upsert(batch_df, base_version + batch.number)

        self.on_batch(name, totals, upsert_batch, "update")
        return table

    def follow(
        self, every: timedelta = DEFAULT_TRIGGER_INTERVAL, rate_limited: bool = False
    ) -> None:
        """Run with trigger interval ``every`` until any output fails or is stopped, then stop all.

        If the sources are ``rate_limited`` per batch, per-output trigger intervals are ignored,
        because an output with a longer interval would build up an unbounded backlog.
        """
        self._refuse_if_drained()
        self._run(every, own_paces=not rate_limited)

    def catch_up(self) -> None:
        """Process all available data and return."""
        self._refuse_if_drained()
        self._run(None)

    def drain(self, in_one_batch: bool = False) -> None:
        """Catch up, then close every window. An interrupted drain can be retried.

        ``in_one_batch`` skips the separate catch-up run. It is only safe if all available data
        fits in one batch, since anything left after the first batch would be late.
        """
        if not in_one_batch and not self._is_drained():
            self._run(None)
        # Write a new sentinel on every attempt: after a restart, Spark runs no batch without input.
        fs.write_text(
            self.spark,
            f"{self._end_folder}/{uuid.uuid4().hex}",
            "The feed has ended.\n",
        )
        self._run(None)

    def _computed(self, df: DataFrame) -> AbstractContextManager[DataFrame]:
        # A stateful query's session has adaptive query execution disabled, which would produce one
        # small file per state partition. The union rebinds the DataFrame to the job's session.
        return cached(empty_dataframe(self.spark, df.schema).union(df))

    def _is_drained(self) -> bool:
        return bool(fs.list_dir(self.spark, self._end_folder))

    def _refuse_if_drained(self) -> None:
        if self._is_drained():
            raise JobDrainedError(
                f"The job at {self.checkpoint} was drained; use a new checkpoint"
            )

    def _run(self, every: timedelta | None, own_paces: bool = False) -> None:
        """Run all outputs with trigger interval ``every``, or ``availableNow`` if it is None."""
        queries = []
        try:
            with _QUERY_START_LOCK, settings(self.spark, self._settings()):
                for writer, output_interval in self._outputs.values():
                    if every is None:
                        writer = writer.trigger(availableNow=True)
                    else:
                        interval = (
                            output_interval if own_paces and output_interval else every
                        )
                        writer = writer.trigger(
                            processingTime=format_interval(interval)
                        )
                    queries.append(writer.start())
            self._watch(queries, keep_going=any if every is None else all)
        finally:
            for query in queries:
                query.stop()

    def _settings(self) -> dict[str, str]:
        conf = {
            **get_unset_defaults(self.spark, _DEFAULT_STREAMING_CONF),
            **_REQUIRED_SETTINGS,
        }
        if self.state_partitions:
            conf[_SHUFFLE_PARTITIONS_KEY] = str(self.state_partitions)
        elif is_local(self.spark):
            conf[_SHUFFLE_PARTITIONS_KEY] = str(
                self.spark.sparkContext.defaultParallelism
            )
        return conf

    def _watch(self, queries: list[StreamingQuery], keep_going: Callable) -> None:
        last_reported_ids = {query.name: -1 for query in queries}
        active = [True]
        while keep_going(active):
            active = [not query.awaitTermination(_POLL_SECONDS) for query in queries]
            for query in queries:
                last_reported_ids[query.name] = self._report_late_rows(
                    query, last_reported_ids[query.name]
                )

    def _report_late_rows(self, query: StreamingQuery, last_reported_id: int) -> int:
        """Log late-row counts for batches after ``last_reported_id``; return the last ID checked."""
        last_progress = query.lastProgress
        if last_progress is None or last_progress.batchId == last_reported_id:
            return last_reported_id
        for progress in query.recentProgress:
            if (
                progress.batchId <= last_reported_id
                or "addBatch" not in progress.durationMs
            ):
                continue
            last_reported_id = progress.batchId
            if late_count := sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            ):
                self.late_rows += late_count
                log.warning(
                    "%s met %d rows later than %s",
                    query.name,
                    late_count,
                    self.lateness,
                )
        return last_reported_id
