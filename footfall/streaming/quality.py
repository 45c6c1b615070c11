"""Monitor the feed's reject rates by rejection reason."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.events import event_values
from footfall.operators import routing
from footfall.operators.parsing import is_valid
from footfall.schemas import DEAD_LETTERS, INTEGER, DOUBLE, STRING, TIME, make_struct
from footfall.sinks.dead_letters import DeadLetterStore
from footfall.sinks.tables import Layout, Table
from footfall.streaming.runner import (
    LateDeliveries,
    StreamJob,
    read_late_messages,
    window_end,
    time_window,
)
from footfall.streaming.visits import parse_messages

REPORT_INTERVAL = timedelta(minutes=5)

_REJECT_RATES_OUTPUT = "reject_rates"
_REJECT_RATE_SCHEMA = make_struct(
    window_end=TIME, level=STRING, outcome=STRING, records=INTEGER, share=DOUBLE
)


def report_reject_rates(job: StreamJob, messages: DataFrame, folder: str) -> Table:
    """Append the count and share of messages and events by outcome for each five-minute window.

    Rejected records are written to ``dead_letters`` in the same directory.
    """
    visits = parse_messages(messages)
    dead_letters = DeadLetterStore(job.spark, f"{folder}/{DEAD_LETTERS}")
    has_rejects = ~is_valid() | F.exists(
        event_values("reason"), lambda reason: reason.isNotNull()
    )
    job.on_batch(
        "rejects",
        visits.filter(has_rejects),
        lambda df, batch: dead_letters.write(routing.dead_letters(df), batch.load_id),
    )
    counts = _count_outcomes_per_window(job.watermarked(validation_outcomes(visits)))
    late_deliveries = LateDeliveries(messages, folder, window_end(REPORT_INTERVAL))
    return job.append_to(
        _REJECT_RATES_OUTPUT, counts, "window_end", late_deliveries, _add_outcome_shares
    )


def corrected_reject_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return reject rates for closed windows, corrected to include late-arriving messages."""
    rates_table = Table(
        spark,
        f"{folder}/{_REJECT_RATES_OUTPUT}",
        _REJECT_RATE_SCHEMA,
        Layout("day", time_column="window_end"),
    )
    late_counts = _count_outcomes_per_window(
        validation_outcomes(
            parse_messages(read_late_messages(spark, folder, _REJECT_RATES_OUTPUT))
        )
    )
    counts = rates_table.read().drop("share").unionByName(late_counts)
    totals = counts.groupBy("window_end", "level", "outcome").agg(
        F.sum("records").alias("records")
    )
    return _add_outcome_shares(totals)


def validation_outcomes(visits: DataFrame) -> DataFrame:
    """Return ``valid`` or the rejection reason for each message and each valid message's events."""

    def build_outcome(level: str, reason: Column) -> Column:
        outcome = F.coalesce(reason, F.lit("valid"))
        return F.struct(F.lit(level).alias("level"), outcome.alias("outcome"))

    session_outcome = F.array(build_outcome(routing.SESSION_LEVEL, F.col("reason")))
    event_outcomes = F.transform(
        event_values("reason"),
        lambda reason: build_outcome(routing.EVENT_LEVEL, reason),
    )
    outcomes = F.when(is_valid(), F.concat(session_outcome, event_outcomes)).otherwise(
        session_outcome
    )
    return visits.select("publish_time", F.inline(outcomes))


def _count_outcomes_per_window(outcomes: DataFrame) -> DataFrame:
    return (
        outcomes.groupBy(time_window(REPORT_INTERVAL), "level", "outcome")
        .agg(F.count("*").alias("records"))
        .select(F.col("window.end").alias("window_end"), "level", "outcome", "records")
    )


def _add_outcome_shares(counts: DataFrame) -> DataFrame:
    """Add each outcome's share of the records in its window and level.

    Safe to apply per micro-batch, since all outcomes of a window are emitted when it closes.
    """
    total_records = F.sum("records").over(Window.partitionBy("window_end", "level"))
    return counts.withColumn("share", F.col("records") / total_records)
