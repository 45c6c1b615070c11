"""Incrementally load new visit files and record per-file counts in an audit ledger."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.counts import length_or_zero, sum_or_zero
from footfall.functions.events import count_valid_events, event_values
from footfall.operators import routing
from footfall.operators.parsing import is_valid, parse_visits
from footfall.operators.star import COUNT_NAMES
from footfall.runtime import run_concurrently, staged
from footfall.schemas import LEDGER_ENTRY
from footfall.sinks.dead_letters import DeadLetterStore
from footfall.sinks.tables import Table
from footfall.sinks.warehouse import Warehouse
from footfall.sources.files import (
    add_line_numbers,
    read_listed_files,
    watch_visit_files,
)
from footfall.streaming.runner import MicroBatch, StreamJob

LEDGER_TABLE = "file_ledger"


def run_incremental_load(
    spark: SparkSession, source: str, dead_letters: str, warehouse: str, checkpoint: str
) -> Table:
    """Append the valid visits from unprocessed files, and return the ledger table.

    Each run's files are recorded in ``checkpoint`` before they are loaded. An interrupted run is
    retried first, with the same files, and overwrites its own partial output. Runs that find
    files are numbered from 1.
    """
    target_warehouse = Warehouse(spark, warehouse)
    dead_letter_store = DeadLetterStore(spark, dead_letters)
    ledger = Table(spark, f"{warehouse}/{LEDGER_TABLE}", LEDGER_ENTRY)

    def load_batch(file_listing: DataFrame, batch: MicroBatch) -> None:
        lines = read_listed_files(spark, [path for (path,) in file_listing.collect()])
        with staged(parse_visits(lines)) as visits:
            writes = [
                *target_warehouse.appends(
                    routing.build_star_rows(visits), batch.load_id
                ),
                partial(
                    dead_letter_store.write,
                    routing.dead_letters(add_line_numbers(visits)),
                    batch.load_id,
                ),
            ]
            run_concurrently(spark, writes)
            ledger.append(
                build_ledger_entries(visits, run=batch.number + 1), batch.load_id
            )

    job = StreamJob(spark, checkpoint)
    job.on_raw_batch(
        "files", watch_visit_files(spark, source, f"{checkpoint}/hidden"), load_batch
    )
    job.catch_up()
    return ledger


def build_ledger_entries(visits: DataFrame, run: int) -> DataFrame:
    """Count loaded and rejected lines and events per file. Only events of valid visits are counted."""
    event_counts = {
        **{
            name: count_valid_events(event_type)
            for event_type, name in COUNT_NAMES.items()
        },
        "rejected_events": length_or_zero(F.array_compact(event_values("reason"))),
    }
    return (
        visits.groupBy("file_name")
        .agg(
            F.lit(run).alias("run"),
            F.count("*").alias("lines"),
            F.count_if(is_valid()).alias("sessions"),
            F.count_if(~is_valid()).alias("rejected_lines"),
            *[
                sum_or_zero(F.when(is_valid(), count)).alias(name)
                for name, count in event_counts.items()
            ],
        )
        .select(*LEDGER_ENTRY.names)
    )
