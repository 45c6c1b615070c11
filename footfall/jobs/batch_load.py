"""Batch load that validates raw files and writes the lake, star tables and dead letters."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.guards import require_files
from footfall.operators import routing
from footfall.operators.parsing import parse_visits
from footfall.operators.star import with_rounded_amounts
from footfall.runtime import staged
from footfall.schemas import PURCHASES
from footfall.sinks.dead_letters import DeadLetterStore, new_run_id
from footfall.sinks.tables import Layout, Table, overwrite_tables
from footfall.sinks.warehouse import EVENT_LAYOUT, Warehouse, lake_table
from footfall.sources.files import add_line_numbers, read_raw_location


def run_batch_load(
    spark: SparkSession,
    source: str,
    dead_letters: str,
    lake: str,
    warehouse: str,
    force_recreate: bool = False,
    event_layout: Layout = EVENT_LAYOUT,
    round_amounts: bool = False,
) -> str:
    """Rebuild the lake and the star tables from a raw location, and return the run id.

    Reads the location's ``*.jsonl`` files and any stream archives stored there, so it can also be
    used to replay a stream. The table writes are idempotent. Fails if the location has no files
    and any table is non-empty, unless ``force_recreate`` is set.
    """
    lines = read_raw_location(spark, source)
    dead_letter_store = DeadLetterStore(spark, dead_letters)
    target_lake = lake_table(spark, lake)
    target_warehouse = Warehouse(spark, warehouse, event_layout)
    if not force_recreate:
        require_files(lines, source, [target_lake, *target_warehouse.tables.values()])
    return load_lines(
        lines,
        dead_letter_store,
        target_lake,
        target_warehouse,
        force_recreate,
        round_amounts,
    )


def load_lines(
    lines: DataFrame,
    dead_letters: DeadLetterStore,
    lake: Table,
    warehouse: Warehouse,
    force_recreate: bool = False,
    round_amounts: bool = False,
) -> str:
    """Overwrite the lake and the four star tables from ``lines``, and return the run id.

    The input is scanned, parsed and staged once, and each of the six outputs reads only the
    columns it needs. A schema or layout mismatch with an existing table fails the run before
    anything is written, unless ``force_recreate`` is set. Values are stored unchanged, except
    that ``round_amounts`` rounds the purchase table's amounts to cents. If any write fails, all
    five tables keep their previous data.
    """
    if not force_recreate:
        for table in (lake, *warehouse.tables.values()):
            table.check_replaceable()
    run_id = new_run_id()
    with staged(parse_visits(lines)) as visits:
        star_rows = routing.build_star_rows(visits)
        if round_amounts:
            star_rows[PURCHASES] = with_rounded_amounts(star_rows[PURCHASES])
        star_outputs = [(warehouse.table(name), df) for name, df in star_rows.items()]
        overwrite_tables(
            [*star_outputs, (lake, routing.build_lake_rows(visits))],
            partial(
                dead_letters.write,
                routing.dead_letters(add_line_numbers(visits)),
                run_id,
            ),
        )
    return run_id
