"""Repair and reprocess the dead letters of a previous run."""

from pyspark.sql import DataFrame

from footfall.operators import repairs, routing
from footfall.reports.inventory import union_tables
from footfall.runtime import checkpointed
from footfall.schemas import STAR_SCHEMAS
from footfall.sinks.dead_letters import DeadLetterStore
from footfall.sinks.warehouse import Warehouse


def redrive_run_id(run_id: str) -> str:
    """Return the run id used for records that are still invalid after redriving ``run_id``."""
    return f"{run_id}-redriven"


def redrive_run(
    dead_letter_store: DeadLetterStore, run_id: str, warehouse: Warehouse
) -> DataFrame:
    """Repair one run's dead letters and idempotently append the recovered rows to the star tables.

    Records that are still invalid are written last, as dead letters under :func:`redrive_run_id`,
    which marks the redrive as complete. Returns one row per recovered visit or event, with its
    origin columns.
    """
    dead_letters = dead_letter_store.read(run_id)
    visits = checkpointed(repairs.repair_dead_letters(dead_letters))
    recovered = repairs.build_recovered_rows(visits)
    load_id = redrive_run_id(run_id)
    if not dead_letter_store.is_complete(load_id):
        star_rows = {
            name: df.select(*STAR_SCHEMAS[name].names) for name, df in recovered.items()
        }
        warehouse.append(star_rows, load_id)
        unrepairable = dead_letters.filter(~repairs.is_repairable())
        dead_letter_store.write(
            unrepairable.unionByName(routing.dead_letters(visits)), load_id
        )
    return union_tables(recovered).select(
        *repairs.ORIGIN_COLUMNS, "event_index", "table_name", "session_key", "timestamp"
    )
