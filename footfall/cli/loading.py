"""Commands that load raw visit files."""

from argparse import Namespace

from pyspark.sql import SparkSession

from footfall.cli import options as o
from footfall.jobs import lake_loads
from footfall.jobs.batch_load import run_batch_load
from footfall.jobs.elt import run_elt
from footfall.jobs.incremental import run_incremental_load
from footfall.sinks.dead_letters import DeadLetterStore
from footfall.sinks.warehouse import EVENT_LAYOUT

commands = o.CommandGroup()


@commands.command(
    o.SOURCE,
    o.DEAD_LETTERS,
    o.LAKE,
    o.WAREHOUSE,
    o.FORCE,
    o.grain("month"),
    o.option(
        "--round-amounts", "store order amounts in whole cents", action="store_true"
    ),
)
def batch_load(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the lake and the star tables from raw files and archives, dead-lettering rejects."""
    run_id = run_batch_load(
        spark,
        args.source,
        args.dead_letters,
        args.lake,
        args.warehouse,
        args.force_recreate,
        o.layout_from_args(args, EVENT_LAYOUT),
        args.round_amounts,
    )
    print(f"Loaded. Rejects are in {args.dead_letters}/{run_id}")
    rejected_df = DeadLetterStore(spark, args.dead_letters).read(run_id)
    rejected_df.groupBy("level", "reason").count().orderBy("level", "reason").show()


@commands.command(
    o.SOURCE,
    o.LAKE,
    o.WAREHOUSE,
    o.FORCE,
    o.option(
        "--key-algorithm",
        "hash for session keys",
        choices=["sha1", "sha256"],
        default="sha1",
    ),
)
def elt(spark: SparkSession, args: Namespace) -> None:
    """Load the lake with an inferred schema and rebuild the star tables without validation."""
    run_elt(
        spark,
        args.source,
        args.lake,
        args.warehouse,
        args.force_recreate,
        args.key_algorithm,
    )


@commands.command(o.SOURCE, o.DEAD_LETTERS, o.WAREHOUSE, o.CHECKPOINT)
def incremental_load(spark: SparkSession, args: Namespace) -> None:
    """Append the files that arrived since the last run to the star tables."""
    ledger = run_incremental_load(
        spark, args.source, args.dead_letters, args.warehouse, args.checkpoint
    )
    print(f"Loaded. The ledger is in {ledger.path}")


@commands.command(
    o.SOURCE,
    o.LAKE,
    o.FORCE,
    o.option("--infer-schema", "take the schema from the files", action="store_true"),
)
def lake_load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite only the lake table with data from raw files."""
    load_fn = (
        lake_loads.load_inferred if args.infer_schema else lake_loads.load_declared
    )
    load_fn(spark, args.source, args.lake, args.force_recreate)


@commands.command(o.SOURCE, o.LAKE, o.LOAD_ID)
def lake_append(spark: SparkSession, args: Namespace) -> None:
    """Append raw files to the lake, evolving its schema to include new fields."""
    lake_loads.append_with_schema_evolution(spark, args.source, args.lake, args.load_id)
