"""ELT job: load raw files into the lake, then transform the lake into the star tables."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.lake_loads import load_inferred
from footfall.operators.inference import conform_to_schema, with_missing_fields
from footfall.operators.lake import build_star_table
from footfall.schemas import SESSIONS, STAR_SCHEMAS_WITH_IDS, VISIT
from footfall.sinks.tables import Layout, Table
from footfall.sinks.warehouse import SESSION_LAYOUT

EVENT_LAYOUT = Layout("month", cluster_by="session_id")


def run_elt(
    spark: SparkSession,
    source: str,
    lake: str,
    warehouse: str,
    force_recreate: bool = False,
    key_algorithm: str = "sha1",
) -> None:
    """Overwrite the lake using an inferred schema, then rebuild the star tables from it.

    Records are not validated and no dead letters are written. The steps run sequentially and the
    first failure aborts the job. The job is idempotent.
    """
    visits = load_inferred(spark, source, lake, force_recreate).read()
    rebuild_star(visits, warehouse, force_recreate, key_algorithm)


def rebuild_star(
    visits: DataFrame,
    warehouse: str,
    force_recreate: bool = False,
    key_algorithm: str = "sha1",
) -> None:
    """Overwrite the four star tables from lake rows of any schema.

    Compared with the validating jobs, the event tables have two extra columns and the session key
    defaults to a different hash algorithm. Overwriting a warehouse built by those jobs therefore
    requires ``force_recreate``.
    """
    visits = with_missing_fields(visits, VISIT)
    star_outputs = []
    for name in STAR_SCHEMAS_WITH_IDS:
        df = conform_to_schema(
            build_star_table(visits, name, key_algorithm), STAR_SCHEMAS_WITH_IDS[name]
        )
        layout = SESSION_LAYOUT if name == SESSIONS else EVENT_LAYOUT
        table = Table(visits.sparkSession, f"{warehouse}/{name}", df.schema, layout)
        if not force_recreate:
            table.check_replaceable()
        star_outputs.append((table, df))
    for table, df in star_outputs:
        table.replace(df, force_recreate)
