"""Write a dataset's tables with a given storage layout and read back the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import decoding, routing
from footfall.operators.parsing import parse_visits
from footfall.operators.star import with_item_count
from footfall.plans import sql
from footfall.runtime import new_scratch_dir, staged
from footfall.schemas import PURCHASES, SESSIONS
from footfall.sinks.dead_letters import DeadLetterStore, new_run_id
from footfall.sinks.tables import Layout, Table
from footfall.sinks.warehouse import Warehouse
from footfall.sources import datasets


def overwrite_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the purchases table in the warehouse at ``output`` with the dataset's purchases."""
    table = Warehouse(spark, output or new_scratch_dir(spark, "warehouse")).table(
        PURCHASES
    )
    table.replace(datasets.star(spark, data_dir).purchases)
    return with_item_count(table.read())


OVERWRITE_TABLE_SQL = f"SELECT session_key, {sql.PURCHASE_FIELDS} FROM dw_purchases"


def append_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append sessions from the raw files and the push requests to a single sessions table."""
    table = Warehouse(spark, output or new_scratch_dir(spark, "warehouse")).table(
        SESSIONS
    )
    feeds = {
        "files": datasets.visit_lines(spark, data_dir),
        "pushes": decoding.decode_push_requests(
            datasets.push_requests(spark, data_dir)
        ),
    }
    for load_id, lines in feeds.items():
        table.append(routing.build_star_table(lines, SESSIONS), load_id)
    return table.read()


APPEND_TABLE_SQL = f"""
(WITH {sql.VALIDATED_FILES} SELECT {sql.SESSION_COLUMNS} FROM valid_visits)
UNION ALL (WITH {sql.VALIDATED_PUSHES} SELECT {sql.SESSION_COLUMNS} FROM valid_visits)
"""


def partitioned_write(
    spark: SparkSession, data_dir: str, grain: str = "month", output: str | None = None
) -> DataFrame:
    """Write page views partitioned by ``grain`` and return the row count per partition."""
    pageviews = datasets.star(spark, data_dir).pageviews
    table = Table(
        spark,
        output or new_scratch_dir(spark, "pageviews"),
        pageviews.schema,
        Layout(grain),
    )
    table.replace(pageviews)
    by_partition = table.scan().groupBy(F.col(grain).alias("period"))
    return by_partition.agg(F.count("*").alias("row_count"))


PARTITIONED_WRITE_SQL = """
SELECT coalesce(strftime(timestamp, '%Y-%m'), 'undated') AS period, count(*) AS row_count
FROM dw_pageviews GROUP BY ALL
"""


def clustered_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write sessions clustered by session ID and user ID."""
    table = Warehouse(spark, output or new_scratch_dir(spark, "warehouse")).table(
        SESSIONS
    )
    table.replace(datasets.star(spark, data_dir).sessions)
    return table.read()


CLUSTERED_WRITE_SQL = f"SELECT {sql.SESSION_COLUMNS} FROM dw_sessions"


def write_dead_letters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the raw files' rejected records to a per-run directory and count them by reason."""
    dead_letter_store = DeadLetterStore(
        spark, output or new_scratch_dir(spark, "dead-letters")
    )
    run_id = new_run_id()
    with staged(
        parse_visits(datasets.visit_lines(spark, data_dir), details=())
    ) as visits:
        dead_letter_store.write(routing.dead_letters(visits), run_id)
    by_reason = dead_letter_store.read(run_id).groupBy("file_name", "level", "reason")
    return by_reason.agg(F.count("*").alias("records"))


WRITE_DEAD_LETTERS_SQL = f"""
WITH {sql.VALIDATED_FILES},
verdicts(file_name, level, reason) AS (
    SELECT file_name, 'session', visit_reason FROM visits
    UNION ALL SELECT file_name, 'event', event_reason FROM elements WHERE visit_reason IS NULL
)
SELECT *, count(*) AS records FROM verdicts WHERE reason IS NOT NULL GROUP BY ALL
"""
