"""Readers for datasets: directories with one ``<name>.parquet`` file or directory per table.

* ``visit_lines``: the raw files, one row per line.
* ``topic_messages``: the message feed, one row per delivery.
* ``push_requests``: the push envelopes, one row per request.
* ``lake_visits``: the nested lake table, one row per visit.
* ``dw_sessions``, ``dw_pageviews``, ``dw_cart_adds``, ``dw_purchases``: the star schema tables.

If the dataset contains a ``lake`` or ``warehouse`` directory maintained by the load jobs, the lake
and star schema tables are read from there instead.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall import fs, schemas
from footfall.operators.inference import with_missing_fields
from footfall.operators.star import Star
from footfall.runtime import ensure_min_partitions
from footfall.sinks.warehouse import Warehouse, lake_table
from footfall.sources import feeds
from footfall.sources.files import VISIT_FILE_SUFFIX

# Maps each star schema table to its name in a dataset.
STAR_TABLE_NAMES = {
    schemas.SESSIONS: "dw_sessions",
    schemas.PAGEVIEWS: "dw_pageviews",
    schemas.CART_ADDS: "dw_cart_adds",
    schemas.PURCHASES: "dw_purchases",
}


def star(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> Star:
    """Read the star schema tables, optionally filtering events to a range of whole UTC days."""
    if fs.exists(spark, f"{data_dir}/warehouse"):
        return Warehouse(spark, f"{data_dir}/warehouse").read(first_day, last_day)
    tables = Star(
        lambda table: _read(
            spark, data_dir, STAR_TABLE_NAMES[table], schemas.STAR_SCHEMAS[table]
        )
    )
    return tables.between(first_day, last_day)


def lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nested visit records."""
    if fs.exists(spark, f"{data_dir}/lake"):
        return with_missing_fields(
            lake_table(spark, f"{data_dir}/lake").read(), schemas.VISIT
        )
    return _read(spark, data_dir, "lake_visits", schemas.VISIT)


def read_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of all raw files, regardless of file extension."""
    return _read(spark, data_dir, "visit_lines", schemas.VISIT_LINE)


def visit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the ``*.jsonl`` files."""
    lines = read_all_lines(spark, data_dir)
    return ensure_min_partitions(
        lines.filter(F.col("file_name").endswith(VISIT_FILE_SUFFIX))
    )


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        _read(spark, data_dir, "topic_messages", schemas.MESSAGE)
    )


def push_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        _read(spark, data_dir, "push_requests", schemas.PUSH_REQUEST)
    )


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = feeds.stream_message_files(spark, _path(data_dir, "topic_messages"))
    return ensure_min_partitions(
        stream, like=_read(spark, data_dir, "topic_messages", schemas.MESSAGE)
    )


def read_push_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = feeds.stream_push_request_files(spark, _path(data_dir, "push_requests"))
    return ensure_min_partitions(
        stream, like=_read(spark, data_dir, "push_requests", schemas.PUSH_REQUEST)
    )


def feeds_fit_one_batch(spark: SparkSession, data_dir: str) -> bool:
    paths = [_path(data_dir, name) for name in ("topic_messages", "push_requests")]
    sizes = [fs.get_size(spark, path) for path in paths if fs.exists(spark, path)]
    return max(sizes, default=0) < feeds.BATCH_BYTES_PER_CORE


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(_path(data_dir, name))


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
