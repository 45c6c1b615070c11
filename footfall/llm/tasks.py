"""Run Python functions on executors, over Arrow batches of bounded size."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import footfall
from footfall.llm.ragged import runs
from footfall.runtime import is_local, get_unset_defaults, unique_column_name

BATCH_BYTES = 2**20
BATCH_ROWS = 10_000

type Columns = Mapping[str, pa.Array | np.ndarray | list]


def with_batch_columns(
    df: DataFrame, source: Column, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to batches of ``source``.

    Only ``source`` leaves the JVM, and nothing is shuffled. ``func`` is broadcast, so a worker
    loads its model once and reuses its caches across tasks.
    """
    _configure_session(df.sparkSession)
    broadcast_func = df.sparkSession.sparkContext.broadcast(func)
    arrow_schema = _arrow_schema(schema)

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for start, stop in runs(_estimate_sizes(values), BATCH_BYTES):
                yield _to_record_batch(
                    broadcast_func.value(values[start:stop]), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so that a filter on a new column does not evaluate it again.
    batch_udf = F.arrow_udf(compute_columns, schema).asNondeterministic()
    result_col = unique_column_name(df, "_derived")
    result_df = df.withColumn(result_col, batch_udf(source)).drop(*arrow_schema.names)
    return result_df.select("*", f"{result_col}.*").drop(result_col)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns matching ``schema``."""
    _configure_session(df.sparkSession)
    broadcast_func = df.sparkSession.sparkContext.broadcast(func)
    arrow_schema = _arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bounded_batches = (
            batch[start:stop]
            for batch in batches
            for start, stop in runs(
                sum(map(_estimate_sizes, batch.columns)), BATCH_BYTES
            )
        )
        for columns in broadcast_func.value(bounded_batches):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 and converting nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, many times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def batch_records(records: Iterable[dict]) -> Iterator[Columns]:
    """Buffer records into columnar batches, flushing at ``BATCH_BYTES`` or ``BATCH_ROWS``."""
    buffer, buffer_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffer_bytes += sum(
            len(v) for v in record.values() if isinstance(v, str | bytes | np.ndarray)
        )
        if buffer_bytes >= BATCH_BYTES or len(buffer) == BATCH_ROWS:
            yield {name: [row[name] for row in buffer] for name in record}
            buffer, buffer_bytes = [], 0
    if buffer:
        yield {name: [row[name] for row in buffer] for name in buffer[0]}


def _configure_session(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size, unless a limit is already configured.

    Also adds this library to local workers' ``PYTHONPATH``. Clusters get it via ``--py-files``.
    """
    defaults = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    for name, value in get_unset_defaults(spark, defaults).items():
        spark.conf.set(name, value)
    if is_local(spark):
        environment = spark.sparkContext.environment
        import_root = str(Path(footfall.__file__).parents[1])
        paths = [
            *filter(None, environment.get("PYTHONPATH", "").split(os.pathsep)),
            import_root,
        ]
        environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(paths))


def _estimate_sizes(values: pa.Array) -> np.ndarray:
    """Estimate the size of each value in bytes."""
    if pa.types.is_list(values.type):
        return 4 * pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
    if values.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    return np.zeros(len(values), np.int64)


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[f.name], f.type) for f in schema], schema=schema
    )
