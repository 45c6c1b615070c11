"""Spark runtime utilities: shared scratch storage, checkpointing and concurrent writes."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall import fs

MAX_CONCURRENT_JOBS = 8


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may fall back on a temporary folder, since the executors of a cluster
    would each see a different one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="footfall-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/footfall-{purpose}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. The checkpoint survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


class StagingArea:
    """A DataFrame materialized in its own scratch directory, for jobs that read it repeatedly."""

    def __init__(self, rows: DataFrame):
        self._path = new_scratch_dir(rows.sparkSession, "stage")
        rows.write.parquet(self._path)
        self.rows = rows.sparkSession.read.schema(rows.schema).parquet(self._path)

    def discard(self) -> None:
        """Delete the staging directory."""
        filesystem, path = fs.resolve(self.rows.sparkSession, self._path)
        filesystem.delete(path, True)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in shared storage for the duration of a ``with`` block."""
    staging_area = StagingArea(rows)
    try:
        yield staging_area.rows
    finally:
        staging_area.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override the session configuration for the duration of a ``with`` block."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def rebind_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind ``rows`` to another session in the same application, to use its configuration."""
    view_name = f"footfall_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the ``defaults`` whose keys are not set in the session configuration."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle.

    Waits for all actions to finish, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def ensure_min_partitions(rows: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition ``rows`` to the default parallelism, only if it has fewer partitions than that.

    A streaming DataFrame has no partitions yet, so pass an equivalent batch scan as ``like``
    to supply the partition count.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = (rows if like is None else like).rdd.getNumPartitions()
    return rows.repartition(parallelism) if num_partitions < parallelism else rows


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. Unlike ``createDataFrame([])``, this starts no Python workers."""
    return spark.range(0).select(F.lit(None).cast(schema).alias("row")).select("row.*")


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it matches no column of ``rows``, ignoring case."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate
