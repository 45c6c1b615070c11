"""Sink for results that are overwritten on each run: reports, exports and model output."""

from pyspark.sql import DataFrame, SparkSession

from footfall import fs
from footfall.errors import OutputConflictError


def claim(spark: SparkSession, path: str) -> None:
    """Mark ``path`` as a result directory that later runs may overwrite.

    The path must be new, empty or already marked, so a mistyped output path cannot cause data loss.
    """
    marker_path = f"{path.rstrip('/')}.result"
    if fs.exists(spark, marker_path):
        return
    if fs.list_dir(spark, path):
        raise OutputConflictError(f"{path} holds files that are not an earlier result")
    fs.write_text(
        spark, marker_path, "The folder of this name is replaced by each run.\n"
    )


def publish(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet, overwriting any previous result, and read it back."""
    claim(df.sparkSession, path)
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
