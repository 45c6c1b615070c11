"""SparkSession setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

from footfall.runtime import get_unset_defaults

# Defaults apply unless overridden by the cluster configuration or the command line.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's default (INT96), this type has the statistics needed for row group skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.compression.codec": "zstd",
}


def get_session(app_name: str) -> SparkSession:
    """Return the active session unchanged, or create one with ``DEFAULT_SPARK_CONF``."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    for key, value in get_unset_defaults(spark, DEFAULT_SPARK_CONF).items():
        spark.conf.set(key, value)
    return spark
