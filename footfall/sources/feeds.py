"""Streaming sources that return DataFrames with the ``MESSAGE`` or ``PUSH_REQUEST`` schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.schemas import MESSAGE, PUSH_REQUEST

# Default micro-batch size limit per core for file sources.
BATCH_BYTES_PER_CORE = 64 * 2**20

# A Kafka message ID holds the offset in this many low bits, and the partition in the high bits.
_OFFSET_BITS = 48


def stream_message_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream messages from a Parquet directory or a single Parquet file."""
    return _parquet_stream(spark, path, MESSAGE, files_per_batch)


def stream_push_request_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream push requests from the Parquet logs written by the HTTP front end."""
    return _parquet_stream(spark, path, PUSH_REQUEST, files_per_batch)


def stream_kafka_messages(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    messages_per_batch: int | None = None,
) -> DataFrame:
    """Stream messages from a Kafka topic. Requires Spark's Kafka connector on the classpath.

    The topic should use ``LogAppendTime``, so that the broker sets the publish time.
    """
    reader = spark.readStream.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    )
    if messages_per_batch:
        reader = reader.option("maxOffsetsPerTrigger", messages_per_batch)
    return from_kafka_records(reader.load(subscribe=topic, startingOffsets="earliest"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the ``MESSAGE`` schema. A tombstone becomes an empty payload."""
    message_id = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS) + F.col(
        "offset"
    )
    return records.select(
        message_id.alias("message_id"),
        F.col("timestamp").alias("publish_time"),
        F.coalesce("value", F.lit(b"")).alias("data"),
    )


def max_bytes_per_batch(spark: SparkSession) -> int:
    """Return the micro-batch size limit in bytes. A single large file can exceed it."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def _parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch(spark))
    # The file source rejects a path to a single file, so use a glob that matches only that file.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(
        f"{parent}{slash}{{{name}}}" if name.endswith(".parquet") else path
    )
