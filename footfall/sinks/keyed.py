"""An upsert table with one current row per key, for streaming queries that update their results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from footfall import fs
from footfall.schemas import INTEGER
from footfall.sinks.tables import LOAD_ID_COLUMN, Layout, Table

VERSION_COLUMN = "version"
MAX_UNFOLDED_UPSERTS = 50


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: upserts append changed rows, and reads return the latest row per key.

    This avoids the cost of rewriting the full table for every micro-batch. Superseded rows are
    removed by compaction once more than ``MAX_UNFOLDED_UPSERTS`` upserts have accumulated.
    """

    versions: Table

    @classmethod
    def declare(
        cls, spark: SparkSession, path: str, schema: StructType, key: str
    ) -> "KeyedTable":
        versioned_schema = StructType([*schema, StructField(VERSION_COLUMN, INTEGER)])
        return cls(Table(spark, path, versioned_schema, Layout(cluster_by=key)))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        return cls(Table.open(spark, path))

    def next_version(self) -> int:
        """Return a version number greater than that of any stored row."""
        if not self.versions.exists():
            return 0
        return (
            self.versions.read().agg(F.zeroifnull(F.max(VERSION_COLUMN)) + 1).first()[0]
        )

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df`` by key. Versions must increase, but retrying the latest is idempotent."""
        table = self.versions
        table.append(
            df.withColumn(VERSION_COLUMN, F.lit(version).cast(INTEGER)), f"v{version}"
        )
        dir_entries = fs.list_dir(table.spark, table.folders()[-1])
        if (
            sum(name.startswith(LOAD_ID_COLUMN) for name in dir_entries)
            > MAX_UNFOLDED_UPSERTS
        ):
            self.fold()

    def fold(self) -> None:
        """Compact the table by dropping superseded rows. It stays readable during the rewrite."""
        self.versions.replace(self._newest())

    def read(self) -> DataFrame:
        return self._newest().drop(VERSION_COLUMN)

    def _newest(self) -> DataFrame:
        df = self.versions.read()
        latest_row = F.max_by(F.struct(*df.columns), VERSION_COLUMN).alias("row")
        return (
            df.groupBy(*self.versions.layout.cluster_by).agg(latest_row).select("row.*")
        )
