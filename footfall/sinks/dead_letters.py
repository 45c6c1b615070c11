"""Dead-letter storage for rejected records, written as JSON Lines with one directory per run."""

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from footfall import fs
from footfall.schemas import DEAD_LETTER


def new_run_id() -> str:
    """Generate a run id that sorts by start time. Avoids colons, which break Hadoop paths."""
    return f"{datetime.now(UTC):%Y-%m-%d_%H-%M-%S}_{uuid.uuid4().hex[:6]}"


@dataclass(frozen=True)
class DeadLetterStore:
    """Stores the dead letters of all runs under ``root``."""

    spark: SparkSession
    root: str

    def write(self, dead_letters: DataFrame, run_id: str) -> None:
        """Write a run's dead letters, overwriting those from any earlier attempt of that run."""
        writer = dead_letters.hint("rebalance", "level").write.mode("overwrite")
        writer.json(fs.child_path(self.root, run_id))

    def read(self, run_id: str | None = None) -> DataFrame:
        """Read the dead letters for ``run_id``, or for all runs if it is omitted."""
        reader = self.spark.read.schema(DEAD_LETTER).option("mode", "FAILFAST")
        if run_id is not None:
            return reader.json(fs.child_path(self.root, run_id))
        paths = [self.root] if fs.exists(self.spark, self.root) else []
        return reader.json(paths, recursiveFileLookup=True)

    def runs(self) -> list[str]:
        return fs.list_dir(self.spark, self.root)

    def is_complete(self, run_id: str) -> bool:
        return fs.exists(self.spark, f"{self.root}/{run_id}/_SUCCESS")
