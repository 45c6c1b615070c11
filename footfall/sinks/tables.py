"""Tables stored as directories of Parquet files.

A table partitioned by month looks like this::

    pageview_events.table.json                                     schema, layout, active revisions
    pageview_events/_revisions/<id>/month=2025-04/load_id=base/    rows from the last full load
    pageview_events/_revisions/<id>/month=2025-04/load_id=<load>/  rows from a later append

An overwrite writes its data once, as a new revision alongside the existing ones, then commits by
updating the metadata file. Failed writes are therefore never visible, and concurrent readers are
unaffected. Old files are never deleted: :meth:`Table.superseded` lists the paths to clean up.

Concurrent appends are supported, but an overwrite requires exclusive write access to the table.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall import fs
from footfall.errors import BadArgument, TableMismatch
from footfall.functions.times import LABEL_LENGTHS, period_label
from footfall.runtime import run_concurrently, empty_dataframe
from footfall.schemas import STRING, make_struct

LOAD_ID_COLUMN = "load_id"
STORED_IN_COLUMN = "_stored_in"
BASE_LOAD_ID = "base"
UNDATED_PARTITION = "undated"
MAX_ROWS_PER_FILE = 10_000_000

_REVISIONS_DIR = "_revisions"

# Approximate time partitions per large load. The shuffle partitions are divided among them.
_PARTITIONS_PER_LOAD = {None: 1, "year": 2, "month": 4, "day": 64, "hour": 512}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Layout:
    """Partitioning and clustering settings for a table.

    ``grain`` is the granularity at which ``time_column`` is partitioned: ``"hour"``, ``"day"``,
    ``"month"``, ``"year"`` or ``None``. Rows with equal ``cluster_by`` values are co-located and
    files are sorted by those columns, so filters on them can skip most of each file.
    """

    grain: str | None = None
    cluster_by: Sequence[str] | str = ()
    time_column: str = "timestamp"

    def __post_init__(self):
        if self.grain is not None and self.grain not in LABEL_LENGTHS:
            raise BadArgument(
                f"grain must be None or one of {list(LABEL_LENGTHS)}: {self.grain}"
            )
        keys = (
            [self.cluster_by] if isinstance(self.cluster_by, str) else self.cluster_by
        )
        object.__setattr__(self, "cluster_by", tuple(keys))

    @property
    def period_columns(self) -> list[str]:
        return [self.grain] if self.grain else []

    @property
    def folder_columns(self) -> list[str]:
        return [*self.period_columns, LOAD_ID_COLUMN]

    def period(self) -> Column:
        """Return the expression for a row's time partition value."""
        return F.coalesce(
            period_label(self.time_column, self.grain), F.lit(UNDATED_PARTITION)
        )


@dataclass(frozen=True)
class Revision:
    """The output directory of one write, with its superseded partitions and files."""

    name: str
    retired_periods: Sequence[str] = ()
    retired_files: Sequence[str] = ()


@dataclass(frozen=True)
class Table:
    """A table's location, with the schema and layout used to create it.

    ``revisions`` is populated by :meth:`open` and :meth:`draft`, and is ordered oldest first.
    """

    spark: SparkSession
    path: str
    schema: StructType
    layout: Layout = Layout()
    revisions: Sequence[Revision] = ()

    def __post_init__(self):
        if conflicts := {name.lower() for name in self.schema.names} & {
            *self.reserved_names
        }:
            raise BadArgument(
                f"{self.path} needs the column names {sorted(conflicts)} for itself"
            )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open the table at ``path`` using the schema and layout in its metadata file."""
        text = fs.read_text(spark, _metadata_path(path))
        if not text:
            raise TableMismatch(f"{path} has no recorded schema and layout")
        metadata = json.loads(text)
        schema = StructType.fromJson(metadata["schema"])
        layout = Layout(**metadata["layout"])
        return cls(
            spark,
            path,
            schema,
            layout,
            [Revision(**entry) for entry in metadata["revisions"]],
        )

    @property
    def reserved_names(self) -> list[str]:
        return [*self.layout.folder_columns, STORED_IN_COLUMN, "_metadata"]

    def exists(self) -> bool:
        """Return whether the path holds a table or any other data, ignoring failed writes."""
        if fs.exists(self.spark, _metadata_path(self.path)):
            return True
        return any(
            name != _REVISIONS_DIR for name in fs.list_dir(self.spark, self.path)
        )

    def as_stored(self) -> "Table":
        """Return the stored table definition, or this one if the table does not exist yet."""
        return Table.open(self.spark, self.path) if self.exists() else self

    def read(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist.

        A date range only prunes partitions: those that overlap it are listed and read in full.
        """
        stored, partitions = self.as_stored(), None
        if stored.layout.grain and (first_day or last_day):
            length = LABEL_LENGTHS[stored.layout.grain]
            first = f"{first_day or date.min}T00"[:length]
            last = f"{last_day or date.max}T23"[:length]
            partitions = [
                partition
                for partition in stored.periods()
                if first <= partition <= last
            ]
        return stored._scan(partitions).drop(*stored.reserved_names)

    def scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all or the given time partitions, keeping the time partition and load ID columns."""
        return self.as_stored()._scan(partitions)

    def read_with_files(self) -> DataFrame:
        """Read the table with each row's source file in ``STORED_IN_COLUMN``."""
        stored = self.as_stored()
        return stored._scan(None, with_files=True).drop(*stored.layout.folder_columns)

    def periods(self) -> list[str]:
        """Return the sorted values of the existing time partitions."""
        stored = self.as_stored()
        return sorted(
            {
                label
                for revision in stored.revisions
                for label in stored._periods_of(revision)
            }
        )

    def folders(self) -> list[str]:
        """Return the directories of the active revisions. Appends go to the last one."""
        return [self._folder(revision) for revision in self.as_stored().revisions]

    def superseded(self) -> list[str]:
        """List unreferenced paths under the table: superseded data and output of failed writes.

        These are safe to delete when no job is writing to the table or reading an old snapshot.
        """
        stored = self.as_stored()
        root = f"{self.path}/{_REVISIONS_DIR}"
        active_paths = {root, *map(self._folder, stored.revisions)}
        paths = [
            f"{parent}/{name}"
            for parent in (self.path, root)
            for name in self._names_in(parent)
        ]
        for revision in stored.revisions:
            paths += [
                stored._period_folder(revision, label)
                for label in revision.retired_periods
            ]
            paths += [f"{root}/{unquote(file)}" for file in revision.retired_files]
        return [
            path
            for path in sorted(set(paths) - active_paths)
            if fs.exists(self.spark, path)
        ]

    def check_replaceable(self) -> None:
        """Raise :class:`TableMismatch` if the stored table has a different schema or layout."""
        stored = self.as_stored()
        stored.check_schema(self.schema)
        if stored.layout != self.layout:
            raise TableMismatch(f"{self.path} has {stored.layout}, not {self.layout}")

    def check_schema(self, schema: StructType) -> None:
        """Raise :class:`TableMismatch` unless ``schema`` has this table's columns, in any order."""
        expected = {field.simpleString() for field in self.schema}
        actual = {field.simpleString() for field in schema}
        if expected != actual:
            raise TableMismatch(
                f"{self.path} has columns {sorted(expected - actual)} in place of {sorted(actual - expected)}"
            )

    def draft(self, df: DataFrame) -> "Table":
        """Stage ``df`` as a new revision. Call :meth:`publish` on the result to commit it."""
        self.check_schema(df.schema)
        revision = Revision(uuid.uuid4().hex[:16])
        log.info("Writing revision %s of %s", revision.name, self.path)
        self._writer(df, BASE_LOAD_ID).parquet(self._folder(revision))
        return replace(self, revisions=[revision])

    def publish(self) -> None:
        """Atomically commit this object's schema, layout and revisions to the metadata file."""
        metadata = {
            "schema": self.schema.jsonValue(),
            "layout": asdict(self.layout),
            "revisions": [asdict(revision) for revision in self.revisions],
        }
        fs.write_text(self.spark, _metadata_path(self.path), json.dumps(metadata))

    def replace(self, df: DataFrame, force: bool = False) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        Changing the schema or layout requires ``force``.
        """
        if not force:
            self.check_replaceable()
        self.draft(df).publish()

    def replace_periods(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite the given time partitions with their rows in ``df``, clearing any with none."""
        stored, retained = self.as_stored(), []
        for revision in stored.revisions:
            active = set(stored._periods_of(revision))
            if active - set(partitions):
                retired = [*revision.retired_periods, *sorted(active & set(partitions))]
                retained.append(replace(revision, retired_periods=retired))
        stored._publish_beside(
            retained, df.filter(stored.layout.period().isin(list(partitions)))
        )

    def replace_files(self, df: DataFrame, files: Collection[str]) -> None:
        """Replace ``files`` with ``df``. Use the paths returned by :meth:`read_with_files`."""
        stored, retained = self.as_stored(), []
        for revision in stored.revisions:
            replaced_files = [
                file for file in files if file.startswith(f"{revision.name}/")
            ]
            retired = sorted({*revision.retired_files, *replaced_files})
            revision_df = self.spark.read.schema(stored.schema).parquet(
                self._folder(revision)
            )
            existing_files = {
                uri.rpartition(f"/{_REVISIONS_DIR}/")[2]
                for uri in revision_df.inputFiles()
            }
            if existing_files - set(retired):
                retained.append(replace(revision, retired_files=retired))
        stored._publish_beside(retained, df)

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append ``df`` using the stored layout, creating the table if it does not exist.

        Repeating an append with the same ``load_id`` overwrites that load's earlier files,
        so a job can retry after a failure without creating duplicates.
        """
        stored = self.as_stored()
        stored.check_schema(df.schema)
        if not stored.revisions:
            # Use a fixed name so that loads creating the table concurrently share one revision.
            stored = replace(stored, revisions=[Revision("first")])
            fs.make_dirs(self.spark, self._folder(stored.revisions[0]))
            stored.publish()
        log.info("Appending load %s to %s", load_id, self.path)
        writer = stored._writer(df, load_id).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._folder(stored.revisions[-1]), mode="overwrite")

    def _publish_beside(self, retained: Sequence[Revision], df: DataFrame) -> None:
        replace(self, revisions=[*retained, *self.draft(df).revisions]).publish()

    def _names_in(self, directory: str) -> list[str]:
        return fs.list_dir(self.spark, directory)

    def _folder(self, revision: Revision) -> str:
        return fs.child_path(f"{self.path}/{_REVISIONS_DIR}", revision.name)

    def _period_folder(self, revision: Revision, partition: str) -> str:
        return fs.child_path(self._folder(revision), f"{self.layout.grain}={partition}")

    def _periods_of(self, revision: Revision) -> list[str]:
        prefix = f"{self.layout.grain}="
        names = self._names_in(self._folder(revision))
        labels = [
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        ]
        return [label for label in labels if label not in revision.retired_periods]

    def _scan(
        self, partitions: Collection[str] | None, with_files: bool = False
    ) -> DataFrame:
        partition_schema = make_struct(
            **dict.fromkeys(self.layout.folder_columns, STRING)
        )
        schema = StructType([*self.schema, *partition_schema])
        source_file = F.substring_index(
            "_metadata.file_path", f"/{_REVISIONS_DIR}/", -1
        )
        scans = []
        for revision in self.revisions:
            paths = [root := self._folder(revision)]
            if partitions is not None or revision.retired_periods:
                labels = [
                    p
                    for p in self._periods_of(revision)
                    if partitions is None or p in partitions
                ]
                paths = [self._period_folder(revision, label) for label in labels]
            if paths:
                df = (
                    self.spark.read.schema(schema)
                    .option("basePath", root)
                    .parquet(*paths)
                )
                if revision.retired_files:
                    df = df.filter(~source_file.isin(list(revision.retired_files)))
                scans.append(
                    df.withColumn(STORED_IN_COLUMN, source_file) if with_files else df
                )
        if scans:
            return reduce(DataFrame.unionByName, scans)
        return empty_dataframe(
            self.spark, schema.add(STORED_IN_COLUMN, STRING) if with_files else schema
        )

    def _writer(self, df: DataFrame, load_id: str) -> DataFrameWriter:
        """Build a writer that rebalances by time partition and clustering key hash in one pass.

        Adaptive query execution coalesces small shuffle partitions and splits skewed ones.
        """
        layout = self.layout
        partition_exprs = {name: layout.period() for name in layout.period_columns}
        df = df.withColumns({**partition_exprs, LOAD_ID_COLUMN: F.lit(load_id)})
        if layout.cluster_by:
            shuffle_partitions = int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            )
            num_buckets = max(
                1, shuffle_partitions // _PARTITIONS_PER_LOAD[layout.grain]
            )
            df = (
                df.withColumn(
                    STORED_IN_COLUMN,
                    F.pmod(F.xxhash64(*layout.cluster_by), F.lit(num_buckets)),
                )
                .hint("rebalance", *layout.period_columns, STORED_IN_COLUMN)
                .drop(STORED_IN_COLUMN)
                .sortWithinPartitions(*layout.folder_columns, *layout.cluster_by)
            )
        elif layout.grain:
            df = df.hint("rebalance", layout.grain)
        writer = df.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        return writer.partitionBy(*layout.folder_columns)


def overwrite_tables(
    writes: Sequence[tuple[Table, DataFrame]], *extra_tasks: Callable
) -> None:
    """Overwrite several tables, committing only after all writes and ``extra_tasks`` succeed."""
    staging_tasks = [partial(table.draft, df) for table, df in writes]
    for table in run_concurrently(writes[0][0].spark, [*staging_tasks, *extra_tasks])[
        : len(staging_tasks)
    ]:
        table.publish()


def read_table_layout(spark: SparkSession, path: str) -> Layout | None:
    """Return the layout of the table at ``path``, or ``None`` if there is no table."""
    return (
        Table.open(spark, path).layout
        if fs.exists(spark, _metadata_path(path))
        else None
    )


def read_table_or_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` as a table, falling back to plain Parquet for externally written data."""
    if read_table_layout(spark, path):
        return Table.open(spark, path).read()
    return spark.read.parquet(path)


def _metadata_path(path: str) -> str:
    return f"{path.rstrip('/')}.table.json"
