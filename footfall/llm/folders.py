"""Stream binary files between Spark tasks and folders on shared storage."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby
from typing import Self
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from footfall import fs
from footfall.errors import BadArgument, OutputConflictError

_BUFFER_BYTES = 2**20


@dataclass(frozen=True)
class Folder:
    """A folder that both Spark and Arrow can access: on a shared mount, HDFS, S3, GCS or Azure."""

    uri: str

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> Self:
        if not fs.exists(spark, path):
            raise BadArgument(f"There is no folder {path}")
        return cls(fs.qualify_path(spark, path))

    @classmethod
    def new(cls, spark: SparkSession, path: str) -> Self:
        """Create an output folder. A non-empty folder raises an error and is never cleared."""
        if fs.list_dir(spark, path):
            raise OutputConflictError(f"{path} is not empty")
        fs.make_dirs(spark, path)
        return cls(fs.qualify_path(spark, path))

    def names(self, *suffixes: str) -> list[str]:
        filesystem, root = self._resolve()
        base_names = (
            entry.base_name for entry in filesystem.get_file_info(FileSelector(root))
        )
        return sorted(name for name in base_names if name.endswith(suffixes))

    def open(self, name: str) -> pa.NativeFile:
        filesystem, root = self._resolve()
        return filesystem.open_input_file(fs.child_path(root, name))

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it to ``name`` once it is complete.

        A failed task leaves at most a hidden temporary file, and a retry rewrites the same names.
        """
        filesystem, root = self._resolve()
        temp_path = f"{root}/.{uuid.uuid4().hex}.tmp"
        with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as file:
            yield file
        filesystem.move(temp_path, fs.child_path(root, name))

    def _resolve(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(quote(self.uri, safe=":/@"))


def split_into_files[T](
    items: Iterable[T], get_size: Callable[[T], int], file_bytes: int, suffix: str
) -> Iterator[tuple[str, Iterator[T]]]:
    """Split a task's items into files of about ``file_bytes``, named to sort in partition order."""
    total_bytes = 0

    def assign_file_index(item: T) -> int:
        nonlocal total_bytes
        file_index, total_bytes = total_bytes // file_bytes, total_bytes + get_size(
            item
        )
        return file_index

    partition_id = TaskContext.get().partitionId()
    for file_index, (_, file_items) in enumerate(groupby(items, assign_file_index)):
        yield f"part-{partition_id:07d}-{file_index:05d}{suffix}", file_items
