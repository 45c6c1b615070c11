"""Lightweight metadata operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from footfall.errors import BadArgument

_MAX_OPEN_FILES = 32


def child_path(directory: str, name: str) -> str:
    """Join ``directory`` and ``name``, rejecting names that are not a direct child."""
    if "/" in name or name in ("", ".", ".."):
        raise BadArgument(f"{name!r} is not a name within {directory}")
    return f"{directory}/{name}"


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = _hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_same_path(spark: SparkSession, left: str, right: str) -> bool:
    """Check whether two paths, such as a relative path and a URI, refer to the same location."""
    return qualify_path(spark, left) == qualify_path(spark, right)


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths of files matching a glob pattern, including hidden files."""
    fs, hadoop_path = resolve(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return sorted(status.getPath().toString() for status in statuses if status.isFile())


def get_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_first_bytes(
    spark: SparkSession, paths: Sequence[str], num_bytes: int
) -> list[bytes]:
    """Read the first ``num_bytes`` of each file. All paths must be on the same file system."""
    if not paths:
        return []
    (fs, _), path_class = _resolve_raw(spark, paths[0]), _hadoop_class(spark, "Path")

    def read_header(path: str) -> bytes:
        stream = fs.open(path_class(path))
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    with ThreadPoolExecutor(min(_MAX_OPEN_FILES, len(paths) // 64 + 1)) as pool:
        return list(pool.map(read_header, paths))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _resolve_raw(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create or overwrite a small text file, creating parent directories as needed."""
    fs, hadoop_path = _resolve_raw(spark, path)
    temp_path = _hadoop_class(spark, "Path")(
        hadoop_path.getParent(), f".{uuid.uuid4().hex}.tmp"
    )
    stream = fs.create(temp_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not (_is_local(fs) and fs.rename(temp_path, hadoop_path)):
        # Non-local file systems only support rename with overwrite through FileContext.
        rename_enum = _hadoop_class(spark, "Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = _hadoop_class(spark, "FileContext").getFileContext(
            fs.getUri(), fs.getConf()
        )
        context.rename(temp_path, hadoop_path, options)


def _resolve_raw(spark: SparkSession, path: str):
    """Like :func:`resolve`, but unwrap the local file system to avoid ``.crc`` checksum files."""
    fs, hadoop_path = resolve(spark, path)
    if _is_local(fs):
        fs = (fs.getChildFileSystems() or [fs])[0]
    return fs, hadoop_path


def _is_local(fs) -> bool:
    return fs.getUri().getScheme() == "file"


def _hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")
