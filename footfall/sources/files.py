"""Readers for a raw location: a directory of ``*.jsonl`` files and the stream archives under it.

Two behaviours of Spark's text reader would make validation results depend on a line's location: it
skips files whose names start with a dot or an underscore, and it strips the byte-order mark (BOM)
from the first line of a file. These readers work around both.
"""

import hashlib
import re
import uuid
from collections.abc import Sequence
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall import fs
from footfall.functions.encoding import to_base64
from footfall.runtime import checkpointed, empty_dataframe
from footfall.schemas import STRING, make_struct

VISIT_FILE_SUFFIX = ".jsonl"

# The leading underscore hides the archives from Spark's file listing of the raw location.
ARCHIVE_DIR = "_archive"

# Archives are partitioned by window start time, e.g. "window=2025-05-31T18-05-00Z".
ARCHIVE_WINDOW_COLUMN = "window"
ARCHIVE_WINDOW_PATTERN = "yyyy-MM-dd'T'HH-mm-ssX"

_VISIT_FILE_GLOB = f"*{VISIT_FILE_SUFFIX}"
_HIDDEN_VISIT_FILE_GLOB = f"{{,[._]*}}{VISIT_FILE_SUFFIX}"
_ARCHIVE_SCHEMA = make_struct(line=STRING, **{ARCHIVE_WINDOW_COLUMN: STRING})
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_BYTE_ORDER_MARK = "\ufeff"


def read_visit_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read a directory's ``*.jsonl`` files into ``file_name``, ``line`` and position columns.

    For invalid UTF-8, ``line`` is null and ``undecoded`` holds the base64-encoded bytes.
    """
    visible_lines = _add_scan_positions(
        spark.read.text(raw_dir, pathGlobFilter=_VISIT_FILE_GLOB)
    )
    hidden_paths = fs.glob_files(spark, f"{raw_dir}/{_HIDDEN_VISIT_FILE_GLOB}")
    return (
        visible_lines.unionByName(_read_hidden_files(spark, hidden_paths))
        if hidden_paths
        else visible_lines
    )


def read_raw_location(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the lines of a directory's ``*.jsonl`` files and all of its stream archives."""
    archives = [
        _add_scan_positions(archive).drop(ARCHIVE_WINDOW_COLUMN)
        for archive in _scan_archives(spark, raw_dir)
    ]
    return reduce(DataFrame.unionByName, archives, read_visit_files(spark, raw_dir))


def read_archive(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read ``window_start`` and ``line`` from all stream archives in a raw location."""
    scans = [
        scan
        for scan in _scan_archives(spark, raw_dir)
        if ARCHIVE_WINDOW_COLUMN in scan.columns
    ]
    archives = [
        _add_scan_positions(scan).select(*_ARCHIVE_SCHEMA.names) for scan in scans
    ]
    return reduce(
        DataFrame.unionByName, archives, empty_dataframe(spark, _ARCHIVE_SCHEMA)
    ).select(
        F.to_timestamp(ARCHIVE_WINDOW_COLUMN, ARCHIVE_WINDOW_PATTERN).alias(
            "window_start"
        ),
        "line",
    )


def watch_visit_files(spark: SparkSession, raw_dir: str, marker_dir: str) -> DataFrame:
    """Stream the ``path`` of each ``*.jsonl`` file once, for use with :func:`read_listed_files`.

    Spark skips hidden files, so those present at call time get a marker file in ``marker_dir``.
    """
    fs.make_dirs(spark, marker_dir)
    for path in fs.glob_files(spark, f"{raw_dir}/{_HIDDEN_VISIT_FILE_GLOB}"):
        marker_path = f"{marker_dir}/{hashlib.sha256(path.encode()).hexdigest()}"
        if not fs.exists(spark, marker_path):
            fs.write_text(spark, marker_path, path)

    def create_reader():
        # By default, the file source ignores new files modified over a week before the newest one.
        return spark.readStream.option("maxFileAge", "36500d")

    visible_files = create_reader().load(
        str(raw_dir), "binaryFile", _BINARY_FILE_SCHEMA, pathGlobFilter=_VISIT_FILE_GLOB
    )
    return visible_files.select("path").union(
        create_reader().text(marker_dir, wholetext=True)
    )


def read_listed_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read an explicit list of files, with the same output as :func:`read_visit_files`."""
    hidden_paths = [
        path for path in paths if path.rpartition("/")[2].startswith((".", "_"))
    ]
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
        for path in set(paths) - set(hidden_paths)
    ]
    visible_lines = _add_scan_positions(spark.read.text(sorted(escaped_paths)))
    return (
        visible_lines.unionByName(_read_hidden_files(spark, hidden_paths))
        if hidden_paths
        else visible_lines
    )


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Convert scan positions to a 1-based ``line_no`` per file. No-op if the column exists.

    Scan positions are consecutive within a split, so one offset per split converts them to line
    numbers without shuffling a whole file into one task. The input is read twice and should
    be staged or cached.
    """
    if "line_no" in lines.columns:
        return lines
    split_keys = ["file_path", "split_start"]
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets = (
        lines.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.max("scan_position").alias("last_position"))
        .select(
            *split_keys, (cumulative_lines - F.col("last_position")).alias("offset")
        )
    )
    return (
        lines.join(offsets, split_keys)
        .withColumn("line_no", F.col("scan_position") + F.col("offset"))
        .drop(*split_keys, "scan_position", "offset")
    )


def _scan_archives(spark: SparkSession, raw_dir: str) -> list[DataFrame]:
    """Scan each archive separately, since Spark only uses a sink's commit log at the scan root."""
    root = f"{raw_dir}/{ARCHIVE_DIR}"
    return [spark.read.text(f"{root}/{name}") for name in fs.list_dir(spark, root)]


def _read_hidden_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read hidden files in place by mounting them in Hadoop ViewFs under hex-encoded names."""
    mount_table = f"files{uuid.uuid4().hex}"
    links = {
        path.rpartition("/")[2].encode().hex(): quote(path, ":/@") for path in paths
    }
    mounts = {
        f"fs.viewfs.mounttable.{mount_table}.link./{link}": uri
        for link, uri in links.items()
    }
    text_df = spark.read.options(**mounts).text(
        [f"viewfs://{mount_table}/{link}" for link in links]
    )
    return _add_scan_positions(text_df).withColumn(
        "file_name", F.unhex("file_name").cast("string")
    )


def _add_scan_positions(text_df: DataFrame) -> DataFrame:
    """Decode ``value`` into ``line`` and add the columns required by :func:`add_line_numbers`."""
    lines = text_df.select(
        "*",
        _decode_uri(F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )
    position = {"scan_position": F.monotonically_increasing_id()}
    if bom_paths := _find_files_with_bom(text_df):
        has_bom = F.regexp_replace(_decode_uri(F.col("file_path")), ":/+", ":/").isin(
            bom_paths
        )
        restored = _restore_bom(lines.filter(has_bom).withColumns(position))
        lines = lines.filter(~has_bom).withColumns(position).unionByName(restored)
    else:
        lines = lines.withColumns(position)
    value = F.col("value")
    undecoded = F.when(~F.is_valid_utf8(value), to_base64(value.cast("binary")))
    decoded = {"line": F.try_validate_utf8(value), "undecoded": undecoded}
    return lines.withColumns(decoded).drop("value")


def _decode_uri(uri: Column) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _find_files_with_bom(text_df: DataFrame) -> list[str]:
    """Return the input files that start with a BOM, reading only three bytes of each."""
    paths = [unquote(uri) for uri in text_df.inputFiles()]
    bom = _BYTE_ORDER_MARK.encode()
    prefixes = fs.read_first_bytes(text_df.sparkSession, paths, len(bom))
    return [
        re.sub(":/+", ":/", path)
        for path, prefix in zip(paths, prefixes)
        if prefix == bom
    ]


def _restore_bom(lines: DataFrame) -> DataFrame:
    """Prepend the BOM to the first line of each file. Broadcasts one row per file."""
    # Checkpoint because the input is read twice and positions are not stable across scans.
    lines = checkpointed(lines)
    min_position = F.min(F.struct("split_start", "scan_position")).alias("first")
    first_positions = F.broadcast(lines.groupBy("file_path").agg(min_position))
    bom = F.when(
        F.struct("split_start", "scan_position") == F.col("first"), _BYTE_ORDER_MARK
    )
    restored = F.concat(bom.otherwise(""), "value")
    return (
        lines.join(first_positions, "file_path")
        .withColumn("value", restored)
        .drop("first")
    )
