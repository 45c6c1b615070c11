"""Read, write and deduplicate WARC archives.

:func:`deduplicate` shuffles only headers, grouping them by payload digest to choose the original
of each payload. The resulting decisions are partitioned by file and sent to the tasks that stream
the archives, which write each duplicate as a short revisit record. :func:`resolve_revisits` joins
revisits back to their originals.
"""

import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import __version__
from footfall.llm.folders import Folder
from footfall.llm.tasks import (
    Columns,
    as_list,
    batch_records,
    map_partitions,
    sanitize_text,
)
from footfall.llm.warc_records import (
    PAGE_ID,
    SAME_PAYLOAD_PROFILE,
    Record,
    digest,
    read_records,
    record_id,
)
from footfall.operators.joins import join_dimension
from footfall.runtime import StagingArea, staged

HEADERS_SCHEMA = """file_number int, position bigint, record_type string, record_id string,
    page_id bigint, url string, date string, payload_digest string, payload_bytes bigint,
    refers_to_record string"""
SUFFIX = ".warc.gz"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_ID_FIELDS = {
    "warc-record-id",
    "warc-concurrent-to",
    "warc-refers-to",
    "warc-segment-origin-id",
}


def write_pages(
    pages: DataFrame, path: str, captured_at: datetime | None = None, level: int = 1
) -> int:
    """Write a response record per row of ``page_id``, ``url`` and ``html``, and return the count.

    The folder must be new or empty. Null html becomes an empty payload, a missing URL becomes
    ``about:blank``, and a null id is omitted. Duplicate rows each get a record. Each partition
    becomes one archive, so a retried task overwrites all of its earlier output.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    df = pages.select(
        F.col("page_id").cast("bigint"), sanitize_text("url").alias("url"), payload
    )
    output = _ArchiveWriter(Folder.new(pages.sparkSession, path), captured_at, level)
    return _run(df, partial(_write_responses, output))


def read(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """Read all responses and revisits in a folder as ``HEADERS_SCHEMA`` rows, one task per file.

    A response's digest is computed from its payload; a revisit's is taken from its header.
    Setting ``payloads`` adds a ``payload`` column. The payload and its size are null for revisits.
    """
    folder = Folder.existing(spark, path)
    return _read(spark, folder, folder.names(SUFFIX, ".warc"), payloads)


def deduplicate(
    spark: SparkSession, source: str, target: str, min_bytes: int = 0, level: int = 1
) -> int:
    """Copy archives to a new folder, deduplicating payloads, and return the record count.

    Among responses that share a payload of at least ``min_bytes``, the one with the largest page
    id is kept; null ids rank last, and ties go to the last record. The others, and all existing
    revisits of that payload, become revisits of it. A revisit whose original is not in ``source``
    keeps its reference. Record ids and lengths are regenerated, and cross-references are preserved.
    """
    folder = Folder.existing(spark, source)
    names = folder.names(SUFFIX, ".warc")
    output = _ArchiveWriter(Folder.new(spark, target), None, level)
    with staged(_read(spark, folder, names, payloads=False)) as headers:
        matched = join_dimension(
            headers, _find_original_responses(headers), "payload_digest", "inner"
        )
        record_key = F.struct("file_number", "position")
        is_duplicate = record_key != F.struct(
            "original.file_number", "original.position"
        )
        meets_min_size = F.col("payload_bytes") >= min_bytes
        # Each partition starts with a sentinel row identifying its file, which may have no decisions.
        sentinels = spark.range(len(names)).select(
            F.col("id").cast("int").alias("file_number")
        )
        decisions = (
            matched.filter(
                (F.col("record_type") == "revisit") | (is_duplicate & meets_min_size)
            )
            .select("file_number", "position", "payload_digest", "original")
            .unionByName(sentinels, allowMissingColumns=True)
            .repartitionById(max(1, len(names)), "file_number")
            .sortWithinPartitions("position")
        )
        return _run(decisions, partial(_rewrite_archive, folder, names, output))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit in the output of :func:`read` to its original response by payload digest.

    Fills in ``payload_bytes``, and ``payload`` if it was read. ``refers_to`` is the original's page
    id, and is null for responses. ``resolved`` is false for revisits with no matching response.
    """
    records = StagingArea(records.drop("original", "refers_to", "resolved")).rows
    is_revisit = F.col("record_type") == "revisit"
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    return (
        join_dimension(records, _find_original_responses(records), "payload_digest")
        .withColumns(
            {name: F.coalesce(name, f"original.{name}") for name in payload_cols}
        )
        .select(
            *records.columns,
            F.when(is_revisit, F.col("original.page_id")).alias("refers_to"),
            (~is_revisit | F.col("original").isNotNull()).alias("resolved"),
        )
    )


def _find_original_responses(records: DataFrame) -> DataFrame:
    """Return the ``original`` response for each ``payload_digest`` shared by multiple records."""
    order_cols = "page_id", "file_number", "position"
    detail_cols = "record_id", "url", "date", "payload_bytes", "payload"
    response = F.struct(
        *order_cols, *(name for name in detail_cols if name in records.columns)
    )
    original = F.max(F.when(F.col("record_type") == "response", response))
    return (
        records.groupBy("payload_digest")
        .agg(original.alias("original"), F.count("*").alias("records"))
        .filter("records > 1 AND original IS NOT NULL")
        .drop("records")
    )


class _ArchiveWriter:
    """Writes a job's archives with a shared output folder, timestamp and compression level."""

    def __init__(self, folder: Folder, time: datetime | None, level: int):
        self._folder, self._level = folder, level
        self.date = f"{(time or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def new_id(self, *key_parts: object) -> str:
        return record_id(self._folder.uri, self.date, *key_parts)

    def write(self, file_number: int, records: Iterable[Record]) -> Columns:
        """Write an archive and return its record count, excluding the leading ``warcinfo``."""
        name = f"part-{file_number:07d}{SUFFIX}"
        info_id, count = self.new_id(name), 0
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": info_id,
            "WARC-Date": self.date,
            "WARC-Filename": name,
            "Content-Type": "application/warc-fields",
        }
        info_block = (
            f"software: footfall/{__version__}\r\nformat: WARC File Format 1.1\r\n"
        )
        with self._folder.create(name) as file:
            file.write(
                Record(list(fields.items()), info_block.encode()).to_gzip(self._level)
            )
            for record in records:
                file.write(
                    record.changed({"WARC-Warcinfo-ID": info_id}).to_gzip(self._level)
                )
                count += 1
        return {"records": [count]}


def _run(df: DataFrame, write_fn: partial) -> int:
    return (
        map_partitions(df, write_fn, "records bigint").agg(F.sum("records")).first()[0]
        or 0
    )


def _write_responses(
    output: _ArchiveWriter, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    def build_response(
        response_id: str, page_id: int | None, url: str | None, payload: bytes
    ) -> Record:
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": response_id,
            "WARC-Date": output.date,
            "WARC-Target-URI": _UNSAFE_IN_URL.sub(
                lambda match: quote(match[0]), url or _PLACEHOLDER_URL
            ),
            "WARC-Payload-Digest": f"sha1:{digest(payload)}",
            "Content-Type": "application/http; msgtype=response",
        }
        fields |= {} if page_id is None else {PAGE_ID: str(page_id)}
        return Record(
            list(fields.items()),
            _HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + payload,
        )

    pages = chain.from_iterable(
        zip(
            b["page_id"].to_pylist(),
            as_list(b["url"]),
            as_list(b["payload"]),
            strict=True,
        )
        for b in batches
    )
    partition_id = TaskContext.get().partitionId()
    records = (
        build_response(output.new_id(partition_id, n), *page)
        for n, page in enumerate(pages)
    )
    yield output.write(partition_id, records)


def _read(
    spark: SparkSession, folder: Folder, names: list[str], payloads: bool
) -> DataFrame:
    return map_partitions(
        spark.range(len(names), numPartitions=max(1, len(names))),
        partial(_read_headers, folder, names, payloads),
        HEADERS_SCHEMA + (", payload binary" if payloads else ""),
    )


def _read_headers(
    folder: Folder, names: list[str], payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    def read_rows(file_number: int) -> Iterator[dict]:
        with folder.open(names[file_number]) as file:
            for position, record in enumerate(read_records(file, names[file_number])):
                if record.get("WARC-Type") in ("response", "revisit"):
                    yield {
                        "file_number": file_number,
                        "position": position,
                        **_record_to_row(record, payloads),
                    }

    file_numbers = (
        file_number for batch in batches for file_number in batch["id"].to_pylist()
    )
    return batch_records(chain.from_iterable(map(read_rows, file_numbers)))


def _record_to_row(record: Record, include_payload: bool) -> dict:
    def get_field(name: str) -> str | None:
        value = record.get(name)
        return value and value.encode(errors="surrogateescape").decode(errors="replace")

    is_response = record.get("WARC-Type") == "response"
    payload = record.head_and_payload()[1] if is_response else None
    header_digest = (get_field("WARC-Payload-Digest") or "").upper().removeprefix(
        "SHA1:"
    ) or None
    return {
        "record_type": record.get("WARC-Type"),
        "record_id": get_field("WARC-Record-ID"),
        "page_id": int(page_id) if (page_id := record.get(PAGE_ID)) else None,
        "url": get_field("WARC-Target-URI"),
        "date": get_field("WARC-Date"),
        "payload_digest": digest(payload) if is_response else header_digest,
        "payload_bytes": len(payload) if is_response else None,
        "refers_to_record": get_field("WARC-Refers-To"),
        "payload": payload if include_payload else None,
    }


def _rewrite_archive(
    folder: Folder,
    names: list[str],
    output: _ArchiveWriter,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Copy this task's archive, applying deduplication decisions sorted by record position."""
    decisions = (decision for batch in batches for decision in batch.to_pylist())

    def rewrite_records(records: Iterator[Record]) -> Iterator[Record]:
        decision = next(decisions, None)
        for position, record in enumerate(records):
            if decision and decision["position"] == position:
                yield _as_revisit(_with_new_ids(record, output), decision, output)
                decision = next(decisions, None)
            elif record.get("WARC-Type") != "warcinfo":
                yield _with_new_ids(record, output)

    for sentinel in decisions:
        file_number = sentinel["file_number"]
        with folder.open(names[file_number]) as file:
            yield output.write(
                file_number, rewrite_records(read_records(file, names[file_number]))
            )


def _with_new_ids(record: Record, output: _ArchiveWriter) -> Record:
    # A revisit may refer to a record in another collection, whose id does not change.
    is_revisit = record.get("WARC-Type") == "revisit"
    id_fields = _ID_FIELDS - {"warc-refers-to"} if is_revisit else _ID_FIELDS
    fields = [
        (n, output.new_id(v) if n.lower() in id_fields else v) for n, v in record.fields
    ]
    return Record(fields, record.block)


def _as_revisit(record: Record, decision: dict, output: _ArchiveWriter) -> Record:
    original, (http_headers, _) = decision["original"], record.head_and_payload()
    fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": SAME_PAYLOAD_PROFILE,
        "WARC-Refers-To": output.new_id(original["record_id"]),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Payload-Digest": f"sha1:{decision['payload_digest']}",
        "WARC-Block-Digest": f"sha1:{digest(http_headers)}",
        "WARC-Truncated": "length",
    }
    return record.changed(fields, http_headers)
