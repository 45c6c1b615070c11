"""Parse and serialize individual WARC 1.1 (ISO 28500) records."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import BinaryIO

from footfall.errors import FootfallError

# Standard WARC profile for a revisit whose payload is identical to an earlier response's.
SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Custom header field holding the page's id in its source table.
PAGE_ID = "Footfall-Page-ID"

_READ_AHEAD_BYTES = 2**20
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class CorruptArchiveError(FootfallError):
    """Raised when an archive is truncated or is not a valid WARC file."""


@dataclass(frozen=True)
class Record:
    """A WARC record: header fields, whose names may repeat, and a content block."""

    fields: list[tuple[str, str]]
    block: bytes

    @cached_property
    def _by_name(self) -> dict[str, str]:
        return {name.lower(): value for name, value in self.fields}

    def get(self, name: str) -> str | None:
        return self._by_name.get(name.lower())

    def changed(
        self, updates: Mapping[str, str | None], block: bytes | None = None
    ) -> "Record":
        """Return a copy with updated fields (None removes a field) and optionally a new block."""
        updated_names = {name.lower() for name in updates}
        unchanged_fields = [
            field for field in self.fields if field[0].lower() not in updated_names
        ]
        new_fields = [
            (name, value) for name, value in updates.items() if value is not None
        ]
        return Record(
            new_fields + unchanged_fields, self.block if block is None else block
        )

    def head_and_payload(self) -> tuple[bytes, bytes]:
        """Split the block into its HTTP headers (empty if there are none) and its payload."""
        if not (self.get("Content-Type") or "").lower().startswith("application/http"):
            return b"", self.block
        end = (
            match.end()
            if (match := _BLANK_LINE.search(self.block))
            else len(self.block)
        )
        return self.block[:end], self.block[end:]

    def to_gzip(self, level: int) -> bytes:
        """Serialize the record as a separate gzip member, so readers can seek to any record."""
        lines = [f"{name}: {value}\r\n" for name, value in self.fields]
        header = (
            f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(self.block)}\r\n\r\n"
        )
        content = header.encode(errors="surrogateescape") + self.block + b"\r\n\r\n"
        return zlib.compress(content, level, wbits=31)


def read_records(file: BinaryIO, filename: str) -> Iterator[Record]:
    """Stream the records of an archive, decompressing it if ``filename`` ends in ``.gz``."""
    stream = io.BufferedReader(file, _READ_AHEAD_BYTES)
    if filename.endswith(".gz"):
        stream = io.BufferedReader(
            gzip.GzipFile(fileobj=stream, mode="rb"), _READ_AHEAD_BYTES
        )
    try:
        while version_line := stream.readline():
            if version_line.strip():
                yield _read_record(version_line, stream)
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise CorruptArchiveError(f"{filename}: {error}") from error


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, as written after ``sha1:`` in WARC headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def record_id(*key_parts: object) -> str:
    """Derive a deterministic id from ``key_parts``, so retried tasks produce the same ids."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts))}>"


def _read_record(version_line: bytes, stream: BinaryIO) -> Record:
    if not version_line.startswith(b"WARC/"):
        raise ValueError("a record does not start with its version")
    fields, length = [], -1
    while (line := stream.readline().decode(errors="surrogateescape")).strip():
        name, _, value = line.partition(":")
        if line[0] in " \t" and fields:
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
        elif name.lower() == "content-length":
            length = int(value)
        else:
            fields.append((name, value.strip(" \t\r\n")))
    if length < 0 or len(block := stream.read(length)) < length:
        raise ValueError("a record lacks its length or is cut short")
    return Record(fields, block)
