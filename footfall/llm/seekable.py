"""Token files in the Zstandard seekable format, with one frame per document.

File layout, in order (all integers are little-endian):

1. One frame per document, containing its token ids at two or four bytes each.
2. The document index, a skippable frame: a checksum, one byte for the token id width, and for
   each document its 64-bit ``doc_id`` and a validity byte that is 0 if the id is null.
3. The seek table, a skippable frame: each preceding frame's compressed size, decompressed size and
   the low 32 bits of the XXH64 of its content; then the frame count, a flag and a magic number.

Any Zstandard decoder can decompress the file to the concatenated token ids of all its documents.
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

from footfall.errors import FootfallError
from footfall.llm.ragged import lengths_to_offsets

# Magic numbers and checksum flag of the file format.
_NAMES_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_NAMES_HEADER = struct.Struct("<IB")
_SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_NAME_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?")])


class CorruptTokenFileError(FootfallError):
    """Raised when a token file is truncated or fails checksum validation."""


class Writer:
    """Appends documents to a token file, buffering 21 bytes of metadata each until ``finish``."""

    def __init__(self, file: BinaryIO, id_bytes: int, level: int):
        self._file, self._id_bytes = file, id_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._entries = bytearray()
        self._names = bytearray()

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        content = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write_frame(self._compressor.compress(content), content)
        self._names += struct.pack("<q?", doc_id or 0, doc_id is not None)

    def finish(self) -> None:
        doc_index = (
            _NAMES_HEADER.pack(_checksum(self._names), self._id_bytes) + self._names
        )
        self._write_frame(
            _SKIPPABLE_HEADER.pack(_NAMES_MAGIC, len(doc_index)) + doc_index, b""
        )
        n_frames = len(self._entries) // _SEEK_ENTRY_DTYPE.itemsize
        seek_table = self._entries + _FOOTER.pack(
            n_frames, _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        self._file.write(
            _SKIPPABLE_HEADER.pack(_SEEK_TABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._file.write(frame)
        self._entries += struct.pack(
            "<III", len(frame), len(content), _checksum(content)
        )


class Reader:
    """Loads the seek table and document index eagerly, and reads document frames on demand."""

    def __init__(self, file: BinaryIO, name: str):
        self._file, self._name = file, name
        self._decompressor = zstandard.ZstdDecompressor()
        end = file.seek(0, 2) - _FOOTER.size
        self._require(end >= 0, "it has no seek table")
        n_frames, flags, magic = _FOOTER.unpack(self._read(end, _FOOTER.size))
        start = end - n_frames * _SEEK_ENTRY_DTYPE.itemsize
        is_footer = (flags, magic) == (_CHECKSUM_FLAG, _FOOTER_MAGIC)
        self._require(is_footer and 0 <= start < end, "it has no seek table")
        self._entries = np.frombuffer(self._read(start, end - start), _SEEK_ENTRY_DTYPE)
        self._offsets = lengths_to_offsets(self._entries["stored"])
        self._require(
            self._offsets[-1] + _SKIPPABLE_HEADER.size == start,
            "its seek table does not fit",
        )
        frame = self._frame(n_frames - 1)[_SKIPPABLE_HEADER.size :]
        checksum, self._id_bytes = _NAMES_HEADER.unpack_from(frame)
        doc_index = frame[_NAMES_HEADER.size :]
        is_valid = checksum == _checksum(doc_index) and self._id_bytes in (2, 4)
        self._require(is_valid, "its list of documents is damaged")
        self.documents = np.frombuffer(doc_index, _NAME_DTYPE)
        self.starts = lengths_to_offsets(self._entries["plain"][:-1] // self._id_bytes)

    def ids(self, frame_index: int) -> np.ndarray:
        """Return the token ids of the document at ``frame_index``."""
        try:
            content = self._decompressor.decompress(self._frame(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptTokenFileError(
                f"{self._name}: frame {frame_index} is damaged"
            ) from error
        _, size, checksum = self._entries[frame_index].item()
        is_valid = (len(content), _checksum(content)) == (size, checksum)
        self._require(is_valid, f"frame {frame_index} is damaged")
        return np.frombuffer(content, f"<u{self._id_bytes}")

    def _frame(self, frame_index: int) -> bytes:
        start, end = self._offsets[frame_index : frame_index + 2].tolist()
        return self._read(start, end - start)

    def _read(self, start: int, size: int) -> bytes:
        self._file.seek(start)
        return self._file.read(size)

    def _require(self, condition: bool, message: str) -> None:
        if not condition:
            raise CorruptTokenFileError(f"{self._name}: {message}")


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF
