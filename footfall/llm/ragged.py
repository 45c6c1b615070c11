"""Ragged arrays stored as flat values and offsets, for vectorized operations on document batches."""

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class Ragged:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and the rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def unpack(cls, rows: pa.Array, dtype: DTypeLike = "<i4") -> Self:
        """Return a zero-copy ``dtype`` view of binary values, such as those from :func:`pack`."""
        _, byte_offsets, data = rows.buffers()
        byte_offsets = np.frombuffer(
            byte_offsets, np.int32, len(rows) + 1, 4 * rows.offset
        ).astype(np.int64)
        values = np.frombuffer(data or b"", np.uint8)[
            byte_offsets[0] : byte_offsets[-1]
        ].view(dtype)
        return cls(values, (byte_offsets - byte_offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> "Ragged":
        starts = self.offsets[rows]
        indices = spans(starts, self.offsets[1:][rows] - starts)
        return Ragged(self.values[indices.values], indices.offsets)

    def expand(self, table: "Ragged") -> "Ragged":
        """Replace each value ``v`` with all values of ``table[v]``."""
        gathered = table.take(self.values)
        return Ragged(gathered.values, gathered.offsets[self.offsets])

    def sums(self, table: np.ndarray) -> np.ndarray:
        """Sum ``table[v]`` over the values ``v`` of each row."""
        totals = np.zeros((len(self), *table.shape[1:]), table.dtype)
        nonempty = self.lengths > 0
        gathered = table.take(self.values, axis=0)
        totals[nonempty] = np.add.reduceat(
            gathered, self.offsets[:-1][nonempty], dtype=table.dtype
        )
        return totals

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def as_packed(self) -> pa.Array:
        """Serialize each row as little-endian 32-bit integers in an Arrow binary array."""
        buffers = (4 * self.offsets).astype(np.int32), self.values.astype(
            "<i4", copy=False
        )
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )


def pack(numbers: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(numbers)}i", *numbers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Build a ragged array whose row ``i`` is ``range(starts[i], starts[i] + lengths[i])``."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return Ragged(values, offsets)


def distinct(numbers: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Faster than hash-based ``np.unique`` on large arrays."""
    ordered = np.sort(numbers)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def runs(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield chunk bounds. A chunk may exceed ``limit``, but by less than its last item's size."""
    if len(sizes):
        boundaries = (
            np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // limit)) + 1
        )
        yield from pairwise([0, *boundaries.tolist(), len(sizes)])
