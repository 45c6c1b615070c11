"""Split batches of texts into words, so that each distinct word is processed only once."""

from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.ragged import Ragged, lengths_to_offsets, spans
from footfall.llm.tasks import as_list

_BYTES_PER_SLOT = 12
_HASHED_POSITIONS = 32
_TABULATION_TABLE = np.random.default_rng(0).integers(
    2**64, size=_HASHED_POSITIONS * 256, dtype="u8"
)


class Words:
    """Texts split on ASCII whitespace: space and the characters from tab to carriage return."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        self.all = tokens.values if is_word.all() else tokens.values.filter(is_word)
        self.offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
        self.counts = np.diff(self.offsets)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.all.dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words."""
        return self._encoded.dictionary

    @cached_property
    def codes(self) -> Ragged:
        """The words of each text, as vocabulary indices."""
        return Ragged(self._encoded.indices.to_numpy(), self.offsets)

    def translate(self, encode_fn: Callable[[pa.Array], pa.Array]) -> Ragged:
        """Encode each text as integers. ``encode_fn`` maps distinct words to packed integers."""
        return self.codes.expand(Ragged.unpack(encode_fn(self.vocabulary)))

    def respell(self, transform_fn: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Map words through ``transform_fn`` and concatenate them per text, with no separator."""
        transformed = transform_fn(self.vocabulary).take(self.codes.values)
        return pc.binary_join(pa.ListArray.from_arrays(self.offsets, transformed), "")


class WordCache:
    """Caches ``compute_fn`` results per distinct word, and resets once it exceeds ``max_bytes``.

    Words and values are stored in flat buffers, which fit five times as many entries as a dict and
    support batch lookups. The cache is direct-mapped: each word hashes to one slot, and the last
    write wins. Lookups compare the stored word, so a collision only costs a recomputation.
    """

    def __init__(
        self,
        compute_fn: Callable[[list[str]], Sequence | pa.Array],
        kind: pa.DataType,
        max_bytes: int = 24 * 2**20,
    ):
        self._compute = compute_fn
        self._kind = kind
        self._max_bytes = max_bytes
        self._slots: np.ndarray | None = None

    def __call__(self, words: pa.Array) -> pa.Array:
        if (
            self._slots is None
            or self._words.nbytes + self._values.nbytes > self._max_bytes
        ):
            self._slots = np.zeros(self._max_bytes // _BYTES_PER_SLOT, np.int32)
            self._words, self._values = _StringBuffer(pa.string()), _StringBuffer(
                self._kind
            )
        slots = _hash_words(words) % np.uint64(len(self._slots))
        indices = self._slots[slots]
        is_miss = (indices == 0) | np.asarray(
            pc.not_equal(self._words.take(indices), words)
        )
        if len(misses := words.filter(is_miss)):
            self._values.extend(pa.array(self._compute(as_list(misses)), self._kind))
            indices[is_miss] = self._slots[slots[is_miss]] = len(
                self._words
            ) + np.arange(len(misses))
            self._words.extend(misses)
        return self._values.take(indices)


class _StringBuffer:
    """An append-only buffer of strings or byte strings. Index 0 holds an empty entry."""

    def __init__(self, kind: pa.DataType):
        self._kind = kind
        self._offsets = bytearray(8)
        self._content = bytearray()

    def __len__(self) -> int:
        return len(self._offsets) // 4 - 1

    @property
    def nbytes(self) -> int:
        return len(self._offsets) + len(self._content)

    def extend(self, strings: pa.Array) -> None:
        unpacked = Ragged.unpack(strings, np.uint8)
        self._offsets += (
            (len(self._content) + unpacked.offsets[1:]).astype(np.int32).tobytes()
        )
        self._content += unpacked.values.tobytes()

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._content)]
        return pa.Array.from_buffers(self._kind, len(self), buffers).take(indices)


def code_points(words: pa.Array) -> Ragged:
    points = np.frombuffer("".join(as_list(words)).encode("utf-32-le"), "<u4")
    return Ragged(points, lengths_to_offsets(pc.utf8_length(words).to_numpy()))


def map_code_points(points: np.ndarray, map_fn: Callable[[str], int]) -> np.ndarray:
    """Map each code point through ``map_fn``, calling it once per distinct character."""
    table = np.bincount(points)
    distinct_points = np.flatnonzero(table)
    table[distinct_points] = [map_fn(chr(point)) for point in distinct_points.tolist()]
    return table[points]


def _hash_words(words: pa.Array) -> np.ndarray:
    """Compute each word's tabulation hash by summing a random value per (position, byte) pair."""
    word_bytes = Ragged.unpack(words, np.uint8)
    positions = spans(np.zeros(len(word_bytes), np.int64), word_bytes.lengths).values
    table_indices = (positions & _HASHED_POSITIONS - 1) << 8 | word_bytes.values
    return Ragged(table_indices, word_bytes.offsets).sums(_TABULATION_TABLE)
