"""Surface-level text statistics: character, line and repetition counts."""

import unicodedata
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.ragged import Ragged, distinct
from footfall.llm.words import Words, code_points, map_code_points

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

# Characters that are left over from markup and tables.
MARKUP = "#*$%&|<>"
CHAR_CLASSES = (
    "lower",
    "upper",
    "uncased",
    "digit",
    "punctuation",
    "markup",
    "other",
    "space",
)

# Maps a Unicode category, or its first letter as a fallback, to a character class.
_CATEGORY_CLASSES = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "uncased",
    "M": "uncased",
    "N": "digit",
    "P": "punctuation",
    "Z": "space",
}


class TextStats:
    """Lazily computed statistics for a batch of texts, each an array with one entry per text."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.words = Words(texts)
        self.n_words = self.words.counts

    @cached_property
    def word_chars(self) -> np.ndarray:
        return self.words.codes.sums(pc.utf8_length(self.words.vocabulary).to_numpy())

    @cached_property
    def class_counts(self) -> np.ndarray:
        """Number of characters in each of the ``CHAR_CLASSES``."""
        points = code_points(self.words.vocabulary)
        flat_indices = points.owners * len(CHAR_CLASSES) + map_code_points(
            points.values, _char_class_index
        )
        per_word = np.bincount(
            flat_indices, minlength=len(points) * len(CHAR_CLASSES)
        ).astype(np.int32)
        counts = self.words.codes.sums(per_word.reshape(-1, len(CHAR_CLASSES)))
        counts[:, CHAR_CLASSES.index("space")] += (
            pc.utf8_length(self.texts).to_numpy() - self.word_chars
        )
        return counts

    @property
    def n_symbols(self) -> np.ndarray:
        return self.class_counts[:, CHAR_CLASSES.index("markup")]

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line."""
        lines = pc.split_pattern(self.texts, "\n")
        encoded = lines.values.dictionary_encode()
        codes = Ragged(encoded.indices.to_numpy(), lines.offsets.to_numpy())
        has_word = (
            pc.binary_length(pc.ascii_ltrim_whitespace(lines.values)).to_numpy() > 0
        )
        doc_indices = codes.owners[has_word]
        return self._tally(doc_indices) - self._tally_distinct(
            doc_indices, codes.values[has_word]
        )

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by n-grams of ``REPEAT_WINDOW`` words that repeat in the text.

        N-grams are extended one word at a time, pruning those that are unique after each step.
        """
        codes = self.words.codes
        doc_indices = codes.owners
        in_bounds = (
            np.arange(len(doc_indices)) + REPEAT_WINDOW
            <= codes.offsets[1:][doc_indices]
        )
        starts = np.flatnonzero(in_bounds)
        group_ids = doc_indices[in_bounds]
        for offset in range(REPEAT_WINDOW):
            ngram_keys = pa.array(group_ids << 32 | codes.values[starts + offset])
            group_ids = (
                ngram_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
            )
            is_duplicate = np.bincount(group_ids)[group_ids] > 1
            starts = starts[is_duplicate]
            group_ids = group_ids[is_duplicate]
        covered = np.zeros(len(doc_indices), bool)
        for offset in range(REPEAT_WINDOW):
            covered[starts + offset] = True
        return self._tally(doc_indices[covered])

    @cached_property
    def n_distinct_words(self) -> np.ndarray:
        return self._tally_distinct(self.words.codes.owners, self.words.codes.values)

    @cached_property
    def n_stutters(self) -> np.ndarray:
        """Number of words that repeat the immediately preceding word."""
        codes = self.words.codes.values
        doc_indices = self.words.codes.owners
        return self._tally(
            doc_indices[1:][
                (codes[1:] == codes[:-1]) & (doc_indices[1:] == doc_indices[:-1])
            ]
        )

    @property
    def base_failed(self) -> np.ndarray:
        """Whether each text fails the base quality filter by being too short or too repetitive."""
        is_repetitive = 100 * self.n_repeat_words > MAX_REPEAT_PERCENT * self.n_words
        return (self.n_words < MIN_WORDS) | is_repetitive

    def _tally(self, doc_indices: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, minlength=len(self.texts))

    def _tally_distinct(self, doc_indices: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return self._tally(distinct(doc_indices << 32 | codes) >> 32)


def shares(counts: np.ndarray) -> np.ndarray:
    """Normalize each row to sum to 1, leaving all-zero rows unchanged."""
    totals = counts.sum(axis=-1, keepdims=True)
    return counts / np.where(totals > 0, totals, 1)


def _char_class_index(character: str) -> int:
    if character in MARKUP:
        return CHAR_CLASSES.index("markup")
    category = unicodedata.category(character)
    name = _CATEGORY_CLASSES.get(category) or _CATEGORY_CLASSES.get(
        category[0], "other"
    )
    return CHAR_CLASSES.index(name)
