"""A BM25 inverted index that uses block-max WAND to find every entry reaching a score threshold.

Posting lists are split into blocks of adjacent entries, and each block stores its maximum score
(Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011). All lists share
the same block boundaries, so block upper bounds can be summed for many queries at once. Cursors
then scan only the few blocks whose upper bound reaches the threshold.
"""

from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np

from footfall.llm.ragged import Ragged, distinct, lengths_to_offsets, runs

K1, B = 1.2, 0.75
BLOCK_ENTRIES = 8

_MAX_CELLS_PER_CHUNK = 2**20
_BLOCK_CACHE_SIZE = 1024
_SCORE_TOLERANCE = 1e-9

# A term's maximum score in a block, and its (entry, score) postings in that block.
type _BlockList = tuple[float, list[tuple[int, float]]]


class BM25Index:
    """An index whose entries and queries are term id sequences. Negative ids are unknown terms.

    An entry's BM25 score for the query's distinct terms is normalized by its score for its own
    terms, so a single threshold works for both long and short entries.
    """

    def __init__(
        self, entries: Ragged, doc_freqs: np.ndarray, size: int, mean_length: float
    ):
        """``doc_freqs`` holds each term's document frequency in a collection of ``size`` items."""
        pairs, tf = np.unique(entries.owners << 32 | entries.values, return_counts=True)
        self._entries = pairs >> 32
        self._terms = pairs & 0xFFFFFFFF
        idf = np.log1p((size - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = K1 * (1 - B + B * entries.lengths / mean_length)
        scores = idf[self._terms] * tf * (K1 + 1) / (tf + length_norm[self._entries])
        self._scores = scores / np.bincount(self._entries, scores)[self._entries]

        # The few high-frequency terms share one upper bound per block, since scanning their long
        # posting lists for each query would cost more than all other terms combined.
        is_common = doc_freqs > max(2 * BLOCK_ENTRIES, size / 100)
        self._is_listed = np.append(~is_common, False)
        common = np.bincount(self._entries, self._scores * is_common[self._terms])
        self._common_maxima = np.maximum.reduceat(
            common, np.arange(0, len(common), BLOCK_ENTRIES)
        )
        is_rare = self._is_listed[self._terms]
        cells = self._terms[is_rare] << 32 | self._entries[is_rare] // BLOCK_ENTRIES
        cells, cell_indices = np.unique(cells, return_inverse=True)
        self._cell_blocks = cells & 0xFFFFFFFF
        self._cell_maxima = np.zeros(len(cells))
        np.maximum.at(self._cell_maxima, cell_indices, self._scores[is_rare])
        cells_per_term = np.bincount(cells >> 32, minlength=len(doc_freqs))
        self._cells = Ragged(np.arange(len(cells)), lengths_to_offsets(cells_per_term))

    def search(
        self, queries: Ragged, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query, entry, score)`` for every match that scores at least ``threshold``."""
        for query, block in self._live_blocks(
            queries, threshold - 2 * _SCORE_TOLERANCE
        ):
            posting_lists = self._block_lists(block)
            terms = sorted(posting_lists.keys() & queries[query].tolist())
            for entry, score in _wand_search(
                [posting_lists[term] for term in terms], threshold - _SCORE_TOLERANCE
            ):
                yield query, entry, score

    def _live_blocks(
        self, queries: Ragged, threshold: float
    ) -> Iterator[tuple[int, int]]:
        """Yield the ``(query, block)`` pairs whose summed block maxima reach ``threshold``."""
        is_rare = self._is_listed[queries.values]
        pairs = distinct(queries.owners[is_rare] << 32 | queries.values[is_rare])
        query_ids, terms = pairs >> 32, pairs & 0xFFFFFFFF
        width = len(self._common_maxima)
        costs = (
            np.bincount(query_ids, self._cells.lengths[terms], len(queries)).astype(int)
            + width
        )
        for start, stop in runs(costs, _MAX_CELLS_PER_CHUNK):
            chunk = slice(*np.searchsorted(query_ids, [start, stop]))
            cells = self._cells.take(terms[chunk])
            indices = np.repeat((query_ids[chunk] - start) * width, cells.lengths)
            indices += self._cell_blocks[cells.values]
            bounds = np.bincount(
                indices, self._cell_maxima[cells.values], (stop - start) * width
            )
            rows, blocks = np.nonzero(
                bounds.reshape(-1, width) + self._common_maxima >= threshold
            )
            yield from zip((rows + start).tolist(), blocks.tolist(), strict=True)

    @cached_property
    def _block_lists(self) -> Callable[[int], dict[int, _BlockList]]:
        @lru_cache(_BLOCK_CACHE_SIZE)
        def unpack_block(block: int) -> dict[int, _BlockList]:
            limits = block * BLOCK_ENTRIES, (block + 1) * BLOCK_ENTRIES
            rows = slice(*np.searchsorted(self._entries, limits))
            columns = [
                array[rows].tolist()
                for array in (self._terms, self._entries, self._scores)
            ]
            postings: dict[int, list[tuple[int, float]]] = {}
            for term, entry, score in zip(*columns, strict=True):
                postings.setdefault(term, []).append((entry, score))
            return {
                term: (max(s for _, s in pairs), pairs)
                for term, pairs in postings.items()
            }

        return unpack_block


def _wand_search(
    posting_lists: list[_BlockList], threshold: float
) -> Iterator[tuple[int, float]]:
    """Yield ``(entry, score)`` for the entries in one block that reach ``threshold``.

    A cursor is ``(entry, score, list index, position in list)``. With the cursors sorted, the pivot
    is the first entry at which the sum of their maximum scores reaches the threshold. No earlier
    entry can qualify, so the cursors skip to the pivot without scoring anything.
    """
    cursors = [
        (*postings[0], list_idx, 0)
        for list_idx, (_, postings) in enumerate(posting_lists)
    ]
    while True:
        cursors.sort()
        upper_bound = 0.0
        for pivot, _, list_idx, _ in cursors:
            upper_bound += posting_lists[list_idx][0]
            if upper_bound >= threshold:
                break
        else:
            return
        if cursors[0][0] == pivot:
            score = sum(score for entry, score, _, _ in cursors if entry == pivot)
            if score >= threshold:
                yield pivot, score
            pivot += 1
        next_cursors = []
        for _, _, list_idx, position in cursors:
            postings = posting_lists[list_idx][1]
            while position < len(postings) and postings[position][0] < pivot:
                position += 1
            if position < len(postings):
                next_cursors.append((*postings[position], list_idx, position))
        cursors = next_cursors
