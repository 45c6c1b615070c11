"""Vectorized construction and search of BK-trees over 64-bit fingerprints.

Each edge is labeled with the Hamming distance between parent and child. By the triangle inequality,
a probe at distance ``d`` from a node can have matches within ``radius`` only in the subtrees under
edges labeled ``d - radius`` to ``d + radius`` (Burkhard and Keller, 1973).
"""

from collections.abc import Iterator
from typing import Self

import numpy as np

from footfall.llm.ragged import spans

# An edge is encoded as parent * _EDGE_SLOTS + distance. Roots have no incoming edge.
_EDGE_SLOTS = 65
_NO_EDGE = -1
_VISITS_AT_ONCE = 2**16


class BKForest:
    """One BK-tree per bucket. Roots are stored first, by bucket; other nodes are sorted by edge."""

    def __init__(self, nodes: np.ndarray):
        self._nodes = nodes
        self.buckets, self.fingerprints, self._numbers, self._edges = nodes

    @classmethod
    def build(cls, buckets: np.ndarray, fingerprints: np.ndarray) -> Self:
        """Build all trees level by level, assigning each edge to its first candidate node."""
        order = np.lexsort((fingerprints, buckets))
        buckets = buckets[order]
        fingerprints = fingerprints[order]
        node_ids = np.arange(len(order))
        edges = np.full(len(order), _NO_EDGE)
        pending, keys = node_ids, buckets
        while len(pending):
            _, first, group = np.unique(keys, return_index=True, return_inverse=True)
            parents = pending[first][group]
            pending, parents = pending[pending != parents], parents[pending != parents]
            keys = parents * _EDGE_SLOTS + hamming(
                fingerprints[pending], fingerprints[parents]
            )
            edges[pending] = keys
        nodes = np.stack([buckets, fingerprints, node_ids, edges])
        return cls(nodes.take(np.argsort(edges, kind="stable"), axis=1))

    @classmethod
    def from_bytes(cls, content: bytes) -> Self:
        return cls(np.frombuffer(content, "<i8").reshape(4, -1))

    def to_bytes(self) -> bytes:
        return self._nodes.astype("<i8").tobytes()

    def search(
        self, buckets: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of probe and node indices for same-bucket matches within ``radius``."""
        roots = self.buckets[self._edges == _NO_EDGE]
        probes = np.flatnonzero(np.isin(buckets, roots))
        stack = [(probes, np.searchsorted(roots, buckets[probes]))]
        while stack:
            probes, nodes = stack.pop()
            if len(probes) > _VISITS_AT_ONCE:
                stack.append((probes[_VISITS_AT_ONCE:], nodes[_VISITS_AT_ONCE:]))
                probes = probes[:_VISITS_AT_ONCE]
                nodes = nodes[:_VISITS_AT_ONCE]
            distances = hamming(fingerprints[probes], self.fingerprints[nodes])
            yield probes[distances <= radius], nodes[distances <= radius]
            slots = self._numbers[nodes] * _EDGE_SLOTS
            start = np.searchsorted(self._edges, slots + (distances - radius).clip(0))
            end = np.searchsorted(
                self._edges, slots + (distances + radius).clip(0, 64), "right"
            )
            if (end > start).any():
                stack.append(
                    (np.repeat(probes, end - start), spans(start, end - start).values)
                )


def hamming(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count((one ^ other).view(np.uint64)).astype(np.int64)


def spanning_edges(
    trees: BKForest, probes: BKForest, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprint pairs that span each connected component of the match graph.

    Matches of ``probes`` in ``trees`` are merged with union-find as they are found, so there are
    fewer edges than nodes even when every node matches every other.
    """
    combined = np.concatenate([trees.fingerprints, probes.fingerprints])
    fingerprints, indices = np.unique(combined, return_inverse=True)
    node_indices, probe_indices = np.split(indices, [len(trees.fingerprints)])
    roots = np.arange(len(fingerprints))
    for matched_probes, matched_nodes in trees.search(
        probes.buckets, probes.fingerprints, radius
    ):
        edges = roots[
            np.stack([probe_indices[matched_probes], node_indices[matched_nodes]])
        ]
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            edges = roots[edges]
    is_child = roots != np.arange(len(roots))
    return fingerprints[is_child], fingerprints[roots[is_child]]
