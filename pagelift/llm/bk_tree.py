"""BK-trees for Hamming distance search over 64-bit fingerprints, stored as flat arrays that fit in a DataFrame row."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_NUM_DISTANCES = 65
# Bounds search memory to this many queries times the number of tree nodes.
_QUERY_BATCH_SIZE = 256


class BkTree(NamedTuple):
    """BK-tree rooted at node 0. ``parents`` and ``distances`` hold each other node's parent and its distance to it."""

    fingerprints: np.ndarray
    parents: np.ndarray
    distances: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> "BkTree":
        """Build the tree level by level, with the same result as inserting distinct fingerprints in order."""
        parents = np.zeros(len(fingerprints), np.int32)
        distances = np.zeros(len(fingerprints), np.int8)
        pending = np.arange(1, len(fingerprints))
        while len(pending):
            distances[pending] = hamming_distance(
                fingerprints[pending], fingerprints[parents[pending]]
            )
            edges = parents[pending] * _NUM_DISTANCES + distances[pending]
            _, first_indices, edge_ids = np.unique(
                edges, return_index=True, return_inverse=True
            )
            children = pending[first_indices][edge_ids]
            pending, children = (
                pending[children != pending],
                children[children != pending],
            )
            parents[pending] = children
        return cls(fingerprints, parents, distances)

    def search(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, node indices) for pairs within ``radius`` of each other.

        At a node at distance ``d``, the triangle inequality prunes edges outside ``d - radius`` to ``d + radius``.
        """
        children = np.zeros(
            (len(self.fingerprints), _NUM_DISTANCES + 2 * radius), np.int32
        )
        children[self.parents[1:], self.distances[1:].astype(int) + radius] = np.arange(
            1, len(children)
        )
        children_in_range = np.lib.stride_tricks.sliding_window_view(
            children, 2 * radius + 1, axis=1
        )
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_indices = np.arange(
                start, min(start + _QUERY_BATCH_SIZE, len(queries))
            )
            nodes = np.zeros(len(query_indices), np.int32)
            while len(query_indices):
                distances = hamming_distance(
                    queries[query_indices], self.fingerprints[nodes]
                )
                yield query_indices[distances <= radius], nodes[distances <= radius]
                candidates = children_in_range[nodes, distances]
                rows, edges = np.nonzero(candidates)
                query_indices = query_indices[rows]
                nodes = candidates[rows, edges]


def hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Count the differing bits between 64-bit integers, element-wise."""
    return np.bitwise_count((a ^ b).view(np.uint64))
