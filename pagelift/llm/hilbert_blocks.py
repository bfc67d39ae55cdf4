"""Exact nearest-neighbor search against a codebook for integer points stored in small blocks along a Hilbert curve.

Points that are close on the curve are close in space, so each block has a tight bounding box. Distances to that box
prune most codebook entries for the whole block, and per-point distances are computed only for the remaining shortlist.
"""

from typing import NamedTuple

import numpy as np

POINTS_PER_BLOCK = 128
#: Upper bound on a component, so that block sums fit in 64 bits.
MAX_COMPONENT = 2**55
_KEY_BITS = 64


class Block(NamedTuple):
    """A block of ``points``, one per row, with their bounding box corners and componentwise sums."""

    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry index and squared distance, breaking ties by lowest index."""
        entries = self._seen_from_corner(entries)
        points = (self.points - self.low).astype(entries.dtype)
        assignments = _nearest_among(points, entries, self._shortlist(entries))
        return assignments, ((points - entries[assignments]) ** 2).sum(axis=1)

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of entries nearest to any point, and for each its point count followed by the point sums.

        If only one entry is on the shortlist, the precomputed sums are returned without scanning the points.
        """
        entries = self._seen_from_corner(entries)
        shortlist = self._shortlist(entries)
        if len(shortlist) == 1:
            return shortlist, np.append(len(self.points), self.sums)[None]
        assignments = _nearest_among(
            (self.points - self.low).astype(entries.dtype), entries, shortlist
        )
        order = np.argsort(assignments)
        entry_indices, group_starts, counts = np.unique(
            assignments[order], return_index=True, return_counts=True
        )
        return entry_indices, np.column_stack(
            [counts, np.add.reduceat(self.points[order], group_starts)]
        )

    def _seen_from_corner(self, entries: np.ndarray) -> np.ndarray:
        """Return the entries relative to ``low``, in the narrowest integer type in which distances cannot overflow."""
        entries = entries - self.low
        max_deltas = np.abs(entries).max(axis=0).astype(float) + (self.high - self.low)
        distance_bound = (max_deltas**2).sum()
        return entries.astype(
            np.int32
            if distance_bound < 2**30
            else np.int64 if distance_bound < 2**62 else object
        )

    def _shortlist(self, entries: np.ndarray) -> np.ndarray:
        """Return the sorted indices of entries that could be nearest to a point in the bounding box.

        An entry is pruned if its minimum distance to the box exceeds another's maximum. Ties favor the lower index.
        """
        extent = (self.high - self.low).astype(entries.dtype)
        min_dists = (np.maximum(np.maximum(-entries, entries - extent), 0) ** 2).sum(
            axis=1
        )
        max_dists = (np.maximum(entries, extent - entries) ** 2).sum(axis=1)
        best_index = max_dists.argmin()
        return np.flatnonzero(
            (min_dists < max_dists[best_index])
            | (min_dists == max_dists[best_index])
            & (np.arange(len(max_dists)) <= best_index)
        )


def split_into_blocks(points: np.ndarray) -> tuple[np.ndarray, list[Block]]:
    """Return the indices that sort ``points`` along the Hilbert curve, and the blocks of sorted points."""
    order = np.argsort(hilbert_keys(*_quantize_to_grid(points)), kind="stable")
    starts = np.arange(0, len(points), POINTS_PER_BLOCK)
    sorted_points = points[order]
    block_stats = (
        reduction.reduceat(sorted_points, starts)
        for reduction in (np.minimum, np.maximum, np.add)
    )
    return order, list(map(Block, np.split(sorted_points, starts[1:]), *block_stats))


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return byte-string keys that sort grid cells in Hilbert order, given ``bits`` bits per coordinate.

    This is the transform of J. Skilling, "Programming the Hilbert curve" (2004), vectorized over all cells.
    """
    if not cells.size:
        return np.zeros(len(cells), "S1")
    axes = np.array(cells.T, np.uint16, order="C")
    for bit in range(bits - 1, 0, -1):
        low_bits_mask = np.uint16(2**bit - 1)
        for axis in axes:
            invert_mask = (axis >> bit & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    gray_code = np.concatenate(
        [(axes >> bit & 1).astype(np.uint8) for bit in reversed(range(bits))]
    )
    keys = np.ascontiguousarray(
        np.packbits(np.bitwise_xor.accumulate(gray_code), axis=0).T
    )
    return keys.view(f"S{keys.shape[1]}").ravel()


def _quantize_to_grid(points: np.ndarray) -> tuple[np.ndarray, int]:
    """Return each point's grid cell and the bits per coordinate. Quantile bins keep outliers from skewing the grid."""
    bits = min(max(_KEY_BITS // max(points.shape[1], 1), 2), 12)
    bin_edges = np.sort(points, axis=0)[np.arange(1, 2**bits) * len(points) >> bits]
    cells = np.empty(points.shape, np.uint16)
    for axis in range(points.shape[1]):
        cells[:, axis] = np.searchsorted(bin_edges[:, axis], points[:, axis], "right")
    return cells, bits


def _nearest_among(
    points: np.ndarray, entries: np.ndarray, shortlist: np.ndarray
) -> np.ndarray:
    """Return the index of each point's nearest entry among those in ``shortlist``.

    The point's squared norm is constant across entries, so it is omitted from the comparison.
    """
    candidates = entries[shortlist]
    scores = np.einsum("pd,de->pe", points, np.ascontiguousarray(-2 * candidates.T))
    scores += (candidates**2).sum(axis=1, dtype=entries.dtype)
    return shortlist[scores.argmin(axis=1)]
