"""Count pairs of frequency-ranked ids.

The pair matrix is split into square tiles. Ranking concentrates most pairs in a few dense tiles
near the origin, where a pair's cell is used directly as a ``bincount`` index. Dense counters would
waste memory on the remaining sparse tiles, so those pairs are counted by sorting their coordinates.
"""

from typing import NamedTuple

import numpy as np

from accountlens.llm.word_blocks import factorize_tuples

TILE_SIDE = 256
TILE_CELLS = TILE_SIDE * TILE_SIDE
# Minimum number of entries in a dense tile. This allocates at most eight counters per entry.
DENSE_TILE_THRESHOLD = TILE_CELLS // 8
# Only the first GRID_SIDE tiles along each axis are checked for density.
GRID_SIDE = 256


class PairCounts(NamedTuple):
    """Distinct pairs and their counts. ``slots`` maps each input pair to its index among them."""

    left: np.ndarray
    right: np.ndarray
    counts: np.ndarray
    slots: np.ndarray


def count_pairs(
    left: np.ndarray, right: np.ndarray, weights: np.ndarray | None = None
) -> PairCounts:
    """Sum the weights per distinct pair of nonnegative ids. Weights are positive, 1 by default."""
    weights = np.ones(len(left)) if weights is None else weights
    rows = left // TILE_SIDE
    columns = right // TILE_SIDE
    off_grid = GRID_SIDE * GRID_SIDE
    tiles = np.where(
        np.maximum(rows, columns) < GRID_SIDE, rows * GRID_SIDE + columns, off_grid
    )
    is_dense = np.bincount(tiles, minlength=off_grid + 1) >= DENSE_TILE_THRESHOLD
    is_dense[off_grid] = False

    dense_idx = np.flatnonzero(is_dense[tiles])
    sparse_idx = np.flatnonzero(~is_dense[tiles])
    dense = _count_dense(
        left[dense_idx],
        right[dense_idx],
        weights[dense_idx],
        tiles[dense_idx],
        is_dense,
    )
    sparse = _count_sparse(left[sparse_idx], right[sparse_idx], weights[sparse_idx])
    slots = np.empty(len(left), np.int64)
    slots[dense_idx], slots[sparse_idx] = dense.slots, sparse.slots + len(dense.counts)
    return PairCounts(*map(np.concatenate, zip(dense[:3], sparse[:3])), slots)


def _count_dense(
    left: np.ndarray,
    right: np.ndarray,
    weights: np.ndarray,
    tiles: np.ndarray,
    is_dense: np.ndarray,
) -> PairCounts:
    """Count the pairs in dense tiles, storing all tiles' counters in one contiguous array."""
    tile_offsets = (np.cumsum(is_dense) - 1) * TILE_CELLS
    cells = tile_offsets[tiles] + left % TILE_SIDE * TILE_SIDE + right % TILE_SIDE
    totals = np.bincount(cells, weights).astype(np.int64)
    nonzero = np.flatnonzero(totals)
    tile_rows, tile_columns = np.divmod(
        np.flatnonzero(is_dense)[nonzero // TILE_CELLS], GRID_SIDE
    )
    rows, columns = np.divmod(nonzero % TILE_CELLS, TILE_SIDE)
    slots = (np.cumsum(totals > 0) - 1)[cells]
    return PairCounts(
        tile_rows * TILE_SIDE + rows,
        tile_columns * TILE_SIDE + columns,
        totals[nonzero],
        slots,
    )


def _count_sparse(
    left: np.ndarray, right: np.ndarray, weights: np.ndarray
) -> PairCounts:
    positions, slots = factorize_tuples(np.stack([left, right]))
    counts = np.bincount(slots, weights).astype(np.int64)
    return PairCounts(left[positions], right[positions], counts, slots)
