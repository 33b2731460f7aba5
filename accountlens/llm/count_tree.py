"""An R-tree over count vectors that generates candidate pairs for set similarity search.

Elements are hashed into buckets, and each set is represented by its vector of bucket counts. The
sum of two vectors' element-wise minima is an upper bound on the sets' overlap. The same sum against
a bounding box's upper corner bounds the overlap with every set in it, which prunes whole subtrees.
"""

from fractions import Fraction

import numpy as np

LEAF_SIZE = 16
FAN_OUT = 4
MIN_GROUPS = 16
MAX_GROUPS = 1024


def build_count_vectors(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one count vector per set from the concatenated element hashes in ``hashes``.

    The bound is only tight for small buckets, so the bucket count scales with the mean set size.
    """
    n_buckets = int(np.clip(sizes.mean() // 2, MIN_GROUPS, MAX_GROUPS))
    flat_indices = (
        np.repeat(np.arange(len(sizes)) * n_buckets, sizes) + hashes % n_buckets
    )
    return (
        np.bincount(flat_indices, minlength=len(sizes) * n_buckets)
        .reshape(-1, n_buckets)
        .astype(np.int32)
    )


def packed_vector(hashes: np.ndarray) -> bytes:
    """Serialize a set's count vector, using a power-of-two bucket count.

    The result rarely takes more than one byte per element.
    """
    n_buckets = _packed_group_count(len(hashes))
    counts = np.bincount(hashes.view(np.int64) % n_buckets, minlength=n_buckets)
    return counts.astype(np.min_scalar_type(counts.max())).tobytes()


def unpack_count_vectors(packed: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """Deserialize count vectors, reducing each to the bucket count of the smallest set."""
    vectors = np.empty((len(sizes), _packed_group_count(sizes.min())), np.int32)
    for vector, buffer, size in zip(vectors, packed, sizes):
        counts = np.frombuffer(buffer, f"u{len(buffer) // _packed_group_count(size)}")
        vector[:] = counts.reshape(-1, len(vector)).sum(axis=0)
    return vectors


def _packed_group_count(size: int) -> int:
    return min(max(1 << int(size).bit_length() >> 1, MIN_GROUPS), MAX_GROUPS)


def reaches(
    overlap: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether pairs with the given overlap and total size meet the Jaccard ``threshold``."""
    return (
        overlap * threshold.denominator >= (size_sums - overlap) * threshold.numerator
    )


class CountVectorRTree:
    """A bulk-loaded R-tree over selected rows of ``vectors``, split on the highest-variance axis."""

    def __init__(self, vectors: np.ndarray, row_indices: np.ndarray):
        self._rows = row_indices
        self._points = vectors[row_indices]
        self._sizes = self._points.sum(axis=1)
        self._corner = self._points.max(axis=0)
        self._children = []
        if len(row_indices) > LEAF_SIZE:
            axis = self._points.var(axis=0).argmax()
            partitions = np.array_split(
                row_indices[self._points[:, axis].argsort()], FAN_OUT
            )
            self._children = [
                CountVectorRTree(vectors, partition) for partition in partitions
            ]

    def candidates(
        self, vectors: np.ndarray, probes: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return a boolean [probe, row] matrix of the pairs not pruned by the overlap bound."""
        candidate_mask = np.zeros((len(vectors), len(vectors)), bool)
        self._search(vectors, probes, threshold, candidate_mask)
        return candidate_mask

    def _search(
        self,
        vectors: np.ndarray,
        probes: np.ndarray,
        threshold: Fraction,
        candidate_mask: np.ndarray,
    ) -> None:
        probe_vectors = vectors[probes]
        sizes = probe_vectors.sum(axis=1)
        node_bound = np.minimum(
            np.minimum(probe_vectors, self._corner).sum(axis=1), self._sizes.max()
        )
        may_match = reaches(
            node_bound, sizes + np.maximum(node_bound, self._sizes.min()), threshold
        )
        if not may_match.any():
            return
        for child in self._children:
            child._search(vectors, probes[may_match], threshold, candidate_mask)
        if not self._children:
            pair_bounds = np.minimum(probe_vectors[may_match, None], self._points).sum(
                axis=2
            )
            size_sums = sizes[may_match, None] + self._sizes
            candidate_mask[np.ix_(probes[may_match], self._rows)] = reaches(
                pair_bounds, size_sums, threshold
            )
