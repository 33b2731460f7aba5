"""Store one shard of an n-gram model as an Elias-Fano trie (Pibiri and Venturini, 2017).

A *path* is a sequence of ``order`` consecutive token ids; path arrays have one row per depth. Level
k of the trie holds the sorted distinct path prefixes of length k + 1:

- ``pointers`` holds the offset of each parent node's first child, so it is non-decreasing;
- ``words`` holds each node's last token id plus a cumulative base offset for its context. It is
  also non-decreasing, so a successor search relative to that base finds a word within its context;
- ``probabilities`` and ``backoffs`` are bit-packed codes, quantised on a log scale.

The first level stores exact counts instead of probabilities.
"""

import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from accountlens.llm.elias_fano import EliasFano, PackedInts

# Ids below this limit are ranks of frequent words. All other ids are hashes.
SHORT_ID_LIMIT = 1 << 18

CODE_BITS = 10
STEPS_PER_DECADE = 64

# Dequantisation lookup tables. Code 0 marks an unseen n-gram: its probability is 0 and its backoff
# weight is 1, so as a context it backs off entirely to the shorter context.
_CODEBOOK = 10.0 ** (-np.arange((1 << CODE_BITS) - 1) / STEPS_PER_DECADE)
PROBABILITIES = np.append(0.0, _CODEBOOK)
BACKOFFS = np.append(1.0, _CODEBOOK)


class TrieLevel(NamedTuple):
    """For each node in a level, the index of its first sorted path and of its parent node."""

    starts: np.ndarray
    parents: np.ndarray


def quantise(values: np.ndarray) -> np.ndarray:
    """Quantise values in (0, 1] to log-scale codes, with a relative error within 2%."""
    steps = np.rint(-np.log10(values) * STEPS_PER_DECADE).astype(np.int64)
    return np.minimum(steps + 1, (1 << CODE_BITS) - 1)


def remap_to_local_ids(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Remap hashed ids to consecutive ids starting at ``SHORT_ID_LIMIT``, preserving their order.

    Returns the remapped paths and the sorted distinct hashes.
    """
    is_hashed = paths >= SHORT_ID_LIMIT
    hashes, inverse = np.unique(paths[is_hashed], return_inverse=True)
    local_paths = paths.copy()
    local_paths[is_hashed] = SHORT_ID_LIMIT + inverse
    return local_paths, hashes


def iter_trie_levels(paths: np.ndarray) -> Iterator[TrieLevel]:
    """Yield the trie levels for sorted distinct paths, starting with the unigram level."""
    is_new_prefix = np.zeros(paths.shape[1], bool)
    nodes = np.zeros(paths.shape[1], np.int64)
    for ids in paths:
        is_new_prefix |= np.diff(ids, prepend=-1) != 0
        starts = np.flatnonzero(is_new_prefix)
        yield TrieLevel(starts, nodes[starts])
        nodes = np.cumsum(is_new_prefix) - 1


def encode_trie(paths: np.ndarray, values: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Encode sorted distinct paths and their values as trie arrays.

    ``values`` starts with the first level's counts, then alternates between one level's backoff
    codes and the next level's probability codes.
    """
    local_paths, hashes = remap_to_local_ids(paths)
    arrays, n_contexts = [EliasFano.encode(hashes)], 1
    for ids, level in zip(local_paths, iter_trie_levels(local_paths)):
        words = ids[level.starts]
        pointers = np.append(
            0, np.cumsum(np.bincount(level.parents, minlength=n_contexts))
        )
        bases = np.append(0, np.cumsum(words[pointers[1:-1] - 1] + 1))
        arrays += [
            EliasFano.encode(pointers),
            EliasFano.encode(bases[level.parents] + words),
        ]
        n_contexts = len(words)
    counts, *codes = values
    arrays.append(EliasFano.encode(np.append(0, np.cumsum(counts))))
    return arrays + [PackedInts.encode(column, CODE_BITS) for column in codes]


class NgramTrie:
    """Queries the arrays produced by :func:`encode_trie` without decompressing them."""

    def __init__(self, arrays: Sequence[np.ndarray], order: int):
        self._hashes, *levels, self._running_counts = map(
            EliasFano, arrays[: 2 * order + 2]
        )
        self._pointers = levels[::2]
        self._words = levels[1::2]
        self._codes = list(map(PackedInts, arrays[2 * order + 2 :]))

    def values_along(self, paths: np.ndarray) -> np.ndarray:
        """Look up the node values along each path, in the order passed to :func:`encode_trie`.

        Nodes missing from the trie get 0. Adjacent paths with a common prefix share their lookups.
        """
        values = np.zeros((2 * len(paths) - 1, paths.shape[1]), np.int64)
        nodes = np.zeros(1, np.int64)
        for depth, level in enumerate(iter_trie_levels(paths)):
            ids = self._local_ids(paths[depth, level.starts])
            nodes = self._successors(depth, nodes, level.parents, ids)
            is_found = nodes >= 0
            run_lengths = np.diff(level.starts, append=paths.shape[1])
            for row in range(2 * depth, min(2 * depth + 2, len(values))):
                node_values = np.zeros(len(nodes), np.int64)
                node_values[is_found] = self._values(row, nodes[is_found])
                values[row] = node_values.repeat(run_lengths)
        return values

    def _local_ids(self, ids: np.ndarray) -> np.ndarray:
        hashed_positions = np.flatnonzero(ids >= SHORT_ID_LIMIT)
        hash_indices, is_found = self._hashes.successor(ids[hashed_positions])
        local_ids = ids.copy()
        local_ids[hashed_positions] = np.where(
            is_found, SHORT_ID_LIMIT + hash_indices, -1
        )
        return local_ids

    def _successors(
        self, depth: int, contexts: np.ndarray, parents: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Find the child of ``contexts[parent]`` for each id. -1 means missing in input and output."""
        pointers = self._pointers[depth]
        words = self._words[depth]
        start = pointers[np.maximum(contexts, 0)]
        end = pointers[contexts + 1]
        bases = np.zeros(len(contexts), np.int64)
        bases[start > 0] = words[start[start > 0] - 1] + 1
        indices, is_match = words.successor(bases[parents] + np.maximum(ids, 0))
        return np.where(is_match & (indices < end[parents]) & (ids >= 0), indices, -1)

    def _values(self, row: int, nodes: np.ndarray) -> np.ndarray:
        if row == 0:
            return self._running_counts[nodes + 1] - self._running_counts[nodes]
        return self._codes[row - 1][nodes]


def write_arrays(uri: str, arrays: Sequence[np.ndarray]) -> None:
    """Atomically write arrays of 64-bit values to a single file."""
    file_system, path = _resolve_filesystem(uri)
    file_system.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as file:
        for array in (np.array([len(arrays), *map(len, arrays)]), *arrays):
            file.write(array.tobytes())
    file_system.move(temp_path, path)


def mmap_arrays(uri: str) -> list[np.ndarray]:
    """Load stored arrays as uint64. Local files are memory-mapped; remote files are read in full."""
    file_system, path = _resolve_filesystem(uri)
    is_local = isinstance(file_system, LocalFileSystem)
    with pa.memory_map(path) if is_local else file_system.open_input_file(path) as file:
        data = np.frombuffer(file.read_buffer(), np.uint64)
    header_length = int(data[0]) + 1
    return np.split(
        data[header_length:], np.cumsum(data[1 : header_length - 1], dtype=np.int64)
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path for PyArrow. Spark paths are not URL-encoded and use ``s3a:`` for S3."""
    return FileSystem.from_uri(quote(uri, ":/@").replace("s3a:", "s3:", 1))
