"""Content-defined chunking of text using a Gear rolling hash.

The hash is sampled at the start of every word, and a chunk boundary is placed at the minimum of
each sliding window of ``max_words`` samples (winnowing). Boundaries depend only on nearby bytes, so
an insertion shifts only adjacent ones. Unlike testing the hash against a mask, this also bounds the
chunk size, which guarantees that two texts with a long common passage share chunks.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

# Rolling window size: a byte is shifted out after as many steps as the hash has bits.
HASH_BYTES = 16
# Maximum number of words that fit in the rolling window.
HASH_WORDS = HASH_BYTES // 2

GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([byte])) >> 48 for byte in range(256)], np.uint16
)


class Chunks(NamedTuple):
    """The byte offsets, word counts and digests of a text's chunks, in order."""

    start: np.ndarray
    end: np.ndarray
    words: np.ndarray
    digest: np.ndarray


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at each byte using recursive doubling."""
    hashes = GEAR_TABLE.take(data)
    stride = 1
    while stride < HASH_BYTES:
        hashes[stride:] += hashes[:-stride] << stride
        stride *= 2
    return hashes


def find_word_offsets(text: bytes) -> np.ndarray:
    """Return the start offset of each word, followed by the end offset of the text."""
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    return np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text)).astype(
        np.int32
    )


def hash_byte_ranges(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the 64-bit digest of each byte range in the text."""
    ranges = zip(starts.tolist(), ends.tolist())
    digests = np.array(
        [xxh3_64_intdigest(text[start:end]) for start, end in ranges], np.uint64
    )
    return digests.view(np.int64)


def chunk_text(text: bytes, max_words: int, overlap: int = 0) -> Chunks:
    """Split text into chunks of 1 to ``max_words`` words, each including trailing whitespace.

    A chunk's digest also covers the next ``overlap`` words, up to the end of the text.
    """
    offsets = find_word_offsets(text)
    is_boundary = np.zeros(len(offsets), bool)
    is_boundary[[0, -1]] = True
    if len(offsets) - 1 > max_words:
        hashes = compute_gear_hashes(np.frombuffer(text, np.uint8))[offsets[1:-1] - 1]
        min_indices = sliding_window_view(hashes, max_words).argmin(axis=1)
        is_boundary[min_indices + np.arange(1, len(min_indices) + 1)] = True

    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    starts = offsets[boundaries[:-1]]
    ends = offsets[boundaries[1:]]
    digest_ends = offsets.take(boundaries[1:] + overlap, mode="clip")
    return Chunks(
        starts, ends, np.diff(boundaries), hash_byte_ranges(text, starts, digest_ends)
    )
