"""Tokenize batches of texts into dictionary-encoded words without a Python object per word."""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# About a million words: enough to pre-aggregate common words and word pairs before a shuffle.
BLOCK_BYTES = 6 << 20

_ROW_BYTES = 8
_LOWER_ASCII = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())


class Texts(NamedTuple):
    """Texts in one contiguous buffer: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build the buffer from an Arrow column, which must not contain nulls."""
        offsets = np.append(
            0, np.cumsum(pc.binary_length(column).to_numpy(), dtype=np.int64)
        )
        return cls(
            b"".join(column.cast(pa.large_binary()).to_numpy(zero_copy_only=False)),
            offsets,
        )

    def mask(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``data`` that are in ``byte_values``."""
        table = bytes(byte in byte_values for byte in range(256))
        return np.frombuffer(self.data.translate(table), bool)


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words: word i is ``vocabulary[codes[i]]``, at offset ``starts[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray


def rebatch_by_text_size(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a partition's rows into batches with about ``block_bytes`` of ``text``."""
    pending, remaining_bytes = [], block_bytes
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
            )
            n_rows = min(cumulative_bytes.searchsorted(remaining_bytes) + 1, len(batch))
            pending.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], block_bytes
    if pending:
        yield pa.concat_batches(pending)
    pa.default_memory_pool().release_unused()


def split_words(texts: Texts, separators: bytes) -> TokenizedWords:
    """Split texts into words on the ASCII ``separators``, lowercasing ASCII letters."""
    in_word = ~texts.mask(separators)
    after_boundary = np.append(True, ~in_word)
    after_boundary[texts.offsets] = True
    is_start = in_word & after_boundary[:-1]

    word_bytes = texts.data.translate(_LOWER_ASCII, separators)
    word_offsets = np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    return TokenizedWords(encoded.dictionary, codes, np.flatnonzero(is_start))


def to_single_row_list(values: pa.Array | np.ndarray) -> pa.Array:
    """Wrap the values in a list column with a single row."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def factorize_tuples(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Assign integer codes, in sorted order, to the distinct tuples of nonnegative columns.

    Returns the position of one occurrence of each distinct tuple, and the code at each position.
    """
    keys, key_range = np.zeros(columns.shape[1], np.int64), 1
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if key_range * radix >= 1 << 63:
            keys, column = (
                np.unique(values, return_inverse=True)[1] for values in (keys, column)
            )
            key_range = radix = len(keys)
        keys, key_range = keys * radix + column, key_range * radix
    unique_keys, codes = np.unique(keys, return_inverse=True)
    positions = np.empty(len(unique_keys), np.int64)
    positions[codes] = np.arange(len(keys))
    return positions, codes
