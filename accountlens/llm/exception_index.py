"""Convert between byte and code-point offsets of UTF-8 text without decoding it."""

import numpy as np


class Utf8OffsetIndex:
    """An index of multibyte character positions and cumulative extra bytes in valid UTF-8.

    All other characters are one byte long, so converting an offset takes one binary search and one
    addition. The index is empty for ASCII text.
    """

    def __init__(self, utf8: bytes):
        data = np.frombuffer(utf8, np.uint8)
        self._byte_places = np.flatnonzero(data >= 0xC0)
        lead_bytes = data[self._byte_places]
        self._excess = np.append(
            0, np.cumsum(1 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0))
        )
        self._char_places = self._byte_places - self._excess[:-1]

    def __len__(self) -> int:
        return len(self._byte_places)

    def to_chars(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets, which must be on character boundaries, to code-point offsets."""
        return byte_offsets - self._excess[self._byte_places.searchsorted(byte_offsets)]

    def to_bytes(self, char_offsets: np.ndarray) -> np.ndarray:
        """Convert code-point offsets to byte offsets."""
        return char_offsets + self._excess[self._char_places.searchsorted(char_offsets)]
