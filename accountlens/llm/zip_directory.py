"""Locate ZIP members by reading only the central directory, as specified in PKWARE's APPNOTE.

Files are accessed only through ``read_at`` and ``size``, which object stores serve with range
requests.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyarrow import NativeFile

STORED, DEFLATED = 0, 8
READ_BYTES = 1 << 20


class _RecordLayout(NamedTuple):
    """A record's signature and its ``struct`` format string, in which "x" skips a byte."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ValueError(
                f"damaged ZIP file: no record that starts with {self.signature!r}"
            )
        return struct.unpack_from(self.layout, data, offset)


_END = _RecordLayout(b"PK\x05\x06", "<4x6xHIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4x4xQ4x")
_ZIP64_END = _RecordLayout(b"PK\x06\x06", "<4x28xQQQ")
_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<4x4xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<4x22xHH")

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA = 1
_UTF8_FLAG = 1 << 11


class ZipMember(NamedTuple):
    """An archive entry: ``stored_size`` bytes following the local header at ``header_offset``."""

    name: str
    method: int
    stored_size: int
    header_offset: int


def read_directory(file: NativeFile) -> list[ZipMember]:
    """List a ZIP or ZIP64 file's members. Raises ``ValueError`` if it is invalid or truncated."""
    n_members, size, offset = _locate_directory(file)
    directory = file.read_at(size, offset)
    pos = 0
    members = []
    for _ in range(n_members):
        entry = _DIRECTORY_ENTRY.unpack(directory, pos)
        (
            flags,
            method,
            stored_size,
            uncompressed_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = entry
        pos += _DIRECTORY_ENTRY.size
        name = directory[pos : pos + name_len].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        extra = directory[pos + name_len : pos + name_len + extra_len]
        _, stored_size, header_offset = _apply_zip64_extra(
            (uncompressed_size, stored_size, header_offset), extra
        )
        members.append(ZipMember(name, method, stored_size, header_offset))
        pos += name_len + extra_len + comment_len
    return members


def data_offset(file: NativeFile, member: ZipMember) -> int:
    """Return a member's data offset. Its local header and directory entry may differ in length."""
    name_len, extra_len = _LOCAL_HEADER.unpack(
        file.read_at(_LOCAL_HEADER.size, member.header_offset)
    )
    return member.header_offset + _LOCAL_HEADER.size + name_len + extra_len


def read_member(file: NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream the content of a stored or deflated member in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} is compressed by unknown method {member.method}"
        )
    start = data_offset(file, member)
    end = start + member.stored_size
    chunks = (
        file.read_at(min(READ_BYTES, end - pos), pos)
        for pos in range(start, end, READ_BYTES)
    )
    return chunks if member.method == STORED else inflate(chunks, -zlib.MAX_WBITS)


def inflate(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams in the zlib format selected by ``wbits``."""
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits)


def _locate_directory(file: NativeFile) -> tuple[int, int, int]:
    """Return the member count and the central directory's size and offset."""
    tail_size = min(file.size(), _ZIP64_LOCATOR.size + _END.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)

    # The signature may also appear in the comment; the real record is followed only by its comment.
    pos = max(len(tail) - _END.size + len(_END.signature), 0)
    while (pos := tail.rfind(_END.signature, 0, pos)) >= 0:
        n_members, size, offset, comment_len = _END.unpack(tail, pos)
        if pos + _END.size + comment_len != len(tail):
            continue
        locator_pos = pos - _ZIP64_LOCATOR.size
        if locator_pos < 0 or not tail.startswith(
            _ZIP64_LOCATOR.signature, locator_pos
        ):
            return n_members, size, offset
        (zip64_end_offset,) = _ZIP64_LOCATOR.unpack(tail, locator_pos)
        return _ZIP64_END.unpack(file.read_at(_ZIP64_END.size, zip64_end_offset))
    raise ValueError("not a ZIP file: it has no end of central directory record")


def _apply_zip64_extra(fields: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Replace each overflowed 32-bit field with the next value from the ZIP64 extra field."""
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{fields.count(_ZIP64_SENTINEL)}Q", extra, 4)
            )
            return tuple(
                next(zip64_values) if field == _ZIP64_SENTINEL else field
                for field in fields
            )
        extra = extra[4 + size :]
    return fields
