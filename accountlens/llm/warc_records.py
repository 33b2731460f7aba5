"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
from collections.abc import Mapping
from typing import NamedTuple

GZIP_LEVEL = 1

_BLANK_LINE = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A record's header fields keyed by lowercase name, and its payload without HTTP headers."""

    fields: dict[str, str]
    payload: bytes


def base32_digest(sha1: bytes) -> str:
    """Encode a SHA-1 digest in the base32 format used by WARC, without the ``sha1:`` prefix."""
    return base64.b32encode(sha1).decode()


def payload_digest(payload: bytes) -> str:
    """Return the base32 SHA-1 digest of a payload."""
    return base32_digest(hashlib.sha1(payload).digest())


def build_html_response(payload: bytes, content_length: int) -> bytes:
    """Build an HTTP response. Revisit records have an empty payload but the original headers."""
    headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    return f"{headers}{content_length}".encode() + _BLANK_LINE + payload


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a content block as a gzipped record, omitting fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, GZIP_LEVEL, mtime=0
    )


def decode_record(data: bytes) -> WarcRecord:
    """Parse one record, optionally gzipped. Raises ``ValueError`` if it is invalid or truncated."""
    if data.startswith(b"\x1f\x8b"):
        data = gzip.decompress(data)
    header, _, body = data.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    split_lines = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in split_lines}
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdigit()
    ):
        raise ValueError("no WARC record starts here")
    length = int(fields["content-length"])
    if len(body) < length:
        raise ValueError("the WARC record is cut off")
    block = body[:length]
    is_http = fields.get("content-type", "").startswith("application/http")
    return WarcRecord(fields, block.partition(_BLANK_LINE)[2] if is_http else block)
