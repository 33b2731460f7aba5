"""Read WARC records from ZIP packages (WACZ) without extracting them.

Reading has two steps. ``list_records`` reads only each package's central directory and indexes to
locate every record. ``read_records`` fetches those byte ranges. Filter the locations in between,
for example by URL, to read only the selected records. Large packages are split across many tasks.
"""

import json
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from posixpath import basename

from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.llm.batches import map_rows
from accountlens.llm.warc_records import decode_record, payload_digest
from accountlens.llm.zip_directory import (
    STORED,
    data_offset,
    inflate,
    read_directory,
    read_member,
)

# Records that start in the same byte window of a package are read by one task, in offset order.
READ_WINDOW_BYTES = 1 << 20

_LOCATION_SCHEMA = "package string, offset long, length long, url string"
_RECORD_SCHEMA = """record_id string, record_type string, url string, page_id long, refers_to string,
    payload_digest string, payload binary, package string, offset long"""
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def list_records(packages: DataFrame) -> DataFrame:
    """List the package, absolute offset, length and URL of every record in each ``package``.

    A package is an absolute path or a URI that Arrow can open. Packages are deduplicated and nulls
    are dropped. A corrupt package fails the job instead of silently returning partial results.
    """
    distinct_packages = _repartition_by(
        packages.select("package").dropna(), "package"
    ).distinct()
    return map_rows(distinct_packages, _iter_record_locations, _LOCATION_SCHEMA)


def read_records(locations: DataFrame) -> DataFrame:
    """Read the main header fields and payload of each record returned by ``list_records``.

    A response's ``payload_digest`` is computed from the bytes read and must match the record's
    declared SHA-1 digest, if any. A revisit has an empty payload, its declared digest, and the
    original record's ID in ``refers_to``. ``page_id`` is null in archives written by other tools.
    """
    window_id = F.floor(F.col("offset") / READ_WINDOW_BYTES)
    ranges = _repartition_by(
        locations.select("package", "offset", "length"), "package", window_id
    )
    return map_rows(
        ranges.sortWithinPartitions("package", "offset"), _iter_records, _RECORD_SCHEMA
    )


def _repartition_by(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition with an explicit count so AQE does not coalesce these small but costly rows."""
    spark = rows.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def _open(package: str) -> NativeFile:
    file_system, path = FileSystem.from_uri(package)
    return file_system.open_input_file(path)


def _iter_record_locations(rows: Iterator[dict]) -> Iterator[dict]:
    for package in map(itemgetter("package"), rows):
        with _open(package) as file:
            for offset, length, url in _iter_indexed_ranges(file):
                yield {
                    "package": package,
                    "offset": offset,
                    "length": length,
                    "url": url,
                }


def _iter_indexed_ranges(file: NativeFile) -> Iterator[tuple[int, int, str | None]]:
    """Yield CDXJ index entries, converting WARC-relative offsets to absolute package offsets."""
    members = read_directory(file)
    warc_ranges = {
        basename(member.name): (data_offset(file, member), member.stored_size)
        for member in members
        if member.name.startswith("archive/") and member.method == STORED
    }
    suffixes = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
    indexes = [
        m
        for m in members
        if m.name.startswith("indexes/") and m.name.endswith(suffixes)
    ]
    if not indexes:
        raise ValueError("the package has no index")

    for index in indexes:
        chunks = read_member(file, index)
        for line in _iter_lines(
            inflate(chunks, _GZIP_WBITS) if index.name.endswith(".gz") else chunks
        ):
            if line.startswith(b"!") or not line.strip():
                continue
            entry = json.loads(line.split(b" ", 2)[2])
            if entry["filename"] not in warc_ranges:
                raise ValueError(
                    f"{entry['filename']} is missing, or not stored uncompressed"
                )
            start, size = warc_ranges[entry["filename"]]
            offset = int(entry["offset"])
            length = int(entry["length"])
            if not 0 <= offset <= offset + length <= size:
                raise ValueError(f"the index points outside {entry['filename']}")
            yield start + offset, length, entry.get("url")


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _iter_records(rows: Iterator[dict]) -> Iterator[dict]:
    for package, ranges in groupby(rows, itemgetter("package")):
        with _open(package) as file:
            for _, window_ranges in groupby(
                ranges, lambda row: row["offset"] // READ_WINDOW_BYTES
            ):
                for offset, data in _fetch_ranges(file, list(window_ranges)):
                    yield {**_parse_record(data), "package": package, "offset": offset}


def _fetch_ranges(file: NativeFile, ranges: list[dict]) -> Iterator[tuple[int, bytes]]:
    """Coalesce nearby byte ranges into a single read request."""
    start = ranges[0]["offset"]
    data = file.read_at(
        max(row["offset"] + row["length"] for row in ranges) - start, start
    )
    for row in ranges:
        yield row["offset"], data[
            row["offset"] - start : row["offset"] - start + row["length"]
        ]


def _parse_record(data: bytes) -> dict:
    headers, payload = decode_record(data)
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if headers.get("warc-type") != "revisit":
        expected = digest.upper()
        digest = payload_digest(payload)
        if algorithm == "sha1" and len(expected) == len(digest) and expected != digest:
            raise ValueError(
                f"the payload of {headers.get('warc-record-id')} fails its digest"
            )
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
        "refers_to": headers.get("warc-refers-to"),
        "payload_digest": digest or None,
        "payload": payload,
    }
