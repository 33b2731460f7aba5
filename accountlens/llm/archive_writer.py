"""Write pages as WARC records into ZIP packages (WACZ), deduplicating identical payloads."""

import hashlib
import json
import string
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, time
from itertools import chain
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import DEFAULT_AS_OF
from accountlens.llm.archive_reader import list_records, read_records
from accountlens.llm.batches import map_rows
from accountlens.llm.corpus import read_table, text_or_empty
from accountlens.llm.warc_records import (
    base32_digest,
    encode_record,
    build_html_response,
)
from accountlens.operators.bloom import definite_non_matches, might_match
from accountlens.operators.joins import lookup_join
from accountlens.operators.unions import union_all
from accountlens.sources.jvm import qualify_path
from accountlens.sources.scratch import intermediates, materialize
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Folder

DEFAULT_CAPTURE_TIME = datetime.combine(DEFAULT_AS_OF, time())

# A task rolls over to a new package at either limit. Only one package's index is held in memory.
MAX_PACKAGE_BYTES = 1 << 30
PACKAGE_RECORDS = 100_000

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_WARC_NAME = "data.warc.gz"
_URI_SAFE_CHARS = string.punctuation.translate(str.maketrans("", "", '<>"'))


def write_archives(
    pages: DataFrame,
    target: Target = None,
    captured_at: datetime = DEFAULT_CAPTURE_TIME,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write one record per (page_id, url, html) row and return the packages with record counts.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    ID is written as a response and the rest as revisits. Rows that tie for the largest ID, or whose
    IDs are all null, are all responses. Null HTML is treated as empty, a missing URL becomes
    ``urn:page:<id>``, and invalid URI characters are percent-encoded. ``captured_at`` is in UTC.
    Pages are never truncated, and empty input produces no packages.

    The result is saved as the ``packages`` table in ``target`` and is the sole source of truth for
    the archive's contents. Each task attempt writes to unique file names, so a lost executor leaves
    at most an orphaned file. Use :func:`find_orphaned_packages` to find those files and packages
    from earlier runs.
    """
    store = TableStore(pages.sparkSession, target)
    folder = _to_arrow_uri(qualify_path(store.spark, store.path("files")))
    captures = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    # SHA-1 is vulnerable to collision attacks, so deduplicate on SHA-256.
    captures = captures.withColumn("content", F.unhex(F.sha2("payload", 256)))

    with intermediates(store.spark) as materializer:
        originals = materializer(
            captures.where(F.length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(
                F.max(F.struct("page_id", "url")).alias("original"),
                F.count("*").alias("copies"),
            )
            .where(F.col("copies") > 1)
        )
        original = F.col("original")
        is_response = original.isNull() | original.page_id.eqNullSafe(F.col("page_id"))
        non_duplicates = definite_non_matches(captures, originals, ["content"])
        candidates = lookup_join(
            might_match(captures, originals, ["content"]), originals, "content"
        )
        records = union_all([non_duplicates, candidates]).select(
            "page_id",
            "url",
            F.unhex(F.sha1("payload")).alias("sha1"),
            F.length("payload").alias("payload_bytes"),
            F.when(is_response, F.col("payload")).alias("payload"),
            F.when(~is_response, original).alias("original"),
        )
        packages = map_rows(
            records,
            lambda rows: _write_packages(rows, folder, captured_at),
            "package string, records long",
        )
        return store.replace("packages", packages)


def find_orphaned_packages(spark: SparkSession, target: Folder) -> DataFrame:
    """Return the path and size_bytes of packages in ``target`` missing from its ``packages`` table.

    Orphans come from earlier runs and failed tasks. Nothing is deleted, because a reader may still
    be using an older package list. Packages from a write in progress are also reported as orphans.
    """
    store = TableStore(spark, target)
    if not store.is_complete("packages"):
        raise ValueError(f"{store.folder} has no complete list of packages")
    if not store.exists("files"):
        return spark.createDataFrame([], "path string, size_bytes long")
    files = spark.read.format("binaryFile").load(
        store.path("files"), pathGlobFilter="*.wacz"
    )
    same_filename = F.substring_index("path", "/", -1) == F.substring_index(
        "package", "/", -1
    )
    orphans = files.join(store.read("packages"), same_filename, "anti")
    return orphans.select("path", F.col("length").alias("size_bytes"))


def archive_round_trip(
    spark: SparkSession, folder: Folder, target: Target = None
) -> DataFrame:
    """Archive all pages, read them back and return each record's metadata.

    Revisit records take their size and digest from the response they refer to.
    """
    packages = write_archives(read_table(spark, folder, "pages"), target)
    records = materialize(
        read_records(list_records(packages)).select(
            "page_id",
            "record_type",
            F.coalesce("refers_to", "record_id").alias("response_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            "payload_digest",
        )
    )
    is_response = F.col("record_type") == "response"
    responses = records.where(is_response)
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = records.where(~is_response).select(
        "page_id", "record_type", "response_id"
    )
    resolved = lookup_join(revisits, originals, "response_id")
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _to_arrow_uri(spark_path: str) -> str:
    return quote(spark_path, safe=":/@").replace("s3a:", "s3:", 1)


def _write_packages(
    rows: Iterator[dict], folder: str, captured_at: datetime
) -> Iterator[dict]:
    """Write a partition's rows to packages, rolling over whenever one is full."""
    for first_row in rows:
        file_system, path = FileSystem.from_uri(folder)
        file_system.create_dir(path)
        name = f"{uuid.uuid4().hex}.wacz"
        with file_system.open_output_stream(
            f"{path}/{name}", buffer_size=1 << 20
        ) as file:
            with zipfile.ZipFile(file, "w") as package:
                num_records = _write_package(
                    package, chain([first_row], rows), captured_at
                )
        yield {"package": f"{folder}/{name}", "records": num_records}


def _write_package(
    package: zipfile.ZipFile, rows: Iterator[dict], captured_at: datetime
) -> int:
    """Write records until the package is full, then write the index and manifest."""
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index: list[bytes] = []

    def iter_encoded_records() -> Iterator[bytes]:
        offset = 0
        for row in rows:
            headers = _build_warc_headers(row, warc_date)
            block = build_html_response(row["payload"] or b"", row["payload_bytes"])
            record = encode_record(headers, block)
            index.append(_build_cdxj_line(headers, timestamp, offset, len(record)))
            yield record
            offset += len(record)
            if offset >= MAX_PACKAGE_BYTES or len(index) >= PACKAGE_RECORDS:
                return

    resources = [
        _add_member(package, f"archive/{_WARC_NAME}", iter_encoded_records()),
        _add_member(package, "indexes/index.cdxj", sorted(index)),
    ]
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    _add_member(package, "datapackage.json", [json.dumps(manifest).encode()])
    return len(index)


def _add_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    """Write a ZIP member uncompressed to allow range reads, and return its manifest entry."""
    digest = hashlib.sha256()
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    name = path.rpartition("/")[2]
    size = package.getinfo(path).file_size
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _build_warc_headers(row: dict, warc_date: str) -> dict[str, object]:
    digest = base32_digest(row["sha1"])
    original = row["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(row, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _build_target_uri(row),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _build_record_id(original, digest, warc_date)
        headers["WARC-Refers-To-Target-URI"] = _build_target_uri(original)
        headers["WARC-Refers-To-Date"] = warc_date
    return headers


def _build_record_id(page: dict, digest: str, warc_date: str) -> str:
    """Build a deterministic ID so a revisit can reference a response written by another task."""
    capture_key = f"{page['page_id']} {page['url']} {digest} {warc_date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"


def _build_target_uri(page: dict) -> str:
    return quote(page["url"] or f"urn:page:{page['page_id']}", safe=_URI_SAFE_CHARS)


def _build_cdxj_line(headers: dict, timestamp: str, offset: int, length: int) -> bytes:
    """Build a CDXJ line with a SURT-style (reversed host) key so a site's pages sort together."""
    url = headers["WARC-Target-URI"]
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    entry = {
        "url": url,
        "mime": "warc/revisit" if headers["WARC-Type"] == "revisit" else "text/html",
        "status": "200",
        "digest": headers["WARC-Payload-Digest"],
        "filename": _WARC_NAME,
        "offset": offset,
        "length": length,
    }
    key = ",".join(reversed(host.split("."))) + ")/" + path
    return f"{key} {timestamp} {json.dumps(entry)}\n".encode()
