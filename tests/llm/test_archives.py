"""Test WACZ archive round trips, compatibility with zipfile, and selective record reads."""

import base64
import gzip
import hashlib
import io
import json
import random
import zipfile
from collections import Counter
from http.client import parse_headers

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from accountlens.llm import archive_writer
from accountlens.llm.archive_reader import list_records, read_records
from accountlens.llm.warc_records import decode_record, encode_record, payload_digest
from accountlens.llm.zip_directory import read_directory, read_member
from tests.llm.corpora import random_text, count_rows

MEMBERS = {"a.txt": b"stored " * 50, "földer/b.txt": b"deflated " * 500, "empty": b""}


def make_zip(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for i, (name, content) in enumerate(members.items()):
            archive.writestr(name, content, zipfile.ZIP_DEFLATED if i % 2 else None)
    return buffer.getvalue()


def write_third_party_package(spark, output_dir, records):
    """Write a package as third-party tools do: a plain ZIP with a multi-member gzip index."""
    index = [gzip.compress(b"!meta 0 {}\n")]
    offset = 0
    for i, record in enumerate(records):
        entry = {
            "url": f"u{i}",
            "filename": "x.warc",
            "offset": f"{offset}",
            "length": len(record),
        }
        index.append(gzip.compress(f"key 2020 {json.dumps(entry)}\n".encode()))
        offset += len(record)
    members = {
        "archive/x.warc": b"".join(records),
        "indexes/index.cdx.gz": b"".join(index),
    }
    (output_dir / "foreign.wacz").write_bytes(make_zip(members))
    return spark.createDataFrame(
        [(str(output_dir / "foreign.wacz"),)] * 2 + [(None,)], "package string"
    )


def read_records_with_stdlib(path):
    """Yield each record's header and payload, reading sequentially without the index."""
    with zipfile.ZipFile(path) as package:
        stream = io.BytesIO(gzip.decompress(package.read("archive/data.warc.gz")))
    while version := stream.readline():
        header = parse_headers(stream)
        block = stream.read(int(header["Content-Length"]))
        assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
        yield header, block.partition(b"\r\n\r\n")[2]


@pytest.mark.parametrize("zip64", [False, True])
@pytest.mark.parametrize(
    "comment", [b"", b"PK\x05\x06 only looks like the closing record"]
)
def test_reads_zip_and_zip64_members(monkeypatch, zip64, comment):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    data = make_zip(MEMBERS, comment)
    assert (b"PK\x06\x06" in data) == zip64
    file = pa.BufferReader(data)
    assert {
        m.name: b"".join(read_member(file, m)) for m in read_directory(file)
    } == MEMBERS


@pytest.mark.parametrize(
    "data", [b"", b"plain text", make_zip(MEMBERS)[:-5], make_zip(MEMBERS)[9:]]
)
def test_rejects_corrupt_zip_files(data):
    with pytest.raises(ValueError, match="ZIP"):
        read_directory(pa.BufferReader(data))


def test_rejects_truncated_record():
    record = gzip.decompress(encode_record({"WARC-Type": "resource"}, b"twelve bytes"))
    assert decode_record(record).payload == b"twelve bytes"
    with pytest.raises(ValueError, match="cut off"):
        decode_record(record[:-8])


def test_reads_only_selected_records_and_verifies_digests(spark, tmp_path):
    fields = {
        "WARC-Type": "resource",
        "WARC-Payload-Digest": f"sha1:{payload_digest(b'sound')}",
    }
    # The second record is corrupted on purpose.
    records = [
        gzip.decompress(encode_record(fields, payload))
        for payload in (b"sound", b"s0und")
    ]
    locations_df = list_records(write_third_party_package(spark, tmp_path, records))
    (record,) = read_records(locations_df.where("url = 'u0'")).collect()
    assert (record.payload, record.page_id) == (b"sound", None)
    with pytest.raises(PythonException, match="fails its digest"):
        read_records(locations_df).collect()


def test_payloads_round_trip_through_valid_packages(make_pages, monkeypatch, tmp_path):
    monkeypatch.setattr(archive_writer, "PACKAGE_RECORDS", 4)
    htmls = [
        "é😀\x00",
        "\r\n\r\nWARC/1.1\r\n\r\n",
        random_text(0, 500_000),
        *map(str, range(30)),
    ]
    pages = [(n, f"http://example.org/{n}", html) for n, html in enumerate(htmls)]
    packages_df = archive_writer.write_archives(
        make_pages(pages), tmp_path / "my 100% archive"
    )
    records_df = read_records(list_records(packages_df))
    expected = [(page_id, url, html.encode()) for page_id, url, html in pages]
    assert count_rows(records_df, "page_id", "url", "payload") == Counter(expected)

    files = list(tmp_path.rglob("*.wacz"))
    assert len(files) == packages_df.count() >= len(pages) / 4
    for package in map(zipfile.ZipFile, files):
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
            assert resource["hash"] == f"sha256:{digest}"


def test_round_trip_handles_edge_case_rows(spark, make_pages, tmp_path):
    # Each case is (page, id of the response its revisit record must refer to, or None).
    cases = [
        ((1, None, None), 2),
        ((2, "http://example.org/a b\r\nWARC-Type: revisit", ""), None),
        ((None, "u", "copy"), 9),
        ((9, "u", "copy"), None),
        ((9, "u", "copy"), None),
        ((None, "u", "nameless"), None),
        *(((-n, f"u{n}", "copy"), 9) for n in range(1, 200)),
    ]
    make_pages([page for page, _ in cases]).write.parquet(str(tmp_path / "pages"))
    expected = [
        (
            id_,
            len(data),
            payload_digest(data),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for (id_, _, html), refers_to in cases
        for data in [(html or "").encode()]
    ]
    result = archive_writer.archive_round_trip(spark, tmp_path)
    assert count_rows(result, *result.columns) == Counter(expected)


def test_files_and_result_match_brute_force_with_skewed_payloads(
    spark, make_pages, tmp_path
):
    rng = random.Random(5)
    htmls = {
        n: random_text("hot" if n % 3 == 0 else rng.randrange(150), 30) + "é"
        for n in range(600)
    }
    make_pages([(n, f"u{n}", html) for n, html in htmls.items()]).write.parquet(
        f"{tmp_path}/pages"
    )
    result = archive_writer.archive_round_trip(
        spark, tmp_path, tmp_path / "archive"
    ).collect()
    stored = {
        int(header["Page-ID"]): (header, payload)
        for path in tmp_path.rglob("*.wacz")
        for header, payload in read_records_with_stdlib(path)
    }

    expected = []
    for page_id, html in htmls.items():
        data = html.encode()
        max_id = max(n for n in htmls if htmls[n] == html)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        header, payload = stored[page_id]
        assert header["WARC-Payload-Digest"] == f"sha1:{digest}"
        if page_id == max_id:
            assert payload == data
            expected.append((page_id, len(data), digest, "response", None))
        else:
            assert (payload, header["WARC-Refers-To"]) == (
                b"",
                stored[max_id][0]["WARC-Record-ID"],
            )
            expected.append((page_id, len(data), digest, "revisit", max_id))
    assert sorted(map(tuple, result)) == expected


def test_reports_orphaned_packages_without_deleting_them(spark, make_pages, tmp_path):
    with pytest.raises(ValueError, match="no complete list"):
        archive_writer.find_orphaned_packages(spark, tmp_path)
    pages_df = make_pages([(n, "u", str(n)) for n in range(5)])
    archive_writer.write_archives(pages_df, tmp_path)
    orphans = {f"file:{path}": path.stat().st_size for path in tmp_path.rglob("*.wacz")}
    archive_writer.write_archives(pages_df, tmp_path)
    assert (
        orphans
        and dict(archive_writer.find_orphaned_packages(spark, tmp_path).collect())
        == orphans
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(make_pages):
    pages_df = make_pages(
        [(n, "u", html) for n, html in enumerate(["abc", "abc", "abcd", "abcd"])]
    )
    records_df = read_records(
        list_records(archive_writer.write_archives(pages_df, min_revisit_bytes=4))
    )
    assert count_rows(records_df.where("record_type = 'revisit'"), "page_id") == {
        (2,): 1
    }


def test_empty_table(make_pages):
    assert (
        read_records(
            list_records(archive_writer.write_archives(make_pages([])))
        ).collect()
        == []
    )
