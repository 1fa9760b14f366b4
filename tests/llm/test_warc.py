"""WARC archives are valid, deduplicate payloads and round-trip exactly. All pages are synthetic."""

from __future__ import annotations

import gzip
import random
import zlib
from datetime import UTC, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from millwright.llm import queries, warc_files
from millwright.llm.warc import archive_pages, deduplicate_archives, read_archives
from tests.llm.brute_force import sha256
from tests.llm.corpora import assert_rows_equal, read_sample_rows

SHARED_HTML = "é" * 50
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00" * 5
# (page, page ID its revisit record should refer to, or None if it is stored as a response)
PAGES = [
    ((7, "http://a.example/7", SHARED_HTML), 3),
    ((3, "http://a.example/3", SHARED_HTML), None),
    ((3, "http://a.example/3", SHARED_HTML), None),
    ((9, None, SHARED_HTML), 3),
    ((9, None, SHARED_HTML), 3),
    ((9, None, "x" * 200), None),
    ((None, "http://a.example/anonymous", SHARED_HTML), 3),
    ((10, "http://a.example/a b\r\nWARC-Type: revisit", "s" * 99), None),
    ((11, "http://a.example/11", "s" * 99), None),
    ((12, "http://a.example/12", None), None),
    ((13, "", ""), None),
    ((14, "http://a.example/14", WARC_LIKE_PAYLOAD), -1),
    ((-1, "http://ü.example/", WARC_LIKE_PAYLOAD), None),
]


def make_pages_df(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)


def read_gzip_members(archive_dir):
    for path in archive_dir.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def build_resource_records(payloads, compress=gzip.compress):
    header = (
        b"WARC/1.1\r\nWARC-Type: resource\r\nPage-ID: %d\r\nContent-Length: %d\r\n\r\n"
    )
    records = [
        header % (n, len(payload)) + payload + b"\r\n\r\n"
        for n, payload in enumerate(payloads)
    ]
    return b"".join(map(compress, records))


def build_external_record(record_type, page_id, *fields, payload=b""):
    lines = ["WARC/1.0", f"WARC-Type: {record_type}", f"Page-ID: {page_id}", *fields]
    header = "\r\n".join([*lines, f"Content-Length: {len(payload)}"])
    return b"%b\r\n\r\n%b\r\n\r\n" % (header.encode(), payload)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "archives"
    conflicting_columns = {
        name: lit("other") for name in ("payload", "date", "record_id", "seniority")
    }
    archive_pages(
        make_pages_df(spark, [page for page, _ in PAGES]).withColumns(
            conflicting_columns
        ),
        str(archive_dir),
    )
    return archive_dir


def test_pages_round_trip_with_full_payloads(spark, archive):
    result_df = read_archives(spark, str(archive)).selectExpr(
        "page_id",
        "string(payload)",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    expected = [
        (
            page_id,
            text,
            len(text.encode()),
            sha256(text),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for (page_id, _, html), refers_to in PAGES
        for text in [html or ""]
    ]
    assert_rows_equal(result_df, expected)


def test_each_record_is_a_separate_gzip_member(archive):
    records = list(read_gzip_members(archive))
    assert len(records) == len(PAGES)
    assert sum(SHARED_HTML.encode() in record for record in records) == 2
    for record in records:
        header, block = record.split(b"\r\n\r\n", 1)
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))


def test_revisit_references_original_response_record(spark, archive):
    records = read_archives(spark, str(archive), payloads=False).collect()
    records_by_id = {record.record_id: record for record in records}
    for revisit in (record for record in records if record.record_type == "revisit"):
        response = records_by_id[revisit.refers_to_record]
        assert (response.page_id, response.url) == (
            revisit.refers_to,
            revisit.refers_to_url,
        )


def test_existing_output_directory_is_not_overwritten(spark, archive):
    with pytest.raises(AnalysisException, match="already exists"):
        archive_pages(make_pages_df(spark, []), str(archive))


@pytest.mark.parametrize(
    "rows", [[], [(1, "http://a.test/", "x" * 2**24)]], ids=["none", "huge"]
)
def test_archives_empty_input_and_large_page(spark, tmp_path, rows):
    archive_pages(make_pages_df(spark, rows), str(tmp_path / "out"))
    result_df = read_archives(spark, str(tmp_path / "out"), payloads=False)
    assert_rows_equal(
        result_df.select("payload_digest"), [(sha256(html),) for _, _, html in rows]
    )


def test_deduplication_keeps_earliest_capture_across_archives(spark, tmp_path):
    later_date = datetime(2025, 1, 1, tzinfo=UTC)
    rows = [
        (1, "http://a.example/", SHARED_HTML),
        (2, "http://b.example/", SHARED_HTML),
    ]
    archive_pages(make_pages_df(spark, rows), str(tmp_path / "in"), later_date)
    block = f"HTTP/1.0 200 OK\nServer: old\n\n{SHARED_HTML}".encode()
    external_warc = (
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Date:\r\n 2020-01-01T00:00:00Z\r\n"
        b"WARC-Target-URI: http://old.example/\r\nContent-Type: application/http\r\n"
        b"Content-Length: %d\r\n\r\n%b\r\n\r\n" % (len(block), block)
    )
    (tmp_path / "in" / "foreign.warc").write_bytes(external_warc)
    deduplicate_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    result_df = read_archives(spark, str(tmp_path / "out"))
    assert_rows_equal(
        result_df.selectExpr("url", "refers_to_url", "string(payload)"),
        [("http://old.example/", None, SHARED_HTML)]
        + [(url, "http://old.example/", SHARED_HTML) for _, url, _ in rows],
    )


def test_external_revisits_resolve_by_either_digest_or_by_record_id(spark, tmp_path):
    sha1_header = "WARC-Payload-Digest: sha1:MADEUP"
    records = [
        build_external_record(
            "response", 1, "WARC-Record-ID: <urn:one>", sha1_header, payload=b"first"
        ),
        build_external_record("response", 2, payload=b"second"),
        build_external_record("revisit", 3, sha1_header),
        build_external_record(
            "revisit", 4, f"WARC-Payload-Digest: sha256:{sha256('first')}"
        ),
        build_external_record(
            "revisit", 5, f"WARC-Payload-Digest: sha256:{sha256('second')}"
        ),
        build_external_record("revisit", 6, "WARC-Refers-To: <urn:one>"),
        build_external_record("revisit", 7, "WARC-Refers-To: <urn:elsewhere>"),
        build_external_record("revisit", 8),
    ]
    source_path = tmp_path / "foreign.warc"
    source_path.write_bytes(b"".join(records))
    revisits_df = read_archives(spark, str(source_path)).filter(
        "record_type = 'revisit'"
    )
    assert_rows_equal(
        revisits_df.selectExpr("page_id", "refers_to", "string(payload)"),
        [(3, 1, "first"), (4, 1, "first"), (5, 2, "second"), (6, 1, "first")]
        + [(7, None, None), (8, None, None)],
    )
    with pytest.raises(ValueError, match="does not hold"):
        deduplicate_archives(spark, str(source_path), str(tmp_path / "out"))


def test_truncated_record_raises(spark, tmp_path):
    # Intentionally corrupt: the record body is shorter than its Content-Length.
    truncated_record = (
        b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 50\r\n\r\nshort"
    )
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(truncated_record))
    with pytest.raises(PythonException, match="middle of a record"):
        read_archives(spark, str(tmp_path))


def test_truncated_gzip_member_raises(spark, tmp_path):
    # Intentionally corrupt: the last gzip member is truncated, as in an interrupted download.
    (tmp_path / "cut.warc.gz").write_bytes(
        build_resource_records([b"first", b"second"])[:-30]
    )
    with pytest.raises((Py4JJavaError, PythonException), match="cut.warc.gz"):
        read_archives(spark, str(tmp_path))


def test_gzipped_archive_is_streamed_in_chunks(spark, configure, tmp_path):
    configure("spark.sql.sources.binaryFile.maxLength", 2**16)
    configure("spark.sql.files.maxPartitionBytes", 2**16)
    payloads = [random.Random(n).randbytes(5000) for n in range(2000)]
    (tmp_path / "large.warc.gz").write_bytes(build_resource_records(payloads))
    chunks_df = warc_files._read_file_chunks(spark, str(tmp_path))
    assert chunks_df.agg(F.max(F.length("content"))).first()[0] < 5100
    result_df = warc_files.read_records(spark, str(tmp_path)).select(
        "page_id", "payload"
    )
    assert sorted(result_df.collect()) == list(enumerate(payloads))


def test_binary_payloads_are_preserved_in_all_file_formats(spark, configure, tmp_path):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(1)
    fragments = [
        b"WARC/",
        b"WARC",
        b"WAR",
        b"W",
        b"\r\n",
        b"\xff",
        b"\x00",
        b"\xef\xbb\xbf",
    ]
    payloads = [b"".join(rng.choices(fragments, k=length)) for length in range(300)]
    files = {
        "per_record.warc.gz": build_resource_records(payloads),
        "one_member.warc.gz": gzip.compress(build_resource_records(payloads, bytes)),
        "plain.warc": build_resource_records(payloads, bytes),
        "gzip_without_suffix.warc": build_resource_records(payloads),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    result_df = warc_files.read_records(spark, str(tmp_path)).select(
        "page_id", "payload"
    )
    assert sorted(result_df.collect()) == sorted([*enumerate(payloads)] * len(files))


def test_report_on_sample_corpus(spark, sample_corpus):
    expected = [
        (page_id, len(html.encode()), sha256(html))
        for page_id, html in read_sample_rows(sample_corpus, "pages", "page_id", "html")
    ]
    report_df = queries.archived_pages(spark, sample_corpus)
    assert_rows_equal(
        report_df.select("page_id", "payload_bytes", "payload_digest"), expected
    )
