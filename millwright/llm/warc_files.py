"""Read and write WARC 1.1 archives (ISO 28500) with one gzip member per record.

All I/O uses Spark's built-in readers and writers, so archives can be stored on any file system
that Spark supports, and failed or duplicate task attempts leave no orphaned files.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from millwright.llm.batches import configure_arrow_batch_size
from millwright.sources.storage import join_path, list_names, resolve_hadoop_path

RESPONSE, REVISIT = "response", "revisit"

# Maps column names to WARC header fields. Page-ID is a non-standard extension.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "Page-ID",
    "declared_digest": "WARC-Payload-Digest",
    "refers_to_record": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = pa.schema(
    [
        *[(name, pa.string()) for name in _HEADER_FIELDS],
        ("http_headers", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)
_RECORD_START = b"WARC/"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_UNSAFE_IN_FIELD = re.compile(r"[\x00-\x20\x7F]")
_BATCH_BYTES = 4 * 2**20


def write_records(
    records: DataFrame, output_dir: str, compression_level: int = 1
) -> None:
    """Write each partition as a ``.warc.gz`` file in ``output_dir``, which must not exist yet.

    ``records`` must contain the header columns returned by ``read_records``, plus ``http_headers``
    and ``payload``. Null fields are omitted. Spaces and control characters in field values are
    percent-encoded.
    """

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_per_slice = max(1, len(batch) * _BATCH_BYTES // (batch.nbytes + 1))
            for start in range(0, len(batch), rows_per_slice):
                rows = batch.slice(start, rows_per_slice).to_pylist()
                members = [
                    _encode_gzip_member(_serialised(row), compression_level)
                    for row in rows
                ]
                yield pa.record_batch({"member": pa.array(members, pa.binary())})

    members = records.select(*_HEADER_FIELDS, "http_headers", "payload").mapInArrow(
        compress_batches, "member binary"
    )
    writer = members.select(col("member").cast("string")).write
    writer.text(output_dir, compression="none", lineSep="\0")
    for name in list_names(records.sparkSession, output_dir):
        if name.endswith(".txt"):
            fs, src_path = resolve_hadoop_path(
                records.sparkSession, join_path(output_dir, name)
            )
            _, dst_path = resolve_hadoop_path(
                records.sparkSession, join_path(output_dir, f"{name[:-4]}.warc.gz")
            )
            if not fs.rename(src_path, dst_path):
                raise OSError(f"Could not rename {src_path} to {dst_path}.")


def read_records(
    spark: SparkSession, path: str, include_payload: bool = True
) -> DataFrame:
    """Read the plain or gzipped WARC archives at ``path``, returning one row per record.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-256) are computed from the actual payload and
    are null for revisit records. Files named ``*.gz`` are streamed a few records at a time and
    have no size limit. Other files are read into memory in full, which Spark limits to 2 GB.
    A corrupt archive raises an error.

    Args:
        include_payload: Whether to include the ``payload`` column.
    """
    schema = (
        _RECORD_SCHEMA
        if include_payload
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for file_path, file_chunks in groupby(chunks, itemgetter(0)):
            archive = io.BufferedReader(_ChunkStream(chunk for _, chunk in file_chunks))
            stream = (
                gzip.open(archive)
                if archive.peek().startswith(b"\x1f\x8b")
                else archive
            )
            rows, batch_offset = [], 0
            for record in _parse_records(stream, file_path):
                rows.append(record)
                if stream.tell() - batch_offset >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_offset = [], stream.tell()
            yield pa.RecordBatch.from_pylist(rows, schema)

    configure_arrow_batch_size(spark)
    records = _read_file_chunks(spark, path).mapInArrow(
        parse_batches, from_arrow_schema(schema)
    )
    return records.withColumn("page_id", col("page_id").try_cast("long"))


def _read_file_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as ordered (``path``, ``content``) chunks within a single partition.

    Spark's text reader decompresses gzip as a stream and never splits a gzip file across tasks.
    Chunks are delimited by the record start marker. The marker can also occur inside a payload,
    so the chunks must be reassembled before parsing.
    """
    is_gzipped = col("_metadata.file_name").endswith(".gz")
    gzip_chunks = spark.read.text(path, lineSep=_RECORD_START.decode()).where(
        is_gzipped
    )
    whole_files = spark.read.format("binaryFile").load(path).where(~is_gzipped)
    return whole_files.select("path", "content").union(
        gzip_chunks.select("_metadata.file_path", col("value").cast("binary"))
    )


class _ChunkStream(io.RawIOBase):
    """A byte stream that reassembles a file from chunks split on ``_RECORD_START``."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self._parts = (
            _RECORD_START + chunk if i else chunk for i, chunk in enumerate(pieces)
        )
        self._current = io.BytesIO()
        self._position = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        while not (bytes_read := self._current.readinto(buffer)):
            if (part := next(self._parts, None)) is None:
                break
            self._current = io.BytesIO(part)
        self._position += bytes_read
        return bytes_read


def _serialised(record: dict) -> bytes:
    block = record["http_headers"] + record["payload"]
    fields = {
        field: _UNSAFE_IN_FIELD.sub(lambda match: quote(match[0]), str(record[column]))
        for column, field in _HEADER_FIELDS.items()
        if record[column] is not None
    }
    if record["record_type"] == REVISIT:
        fields["WARC-Profile"] = _REVISIT_PROFILE
    if record["http_headers"]:
        fields["Content-Type"] = "application/http;msgtype=response"
    fields["WARC-Block-Digest"] = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields["Content-Length"] = str(len(block))
    header = "".join(f"{field}: {value}\r\n" for field, value in fields.items())
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"])


def _encode_gzip_member(record: bytes, compression_level: int) -> bytes:
    """Gzip a record and strip the trailing zero byte, which Spark writes as the line separator.

    A gzip member ends with the most significant byte of its uncompressed size. If that byte is
    nonzero, an empty member is appended so that the output still ends in a zero byte.
    """
    member = gzip.compress(record, compression_level, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _parse_records(stream: BinaryIO, file_path: str) -> Iterator[dict]:
    for version_line in stream:
        if not version_line.strip():
            continue
        fields = _parse_header_fields(stream)
        content_length = fields.get("content-length", "")
        if not version_line.startswith(_RECORD_START) or not content_length.isdecimal():
            raise ValueError(
                f"{file_path} has no valid record header before byte {stream.tell()}."
            )
        block = stream.read(int(content_length))
        if len(block) < int(content_length):
            raise ValueError(f"{file_path} ends in the middle of a record.")
        payload_offset = 0
        if fields.get("content-type", "").startswith("application/http"):
            blank_line = _BLANK_LINE.search(block)
            payload_offset = blank_line.end() if blank_line else len(block)
        record = {
            column: fields.get(field.lower())
            for column, field in _HEADER_FIELDS.items()
        }
        record["http_headers"] = block[:payload_offset]
        if record["record_type"] != REVISIT:
            payload = block[payload_offset:]
            digest = hashlib.sha256(payload).hexdigest()
            record.update(
                payload=payload, payload_bytes=len(payload), payload_digest=digest
            )
        yield record


def _parse_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the next blank line into a dict keyed by lowercase name.

    Indented lines are continuations of the previous field.
    """
    lines: list[bytes] = []
    while (line := stream.readline()).strip():
        if lines and line.startswith((b" ", b"\t")):
            lines[-1] += b" " + line.strip()
        else:
            lines.append(line.strip())
    parts = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in parts}
