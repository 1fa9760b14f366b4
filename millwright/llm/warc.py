"""Read and write WARC archives that store each payload once, with duplicates as revisit records.

Only headers are shuffled by payload digest. A revisit is written from its header alone, so even
if a third of all pages share a payload, its copies are never shuffled into a single partition.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    regexp_replace,
    sha2,
    struct,
    to_json,
)

from millwright.llm.frames import join_as_struct, unique_column_name
from millwright.llm.warc_files import RESPONSE, REVISIT, read_records, write_records
from millwright.operators.joins import lookup, semi_join, anti_join
from millwright.sources.scratch import materialize, temporary_copy

# Below this size, a revisit reference takes more space than a copy of the payload.
MIN_REVISIT_BYTES = 100

_HTML_RESPONSE_HEADERS = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
)
_UNKNOWN_URL = "about:blank"
_CAPTURE_COLUMNS = ("page_id", "url", "date", "http_headers", "payload")
_PAYLOAD_METADATA_COLUMNS = ("payload_bytes", "payload_digest")


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest
    id is the response and the rest are revisits. Null ids sort last. Rows tied for the smallest id
    are all responses. Null HTML becomes an empty payload, and a null URL becomes ``about:blank``.
    Other columns are ignored, and empty input produces an archive with no records.

    Args:
        captured_at: The timestamp for all records. Defaults to the current time.
    """
    timestamp = (captured_at or datetime.now(UTC)).astimezone(UTC)
    captures = pages.select(
        col("page_id").cast("long"),
        coalesce(col("url").cast("string"), lit(_UNKNOWN_URL)),
        lit(f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"),
        lit(_HTML_RESPONSE_HEADERS),
        coalesce(col("html").cast("string"), lit("")).cast("binary"),
    )
    sort_key = struct(col("page_id").isNull().alias("unnamed"), "page_id")
    _write_deduplicated(
        captures.toDF(*_CAPTURE_COLUMNS), sort_key, output_dir, min_revisit_bytes
    )


def deduplicate_archives(
    spark: SparkSession,
    source: str,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Merge the source archives' responses and revisits into new archives with regenerated headers.

    The earliest capture of a payload becomes its response. Other record types are not copied.
    Raises ``ValueError`` if a revisit's response is missing from the source archives.
    """
    with temporary_copy(read_records(spark, source)) as records:
        if (
            not resolve_revisits(records.drop("payload"))
            .filter("payload_bytes IS NULL")
            .isEmpty()
        ):
            raise ValueError(
                f"{source} has revisits of responses that it does not hold."
            )
        captures = resolve_revisits(records).filter(
            col("record_type").isin(RESPONSE, REVISIT)
        )
        sort_key = struct("date", "page_id", "url")
        _write_deduplicated(
            captures.select(*_CAPTURE_COLUMNS), sort_key, output_dir, min_revisit_bytes
        )


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read records with ``read_records`` and resolve revisits, decompressing each file once."""
    return resolve_revisits(materialize(read_records(spark, path, payloads)))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit's payload columns from its original response.

    A response matches if its declared digest or its payload's SHA-256 equals the revisit's digest.
    A revisit with no digest, e.g. after "304 Not Modified", is matched on the referenced record id.

    ``refers_to`` is the response's page id, or the smallest if several match. It is null for other
    record types. Unmatched revisits have null in ``refers_to`` and all payload columns.
    """
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    responses = records.filter(col("record_type") == RESPONSE)
    original_col = unique_column_name(records, "original")
    original = col(original_col)
    join_key = coalesce("declared_digest", "refers_to_record")
    revisits = (
        join_as_struct(
            records.filter(is_revisit),
            join_key,
            _build_response_lookup(responses),
            original_col,
        )
        .withColumns(
            {
                column: original["measures"][column]
                for column in _PAYLOAD_METADATA_COLUMNS
            }
        )
        .withColumn("refers_to", original["refers_to"])
        .drop(original_col)
    )
    if "payload" in records.columns:
        revisits = _with_payloads(revisits, responses)
    non_revisits = records.filter(~is_revisit).withColumn(
        "refers_to", lit(None).cast("long")
    )
    return non_revisits.unionByName(revisits)


def _build_response_lookup(responses: DataFrame) -> DataFrame:
    """Build a lookup table with one row per ``key`` by which a revisit can reference a response."""
    keys = array("declared_digest", _format_digest(col("payload_digest")), "record_id")
    key = explode(array_distinct(array_compact(keys))).alias("key")
    return (
        responses.select(key, "page_id", *_PAYLOAD_METADATA_COLUMNS)
        .groupBy("key")
        .agg(
            F.min("page_id").alias("refers_to"),
            F.min(struct(*_PAYLOAD_METADATA_COLUMNS)).alias("measures"),
        )
    )


def _with_payloads(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Join payloads to revisits. Payloads are large, so unreferenced ones are filtered out first."""
    join_keys = ["payload_digest"]
    referenced_digests = materialize(revisits.select(join_keys).distinct())
    payloads = semi_join(
        responses.select(*join_keys, "payload"), referenced_digests, join_keys
    )
    return lookup(
        revisits.drop("payload"), payloads.dropDuplicates(join_keys), join_keys
    )


def _format_digest(sha256: Column) -> Column:
    """Format a SHA-256 digest as a WARC header value."""
    return concat(lit("sha256:"), sha256)


def _write_deduplicated(
    captures: DataFrame, sort_key: Column, output_dir: str, min_revisit_bytes: int
) -> None:
    """Write captures deduplicated by payload, using the first by ``sort_key`` as the response."""
    records = captures.withColumns(
        {
            "declared_digest": _format_digest(sha2("payload", 256)),
            "seniority": sort_key,
        }
    ).withColumn("record_id", _record_id("page_id", "url", "date", "declared_digest"))
    large_records = records.filter(length("payload") >= min_revisit_bytes)
    with (
        temporary_copy(large_records.drop("payload")) as headers,
        temporary_copy(_build_revisit_records(headers)) as revisits,
    ):
        responses = anti_join(records, revisits, ["record_id"])
        response_records = responses.withColumn("record_type", lit(RESPONSE))
        write_records(
            response_records.unionByName(revisits, allowMissingColumns=True), output_dir
        )


def _build_revisit_records(headers: DataFrame) -> DataFrame:
    originals = (
        headers.groupBy("declared_digest")
        .agg(
            F.min(struct("seniority", "record_id", "url", "date")).alias("original"),
            count("*").alias("captures"),
        )
        .filter("captures > 1")
    )
    return (
        lookup(headers, originals, ["declared_digest"], "inner")
        .filter("seniority > original.seniority")
        .select(
            *headers.columns,
            lit(REVISIT).alias("record_type"),
            lit(b"").alias("payload"),
            col("original.record_id").alias("refers_to_record"),
            col("original.url").alias("refers_to_url"),
            col("original.date").alias("refers_to_date"),
        )
    )


def _record_id(*columns: str) -> Column:
    """Derive a version 8 UUID from the record's content, so it is stable across task retries."""
    digest = sha2(to_json(struct(*columns)), 256)
    return regexp_replace(
        digest, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-a$4-$5>"
    )
