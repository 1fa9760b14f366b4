"""Read and write CSV files with headers, and parse raw CSV lines stored in a table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    from_csv,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    trim,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from millwright.functions.columns import quoted
from millwright.functions.csv_fields import take_leading_fields, parse_field
from millwright.operators.joins import lookup
from millwright.sources.schemas import FEED_SCHEMAS, TEXT, schema_of
from millwright.sources.scratch import materialize
from millwright.sources.storage import STREAM_BATCH_BYTES

# RFC 4180, as spreadsheets and databases write it: a quote inside a field is doubled.
_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_READ_OPTIONS = {**_DIALECT, "header": "true", "recursiveFileLookup": "true"}

# Spark's parser fails on lines with over 20,480 fields, even in permissive mode. To avoid this,
# read whole lines with a Unicode noncharacter as separator, then drop extra fields from long lines.
_RAW_LINE_OPTIONS = {**_DIALECT, "sep": "\uffff", "quote": ""}
_LINE_SCHEMA = schema_of(line_text=TEXT)
_LONG_LINE_BYTES = 20_000
# Option values required for line-by-line parsing.
_SINGLE_LINE_OPTIONS = {
    "multiline": "false",
    "enforceschema": "true",
    "mode": "permissive",
}

# Spark's default timestamp format would truncate microseconds to milliseconds.
_WRITE_OPTIONS = {
    **_DIALECT,
    "header": "true",
    "lineSep": "\n",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# The default gzip level is much slower and gives only slightly smaller files.
_GZIP_OPTIONS = {"zlib.compress.level": "FOUR"}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    strict_header: bool = False,
    multi_line: bool = False,
    **options: str,
) -> DataFrame:
    """Read CSV with a header row from a file, a folder tree or a glob pattern.

    With a ``schema``, fields map to columns by position. Missing or malformed fields become null,
    extra fields are ignored and malformed lines never fail the read. Without one, Spark infers
    the schema, which costs a second pass over the files. With schema inference or either flag
    below, the ``maxColumns`` option limits the number of fields per record.

    Args:
        strict_header: Fail if a file's header does not match the schema's columns in order,
            instead of silently reading its values into the wrong columns.
        multi_line: Allow line breaks inside quotes. Each file is then read by a single task.
        options: Additional Spark CSV options, such as ``sep`` or ``escape``.
    """
    options = {
        "enforceSchema": str(not strict_header),
        "multiLine": str(multi_line),
        **options,
    }
    reader = spark.read.options(**_READ_OPTIONS).options(**options)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return _read_with_schema(reader, path, schema, options)


def stream_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int = STREAM_BATCH_BYTES,
    **options: str,
) -> DataFrame:
    """Stream CSV files as they arrive in a folder, with the same parsing rules as ``read_csv``."""
    reader = spark.readStream.options(
        **_READ_OPTIONS, maxBytesPerTrigger=batch_bytes
    ).options(**options)
    return _read_with_schema(reader, path, schema, options)


def write_csv(
    df: DataFrame, folder: str, max_files: int = 0, **options: str | int
) -> None:
    """Overwrite a folder with the DataFrame as CSV files, each with a header.

    ``max_files`` limits the number of files, and therefore the parallelism of the final stage;
    0 leaves both to Spark. Pass a materialized DataFrame when setting a limit.
    """
    if max_files > 0:
        df = df.coalesce(max_files)
    df.write.mode("overwrite").options(**_WRITE_OPTIONS, **_GZIP_OPTIONS).options(
        **options
    ).csv(folder)


def read_exported_csv(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read ``write_csv`` output. All values round-trip, except that empty strings become null."""
    return (
        spark.read.schema(schema).options(**_WRITE_OPTIONS, multiLine=True).csv(folder)
    )


def read_lines(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read a feed's files as a table of raw CSV lines, for ``quality.csv_checks``.

    Large files are read in parallel blocks. Each task numbers its own lines, and the line counts
    of the preceding blocks give the offset that converts these to line numbers within the file.
    """
    block_key = ["file_name", "block_start"]
    lines = materialize(
        spark.read.text(path, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block_start"),
            monotonically_increasing_id().alias("number"),
            col("value").alias("line_text"),
        )
    )
    block_window = Window.partitionBy("file_name").orderBy("block_start")
    lines_before = F.sum("lines").over(block_window) - col("lines")
    offsets = (
        lines.groupBy(block_key)
        .agg(F.min("number").alias("first_number"), count("*").alias("lines"))
        .select(*block_key, (lines_before + 1 - col("first_number")).alias("offset"))
    )
    line_no = (col("number") + col("offset")).alias("line_no")
    return lookup(lines, offsets, block_key).select(
        "file_name", line_no, lit(feed).alias("feed"), "line_text"
    )


def is_data_line() -> Column:
    """Return a predicate that excludes headers and blank lines from a table of CSV lines."""
    return (col("line_no") != 1) & (trim("line_text") != "")


def parse_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Parse one feed's CSV lines into typed rows, with the same rules as ``read_csv``."""
    return _parse_lines(
        lines.filter((col("feed") == feed) & is_data_line()),
        FEED_SCHEMAS[feed],
        _DIALECT,
    )


def _read_with_schema(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: StructType,
    options: Mapping[str, str],
) -> DataFrame:
    dialect = {
        name.lower(): str(value) for name, value in {**_DIALECT, **options}.items()
    }
    if all(
        dialect.get(name, value).lower() == value
        for name, value in _SINGLE_LINE_OPTIONS.items()
    ):
        return _parse_lines(
            reader.options(**_RAW_LINE_OPTIONS).schema(_LINE_SCHEMA).csv(path),
            schema,
            dialect,
        )
    return _cast_to_schema(reader.schema(_to_string_schema(schema)).csv(path), schema)


def _parse_lines(
    lines: DataFrame, schema: StructType, dialect: dict[str, str]
) -> DataFrame:
    separator = dialect.get("sep", dialect.get("delimiter", ",")).replace(r"\t", "\t")
    line = col("line_text")
    truncated = take_leading_fields(
        line, len(schema), separator, dialect["quote"], dialect["escape"]
    )
    safe_line = when(octet_length(line) > _LONG_LINE_BYTES, truncated).otherwise(line)
    fields = from_csv(safe_line, _to_string_schema(schema).toDDL(), dialect)
    # Expand the struct with a generator so that filters on its fields do not re-parse the line.
    return _cast_to_schema(lines.select(inline(array(fields))), schema)


def _to_string_schema(schema: StructType) -> StructType:
    return schema_of(**dict.fromkeys(schema.names, TEXT))


def _cast_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    types = {field.name: field.dataType for field in schema if field.dataType != TEXT}
    return raw_df.withColumns(
        {name: parse_field(quoted(name), types[name]) for name in types}
    )
