"""Checks on raw CSV lines for errors that permissive, position-based parsing would hide.

Each check processes lines independently and then aggregates, so a large file does not overload
a single task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    lower,
    posexplode,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from millwright.functions.columns import any_of, evaluate_once
from millwright.functions.csv_fields import field_text, split_fields, parse_field
from millwright.functions.numbers import null_as_zero
from millwright.functions.times import parse_date, parse_timestamp
from millwright.sources.csv_files import is_data_line
from millwright.sources.schemas import BIGINT, BOOLEAN, DOUBLE, FEED_SCHEMAS, INT, TEXT

_PLAIN_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"

# Common formats for each type. Fast path: lines whose fields all match skip full parsing.
_PLAIN_FIELD_PATTERNS = {
    TEXT: r'(?:"[^"]*+"|[^,"]*+)',
    INT: r"(?:-?\d{1,9})?",
    DOUBLE: r"(?:-?\d++\.?\d*+)?",
    BOOLEAN: r"(?i:true|false)?",
}


def check_headers(lines: DataFrame) -> DataFrame:
    """Report the first mismatch between each file's header and its feed schema, ignoring case."""
    files = (
        lines.filter(col("feed").isin(*FEED_SCHEMAS))
        .groupBy("feed", "file_name")
        .agg(
            F.max(when(col("line_no") == 1, col("line_text"))).alias("header"),
            count_if(is_data_line()).alias("data_lines"),
        )
    )
    expected_names = _by_feed(lambda schema: lit(schema.names))
    actual_names = coalesce(transform(split_fields("header"), field_text), array())
    pairs = arrays_zip(expected_names.alias("expected"), actual_names.alias("found"))
    indexed_pairs = transform(
        pairs, lambda pair, index: pair.withField("position", index + 1)
    )
    mismatches = F.filter(
        indexed_pairs,
        lambda pair: pair.expected.isNull()
        | ~pair.expected.eqNullSafe(lower(pair.found)),
    )
    return files.withColumn("mismatch", get(mismatches, 0)).select(
        "feed",
        "file_name",
        col("mismatch").isNull().alias("header_ok"),
        col("mismatch.position").alias("mismatch_position"),
        col("mismatch.expected").alias("expected_name"),
        col("mismatch.found").alias("found_name"),
        "data_lines",
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return data lines with the wrong field count or a field that fails to parse as its type."""
    column_names = _by_feed(lambda schema: lit(schema.names))
    type_names = _by_feed(
        lambda schema: lit([field.dataType.typeName() for field in schema])
    )

    def is_unparseable(_: Column, index: Column) -> Column:
        text = get("fields", index)
        parse_failures = [
            (get(type_names, index) == data_type.typeName())
            & parse_field(text, data_type).isNull()
            for data_type in (INT, DOUBLE, BOOLEAN)
        ]
        return text.isNotNull() & any_of(parse_failures)

    def matches_plain_format(schema: StructType) -> Column:
        pattern = ",".join(_PLAIN_FIELD_PATTERNS[field.dataType] for field in schema)
        return col("line_text").rlike(rf"\A{pattern}\z")

    fields = transform(split_fields("line_text"), field_text)
    return (
        lines.filter(
            col("feed").isin(*FEED_SCHEMAS)
            & is_data_line()
            & ~_by_feed(matches_plain_format)
        )
        .withColumn("fields", evaluate_once(fields))
        .select(
            *lines.columns,
            size("fields").alias("field_count"),
            size(column_names).alias("expected_count"),
            array_join(F.filter(column_names, is_unparseable), ",").alias(
                "bad_columns"
            ),
        )
        .filter(
            (col("field_count") != col("expected_count")) | (col("bad_columns") != "")
        )
        .replace("", None, "bad_columns")
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file's header."""
    text = col("text")
    parsed_by_type = {
        "int": parse_field(text, INT),
        "bigint": parse_field(text, BIGINT),
        "double": parse_field(text, DOUBLE),
        "date": when(text.rlike(_PLAIN_DATE_PATTERN), parse_date(text)),
        "timestamp": parse_timestamp(text),
        "boolean": parse_field(text, BOOLEAN),
    }
    is_header = col("line_no") == 1

    def explode_fields(condition: Column) -> DataFrame:
        exploded = lines.filter(condition).select(
            "file_name", posexplode(split_fields("line_text"))
        )
        return exploded.select(
            "file_name",
            (col("pos") + 1).alias("position"),
            field_text(col("col")).alias("text"),
        )

    narrowest_type = coalesce(
        *[
            when(bool_and(value.isNotNull()), name)
            for name, value in parsed_by_type.items()
        ]
    )
    column_stats = (
        explode_fields(is_data_line())
        .filter(text.isNotNull())
        .groupBy("file_name", "position")
        .agg(narrowest_type.alias("fitting_type"), count("*").alias("value_count"))
    )
    return (
        explode_fields(is_header)
        .join(column_stats, ["file_name", "position"], "left")
        .select(
            "file_name",
            "position",
            text.alias("column_name"),
            coalesce("fitting_type", lit("string")).alias("inferred_type"),
            null_as_zero("value_count").alias("value_count"),
        )
    )


def _by_feed(build_expr: Callable[[StructType], Column]) -> Column:
    """Build an expression from each feed's schema and select the one for the row's feed."""
    return coalesce(
        *[
            when(col("feed") == feed, build_expr(schema))
            for feed, schema in FEED_SCHEMAS.items()
        ]
    )
