"""CSV field splitting and strict parsing of numeric and boolean values."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)
from pyspark.sql.types import BooleanType, DataType, DoubleType, IntegerType, LongType

from millwright.functions.columns import ColumnOrName, as_column

# Accepted formats for each type. A plain cast is more lenient: it parses "70F" as 70.0
# and "yes" as true.
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_TYPE_PATTERNS = {
    IntegerType(): _INTEGER_PATTERN,
    LongType(): _INTEGER_PATTERN,
    DoubleType(): r"\A *[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)?|NaN|Inf(?:inity)?) *\z",
    BooleanType(): r"(?i)\A(?:true|false)\z",
}

_QUOTED_FIELD_PATTERN = r'"([^"]*+(?:""[^"]*+)*+)"'
_FIELD_AND_COMMA_PATTERN = rf"({_QUOTED_FIELD_PATTERN}|[^,]*+),"


def parse_field(text: ColumnOrName, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null if it is not valid for that type."""
    text = as_column(text)
    value = text.try_cast(data_type)
    pattern = _TYPE_PATTERNS.get(data_type)
    return value if pattern is None else when(text.rlike(pattern), value)


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into all of its raw fields, ignoring commas inside double quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return when(as_column(line).contains('"'), quote_aware_fields).otherwise(
        split(line, ",")
    )


def take_leading_fields(
    line: ColumnOrName,
    num_fields: int,
    separator: str = ",",
    quote: str = '"',
    escape: str = '"',
) -> Column:
    """Truncate a line to its first ``num_fields`` fields, ignoring separators inside quotes."""
    separator, quote, escape = map(re.escape, (separator, quote, escape))
    escape_pattern = f"|{escape}." if escape not in ("", quote) else ""
    quoted_pattern = (
        f"(?:{quote}(?:[^{quote}{escape}]++|{quote}{quote}{escape_pattern})*+{quote})?+"
    )
    field_pattern = f"{quoted_pattern if quote else ''}(?:(?!{separator}).)*+"
    return regexp_extract(
        line,
        rf"(?s)\A{field_pattern}(?:{separator}{field_pattern}){{0,{num_fields - 1}}}+",
        0,
    )


def field_text(field: Column) -> Column:
    """Unquote and unescape a field from ``split_fields``, returning null if it is empty."""
    inner = regexp_replace(field, rf"\A{_QUOTED_FIELD_PATTERN}\z", "$1")
    unquoted = replace(inner, lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
