"""Helpers for adding result columns to DataFrames with arbitrary schemas."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    translate,
    when,
    xxhash64,
)

from millwright.functions.columns import quoted


def document_text() -> Column:
    """Return the ``text`` column, with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_cols = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_cols:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any with the same names.

    Uses the ``inline`` generator because with a plain projection Spark would recompute the struct
    for every filter on one of its fields.
    """
    fields = inline(array(struct))
    new_cols = {name.lower() for name in df.select(fields).columns}
    passthrough_cols = [
        quoted(name) for name in df.columns if name.lower() not in new_cols
    ]
    return df.select(*passthrough_cols, fields)


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and update ``n_chars``, if present, for rows that changed."""
    temp_col = unique_column_name(docs, "text")
    new_text = col(temp_col)
    updates = {"text": new_text}
    if "n_chars" in docs.columns:
        length = F.length(new_text).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(new_text != col("text"), length).otherwise(
            col("n_chars")
        )
    return docs.withColumn(temp_col, text).withColumns(updates).drop(temp_col)


def join_as_struct(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    output_col: str,
    how: str = "left",
) -> DataFrame:
    """Join ``lookup_df`` on its ``key`` column and add the matching row as struct ``output_col``.

    The join is null-safe, which also lets Spark split a skewed key; see ``operators.joins``.
    """
    struct_df = lookup_df.select(F.struct("*").alias(output_col))
    return df.join(struct_df, join_key.eqNullSafe(col(output_col)["key"]), how)


def document_key() -> Column:
    """Return a composite key that distinguishes documents even with null or duplicate ids.

    Duplicate rows get the same key.
    """
    text = document_text()
    return F.struct(
        coalesce(col("doc_id").cast("long"), xxhash64(text)).alias("id"),
        F.hash(text).alias("variant"),
    )
