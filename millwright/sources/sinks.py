"""Write whole tables to a Parquet folder or to the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millwright.functions.columns import quoted


def save_as_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite a folder with the DataFrame as Parquet and read it back."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def save_as_table(
    df: DataFrame, schema_name: str, table_name: str, folder: str | None = None
) -> str:
    """Create or replace a Parquet table and return its quoted, schema-qualified name.

    The schema is created if missing. Files go to ``folder``, or by default to the warehouse.
    """
    qualified_name = f"{quoted(schema_name)}.{quoted(table_name)}"
    df.sparkSession.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(schema_name)}")
    options = {} if folder is None else {"path": folder}
    df.write.saveAsTable(qualified_name, format="parquet", mode="overwrite", **options)
    return qualified_name
