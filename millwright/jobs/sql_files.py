"""Run SQL files against CSV sources or catalog tables."""

from __future__ import annotations

from collections.abc import Mapping
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from millwright.sources.csv_files import read_csv
from millwright.sources.storage import read_text

EVENTS_VIEW = "maintenance_events"

# SQL files bundled with the package.
KPI_FILE = resources.files(__package__) / "maintenance_kpis.sql"
WEEKLY_SPEND_FILE = resources.files(__package__) / "weekly_maintenance_spend.sql"


def run_sql(
    spark: SparkSession,
    statement: str,
    views: Mapping[str, DataFrame] | None = None,
    **parameters: object,
) -> DataFrame:
    """Register ``views`` as temp views and run a single SQL statement.

    ``parameters`` are bound to the ``:name`` markers. A leading ``%sql`` magic from a copied
    notebook cell is stripped.
    """
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement.lstrip().removeprefix("%sql"), args=parameters)


def run_sql_file(
    spark: SparkSession,
    csv_path: str,
    sql_file: str | Traversable,
    view: str = EVENTS_VIEW,
    **csv_options: str | bool,
) -> DataFrame:
    """Run a UTF-8 SQL file against a CSV source with a header row and an inferred schema.

    The source is registered as the temp view ``view``, whose name is also bound to the
    ``:events`` parameter. String paths may point to any file system that Spark supports.
    """
    statement = _read_statement(spark, sql_file)
    return run_sql(
        spark, statement, {view: read_csv(spark, csv_path, **csv_options)}, events=view
    )


def compute_table_kpis(spark: SparkSession, table_name: str) -> DataFrame:
    """Compute the maintenance KPIs from the raw events in the named table or view."""
    return run_sql(spark, _read_statement(spark, KPI_FILE), events=table_name)


def _read_statement(spark: SparkSession, sql_file: str | Traversable) -> str:
    if not isinstance(sql_file, str):
        return sql_file.read_text(encoding="utf-8-sig")
    statement = read_text(spark, sql_file)
    if statement is None:
        raise FileNotFoundError(sql_file)
    return statement
