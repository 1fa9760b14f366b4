"""End-to-end runs of the batch jobs on a folder of Parquet exports.

Each job writes to ``out``, or to scratch space by default, and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from millwright.jobs.backfill import backfill, compute_daily_totals
from millwright.jobs.publish import round_trip_csv
from millwright.jobs.roster_history import get_history_table, merge_history
from millwright.jobs.sql_files import compute_table_kpis
from millwright.plans.cleaning import clean_events, clean_operators
from millwright.plans.fact import build_fact_table
from millwright.plans.plant import Plant
from millwright.sources.scratch import new_scratch_folder, resolve_output_folder
from millwright.sources.sinks import save_as_table


def fact_csv_export(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Export the fact table to CSV with no file count limit and read it back."""
    fact_df = build_fact_table(*Plant(spark, folder).first_delivery().cleaned())
    return round_trip_csv(fact_df, resolve_output_folder(spark, out), csv_files=0)


def maintenance_kpi_catalog(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    schema_name: str = "millwright",
    table_name: str = "maintenance_events",
) -> DataFrame:
    """Save the events as a catalog table and compute the maintenance KPIs from it in SQL."""
    events_df = Plant(spark, folder).table("maintenance_events")
    table = save_as_table(
        events_df, schema_name, table_name, resolve_output_folder(spark, out)
    )
    return compute_table_kpis(spark, table)


def roster_history(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 employment history from the initial and incremental rosters."""
    plant = Plant(spark, folder)
    table = get_history_table(spark, resolve_output_folder(spark, out))
    merge_history(table, plant.table("operator_roster"))
    merge_history(table, plant.table("roster_updates"))
    return table.read()
