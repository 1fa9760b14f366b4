"""Entry points that run the core transformations on a folder of Parquet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.plans import cleaning, employment, fact, kpi
from millwright.plans.plant import Plant


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed, normalised and validated production readings, deduplicated by key."""
    return cleaning.clean_readings(Plant(spark, folder).table("production_readings"))


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed, normalised and validated maintenance events, deduplicated by event id."""
    return cleaning.clean_events(Plant(spark, folder).table("maintenance_events"))


def clean_operators(spark: SparkSession, folder: str) -> DataFrame:
    """Return the operator dimension, with the latest record for each operator."""
    return cleaning.clean_operators(Plant(spark, folder).table("operator_roster"))


def build_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each clean reading with its operator, maintenance window and flags."""
    return fact.build_fact_table(*Plant(spark, folder).first_delivery().cleaned())


def reading_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading's hash id and the number of readings with that id."""
    return fact.reading_row_ids(Plant(spark, folder).readings())


def readings_in_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each reading to all maintenance windows that cover it."""
    plant = Plant(spark, folder)
    return fact.readings_in_windows(plant.readings(), plant.events("reason_norm"))


def latest_covering_window(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each reading to the most recently started maintenance window that covers it."""
    plant = Plant(spark, folder)
    return fact.latest_covering_window(plant.readings(), plant.events())


def maintenance_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the five maintenance KPIs across all factories."""
    return kpi.maintenance_kpis(Plant(spark, folder).table("maintenance_events"))


def maintenance_kpi_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the maintenance KPIs by factory, line and maintenance type, with subtotals."""
    return kpi.kpi_rollup(Plant(spark, folder).table("maintenance_events"))


def kpi_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each factory's KPI totals for raw and clean events."""
    plant = Plant(spark, folder)
    events = plant.events("reason_norm", "downtime_min", "cost_eur")
    return kpi.reconcile_kpis(plant.table("maintenance_events"), events)


def fact_operator_at_time(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table with the roster record as of each reading's date, not the latest one."""
    plant = Plant(spark, folder)
    initial_load = plant.first_delivery()
    readings, events, _ = initial_load.cleaned()
    change_records = employment.records_from_change_log(plant.table("roster_changes"))
    records = employment.get_latest_records(plant.employment_records(), change_records)
    # Extra workdays are harmless, so use all valid rows to avoid deduplicating the readings again.
    valid_readings = cleaning.READING_RULES.valid(initial_load.readings)
    workdays = fact.get_workdays(
        fact.select_fact_columns(valid_readings, fact.READING_COLUMNS)
    )
    return employment.build_dated_fact_table(readings, events, records, workdays)
