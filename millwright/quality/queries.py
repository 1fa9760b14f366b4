"""Entry points for running data quality reports on a folder of Parquet exports.

Quarantine tables are written to ``out``, or to scratch space if ``out`` is omitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from millwright.plans.plant import Plant
from millwright.plans.terms import RATES
from millwright.quality import audits, csv_checks, profiles, rejects
from millwright.sources.csv_files import parse_feed
from millwright.sources.scratch import resolve_output_folder
from millwright.sources.sinks import save_as_parquet


def read_readings_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the landed production CSV files, including malformed lines."""
    return parse_feed(Plant(spark, folder).table("csv_lines"), "readings")


def read_events_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the landed maintenance CSV files, including malformed lines."""
    return parse_feed(Plant(spark, folder).table("csv_lines"), "events")


def read_roster_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the landed roster CSV files, including malformed lines."""
    return parse_feed(Plant(spark, folder).table("csv_lines"), "roster")


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each landed file's header against its schema and report the first mismatch."""
    return csv_checks.check_headers(Plant(spark, folder).table("csv_lines"))


def csv_inferred_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of each landed file from its values."""
    return csv_checks.infer_types(Plant(spark, folder).table("csv_lines"))


def csv_malformed_lines(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Quarantine landed CSV lines that permissive parsing would corrupt."""
    malformed_lines = csv_checks.find_malformed_lines(
        Plant(spark, folder).table("csv_lines")
    )
    return save_as_parquet(malformed_lines, resolve_output_folder(spark, out))


def quarantine_readings(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write invalid readings and their failed checks to a quarantine table."""
    rejected = rejects.rejected_readings(
        Plant(spark, folder).table("production_readings")
    )
    return save_as_parquet(rejected, resolve_output_folder(spark, out))


def quarantine_events(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write invalid maintenance events and their failed checks to a quarantine table."""
    rejected = rejects.rejected_events(Plant(spark, folder).table("maintenance_events"))
    return save_as_parquet(rejected, resolve_output_folder(spark, out))


def duplicate_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate reading keys and report whether their rows conflict."""
    return rejects.find_key_conflicts(Plant(spark, folder).table("production_readings"))


def job_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile row counts from each source through to the fact table."""
    plant = Plant(spark, folder)
    fact = plant.fact("operator_name", "in_maintenance_window")
    return rejects.row_counts(plant.first_delivery(), fact)


def parse_time_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct date/time string in the sources with its parsed values."""
    return profiles.profile_time_strings(Plant(spark, folder).first_delivery())


def normalize_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return normalised category values with their row and spelling counts."""
    return profiles.profile_categories(Plant(spark, folder).first_delivery())


def category_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift in each category column between the first and next deliveries."""
    plant = Plant(spark, folder)
    return profiles.category_drift(plant.first_delivery(), plant.next_delivery())


def misspelled_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return IDs that fail to join due to case or padding, with their most frequent spelling."""
    return profiles.find_misspelled_ids(Plant(spark, folder).first_delivery())


def source_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile null counts, distinct counts, ranges and lengths for every raw column."""
    return profiles.profile_sources(Plant(spark, folder).first_delivery())


def reading_range_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count out-of-range and inconsistent readings that reach the fact table, per line."""
    measures = (*RATES, "produced_qty", "scrap_qty", "temperature_c", "energy_kwh")
    return audits.audit_impossible_values(Plant(spark, folder).readings(*measures))


def operator_assignment_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each line's readings by operator status: missing, unknown, other factory/line or home."""
    plant = Plant(spark, folder)
    return audits.audit_operator_assignments(
        plant.readings("produced_qty", "operator_id"),
        plant.operators("factory_id", "primary_line"),
    )


def window_reading_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each maintenance window against its reported downtime and its line's readings."""
    plant = Plant(spark, folder)
    return audits.audit_window_activity(
        plant.events("downtime_min"), plant.readings("produced_qty")
    )


def maintenance_signal_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each line's readings whose maintenance signal agrees or disagrees with the log."""
    fact = Plant(spark, folder).fact(
        "planned_qty",
        "produced_qty",
        "maintenance_type_signal",
        "in_maintenance_window",
    )
    return audits.audit_maintenance_signals(fact)


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of over two hours between readings and flag any that overlap maintenance."""
    plant = Plant(spark, folder)
    return audits.find_reading_gaps(plant.readings(), plant.events())
