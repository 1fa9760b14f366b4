"""Resumable backfill of the fact table, with daily partitions that can be rebuilt individually."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from millwright.functions.times import parse_timestamp, utc_date
from millwright.jobs.tables import fact_table, readings_table
from millwright.operators.joins import ALL_KEYS_SETTING
from millwright.plans.cleaning import (
    READING_RULES,
    clean_events,
    clean_operators,
    clean_readings,
)
from millwright.plans.fact import build_fact_table
from millwright.plans.plant import Delivery
from millwright.session import temporary_setting
from millwright.sources.partitioned import PartitionManifest
from millwright.sources.scratch import scratch_scope, temporary_copy
from millwright.sources.storage import join_path

log = logging.getLogger(__name__)


def backfill(
    batch: Delivery,
    path: str,
    first_day: date = date.min,
    last_day: date = date.max,
    *,
    rebuild: bool = False,
    days_per_step: int = 31,
) -> list[str]:
    """Build the pending partitions in an inclusive UTC date range and return their ISO dates.

    Completed days are checkpointed in the table's folder after every step, so rerunning after an
    interruption resumes with the remaining days. Partitions outside the range are never modified.

    Args:
        rebuild: Mark the whole range as pending first, and clear its partitions for which the
            batch has no readings. Resume an interrupted rebuild with ``rebuild=False``.
        days_per_step: Days built per Spark job. Raw timestamps are strings, which prevents data
            skipping, so each step scans all readings. An interruption loses at most one step.
    """
    spark = batch.readings.sparkSession
    table = fact_table(spark, path)
    manifest = PartitionManifest(spark, join_path(path, "_backfill", "finished.json"))

    def filter_to_range(days: set[str]) -> set[str]:
        return {
            day for day in days if first_day.isoformat() <= day <= last_day.isoformat()
        }

    timestamps_df = READING_RULES.valid(batch.readings).select(
        col("timestamp_ts").alias("timestamp")
    )
    row_counts = table.row_counts(timestamps_df)
    days_with_readings = set(row_counts)
    completed_days = manifest.load()
    if rebuild:
        table.clear(filter_to_range(table.partitions()) - days_with_readings)
        completed_days -= filter_to_range(completed_days)
        manifest.save(completed_days)

    pending_days = sorted(filter_to_range(days_with_readings) - completed_days)
    if not pending_days:
        return []

    # The date is part of a reading's key, so readings can be filtered before cleaning.
    # Events cannot: the version kept by deduplication may span other dates than a discarded one.
    with (
        temporary_copy(clean_events(batch.events)) as events_df,
        temporary_copy(clean_operators(batch.roster)) as operators_df,
    ):
        for offset in range(0, len(pending_days), days_per_step):
            step_days = pending_days[offset : offset + days_per_step]
            date_literals = [lit(day).cast("date") for day in step_days]
            readings_df = batch.readings.filter(
                utc_date(parse_timestamp("timestamp")).isin(date_literals)
            )
            overlaps_step = (utc_date("start_ts") <= date_literals[-1]) & (
                utc_date("end_ts") >= date_literals[0]
            )
            step_counts = {day: row_counts[day] for day in step_days}
            # Use the fact table's partition bundles, expressed with the readings column names.
            cleaned_df = clean_readings(
                readings_df, within=readings_table(spark, path).bundles(step_counts)
            )
            with (
                scratch_scope(spark),
                temporary_setting(spark, ALL_KEYS_SETTING, "false"),
            ):
                step_events_df = events_df.filter(overlaps_step)
                fact_df = build_fact_table(
                    cleaned_df, step_events_df, operators_df, table.bundles(step_counts)
                )
                table.replace(fact_df, in_bundles=True)
            completed_days.update(step_days)
            manifest.save(completed_days)
            log.info(
                "Built %d days of %s, from %s to %s",
                len(step_days),
                path,
                step_days[0],
                step_days[-1],
            )
    return pending_days


def compute_daily_totals(fact_df: DataFrame) -> DataFrame:
    """Compute control totals per UTC date to reconcile a backfill against its sources."""
    return fact_df.groupBy(utc_date("timestamp").alias("fact_date")).agg(
        count("*").alias("row_count"),
        F.sum("produced_qty").alias("produced_qty"),
        F.sum("scrap_qty").alias("scrap_qty"),
        count("operator_name").alias("operator_rows"),
        F.sum("in_maintenance_window").alias("window_rows"),
        F.sum("is_unplanned_breakdown").alias("breakdown_rows"),
    )
