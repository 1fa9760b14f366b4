"""Entry points for running maintenance reports on a folder of Parquet exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millwright.maintenance import alarms, costs, follow_ups, impact, outages, spares
from millwright.plans.plant import Plant


def merged_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each line's maintenance windows into continuous outages."""
    events = Plant(spark, folder).events("reason_norm", "downtime_min", "cost_eur")
    return outages.merge_outages(events)


def line_daily_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's daily availability for days with maintenance."""
    return outages.compute_daily_availability(
        Plant(spark, folder).events("reason_norm")
    )


def line_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's mean time between failures (MTBF) and mean time to repair (MTTR)."""
    return outages.compute_line_reliability(Plant(spark, folder).events("reason_norm"))


def factory_outage_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak number of concurrent line outages per factory."""
    return outages.compute_outage_peaks(Plant(spark, folder).events())


def overlapping_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of overlapping maintenance windows on the same line."""
    return outages.find_overlapping_windows(Plant(spark, folder).events())


def technician_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Return each technician's booked time, busy time and peak concurrent jobs."""
    return outages.compute_technician_workload(
        Plant(spark, folder).events("technician_id")
    )


def maintenance_due_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each event was followed by planned maintenance by its next due date."""
    return follow_ups.compute_due_date_compliance(
        Plant(spark, folder).events("reason_norm", "next_due_date_dt")
    )


def repeat_breakdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the breakdown rate within one day after maintenance, by type and outcome."""
    events = Plant(spark, folder).events(
        "maintenance_type_norm", "reason_norm", "outcome_norm"
    )
    return follow_ups.compute_repeat_breakdown_rates(events)


def breakdown_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Return time-to-breakdown survival curves by maintenance outcome."""
    return follow_ups.estimate_breakdown_survival(
        Plant(spark, folder).events("reason_norm", "outcome_norm")
    )


def time_since_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading's time since the last maintenance and until the next breakdown."""
    plant = Plant(spark, folder)
    return impact.compute_time_since_maintenance(
        plant.readings(), plant.events("reason_norm")
    )


def maintenance_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean vibration and scrap rate for the four hours before and after each event."""
    plant = Plant(spark, folder)
    readings = plant.readings("produced_qty", "scrap_qty", "vibration_mm_s")
    return impact.compute_maintenance_effect(
        plant.events("maintenance_type_norm"), readings
    )


def fact_maintenance_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each line's maintenance cost per unit from the fact table."""
    fact = Plant(spark, folder).fact(
        "produced_qty",
        "maintenance_event_id",
        "maintenance_downtime_min",
        "maintenance_cost_eur",
        "in_maintenance_window",
    )
    return costs.compute_cost_per_line(fact)


def maintenance_cost_by_order(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate maintenance cost and downtime to the interrupted work orders."""
    plant = Plant(spark, folder)
    return costs.allocate_cost_by_order(
        plant.events("downtime_min", "cost_eur"), plant.readings()
    )


def spare_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return usage statistics per factory and spare part."""
    return spares.compute_spare_usage(
        Plant(spark, folder).events("reason_norm", "parts_used")
    )


def frequent_spare_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return sets of spare parts that are frequently used in the same event."""
    return spares.find_frequent_spare_sets(Plant(spark, folder).events("parts_used"))


def alarm_limit_backtest(
    spark: SparkSession,
    folder: str,
    limits: Sequence[float] = alarms.VIBRATION_THRESHOLDS_MM_S,
) -> DataFrame:
    """Backtest each vibration threshold and report its total and false alarm counts."""
    plant = Plant(spark, folder)
    readings = plant.readings("vibration_mm_s")
    return alarms.backtest_thresholds(readings, plant.events("reason_norm"), limits)
