"""Analyze readings before and after maintenance events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, try_divide, when

from millwright.functions.columns import flag
from millwright.functions.numbers import finite_or_null, is_finite
from millwright.functions.times import MICROSECOND, add_duration, time_between
from millwright.operators.asof import asof_join, greatest_before, least_after
from millwright.operators.interval_join import sum_over_intervals
from millwright.operators.intervals import Intervals
from millwright.plans.terms import LINE, READING_KEY, is_breakdown, is_producing


def compute_time_since_maintenance(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each reading's time since the last completed event and until the next breakdown.

    Events are matched by line. Ties on end or start time are broken by the lowest event ID.
    """
    event_ends = events.groupBy(*LINE, "end_ts").agg(
        F.min("event_id").alias("event_id")
    )
    breakdowns = events.filter(is_breakdown())
    return asof_join(
        readings.select(*READING_KEY),
        LINE,
        "timestamp_ts",
        finished=greatest_before(event_ends, "end_ts", struct("end_ts", "event_id")),
        coming=least_after(breakdowns, "start_ts", struct("start_ts", "event_id")),
    ).select(
        *READING_KEY,
        col("finished.event_id").alias("last_event_id"),
        time_between("finished.end_ts", "timestamp_ts").alias("since_maintenance_s"),
        col("coming.event_id").alias("next_breakdown_id"),
        time_between("timestamp_ts", "coming.start_ts").alias("until_breakdown_s"),
    )


def compute_maintenance_effect(
    events: DataFrame, readings: DataFrame, window_size: timedelta = timedelta(hours=4)
) -> DataFrame:
    """Compute mean vibration and scrap rate over ``window_size`` before and after each event.

    Only readings taken during production are included.
    """
    bounds = {
        "before": (
            add_duration("start_ts", -window_size),
            add_duration("start_ts", -MICROSECOND),
        ),
        "after": (
            add_duration("end_ts", MICROSECOND),
            add_duration("end_ts", window_size),
        ),
    }
    window_structs = [
        struct(lit(side).alias("side"), start.alias("start_ts"), end.alias("end_ts"))
        for side, (start, end) in bounds.items()
    ]
    group_keys = ["event_id", "maintenance_type_norm"]
    window_totals = sum_over_intervals(
        Intervals(
            events.select(*group_keys, *LINE, inline(array(*window_structs))), LINE
        ),
        readings.filter(is_producing()),
        "timestamp_ts",
        readings=lit(1),
        vibration_values=flag(is_finite("vibration_mm_s")),
        vibration=finite_or_null("vibration_mm_s"),
        produced=col("produced_qty"),
        scrap=col("scrap_qty"),
    )
    metrics = {
        "readings": col("readings"),
        "vibration": try_divide("vibration", "vibration_values"),
        "scrap_rate": try_divide("scrap", "produced"),
    }
    return window_totals.groupBy(*group_keys).agg(
        *[
            F.max(when(col("side") == side, metric)).alias(f"{name}_{side}")
            for name, metric in metrics.items()
            for side in bounds
        ]
    )
