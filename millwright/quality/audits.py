"""Audits of cleaned data for issues that row-level validation cannot detect or does not reject."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, when

from millwright.functions.columns import any_of, flag, null_as_false
from millwright.functions.numbers import sum_where
from millwright.functions.times import (
    MINUTE,
    period_index,
    to_micros,
    micros_between,
    time_between,
)
from millwright.operators.asof import asof_join, greatest_before
from millwright.operators.interval_join import sum_over_intervals
from millwright.operators.intervals import Intervals
from millwright.operators.joins import join_dimension
from millwright.plans.terms import (
    ABSOLUTE_ZERO_C,
    LINE,
    RATES,
    is_producing,
    has_category_value,
    lost_units,
)

OEE_TOLERANCE = 0.01
DOWNTIME_TOLERANCE_MIN = 1


def audit_impossible_values(readings: DataFrame) -> DataFrame:
    """Count the readings that fail each range or consistency check, per line."""
    expected_oee = col("availability") * col("performance") * col("quality")
    violations = {
        "rate_out_of_range": any_of(~col(rate).between(0, 1) for rate in RATES),
        "oee_mismatch": F.abs(col("oee") - expected_oee) > OEE_TOLERANCE,
        "scrap_above_output": col("scrap_qty") > col("produced_qty"),
        "negative_energy": col("energy_kwh") < 0,
        "impossible_temperature": col("temperature_c") < ABSOLUTE_ZERO_C,
    }
    return readings.groupBy(*LINE).agg(
        count("*").alias("reading_count"),
        *[count_if(condition).alias(name) for name, condition in violations.items()],
    )


def audit_operator_assignments(readings: DataFrame, operators: DataFrame) -> DataFrame:
    """Aggregate each line's readings by operator assignment status.

    The operator is missing, not in the roster, from another factory or line, or on their home line.
    """
    roster = operators.select(
        "operator_id",
        lit(True).alias("is_known"),
        col("factory_id").alias("home_factory"),
        "primary_line",
    )
    status = (
        when(col("operator_id").isNull(), "missing")
        .when(col("is_known").isNull(), "unknown")
        .when(~col("home_factory").eqNullSafe(col("factory_id")), "other_factory")
        .when(~col("primary_line").eqNullSafe(col("line_id")), "other_line")
        .otherwise("home")
    )
    assignments = readings.groupBy(*LINE, "operator_id").agg(
        count("*").alias("readings"), F.sum("produced_qty").alias("produced_qty")
    )
    return (
        join_dimension(assignments, roster, ["operator_id"])
        .groupBy(*LINE, status.alias("status"))
        .agg(
            F.sum("readings").alias("reading_count"),
            count("operator_id").alias("operator_count"),
            F.sum("produced_qty").alias("produced_qty"),
        )
    )


def audit_window_activity(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Compare each maintenance window's duration to reported downtime and sum output during it."""
    windows = events.select("event_id", *LINE, "downtime_min", "start_ts", "end_ts")
    measures = {
        "reading_count": lit(1),
        "producing_readings": flag(is_producing()),
        "produced_qty": col("produced_qty"),
    }
    duration = time_between("start_ts", "end_ts", MINUTE)
    return sum_over_intervals(
        Intervals(windows, LINE), readings, "timestamp_ts", **measures
    ).select(
        "event_id",
        *LINE,
        "downtime_min",
        duration.alias("window_min"),
        (F.abs(duration - col("downtime_min")) > DOWNTIME_TOLERANCE_MIN).alias(
            "downtime_mismatch"
        ),
        *measures,
    )


def audit_maintenance_signals(fact: DataFrame) -> DataFrame:
    """Reconcile each line's maintenance signal with the maintenance log.

    A reading is confirmed if it signals maintenance inside a logged window, unlogged if it does so
    outside all windows, and unsignalled if it falls in a window without a signal. Unlogged work is
    missing from all cost and downtime metrics.
    """
    is_signalled = has_category_value("maintenance_type_signal")
    is_logged = col("in_maintenance_window") == 1
    return fact.groupBy(*LINE).agg(
        count_if(is_signalled & is_logged).alias("confirmed_readings"),
        count_if(is_signalled & ~is_logged).alias("unlogged_readings"),
        count_if(~is_signalled & is_logged).alias("unsignalled_readings"),
        sum_where(is_signalled & ~is_logged, lost_units()).alias("unlogged_lost_qty"),
    )


def find_reading_gaps(
    readings: DataFrame,
    events: DataFrame,
    gap_threshold: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Find each line's reading gaps over ``gap_threshold`` and flag any that overlap maintenance."""
    # A qualifying gap cannot fit inside a threshold-sized time bucket, so only each bucket's first
    # and last readings matter. The window processes one row per bucket at any sampling rate.
    buckets = readings.groupBy(
        *LINE, period_index("timestamp_ts", gap_threshold).alias("period")
    ).agg(
        F.min("timestamp_ts").alias("gap_end"), F.max("timestamp_ts").alias("last_ts")
    )
    gap_start = lag("last_ts").over(Window.partitionBy(*LINE).orderBy("period"))
    gaps = buckets.select(*LINE, gap_start.alias("gap_start"), "gap_end").filter(
        micros_between("gap_start", "gap_end") > to_micros(gap_threshold)
    )
    latest_maintenance_end = greatest_before(events, "start_ts", "end_ts")
    return asof_join(
        gaps, LINE, "gap_end", maintained_until=latest_maintenance_end
    ).select(
        *gaps.columns,
        time_between("gap_start", "gap_end").alias("gap_s"),
        null_as_false(col("maintained_until") > col("gap_start")).alias(
            "during_maintenance"
        ),
    )
