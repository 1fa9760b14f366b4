"""Sensor time series: hourly resampling, spike detection and correlation with scrap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    explode,
    last,
    lead,
    least,
    lit,
    nanvl,
    sequence,
    stddev_pop,
    timestamp_micros,
    try_divide,
    when,
)

from millwright.functions.numbers import finite_or_null, is_finite, null_as_zero, varies
from millwright.functions.times import DAY, HOUR, period_index, to_micros
from millwright.operators.trailing import trailing_moments
from millwright.plans.terms import LINE, READING_KEY, SENSORS, is_producing


def hourly_series(readings: DataFrame, max_fill_hours: int = 6) -> DataFrame:
    """Compute each line's hourly sensor means, forward-filling for up to ``max_fill_hours``.

    The series ends at the line's last reading. Readings are pre-aggregated, so the window
    functions process one row per hour regardless of a line's sampling rate.
    """
    hour = col("hour")
    hourly_means = readings.groupBy(
        *LINE, period_index("timestamp_ts", HOUR).alias("hour")
    ).agg(
        count("*").alias("reading_count"),
        *[avg(finite_or_null(sensor)).alias(sensor) for sensor in SENSORS],
    )
    line_window = Window.partitionBy(*LINE).orderBy(hour)
    gap_hours = null_as_zero(lead(hour).over(line_window) - hour - 1)
    is_measured = col("ahead") == 0
    series = (
        hourly_means.withColumn("bridged", least(gap_hours, lit(max_fill_hours)))
        .withColumn("ahead", explode(sequence(lit(0), "bridged")))
        .select(
            *LINE,
            (hour + col("ahead")).alias("hour"),
            *[
                when(is_measured, col(name)).alias(name)
                for name in ("reading_count", *SENSORS)
            ],
        )
    )
    fill_window = line_window.rangeBetween(-max_fill_hours, 0)
    return series.select(
        *LINE,
        timestamp_micros(hour * to_micros(HOUR)).alias("hour_start"),
        null_as_zero("reading_count").alias("reading_count"),
        *[
            last(sensor, ignorenulls=True).over(fill_window).alias(sensor)
            for sensor in SENSORS
        ],
    )


def sensor_spikes(
    readings: DataFrame,
    sensor: str = "vibration_mm_s",
    lookback: timedelta = DAY,
    min_readings: int = 12,
    z_threshold: float = 4.0,
) -> DataFrame:
    """Return readings taken during production whose absolute z-score exceeds ``z_threshold``.

    The baseline is the line's trailing ``lookback`` period and needs at least ``min_readings``.
    """
    samples = readings.filter(is_producing() & is_finite(sensor)).select(
        *READING_KEY, sensor
    )
    z_score = try_divide(col(sensor) - col("trailing_mean"), "trailing_stddev")
    return (
        trailing_moments(samples, LINE, "timestamp_ts", lookback, sensor)
        .select(
            *samples.columns,
            col("trailing_count").alias("baseline_count"),
            col("trailing_mean").alias("baseline_mean"),
            nanvl(z_score, lit(None)).alias("z_score"),
        )
        .filter(
            (col("baseline_count") >= min_readings) & (F.abs("z_score") > z_threshold)
        )
    )


def sensor_scrap_correlation(readings: DataFrame) -> DataFrame:
    """Compute each sensor's Pearson correlation with the per-reading scrap rate, by line."""
    scrap_rate = (col("scrap_qty") / col("produced_qty")).alias("scrap_rate")
    pairs = (
        readings.filter(is_producing())
        .unpivot([*LINE, scrap_rate], list(SENSORS), "sensor", "value")
        .filter(is_finite("value"))
    )
    # ``corr`` raises on a constant column in ANSI mode.
    pearson = try_divide(
        covar_pop("value", "scrap_rate"), stddev_pop("value") * stddev_pop("scrap_rate")
    )
    return pairs.groupBy(*LINE, "sensor").agg(
        count("*").alias("pair_count"),
        when(varies("value") & varies("scrap_rate"), pearson).alias("correlation"),
    )
