"""Multivariate anomaly detection on three sensors, using each line's history as the baseline."""

from __future__ import annotations

from datetime import datetime
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_samp,
    get,
    stddev,
    try_divide,
    when,
)

from millwright.functions.columns import all_of
from millwright.functions.numbers import null_as_zero, varies
from millwright.operators.joins import lookup
from millwright.plans.terms import (
    LINE,
    READING_KEY,
    SENSORS,
    has_valid_sensors,
    is_producing,
)

MIN_TRAINING_READINGS = 30
# Below this determinant the sensors are nearly collinear and the correlation matrix is treated
# as singular.
MIN_DETERMINANT = 1e-6


def train(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit per-line means, standard deviations and correlations on readings before ``cutoff``."""
    correlations = [
        try_divide(covar_samp(sensor_a, sensor_b), stddev(sensor_a) * stddev(sensor_b))
        for sensor_a, sensor_b in combinations(SENSORS, 2)
    ]
    return (
        _filter_valid_readings(readings)
        .filter(col("timestamp_ts") < cutoff)
        .groupBy(*LINE)
        .agg(
            count("*").alias("training_count"),
            all_of(map(varies, SENSORS)).alias("all_vary"),
            array(*map(avg, SENSORS)).alias("means"),
            array(*map(stddev, SENSORS)).alias("stddevs"),
            array(*correlations).alias("correlations"),
        )
    )


def score(readings: DataFrame, models: DataFrame) -> DataFrame:
    """Return each reading's squared Mahalanobis distance, or null without a valid line model."""
    x, y, z = (
        try_divide(col(sensor) - get("means", index), get("stddevs", index))
        for index, sensor in enumerate(SENSORS)
    )
    xy, xz, yz = (get("correlations", index) for index in range(3))
    # Invert the 3 x 3 correlation matrix by dividing its adjugate by its determinant.
    determinant = 1 + 2 * xy * xz * yz - xy * xy - xz * xz - yz * yz
    squared_terms = (
        (1 - yz * yz) * x * x + (1 - xz * xz) * y * y + (1 - xy * xy) * z * z
    )
    cross_terms = (
        (xz * yz - xy) * x * y + (xy * yz - xz) * x * z + (xy * xz - yz) * y * z
    )
    is_valid_model = (
        (col("training_count") >= MIN_TRAINING_READINGS)
        & col("all_vary")
        & (determinant >= MIN_DETERMINANT)
    )
    return lookup(_filter_valid_readings(readings), models, LINE).select(
        *READING_KEY,
        null_as_zero("training_count").alias("training_count"),
        when(is_valid_model, (squared_terms + 2 * cross_terms) / determinant).alias(
            "anomaly_score"
        ),
    )


def _filter_valid_readings(readings: DataFrame) -> DataFrame:
    return readings.filter(is_producing() & has_valid_sensors())
