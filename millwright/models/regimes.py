"""Identify operating regimes by k-means clustering of standardised sensor values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    floor,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from millwright.functions.numbers import finite_or_null, null_as_zero, varies
from millwright.plans.terms import READING_KEY, SENSORS, has_valid_sensors
from millwright.sources.scratch import checkpoint

# Grid cell size, in standard deviations. K-means scans its input many times, so it is fitted on
# cell centroids weighted by reading count: every reading contributes but is scanned only once.
_GRID_STEP = 0.05


def select_valid_readings(readings: DataFrame) -> DataFrame:
    """Select the key and sensor columns of readings with valid sensor values."""
    return readings.filter(has_valid_sensors()).select(*READING_KEY, *SENSORS)


def train(
    readings: DataFrame, path: str, num_regimes: int = 4, num_runs: int = 2
) -> None:
    """Cluster the output of ``select_valid_readings`` and save the scaling and centres as one row.

    K-means can converge to a poor local optimum, so the best of ``num_runs`` fits is kept. Regimes
    are numbered in ascending order of vibration.
    """
    stddev_exprs = [
        null_as_zero(when(varies(name), stddev_pop(name))) for name in SENSORS
    ]
    means, stddevs, count = readings.select(
        array(*[null_as_zero(avg(name)) for name in SENSORS]),
        array(*stddev_exprs),
        F.count("*"),
    ).first()
    centres = [[0.0] * len(SENSORS)]
    if count:
        cells = checkpoint(
            _aggregate_grid_cells(readings, _standardise_sensors(means, stddevs))
        )
        kmeans = KMeans(k=num_regimes, weightCol="count", maxIter=300, tol=1e-4)
        fits = [kmeans.setSeed(seed).fit(cells) for seed in range(num_runs)]
        best_fit = min(fits, key=lambda fit: fit.summary.trainingCost)
        centres = sorted(centre.tolist() for centre in best_fit.clusterCenters())
    model = readings.sparkSession.range(1, numPartitions=1).select(
        lit(means).alias("means"),
        lit(stddevs).alias("stddevs"),
        lit(centres).alias("centres"),
    )
    model.write.mode("overwrite").parquet(path)


def assign_regimes(readings: DataFrame, path: str) -> DataFrame:
    """Return each key from ``select_valid_readings`` with the ``regime`` of its nearest saved centre."""
    model = readings.sparkSession.read.parquet(path).first()
    features = _standardise_sensors(model.means, model.stddevs)
    squared_distances = array(
        *[
            sum(
                (value - coord) * (value - coord)
                for value, coord in zip(features, centre)
            )
            for centre in model.centres
        ]
    )
    nearest = array_position("distances", array_min("distances")) - 1
    return readings.withColumn("distances", squared_distances).select(
        *READING_KEY, nearest.cast("int").alias("regime")
    )


def _standardise_sensors(
    means: Sequence[float], stddevs: Sequence[float]
) -> list[Column]:
    return [
        null_as_zero(finite_or_null(try_divide(col(sensor) - mean, lit(stddev))))
        for sensor, mean, stddev in zip(SENSORS, means, stddevs)
    ]


def _aggregate_grid_cells(readings: DataFrame, features: Sequence[Column]) -> DataFrame:
    centroid = array_to_vector(array(*[avg(value) for value in features]))
    return (
        readings.groupBy(*[floor(value / _GRID_STEP) for value in features])
        .agg(centroid.alias("features"), F.count("*").alias("count"))
        .select("features", "count")
    )
