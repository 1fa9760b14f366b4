"""Predict the probability that a producing line breaks down within the next few hours.

Many breakdowns are preceded by sensors drifting away from their line's baseline. The model is a
logistic regression on those drifts, and is saved together with the per-line baselines.
Each reading is scored independently of other readings.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    rint,
    stddev,
    struct,
    try_divide,
    when,
)

from millwright.functions.numbers import finite_or_null, null_as_zero
from millwright.maintenance.follow_ups import flag_upcoming_breakdown
from millwright.operators.joins import lookup
from millwright.plans.terms import (
    LINE,
    READING_KEY,
    SENSORS,
    is_producing,
    valid_sensor_value,
)
from millwright.sources.scratch import checkpoint
from millwright.sources.sinks import save_as_parquet
from millwright.sources.storage import join_path

HORIZON = timedelta(hours=4)

# A line with fewer valid values than this falls back to the average baseline of all lines.
_MIN_VALUES = 20
# Drifts are in standard deviations. They are clipped so that one spike cannot saturate the
# prediction, and quantised so that the number of distinct training examples stays bounded.
_MAX_DRIFT = 4.0
_DRIFT_STEP = 0.125
_DRIFTS = [f"{sensor}_drift" for sensor in SENSORS]


def label_readings(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Return the producing readings, with ``label`` 1 if a breakdown starts within ``HORIZON``."""
    producing = readings.filter(is_producing()).select(*READING_KEY, *SENSORS)
    labelled = flag_upcoming_breakdown(
        producing, "timestamp_ts", events, HORIZON, "label"
    )
    return labelled.withColumn("label", col("label").cast("int"))


def train(labelled: DataFrame, cutoff: datetime, path: str) -> None:
    """Fit the model on the data available at ``cutoff`` and save it under ``path``.

    Readings within ``HORIZON`` of the cutoff are excluded, as their labels would leak later events.
    """
    history = labelled.filter(col("timestamp_ts") < cutoff - HORIZON)
    baselines = save_as_parquet(
        _compute_line_baselines(history), join_path(path, "levels")
    )
    examples = _with_drifts(history, baselines).groupBy(*_DRIFTS, "label").count()
    # One zero-drift example per class keeps the fit defined when the history lacks either class.
    prior = labelled.sparkSession.range(2, numPartitions=1).select(
        *[lit(0.0) for _ in _DRIFTS], col("id").cast("int"), lit(1)
    )
    regression = LogisticRegression(weightCol="count", regParam=1e-4)
    model = regression.fit(checkpoint(_with_features(examples.union(prior))))
    model.write().overwrite().save(join_path(path, "model"))


def score(readings: DataFrame, path: str) -> DataFrame:
    """Add a ``risk`` column using the saved model. Missing sensor values count as zero drift."""
    baselines = readings.sparkSession.read.parquet(join_path(path, "levels"))
    model = LogisticRegressionModel.load(join_path(path, "model"))
    scored = model.transform(_with_features(_with_drifts(readings, baselines)))
    return scored.select(
        *readings.columns, vector_to_array(col("probability"))[1].alias("risk")
    )


def _with_features(drifts: DataFrame) -> DataFrame:
    return drifts.withColumn("features", array_to_vector(array(*_DRIFTS)))


def _compute_line_baselines(history: DataFrame) -> DataFrame:
    def compute_baseline(value: Column) -> Column:
        moments = struct(avg(value).alias("mean"), stddev(value).alias("stddev"))
        return when(count(value) >= _MIN_VALUES, moments)

    return history.groupBy(*LINE).agg(
        *[
            compute_baseline(valid_sensor_value(sensor)).alias(f"{sensor}_level")
            for sensor in SENSORS
        ]
    )


def _with_drifts(readings: DataFrame, baselines: DataFrame) -> DataFrame:
    def average_baselines(sensor: str) -> Column:
        stats = [
            avg(finite_or_null(f"{sensor}_level.{stat}")).alias(stat)
            for stat in ("mean", "stddev")
        ]
        return struct(*stats).alias(sensor)

    def compute_drift(sensor: str) -> Column:
        baseline = coalesce(f"{sensor}_level", f"typical.{sensor}")
        z_score = try_divide(
            valid_sensor_value(sensor) - baseline["mean"], baseline["stddev"]
        )
        clipped = least(
            greatest(null_as_zero(finite_or_null(z_score)), lit(-_MAX_DRIFT)),
            lit(_MAX_DRIFT),
        )
        return rint(clipped / _DRIFT_STEP) * _DRIFT_STEP

    fallback_baselines = baselines.select(
        struct(*map(average_baselines, SENSORS))
    ).scalar()
    return (
        lookup(readings, baselines, LINE)
        .withColumn("typical", fallback_baselines)
        .select(
            *readings.columns,
            *[compute_drift(sensor).alias(f"{sensor}_drift") for sensor in SENSORS],
        )
    )
