"""Queries that train and apply the models on a folder of Parquet exports.

Predictive models train on data before ``cutoff`` and score data from then on, so predictions can
be compared with actual outcomes. Models are saved to ``out``, or to scratch space if it is
omitted, and loaded from there for scoring.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millwright.models import (
    anomalies,
    breakdown_risk,
    energy,
    forecast,
    maintenance_cost,
    regimes,
    scrap_causes,
    scrap_effects,
)
from millwright.plans.plant import Plant
from millwright.plans.terms import SENSORS
from millwright.sources.scratch import checkpoint, resolve_output_folder
from millwright.sources.sinks import save_as_parquet

CUTOFF = datetime(2025, 4, 7, tzinfo=UTC)


def breakdown_risk_model(
    spark: SparkSession, folder: str, out: str | None = None, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the four-hour breakdown risk and actual label of producing readings from the cutoff on."""
    plant = Plant(spark, folder)
    path = resolve_output_folder(spark, out)
    labelled = checkpoint(
        breakdown_risk.label_readings(
            plant.readings("produced_qty", *SENSORS), plant.events("reason_norm")
        )
    )
    breakdown_risk.train(labelled, cutoff, path)
    holdout = labelled.filter(col("timestamp_ts") >= cutoff)
    return breakdown_risk.score(holdout, path).drop(*SENSORS)


def maintenance_cost_model(
    spark: SparkSession, folder: str, out: str | None = None, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Compare event costs from the cutoff on with predictions from type, duration and spare parts."""
    events = Plant(spark, folder).events(
        "maintenance_type_norm", "parts_used", "cost_eur"
    )
    path = resolve_output_folder(spark, out)
    maintenance_cost.train(events, cutoff, path)
    return maintenance_cost.score(events.filter(col("start_ts") >= cutoff), path)


def sensor_anomaly_scores(
    spark: SparkSession, folder: str, out: str | None = None, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Score each reading from the cutoff on for sensor anomalies relative to its line."""
    readings = Plant(spark, folder).readings("produced_qty", *SENSORS)
    models = save_as_parquet(
        anomalies.train(readings, cutoff), resolve_output_folder(spark, out)
    )
    return anomalies.score(readings.filter(col("timestamp_ts") >= cutoff), models)


def line_output_forecast(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return each line's forecast and actual output for the seven days from the cutoff."""
    readings = Plant(spark, folder).readings("produced_qty")
    return forecast.forecast_output(readings, cutoff.astimezone(UTC).date())


def operating_regimes(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Cluster the valid readings into four operating regimes by their sensor values."""
    readings = checkpoint(
        regimes.select_valid_readings(Plant(spark, folder).readings(*SENSORS))
    )
    path = resolve_output_folder(spark, out)
    regimes.train(readings, path)
    return regimes.assign_regimes(readings, path)


def energy_baseline_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each line's base load and energy per unit."""
    return energy.fit_energy_baselines(
        Plant(spark, folder).readings("produced_qty", "energy_kwh")
    )


def adjusted_scrap_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate operator and product scrap rates, each adjusted for the other."""
    readings = Plant(spark, folder).readings("produced_qty", "scrap_qty", "operator_id")
    return scrap_effects.fit_adjusted_scrap_rates(readings)


def scrap_root_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the factor combinations that account for the most excess scrap."""
    plant = Plant(spark, folder)
    return scrap_causes.find_scrap_causes(
        plant.fact(*scrap_causes.FACT_COLUMNS), plant.events()
    )


def trial_scrap_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the factor combinations associated with higher scrap in trial runs of new products."""
    plant = Plant(spark, folder, readings_from="trial_readings")
    fact = plant.fact(*scrap_causes.FACT_COLUMNS)
    # Trials set sensors high or low on purpose, so any deviation from the mean counts as high or low.
    return scrap_causes.find_scrap_causes(fact, plant.events(), sensor_band=0)
