"""Entry points that run the streaming jobs over all available files in a Parquet export folder.

Each job stores its tables and checkpoint in ``out`` and returns its result table. Rerunning with
the same ``out`` processes only new files. If ``out`` is omitted, the job starts with empty state
in a scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.plans.plant import Plant
from millwright.sources.scratch import materialize, resolve_output_folder
from millwright.streaming.alerts import WindowAlertStream
from millwright.streaming.incidents import IncidentStream
from millwright.streaming.kpis import KpiStream


def stream_maintenance_kpi(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Compute the five maintenance KPIs for each factory."""
    job = KpiStream(spark, resolve_output_folder(spark, out))
    return job.catch_up(Plant(spark, folder).stream("maintenance_events"))


def stream_window_matches(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Return alerts for production recorded during a maintenance window."""
    plant = Plant(spark, folder)
    job = WindowAlertStream(spark, resolve_output_folder(spark, out))
    return job.catch_up(
        plant.stream("production_readings"), plant.stream("maintenance_events")
    )


def stream_stop_sessions(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Sessionize each line's stopped readings into incidents."""
    job = IncidentStream(spark, resolve_output_folder(spark, out))
    return job.catch_up(Plant(spark, folder).stream("production_readings"))
