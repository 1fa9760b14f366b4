"""Spark session setup for the CLI and the tests."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Performance and housekeeping settings. None of them affects results.
SETTINGS = {
    # Timestamps without an offset are UTC. A UTC session parses them in one step.
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join keys across tasks, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide the skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Delete checkpoints that no DataFrame references. Long-running streams rely on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reports share their cleaning stages, so cache the generated code for reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spark re-explains the plan after every stage, and the full format is slow for wide tables.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "millwright",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a session with ``SETTINGS``, which ``settings`` may override.

    The master, memory and partition counts are left to ``spark-submit`` unless given here.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions.

    Passing it to ``repartition`` stops AQE from coalescing small but compute-heavy partitions.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def temporary_setting(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Override a session setting for the queries that run in the block."""
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        # Without this check, a block that overlaps another thread's would restore its override.
        if previous_value != value:
            spark.conf.set(setting, previous_value)
