"""Backtest vibration alarm thresholds against historical telemetry and breakdowns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, explode, lit

from millwright.functions.numbers import is_finite, null_as_zero
from millwright.functions.times import MICROSECOND, add_duration, time_between
from millwright.operators.interval_join import interval_join
from millwright.operators.interval_merge import merge_intervals
from millwright.operators.intervals import Intervals
from millwright.plans.terms import LINE, is_breakdown
from millwright.sources.scratch import checkpoint, materialize

VIBRATION_THRESHOLDS_MM_S = (3.0, 3.5, 4.0, 4.5, 5.0)
# Maximum gap between above-threshold readings that are grouped into the same alarm.
MAX_GAP = timedelta(minutes=90)
# An alarm predicts any breakdown on its line that starts within this time after it is raised.
HORIZON = timedelta(hours=4)

_THRESHOLD_COLUMN = "limit_mm_s"


def backtest_thresholds(
    readings: DataFrame,
    events: DataFrame,
    thresholds: Sequence[float] = VIBRATION_THRESHOLDS_MM_S,
) -> DataFrame:
    """Compute alarm metrics per factory and threshold.

    Reports the number of alarms, false alarms, breakdowns and predicted breakdowns, and the mean
    lead time.
    """
    exploded_thresholds = explode(lit(sorted(set(thresholds))).cast("array<double>"))
    readings = materialize(readings.select(*LINE, "timestamp_ts", "vibration_mm_s"))
    breakdowns = materialize(
        events.filter(is_breakdown()).select(*LINE, "event_id", "start_ts")
    )
    alarms = checkpoint(
        _detect_alarms(readings.withColumn(_THRESHOLD_COLUMN, exploded_thresholds))
    )
    # Alarms for a threshold are more than MAX_GAP apart, which bounds the fan-out per breakdown.
    matches = checkpoint(
        interval_join(
            breakdowns, "start_ts", Intervals(alarms, LINE, "since", "until"), "inner"
        )
    )

    group_keys = ["factory_id", _THRESHOLD_COLUMN]
    alarm_counts = alarms.groupBy(group_keys).agg(count("*").alias("raised"))
    true_positive_counts = matches.groupBy(group_keys).agg(
        count_distinct("line_id", "raised_at").alias("justified")
    )
    prediction_stats = (
        matches.groupBy(*group_keys, "event_id")
        .agg(F.max(time_between("raised_at", "start_ts")).alias("lead_s"))
        .groupBy(group_keys)
        .agg(count("*").alias("warned"), avg("lead_s").alias("avg_lead_s"))
    )
    report = (
        breakdowns.select("factory_id", "event_id")
        .unionByName(readings.select("factory_id"), allowMissingColumns=True)
        .groupBy("factory_id")
        .agg(count("event_id").alias("breakdown_count"))
        .withColumn(_THRESHOLD_COLUMN, exploded_thresholds)
    )
    for metrics in (alarm_counts, true_positive_counts, prediction_stats):
        report = report.join(metrics, group_keys, "left")
    return report.select(
        *group_keys,
        null_as_zero("raised").alias("alarm_count"),
        (null_as_zero("raised") - null_as_zero("justified")).alias("false_alarms"),
        "breakdown_count",
        null_as_zero("warned").alias("warned_breakdowns"),
        "avg_lead_s",
    )


def _detect_alarms(readings: DataFrame) -> DataFrame:
    """Return the trigger time and prediction window of each alarm, per line and threshold."""
    exceedances = readings.filter(
        is_finite("vibration_mm_s") & (col("vibration_mm_s") > col(_THRESHOLD_COLUMN))
    )
    gap_windows = exceedances.select(
        *LINE,
        _THRESHOLD_COLUMN,
        "timestamp_ts",
        add_duration("timestamp_ts", MAX_GAP).alias("reach"),
    ).distinct()
    return merge_intervals(
        Intervals(gap_windows, [*LINE, _THRESHOLD_COLUMN], "timestamp_ts", "reach")
    ).select(
        *LINE,
        _THRESHOLD_COLUMN,
        col("span_start").alias("raised_at"),
        add_duration("span_start", MICROSECOND).alias("since"),
        add_duration("span_start", HORIZON).alias("until"),
    )
