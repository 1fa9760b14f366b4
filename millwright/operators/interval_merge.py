"""Operators for merging overlapping intervals and counting concurrent intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from millwright.functions.columns import null_as_false
from millwright.operators.intervals import Intervals
from millwright.operators.scans import (
    Running,
    assign_slices,
    with_running_aggregates,
    scan_slices,
)


def merge_intervals(intervals: Intervals, *aggregates: Column) -> DataFrame:
    """Merge intervals that overlap or share an endpoint, directly or transitively.

    Every input column is shuffled, so select only the columns that ``aggregates`` need, plus an
    ID so that large numbers of otherwise identical intervals are distributed across tasks.

    Returns:
        One row per merged span: the key, ``span_start``, ``span_end``, ``previous_end`` (the end
        of the previous span for that key) and the aggregates over the span's intervals.
    """
    on, start = intervals.on, col(intervals.start)
    # Order is irrelevant among intervals with the same start, so they can be salted across slices.
    order = [intervals.start, "_spread"]
    sliced_df = assign_slices(
        intervals.rows.withColumn("_spread", F.hash("*")), on, order
    )
    max_end_df = scan_slices(
        sliced_df, on, order, _reach=Running(F.max, intervals.end, exclusive=True)
    )
    is_span_start = ~col("_follows")
    labelled_df = scan_slices(
        max_end_df.withColumn("_follows", null_as_false(start <= col("_reach"))),
        on,
        [intervals.start, "_follows"],
        span_start=Running(F.max, when(is_span_start, start)),
    )
    return labelled_df.groupBy(*on, "span_start").agg(
        F.max(intervals.end).alias("span_end"),
        F.max(when(is_span_start, col("_reach"))).alias("previous_end"),
        *aggregates,
    )


def count_concurrent_intervals(intervals: Intervals) -> DataFrame:
    """Count the active intervals per key between consecutive interval endpoints.

    An interval that ends exactly when another starts is not concurrent with it.

    Returns:
        The key, ``step_start``, ``step_end`` and ``open_count``, for every step of positive
        length between the key's first start and last end.
    """
    endpoints = array(
        struct(col(intervals.start).alias("step_end"), lit(1).alias("change")),
        struct(col(intervals.end).alias("step_end"), lit(-1).alias("change")),
    )
    deltas = (
        intervals.rows.select(*intervals.on, inline(endpoints))
        .groupBy(*intervals.on, "step_end")
        .agg(F.sum("change").alias("change"))
    )
    steps = with_running_aggregates(
        deltas,
        intervals.on,
        ["step_end"],
        step_start=Running(F.max, "step_end", exclusive=True),
        open_count=Running(F.sum, "change", exclusive=True),
    )
    return steps.filter(col("step_start").isNotNull()).select(
        *intervals.on, "step_start", "step_end", "open_count"
    )
