"""Rolling statistics over a trailing time window, for keys with any number of rows.

A sliding window frame processes every row of every frame, which takes quadratic time on a hot key
and runs in a single task. This module derives the statistics from running sums instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    when,
)

from millwright.functions.numbers import null_as_zero
from millwright.functions.times import period_index, to_micros
from millwright.operators.joins import lookup
from millwright.operators.scans import Running, with_running_aggregates
from millwright.sources.scratch import checkpoint

# Sort by time, then by side. ``_spread`` is a salt that lets tied rows span multiple slices.
_ORDER = ["_at", "_side", "_spread"]


def trailing_moments(
    df: DataFrame, on: Sequence[str], at: str, lookback: timedelta, value_col: str
) -> DataFrame:
    """Compute statistics of ``value_col`` over each row's window ``[at - lookback, at)``.

    Values must be finite. Adds ``trailing_count``, ``trailing_mean`` and ``trailing_stddev``, the
    sample standard deviation, which is exactly 0 when all values are equal.

    Summing raw squares causes catastrophic cancellation when values are large and close together.
    To avoid this, each half of the window is shifted by an anchor value it always contains: the
    one next to the period boundary where the window is split.
    """
    df = checkpoint(df)
    points = df.select(*on, at, value_col, period_index(at, lookback).alias("_period"))
    timestamped_value = struct(at, value_col)
    anchors = points.groupBy(*on, "_period").agg(
        F.max(timestamped_value)[value_col].alias("_older_anchor"),
        F.min(timestamped_value)[value_col].alias("_newer_anchor"),
    )

    def build_power_sum_terms(half: str) -> dict[str, Column]:
        delta = col(value_col) - col(f"{half}_anchor")
        return {
            f"{half}_n": lit(1),
            f"{half}_sum": delta,
            f"{half}_squares": delta * delta,
        }

    def compute_moments(half: str) -> tuple[Column, Column, Column]:
        count = col(f"{half}_n")
        total = col(f"{half}_sum")
        sum_sq_dev = col(f"{half}_squares") - total * total / count
        return (
            null_as_zero(count),
            col(f"{half}_anchor") + total / count,
            null_as_zero(sum_sq_dev),
        )

    half_sums = _sum_trailing_halves(
        df,
        lookup(points, anchors, [*on, "_period"]),
        on,
        at,
        lookback,
        older={
            **build_power_sum_terms("_older"),
            "_older_anchor": col("_older_anchor"),
        },
        newer={
            **build_power_sum_terms("_newer"),
            "_newer_anchor": col("_newer_anchor"),
        },
        constants=("_older_anchor", "_newer_anchor"),
    )
    older_n, older_mean, older_sum_sq_dev = compute_moments("_older")
    newer_n, newer_mean, newer_sum_sq_dev = compute_moments("_newer")
    count = older_n + newer_n
    newer_weight = try_divide(newer_n, count)
    mean_diff = null_as_zero(newer_mean - older_mean)
    sum_sq_dev = (
        older_sum_sq_dev
        + newer_sum_sq_dev
        + mean_diff * mean_diff * older_n * newer_weight
    )
    return half_sums.select(
        *df.columns,
        count.alias("trailing_count"),
        (coalesce(older_mean, newer_mean) + mean_diff * newer_weight).alias(
            "trailing_mean"
        ),
        when(count > 1, sqrt(try_divide(sum_sq_dev, count - 1))).alias(
            "trailing_stddev"
        ),
    )


def _sum_trailing_halves(
    df: DataFrame,
    points: DataFrame,
    on: Sequence[str],
    at: str,
    lookback: timedelta,
    older: Mapping[str, Column],
    newer: Mapping[str, Column],
    constants: Sequence[str] = (),
) -> DataFrame:
    """Sum each row's trailing window in two halves.

    With time divided into periods of length ``lookback``, a window covers the end of the previous
    period (``older``) and the start of the current one (``newer``). After copying each period's
    points into the next, the older half is a reverse running sum to the row's offset in the period
    and the newer half is a forward running sum to it. Measures named in ``constants`` are constant
    within a period and are passed through rather than summed.
    """

    def build_position_cols(period_shift: int, side: int) -> list[Column]:
        return [
            (period_index(at, lookback) + period_shift).alias("_period"),
            pmod(unix_micros(at), lit(to_micros(lookback))).alias("_at"),
            lit(side).alias("_side"),
        ]

    measures = {**older, **newer}
    agg_fns = {name: F.max if name in constants else F.sum for name in measures}
    timestamp_totals = points.groupBy(*on, at).agg(
        *[agg_fns[name](measure).alias(name) for name, measure in measures.items()]
    )

    def build_point(half: Mapping[str, Column], period_shift: int) -> Column:
        measure_cols = [
            when(lit(name in half), col(name)).alias(name) for name in measures
        ]
        return struct(*build_position_cols(period_shift, side=1), *measure_cols)

    # A point at the same offset as a row sorts after it, so the forward sum excludes it (same
    # timestamp) and the reverse sum includes it (exactly ``lookback`` earlier).
    timeline = df.select(
        "*", F.hash("*").alias("_spread"), *build_position_cols(0, side=0)
    ).unionByName(
        timestamp_totals.select(
            *on, inline(array(build_point(newer, 0), build_point(older, 1)))
        ),
        allowMissingColumns=True,
    )
    aggregates = {
        name: Running(agg_fns[name], name, reverse=name in older) for name in measures
    }
    running_sums = with_running_aggregates(
        timeline, [*on, "_period"], _ORDER, **aggregates
    )
    return running_sums.filter(col("_side") == 0).drop("_period", *_ORDER)
