"""Run-length encoding of ordered groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
)

from millwright.functions.columns import flag
from millwright.operators.joins import lookup
from millwright.operators.scans import SLICE, assign_slices
from millwright.sources.scratch import checkpoint


def collapse_runs(
    df: DataFrame, group: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse each run of consecutive rows with the same ``value_col`` (null-safe) into one row.

    Runs are detected within each slice of a group and then merged across slice boundaries. The
    first column of ``order`` is used as the row's timestamp.

    Returns:
        The group columns, ``run_no`` (1-based), the value, ``first_at``, ``last_at``,
        ``row_count`` and ``next_at`` (the start time of the next run).
    """
    partial_runs = checkpoint(
        _runs_per_slice(assign_slices(df, group, order), group, order, value_col)
    )
    runs_with_offsets = lookup(
        partial_runs, _slice_offsets(partial_runs, group, value_col), [*group, SLICE]
    )
    run_no = (col("_offset") + col("_piece_no")).alias("run_no")
    return runs_with_offsets.groupBy(*group, run_no, value_col).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("row_count").alias("row_count"),
        max_by(coalesce("next_at", "_next_slice_at"), SLICE).alias("next_at"),
    )


def _continues_run(value_col: str, lag_col: str, window: WindowSpec) -> Column:
    has_previous = row_number().over(window) > 1
    return flag(has_previous & col(value_col).eqNullSafe(lag(lag_col).over(window)))


def _runs_per_slice(
    sliced_df: DataFrame, group: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    slice_window = Window.partitionBy(*group, SLICE)
    ordered_window = slice_window.orderBy(*[asc_nulls_last(name) for name in order])
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        sliced_df.withColumn(
            "_starts", 1 - _continues_run(value_col, value_col, ordered_window)
        )
        .withColumn("_piece_no", F.sum("_starts").over(cumulative_window))
        .groupBy(*group, SLICE, "_piece_no", value_col)
        .agg(
            F.min(order[0]).alias("first_at"),
            F.max(order[0]).alias("last_at"),
            count("*").alias("row_count"),
        )
        .withColumn("next_at", lead("first_at").over(slice_window.orderBy("_piece_no")))
    )


def _slice_offsets(
    partial_runs: DataFrame, group: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the offsets that convert per-slice run numbers to group-wide run numbers."""
    group_window = Window.partitionBy(*group).orderBy(SLICE)
    new_run_count = col("_pieces") - col("_continues")
    return (
        partial_runs.groupBy(*group, SLICE)
        .agg(
            count("*").alias("_pieces"),
            F.min("first_at").alias("first_at"),
            min_by(value_col, "_piece_no").alias("_first_value"),
            max_by(value_col, "_piece_no").alias("_last_value"),
        )
        .withColumn(
            "_continues", _continues_run("_first_value", "_last_value", group_window)
        )
        .select(
            *group,
            SLICE,
            (F.sum(new_run_count).over(group_window) - col("_pieces")).alias("_offset"),
            lead("first_at").over(group_window).alias("_next_slice_at"),
        )
    )
