"""Running aggregates over ordered groups of any size.

A window partitioned by a key sorts all rows for that key in one task. To avoid this, rows are
first range-partitioned into evenly sized *slices*, so a large group spans many slices. Each slice
is scanned independently, seeded with the aggregate of the preceding slices. The only window over
a whole group runs on one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    desc_nulls_first,
    desc_nulls_last,
    lit,
    spark_partition_id,
)

from millwright.functions.columns import ColumnOrName, as_column
from millwright.functions.numbers import null_as_zero
from millwright.operators.joins import lookup
from millwright.sources.scratch import checkpoint

SLICE = "_slice"


@dataclass(frozen=True)
class Running:
    """A running aggregate of ``value`` from the start of a group to the current row.

    Attributes:
        combine: ``F.sum``, ``F.min`` or ``F.max``. Must also be able to merge partial results.
        exclusive: Whether to exclude the current row. If true, the group's first row gets null.
        reverse: Whether to accumulate backwards from the end of the group.
    """

    combine: Callable[[ColumnOrName], Column]
    value: ColumnOrName
    exclusive: bool = False
    reverse: bool = False

    def sort_by(self, columns: Sequence[str]) -> list[Column]:
        """Return the sort expressions for this aggregate's scan direction."""
        sort_fn = desc_nulls_first if self.reverse else asc_nulls_last
        return [sort_fn(name) for name in columns]


def with_running_aggregates(
    df: DataFrame, group: Sequence[str], order: Sequence[str], **aggregates: Running
) -> DataFrame:
    """Add one column per running aggregate. ``order`` is ascending with nulls last."""
    return scan_slices(
        assign_slices(df, group, order), group, order, **aggregates
    ).drop(SLICE)


def assign_slices(
    df: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``SLICE``, a range partition ID that is non-decreasing in each group's sort order.

    This evaluates ``df`` eagerly. Range boundaries are sampled and could change on recomputation,
    so the result is checkpointed. Rows of a group that tie on ``order`` share a slice.
    """
    partitioned_df = df.repartitionByRange(
        *group, *[asc_nulls_last(name) for name in order]
    )
    return checkpoint(partitioned_df.withColumn(SLICE, spark_partition_id()))


def scan_slices(
    sliced_df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    **aggregates: Running,
) -> DataFrame:
    """Like ``with_running_aggregates``, for ``assign_slices`` output, so scans can be chained."""
    values_df = sliced_df.withColumns(
        {name: as_column(agg.value) for name, agg in aggregates.items()}
    )
    slice_summaries = values_df.groupBy(*group, SLICE).agg(
        *[agg.combine(name).alias(name) for name, agg in aggregates.items()]
    )

    def aggregate_preceding_slices(name: str, agg: Running) -> Column:
        window = Window.partitionBy(*group).orderBy(*agg.sort_by([SLICE]))
        return agg.combine(name).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def aggregate_within_slice(name: str, agg: Running) -> Column:
        seed_first_order = [desc_nulls_last("_opens_slice"), *agg.sort_by(order)]
        frame_end = -1 if agg.exclusive else Window.currentRow
        window = Window.partitionBy(*group, SLICE).orderBy(*seed_first_order)
        return agg.combine(name).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    seed_rows = slice_summaries.withColumns(
        {
            name: aggregate_preceding_slices(name, agg)
            for name, agg in aggregates.items()
        }
    ).withColumn("_opens_slice", lit(True))
    return (
        values_df.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: aggregate_within_slice(name, agg)
                for name, agg in aggregates.items()
            }
        )
        .filter(col("_opens_slice").isNull())
        .drop("_opens_slice")
    )


def with_rank(
    df: DataFrame, group: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's ascending rank in its group, like SQL ``RANK``; null for a null value."""
    df = checkpoint(df)
    value_counts = (
        df.filter(col(value_col).isNotNull()).groupBy(*group, value_col).count()
    )
    running_counts = with_running_aggregates(
        value_counts, group, [value_col], _lower=Running(F.sum, "count", exclusive=True)
    )
    ranks = running_counts.select(
        *group, value_col, (null_as_zero("_lower") + 1).alias(output_col)
    )
    return lookup(df, ranks, [*group, value_col])


def compute_medians(
    df: DataFrame, group: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of each group that has a non-null value.

    For an even count, the median is the mean of the two middle values.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull()).groupBy(*group, value_col).count()
    )
    running_counts = with_running_aggregates(
        value_counts,
        group,
        [value_col],
        _lower=Running(F.sum, "count", exclusive=True),
        _higher=Running(F.sum, "count", exclusive=True, reverse=True),
    )
    is_middle = F.abs(null_as_zero("_lower") - null_as_zero("_higher")) <= col("count")
    return (
        running_counts.filter(is_middle)
        .groupBy(*group)
        .agg(avg(value_col).alias(output_col))
    )
