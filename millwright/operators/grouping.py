"""Repartition wide rows by small groups, so that several per-group steps share one shuffle.

A *group* is a non-null hash of columns that neighbouring rows share. Consecutive steps given the
same group as ``within`` need no further shuffle. Rows in a group are similar, so they also
compress far better than rows distributed individually.

Groups written to a partitioned table are combined into *buckets*, each of which becomes one file.
The shuffle that groups the rows then also arranges them by output partition. *Task-assigned*
groups work the same way, but use evenly sized tasks that sort the rows only once.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    map_from_arrays,
    pmod,
    try_element_at,
    unix_date,
    xxhash64,
)

from millwright.session import get_shuffle_partitions

# Parquet data expands to about twenty times its file size in a task that sorts it.
SOURCE_BYTES_PER_TASK = 12 * 2**20
# Spark's estimate for a source of unknown size exceeds this threshold.
_UNKNOWN_SIZE_BYTES = 2**50
ROWS_PER_BUNDLE = 250_000
# Tasks with fewer rows than this would write needlessly small files.
MIN_ROWS_PER_WRITE_TASK = 25_000
FOLDER, TASK = "_folder", "_task"


@dataclass(frozen=True)
class BucketedGroup:
    """A group, its bucket (``bundle``) and the number of tasks needed for all buckets."""

    group: Column
    bundle: Column
    tasks: int


@dataclass(frozen=True)
class TaskAssignedGroup:
    """A group whose rows store their output partition in ``FOLDER`` and task index in ``TASK``."""

    group: Column
    tasks: int


Group = Column | BucketedGroup | TaskAssignedGroup


def bucket_groups(
    group: Column, partition: Column, row_counts: Mapping[str, int]
) -> BucketedGroup:
    """Bucket the groups of each output partition, based on its approximate row count.

    The group must determine the partition. Large partitions are split across multiple buckets.
    """
    large_partitions = {
        name: count for name, count in row_counts.items() if count > ROWS_PER_BUNDLE
    }
    bucket_counts = map_from_arrays(
        lit(list(large_partitions)).cast("array<string>"),
        lit(
            [math.ceil(count / ROWS_PER_BUNDLE) for count in large_partitions.values()]
        ).cast("array<long>"),
    )
    bucket_id = pmod(group, coalesce(try_element_at(bucket_counts, partition), lit(1)))
    return BucketedGroup(
        group,
        xxhash64(partition, bucket_id),
        sum(row_counts.values()) // ROWS_PER_BUNDLE,
    )


def assign_tasks(df: DataFrame, group: Column, day: Column) -> tuple[DataFrame, int]:
    """Add ``FOLDER`` (the day) and ``TASK`` columns, and return the result with the task count.

    Cumulative daily row counts are divided into equal ranges, one per task, so large days are
    split and small ones share a task. The group must determine the day, which must not be null.
    If there are too few rows to fill a task, ``df`` is returned unchanged with a task count of 0.
    """
    row_counts = dict(df.groupBy(unix_date(day)).count().collect())
    # Largest days first, so the linear search ends early for most rows despite any outlier dates.
    days = sorted(row_counts, key=row_counts.get, reverse=True)
    sizes = [row_counts[epoch_day] for epoch_day in days]
    *offsets, total_rows = accumulate(sizes, initial=0)
    num_tasks = min(
        max(estimate_task_count(df), get_shuffle_partitions(df.sparkSession)),
        total_rows // MIN_ROWS_PER_WRITE_TASK,
    )
    if not num_tasks:
        return df, 0
    day_index = array_position(lit(days), unix_date(day)).cast("int") - 1
    position = lit(offsets)[day_index] + pmod(group, lit(sizes)[day_index])
    task_id = (position / math.ceil(total_rows / num_tasks)).cast("int")
    return df.withColumns({FOLDER: day, TASK: task_id}), num_tasks


def group_columns(group: Group) -> dict[str, Column]:
    """Return the expressions that identify a group, keyed by temporary column name."""
    if isinstance(group, BucketedGroup):
        return {"_bundle": group.bundle, "_group": group.group}
    if isinstance(group, TaskAssignedGroup):
        return {"_bundle": col(TASK), "_group": group.group}
    return {"_group": group}


def repartition_by_group(df: DataFrame, group: Group) -> DataFrame:
    """Co-locate each group in one task. Large sources get more tasks than the session default."""
    if isinstance(group, TaskAssignedGroup):
        return df.repartitionById(group.tasks, TASK)
    if isinstance(group, BucketedGroup):
        num_tasks, group = group.tasks, group.bundle
    else:
        num_tasks = estimate_task_count(df)
    if num_tasks > 1:
        # Without an explicit count, AQE coalesces by compressed size, understating the data to sort.
        return df.repartition(
            max(num_tasks, get_shuffle_partitions(df.sparkSession)), group
        )
    return df.repartition(group)


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the number of sort tasks from the size of the sources; 0 if they are small."""
    return _source_bytes(df) // SOURCE_BYTES_PER_TASK


def _source_bytes(df: DataFrame) -> int:
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        int(str(sources.apply(n).stats().sizeInBytes())) for n in range(sources.size())
    ]
    return sum(size for size in sizes if size < _UNKNOWN_SIZE_BYTES)
