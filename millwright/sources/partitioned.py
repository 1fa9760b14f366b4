"""Partitioned Parquet tables with crash-safe, in-place updates.

Tables use standard ``column=value`` partition folders, which any Parquet reader understands.
Updates rely on Spark's dynamic partition overwrite, which is not atomic: a crash between deleting
a partition and moving in its replacement would lose rows. Rewritten partitions are therefore first
written to ``_staging`` and marked as pending, so the next writer can complete the copy.
Staged files are kept until the next rewrite. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_add,
    datediff,
    explode,
    get,
    lit,
    log2,
    pmod,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from millwright.functions.columns import ColumnOrName, quoted
from millwright.functions.times import utc_date
from millwright.operators.grouping import FOLDER, BucketedGroup, bucket_groups
from millwright.operators.joins import (
    ALL_KEYS_SETTING,
    lookup,
    upserted,
    semi_join_on_group,
    anti_join,
    anti_join_within_groups,
)
from millwright.session import temporary_setting
from millwright.sources.schemas import DATE, INT, TEXT
from millwright.sources.scratch import materialize, scratch_scope, temporary_copy
from millwright.sources.storage import (
    join_path,
    get_folder_stats,
    list_names,
    read_text,
    write_text,
)

STORED = "_stored"
ROWS_PER_BUCKET = 1_000_000
# Number of extra small files a partition may accumulate before it is compacted.
SPARE_FILES = 16
_SMALL_FILE_BYTES = 4 * 2**20


@dataclass(frozen=True)
class PartitionLayout:
    """A partition column and its expression. Cardinality must stay low at any data volume."""

    column: str
    value: Column


def by_day(timestamp_col: str, column: str = "day") -> PartitionLayout:
    """Partition by the UTC date of a timestamp column."""
    return PartitionLayout(column, utc_date(timestamp_col).cast(TEXT))


def day_partition_names(dates: DataFrame) -> set[str]:
    """Return the ``by_day`` partition names for a single-column DataFrame of dates."""
    names = dates.toDF("day").select(col("day").cast(TEXT))
    return {row.day for row in names.distinct().collect()}


def by_span(start: str, end: str) -> PartitionLayout:
    """Partition intervals by start date and number of calendar days spanned.

    Spans are rounded up to a power of two: ``2025-04-01_4`` holds intervals that start that day
    and span 3 or 4 days. This keeps the partition count per day low and allows pruning by name.
    """
    span_days = datediff(utc_date(end), utc_date(start)) + 1
    rounded_days = F.pow(2, ceil(log2(span_days))).cast(INT)
    return PartitionLayout("days", concat_ws("_", utc_date(start), rounded_days))


def by_hash(key: Sequence[str], num_buckets: int) -> PartitionLayout:
    """Hash-partition by ``key`` into ``num_buckets`` partitions, named like ``3-of-8``."""
    bucket = pmod(xxhash64(*key), lit(num_buckets))
    return PartitionLayout(
        "bucket", concat(bucket.cast(TEXT), lit(f"-of-{num_buckets}"))
    )


class PartitionManifest:
    """A set of partition names in a small JSON file. A missing or truncated file reads as empty."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def load(self) -> set[str]:
        """Return the most recently saved partition names."""
        try:
            return set(json.loads(read_text(self._spark, self._path) or "[]"))
        except json.JSONDecodeError:
            return set()

    def save(self, names: Collection[str]) -> None:
        """Overwrite the manifest with the given partition names."""
        write_text(self._spark, self._path, json.dumps(sorted(names)))


class PartitionedTable:
    """A Parquet table whose ``key`` determines each row's partition. Key matching is null-safe.

    Given a ``group`` derived from the key, merges co-locate the rows of each group, which reduces
    shuffle and file sizes; see ``operators.grouping``. If a DataFrame was last shuffled by the
    table's ``bundles``, pass ``in_bundles`` to write it without another shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        layout: PartitionLayout,
        group: Column | None = None,
    ) -> None:
        self.spark = spark
        self.path = join_path(path)
        self.schema = schema
        self.key = key
        self.layout = layout
        self.group = group
        self._staged_path = join_path(path, "_staging", "rows")
        self._pending = PartitionManifest(
            spark, join_path(path, "_staging", "pending.json")
        )

    def partitions(self) -> set[str]:
        """Return the names of the existing partitions."""
        return set(self._locations())

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions that the rows of ``df`` belong to."""
        return {row[0] for row in df.select(self.layout.value).distinct().collect()}

    def row_counts(self, df: DataFrame) -> dict[str, int]:
        """Count the rows of ``df`` per table partition."""
        return dict(df.groupBy(self.layout.value).count().collect())

    def bundles(self, row_counts: Mapping[str, int]) -> BucketedGroup:
        """Assign groups to buckets, one per file, given approximate row counts per partition."""
        return bucket_groups(self.group, self.layout.value, row_counts)

    def days_touched(
        self, df: DataFrame, start: ColumnOrName, end: ColumnOrName
    ) -> set[str]:
        """Return the existing day or span partitions whose dates overlap any interval in ``df``."""

        def overlaps(partition_name: Column) -> Column:
            parts = split(partition_name, "_")
            start_date = parts[0].cast(DATE)
            end_exclusive = date_add(
                start_date, coalesce(get(parts, 1).cast(INT), lit(1))
            )
            return (start_date <= col("last")) & (col("first") < end_exclusive)

        if not (existing := self.partitions()):
            return set()
        periods = df.select(utc_date(start).alias("first"), utc_date(end).alias("last"))
        matched = periods.distinct().select(
            explode(F.filter(lit(sorted(existing)), overlaps))
        )
        return {row[0] for row in matched.distinct().collect()}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing the files of any others."""
        locations = self._locations()
        selected = (
            locations.keys() if partitions is None else locations.keys() & partitions
        )
        return self._scan([locations[partition] for partition in sorted(selected)])

    def overwrite(self, df: DataFrame, in_bundles: bool = False) -> None:
        """Overwrite the whole table. ``df`` must not be derived from this table."""
        self._pending.save([])
        self._write(df, self.path, "static", in_bundles)

    def overwrite_filed(self, df: DataFrame) -> None:
        """Like ``overwrite``, but for rows already clustered by ``FOLDER``: no shuffle or sort."""
        self._pending.save([])
        schema = StructType([*self.schema, df.schema[FOLDER]])
        output_df = df.to(schema).withColumnRenamed(FOLDER, self.layout.column)
        writer = output_df.write.partitionBy(self.layout.column).mode("overwrite")
        writer.options(partitionOverwriteMode="static").parquet(self.path)

    def replace(self, df: DataFrame, in_bundles: bool = False) -> None:
        """Overwrite the partitions present in ``df``, which must not be derived from this table.

        Nothing is staged, since the caller can recompute the rows after a crash.
        """
        self._finish_pending()
        self._write(df, self.path, "dynamic", in_bundles)

    def clear(self, partitions: Collection[str]) -> None:
        """Truncate the given partitions."""
        self._finish_pending()
        self._empty(partitions)

    def rewrite(
        self,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        in_bundles: bool = False,
    ) -> None:
        """Rewrite partitions with ``transform``, whose output must stay within those partitions."""
        self._finish_pending()
        if not partitions:
            return
        df = transform(self.read(partitions))
        if self.partitions().isdisjoint(partitions):
            self.replace(df, in_bundles)
            return
        self._write(df, self._staged_path, "static", in_bundles)
        self._pending.save(partitions)
        self._finish_pending()

    def changes(self, df: DataFrame) -> DataFrame:
        """Materialize the new and changed rows of ``df``, which must have one row per key.

        The ``STORED`` struct holds the existing row for an update, and is null for an insert.
        """
        incoming_df = materialize(df.to(self.schema))
        row_struct = struct(*map(quoted, self.schema.names))
        affected_partitions = self.partitions_of(incoming_df)
        if self.partitions().isdisjoint(affected_partitions):
            return incoming_df.withColumn(STORED, when(lit(False), row_struct))
        candidates_df = self.read(affected_partitions)
        if self.group is not None:
            candidates_df = semi_join_on_group(candidates_df, incoming_df, self.group)
        existing_df = candidates_df.select(*self.key, row_struct.alias(STORED))
        return materialize(
            lookup(incoming_df, existing_df, self.key).filter(
                ~row_struct.eqNullSafe(col(STORED))
            )
        )

    def apply(self, changes: DataFrame) -> None:
        """Apply a change set as built by ``changes``: ``STORED`` is null exactly for new keys.

        Only partitions with updates are rewritten; insert-only partitions are appended to.
        """
        partition = self.layout.value
        has_updates = dict(changes.groupBy(partition).agg(count(STORED) > 0).collect())
        rewrite_partitions = [name for name in has_updates if has_updates[name]]
        df = changes.drop(STORED).to(self.schema)
        needs_rewrite = partition.isin(rewrite_partitions)
        self._rewrite_with(df.filter(needs_rewrite), rewrite_partitions)
        if append_partitions := has_updates.keys() - rewrite_partitions:
            self.append(df.filter(~needs_rewrite))
            self.tidy(append_partitions)

    def merge(self, df: DataFrame) -> None:
        """Like ``upsert``, but minimizes writes and takes two steps. A replay writes nothing."""
        with scratch_scope(self.spark):
            self.apply(self.changes(df))

    def upsert(self, df: DataFrame) -> None:
        """Atomically insert or replace rows by key. ``df`` must have one row per key."""
        with temporary_copy(df) as incoming_df:
            self._rewrite_with(incoming_df, self.partitions_of(incoming_df))

    def append(self, df: DataFrame, in_bundles: bool = False) -> None:
        """Append rows as new files, without checking for existing keys."""
        self._finish_pending()
        # With the default attempt ID, Hadoop's committer would also commit task output
        # left behind by a killed job.
        attempt_id = random.SystemRandom().randrange(1, 2**31)
        options = {"mapreduce.job.application.attempt.id": attempt_id}
        self._write(df, self.path, "static", in_bundles, mode="append", **options)

    def append_new(
        self,
        df: DataFrame,
        partitions: Collection[str],
        bucketing: BucketedGroup | None = None,
    ) -> None:
        """Append only rows with new keys. ``df`` must have one row per key, all in ``partitions``.

        If ``df`` was last shuffled by ``bucketing``, only the existing keys are shuffled.
        """
        self._finish_pending()
        if partitions:
            existing_df = self.read(partitions)
            if bucketing is None:
                self.append(anti_join(df, existing_df, self.key))
            else:
                new_df = anti_join_within_groups(
                    df, existing_df, self.key, bucketing.bundle
                )
                with temporary_setting(df.sparkSession, ALL_KEYS_SETTING, "false"):
                    self.append(new_df, in_bundles=True)
            self.tidy(partitions)

    def compact(self, partitions: Collection[str]) -> None:
        """Compact the small files left by repeated appends in the given partitions."""
        self.rewrite(partitions, lambda df: df)

    def tidy(self, partitions: Collection[str]) -> None:
        """Compact any of the given partitions that have too many files for their size."""

        def needs_compaction(folder: str) -> bool:
            file_count, total_bytes = get_folder_stats(self.spark, folder)
            return file_count > SPARE_FILES + total_bytes / _SMALL_FILE_BYTES

        paths = self._locations()
        self.compact(
            [
                name
                for name in paths.keys() & partitions
                if needs_compaction(paths[name])
            ]
        )

    def _rewrite_with(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Upsert rows with unique keys into their partitions, in one shuffle if a group is set."""
        bucketing = None
        if in_bundles := bool(partitions) and self.group is not None:
            bucketing = self.bundles(
                self.row_counts(self.read(partitions).unionByName(df))
            )
        self.rewrite(
            partitions, lambda old: upserted(old, df, self.key, bucketing), in_bundles
        )

    def _locations(self) -> dict[str, str]:
        """Map partitions to folders, using staging so an interrupted rewrite reads as complete."""
        folders = self._folders_in(self.path)
        if pending := self._pending.load():
            committed = {
                name: folder for name, folder in folders.items() if name not in pending
            }
            return committed | self._folders_in(self._staged_path)
        return folders

    def _finish_pending(self) -> None:
        pending = self._pending.load()
        if not pending:
            return
        staged = self._folders_in(self._staged_path)
        self._write(self._scan(staged.values()), self.path, "dynamic", in_bundles=True)
        self._empty(pending - staged.keys())
        self._pending.save([])

    def _empty(self, partitions: Collection[str]) -> None:
        """Truncate partitions explicitly, since dynamic overwrite skips those without new rows."""
        for partition, folder in self._folders_in(self.path).items():
            if partition in partitions:
                self._scan([]).write.mode("overwrite").parquet(folder)

    def _write(
        self,
        df: DataFrame,
        path: str,
        overwrite_mode: str,
        in_bundles: bool = False,
        mode: str = "overwrite",
        **options: int,
    ) -> None:
        """Write partitioned Parquet, rebalancing to even out file sizes unless ``in_bundles``."""
        output_df = df.to(self.schema).withColumn(self.layout.column, self.layout.value)
        if not in_bundles:
            output_df = output_df.hint("rebalance", self.layout.column)
        writer = output_df.write.partitionBy(self.layout.column).mode(mode)
        writer.options(partitionOverwriteMode=overwrite_mode, **options).parquet(path)

    def _scan(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return self.spark.range(1).limit(0).drop("id").to(self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _folders_in(self, path: str) -> dict[str, str]:
        prefix = f"{self.layout.column}="
        names = [
            name for name in list_names(self.spark, path) if name.startswith(prefix)
        ]
        return {name.removeprefix(prefix): join_path(path, name) for name in names}


class BucketedTable(PartitionedTable):
    """A table hash-partitioned by the ``hashed`` columns, for keys with no time component.

    The bucket count scales with the row count. It is encoded in the folder names, as in
    ``bucket=3-of-8``, so it stays consistent with the data even if a job crashes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        hashed: Sequence[str] | None = None,
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ) -> None:
        self._hashed = hashed or key
        self._rows_per_bucket = rows_per_bucket
        super().__init__(spark, path, schema, key, by_hash(self._hashed, 1))
        bucket_counts = [int(name.partition("-of-")[2]) for name in self.partitions()]
        self._use_buckets(max(bucket_counts, default=1))

    def overwrite(self, df: DataFrame, in_bundles: bool = False) -> None:
        self._use_buckets(self._needed_for(df))
        super().overwrite(df, in_bundles)

    def apply(self, changes: DataFrame) -> None:
        """Apply a change set, then rebucket if the table needs over twice its current buckets."""
        super().apply(changes)
        if (required_buckets := self._needed_for(self.read())) > 2 * self.buckets:
            old_partitions = self.partitions()
            self._use_buckets(required_buckets)
            self.rewrite(old_partitions, lambda df: df)

    def _needed_for(self, df: DataFrame) -> int:
        return max(1, math.ceil(df.count() / self._rows_per_bucket))

    def _use_buckets(self, num_buckets: int) -> None:
        self.buckets = num_buckets
        self.layout = by_hash(self._hashed, num_buckets)
