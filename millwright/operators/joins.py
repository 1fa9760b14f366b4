"""Null-safe equi-joins that let Spark split a hot key across tasks.

Adaptive query execution (AQE) splits a skewed join partition only if both sides read directly from
a shuffle. A side that was just grouped or deduplicated by the join key would reuse its
partitioning, which prevents the split. A null-safe key comparison forces a new shuffle of that
side. The exception is a side produced by one of these joins on the same key; materialize it first
if skew is a concern.

No join here forces a broadcast. Spark broadcasts a side when its size is under the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, rank, struct, when

from millwright.functions.columns import all_of, quoted
from millwright.operators.grouping import (
    TaskAssignedGroup,
    Group,
    group_columns,
    repartition_by_group,
)

# Must be false, or Spark reshuffles rows already partitioned by group for a within-group join.
ALL_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    within: Group | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add the non-key columns of ``lookup_df`` to ``df`` using a null-safe join.

    If ``within`` is set, ``df`` keeps its partitioning by that group; see ``join_within_groups``.
    """
    if within is not None:
        return join_within_groups(df, lookup_df, on, within, how, keys_from=keys_from)
    aliases = {name: f"_other_{name}" for name in on}
    same_key = F.expr(
        " AND ".join(f"{quoted(name)} <=> {quoted(aliases[name])}" for name in on)
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), same_key, how).drop(
        *aliases.values()
    )


def join_within_groups(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    group: Group,
    how: str = "left",
    condition: str = "true",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join on a key and a SQL condition without reshuffling ``repartition_by_group`` output.

    Each row of ``lookup_df`` is replicated to the groups that contain its key. A row of ``df`` is
    compared with every lookup row in its group, so each group should have few distinct keys.

    Finding those keys recomputes ``df``, unless ``keys_from`` provides a cheaper source. It must
    contain every (group, key) pair in ``df`` and may contain more.
    """
    aliases = {name: f"_other_{name}" for name in on}
    group_cols = group_columns(group)
    keys_df = df if keys_from is None else keys_from
    group_keys_df = (
        keys_df.withColumns(group_cols).select(*group_cols, *map(quoted, on)).distinct()
    )
    replicated_df = lookup(group_keys_df, lookup_df, on, "inner").withColumnsRenamed(
        aliases
    )
    if isinstance(group, TaskAssignedGroup):
        replicated_df = replicated_df.repartitionById(group.tasks, "_bundle")
    left_key, right_key = (
        f"struct({', '.join(f'{quoted(name)} AS key_{i}' for i, name in enumerate(names))})"
        for names in (on, aliases.values())
    )
    # Use <= and >= because an equality would add the key to the shuffle keys of both sides.
    is_match = F.expr(
        f"{left_key} <= {right_key} AND {left_key} >= {right_key} AND ({condition})"
    )
    same_group = all_of(expr == col(name) for name, expr in group_cols.items())
    joined_df = df.join(replicated_df.hint("shuffle_hash"), same_group & is_match, how)
    return joined_df.drop(*group_cols, *aliases.values())


def join_dimension(
    df: DataFrame,
    dimension_df: DataFrame,
    on: Sequence[str],
    within: Group | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left join a dimension table. Rows with a null or unmatched key get null attributes."""
    return lookup(
        df, dimension_df.dropna(subset=list(on)), on, within=within, keys_from=keys_from
    )


def semi_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``keys_df``."""
    return lookup(df, keys_df.select(*on), on, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``keys_df``."""
    return lookup(df, keys_df.select(*on), on, "left_anti")


def anti_join_within_groups(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], group: Column
) -> DataFrame:
    """Like ``anti_join``, for ``repartition_by_group`` output where the key determines the group.

    ``df`` is not reshuffled as long as ``ALL_KEYS_SETTING`` is false.
    """
    key = struct(*map(quoted, on))
    right_df = keys_df.select(group.alias("_group"), key.alias("_key")).hint(
        "shuffle_hash"
    )
    # Spark would push an anti-join below the repartition by group, causing a second shuffle.
    joined_df = df.join(
        right_df, (group == col("_group")) & (key == col("_key")), "left"
    )
    return joined_df.filter(col("_group").isNull()).drop("_group", "_key")


def semi_join_on_group(df: DataFrame, other_df: DataFrame, group: Column) -> DataFrame:
    """Return the rows whose group exists in ``other_df``."""
    groups_df = other_df.select(group.alias("_group")).distinct()
    # Spark would push a semi-join below the repartition by group, causing a second shuffle.
    return df.join(groups_df.hint("shuffle_hash"), group == col("_group")).drop(
        "_group"
    )


def upserted(
    target_df: DataFrame,
    updates_df: DataFrame,
    on: Sequence[str],
    within: Group | None = None,
    previous_col: str | None = None,
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``, replacing the rows that have a matching key.

    If ``within`` is set, it must be a group determined by the key, and the result is partitioned
    by it (see ``repartition_by_group``). In that case, ``previous_col`` can name an extra column
    holding the key's row from before the upsert, or null for a new key. This option requires
    unique keys on each side, and fills columns missing from ``updates_df`` with null.
    """
    if within is None:
        return anti_join(target_df, updates_df, on).unionByName(updates_df)
    old_df = target_df.withColumn("_age", lit(1))
    new_df = updates_df.withColumn("_age", lit(0))
    union_df = old_df.unionByName(new_df, allowMissingColumns=previous_col is not None)
    group_cols = group_columns(within).values()
    key_window = Window.partitionBy(*group_cols, *map(quoted, on)).orderBy("_age")
    extra_cols = {"_rank": rank().over(key_window)}
    if previous_col is not None:
        old_row = when(col("_age") == 1, struct(*map(quoted, target_df.columns)))
        extra_cols[previous_col] = coalesce(old_row, lead(old_row).over(key_window))
    return (
        repartition_by_group(union_df, within)
        .withColumns(extra_cols)
        .filter("_rank = 1")
        .drop("_age", "_rank")
    )
