"""Find 64-bit fingerprints within a Hamming distance using a self-join of their binary trie.

Nodes are traversed in pairs. A pair and its descendants are pruned once the Hamming distance
between its two prefixes exceeds the limit. Spark joins traverse the upper levels of the trie and
keep expanding oversized nodes, so clustered fingerprints are split too. Tasks then traverse the
remaining subtree pairs down to their leaves.

Near the root every prefix exists, so the full distance limit would prune little there. However, a
near pair that differs a lot in one half can differ only slightly in the other. A second trie
therefore stores the fingerprints with their halves swapped, and each trie applies a tighter limit
to the first half (Mihov and Schulz, "Fast Approximate Search in Large Dictionaries", 2004). No pair
is missed, and at distance 2 a fingerprint is compared with 22 nodes at depth 20 instead of 211.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
)

from millwright.operators.joins import lookup, semi_join, anti_join
from millwright.session import get_shuffle_partitions
from millwright.sources.scratch import materialize

FINGERPRINT_BITS = 64
HALF_BITS = FINGERPRINT_BITS // 2
# Maximum number of fingerprints in a subtree passed to a task.
SUBTREE_SIZE = 2**17
_LEVELS_PER_JOIN = 4
_PAIR_BATCH_SIZE = 2**15
_SIDES = ("left", "right")


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, subtree_size: int = SUBTREE_SIZE
) -> DataFrame:
    """Return (``left``, ``right``) edges with the same connected components as all near pairs.

    Each task reduces the near pairs it finds to one edge per fingerprint, which avoids emitting
    every pair in a dense cluster.

    Args:
        fingerprints_df: DataFrame with distinct values in a ``fingerprint`` column.
    """
    prefix_limits = get_prefix_distance_limits(max_distance)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for trie, *pair in zip(batch["trie"].to_pylist(), *batch.columns[1:]):
                left, right = (
                    np.sort(side.values.to_numpy().view(np.uint64)) for side in pair
                )
                endpoints = _find_spanning_edges(
                    left, right, max_distance, prefix_limits[trie]
                )
                edges = {
                    side: endpoint.view(np.int64)
                    for side, endpoint in zip(_SIDES, endpoints)
                }
                yield pa.record_batch(
                    {"trie": np.full(len(endpoints[0]), trie, np.int32), **edges}
                )

    pairs_df, members_df = _traverse_upper_levels(
        fingerprints_df, max_distance, subtree_size
    )
    subtrees_df = members_df.groupBy("node").agg(collect_list("fingerprint"))
    for side in _SIDES:
        pairs_df = pairs_df.join(subtrees_df.toDF(side, f"{side}_members"), side)
    return (
        pairs_df.repartition(get_shuffle_partitions(pairs_df.sparkSession), *_SIDES)
        .select("left.trie", "left_members", "right_members")
        .mapInArrow(find_edges, "trie int, left long, right long")
        .select(*[_rotate_for_trie(col(side)).alias(side) for side in _SIDES])
    )


def get_prefix_distance_limits(max_distance: int) -> list[int]:
    """Return each trie's maximum Hamming distance for the first half of a fingerprint.

    Every near pair satisfies at least one of these limits. Exact matching needs only one trie.
    """
    return [
        limit for limit in (max_distance // 2, (max_distance - 1) // 2) if limit >= 0
    ]


def _rotate_for_trie(fingerprint: Column) -> Column:
    """Swap the fingerprint's halves for rows in the second ``trie``. This is its own inverse."""
    swapped = shiftleft(fingerprint, HALF_BITS).bitwiseOR(
        shiftrightunsigned(fingerprint, HALF_BITS)
    )
    return when(col("trie") == 0, fingerprint).otherwise(swapped)


def _traverse_upper_levels(
    fingerprints_df: DataFrame, max_distance: int, subtree_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split nodes until each holds at most ``subtree_size`` fingerprints.

    Returns the node pairs within the distance limits and the fingerprint-to-node assignments.
    """
    trie = explode(
        lit(list(range(len(get_prefix_distance_limits(max_distance)))))
    ).alias("trie")
    pending_df = fingerprints_df.select("fingerprint", trie).withColumn(
        "fingerprint", _rotate_for_trie(col("fingerprint"))
    )
    root = _node_at_depth(lit(0).cast("long"), 0)
    tries_df = fingerprints_df.sparkSession.range(1, numPartitions=1).select(trie)
    pairs_df = tries_df.select(
        *map(root.alias, _SIDES),
        *[lit(True).alias(f"{side}_is_large") for side in _SIDES],
    )
    is_large = col("count") > subtree_size
    assigned_dfs = []
    for depth in range(_LEVELS_PER_JOIN, FINGERPRINT_BITS + 1, _LEVELS_PER_JOIN):
        members_df = pending_df.withColumn(
            "node", _node_at_depth(col("fingerprint"), depth)
        )
        nodes_df = materialize(members_df.groupBy("node").count())
        pairs_df = _expand_node_pairs(pairs_df, depth, max_distance)
        for side in _SIDES:
            pairs_df = (
                lookup(pairs_df, nodes_df.toDF(side, "count"), [side])
                .filter(f"count IS NOT NULL OR {side}.depth < {depth}")
                .withColumn(f"{side}_is_large", is_large)
                .drop("count")
            )
        large_nodes_df = nodes_df.filter(is_large)
        if large_nodes_df.isEmpty():
            break
        assigned_dfs.append(anti_join(members_df, large_nodes_df, ["node"]))
        pairs_df = materialize(pairs_df)
        pending_df = materialize(semi_join(members_df, large_nodes_df, ["node"]))
    return pairs_df, reduce(lambda acc, df: acc.union(df), assigned_dfs, members_df)


def _node_at_depth(fingerprint: Column, depth: int) -> Column:
    """Return the fingerprint's ancestor at ``depth`` in the row's ``trie``, with a zero-padded path."""
    path = fingerprint.bitwiseAND(-1 << (FINGERPRINT_BITS - depth) if depth else 0)
    return struct("trie", path.alias("path"), lit(depth).alias("depth"))


def _expand_node_pairs(pairs_df: DataFrame, depth: int, max_distance: int) -> DataFrame:
    """Expand large nodes into their possible children at ``depth`` and prune pairs by distance."""
    for side in _SIDES:
        path = f"{side}.path | shiftleft(bits, {FINGERPRINT_BITS - depth})"
        child = f"struct({side}.trie AS trie, {path} AS path, {depth} AS depth)"
        children = (
            f"transform(sequence(0L, {2**_LEVELS_PER_JOIN - 1}), bits -> {child})"
        )
        next_nodes = expr(f"if({side}_is_large, {children}, array({side}))")
        pairs_df = pairs_df.withColumn(side, explode(next_nodes))

    def prefix_distance(num_bits: int) -> Column:
        shift = f"{FINGERPRINT_BITS} - least(left.depth, right.depth, {num_bits})"
        return expr(f"bit_count(shiftrightunsigned(left.path ^ right.path, {shift}))")

    prefix_limit = lit(get_prefix_distance_limits(max_distance))[col("left.trie")]
    within_limits = (prefix_distance(HALF_BITS) <= prefix_limit) & (
        prefix_distance(FINGERPRINT_BITS) <= max_distance
    )
    return pairs_df.filter("left.path <= right.path").filter(within_limits)


class _Trie:
    """A binary trie over sorted fingerprints, where each node is an index range."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        self._ones: dict[int, np.ndarray] = {}

    def children(self, start: np.ndarray, stop: np.ndarray, bit: int) -> list[tuple]:
        """Split each node into the ranges where ``bit`` is 0 and 1. Either may be empty."""
        if bit not in self._ones:
            is_set = (self.values >> np.uint64(bit) & np.uint64(1)).astype(np.int32)
            self._ones[bit] = np.cumulative_sum(
                is_set, dtype=np.int32, include_initial=True
            )
        cumulative_ones = self._ones[bit]
        split = stop - (cumulative_ones[stop] - cumulative_ones[start])
        return [(start, split), (split, stop)]


def iter_near_pairs(
    left: np.ndarray,
    right: np.ndarray,
    max_distance: int,
    prefix_limit: int = FINGERPRINT_BITS,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of near pairs from two sorted subtrees, which must be identical or disjoint.

    Pairs whose first halves differ in more than ``prefix_limit`` bits may be skipped.
    """
    is_self_join = left[0] == right[0]
    left_trie = _Trie(left)
    right_trie = left_trie if is_self_join else _Trie(right)
    stack = [
        (FINGERPRINT_BITS - 1, np.array([[0], [len(left)], [0], [len(right)], [0]]))
    ]
    while stack:
        bit, pairs = stack.pop()
        # If both nodes hold a single leaf, compare the full fingerprints instead of descending.
        at_leaves = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left_values = left[pairs[0].compress(at_leaves)]
        right_values = right[pairs[2].compress(at_leaves)]
        is_near = (np.bitwise_count(left_values ^ right_values) <= max_distance) & (
            left_values != right_values
        )
        if is_near.any():
            yield left_values[is_near], right_values[is_near]
        if at_leaves.all():
            continue
        pairs = pairs.compress(~at_leaves, axis=1)
        right_children = right_trie.children(pairs[2], pairs[3], bit)
        limit = min(prefix_limit, max_distance) if bit >= HALF_BITS else max_distance
        candidates = []
        for left_bit, (left_start, left_stop) in enumerate(
            left_trie.children(pairs[0], pairs[1], bit)
        ):
            for right_bit, (right_start, right_stop) in enumerate(right_children):
                distances = pairs[4] + (left_bit != right_bit)
                is_candidate = (
                    (left_start < left_stop)
                    & (right_start < right_stop)
                    & (distances <= limit)
                )
                if is_self_join:
                    is_candidate &= left_start <= right_start
                child_pairs = np.array(
                    [left_start, left_stop, right_start, right_stop, distances]
                )
                candidates.append(child_pairs.compress(is_candidate, axis=1))
        next_pairs = np.concatenate(candidates, axis=1)
        for offset in range(0, next_pairs.shape[1], _PAIR_BATCH_SIZE):
            stack.append((bit - 1, next_pairs[:, offset : offset + _PAIR_BATCH_SIZE]))


def _find_spanning_edges(
    left: np.ndarray, right: np.ndarray, max_distance: int, prefix_limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Link each fingerprint in two subtrees to its connected component's minimum, using union-find."""
    values = np.sort(np.concatenate([left, right]))
    indices = np.arange(len(values))
    roots = indices.copy()
    for pair in iter_near_pairs(left, right, max_distance, prefix_limit):
        endpoints = np.searchsorted(values, pair)
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    has_parent = roots != indices
    return values[has_parent], values[roots[has_parent]]
