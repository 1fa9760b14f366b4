"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
Paths shorten geometrically, so the number of iterations grows with the logarithm of a component's
size and not with its diameter. Every step is a partial aggregate and a join, so no single task
has to hold a giant component or all the neighbours of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from millwright.operators.joins import lookup
from millwright.sources.scratch import iterate_materialized


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label the nodes of an undirected graph with the smallest node of their component.

    Nodes may be of any orderable type, including structs.

    Returns:
        ``node`` and ``root`` for every node except the smallest of each component.
    """
    initial_links = _orient_edges(edges, src_col, dst_col)
    return iterate_materialized(
        initial_links,
        lambda links: _small_star(_large_star(links)),
        until=_is_star_forest,
    )


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Orient edges from the larger ``node`` to the smaller ``root``; drop duplicates and self-loops."""
    oriented = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    return oriented.distinct()


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = lookup(
        links, _min_neighbours(links).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = lookup(links, _min_neighbours(links), ["node"])
    return joined.select(new_node.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Check whether every node that points to a root has no other link."""
    endpoints = links.select("node", lit(True).alias("points")).union(
        links.select("root", lit(False))
    )
    has_extra_links = bool_or("points") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(has_extra_links.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
