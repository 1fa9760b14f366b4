"""Tests for connected components on long chains, large star graphs and isolated nodes."""

from __future__ import annotations

import random
from itertools import pairwise

from millwright.operators.components import connected_components
from tests.samples import make_df, values


def test_labels_nodes_with_minimum_node_id_in_component(spark):
    chain_nodes = random.Random(1).sample(range(300), 300)
    star_edges = [(1500, leaf) for leaf in range(1000, 1400)]
    edges = [
        *pairwise(chain_nodes),
        *star_edges,
        *star_edges,
        (2000, 2000),
        (2001, None),
    ]
    labels_df = connected_components(
        make_df(spark, "one int, other int", edges), "one", "other"
    )
    assert values(labels_df, "node", "root") == [
        *[(node, 0) for node in range(1, 300)],
        *[(node, 1000) for node in (*range(1001, 1400), 1500)],
    ]
