"""The trie join finds every near-duplicate edge, and deduplication keeps one document per group."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, lpad

from millwright.llm import hamming_join, queries
from millwright.llm.hamming_join import find_near_duplicate_edges, iter_near_pairs
from millwright.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from millwright.operators.components import connected_components
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_rows_equal,
    create_documents_df,
    random_text,
    read_sample_rows,
)

BASE_TEXT = random_text(1, 900)
DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    *[(100 - n, f"{BASE_TEXT} {random_text(n, n % 9)}") for n in range(40)],
    *[(200 + n, "Many COPIES of\nthis text") for n in range(30)],
    (None, "many copies of this text"),
    *[(300 + n, random_text(n, 50)) for n in range(2, 30)],
    (400, random_text(7, 120_000)),
]


def generate_similar_fingerprints(count, bit_positions=range(64)):
    """Generate unique fingerprints, many differing from an earlier one in a few of the given bits."""
    rng = random.Random(3)
    fingerprints = [0, 2**63, 2**64 - 1]
    for _ in range(count):
        flipped_bits = rng.sample(
            bit_positions, rng.choice([1, 2, 2, 3, len(bit_positions) // 2])
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return np.unique(np.array(fingerprints, np.uint64))


def make_fingerprints_df(spark, fingerprints):
    return spark.createDataFrame(
        [(v,) for v in fingerprints.view(np.int64).tolist()], "fingerprint long"
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_traversal_finds_each_near_pair_once(max_distance):
    fingerprints = generate_similar_fingerprints(700)
    actual = [
        pair
        for batch in iter_near_pairs(fingerprints, fingerprints, max_distance)
        for pair in zip(*batch)
    ]
    all_pairs = combinations(fingerprints.tolist(), 2)
    assert sorted(actual) == [
        (a, b) for a, b in all_pairs if (a ^ b).bit_count() <= max_distance
    ]


def test_edges_connect_subtrees_of_different_depths(spark):
    fingerprints = generate_similar_fingerprints(500, [*range(6), *range(50, 64)])
    edges_df = find_near_duplicate_edges(
        make_fingerprints_df(spark, fingerprints), 2, subtree_size=25
    )
    groups = defaultdict(set)
    for node, root in connected_components(edges_df, "left", "right").collect():
        groups[root] |= {node % 2**64, root % 2**64}
    expected = [
        g
        for g in brute_force.hamming_groups(set(fingerprints.tolist()), 2)
        if len(g) > 1
    ]
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected))


def test_splits_skewed_fingerprints_to_fit_subtree_size_limit(spark):
    fingerprints = np.unique(
        np.random.default_rng(1).integers(0, 2**56, 3000, np.uint64)
    )
    _, members_df = hamming_join._traverse_upper_levels(
        make_fingerprints_df(spark, fingerprints), 2, subtree_size=400
    )
    subtrees = members_df.groupBy("node").count().collect()
    for trie in (0, 1):
        sizes = [size for node, size in subtrees if node.trie == trie]
        assert sum(sizes) == len(fingerprints) and max(sizes) <= 400


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_finds_all_edges_for_any_split_of_differing_bits_across_halves(
    spark, max_distance
):
    rng = random.Random(5)
    pairs = []
    # Flip the leading bits of each half, since that is where the tries prune.
    for upper_flips, lower_flips, _ in product(range(5), range(5), range(20)):
        flipped_bits = rng.sample(range(56, 64), upper_flips) + rng.sample(
            range(24, 32), lower_flips
        )
        fingerprint = rng.getrandbits(64)
        pairs.append(
            sorted([fingerprint, fingerprint ^ sum(1 << bit for bit in flipped_bits)])
        )
    edges_df = find_near_duplicate_edges(
        make_fingerprints_df(spark, np.unique(np.array(pairs, np.uint64))), max_distance
    )
    actual = {
        tuple(sorted(endpoint % 2**64 for endpoint in edge))
        for edge in edges_df.collect()
    }
    assert actual == {
        (a, b) for a, b in pairs if 0 < (a ^ b).bit_count() <= max_distance
    }


def test_candidate_pairs_per_subtree_grow_linearly_with_depth(spark):
    fingerprints = np.arange(256, dtype=np.uint64) << np.uint64(56)
    fingerprints |= fingerprints >> np.uint64(32)
    pairs_df, _ = hamming_join._traverse_upper_levels(
        make_fingerprints_df(spark, fingerprints), 2, subtree_size=1
    )
    num_self_pairs = 2 * 256
    num_one_bit_pairs = 256 * 8 // 2
    assert pairs_df.count() == num_self_pairs + num_one_bit_pairs


def test_groups_match_brute_force(spark):
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    groups_df = find_near_duplicate_groups(create_documents_df(spark, DOCUMENTS))
    assert_rows_equal(
        groups_df.withColumn("fingerprint", fingerprint_hex),
        brute_force.near_duplicates(DOCUMENTS),
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    fingerprints = {text: brute_force.simhash(text) for _, text in DOCUMENTS}
    deduplicated_rows = drop_near_duplicates(
        create_documents_df(spark, DOCUMENTS)
    ).collect()
    groups = brute_force.hamming_groups(set(fingerprints.values()), 2)
    assert len(deduplicated_rows) == len(groups)
    for group in groups:
        ids = [
            doc_id
            for doc_id, text in DOCUMENTS
            if fingerprints[text] in group and doc_id is not None
        ]
        assert [
            row.doc_id for row in deduplicated_rows if fingerprints[row.text] in group
        ] == [min(ids, default=None)]


def test_report_on_sample_corpus(spark, sample_corpus):
    rows = read_sample_rows(sample_corpus, "documents", "doc_id", "text")
    assert_rows_equal(
        queries.near_duplicates(spark, sample_corpus), brute_force.near_duplicates(rows)
    )
