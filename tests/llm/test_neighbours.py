"""Collision-counting nearest neighbour search achieves high recall while verifying few candidates."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from millwright.llm import queries
from millwright.llm.collision_index import CollisionIndex
from millwright.llm.neighbours import (
    NUM_PROJECTIONS,
    find_exact_neighbours,
    find_nearest_neighbours,
    compute_recall,
)
from tests.llm.corpora import assert_rows_equal


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def random_vectors(kind, count=4000):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(count, {"flat": 3, "wide": 300}.get(kind, 64)))
    if kind == "clustered":
        vectors = 0.2 * vectors + vectors[np.arange(count) % 30]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors * rng.lognormal(size=(count, 1)) if kind == "uneven" else vectors


@pytest.mark.parametrize("kind", ["uniform", "clustered", "flat", "wide", "uneven"])
def test_index_meets_recall_target(kind):
    vectors = random_vectors(kind)
    query_vectors = vectors[::100]
    eligible = np.arange(0, len(vectors), 100)[:, None] != np.arange(len(vectors))
    verified = np.isfinite(
        CollisionIndex(vectors, NUM_PROJECTIONS).scores(query_vectors, eligible, 20)
    )
    exact_top_k = np.where(eligible, query_vectors @ vectors.T, -np.inf).argsort(
        axis=1
    )[:, -20:]
    assert np.take_along_axis(verified, exact_top_k, axis=1).mean() >= 0.95
    if kind in ("uniform", "clustered", "flat"):
        assert verified.mean() < 0.2


def test_sharded_search_returns_ranked_exact_scores(spark):
    vectors = random_vectors("uneven", 900)
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    result_df = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id % 20 = 0"),
        shard_size=250,
        block_size=16,
    )
    rows = np.array(sorted(result_df.collect())).reshape(45, 20, 4)
    hits = 0
    for query_ids, ranks, ids, scores in rows.transpose(0, 2, 1):
        dot_products = vectors @ vectors[int(query_ids[0])]
        dot_products[int(query_ids[0])] = -np.inf
        assert ranks.tolist() == list(range(1, 21)) and (np.diff(scores) <= 0).all()
        assert scores == pytest.approx(dot_products[ids.astype(int)], rel=1e-12)
        hits += len(set(ids) & set(dot_products.argsort()[-20:]))
    assert hits / (45 * 20) >= 0.95


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    vectors = random_vectors("uniform", 600)
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    result_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 3"), k=4, shard_size=100
    )
    assert_rows_equal(
        result_df.select("rank", "vec_id"), [(1, 0), (2, 6), (3, 9), (4, 12)]
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 0.0]),
        (2, [0.0, 1.0]),
        (2, [0.0, 1.0]),
        (2, [5.0, 5.0]),
    ]
    rows += [
        (3, [1.0, 1.0, 1.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    embeddings_df = make_embeddings_df(spark, rows).withColumns(
        {"score": lit("mine"), "shard": lit("mine")}
    )
    result_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id NOT IN (1, 2)")
    )
    assert_rows_equal(result_df, [(0, 1, 2, 0.0), (0, 2, 1, -2.0)])


def test_empty_tables(spark):
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    empty_df = make_embeddings_df(spark, [])
    assert (
        find_nearest_neighbours(single_row_df, empty_df).isEmpty()
        and find_nearest_neighbours(empty_df, single_row_df).isEmpty()
    )
    assert find_nearest_neighbours(single_row_df, single_row_df).isEmpty()


def test_recall_on_sample_corpus(spark, sample_corpus):
    embeddings_df = queries.read_table(spark, sample_corpus, "embeddings")
    exact_df = find_exact_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0")
    )
    approximate_df = queries.embedding_neighbours(spark, sample_corpus)
    assert approximate_df.count() == exact_df.count() == embeddings_df.count()
    assert compute_recall(approximate_df, exact_df) >= 0.95
