"""Top-k maximum inner product search for a set of query vectors.

Vectors are partitioned into shards and queries into blocks, both by a hash of their id, so duplicate
vectors do not cause skew. Each block searches the collision index of each shard, and the top results
are merged per query. A task holds one shard and one block, and nothing is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, row_number

from millwright.llm.collision_index import CollisionIndex, inner_products
from millwright.operators.dedup import deduplicate_by_key
from millwright.sources.scratch import materialize

NUM_NEIGHBOURS = 20
NUM_PROJECTIONS = 128
SHARD_SIZE = 8192
BLOCK_SIZE = 8192

_QUERY_BATCH_SIZE = 32
_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)
# Takes a shard's vectors and returns a scoring function like ``CollisionIndex.scores``.
_Scorer = Callable[[np.ndarray], Callable[[np.ndarray, np.ndarray, int], np.ndarray]]


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = NUM_NEIGHBOURS,
    num_projections: int = NUM_PROJECTIONS,
    shard_size: int = SHARD_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the approximate top ``k`` per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. The
    score is the exact inner product in double precision, and ties go to the smaller id. A query's
    candidates are all vectors of the same dimension except the one with its own id. If there are
    fewer than ``k``, all are returned.

    Rows with a null id are dropped, as are vectors that are null, all zero or contain null or
    non-finite values. The remaining rows are deduplicated by id, keeping the vector that sorts first.
    """

    def build_scorer(shard: np.ndarray) -> Callable:
        return CollisionIndex(shard, num_projections).scores

    return _search(vectors, queries, k, build_scorer, shard_size, block_size)


def find_exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Run a brute-force version of ``find_nearest_neighbours``; see ``compute_recall``."""

    def build_scorer(shard: np.ndarray) -> Callable:
        def compute_scores(
            query_vectors: np.ndarray, eligible: np.ndarray, _: int
        ) -> np.ndarray:
            rows, columns = np.nonzero(eligible)
            products = np.full(eligible.shape, -np.inf)
            products[rows, columns] = inner_products(
                query_vectors, rows, shard, columns
            )
            return products

        return compute_scores

    return _search(vectors, queries, k, build_scorer, SHARD_SIZE, BLOCK_SIZE)


def compute_recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours that were found, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    joined_df = exact_df.select(join_keys).join(
        approx_df.select(*join_keys, "rank"), join_keys, "left"
    )
    hits, total = joined_df.agg(count("rank"), count("*")).first()
    return hits / total if total else 1.0


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    build_scorer: _Scorer,
    shard_size: int,
    block_size: int,
) -> DataFrame:
    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = []
        if shard.num_rows and block.num_rows:
            (vec_ids, shard_vectors), (query_ids, query_vectors) = _to_sorted_arrays(
                shard
            ), _to_sorted_arrays(block)
            scorer = build_scorer(shard_vectors)
            for start in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
                batch = slice(start, start + _QUERY_BATCH_SIZE)
                scores = scorer(
                    query_vectors[batch], query_ids[batch, None] != vec_ids, k
                )
                results.append(_select_top_k(query_ids[batch], vec_ids, scores, k))
        return pa.Table.from_batches(results, _RESULT_SCHEMA)

    vectors = materialize(_filter_valid_vectors(vectors))
    queries = materialize(_filter_valid_vectors(queries))
    bucket_counts = {
        "shard": max(1, math.ceil(vectors.count() / shard_size)),
        "block": max(1, math.ceil(queries.count() / block_size)),
    }

    def bucket_and_replicate(
        df: DataFrame, bucket_col: str, replica_col: str
    ) -> DataFrame:
        return df.selectExpr(
            "*",
            "size(embedding) AS dimensions",
            f"int(pmod(xxhash64(vec_id), {bucket_counts[bucket_col]})) AS {bucket_col}",
            f"explode(sequence(0, {bucket_counts[replica_col] - 1})) AS {replica_col}",
        )

    group_keys = ("shard", "block", "dimensions")
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        bucket_and_replicate(vectors, "shard", "block")
        .groupBy(*group_keys)
        .cogroup(bucket_and_replicate(queries, "block", "shard").groupBy(*group_keys))
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.select(col("vec_id").cast("long"), "embedding").filter(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('Infinity'))"
    )
    return deduplicate_by_key(valid_df, ["vec_id"], ["embedding"])


def _to_sorted_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and vectors sorted by id, so that task retries are deterministic."""
    table = table.sort_by("vec_id")
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.astype(np.float64).reshape(
        table.num_rows, -1
    )


def _select_top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return the top ``k`` vectors per query, among those that were scored exactly."""
    kth_scores = np.sort(scores)[:, -min(k, len(vec_ids)), None]
    rows, columns = np.nonzero((scores >= kth_scores) & (scores > -np.inf))
    order = np.lexsort((vec_ids[columns], -scores[rows, columns], rows))
    top_k = order[np.arange(len(rows)) - rows.searchsorted(rows) < k]
    rows, columns = rows[top_k], columns[top_k]
    return pa.record_batch(
        [query_ids[rows], vec_ids[columns], scores[rows, columns]],
        schema=_RESULT_SCHEMA,
    )
