"""Group near-duplicate documents by their SimHash fingerprints.

Texts are read once, and only their fingerprints are shuffled. Fingerprints are deduplicated
before the similarity join, so any number of exact duplicates contributes a single row to it.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from millwright.llm.batches import chunked_udf, concat_ranges
from millwright.llm.frames import (
    join_as_struct,
    document_key,
    document_text,
    unique_column_name,
)
from millwright.llm.hamming_join import SUBTREE_SIZE, find_near_duplicate_edges
from millwright.llm.words import WHITE_SPACE, TokenizedTexts, build_normalization_table
from millwright.operators.components import connected_components
from millwright.operators.dedup import deduplicate_by_key
from millwright.operators.joins import lookup
from millwright.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

_NORMALIZATION_TABLE = build_normalization_table(WHITE_SPACE, lower_case=True)
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def compute_simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: each bit is set if over half of the shingles' XXH64 hashes set it.

    Words are split on ASCII whitespace, with A-Z lowercased. Repeated shingles count every time.
    A text with too few words forms a single shingle, and one with no words has fingerprint 0.
    """
    result_type = pa.struct([("bits", pa.int64())])
    return chunked_udf(
        lambda texts: [_compute_fingerprints(texts, shingle_words)], result_type
    )(text)["bits"]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    subtree_size: int = SUBTREE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``.
    ``component_id`` is the smallest non-null id in the connected component, or null if it has none.
    Null and empty texts have fingerprint 0 and are matched as usual. Duplicate rows are preserved.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance, subtree_size)
    return grouped.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    subtree_size: int = SUBTREE_SIZE,
) -> DataFrame:
    """Keep only the row with the smallest id in each group from ``find_near_duplicate_groups``.

    If that id is null or duplicated, exactly one row is chosen deterministically.
    """
    duplicate_keys = materialize(
        _assign_groups(docs, shingle_words, max_distance, subtree_size)
        .filter("has_company")
        .groupBy("key", (col("key") == col("leader.key")).alias("leads"))
        .count()
        .filter("NOT leads OR count > 1")
    )
    match_col = unique_column_name(docs, "fate")
    unique_docs = join_as_struct(
        docs, document_key(), duplicate_keys.select("key"), match_col, "left_anti"
    )
    tied_keys = duplicate_keys.filter("leads").select("key")
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = join_as_struct(
        docs, document_key(), materialize(tied_keys), match_col, "left_semi"
    )
    packed = tied_docs.select(document_key().alias("key"), struct("*").alias("content"))
    return unique_docs.union(
        deduplicate_by_key(packed, ["key"], ["to_json(content)"]).select("content.*")
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, subtree_size: int
) -> DataFrame:
    """Return each document's ``key``, ``fingerprint`` and group representative (``leader``)."""
    fingerprint = compute_simhash(document_text(), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select("doc_id", document_key().alias("key"), fingerprint)
    )
    doc_ref = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(doc_ref).alias("leader"), count("*").alias("size")
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct, max_distance, subtree_size), "left", "right"
    )
    with_roots = lookup(
        distinct, roots.toDF("fingerprint", "root"), ["fingerprint"]
    ).withColumn("root", coalesce("root", "fingerprint"))
    groups = (
        with_roots.groupBy("root")
        .agg(F.min("leader").alias("leader"), F.sum("size").alias("size"))
        .filter("size > 1")
    )
    leaders = lookup(
        with_roots.select("fingerprint", "root"), groups, ["root"], "inner"
    )
    return lookup(
        fingerprints, leaders.select("fingerprint", "leader"), ["fingerprint"]
    ).withColumns(
        {
            "has_company": col("leader").isNotNull(),
            "leader": coalesce("leader", doc_ref),
        }
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = TokenizedTexts(texts, _NORMALIZATION_TABLE)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = concat_ranges(words.firsts[:-1], shingle_counts)
    stops = starts + np.repeat(np.minimum(words.counts, shingle_words), shingle_counts)
    hashes = map(xxhash.xxh64_intdigest, words.phrases(starts, stops), repeat(SEED))
    hash_bytes = np.fromiter(hashes, "<u8", len(starts)).view(np.uint8).reshape(-1, 8)
    # Counting byte values per text takes 8 passes, whereas counting individual bits would take 64.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + values, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for values in hash_bytes.T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
