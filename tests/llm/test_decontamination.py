"""Tests for exact n-gram matching of benchmark text with the broadcast and join strategies."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import array_join, lit, sha2, size

from millwright.llm import decontamination, queries
from millwright.llm.decontamination import Benchmark
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_rows_equal,
    create_documents_df,
    random_text,
    read_sample_rows,
)
from tests.planning import get_physical_plan

LONG = random_text(1, 40)
EXACT = random_text(2, 13)
BENCHMARK_ITEMS = [
    (10, LONG),
    (9, LONG),
    (9, LONG),
    (2, EXACT),
    (3, "Ça va, très-bien?"),
    (4, "?!"),
    (5, None),
    (None, "nobody owns this"),
    (6, "ends here starts"),
]
DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    (1, f"{random_text(3, 247)} {EXACT.upper().replace(' ', ',_')}"),
    (2, f"{random_text(4, 248)} {EXACT}"),
    (3, " ".join(LONG.split()[5:17])),
    (4, " ".join(LONG.split()[5:25]) + " ÇA VA très bien; ça va très bien"),
    (5, "Nobody owns this. It ends here"),
    (6, "starts a new text"),
    (7, f"{random_text(5, 150_000)} {LONG}"),
]


def make_benchmark(spark, items=BENCHMARK_ITEMS, **options):
    return Benchmark(
        spark.createDataFrame(items, "item_id long, text string"), **options
    )


@pytest.mark.parametrize("limit", [2**20, 0], ids=["broadcast", "joined"])
def test_contamination_matches_brute_force(spark, limit):
    benchmark = make_benchmark(spark, max_broadcast_bytes=limit)
    assert benchmark.is_broadcast == bool(limit)
    result_df = benchmark.find_in(create_documents_df(spark, DOCUMENTS))
    digest = sha2(array_join("item_ids", ","), 256)
    assert_rows_equal(
        result_df.select(
            "doc_id", "n_words", "n_hit", size("item_ids"), digest, "contaminated"
        ),
        brute_force.contamination(DOCUMENTS, BENCHMARK_ITEMS),
    )


def test_hash_collisions_do_not_count_as_matches(spark, monkeypatch):
    # Force collisions: with a zero multiplier, an n-gram's hash equals the hash of its last word.
    monkeypatch.setattr(decontamination, "_ROLL", np.uint64(0))
    items = [(1, "red green blue"), (2, "black white blue")]
    docs_df = create_documents_df(
        spark, [(1, "some other blue"), (2, "black white blue")]
    )
    result_df = (
        make_benchmark(spark, items)
        .find_in(docs_df)
        .select("doc_id", "n_hit", "item_ids")
    )
    assert result_df.collect() == [(1, 0, []), (2, 3, ["2"])]


def test_drops_documents_at_five_percent_threshold_without_shuffle(spark):
    filtered_df = make_benchmark(spark).remove_documents(
        create_documents_df(spark, DOCUMENTS)
    )
    assert_rows_equal(
        filtered_df, [row for row in DOCUMENTS if row[0] not in (1, 4, 5)]
    )
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_remove_spans_preserves_surrounding_text(spark):
    rows = [
        (1, "😀 é: Ça va, très-bien! Nobody? «x» nobody owns this."),
        (2, None),
        (3, "clean"),
    ]
    cleaned_df = make_benchmark(spark).remove_spans(
        create_documents_df(spark, rows).withColumn("n_chars", lit(7))
    )
    assert_rows_equal(
        cleaned_df, [(1, "😀 é: ! Nobody? «x» .", 20), (2, None, 7), (3, "clean", 7)]
    )


def test_empty_benchmark_keeps_all_documents(spark):
    filtered_df = make_benchmark(spark, []).remove_documents(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    )
    assert_rows_equal(filtered_df, EDGE_CASE_DOCUMENTS)


def test_sample_corpus_report_matches_brute_force(spark, sample_corpus):
    expected = brute_force.contamination(
        read_sample_rows(sample_corpus, "documents", "doc_id", "text"),
        read_sample_rows(sample_corpus, "benchmark", "item_id", "text"),
    )
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_contamination(spark, sample_corpus), expected)
