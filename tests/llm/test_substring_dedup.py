"""Identical windows get identical anchors, so deduplication removes exactly the repeated spans."""

from __future__ import annotations

import random

import numpy as np
import pytest

from millwright.llm import queries
from millwright.llm.recompression import select_anchors
from millwright.llm.substring_dedup import remove_repeats
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_rows_equal,
    create_documents_df,
    random_text,
    read_sample_rows,
)
from tests.planning import get_physical_plan


def generate_repetitive_tokens(seed, vocab_size, min_length):
    """Generate token IDs with many runs, periodic patterns and copies of earlier spans."""
    rng = random.Random(seed)
    tokens = [rng.randrange(vocab_size) for _ in range(100)]
    while len(tokens) < min_length:
        start = rng.randrange(len(tokens))
        tokens += tokens[start : start + rng.randrange(120)]
        tokens += [
            rng.randrange(vocab_size) for _ in range(rng.randrange(4))
        ] * rng.randrange(25)
        tokens += [rng.randrange(vocab_size) for _ in range(rng.randrange(50))]
    return tokens


def hash_words(words):
    return np.random.default_rng(0).integers(0, 2**64, max(words) + 1, np.uint64)[words]


@pytest.mark.parametrize("window", [1, 2, 7, 35, 64])
@pytest.mark.parametrize("vocabulary", [1, 2, 5, 1000])
def test_identical_windows_share_anchors_regardless_of_context(vocabulary, window):
    tokens = generate_repetitive_tokens(window, vocabulary, 8000)
    anchor_by_ngram = {}
    for segment in (tokens, tokens[1234:], tokens[:window], tokens[-window - 1 :]):
        symbols, anchor_indices = select_anchors(hash_words(segment), window)
        offsets = symbols.start[anchor_indices] - np.arange(len(anchor_indices))
        anchors = zip(symbols.name[anchor_indices].tolist(), offsets.tolist())
        for ngram, anchor in zip(
            brute_force.ngrams(segment, window), anchors, strict=True
        ):
            assert (
                anchor_by_ngram.setdefault(ngram, anchor) == anchor
                and 0 <= anchor[1] < window
            )


def test_anchors_are_sparse_and_span_multiple_words():
    symbols, anchor_indices = select_anchors(hash_words(list(range(20_000))), 35)
    unique_indices = np.unique(anchor_indices)
    assert len(unique_indices) < 20_000 / 8
    assert np.mean(symbols.stop[unique_indices] - symbols.start[unique_indices]) > 4


@pytest.mark.parametrize("window", [3, 35, 80])
def test_remove_repeats_matches_brute_force(spark, window):
    words = [f"w{token_id}" for token_id in generate_repetitive_tokens(1, 50, 20_000)]
    full_window = random_text(1, window)
    partial_window = random_text(2, window - 1)
    rows = [(n, "\n ".join(words[n : n + 400])) for n in range(0, len(words), 400)]
    rows += [
        (1, f"é {full_window} b {partial_window} c"),
        (2, f"d {partial_window} e {full_window}"),
        (3, full_window.upper()),
    ]
    rows += [
        (4, "la " * (window + 1)),
        (5, "lo " * window),
        (6, random_text(3, 120_000) + f" {full_window}"),
    ]
    rows += [(7, random_text(4, 90))] * 2 + [
        (7, random_text(5, 90)),
        (None, random_text(6, 90)),
        *EDGE_CASE_DOCUMENTS,
    ]
    result_df = remove_repeats(create_documents_df(spark, rows), window)
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_removed", "kept_text"),
        brute_force.remove_repeated_spans(rows, window),
    )


def test_removed_span_offsets_refer_to_original_text(spark):
    rows = [(1, "😀 one\ttwo  three, é"), (2, "one two three, one two three,")]
    results = remove_repeats(create_documents_df(spark, rows), window=3).collect()
    removed_by_doc = {
        row.doc_id: [row.text[start:end] for start, end in row.removed_spans]
        for row in results
    }
    assert removed_by_doc == {1: ["one\ttwo  three,"], 2: [rows[1][1]]}


def test_report_on_sample_corpus_shuffles_documents_once(
    spark, sample_corpus, as_if_large
):
    expected = brute_force.remove_repeated_spans(
        read_sample_rows(sample_corpus, "documents", "doc_id", "text")
    )
    report_df = queries.repeated_passages(spark, sample_corpus)
    assert_rows_equal(
        report_df, [(*row[:-1], brute_force.sha256(row[-1])) for row in expected]
    )
    assert get_physical_plan(report_df).count("documents.parquet") == 1
