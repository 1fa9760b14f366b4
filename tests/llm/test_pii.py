"""Strict rules match PII exactly, and boosted trees add likely spans. All PII here is synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from millwright.llm import queries
from millwright.llm.boosting import calibrate_thresholds, fit_trees, predict_probability
from millwright.llm.pii import PiiDetector
from millwright.llm.pii_examples import generate_synthetic_examples
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_rows_equal,
    create_documents_df,
    read_sample_rows,
)
from tests.planning import get_physical_plan

FRAGMENTS = [
    *"a@b.c x_y @ . . . - + +1 ( ) 0 7 25 255 256 0001 1.2.3 4111 é 😀 4111111111111111".split(),
    *[" ", " ", "\n", "+49 30 1234567", "4111-1111-1111-1111", "10.0.0.1"],
]


def test_strict_spans_match_brute_force(spark, detector):
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=25))) for n in range(800)
    ] + EDGE_CASE_DOCUMENTS
    results = detector.find(create_documents_df(spark, rows)).collect()
    assert len(results) == len(rows)
    for row in results:
        strict_spans = [
            (span.kind, span.start, span.end)
            for span in row.personal_data
            if span.strict
        ]
        assert sorted(strict_spans) == sorted(brute_force.find_base_pii(row.text))


def test_long_repetitive_inputs_do_not_overflow_or_hang(spark, detector):
    expected_counts = {
        "1 " * 20_000: 0,
        "7" * 300_000: 0,
        "a" * 300_000 + " @": 0,
        "me@a" + ".b" * 50_000: 1,
        "é me@example.com " * 5000: 5000,
    }
    result_df = detector.find(
        create_documents_df(spark, list(enumerate(expected_counts)))
    )
    strict_count = size(F.filter("personal_data", lambda span: span["strict"]))
    assert_rows_equal(
        result_df.select("doc_id", strict_count), enumerate(expected_counts.values())
    )


def test_redacts_non_strict_spans_based_on_format_and_context(spark, detector):
    redactions = {
        "😀 jo@example.com, 192.0.2.1 or +1 (202) 555-0100": "😀 [EMAIL], [IP] or [PHONE]",
        "ask jo.doe [at] example [dot] org today": "ask [EMAIL] today",
        "jürgen@example.org wrote": "[EMAIL] wrote",
        "ring (202) 555-0143 now": "ring [PHONE] now",
        "Please call 2025550143.": "Please call [PHONE].",
        "paid with 4111.1111.1111.1111": "paid with [CARD]",
        "my Visa 4111 1111 1111 1112 was refused": "my Visa [CARD] was refused",
        "seen at 2001:db8::8a2e:370 again": "seen at [IP] again",
        "her SSN is 000-12-3456": "her SSN is [NATIONAL_ID]",
    }
    unchanged_texts = [
        "Your order 2025550143 has left.",
        "some 4111111111111112 words",
        "on 2025-03-17 at 10:30:00, from 1990-2005",
        "ten boxes @ 4.50 and 300.400.1.999",
        None,
        "",
    ]
    expected = redactions | dict(zip(unchanged_texts, unchanged_texts))
    redacted_df = detector.redact(create_documents_df(spark, list(enumerate(expected))))
    assert_rows_equal(redacted_df, enumerate(expected.values()))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(redacted_df))


def test_precision_and_recall_on_held_out_examples(spark, detector):
    held_out_df = generate_synthetic_examples(spark, 7500).offset(6000)
    true_positives = num_predicted = num_expected = 0
    for row in detector.find(held_out_df).collect():
        expected = {
            offset for span in row.spans for offset in range(span.start, span.end)
        }
        predicted = {
            offset
            for span in row.personal_data
            for offset in range(span.start, span.end)
        }
        true_positives = true_positives + len(expected & predicted)
        num_predicted = num_predicted + len(predicted)
        num_expected = num_expected + len(expected)
    assert (
        true_positives / num_predicted >= 0.97 and true_positives / num_expected >= 0.97
    )


def test_applies_only_strict_rules_without_training_data(spark):
    strict_detector = PiiDetector.learn(generate_synthetic_examples(spark, 0))
    docs_df = create_documents_df(spark, [(1, "call (202) 555-0143 or jo@example.com")])
    assert_rows_equal(
        strict_detector.redact(docs_df), [(1, "call (202) 555-0143 or [EMAIL]")]
    )


def test_boosted_stumps_learn_logical_and(spark):
    train_df = spark.range(400, numPartitions=1).selectExpr(
        "array(double(id % 2), double(id div 2 % 2)) AS features", "id % 4 = 3 AS label"
    )
    score = predict_probability(
        fit_trees(train_df, trees=6, depth=1, learning_rate=0.3), col("features")
    )
    assert train_df.filter((score > 0.5) != col("label")).isEmpty()


def test_calibrated_thresholds_meet_precision_target(spark):
    rows = [("a", 0.9, True)] * 50 + [("a", 0.7, n > 0) for n in range(10)]
    rows += [("a", 0.5, n > 4) for n in range(10)] + [("b", 0.99, False)]
    held_out_df = spark.createDataFrame(
        rows, "kind string, score double, label boolean"
    )
    assert calibrate_thresholds(held_out_df, 0.8) == {"a": pytest.approx(0.6)}
    assert calibrate_thresholds(held_out_df, 0.95) == {"a": pytest.approx(0.8)}


def test_report_on_sample_corpus(spark, sample_corpus):
    kinds = ["email", "ip", "card", "phone"]
    expected = [
        (doc_id, *brute_force.summary(brute_force.find_base_pii(text), kinds))
        for doc_id, text in read_sample_rows(
            sample_corpus, "documents", "doc_id", "text"
        )
    ]
    results = sorted(queries.personal_data(spark, sample_corpus).collect())
    assert [row[:-1] for row in results] == sorted(expected)
    assert not any(row.spans for row in results if not sum(row[1:5]))
