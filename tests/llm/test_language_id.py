"""Tests that hyperdimensional language profiles match the reference and classify held-out texts."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from millwright.llm import language_id, queries
from millwright.llm.language_id import DIMENSIONS, TEXT_WEIGHT, LanguageProfiles
from tests.llm.corpora import assert_rows_equal, create_documents_df

LABELLED_TEXTS = [
    (
        "The weather is nice, and the children play in the garden with their friends.",
        "en",
    ),
    ("They thought that nothing would change...", "en"),
    (
        "Das Wetter ist schön, und die Kinder spielen mit ihren Freunden im Garten.",
        "de",
    ),
    ("Погода хорошая, и дети играют в саду со своими друзьями.", "ru"),
    ("a text without a label", None),
    (None, "xx"),
    ("123", "yy"),
]


def learn(spark, rows=LABELLED_TEXTS):
    return LanguageProfiles.learn(
        spark.createDataFrame(rows, "text string, lang string")
    )


@pytest.fixture(scope="module")
def profiles(spark):
    return learn(spark)


def reference_profile(text, weight=None):
    letters = " " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    counts = Counter(zip(letters, letters[1:], letters[2:]))
    scale = weight / math.hypot(*counts.values()) if weight else 1
    profile = 0
    for trigram, count in counts.items():
        a, b, c = (
            language_id._letter_vector(ord(letter), DIMENSIONS) for letter in trigram
        )
        profile += round(scale * count) * (np.roll(a, 2) * np.roll(b, 1) * c).astype(
            int
        )
    return profile


def test_prototype_equals_sum_of_scaled_trigram_profiles(profiles):
    assert profiles.languages == ["de", "en", "ru"]
    for language, prototype in zip(profiles.languages, profiles.prototypes):
        scaled_profiles = [
            reference_profile(text, TEXT_WEIGHT)
            for text, label in LABELLED_TEXTS
            if label == language
        ]
        assert np.array_equal(prototype, sum(scaled_profiles))


def test_long_document_does_not_dominate_prototype(spark):
    skewed_profiles = learn(spark, [*LABELLED_TEXTS, ("la " * 500_000, "en")])
    prediction = skewed_profiles.identify(
        create_documents_df(spark, [(1, "The children play in the garden")])
    ).first()
    assert prediction.lang_pred == "en" and prediction.score > 0.3


def test_score_equals_cosine_similarity(spark, profiles):
    text = "The other   children\nthought so."
    vector = reference_profile(text)
    prototype = profiles.prototypes[1]
    cosine = vector @ prototype / np.linalg.norm(vector) / np.linalg.norm(prototype)
    rows = [(1, "before"), (2, text), (3, "after")]
    prediction = profiles.identify(
        create_documents_df(spark, rows).coalesce(1)
    ).collect()[1]
    assert (prediction.lang_pred, prediction.score) == ("en", pytest.approx(cosine))


def test_identify_handles_edge_case_texts(spark, profiles):
    expected = {
        None: "und",
        "": "und",
        "12 + 34 \u0301 😀": "und",
        "ДЕТИ": "ru",
        "the weather " * 500 + "die Kinder spielen " * 100_000: "de",
    }
    rows = [*enumerate(expected), (None, "ДЕТИ"), (3, "ДЕТИ")]
    predictions = profiles.identify(create_documents_df(spark, rows)).collect()
    assert [row.lang_pred for row in predictions] == [
        expected[text] for _, text in rows
    ]
    assert all(
        0 < row.score <= 1 or (row.score, row.lang_pred) == (0, "und")
        for row in predictions
    )


def test_breaks_ties_alphabetically(spark):
    tied_profiles = learn(spark, [("same words", "b"), ("same words", "a")])
    assert (
        tied_profiles.identify(create_documents_df(spark, [(1, "same")]))
        .first()
        .lang_pred
        == "a"
    )


def test_filters_out_unknown_scripts_and_unrequested_languages(spark, profiles):
    rows = [
        (1, "the children"),
        (2, "die Kinder"),
        (3, "天気が良くて子供たちは庭で遊ぶ"),
        (4, None),
    ]
    assert_rows_equal(
        profiles.keep_recognised(create_documents_df(spark, rows)), rows[:2]
    )
    assert_rows_equal(
        profiles.keep_recognised(create_documents_df(spark, rows), wanted=["de"]),
        rows[1:2],
    )


def test_keeps_text_too_short_to_classify(spark, profiles):
    assert_rows_equal(
        profiles.keep_recognised(
            create_documents_df(spark, [(1, "Q.")]), min_score=0.5
        ),
        [(1, "Q.")],
    )


def test_empty_profiles_predict_und_and_drop_only_texts_without_letters(spark):
    empty_profiles = learn(spark, [])
    docs_df = create_documents_df(spark, [(1, "words"), (2, "42")])
    assert_rows_equal(
        empty_profiles.identify(docs_df).select("lang_pred", "score"),
        [("und", 0.0)] * 2,
    )
    assert_rows_equal(empty_profiles.keep_recognised(docs_df), [(1, "words")])


def test_raises_on_too_many_distinct_labels(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(Exception, match="more than 2 different values"):
        learn(spark)


def test_held_out_accuracy_on_sample_corpus(spark, sample_corpus):
    ground_truth_df = queries.read_table(spark, sample_corpus, "documents")
    predictions_df = queries.document_languages(spark, sample_corpus)
    held_out_df = predictions_df.filter("held_out").join(ground_truth_df, "doc_id")
    correct, total = held_out_df.agg(
        expr("count_if(lang_pred = lang)"), F.count("*")
    ).first()
    assert 0.25 < total / ground_truth_df.count() < 0.4
    assert correct / total >= 0.98
