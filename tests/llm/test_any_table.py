"""Contract tests for how all document operators handle empty tables and passthrough columns."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from millwright.llm.decontamination import Benchmark
from millwright.llm.language_id import LanguageProfiles
from millwright.llm.pii import PiiDetector
from millwright.llm.secret_scan import find_secrets, redact_secrets
from millwright.llm.sentence_pieces import encode
from millwright.llm.simhash import drop_near_duplicates
from millwright.llm.substring_dedup import remove_repeats
from tests.llm.corpora import create_documents_df

# Temporary column names used by the operators, plus names that require escaping.
INTERNAL_COLUMN_NAMES = (
    "key id variant at mask block bit name count windows words start end kind value span leader"
    " fingerprint _key _block _fate _findings _prediction _secrets _anchored _other_key a.b a`b"
).split()
OUTPUT_COLUMN_NAMES = (
    "N_WORDS spans contaminated score lang_pred secrets personal_data token_ids".split()
)


def make_benchmark(docs_df, **options):
    return Benchmark(
        docs_df.sparkSession.sql("SELECT 1 AS item_id, 'absent' AS text"), **options
    )


def profiles(docs_df):
    return LanguageProfiles.learn(docs_df.withColumn("lang", lit("en")))


FILTERS = {
    "language": lambda df: profiles(df).keep_recognised(df),
    "near_duplicates": drop_near_duplicates,
    "contaminated": lambda df: make_benchmark(df).remove_documents(df),
    "secrets": redact_secrets,
    "personal_data": PiiDetector([], {}).redact,
}
ANNOTATORS = {
    "language": lambda df: profiles(df).identify(df),
    "contamination": lambda df: make_benchmark(df, max_broadcast_bytes=0).find_in(df),
    "secrets": find_secrets,
    "personal_data": PiiDetector([], {}).find,
    "tokens": encode,
    "repeats": remove_repeats,
}


@pytest.fixture(scope="module")
def crowded(spark):
    docs_df = create_documents_df(spark, [(1, "some harmless words")] * 2)
    return docs_df.select(
        "*",
        *[
            lit("mine").alias(name)
            for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
        ],
    )


@pytest.mark.parametrize("name", FILTERS)
def test_filter_preserves_all_columns(crowded, name):
    filtered_df = FILTERS[name](crowded)
    assert filtered_df.dtypes == crowded.dtypes
    assert set(filtered_df.collect()) == set(crowded.collect())


@pytest.mark.parametrize("name", ANNOTATORS)
def test_annotator_overwrites_only_its_output_columns(crowded, name):
    result_df = ANNOTATORS[name](crowded)
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    first, second = result_df.collect()
    assert first == second and all(
        first[column_name] == "mine" for column_name in INTERNAL_COLUMN_NAMES
    )


@pytest.mark.parametrize("operator", [*FILTERS.values(), encode, remove_repeats])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(create_documents_df(spark, [])).collect() == []
