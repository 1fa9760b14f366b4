"""End-to-end tests that each stage affects the output. All texts and the password are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, create_documents_df, random_text

QUESTION = "which of the four seasons comes after the summer and before the winter in the north"
CORPUS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def write_corpus(folder, rows):
    pq.write_table(
        pa.Table.from_pylist(rows, CORPUS_SCHEMA), folder / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), folder / "benchmark.parquet"
    )
    return str(folder)


def test_tokenizes_only_clean_documents(spark, tmp_path):
    clean_text = (
        "The river ran through the valley and the miller went out to see the wheel."
    )
    texts = {
        1: clean_text,
        2: clean_text.upper().replace(" ", "\n"),
        3: f"Here is one: {QUESTION}?",
        4: "The server takes password=made-up-value and then the name.",
        5: "123 456",
        6: None,
        7: f"{random_text(1, 600)} {QUESTION}",
    }
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": None if doc_id == 4 else "en",
            "n_chars": -1,
        }
        for doc_id, text in [*texts.items(), (1, clean_text)]
    ]
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, rows))
    assert result_df.columns == [
        *CORPUS_SCHEMA.names,
        "token_ids",
        "n_tokens",
        "round_trip",
    ]
    masked_text = "The server takes [SECRET] and then the name."
    assert sorted(
        result_df.select("doc_id", "text", "n_chars", "round_trip").collect()
    ) == [
        (1, clean_text, -1, True),
        (4, masked_text, len(masked_text), True),
        (7, texts[7], -1, True),
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    "stage",
    [
        corpus_pipeline.drop_contaminated,
        corpus_pipeline.mask_secrets,
        corpus_pipeline.tokenize,
    ],
)
def test_downstream_stages_preserve_unfiltered_edge_case_rows(spark, tmp_path, stage):
    result_df = stage(
        spark,
        create_documents_df(spark, EDGE_CASE_DOCUMENTS),
        write_corpus(tmp_path, []),
    )
    assert [row[:2] for row in result_df.collect()] == EDGE_CASE_DOCUMENTS
