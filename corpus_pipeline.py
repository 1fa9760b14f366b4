"""Preprocessing pipeline that turns raw documents into token IDs for training.

Each stage takes the session, the output of the previous stage, and the corpus directory.
All stages but the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millwright.llm.decontamination import Benchmark
from millwright.llm.language_id import LanguageProfiles
from millwright.llm.queries import read_table
from millwright.llm.secret_scan import redact_secrets
from millwright.llm.sentence_pieces import encode
from millwright.llm.simhash import drop_near_duplicates
from millwright.session import build_session
from millwright.sources.scratch import chain_materialized


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language in the corpus.

    Language profiles are trained on documents with a ``lang`` label and applied to all documents.
    """
    return LanguageProfiles.learn(docs).keep_recognised(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return Benchmark(read_table(spark, sf_dir, "benchmark")).remove_documents(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. Nulls and text without secrets are unchanged."""
    return redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece token IDs and a round-trip check flag. Null text yields no IDs."""
    return encode(docs, verify=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediates as Parquet in shared storage."""
    *upstream_stages, final_stage = [
        partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES
    ]
    return final_stage(
        chain_materialized(read_table(spark, sf_dir, "documents"), upstream_stages)
    )


def main() -> None:
    """Run the stages on a corpus folder and write the encoded documents as Parquet."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="folder for the result; it must not exist yet")
    args = parser.parse_args()
    with build_session("corpus-pipeline") as spark:
        run(spark, args.corpus).write.parquet(args.out)


if __name__ == "__main__":
    main()
