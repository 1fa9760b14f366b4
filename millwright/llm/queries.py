"""Reports on a corpus: a folder with ``documents``, ``benchmark``, ``pages`` and ``embeddings``.

Each report applies one operator to a whole table. Large outputs are summarised as counts and
digests, which can be used to compare runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size

from millwright.llm import pii_candidates, secret_scan
from millwright.llm.decontamination import Benchmark
from millwright.llm.language_id import LanguageProfiles
from millwright.llm.neighbours import find_nearest_neighbours
from millwright.llm.pii import PiiDetector
from millwright.llm.pii_examples import generate_synthetic_examples
from millwright.llm.sentence_pieces import encode
from millwright.llm.simhash import find_near_duplicate_groups
from millwright.llm.spans import Rule, format_spans, filter_by_kind
from millwright.llm.substring_dedup import remove_repeats
from millwright.llm.url_filter import SiteRule, classify_urls
from millwright.llm.warc import archive_pages, read_archives
from millwright.sources.scratch import resolve_output_folder
from millwright.sources.storage import join_path

# Allow and block rules for sites and paths; these take precedence over the block list.
SITE_POLICY = (
    SiteRule("allow", "org", "/"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from the Parquet file or folder ``<folder>/<name>.parquet``."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    benchmark = Benchmark(read_table(spark, folder, "benchmark"))
    return benchmark.find_in(_texts(spark, folder)).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on two thirds of them and holding out the rest."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 3
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", fold.eqNullSafe(1)
    )
    profiles = LanguageProfiles.learn(docs.filter("NOT held_out"))
    return profiles.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's credential spans and its match counts for the base rules."""
    spans = col("secrets")
    base_spans = filter_by_kind(spans, _get_rule_kinds(secret_scan.BASE_RULES))
    kinds = _get_rule_kinds(secret_scan.RULES)
    return secret_scan.find_secrets(_texts(spark, folder)).select(
        "doc_id",
        *_counts(base_spans, secret_scan.BASE_RULES),
        sha2(format_spans(base_spans, kinds), 256).alias("base_sha256"),
        format_spans(spans, kinds).alias("spans"),
    )


def archived_pages(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the pages to deduplicated WARC archives under ``out`` and read the records back."""
    archive_path = join_path(resolve_output_folder(spark, out), "archives")
    archive_pages(read_table(spark, folder, "pages"), archive_path)
    return read_archives(spark, archive_path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def url_verdicts(spark: SparkSession, folder: str, block_list: DataFrame) -> DataFrame:
    """Classify each page as allowed or blocked by ``SITE_POLICY``, falling back to the block list."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return classify_urls(pages, block_list, SITE_POLICY).select(
        "page_id", "host", "path", "rule", "verdict", "listed"
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of each vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))


def document_tokens(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Report each document's SentencePiece token ids and whether they decode back to its text."""
    return encode(_texts(spark, folder), model_file, verify=True).drop("text")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicate_groups(_texts(spark, folder)).withColumn(
        "fingerprint", fingerprint_hex
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII spans and its match counts for the strict rules."""
    spans = col("personal_data")
    base_spans = F.filter(spans, lambda span: span["strict"])
    detector = PiiDetector.learn(generate_synthetic_examples(spark))
    return detector.find(_texts(spark, folder)).select(
        "doc_id",
        *_counts(base_spans, pii_candidates.BASE_RULES),
        sha2(format_spans(base_spans, pii_candidates.KINDS, by_kind=True), 256).alias(
            "base_sha256"
        ),
        format_spans(spans, pii_candidates.KINDS, by_kind=True).alias("spans"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word count in duplicate passages and a digest of the remaining text."""
    return remove_repeats(_texts(spark, folder)).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _get_rule_kinds(rules: Sequence[Rule]) -> list[str]:
    return [rule.kind for rule in rules]


def _counts(spans: Column, rules: Sequence[Rule]) -> list[Column]:
    return [
        size(filter_by_kind(spans, [kind])).cast("long").alias(f"n_{kind}")
        for kind in _get_rule_kinds(rules)
    ]
