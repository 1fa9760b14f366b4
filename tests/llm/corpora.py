"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

# Covers null and blank texts, unusual characters, duplicate rows, and null, negative or duplicate IDs.
EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (9005, "Two\tWORDS"),
    (9006, "\ufeffÉtÉ İstanbul ΟΔΟΣ 𝒳 😀 no\u00a0break\u2028line nul\x00byte 漢字"),
    (9007, "the very same row twice over"),
    (9007, "the very same row twice over"),
    (9007, "another text with that id"),
    (None, "a text without an id"),
    (None, "one more that has no id"),
    (-5, "12345 ... !!! 67"),
]


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a reproducible text of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def create_documents_df(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Create a documents DataFrame with at most three partitions."""
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def read_sample_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample Parquet table as row tuples."""
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def assert_rows_equal(actual_df: DataFrame, expected_rows: Iterable[tuple]) -> None:
    """Assert that the DataFrame has exactly these rows, including duplicates, in any order."""
    actual = Counter(map(tuple, actual_df.collect()))
    expected = Counter(expected_rows)
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)}, missing: {list(expected - actual)}"
