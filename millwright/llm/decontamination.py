"""Detect and remove benchmark contamination in a training corpus.

The benchmark's word n-grams are hashed and broadcast. Tasks compute the same rolling hash over the
documents and verify each hash match against the actual words, so the corpus is read once and never
shuffled. A benchmark too large to broadcast falls back to a join with identical results.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    struct,
)

from millwright.llm.batches import chunked_udf, concat_ranges
from millwright.llm.bloom import BloomFilter
from millwright.llm.frames import (
    ascii_lower,
    join_as_struct,
    document_key,
    document_text,
    unique_column_name,
    with_struct_fields,
    replace_text,
)
from millwright.llm.spans import replace_spans
from millwright.llm.words import SPANS_TYPE, TokenizedTexts, build_normalization_table
from millwright.operators.joins import lookup, semi_join
from millwright.sources.scratch import materialize

NGRAM_SIZE = 13
# A document is contaminated if at least 1 in N of its words is part of a matching n-gram.
CONTAMINATION_RATIO_DENOMINATOR = 20
MAX_BROADCAST_BYTES = 128 * 2**20

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_NORMALIZATION_TABLE = build_normalization_table(_SEPARATORS, lower_case=True)
_ROLL = np.uint64(0x9E3779B97F4A7C15)
_SLOTS_PER_NGRAM = 16
# Maximum broadcast overhead per n-gram (hash, slots and offsets), excluding its text and item id.
_OVERHEAD_BYTES = 24 + 2 * _SLOTS_PER_NGRAM
_COVERAGE_TYPE = pa.struct(
    [("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", SPANS_TYPE)]
)
_MATCH_RESULT_TYPE = pa.struct([*_COVERAGE_TYPE, ("item_ids", pa.list_(pa.string()))])


class Benchmark:
    """A word n-gram index of benchmark items with ``item_id`` and ``text`` columns.

    Words are sequences of digits, letters and non-ASCII characters, with A to Z lowercased. An item
    shorter than ``window`` yields a single n-gram, and an item without words yields none. Items
    with the same id count as one. Items with a null id still match but are omitted from ``item_ids``.

    Each document is evaluated independently, including duplicate rows. Null or empty text has no
    words and is never flagged, and an empty benchmark flags no documents.
    """

    def __init__(
        self,
        items_df: DataFrame,
        window: int = NGRAM_SIZE,
        ratio_denominator: int = CONTAMINATION_RATIO_DENOMINATOR,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> None:
        self.one_word_in = ratio_denominator
        tokenized_df = _with_words(
            items_df.select(col("item_id").cast("string"), "text")
        )
        with_length_df = tokenized_df.withColumn(
            "length", least(size("words"), lit(window))
        )
        self._windows = materialize(_windows(with_length_df).drop("start").distinct())
        ngram_bytes = octet_length(concat_ws("", "phrase", "item_id")) + _OVERHEAD_BYTES
        total_bytes, self._lengths = self._windows.agg(
            F.sum(ngram_bytes), collect_set("length")
        ).first()
        self.is_broadcast = (total_bytes or 0) <= max_broadcast_bytes

    def find_in(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` columns.

        ``n_hit`` counts the words covered by any matching n-gram, and ``spans`` holds their
        contiguous ranges. ``item_ids`` lists the matching items, sorted lexicographically.
        """
        result_col = unique_column_name(docs, "findings")
        return with_struct_fields(
            self._with_findings(docs, result_col), col(result_col)
        ).drop(result_col)

    def remove_documents(self, docs: DataFrame) -> DataFrame:
        """Filter out contaminated documents, leaving the rest unchanged."""
        result_col = unique_column_name(docs, "findings")
        return (
            self._with_findings(docs, result_col)
            .filter(~col(result_col)["contaminated"])
            .drop(result_col)
        )

    def remove_spans(self, docs: DataFrame) -> DataFrame:
        """Remove matching spans from each document's text, keeping all rows."""
        result_col = unique_column_name(docs, "findings")
        text = replace_spans(col("text"), col(result_col)["spans"], lambda _: lit(""))
        return replace_text(self._with_findings(docs, result_col), text).drop(
            result_col
        )

    def _with_findings(self, docs: DataFrame, name: str) -> DataFrame:
        result = col(name)
        is_contaminated = (result["n_hit"] > 0) & (
            result["n_hit"] * self.one_word_in >= result["n_words"]
        )
        result_df = (
            self._scanned(docs, name) if self.is_broadcast else self._joined(docs, name)
        )
        return with_struct_fields(
            result_df,
            struct(result.withField("contaminated", is_contaminated).alias(name)),
        )

    def _scanned(self, docs: DataFrame, name: str) -> DataFrame:
        hash_udf = chunked_udf(_hash_phrases, pa.struct([("hash", pa.int64())]))
        table = (
            self._windows.groupBy("phrase")
            .agg(collect_list("item_id").alias("item_ids"))
            .select(hash_udf("phrase")["hash"].alias("hash"), "phrase", "item_ids")
            .toArrow()
            .sort_by("hash")
        )
        hashes = table["hash"].to_numpy()
        occupied = np.zeros(1 << (_SLOTS_PER_NGRAM * len(hashes)).bit_length(), bool)
        occupied[hashes & (len(occupied) - 1)] = True
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            (occupied, hashes, table.drop_columns("hash"), self._lengths)
        )
        scan_udf = chunked_udf(
            lambda texts: _scan(texts, *broadcast_index.value), _MATCH_RESULT_TYPE
        )
        return docs.withColumn(name, scan_udf(document_text()))

    def _joined(self, docs: DataFrame, name: str) -> DataFrame:
        phrases_df = self._windows.select("phrase").distinct()
        with_length_df = _with_words(
            docs.select(document_key().alias("key"), "text")
        ).withColumn("length", explode(lit(self._lengths)))
        probed_df = BloomFilter(phrases_df.toDF("key")).flag(
            _windows(with_length_df), col("phrase"), "possible"
        )
        matches_df = materialize(
            semi_join(probed_df.filter("possible"), phrases_df, ["phrase"])
        )
        ranges_df = matches_df.groupBy("key").agg(
            collect_set(struct("start", "length")).alias("runs")
        )
        item_ids_df = (
            lookup(
                matches_df.select("key", "phrase").distinct(), self._windows, ["phrase"]
            )
            .groupBy("key")
            .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        )
        result = col(name)
        coverage = chunked_udf(_compute_coverage, _COVERAGE_TYPE)(
            document_text(), result["runs"]
        )
        return join_as_struct(
            docs, document_key(), ranges_df.join(item_ids_df, "key"), name
        ).withColumn(
            name, coverage.withField("item_ids", coalesce(result["item_ids"], array()))
        )


def _with_words(df: DataFrame) -> DataFrame:
    words = regexp_extract_all(
        ascii_lower(document_text()), lit(f"[^{_SEPARATORS}]+"), 0
    )
    return with_struct_fields(df, struct(words.alias("words"))).drop("text")


def _windows(df: DataFrame) -> DataFrame:
    """Explode ``words`` into the ``start`` and ``phrase`` of each n-gram of ``length`` words."""
    ngrams_expr = (
        "if(length BETWEEN 1 AND size(words), transform(sequence(0, size(words) - length),"
        " start -> array_join(slice(words, start + 1, length), ' ')), NULL)"
    )
    return df.selectExpr(
        "* EXCEPT (words)", f"posexplode({ngrams_expr}) AS (start, phrase)"
    )


def _rolling_hashes(
    words: TokenizedTexts, lengths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length with its n-gram hashes, including n-grams that cross text boundaries."""
    word_hashes = words.hashes()
    ngram_hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    for length in range(1, max(lengths, default=0) + 1):
        ngram_hashes = ngram_hashes[:-1] * _ROLL + word_hashes[length - 1 :]
        if length in lengths:
            yield length, ngram_hashes.view(np.int64)


def _hash_phrases(phrases: pa.Array) -> list[np.ndarray]:
    words = TokenizedTexts(phrases, _NORMALIZATION_TABLE)
    hashes = np.zeros(len(phrases), np.int64)
    for length, ngram_hashes in _rolling_hashes(
        words, np.unique(words.counts).tolist()
    ):
        phrase_indices = np.flatnonzero(words.counts == length)
        hashes[phrase_indices] = ngram_hashes[words.firsts[phrase_indices]]
    return [hashes]


def _scan(
    texts: pa.Array,
    occupied: np.ndarray,
    hashes: np.ndarray,
    ngrams: pa.Table,
    lengths: Sequence[int],
) -> list:
    """Look up each text's n-grams by hash and verify the candidates by exact comparison."""
    words = TokenizedTexts(texts, _NORMALIZATION_TABLE)
    match_mask = np.zeros(len(words), bool)
    item_ids = [set() for _ in range(len(texts))]
    for length, ngram_hashes in _rolling_hashes(words, lengths):
        starts = np.flatnonzero(occupied[ngram_hashes & (len(occupied) - 1)])
        lower, upper = (
            np.searchsorted(hashes, ngram_hashes[starts], side)
            for side in ("left", "right")
        )
        candidates = ngrams.take(
            np.unique(concat_ranges(lower, upper - lower))
        ).to_pydict()
        ids_by_phrase = dict(
            zip(map(str.encode, candidates["phrase"]), candidates["item_ids"])
        )
        starts = starts[upper > lower]
        phrases = words.phrases(starts, starts + length)
        for start, text_index, phrase in zip(
            starts.tolist(), words.text_of(starts).tolist(), phrases
        ):
            if (
                phrase in ids_by_phrase
                and start + length <= words.firsts[text_index + 1]
            ):
                match_mask[start : start + length] = True
                item_ids[text_index].update(ids_by_phrase[phrase])
    return [
        words.counts,
        words.count(match_mask),
        words.spans(match_mask),
        [sorted(ids) for ids in item_ids],
    ]


def _compute_coverage(texts: pa.Array, runs: pa.ListArray) -> list:
    words = TokenizedTexts(texts, _NORMALIZATION_TABLE)
    start, length = (field.to_numpy() for field in runs.flatten().flatten())
    starts = np.repeat(words.firsts[:-1], runs.value_lengths().fill_null(0)) + start
    match_mask = words.covered(starts, starts + length)
    return [words.counts, words.count(match_mask), words.spans(match_mask)]
