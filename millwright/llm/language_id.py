"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of +1 and -1. An n-gram is encoded by rotating each letter's
vector by its position and multiplying them (*binding*). A text is the sum of its n-gram vectors
(*bundling*), and a language's prototype is the sum of its texts. Each text is assigned to the
prototype with the highest cosine similarity (Joshi, Halseth and Kanerva, "Language Geometry Using
Random Indexing", 2016).
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, posexplode, struct

from millwright.llm.batches import (
    chunked_udf,
    iter_chunks,
    lengths_to_offsets,
    configure_arrow_batch_size,
    encode_utf8,
)
from millwright.llm.frames import document_text, unique_column_name, with_struct_fields
from millwright.sources.scratch import temporary_copy

UNDETERMINED = "und"
DIMENSIONS = 2048
# More than twice the cosine similarity of unrelated vectors, which is about 1 / sqrt(DIMENSIONS).
MIN_SCORE = 0.05
# Caps the prototypes sent to every task. A column with more distinct labels is not a language column.
MAX_LANGUAGES = 4096
# When building prototypes, each text's trigram counts are scaled to this L2 norm and rounded.
TEXT_WEIGHT = 2**16

# Shorter texts skip the score threshold because a word or two may contain only rare trigrams.
_MIN_CHARS_TO_REJECT = 12
_CHUNK_BYTES = 2**20
_TRIGRAM_BATCH_SIZE = 512
_WORD_BOUNDARY = ord(" ")
_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


@dataclass(frozen=True)
class LanguageProfiles:
    """One prototype vector per language, sorted by language name.

    Predictions depend only on the row's text, so duplicate rows get the same prediction.
    """

    languages: Sequence[str]
    prototypes: np.ndarray

    @classmethod
    def learn(cls, docs: DataFrame, dimensions: int = DIMENSIONS) -> LanguageProfiles:
        """Train one prototype per non-null ``lang`` on the full ``text`` of its documents.

        Texts are weighted equally, so a long, repetitive one cannot dominate a prototype. Each task
        emits one partial sum per language. The sums are integers, so the result is independent of
        partitioning. Languages whose texts contain no letters are omitted.
        """

        def sum_by_language(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals: dict[str, np.ndarray] = {}
            for batch in batches:
                for texts, labels in iter_chunks(batch.columns, _CHUNK_BYTES):
                    labels = labels.dictionary_encode()
                    vectors = _Trigrams(texts).group_profiles(
                        labels.indices.to_numpy(), dimensions
                    )
                    for label, vector in zip(labels.dictionary.to_pylist(), vectors):
                        totals[label] = totals.get(label, 0) + vector
                    _validate_language_count(len(totals))
            for label, total in totals.items():
                if total.any():
                    yield pa.record_batch({"lang": [label], "total": [total]})

        configure_arrow_batch_size(docs.sparkSession)
        sums_df = (
            docs.select(document_text().alias("text"), col("lang").cast("string"))
            .filter(col("lang").isNotNull())
            .mapInArrow(sum_by_language, "lang string, total array<long>")
            .select("lang", posexplode("total").alias("dimension", "total"))
            .groupBy("lang", "dimension")
            .agg(F.sum("total").alias("total"))
        )
        with temporary_copy(sums_df) as materialized_df:
            _validate_language_count(materialized_df.count() // dimensions)
            table = materialized_df.toArrow().sort_by(
                [("lang", "ascending"), ("dimension", "ascending")]
            )
        prototypes = (
            table["total"].to_numpy().reshape(-1, dimensions).astype(np.float64)
        )
        return cls(table["lang"].unique().to_pylist(), prototypes)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, the cosine similarity clipped to [0, 1].

        Ties are broken by language name. Null text and text without letters get ``und`` with a
        score of 0, as does every text if no languages were learned.
        """
        return with_struct_fields(docs, self._prediction())

    def keep_recognised(
        self,
        docs: DataFrame,
        wanted: Sequence[str] | None = None,
        min_score: float = MIN_SCORE,
    ) -> DataFrame:
        """Filter to documents in a ``wanted`` language, defaulting to all learned languages.

        Drops texts without letters. Also drops texts scoring below ``min_score``, unless they are
        too short to score reliably. If no languages were learned or requested, keeps every text
        that contains a letter. Retained rows are unchanged.
        """
        if not self.languages and wanted is None:
            return docs.filter(document_text().rlike(r"\p{L}"))
        prediction_col = unique_column_name(docs, "prediction")
        prediction = col(prediction_col)
        allowed_langs = list(self.languages if wanted is None else wanted)
        is_short = length("text") < _MIN_CHARS_TO_REJECT
        return (
            with_struct_fields(docs, struct(self._prediction().alias(prediction_col)))
            .filter(
                prediction["lang_pred"].isin(allowed_langs)
                & (is_short | (prediction["score"] >= min_score))
            )
            .drop(prediction_col)
        )

    def _prediction(self) -> Column:
        languages = np.array(self.languages, object)
        prototypes = self.prototypes

        def predict(texts: pa.Array) -> list:
            if not len(languages):
                return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
            trigrams = _Trigrams(texts)
            vectors = trigrams.profiles(prototypes.shape[1])
            norms = np.outer(
                np.linalg.norm(vectors, axis=1), np.linalg.norm(prototypes, axis=1)
            )
            cosines = vectors @ prototypes.T / np.maximum(norms, 1)
            return [
                np.where(
                    trigrams.has_letter, languages[cosines.argmax(axis=1)], UNDETERMINED
                ),
                np.where(trigrams.has_letter, cosines.max(axis=1).clip(0, 1), 0),
            ]

        return chunked_udf(predict, _PREDICTION_TYPE, _CHUNK_BYTES)(document_text())


class _Trigrams:
    """Character trigram counts for a batch of texts.

    Text is normalized to lowercase letters and marks, with a single space at each word boundary.
    """

    def __init__(self, texts: pa.Array) -> None:
        padded = [f" {text.decode(errors='replace')} " for text in encode_utf8(texts)]
        starts = lengths_to_offsets([len(text) for text in padded])[:-1]
        code_points = np.frombuffer(
            "".join(padded).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        unique_points = np.flatnonzero(np.bincount(code_points))
        is_letter = np.zeros(unique_points[-1] + 1, bool)
        is_letter[unique_points] = [chr(point).isalpha() for point in unique_points]
        self.has_letter = np.logical_or.reduceat(is_letter[code_points], starts)

        # Symbol ids are local to the chunk. The word boundary sorts first, so its id is 0.
        symbol_ids = np.zeros(unique_points[-1] + 1, np.int64)
        normalized = [_normalize_char(chr(point)) for point in unique_points]
        self._alphabet, symbol_ids[unique_points] = np.unique(
            normalized, return_inverse=True
        )
        symbols = symbol_ids[code_points]
        radix = len(self._alphabet)
        keep_mask = symbols > 0
        keep_mask |= np.roll(keep_mask, 1)
        keep_mask[starts] = True
        symbols = symbols[keep_mask]
        text_ids = np.repeat(
            np.arange(len(texts)), np.add.reduceat(keep_mask, starts, dtype=np.int64)
        )

        # Count each (trigram, text) pair, sorted by trigram and then by text.
        trigrams = (symbols[:-2] * radix + symbols[1:-1]) * radix + symbols[2:]
        pairs = (trigrams * len(texts) + text_ids[:-2])[text_ids[:-2] == text_ids[2:]]
        pairs, self._counts = np.unique(pairs, return_counts=True)
        self._grams, self._texts = np.divmod(pairs, len(texts))

    def profiles(self, dimensions: int) -> np.ndarray:
        """Return the sum of the trigram vectors for each text."""
        text_ids = np.arange(len(self.has_letter))
        return self._bundle(text_ids, self._counts.astype(np.float32), dimensions)

    def group_profiles(self, group_ids: np.ndarray, dimensions: int) -> np.ndarray:
        """Sum the text profiles by group id, weighting each text equally."""
        norms = np.sqrt(np.bincount(self._texts, self._counts**2))
        weights = np.round(TEXT_WEIGHT * self._counts / norms[self._texts])
        return self._bundle(group_ids, weights, dimensions).astype(np.int64)

    def _bundle(
        self, group_ids: np.ndarray, weights: np.ndarray, dimensions: int
    ) -> np.ndarray:
        """Return each group's weighted sum of trigram vectors, encoding each distinct trigram once."""
        radix = len(self._alphabet)
        is_new = np.diff(self._grams, prepend=-1) > 0
        letter_vectors = np.stack(
            [_letter_vector(point, dimensions) for point in self._alphabet]
        )
        first, second, third = (
            np.roll(letter_vectors, shift, axis=1) for shift in (2, 1, 0)
        )
        sums = np.zeros((group_ids.max() + 1, dimensions))
        for start, stop in pairwise(
            [*np.flatnonzero(is_new)[::_TRIGRAM_BATCH_SIZE], len(is_new)]
        ):
            trigrams = self._grams[start:stop][is_new[start:stop]]
            vectors = (
                first[trigrams // radix**2]
                * second[trigrams // radix % radix]
                * third[trigrams % radix]
            )
            batch_groups, rows = np.unique(
                group_ids[self._texts[start:stop]], return_inverse=True
            )
            weight_matrix = np.zeros((len(batch_groups), len(trigrams)), weights.dtype)
            np.add.at(
                weight_matrix,
                (rows, np.cumsum(is_new[start:stop]) - 1),
                weights[start:stop],
            )
            sums[batch_groups] += weight_matrix @ vectors.astype(weights.dtype)
        return sums


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _WORD_BOUNDARY
    )


def _letter_vector(code_point: int, dimensions: int) -> np.ndarray:
    """Hash a letter to a +1/-1 vector that is identical on every machine, without a lookup table."""
    digest = hashlib.shake_128(chr(code_point).encode()).digest(dimensions // 8 + 1)
    return (
        np.unpackbits(np.frombuffer(digest, np.uint8), count=dimensions).view(np.int8)
        * 2
        - 1
    )


def _validate_language_count(num_languages: int) -> None:
    if num_languages > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values."
        )
