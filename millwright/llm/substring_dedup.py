"""Exact substring deduplication: remove every long passage that is repeated in a corpus.

1. Recompression assigns each window of words an *anchor*: a high-level symbol shared by equal
   windows. Adjacent windows usually have the same anchor and together form its *segment*.
2. Spark counts segments by anchor and by a 128-bit digest of their words. If a segment is
   duplicated, so are all its windows. If its anchor occurs nowhere else, all of them are unique.
3. This leaves anchors shared by different segments, such as at the ends of a repeated passage.
   One occurrence of each such segment is verified window by window, again by counting digests.

Each group needs only one location, which partial aggregation provides. Even for a passage in a
billion documents, each task emits one row per segment, with no join back to all its occurrences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, first, struct

from millwright.llm.batches import chunked_udf, iter_chunks
from millwright.llm.bloom import BloomFilter
from millwright.llm.frames import (
    document_key,
    document_text,
    unique_column_name,
    with_struct_fields,
)
from millwright.llm.recompression import select_anchors
from millwright.llm.words import (
    SPANS_TYPE,
    WHITE_SPACE,
    TokenizedTexts,
    build_normalization_table,
)
from millwright.operators.joins import semi_join
from millwright.sources.scratch import materialize, prompt_shuffle_cleanup

WINDOW_WORDS = 35

_NORMALIZATION_TABLE = build_normalization_table(WHITE_SPACE)
# A document key and a set of windows: mask bit n marks the window starting n words before ``at``.
_LOCATION_FIELDS = {"id": "long", "variant": "int", "at": "int", "mask": "long"}
_MASK_BITS = 64
_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("removed_spans", SPANS_TYPE),
        ("kept_text", pa.string()),
    ]
)


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text``.

    Words are split on ASCII whitespace and not normalized. A word is removed if it is part of
    ``window`` consecutive words that also occur at another position, even in the same document.
    All occurrences are removed, so duplicate rows lose all their words unless they are shorter
    than a window. ``kept_text`` holds the remaining words, joined by single spaces. A null text
    has no words. Ids may be null or duplicated.
    """
    temp_cols = [
        unique_column_name(docs, prefix)
        for prefix in ("key", "doubtful", "single", "verified")
    ]
    key_col, ambiguous_col, singleton_col, verified_col = temp_cols
    keyed = docs.withColumn(key_col, document_key())

    def with_windows(df: DataFrame, locations: DataFrame, name: str) -> DataFrame:
        entries = locations.select(
            struct("id", "variant").alias(key_col),
            struct("at", "mask", "occurrences").alias(name),
        )
        # Repartition first: plain rows are far smaller to shuffle than partial lists of one or two.
        per_document = (
            entries.repartition(key_col)
            .groupBy(key_col)
            .agg(collect_list(name).alias(name))
        )
        return df.join(per_document, key_col, "left")

    texts = keyed.select("text", key_col)
    with prompt_shuffle_cleanup(docs.sparkSession):
        counts = _count_passages(
            texts,
            texts.columns,
            partial(_iter_anchored_segments, window),
            also_by=["name"],
        )
        segments = materialize(counts)
        ambiguous_segments = _filter_anchor_collisions(segments)
    with_ambiguous = with_windows(keyed, ambiguous_segments, ambiguous_col)
    windows = _count_passages(
        with_ambiguous, ["text", key_col, ambiguous_col], partial(_windows, window)
    )
    annotated = with_windows(
        with_ambiguous, segments.filter("occurrences = 1"), singleton_col
    )
    annotated = with_windows(annotated, windows.filter("occurrences = 1"), verified_col)
    remove_udf = chunked_udf(partial(_remove_windows, window), _RESULT_TYPE)
    return with_struct_fields(
        annotated,
        remove_udf(document_text(), ambiguous_col, singleton_col, verified_col),
    ).drop(*temp_cols)


def _count_passages(
    docs: DataFrame,
    input_cols: Sequence[str],
    extract_passages: Callable[..., Iterator[dict]],
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Count the ``occurrences`` of each distinct extracted passage and keep one of its locations."""
    group_keys = [*also_by, "high", "low"]
    schema = dict.fromkeys([*group_keys, "occurrences"], "long") | _LOCATION_FIELDS
    input_indices = [docs.columns.index(name) for name in input_cols]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, *other_columns in iter_chunks(
                [batch.column(i) for i in input_indices]
            ):
                for passages in extract_passages(
                    TokenizedTexts(texts, _NORMALIZATION_TABLE), *other_columns
                ):
                    yield pa.record_batch(passages).select(list(schema))

    # Pass all columns so that this and the final pass can reuse one shuffle of the documents.
    return (
        docs.toDF(*[f"column{i}" for i in range(len(docs.columns))])
        .mapInArrow(
            process_batches,
            ", ".join(f"{name} {dtype}" for name, dtype in schema.items()),
        )
        .groupBy(group_keys)
        .agg(
            F.sum("occurrences").alias("occurrences"),
            *[first(n).alias(n) for n in _LOCATION_FIELDS],
        )
        .drop("high", "low")
    )


def _filter_anchor_collisions(segments: DataFrame) -> DataFrame:
    """Return the segments that share their anchor with a different segment."""
    shared_anchors = materialize(
        segments.groupBy("name").count().filter("count > 1").select("name")
    )
    probed = BloomFilter(shared_anchors.toDF("key")).flag(
        segments, col("name"), "possible"
    )
    return semi_join(probed.filter("possible"), shared_anchors, ["name"])


def _iter_anchored_segments(
    window: int, words: TokenizedTexts, keys: pa.StructArray
) -> Iterator[dict]:
    starts = words.window_starts(window)
    if not len(starts):
        return
    # A window wider than the mask is anchored in its prefix, which repeats whenever the window does.
    symbols, anchor_indices = select_anchors(words.hashes(), min(window, _MASK_BITS))
    starts = starts[np.argsort(anchor_indices[starts], kind="stable")]
    anchors = symbols.take(anchor_indices[starts])
    segment_offsets = np.flatnonzero(np.diff(anchor_indices[starts], prepend=-1))
    masks = np.add.reduceat(1 << (anchors.start - starts), segment_offsets)
    yield {
        "name": anchors.name[segment_offsets].view(np.int64),
        "occurrences": np.ones_like(segment_offsets),
        **_compute_digests(
            words,
            starts[segment_offsets],
            np.maximum.reduceat(starts, segment_offsets) + window,
        ),
        **_build_locations(words, keys, anchors.start[segment_offsets], masks),
    }


def _windows(
    window: int, words: TokenizedTexts, keys: pa.StructArray, doubtful: pa.ListArray
) -> Iterator[dict]:
    starts, occurrences = _flatten_window_lists(words, doubtful)
    yield {
        "occurrences": occurrences,
        **_compute_digests(words, starts, starts + window),
        **_build_locations(words, keys, starts, np.ones_like(starts)),
    }


def _compute_digests(
    words: TokenizedTexts, starts: np.ndarray, stops: np.ndarray
) -> dict:
    digests = b"".join(map(xxhash.xxh3_128_digest, words.phrases(starts, stops)))
    return dict(zip(("high", "low"), np.frombuffer(digests, np.int64).reshape(-1, 2).T))


def _build_locations(
    words: TokenizedTexts,
    keys: pa.StructArray,
    positions: np.ndarray,
    masks: np.ndarray,
) -> dict:
    text_indices = words.text_of(positions)
    offsets = (positions - words.firsts[text_indices]).astype(np.int32)
    return dict(
        zip(_LOCATION_FIELDS, [*keys.take(text_indices).flatten(), offsets, masks])
    )


def _flatten_window_lists(
    words: TokenizedTexts, window_lists: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand per-text window lists into window start positions and their occurrence counts."""
    positions, masks, occurrences = (
        field.to_numpy() for field in window_lists.flatten().flatten()
    )
    positions = positions + np.repeat(
        words.firsts[:-1], window_lists.value_lengths().fill_null(0)
    )
    set_bits = np.flatnonzero(
        np.unpackbits(masks.view(np.uint8), bitorder="little").view(bool)
    )
    entry_indices, offsets = np.divmod(set_bits, _MASK_BITS)
    return positions[entry_indices] - offsets, occurrences[entry_indices]


def _remove_windows(window: int, texts: pa.Array, *window_lists: pa.ListArray) -> list:
    words = TokenizedTexts(texts, _NORMALIZATION_TABLE)
    ambiguous, singletons, verified_unique = (
        _flatten_window_lists(words, entries)[0] for entries in window_lists
    )
    is_duplicate = np.zeros(len(words), bool)
    is_duplicate[words.window_starts(window)] = True
    is_duplicate[singletons] = False
    is_duplicate[ambiguous] = True
    is_duplicate[verified_unique] = False
    duplicate_starts = np.flatnonzero(is_duplicate)
    removed = words.covered(duplicate_starts, duplicate_starts + window)

    starts, stops = words.runs(~removed)
    kept_phrases = list(words.phrases(starts, stops))
    bounds = np.searchsorted(starts, words.firsts).tolist()
    joined = [
        b" ".join(kept_phrases[start:stop]) for start, stop in zip(bounds, bounds[1:])
    ]
    kept_texts = pa.array(joined, pa.binary()).view(pa.string())
    return [words.counts, words.count(removed), words.spans(removed), kept_texts]
