"""PII detection and redaction using gradient boosting over candidate spans.

Strict rule matches are always accepted. Looser rules generate additional candidates, boosted trees
score them by format and context, and a calibrated threshold per kind filters them. Detection is
a single column expression, so it needs no shuffle or Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exists,
    explode,
    format_string,
    lit,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from millwright.llm.boosting import (
    Tree,
    calibrate_thresholds,
    fit_trees,
    predict_probability,
)
from millwright.llm.frames import (
    document_text,
    unique_column_name,
    with_struct_fields,
    replace_text,
)
from millwright.llm.pii_candidates import BASE_RULES, generate_candidates, find_spans
from millwright.llm.spans import let, running_max_end, replace_spans
from millwright.sources.scratch import temporary_copy

MAX_EXAMPLES = 100_000
TARGET_PRECISION = 0.8
# One in this many labelled texts is held out to calibrate thresholds; the rest train the trees.
_HOLDOUT_MODULUS = 3


@dataclass(frozen=True)
class PiiDetector:
    """A boosted tree model with a minimum score threshold for each kind of candidate.

    Each row is scored on its text alone, so ids are ignored and duplicate rows get the same result.
    Null or empty text yields no spans.
    """

    trees: Sequence[Tree]
    thresholds: Mapping[str, float]

    @classmethod
    def learn(
        cls,
        examples: DataFrame,
        target_precision: float = TARGET_PRECISION,
        max_examples: int = MAX_EXAMPLES,
        num_trees: int = 10,
        max_depth: int = 4,
        learning_rate: float = 0.5,
    ) -> PiiDetector:
        """Train on rows with ``text`` and ground-truth ``spans`` (``start``, ``end``, ``kind``).

        A candidate is labelled positive if it overlaps a ground-truth span of the same kind. With
        no examples, the detector returns only strict rule matches.

        Args:
            target_precision: Holdout precision required of the lowest-scoring accepted candidates.
            max_examples: Maximum number of candidates to use; larger inputs are sampled by hash.
        """
        candidate = col("found")

        def matches_candidate(span: Column) -> Column:
            overlaps = (span["start"] < candidate["end"]) & (
                candidate["start"] < span["end"]
            )
            return overlaps & (span["kind"] == candidate["kind"])

        text = document_text()
        labelled_df = examples.select(
            xxhash64(text).alias("lot"),
            "spans",
            explode(generate_candidates(text)).alias("found"),
        ).select(
            "lot",
            "found.kind",
            "found.features",
            coalesce(exists("spans", matches_candidate), lit(False)).alias("label"),
        )
        is_held_out = col("lot") % _HOLDOUT_MODULUS == 0
        with temporary_copy(
            labelled_df.orderBy(labelled_df.columns).limit(max_examples)
        ) as sample:
            trees = fit_trees(
                sample.filter(~is_held_out), num_trees, max_depth, learning_rate
            )
            score = predict_probability(trees, col("features"))
            thresholds = calibrate_thresholds(
                sample.filter(is_held_out).withColumn("score", score), target_precision
            )
        return cls(trees, thresholds)

    def find(self, docs: DataFrame, output_col: str = "personal_data") -> DataFrame:
        """Add PII spans, sorted by start: ``start``, ``end``, ``kind``, ``score`` and ``strict``.

        Strict rule matches have score 1 and are always kept. An accepted candidate is dropped if
        another span contains it; among candidates with equal bounds, the highest-scoring is kept.
        """
        return with_struct_fields(
            docs, struct(self._spans(document_text()).alias(output_col))
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Return all documents with each PII span replaced by its kind, e.g. ``[EMAIL]``."""
        spans_col = unique_column_name(docs, "personal_data")
        redacted_text = replace_spans(
            col("text"),
            col(spans_col),
            lambda span: format_string("[%s]", upper(span["kind"])),
        )
        return replace_text(self.find(docs, spans_col), redacted_text).drop(spans_col)

    def _spans(self, text: Column) -> Column:
        def to_sortable_span(span: Column, score: Column, strict: bool) -> Column:
            """Build a struct whose descending order is earliest, then longest, then most confident."""
            return struct(
                (-span["start"]).alias("earliness"),
                span["end"].alias("end"),
                lit(strict).alias("strict"),
                score.alias("score"),
                span["kind"].alias("kind"),
            )

        def score_candidate(span: Column) -> Column:
            score = let(
                span["features"],
                lambda features: predict_probability(self.trees, features),
            )
            return to_sortable_span(span, score, strict=False)

        def is_accepted(span: Column) -> Column:
            threshold_checks = [
                when(span["kind"] == kind, span["score"] >= threshold)
                for kind, threshold in self.thresholds.items()
            ]
            return coalesce(*threshold_checks, lit(False))

        def drop_nested_candidates(spans: Column) -> Column:
            def filter_by_max_end(max_ends: Column) -> Column:
                return F.filter(
                    spans, lambda span, i: span["strict"] | (span["end"] > max_ends[i])
                )

            return let(running_max_end(spans), filter_by_max_end)

        def to_output_span(span: Column) -> Column:
            other_fields = [
                span[name].alias(name) for name in ("end", "kind", "score", "strict")
            ]
            return struct((-span["earliness"]).alias("start"), *other_fields)

        strict_spans = transform(
            find_spans(BASE_RULES, text),
            lambda span: to_sortable_span(span, lit(1.0), strict=True),
        )
        accepted_spans = F.filter(
            transform(generate_candidates(text), score_candidate), is_accepted
        )
        sorted_spans = sort_array(concat(strict_spans, accepted_spans), asc=False)
        return transform(let(sorted_spans, drop_nested_candidates), to_output_span)
