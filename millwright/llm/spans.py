"""Find, format and replace text spans using built-in Spark functions.

A span is a struct whose first fields are ``start`` and ``end``: zero-based code point offsets,
end exclusive. All operations are row-local, and none is quadratic in the number of spans.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class Rule:
    """A rule that detects one kind of span as the leftmost, non-overlapping Java regex matches.

    Attributes:
        pattern: The regex. Must not match the empty string.
        accepts: A predicate on the matched text. A match that fails it is dropped, not retried.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] | None = None

    def find(self, text: Column, condition: Column | None = None) -> Column:
        """Return spans with ``kind`` and ``value``, or an empty array where ``condition`` fails."""

        def build_span(value: Column, end: Column) -> Column:
            return struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                lit(self.kind).alias("kind"),
                value.alias("value"),
            )

        def locate_matches(matches: Column) -> Column:
            gaps = F.slice(split(text, self.pattern), 1, size(matches))
            lengths = zip_with(
                gaps, matches, lambda gap, value: length(gap) + length(value)
            )
            spans = zip_with(matches, prefix_scan(lengths, operator.add), build_span)
            if self.accepts is not None:
                spans = F.filter(spans, lambda span: self.accepts(span["value"]))
            return when(size(matches) > 0, spans)

        spans = let(regexp_extract_all(text, lit(self.pattern), 0), locate_matches)
        return coalesce(spans if condition is None else when(condition, spans), array())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, doubling the stride on each pass."""

    def scan_pass(acc: Column, stride: Column) -> Column:
        def combine_at(total: Column, index: Column) -> Column:
            return when(index < stride, total).otherwise(
                combine(acc[index - stride], total)
            )

        return transform(acc, combine_at)

    def scan(items: Column) -> Column:
        passes = sequence(lit(0), log2(greatest(size(items), lit(1))).cast("int"))
        return aggregate(
            transform(passes, lambda n: F.pow(2, n).cast("int")), items, scan_pass
        )

    return let(values, scan)


def running_max_end(spans: Column) -> Column:
    """Return the maximum ``end`` before each span (initially 0), then the overall maximum."""
    return prefix_scan(array_prepend(spans["end"], 0), greatest)


def to_code_points(text: Column) -> Column:
    """Encode text as fixed-width UTF-32 so ``slice_code_points`` need not scan from the start."""
    return encode(make_valid_utf8(text), "UTF-32")


def slice_code_points(code_points: Column, start: Column, end: Column) -> Column:
    """Return the substring between two offsets of a text encoded by ``to_code_points``."""
    encoded = substring(code_points, 4 * start + 1, 4 * (end - start))
    return decode(concat(lit(_BYTE_ORDER_MARK), encoded), "UTF-32")


def replace_spans(
    text: Column, spans: Column, mask: Callable[[Column], Column]
) -> Column:
    """Replace each span with ``mask(span)``. Overlapping spans share the first span's mask."""

    def rewrite(state: Column) -> Column:
        code_points = state["points"]
        max_ends = state["reached"]

        def render_segment(span: Column, index: Column) -> Column:
            gap = slice_code_points(code_points, max_ends[index], span["start"])
            return when(span["start"] >= max_ends[index], concat(gap, mask(span)))

        suffix = slice_code_points(code_points, element_at(max_ends, -1), length(text))
        return concat(array_join(transform(state["spans"], render_segment), ""), suffix)

    ordered = sort_array(spans)
    state = struct(
        to_code_points(text).alias("points"),
        ordered.alias("spans"),
        running_max_end(ordered).alias("reached"),
    )
    return when(size(spans) > 0, let(state, rewrite)).otherwise(text)


def drop_span_values(spans: Column) -> Column:
    """Keep only each span's ``start``, ``end`` and ``kind``, which are safe to store and display."""
    fields = ("start", "end", "kind")
    return transform(
        spans, lambda span: struct(*[span[name].alias(name) for name in fields])
    )


def filter_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    """Return the spans whose kind is in ``kinds``."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column, kinds: Sequence[str], by_kind: bool = False) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries.

    Entries are sorted by start, then by position in ``kinds``. ``by_kind`` swaps the sort keys.
    """

    def build_entry(span: Column) -> Column:
        sort_keys = [span["start"], array_position(lit(list(kinds)), span["kind"])]
        major, minor = reversed(sort_keys) if by_kind else sort_keys
        label = concat_ws(":", span["kind"], span["start"], span["end"])
        return struct(major.alias("major"), minor.alias("minor"), label.alias("label"))

    return array_join(sort_array(transform(spans, build_entry))["label"], ",")
