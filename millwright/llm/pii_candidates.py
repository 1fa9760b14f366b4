"""Strict PII rules, looser candidate rules and the features used to classify candidates.

Patterns use possessive quantifiers and start only at the beginning of a run of their characters. They
match the same text as their plain forms, but in linear time and without recursion for any run length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    concat,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    struct,
    transform,
    translate,
    when,
)

from millwright.llm.spans import Rule, to_code_points, slice_code_points, let

_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_DOT_PATTERN = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_AT_PATTERN = r"(?: ?@ ?| ?[\[(]at[\])] ?| at (?=[\p{L}0-9-]++ dot ))"
_CONTEXT_CHARS = 32
# Keywords that precede each kind of PII; the last pattern covers non-PII numbers.
_CONTEXT_KEYWORD_PATTERNS = (
    "e-?mail|mail|write|contact|courriel|correo",
    "ip|host|server|client|login|address",
    "card|visa|mastercard|amex|karte|carte|tarjeta",
    "tel|phone|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "ssn|social security|taxpayer",
    "order|invoice|ref|serial|part|isbn|version|release|build|section|total|tracking",
)


def extract_digits(text: Column) -> Column:
    """Remove all non-digit characters from the text."""
    return regexp_replace(text, "[^0-9]", "")


def passes_luhn(text: Column) -> Column:
    """Check whether the digits in the text pass the Luhn checksum."""

    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(reverse(regexp_extract_all(text, lit("[0-9]"), 0)), luhn_term)
    return aggregate(terms, lit(0), lambda total, value: (total + value) % 10) == 0


def _is_ip(text: Column) -> Column:
    return text.rlike(rf"^(?:(?>{_OCTET_PATTERN}\.)){{3}}{_OCTET_PATTERN}\z")


def _is_card(text: Column) -> Column:
    return length(extract_digits(text)).between(13, 19) & passes_luhn(text)


# Strict rules: PII that is identified by format alone.
BASE_RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Rule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    Rule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: length(extract_digits(text)).between(9, 15),
    ),
)
# Possible PII: obfuscated and non-ASCII addresses, local numbers, unusual separators, mistyped digits.
CANDIDATE_RULES = (
    Rule(
        "email",
        rf"(?i)(?<![\p{{L}}0-9._%+-])[\p{{L}}0-9._%+-]++{_AT_PATTERN}[\p{{L}}0-9-]++"
        rf"(?:{_DOT_PATTERN}[\p{{L}}0-9-]++)*+",
    ),
    Rule("ip", r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"),
    Rule("ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])"),
    Rule(
        "card",
        r"(?<![0-9])[0-9]{4}([ ./-]?)[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?(?![0-9])",
    ),
    Rule(
        "phone",
        r"(?<![0-9])(?:\+|\((?=\d+\)))?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])",
    ),
    Rule("national_id", r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"),
)
KINDS = tuple(dict.fromkeys(rule.kind for rule in BASE_RULES + CANDIDATE_RULES))


def find_spans(rules: tuple[Rule, ...], text: Column) -> Column:
    """Return the spans matched by all rules. A rule runs only if the text passes its kind's prefilter."""
    has_at_sign = (
        text.contains("@") | text.rlike(r"(?i)[\[(]at[\])]") | text.rlike("(?i) dot ")
    )
    prefilter_flags = struct(
        has_at_sign.alias("at"), text.rlike("[0-9]").alias("digit")
    )

    def apply_rules(flags: Column) -> Column:
        prefilters = [
            flags["at" if rule.kind == "email" else "digit"] for rule in rules
        ]
        return concat(
            *[rule.find(text, prefilter) for rule, prefilter in zip(rules, prefilters)]
        )

    return let(prefilter_flags, apply_rules)


def generate_candidates(text: Column) -> Column:
    """Return candidate spans, each with a ``features`` array. Spans may overlap."""

    def add_features(spans: Column, code_points: Column) -> Column:
        def add_span_features(span: Column) -> Column:
            start, end = span["start"], span["end"]
            span_context = struct(
                slice_code_points(
                    code_points, greatest(start - _CONTEXT_CHARS, lit(0)), start
                ).alias("before"),
                slice_code_points(code_points, end, end + _CONTEXT_CHARS).alias(
                    "after"
                ),
            )
            return span.withField(
                "features",
                let(span_context, lambda context: _extract_features(span, context)),
            )

        return transform(spans, add_span_features)

    def add_features_if_nonempty(spans: Column) -> Column:
        spans_with_features = let(
            to_code_points(text), lambda code_points: add_features(spans, code_points)
        )
        return when(size(spans) > 0, spans_with_features).otherwise(array())

    return let(find_spans(CANDIDATE_RULES, text), add_features_if_nonempty)


def _extract_features(span: Column, context: Column) -> Column:
    kind = span["kind"]
    value = span["value"]
    before = context["before"]
    after = context["after"]
    *pii_cues, non_pii_cue = [
        before.rlike(rf"(?iu)\b(?:{cue})\b[^0-9]{{0,16}}\z")
        for cue in _CONTEXT_KEYWORD_PATTERNS
    ]
    kind_index = array_position(lit(list(KINDS)), kind).cast("int")
    format_checks = [
        value.rlike(rf"(?i){_DOT_PATTERN}\p{{L}}{{2,}}\z"),
        _is_ip(translate(value, "[]", "")) | value.rlike(r"::|^(?:\w+:){7}"),
        _is_card(value),
        value.rlike(
            r"^(?:\+|\([0-9]{2,5}\)|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}\z|0[0-9]{1,4}[ /])"
        ),
        value.rlike(r"^[0-9]{3}-[0-9]{2}-"),
    ]

    def select_by_kind(checks: list[Column]) -> Column:
        return coalesce(
            *[when(kind == name, check) for name, check in zip(KINDS, checks)]
        )

    features = [
        kind_index,
        length(extract_digits(value)),
        regexp_count(value, lit("[0-9]+")),
        select_by_kind(format_checks),
        value.rlike(
            r"^(?:[12][0-9]{3}-[01][0-9]-|[0-3][0-9][./][0-3][0-9][./][12][0-9]{3})"
        ),
        select_by_kind(pii_cues),
        non_pii_cue,
        before.rlike(r"(?:[\p{L}_#$€=]|[0-9][ .,/-])\z")
        | after.rlike(r"^(?:[\p{L}_]|[ .,/-][0-9])"),
    ]
    return array(*[feature.cast("double") for feature in features])
