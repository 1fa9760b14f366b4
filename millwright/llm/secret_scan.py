"""Secret detection and redaction using a trigram index.

Each rule's regex is converted to a Boolean trigram query, and the index returns the documents that
satisfy it. The regex runs only on those candidates. A rule with no required trigrams runs on every
text. All rows are processed in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_extract,
    sort_array,
    struct,
)

from millwright.llm.frames import (
    join_as_struct,
    document_text,
    unique_column_name,
    with_struct_fields,
    replace_text,
)
from millwright.llm.spans import Rule, replace_spans, drop_span_values
from millwright.llm.trigram_index import (
    document_block_id,
    build_postings,
    find_candidates,
    is_in_bitmap,
)
from millwright.llm.trigram_queries import MATCH_ALL, build_trigram_query, trigrams_in
from millwright.sources.scratch import materialize

MASK = "[SECRET]"

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Values assigned to credential-like names, access key ids and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda text: length(regexp_extract(text, _ASSIGNMENT_PATTERN, 2)) >= 6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Matches an ASCII-armoured key through its END line or, if that is missing, to the end of its Base64.
_PRIVATE_KEY_PATTERN = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]++-----"
    r"|(?:\s++[A-Za-z-]++: [^\r\n]{0,200}+){0,8}+(?:(?:\s|\\[rn])++[A-Za-z0-9+/=]{16,}+)++)"
)
# Publicly documented key and token formats, and passwords embedded in URLs.
FORMAT_RULES = (
    Rule("private_key", _PRIVATE_KEY_PATTERN),
    Rule("repository_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment_key", r"\b[rs]k_live_[A-Za-z0-9]{24,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
)
RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    postings: DataFrame | None = None,
    name: str = "secrets",
) -> DataFrame:
    """Add a column of matched spans with ``start``, ``end`` and ``kind``, sorted by those fields.

    Spans of different kinds may overlap. Null or empty text yields no spans. Each row is verified
    against its own text, so null ids, duplicate ids and duplicate rows do not affect the result.

    Args:
        postings: A precomputed index of these documents, from ``build_postings``. If omitted, the
            trigrams that the rules require are indexed on the fly.
    """
    queries = {rule: build_trigram_query(rule.pattern) for rule in rules}
    index_queries = {
        rule: query for rule, query in queries.items() if query != MATCH_ALL
    }
    block_col = unique_column_name(docs, "block")
    if index_queries:
        if postings is None:
            postings = build_postings(
                docs, set().union(*map(trigrams_in, index_queries.values()))
            )
        candidate_blocks = materialize(
            find_candidates(postings, list(index_queries.values()))
        )
        docs = join_as_struct(docs, document_block_id(), candidate_blocks, block_col)
    prefilters = {
        rule: is_in_bitmap(col(block_col)["bitmaps"][i])
        for i, rule in enumerate(index_queries)
    }
    spans = concat(
        *[rule.find(document_text(), prefilters.get(rule)) for rule in queries]
    )
    return with_struct_fields(
        docs, struct(sort_array(drop_span_values(spans)).alias(name))
    ).drop(block_col)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    postings: DataFrame | None = None,
    mask: str = MASK,
) -> DataFrame:
    """Return all documents with each secret replaced by ``mask``. Texts without secrets are unchanged."""
    spans_col = unique_column_name(docs, "secrets")
    redacted_text = replace_spans(col("text"), col(spans_col), lambda _: lit(mask))
    return replace_text(
        find_secrets(docs, rules, postings, spans_col), redacted_text
    ).drop(spans_col)
