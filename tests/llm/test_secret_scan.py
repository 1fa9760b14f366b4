"""Trigram prefiltering causes no false negatives in secret scans. All credentials here are fake."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import inline

from millwright.llm import queries
from millwright.llm.secret_scan import BASE_RULES, RULES, find_secrets, redact_secrets
from millwright.llm.spans import Rule
from millwright.llm.trigram_index import build_postings, find_candidates
from millwright.llm.trigram_queries import MATCH_ALL, AllOf, AnyOf, build_trigram_query
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_rows_equal,
    create_documents_df,
    read_sample_rows,
)
from tests.planning import get_physical_plan

HEX = "0123456789abcdef" * 2
FRAGMENTS = [
    *"password PassWd SECRET token api_key APIKEY toKen ſecret AKIA akia = : = ' \" é 😀 İ".split(),
    *[" ", "  ", "\n", "abcde", "abcdef", "X" * 8, "7" * 15, "f" * 12],
]


def matches_query(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(text, part) for part in query.parts
    )


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("AKIA[A-Z0-9]+", AllOf(("aki", "kia"))),
        ("ab[cd].*xyz", AllOf((AnyOf(("abc", "abd")), "xyz"))),
        ("(?:abc)+|xyz", AnyOf(("abc", "xyz"))),
        ("abcd?", AnyOf(("abc", AllOf(("abc", "bcd"))))),
        ("abc|x", MATCH_ALL),
        ("(?:abc)*", MATCH_ALL),
        ("(?!abc)", MATCH_ALL),
        ("[0-9a-f]{24,}", MATCH_ALL),
        (r"abc\p{L}", MATCH_ALL),
        (r"\0101bc", MATCH_ALL),
        ("[a[b]]cd", MATCH_ALL),
        ("[a-c&&b]cd", MATCH_ALL),
    ],
)
def test_builds_trigram_query_from_regex(pattern, query):
    assert build_trigram_query(pattern) == query


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "cab", "[ab]", "[a-c]", "[^a]", ".", r"\d"]),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from("? * + {2} {4} {2,5}".split())
        ),
    ),
    max_leaves=8,
)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(PATTERNS, st.data())
def test_regex_match_always_satisfies_trigram_query(pattern, data):
    text = data.draw(st.from_regex(pattern, fullmatch=True))
    assert matches_query(text, build_trigram_query(pattern))


def test_index_selects_only_documents_with_required_trigrams(spark):
    padded_texts = ["x" * offset + "ToKeN" for offset in range(1018, 1026)]
    texts = [*padded_texts, "tok ken", "secret", None, "tok oke ken"]
    postings_df = build_postings(
        create_documents_df(spark, list(enumerate(texts, start=64)))
    )
    candidates_df = find_candidates(
        postings_df,
        [build_trigram_query("token"), build_trigram_query("secret|absent")],
    )
    assert candidates_df.collect() == [(1, [0b1000_1111_1111, 0b10_0000_0000])]


def test_base_rule_spans_match_brute_force(spark):
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices(FRAGMENTS, k=40))) for n in range(600)]
    rows += [*EDGE_CASE_DOCUMENTS, (None, "token=abcdef"), (9007, f"é {HEX} " * 20_000)]
    results = find_secrets(create_documents_df(spark, rows), BASE_RULES).collect()
    assert len(results) == len(rows)
    for row in results:
        spans = [(span.kind, span.start, span.end) for span in row.secrets]
        assert spans == brute_force.find_base_secrets(row.text)
    assert {span.kind for row in results for span in row.secrets} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_known_secret_formats(spark):
    header, footer = (f"-----{word} RSA PRIVATE KEY-----" for word in ("BEGIN", "END"))
    examples = {
        "private_key": f"{header}\nZZZZ\n{footer}",
        "repository_token": "ghp_" + "Z" * 36,
        "chat_token": "xoxb-" + "Z" * 12,
        "payment_key": "sk_live_" + "Z" * 24,
        "web_token": ".".join(["eyJ" + "Z" * 10] * 3),
        "url_password": "://someone:made-up@",
    }
    rows = [(n, f"see {value} here") for n, value in enumerate(examples.values())]
    spans_df = find_secrets(create_documents_df(spark, rows)).select(inline("secrets"))
    assert_rows_equal(
        spans_df, [(4, 4 + len(value), kind) for kind, value in examples.items()]
    )


def test_redacts_encrypted_escaped_and_truncated_private_keys(spark):
    header, footer = (f"-----{word} RSA PRIVATE KEY-----" for word in ("BEGIN", "END"))
    body = "\n".join(["Z" * 64] * 3)
    encryption = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,ZZ\n"
    keys = [
        f"{header}\n{encryption}\n{body}\n{footer}",
        f"{header}\n\n{body}\n=ZZZZ\n{footer}".replace(
            "RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK"
        ),
        f"{header}\n{body}",
        f"{header}\n{encryption}\n{body}",
        f"{header}\n{body}".replace("\n", r"\n"),
        f"{header}{'Z-' * 200_000}Z{footer}",
        header + f"\n{body}" * 20_000,
    ]
    header_only_row = (
        99,
        f"A key file opens with {header} Note: never share it. " * 30_000,
    )
    rows = [(n, f"see {key} and more") for n, key in enumerate(keys)]
    redacted_df = redact_secrets(create_documents_df(spark, [*rows, header_only_row]))
    assert_rows_equal(
        redacted_df, [*[(n, "see [SECRET] and more") for n, _ in rows], header_only_row]
    )


def test_stored_index_supports_new_rules(spark, tmp_path):
    docs_df = create_documents_df(
        spark, [(1, "pin-1234"), (2, "pin-x"), (3, "nothing")]
    )
    build_postings(docs_df).write.parquet(str(tmp_path / "index"))
    postings_df = spark.read.parquet(str(tmp_path / "index"))
    redacted_df = redact_secrets(
        docs_df, [Rule("pin", r"pin-\d{4}")], postings_df, mask="*"
    )
    assert_rows_equal(redacted_df, [(1, "*"), (2, "pin-x"), (3, "nothing")])


def test_redaction_merges_overlapping_secrets_and_preserves_other_text(spark):
    row_with_secrets = (1, f'\ufeff😀 token = "{HEX}" and {HEX}\ufeffé')
    redacted_df = redact_secrets(
        create_documents_df(spark, [row_with_secrets, *EDGE_CASE_DOCUMENTS])
    )
    assert_rows_equal(
        redacted_df,
        [(1, '\ufeff😀 [SECRET]" and [SECRET]\ufeffé'), *EDGE_CASE_DOCUMENTS],
    )
    assert not re.search("Python|Arrow", get_physical_plan(redacted_df))


def test_report_on_sample_corpus(spark, sample_corpus):
    expected = [
        (
            doc_id,
            *brute_force.summary(
                brute_force.find_base_secrets(text), ["assign", "access", "hex"]
            ),
        )
        for doc_id, text in read_sample_rows(
            sample_corpus, "documents", "doc_id", "text"
        )
    ]
    assert_rows_equal(
        queries.document_secrets(spark, sample_corpus).drop("spans"), expected
    )
