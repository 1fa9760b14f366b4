"""Tests for site rules, URL canonicalization, and Bloom prefiltering, which must not affect results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, expr, lit

from millwright.llm.bloom import BLOCK_BYTES, MAX_FILTER_BYTES, BloomFilter
from millwright.llm.queries import SITE_POLICY
from millwright.llm.url_filter import canonicalize_url, flag_blocklisted, classify_urls
from tests.llm.corpora import assert_rows_equal
from tests.planning import get_physical_plan


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    expected = [
        (
            "https://M.Example.ORG/es/1?x#y",
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("x://com/de/\n://org/", "com", "/de/\n://org/", "com/de/", "block"),
        ("http://Ä.example.com/fr/", "Ä.example.com", "/fr/", "com/fr/", "allow"),
        ("http://bad.example.net/a#top", "bad.example.net", "/a", None, "block"),
        ("http://bad.example.net/a#top", "bad.example.net", "/a", None, "block"),
        ("http://bad.example.net/b", "bad.example.net", "/b", None, "allow"),
        ("http://a.net/" + "x" * 10**6, "a.net", "/" + "x" * 10**6, None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    blocklist = ["https://www.bad.example.net/a/"] * 2 + [
        "http://example.org/en/21",
        None,
        "junk",
    ]
    conflicting_columns = dict.fromkeys(
        ["HOST", "listed", "key", "block", "_block", "_entry"], lit("mine")
    )
    pages_df = make_urls_df(spark, [row[0] for row in expected]).withColumns(
        conflicting_columns
    )
    classified_df = classify_urls(pages_df, make_urls_df(spark, blocklist), SITE_POLICY)
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert_rows_equal(
        classified_df.select("key", "block", "_block", "_entry").distinct(),
        [("mine",) * 4],
    )
    assert "ShuffledHashJoin" in get_physical_plan(classified_df)
    assert not re.search("Python|Arrow|NestedLoop", get_physical_plan(classified_df))


def test_equivalent_urls_have_same_canonical_form(spark):
    canonical_by_url = {
        "HTTPS://me@WWW.A.example.:443/Path/?b=2&utm_source=x&a=1#f": "a.example/Path?a=1&b=2",
        "http://a.example/Path?a=1&&b=2": "a.example/Path?a=1&b=2",
        "http://a.example:8080/?gclid=1": "a.example:8080",
        "http:///path": None,
    }
    result_df = make_urls_df(spark, canonical_by_url).select(
        "url", canonicalize_url(col("url"))
    )
    assert_rows_equal(result_df, canonical_by_url.items())


@pytest.mark.parametrize(
    "limit", [MAX_FILTER_BYTES, BLOCK_BYTES], ids=["roomy", "overfull"]
)
def test_blocklist_flags_are_exact_regardless_of_bloom_filter_size(spark, limit):
    pages_df = spark.range(9000).selectExpr(
        "id", "concat('http://a.test/', greatest(id, 3000)) url"
    )
    flagged_df = flag_blocklisted(pages_df, pages_df.filter("id % 4 = 0"), limit)
    is_correct = col("listed") == ((col("id") < 3000) | (col("id") % 4 == 0))
    assert_rows_equal(flagged_df.groupBy(is_correct).count(), [(True, 9000)])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(120_000).selectExpr(
        "id < 20000 AS present", "concat('key', id) AS key"
    )
    probed_df = BloomFilter(keys_df.filter("present")).flag(
        keys_df, col("key"), "passes"
    )
    pass_rates = dict(
        probed_df.groupBy("present").agg(expr("avg(int(passes))")).collect()
    )
    assert pass_rates[True] == 1 and pass_rates[False] < 0.004


def test_empty_tables(spark):
    single_row_df = make_urls_df(spark, ["http://a.example/"])
    empty_df = make_urls_df(spark, [])
    assert_rows_equal(
        classify_urls(single_row_df, empty_df).select("rule", "verdict"),
        [(None, "allow")],
    )
    assert classify_urls(empty_df, single_row_df, SITE_POLICY).isEmpty()
