"""Classify URLs using site rules and a blocklist of any size.

The blocklist is summarized in a blocked Bloom filter. It rules out nearly all pages, which are
never shuffled. The rest are hash-joined with the blocklist to remove false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    when,
)

from millwright.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from millwright.llm.frames import (
    ascii_lower,
    join_as_struct,
    unique_column_name,
    with_struct_fields,
)
from millwright.sources.scratch import materialize

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Tracking query parameters, which do not affect page content.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|\z)"


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for paths starting with ``path`` on a host and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL's host and path."""
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, ports 80 and 443, ``www.``, trailing slashes, tracking
    parameters and fragment, and sorts the remaining query parameters.
    """
    host = regexp_replace(
        extract_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?\z", ""
    )
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    base_url = concat(host, rtrim(extract_path(url), lit("/")))
    return when(_extract_url_part(url, 1) != "", concat_ws("?", base_url, query))


def flag_blocklisted(
    pages: DataFrame, blocklist: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Add ``canonical_url`` and ``listed``, which flags matches with a canonical blocklist ``url``."""
    canonical_url = canonicalize_url(col("url"))
    blocked_keys = materialize(
        blocklist.select(canonical_url.alias("key")).distinct()
    ).dropna()
    join_key = col("canonical_url")
    probed = BloomFilter(blocked_keys, max_bytes=max_filter_bytes).flag(
        with_struct_fields(pages, struct(canonical_url.alias("canonical_url"))),
        join_key,
        "listed",
    )
    match_col = unique_column_name(probed, "entry")
    verified = (
        join_as_struct(
            probed.filter("listed"),
            join_key,
            blocked_keys.hint("shuffle_hash"),
            match_col,
        )
        .withColumn("listed", col(match_col).isNotNull())
        .drop(match_col)
    )
    return probed.filter("NOT listed").union(verified)


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[SiteRule] = (),
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add ``canonical_url``, ``listed``, ``host``, ``path``, ``rule`` and ``verdict`` to pages.

    The longest matching rule applies, with ties going to the first. If none matches, ``rule`` is
    null and the page is blocked if blocklisted. A ``url`` that is null or has no ``://`` gets an
    empty host and path and is allowed. Rows are classified independently, including duplicates.
    Null and duplicate blocklist entries are ignored, and an empty blocklist blocks nothing.
    """
    url = col("url")
    parsed = with_struct_fields(
        flag_blocklisted(pages, blocklist, max_filter_bytes),
        struct(extract_host(url).alias("host"), extract_path(url).alias("path")),
    )

    def build_decision(rule_name: str | None, verdict: Column) -> Column:
        return struct(
            lit(rule_name).cast("string").alias("rule"), verdict.alias("verdict")
        )

    rule_decisions = [
        when(
            rule.fits(col("host"), col("path")),
            build_decision(rule.name, lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    blocklist_decision = build_decision(
        None, when(col("listed"), "block").otherwise("allow")
    )
    return with_struct_fields(parsed, coalesce(*rule_decisions, blocklist_decision))


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(
        coalesce(url.cast("string"), lit("")), _URL_PARTS_PATTERN, group
    )
