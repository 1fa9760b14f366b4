"""Brute-force reference implementations of the operators, written for clarity rather than scale."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Sequence

import xxhash

from tests.llm.corpora import Document


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(words: Sequence[str], n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def contamination(docs: Sequence[Document], items: Sequence[tuple]) -> list[tuple]:
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for ngram in ngrams(words, min(13, len(words))):
                item_ids_by_ngram[ngram] |= {str(item_id)} - {"None"}
    ngram_sizes = set(map(len, item_ids_by_ngram))
    result = []
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for n in ngram_sizes:
            for start, ngram in enumerate(ngrams(words, n)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + n))
                    matched_ids |= item_ids_by_ngram[ngram]
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            words
        )
        digest = sha256(",".join(sorted(matched_ids)))
        result.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(matched_ids),
                digest,
                contaminated,
            )
        )
    return result


def simhash(text: str | None) -> int:
    words = split_on_whitespace(ascii_lower(text))
    shingles = ngrams(words, min(3, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_groups(fingerprints: set[int], max_distance: int) -> list[set[int]]:
    groups: list[set[int]] = []
    for value in fingerprints:
        matches = [
            g for g in groups if any((value ^ v).bit_count() <= max_distance for v in g)
        ]
        groups = [group for group in groups if group not in matches] + [
            {value}.union(*matches)
        ]
    return groups


def near_duplicates(docs: Sequence[Document]) -> list[tuple]:
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in docs]
    canonical_ids = {}
    for group in hamming_groups({fingerprint for _, fingerprint in fingerprints}, 2):
        ids = [
            doc_id
            for doc_id, fingerprint in fingerprints
            if fingerprint in group and doc_id is not None
        ]
        canonical_ids |= dict.fromkeys(group, min(ids, default=None))
    return [
        (doc_id, f"{fingerprint:016x}", canonical_ids[fingerprint])
        for doc_id, fingerprint in fingerprints
    ]


def remove_repeated_spans(docs: Sequence[Document], length: int = 35) -> list[tuple]:
    ngram_counts = Counter(
        ngram for _, text in docs for ngram in ngrams(split_on_whitespace(text), length)
    )
    result = []
    for doc_id, text in docs:
        words, removed_positions = split_on_whitespace(text), set()
        for start, ngram in enumerate(ngrams(words, length)):
            if ngram_counts[ngram] > 1:
                removed_positions.update(range(start, start + length))
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), deduplicated_text))
    return result


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    key_pattern = "password|passwd|secret|token|api_?key"
    rules = {
        "assign": (
            rf"""(?ia)({key_pattern})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_base_pii(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card_number(value):
        reversed_digits = extract_digits(value)[::-1]
        luhn_sum = sum(reversed_digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
        )
        return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def summary(spans: list[tuple], kinds: Sequence[str]) -> tuple:
    """Return the span count for each kind, followed by a digest of all spans."""
    counts = Counter(kind for kind, _, _ in spans)
    serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    return (*[counts[kind] for kind in kinds], sha256(serialized))
