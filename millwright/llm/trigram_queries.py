"""Derive the trigrams that a text must contain to match a regular expression.

The analysis follows Cox, "Regular Expression Matching with a Trigram Index" (2012). It can produce
false positives but never false negatives. Trigrams are lowercase.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# A subpattern that can match more distinct strings than this is treated as matching anything.
_MAX_SPELLINGS = 16
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


@dataclass(frozen=True)
class AllOf:
    """An AND query that matches if all its subqueries match."""

    parts: tuple[Query, ...]


@dataclass(frozen=True)
class AnyOf:
    """An OR query that matches if any of its subqueries matches."""

    parts: tuple[Query, ...]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(())
# Analysis result for a subpattern: all strings it can match, or a query that they all satisfy.
_MatchInfo = set[str] | Query


def build_trigram_query(pattern: str) -> Query:
    """Return a regex's query, or ``MATCH_ALL`` if it needs no trigram or uses Java-only syntax."""
    # Java octal escapes can have an extra digit, which Python would parse as a literal.
    if "\\0" in pattern:
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except (re.error, FutureWarning):
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def _all_of(queries: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(query for query in queries if query != MATCH_ALL))
    return parts[0] if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(queries))
    if MATCH_ALL in parts:
        return MATCH_ALL
    return parts[0] if len(parts) == 1 else AnyOf(parts)


def _as_query(known: _MatchInfo) -> Query:
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in sorted(known)
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    required: list[Query] = []
    prefixes = {""}
    for node in nodes:
        suffixes = _analyze_node(*node)
        if (
            isinstance(suffixes, set)
            and len(prefixes) * len(suffixes) <= _MAX_SPELLINGS
        ):
            prefixes = {prefix + suffix for prefix in prefixes for suffix in suffixes}
        elif isinstance(suffixes, set):
            required.append(_as_query(prefixes))
            prefixes = suffixes
        else:
            required += [_as_query(prefixes), suffixes]
            prefixes = {""}
    return _all_of([*required, _as_query(prefixes)]) if required else prefixes


def _analyze_node(opcode: int, argument: object) -> _MatchInfo:
    if opcode is syntax.LITERAL:
        return _analyze_code_points([argument])
    if opcode is syntax.IN:
        return _analyze_character_class(argument)
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(argument[-1])
    if opcode is syntax.ATOMIC_GROUP:
        return _analyze_sequence(argument)
    if opcode is syntax.BRANCH:
        return _analyze_alternation(
            [_analyze_sequence(branch) for branch in argument[-1]]
        )
    if opcode in _REPEATS:
        return _analyze_repeat(*argument)
    return {""} if opcode in _ZERO_WIDTH else MATCH_ALL


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))


def _analyze_repeat(
    min_count: int, max_count: int, nodes: Iterable[tuple]
) -> _MatchInfo:
    if min_count == 0:
        optional = _analyze_alternation([{""}, _analyze_sequence(nodes)])
        return optional if max_count == 1 else MATCH_ALL
    required = _analyze_sequence(list(nodes) * min(min_count, 3))
    return required if min_count == max_count <= 3 else _as_query(required)


def _analyze_character_class(members: list[tuple]) -> _MatchInfo:
    if (syntax.LITERAL, ord("[")) in members:
        raise re.error("Java may read this as a nested class")
    code_points: list[int] = []
    for opcode, argument in members:
        if opcode is syntax.LITERAL:
            code_points.append(argument)
        elif opcode is syntax.RANGE:
            code_points += range(argument[0], argument[1] + 1)
        else:
            return MATCH_ALL
    return _analyze_code_points(code_points)


def _analyze_code_points(code_points: list[int]) -> _MatchInfo:
    """Analyze printable ASCII only, since its lowercasing does not depend on adjacent characters."""
    characters = {chr(code_point) for code_point in code_points}
    if len(characters) > _MAX_SPELLINGS or not all(
        " " <= char <= "~" for char in characters
    ):
        return MATCH_ALL
    return {char.lower() for char in characters}
