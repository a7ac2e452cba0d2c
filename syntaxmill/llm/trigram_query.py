"""Derive the trigrams a text must contain to match a regular expression (based on Cox, 2012).

A trigram is three bytes of UTF-8 with A-Z lowercased. A query is a trigram, `AllOf` or `AnyOf`.
Queries may produce false positives, but never false negatives.
"""

import re
from collections.abc import Iterable
from re import _constants as op
from re import _parser
from typing import NamedTuple

# Stop enumerating a subpattern's exact matches once they exceed these limits.
MAX_EXACT_STRINGS = 32
MAX_CLASS_SIZE = 8


class AllOf(tuple):
    """Logical AND of subqueries. An empty `AllOf` matches everything."""


class AnyOf(tuple):
    """Logical OR of subqueries."""


Query = bytes | AllOf | AnyOf
MATCH_ALL = AllOf()


class _PatternInfo(NamedTuple):
    """Analysis of a subpattern: the exact set of strings it matches, or a fallback query."""

    spellings: frozenset[bytes] | None = None
    required: Query = MATCH_ALL

    @property
    def query(self) -> Query:
        if self.spellings is None:
            return self.required
        return _any_of(
            _all_of(text[i : i + 3] for i in range(len(text) - 2))
            for text in sorted(self.spellings)
        )


_EMPTY = _PatternInfo(frozenset([b""]))
_UNKNOWN = _PatternInfo()


def _all_of(queries: Iterable[Query]) -> Query:
    queries = [query for query in queries if query != MATCH_ALL]
    return queries[0] if len(queries) == 1 else AllOf(queries)


def _any_of(queries: Iterable[Query]) -> Query:
    queries = list(queries)
    return (
        MATCH_ALL
        if MATCH_ALL in queries
        else queries[0] if len(queries) == 1 else AnyOf(queries)
    )


def _analyze_character_class(members: list) -> _PatternInfo:
    if any(opcode not in (op.LITERAL, op.RANGE) for opcode, _ in members):
        return _UNKNOWN
    ranges = [
        value if opcode is op.RANGE else (value, value) for opcode, value in members
    ]
    if sum(high - low + 1 for low, high in ranges) > MAX_CLASS_SIZE:
        return _UNKNOWN
    characters = (chr(code) for low, high in ranges for code in range(low, high + 1))
    return _PatternInfo(
        frozenset(c.encode(errors="surrogatepass").lower() for c in characters)
    )


def _concatenate(parts: Iterable[_PatternInfo]) -> _PatternInfo:
    completed, current = [], _EMPTY
    for part in parts:
        if part.spellings is None:
            completed += [current, part]
            current = _EMPTY
        elif len(current.spellings) * len(part.spellings) > MAX_EXACT_STRINGS:
            completed.append(current)
            current = part
        else:
            current = _PatternInfo(
                frozenset(a + b for a in current.spellings for b in part.spellings)
            )
    return (
        _PatternInfo(None, _all_of(part.query for part in [*completed, current]))
        if completed
        else current
    )


def _alternate(branches: list[_PatternInfo]) -> _PatternInfo:
    if all(branch.spellings for branch in branches):
        return _PatternInfo(
            frozenset().union(*(branch.spellings for branch in branches))
        )
    return _PatternInfo(None, _any_of(branch.query for branch in branches))


def _analyze_element(opcode: int, value) -> _PatternInfo:
    match opcode:
        case op.LITERAL:
            return _analyze_character_class([(opcode, value)])
        case op.IN:
            return _analyze_character_class(value)
        case op.BRANCH:
            return _alternate([_analyze_sequence(branch) for branch in value[1]])
        case op.SUBPATTERN if not value[1] & re.UNICODE:
            return _analyze_sequence(value[3])
        case op.ATOMIC_GROUP:
            return _analyze_sequence(value)
        case op.MAX_REPEAT | op.MIN_REPEAT | op.POSSESSIVE_REPEAT:
            min_repeats = value[0]
            max_repeats = value[1]
            body = _analyze_sequence(value[2])
            if (min_repeats, max_repeats) == (0, 1):
                return _alternate([_EMPTY, body])
            copies = [body] * min(min_repeats, 3)
            return _concatenate(
                copies if max_repeats == len(copies) else [*copies, _UNKNOWN]
            )
        case op.AT | op.ASSERT | op.ASSERT_NOT:
            return _EMPTY
    return _UNKNOWN


def _analyze_sequence(elements: Iterable[tuple]) -> _PatternInfo:
    return _concatenate(_analyze_element(*element) for element in elements)


def build_trigram_query(pattern: str) -> Query:
    """Return the query for a pattern under `re.ASCII`, or `MATCH_ALL` if no trigram is required."""
    return _analyze_sequence(_parser.parse(pattern, re.ASCII)).query
