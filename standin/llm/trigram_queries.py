"""Build a Boolean trigram query that every match of a regular expression must satisfy (Cox, 2012).

Patterns are parsed with Python's ``re``. Unsupported constructs are treated as matching any text, so
a query may produce false positives but never false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_, or_
from re import _constants as op
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_ALTERNATIVES = 16
MAX_CLASS_SIZE = 6


class TrigramQuery(NamedTuple):
    """An AND (if ``needs_all``) or OR of ``terms``, each a lower-case ASCII trigram or a subquery."""

    needs_all: bool
    terms: tuple[str | TrigramQuery, ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def column(self, has_trigram: Callable[[str], Column]) -> Column:
        """Convert the query to a Boolean column, using ``has_trigram`` to build each trigram's predicate."""
        predicates = [
            has_trigram(term) if isinstance(term, str) else term.column(has_trigram)
            for term in self.terms
        ]
        return reduce(
            and_ if self.needs_all else or_, predicates, F.lit(self.needs_all)
        )


MATCH_ALL = TrigramQuery(True, ())

# The result of analysing a subexpression: the exact set of strings it matches or, failing that, a query.
_MatchInfo = frozenset[str] | TrigramQuery


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a case-insensitive query for a Java regex. Return ``MATCH_ALL`` if no trigram is required."""
    # Nested classes, class intersections and \v are valid in both Java and Python, but have different semantics.
    if "\\v" in pattern or re.search(
        r"\[\^?\]?[^\]]*(\[|&&)", re.sub(r"\\.", "_", pattern)
    ):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(_parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def _combine_queries(needs_all: bool, queries: Iterable[TrigramQuery]) -> TrigramQuery:
    queries = list(dict.fromkeys(queries))
    if not needs_all and MATCH_ALL in queries:
        return MATCH_ALL
    terms = [
        term
        for query in queries
        for term in (query.terms if query.needs_all == needs_all else [query])
    ]
    if len(terms) == 1 and isinstance(terms[0], TrigramQuery):
        return terms[0]
    return TrigramQuery(needs_all, tuple(dict.fromkeys(terms)))


def _as_query(match_info: _MatchInfo) -> TrigramQuery:
    if isinstance(match_info, TrigramQuery):
        return match_info
    literal_queries = (
        TrigramQuery(
            True, tuple(text[start : start + 3] for start in range(len(text) - 2))
        )
        for text in sorted(match_info)
    )
    return _combine_queries(False, literal_queries)


def _analyze_alternation(alternatives: list[_MatchInfo]) -> _MatchInfo:
    if any(isinstance(alternative, TrigramQuery) for alternative in alternatives):
        return _combine_queries(False, map(_as_query, alternatives))
    return frozenset().union(*alternatives)


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    """Analyse a concatenation of regex nodes.

    Adjacent string sets are combined by cross product, up to ``MAX_ALTERNATIVES``, so that trigrams can span nodes.
    """
    conjuncts, exact_strings = [], frozenset([""])
    for match_info in (_analyze_node(*node) for node in nodes):
        if isinstance(match_info, TrigramQuery):
            conjuncts += [_as_query(exact_strings), match_info]
            exact_strings = frozenset([""])
        elif len(exact_strings) * len(match_info) > MAX_ALTERNATIVES:
            conjuncts.append(_as_query(exact_strings))
            exact_strings = match_info
        else:
            exact_strings = frozenset(
                prefix + suffix for prefix in exact_strings for suffix in match_info
            )
    return (
        _combine_queries(True, [*conjuncts, _as_query(exact_strings)])
        if conjuncts
        else exact_strings
    )


def _analyze_node(opcode: int, argument) -> _MatchInfo:
    if opcode is op.LITERAL:
        return frozenset([chr(argument).lower()]) if argument < 128 else MATCH_ALL
    if opcode is op.RANGE and argument[1] - argument[0] < MAX_CLASS_SIZE:
        return _analyze_alternation(
            [
                _analyze_node(op.LITERAL, code)
                for code in range(argument[0], argument[1] + 1)
            ]
        )
    if opcode is op.IN:
        members = _analyze_alternation([_analyze_node(*member) for member in argument])
        return (
            members
            if isinstance(members, frozenset) and len(members) <= MAX_CLASS_SIZE
            else MATCH_ALL
        )
    if opcode is op.BRANCH:
        return _analyze_alternation(
            [_analyze_sequence(branch) for branch in argument[1]]
        )
    if opcode is op.SUBPATTERN:
        return _analyze_sequence(argument[-1])
    if opcode in (op.AT, op.ASSERT, op.ASSERT_NOT):
        return frozenset([""])
    if opcode in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = argument
        if max_repeats <= 3:
            return _analyze_alternation(
                [
                    _analyze_sequence(list(body) * repeats)
                    for repeats in range(min_repeats, max_repeats + 1)
                ]
            )
        return _as_query(_analyze_sequence(list(body) * min(min_repeats, 3)))
    return MATCH_ALL
