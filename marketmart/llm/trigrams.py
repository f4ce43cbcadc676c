"""A trigram index over a segment of texts, and a compiler from regexes to Boolean trigram queries.

See Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are extracted from
UTF-8 bytes with ASCII letters lowercased. A query never excludes a text that the regex matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketmart.llm.arrays import to_byte_buffer, concat_ranges, run_start_mask

TRIGRAM_COUNT = 1 << 24

# Alternatives are not enumerated beyond these limits. This only makes a query less selective.
_MAX_CHAR_CLASS_SIZE = 16
_MAX_EXACT_STRINGS = 16
_MAX_STRINGS = 4096

_EMPTY_STRING_SET = frozenset([b""])


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (if ``needs_all``) or OR of ``terms``, each of which is a trigram or a subquery."""

    needs_all: bool
    terms: frozenset[int | TrigramQuery]

    def trigrams(self) -> set[int]:
        """Return all trigrams referenced by the query and its subqueries."""
        term_trigrams = (
            term.trigrams() if isinstance(term, TrigramQuery) else [term]
            for term in self.terms
        )
        return set().union(*term_trigrams)


MATCH_ALL = TrigramQuery(True, frozenset())


@dataclass(frozen=True)
class TrigramIndex:
    """An inverted index from sorted ``trigrams`` to ``postings``, the texts containing each one."""

    size: int
    trigrams: np.ndarray
    offsets: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, trigram_mask: np.ndarray | None = None
    ) -> TrigramIndex:
        """Index all trigrams in the texts, or only those selected by ``trigram_mask``."""
        data, offsets = to_byte_buffer(pc.ascii_lower(texts))
        data = data.astype(np.int32)
        codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        positions = (
            np.arange(len(codes))
            if trigram_mask is None
            else np.flatnonzero(trigram_mask[codes])
        )
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        pairs = codes[positions].astype(np.int64) << 32 | text_indices
        pairs = np.sort(pairs[positions + 3 <= offsets[text_indices + 1]])
        pairs = pairs[run_start_mask(pairs)]
        starts = np.flatnonzero(run_start_mask(pairs >> 32))
        trigrams = (pairs[starts] >> 32).astype(np.int32)
        return cls(
            len(texts), trigrams, np.append(starts, len(pairs)), pairs.astype(np.int32)
        )

    def candidates(self, query: TrigramQuery) -> np.ndarray:
        """Return the sorted indices of the texts that satisfy the query."""
        subquery_results = [
            self.candidates(term)
            for term in query.terms
            if isinstance(term, TrigramQuery)
        ]
        trigrams = [term for term in query.terms if not isinstance(term, TrigramQuery)]
        if query.needs_all:
            posting_lists = subquery_results + [
                self._postings([trigram]) for trigram in trigrams
            ]
            return reduce(
                np.intersect1d, sorted(posting_lists, key=len), np.arange(self.size)
            )
        return np.unique(np.concatenate([self._postings(trigrams), *subquery_results]))

    def _postings(self, trigrams: list[int]) -> np.ndarray:
        starts = self.offsets[np.searchsorted(self.trigrams, trigrams, "left")]
        ends = self.offsets[np.searchsorted(self.trigrams, trigrams, "right")]
        return self.postings[concat_ranges(starts, ends - starts)]


def build_trigram_query(pattern: re.Pattern[str]) -> TrigramQuery:
    """Build a query that every matching text satisfies, or ``MATCH_ALL`` if no trigram is required."""
    return (
        _analyze_sequence(syntax.parse(pattern.pattern, pattern.flags), pattern.flags)
        .loosened()
        .query
    )


@dataclass(frozen=True)
class _RegexInfo:
    """Constraints on the strings that a regex subexpression matches.

    Every match starts with a prefix in ``heads``, ends with a suffix in ``tails`` and satisfies
    ``query``. If ``exact`` is true, ``heads`` holds the complete matched strings.
    """

    heads: frozenset[bytes] = _EMPTY_STRING_SET
    tails: frozenset[bytes] = _EMPTY_STRING_SET
    query: TrigramQuery = MATCH_ALL
    exact: bool = False

    def loosened(self) -> _RegexInfo:
        """Move complete trigrams into the query, keeping the two bytes at each end that can form more."""
        query = _and_queries(
            [
                self.query,
                _contains_any_query(self.heads),
                _contains_any_query(self.tails),
            ]
        )
        prefixes = frozenset(prefix[:2] for prefix in self.heads)
        return _RegexInfo(
            prefixes, frozenset(suffix[-2:] for suffix in self.tails), query
        )

    def then(self, other: _RegexInfo) -> _RegexInfo:
        """Return the constraints for this subexpression concatenated with ``other``."""
        cross_product = frozenset(
            suffix + prefix for suffix in self.tails for prefix in self._joinable(other)
        )
        if len(self.tails) * len(other.heads) > _MAX_STRINGS:
            query = _and_queries(
                [self.query, other.query, _contains_any_query(cross_product)]
            )
            return _RegexInfo(self.heads, other.tails, query).loosened()
        if self.exact and other.exact:
            return _exact_info(cross_product)
        return _RegexInfo(
            cross_product if self.exact else self.heads,
            cross_product if other.exact else other.tails,
            _and_queries([self.query, other.query, _contains_any_query(cross_product)]),
        ).loosened()

    def _joinable(self, other: _RegexInfo) -> frozenset[bytes]:
        """Return the prefixes of ``other``, truncated if the cross product would be too large."""
        for prefixes in (other.heads, frozenset(prefix[:1] for prefix in other.heads)):
            if len(self.tails) * len(prefixes) <= _MAX_STRINGS:
                return prefixes
        return _EMPTY_STRING_SET


def _exact_info(strings: frozenset[bytes]) -> _RegexInfo:
    info = _RegexInfo(strings, strings, exact=True)
    return info if len(strings) <= _MAX_EXACT_STRINGS else info.loosened()


def _analyze_alternation(branches: list[_RegexInfo]) -> _RegexInfo:
    if all(branch.exact for branch in branches):
        return _exact_info(frozenset().union(*(branch.heads for branch in branches)))
    branches = [branch.loosened() for branch in branches]
    return _RegexInfo(
        frozenset().union(*(branch.heads for branch in branches)),
        frozenset().union(*(branch.tails for branch in branches)),
        _or_queries([branch.query for branch in branches]),
    )


def _analyze_sequence(nodes: Iterable[tuple], flags: int) -> _RegexInfo:
    return reduce(
        _RegexInfo.then,
        (_analyze_node(*node, flags) for node in nodes),
        _exact_info(_EMPTY_STRING_SET),
    )


def _analyze_node(opcode: object, argument, flags: int) -> _RegexInfo:
    match opcode:
        case syntax.LITERAL:
            return _analyze_char_class([(opcode, argument)], flags)
        case syntax.IN:
            return _analyze_char_class(argument, flags)
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch, flags) for branch in argument[1]]
            )
        case syntax.SUBPATTERN:
            _, added_flags, removed_flags, body = argument
            return _analyze_sequence(body, (flags | added_flags) & ~removed_flags)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = argument
            return _analyze_repeat(_analyze_sequence(body, flags), min_count, max_count)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return _exact_info(_EMPTY_STRING_SET)
    return _RegexInfo()


def _analyze_repeat(body: _RegexInfo, min_count: int, max_count: int) -> _RegexInfo:
    if min_count == 0:
        return (
            _analyze_alternation([body, _exact_info(_EMPTY_STRING_SET)])
            if max_count == 1
            else _RegexInfo()
        )
    # Unroll at most three repetitions, since further ones add no new trigrams.
    unrolled = reduce(_RegexInfo.then, [body] * min(min_count, 3))
    return unrolled if min_count == max_count <= 3 else unrolled.loosened()


def _analyze_char_class(members: list[tuple], flags: int) -> _RegexInfo:
    code_points: set[int] = set()
    for opcode, argument in members:
        if opcode is syntax.LITERAL:
            code_points.add(argument)
        elif (
            opcode is syntax.RANGE and argument[1] - argument[0] < _MAX_CHAR_CLASS_SIZE
        ):
            code_points.update(range(argument[0], argument[1] + 1))
        else:
            return _RegexInfo()
    strings = frozenset(
        chr(code_point).encode(errors="surrogatepass").lower()
        for code_point in code_points
    )
    # Under Unicode case folding, i, k and s also match non-ASCII letters, which the index does not fold.
    uses_unicode_folding = flags & re.IGNORECASE and flags & re.UNICODE
    if uses_unicode_folding and any(
        not char.isascii() or char in b"iks" for char in strings
    ):
        return _RegexInfo()
    return (
        _exact_info(strings) if len(strings) <= _MAX_CHAR_CLASS_SIZE else _RegexInfo()
    )


def _contains_any_query(strings: frozenset[bytes]) -> TrigramQuery:
    """Build a query for texts that contain any of the strings."""
    if min(map(len, strings)) < 3:
        return MATCH_ALL
    return _or_queries(
        [
            TrigramQuery(
                True,
                frozenset(
                    int.from_bytes(string[i : i + 3]) for i in range(len(string) - 2)
                ),
            )
            for string in strings
        ]
    )


def _and_queries(queries: list[TrigramQuery]) -> TrigramQuery:
    return _combine_queries(True, queries)


def _or_queries(queries: list[TrigramQuery]) -> TrigramQuery:
    return MATCH_ALL if MATCH_ALL in queries else _combine_queries(False, queries)


def _combine_queries(needs_all: bool, queries: list[TrigramQuery]) -> TrigramQuery:
    terms: set[int | TrigramQuery] = set()
    for query in queries:
        can_flatten = query.needs_all == needs_all or len(query.terms) == 1
        terms.update(query.terms if can_flatten else [query])
    return TrigramQuery(needs_all, frozenset(terms))
