"""Trigram queries for prefiltering regular expression matches, and an inverted index to evaluate them.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). A trigram is three UTF-8 bytes
with A-Z lowercased. Unsupported regex constructs add no constraint, so a query can return false
positives but never false negatives.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np

from tillstar.llm.text_blocks import TextBlock

# A subexpression is expanded into the exact strings it matches as long as there are no more than this many.
_MAX_EXACT_STRINGS = 16


@dataclass(frozen=True)
class Query:
    """An AND (if ``needs_all``) or OR of ``terms``. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset

    def trigrams(self) -> set[bytes]:
        return set().union(
            *(
                term.trigrams() if isinstance(term, Query) else {term}
                for term in self.terms
            )
        )


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: re.Pattern) -> Query:
    """Build a query that every text matching ``pattern`` satisfies, or ``MATCH_ALL`` if no trigram is required."""
    return _as_query(
        _analyze_sequence(syntax.parse(pattern.pattern, pattern.flags), pattern.flags)
    )


class TrigramIndex:
    """An inverted index from each of the given trigrams to the texts in a block that contain it."""

    def __init__(self, block: TextBlock, trigrams: Iterable[bytes]):
        self._size = len(block)
        codes = np.array([int.from_bytes(trigram) for trigram in trigrams], np.int64)
        data = block.lower().data
        is_trigram_prefix = np.zeros(1 << 16, bool)
        is_trigram_prefix[codes >> 8] = True
        bigrams = data[:-2].astype(np.uint16) << 8 | data[1:-1]
        positions = np.flatnonzero(is_trigram_prefix[bigrams])
        candidates = bigrams[positions].astype(np.int64) << 8 | data[positions + 2]
        is_indexed = np.isin(candidates, codes)
        text_ids = np.searchsorted(block.offsets, positions[is_indexed], "right") - 1
        self._postings = np.unique(candidates[is_indexed] << 32 | text_ids)

    def search(self, term: Query | bytes) -> np.ndarray:
        """Return the sorted indices of the texts that satisfy a query or contain a trigram."""
        if isinstance(term, bytes):
            code = int.from_bytes(term)
            start, end = np.searchsorted(self._postings, [code << 32, (code + 1) << 32])
            return self._postings[start:end] & 0xFFFFFFFF
        if not term.terms:
            return np.arange(self._size)
        return reduce(
            np.intersect1d if term.needs_all else np.union1d,
            map(self.search, term.terms),
        )


# Analysis result for a subexpression: the exact set of lowercased strings it matches, or else a query.
_RegexInfo = set[bytes] | Query


def _analyze_sequence(nodes: Iterable, flags: int) -> _RegexInfo:
    conjuncts, exact_strings = [], {b""}
    for opcode, value in nodes:
        info = _analyze_node(opcode, value, flags)
        if isinstance(info, Query):
            conjuncts += [_as_query(exact_strings), info]
            exact_strings = {b""}
        elif len(exact_strings) * len(info) > _MAX_EXACT_STRINGS:
            conjuncts.append(_as_query(exact_strings))
            exact_strings = info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in info
            }
    return (
        _all_of([*conjuncts, _as_query(exact_strings)]) if conjuncts else exact_strings
    )


def _analyze_node(opcode, value, flags: int) -> _RegexInfo:
    if opcode is syntax.LITERAL:
        return _analyze_char_class([(opcode, value)], flags)
    if opcode is syntax.IN:
        return _analyze_char_class(value, flags)
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {b""}
    if opcode is syntax.SUBPATTERN:
        _, added_flags, removed_flags, nodes = value
        inherited_flags = flags & ~re.ASCII if added_flags & re.UNICODE else flags
        return _analyze_sequence(
            nodes, (inherited_flags | added_flags) & ~removed_flags
        )
    if opcode is syntax.BRANCH:
        branches = [_analyze_sequence(nodes, flags) for nodes in value[1]]
        all_exact = all(isinstance(branch, set) for branch in branches)
        return (
            set().union(*branches) if all_exact else _any_of(map(_as_query, branches))
        )
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_count, max_count, nodes = value
        if (min_count, max_count) == (0, 1):
            info = _analyze_sequence(nodes, flags)
            return info | {b""} if isinstance(info, set) else MATCH_ALL
        # Three repetitions already contain every trigram that further repetitions would.
        info = _analyze_sequence(list(nodes) * min(min_count, 3), flags)
        return info if min_count == max_count <= 3 else _as_query(info)
    return MATCH_ALL


def _analyze_char_class(members: list, flags: int) -> _RegexInfo:
    code_points = []
    for opcode, value in members:
        if opcode is syntax.LITERAL:
            code_points.append(value)
        elif opcode is syntax.RANGE and value[1] - value[0] < _MAX_EXACT_STRINGS:
            code_points += range(value[0], value[1] + 1)
        else:
            return MATCH_ALL
    exact_strings = {
        chr(code_point).encode(errors="surrogatepass").lower()
        for code_point in code_points
    }
    # Unicode case folding also matches i, k and s to non-ASCII letters, which the index treats as distinct.
    unicode_folding = flags & re.IGNORECASE and not flags & re.ASCII
    if (
        len(exact_strings) > _MAX_EXACT_STRINGS
        or unicode_folding
        and any(not s.isascii() or s in b"iks" for s in exact_strings)
    ):
        return MATCH_ALL
    return exact_strings


def _as_query(known: _RegexInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(string[i : i + 3] for i in range(len(string) - 2)) for string in known
    )


def _all_of(terms: Iterable) -> Query:
    return Query(True, frozenset(terms) - {MATCH_ALL})


def _any_of(terms: Iterable[Query]) -> Query:
    terms = frozenset(terms)
    return MATCH_ALL if MATCH_ALL in terms else Query(False, terms)
