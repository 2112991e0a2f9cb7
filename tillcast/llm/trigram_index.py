"""An inverted trigram index, and compilation of a regex to a Boolean trigram query that all its matches satisfy.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Both the index and the queries are lowercased,
so one index supports patterns with and without ``(?i)``.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from functools import reduce
from itertools import groupby
from re import _parser as syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A subpattern that can match more distinct strings than this is treated as a wildcard.
MAX_EXACT_STRINGS = 16


class Query(NamedTuple):
    """An AND (if ``needs_all``) or OR of terms, where each term is a trigram or a nested query."""

    needs_all: bool
    terms: tuple[Query | str, ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return {
            trigram
            for term in self.terms
            for trigram in ([term] if isinstance(term, str) else term.trigrams())
        }

    def matches(self, postings: Column) -> Column:
        """Return the bitmap of documents that satisfy the query, given a map from trigram to bitmap."""
        bitmaps = [
            (
                F.coalesce(postings[term], F.lit(0))
                if isinstance(term, str)
                else term.matches(postings)
            )
            for term in self.terms
        ]
        return reduce(
            lambda left, right: (
                left.bitwiseAND(right) if self.needs_all else left.bitwiseOR(right)
            ),
            bitmaps,
        )


MATCH_ALL = Query(True, ())


def trigram_query(pattern: str) -> Query:
    """Build the query that any text matching ``pattern`` must satisfy, or ``MATCH_ALL`` if no trigram is required.

    Java regex syntax that Python lacks or interprets differently is not analysed and also returns ``MATCH_ALL``.
    """
    if re.search(r"\[[^\]]*(?:\[|&&)|\\[v0]", pattern):
        return MATCH_ALL
    try:
        return _build_required_query(*_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def doc_block_id(doc_id: Column) -> Column:
    """Return the block of 64 ids that a document belongs to. Null ids are indexed as 0, which only adds candidates."""
    return F.shiftright(F.coalesce(doc_id.cast("bigint"), F.lit(0)), 6)


def doc_bitmask(doc_id: Column) -> Column:
    """Return the bitmask that selects a document in its block's bitmaps."""
    bit_position = F.pmod(F.coalesce(doc_id, F.lit(0)), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)


def build_index(
    docs: DataFrame, vocabulary: Collection[str] | None = None
) -> DataFrame:
    """Build (``trigram``, ``block``, ``bitmap``) postings for all trigrams, or only for those in ``vocabulary``.

    Posting lists are split into blocks of ids, so even a trigram found in every document does not become a hot key.
    """
    trigram_pattern = (
        "(?s:...)" if vocabulary is None else _build_trie_pattern(vocabulary)
    )
    doc_trigrams = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(f"(?=({trigram_pattern}))"), 1)
    )
    postings_df = docs.select(
        F.explode_outer(doc_trigrams).alias("trigram"), "doc_id"
    ).filter(F.col("trigram").isNotNull())
    doc_id = F.col("doc_id")
    return postings_df.groupBy("trigram", doc_block_id(doc_id).alias("block")).agg(
        F.bit_or(doc_bitmask(doc_id)).alias("bitmap")
    )


def search(index: DataFrame, queries: Collection[Query]) -> DataFrame:
    """Return each ``block`` that has a candidate, with ``candidates`` holding one bitmap per query in input order."""
    postings_df = index.filter(F.col("trigram").isin(sorted(collect_trigrams(queries))))
    blocks_df = postings_df.groupBy("block").agg(
        F.map_from_entries(F.collect_list(F.struct("trigram", "bitmap"))).alias("map")
    )
    candidates_df = blocks_df.select(
        "block",
        F.array(*(query.matches(F.col("map")) for query in queries)).alias(
            "candidates"
        ),
    )
    return candidates_df.filter(F.exists("candidates", lambda bitmap: bitmap != 0))


def collect_trigrams(queries: Iterable[Query]) -> set[str]:
    """Return the trigrams that must be indexed to evaluate ``queries``."""
    return {trigram for query in queries for trigram in query.trigrams()}


def _build_trie_pattern(words: Collection[str]) -> str:
    """Build a regex for equal-length ASCII strings, factoring out common prefixes so that mismatches fail fast."""
    if "" in words:
        return ""
    by_prefix = groupby(sorted(words), key=lambda word: word[0])
    branches = [
        f"\\x{ord(prefix):02x}{_build_trie_pattern([word[1:] for word in group])}"
        for prefix, group in by_prefix
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


# Analysis result for a subpattern: the exact set of strings it can match if that set is small, otherwise a query.
_PatternInfo = tuple[set[str] | None, Query]


def _analyze_sequence(nodes: Iterable[tuple]) -> _PatternInfo:
    """Concatenate the exact strings of adjacent nodes while the set stays small, so that trigrams can span nodes."""
    prefixes, terms = {""}, []
    for node in nodes:
        exact_strings, query = _analyze_node(*node)
        if (
            exact_strings is not None
            and len(prefixes) * len(exact_strings) <= MAX_EXACT_STRINGS
        ):
            prefixes = {
                prefix + suffix for prefix in prefixes for suffix in exact_strings
            }
        else:
            terms += [_build_required_query(prefixes, MATCH_ALL), query]
            prefixes = exact_strings or {""}
    return (
        (None, _all_of([*terms, _build_required_query(prefixes, MATCH_ALL)]))
        if terms
        else (prefixes, MATCH_ALL)
    )


def _analyze_node(opcode: object, argument) -> _PatternInfo:
    match str(opcode):
        case "LITERAL" if argument < 128:
            return {chr(argument).lower()}, MATCH_ALL
        case "RANGE" if argument[1] - argument[0] < MAX_EXACT_STRINGS:
            return _merge_alternatives(
                [
                    _analyze_node("LITERAL", code_point)
                    for code_point in range(argument[0], argument[1] + 1)
                ]
            )
        case "IN":
            return _merge_alternatives([_analyze_node(*member) for member in argument])
        case "BRANCH":
            return _merge_alternatives(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case "SUBPATTERN":
            return _analyze_sequence(argument[-1])
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return {""}, MATCH_ALL
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_repeats, max_repeats, body = argument
            if max_repeats == 1:
                return _merge_alternatives(
                    [
                        _analyze_sequence(body),
                        _analyze_sequence(list(body) * min_repeats),
                    ]
                )
            return None, _build_required_query(
                *_analyze_sequence(list(body) * min(min_repeats, 3))
            )
    return None, MATCH_ALL


def _merge_alternatives(alternatives: list[_PatternInfo]) -> _PatternInfo:
    if all(exact_strings is not None for exact_strings, _ in alternatives):
        merged = set().union(*(exact_strings for exact_strings, _ in alternatives))
        if len(merged) <= MAX_EXACT_STRINGS:
            return merged, MATCH_ALL
    return None, _any_of(
        [_build_required_query(*alternative) for alternative in alternatives]
    )


def _build_required_query(exact_strings: set[str] | None, query: Query) -> Query:
    if exact_strings is None:
        return query
    return _any_of(
        [
            _all_of([text[i : i + 3] for i in range(len(text) - 2)])
            for text in sorted(exact_strings)
        ]
    )


def _all_of(terms: list[Query | str]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(terms: list[Query]) -> Query:
    if MATCH_ALL in terms:
        return MATCH_ALL
    return terms[0] if len(terms) == 1 else Query(False, tuple(terms))
