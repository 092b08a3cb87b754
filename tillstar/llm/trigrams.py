"""A trigram inverted index for prefiltering the documents that a regex can match.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Text is lowercased before
indexing, so one index serves patterns with and without ``(?i)``.
"""

import re
from collections.abc import Iterable, Mapping
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    length,
    lit,
    lower,
    map_from_entries,
    sequence,
    struct,
)

from tillstar.llm.corpus import sanitize_text

# Subpatterns that match more strings than this are not expanded. That only makes the query less
# selective: it can add false positives but never false negatives.
MAX_EXPANSIONS = 32
MAX_CLASS_SIZE = 8

# Nested classes, class intersections, \v and Unicode case folding differ between Java and Python.
_JAVA_ONLY_SYNTAX = re.compile(r"\[[^\]]*(\[|&&)|\\v|\(\?\w*u")
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


class TrigramQuery(NamedTuple):
    """A Boolean query requiring ``all`` or ``any`` of its terms (trigrams or subqueries)."""

    needs: str
    terms: frozenset


MATCH_ALL = TrigramQuery("all", frozenset())


def collect_trigrams(terms: Iterable[TrigramQuery | str]) -> set[str]:
    """Return all trigrams referenced by the given terms, including in subqueries."""
    nested = (
        {term} if isinstance(term, str) else collect_trigrams(term.terms)
        for term in terms
    )
    return set().union(*nested)


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies, or ``MATCH_ALL`` if none can be derived."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def _all(terms: Iterable) -> TrigramQuery:
    return TrigramQuery("all", frozenset(terms) - {MATCH_ALL})


def _any(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    """Combine ``all`` queries with OR, dropping any whose terms are a superset of another's."""
    queries = set(queries)
    minimal = {
        q for q in queries if not any(other.terms < q.terms for other in queries)
    }
    return (
        minimal.pop() if len(minimal) == 1 else TrigramQuery("any", frozenset(minimal))
    )


def _query_for_strings(strings: set[str]) -> TrigramQuery:
    return _any(_all(text[i : i + 3] for i in range(len(text) - 2)) for text in strings)


def _sequence_query(items: Iterable) -> TrigramQuery:
    """Expand each run of regex nodes within the expansion limit, and AND the resulting queries."""
    required, run_expansions = [], {""}
    for item in items:
        item_expansions = _expand_item(item)
        if extended := _concat_expansions(run_expansions, item_expansions):
            run_expansions = extended
        else:
            required += [_query_for_strings(run_expansions), _inner_query(item)]
            run_expansions = item_expansions or {""}
    return _all([*required, _query_for_strings(run_expansions)])


def _inner_query(item: tuple) -> TrigramQuery:
    opcode, value = item
    if opcode is syntax.BRANCH:
        return _any(map(_sequence_query, value[-1]))
    if opcode is syntax.SUBPATTERN or (opcode in _REPEAT_OPCODES and value[0] > 0):
        return _sequence_query(value[-1])
    return MATCH_ALL


def _concat_expansions(
    heads: set[str] | None, tails: set[str] | None
) -> set[str] | None:
    if heads and tails and len(heads) * len(tails) <= MAX_EXPANSIONS:
        return {head + tail for head in heads for tail in tails}
    return None


def _union_expansions(options: list[set[str] | None], limit: int) -> set[str] | None:
    return (
        set().union(*options)
        if all(options) and sum(map(len, options)) <= limit
        else None
    )


def _expand_sequence(items: Iterable) -> set[str] | None:
    return reduce(_concat_expansions, map(_expand_item, items), {""})


def _expand_item(item: tuple) -> set[str] | None:
    """Return the lowercased strings a regex node matches, or None if too many or non-ASCII."""
    opcode, value = item
    if opcode is syntax.LITERAL and value < 128:
        return {chr(value).lower()}
    if opcode is syntax.RANGE and value[1] < 128:
        return {chr(code).lower() for code in range(value[0], value[1] + 1)}
    if opcode is syntax.IN:
        return _union_expansions(
            [_expand_item(member) for member in value], MAX_CLASS_SIZE
        )
    if opcode is syntax.BRANCH:
        return _union_expansions(
            [_expand_sequence(branch) for branch in value[-1]], MAX_EXPANSIONS
        )
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(value[-1])
    if opcode in _REPEAT_OPCODES and value[1] <= MAX_CLASS_SIZE:
        min_repeats, max_repeats, body = value
        options = [
            _expand_sequence(list(body) * n)
            for n in range(min_repeats, max_repeats + 1)
        ]
        return _union_expansions(options, MAX_EXPANSIONS)
    return {""} if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT) else None


def posting_block() -> Column:
    """Return a document's block number. Postings are bitmaps over blocks of 64 document IDs."""
    return expr("shiftright(coalesce(bigint(doc_id), 0), 6)")


def posting_bit() -> Column:
    """Return a document's bitmask within its block. Duplicate IDs only add false positives."""
    return expr("shiftleft(1L, int(coalesce(doc_id, 0) & 63))")


def build_index(docs: DataFrame, trigrams: Iterable[str] | None = None) -> DataFrame:
    """Build postings (``trigram``, ``block``, ``docs``) for the given trigrams (default: all)."""
    normalized_df = docs.select(
        posting_block().alias("block"),
        posting_bit().alias("bit"),
        lower(sanitize_text()).cast("binary").alias("bytes"),
    )
    positions = explode(sequence(lit(1), greatest(length("bytes") - 2, lit(1))))
    trigrams_df = normalized_df.withColumn("place", positions).selectExpr(
        "string(substring(bytes, place, 3)) AS trigram", "block", "bit"
    )
    if trigrams is not None:
        trigrams_df = trigrams_df.filter(col("trigram").isin(sorted(trigrams)))
    return trigrams_df.groupBy("trigram", "block").agg(bit_or("bit").alias("docs"))


def search_index(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return one row per block that has candidates, with a bitmap column for each named query."""

    def build_bitmap(term: TrigramQuery | str) -> Column:
        if isinstance(term, str):
            return coalesce(col("postings")[term], lit(0))
        bitmaps = map(build_bitmap, term.terms)
        if term.needs == "all":
            return reduce(lambda left, right: left.bitwiseAND(right), bitmaps)
        return reduce(lambda left, right: left.bitwiseOR(right), bitmaps)

    filtered_df = index.filter(
        col("trigram").isin(sorted(collect_trigrams(queries.values())))
    )
    postings = map_from_entries(collect_list(struct("trigram", "docs"))).alias(
        "postings"
    )
    bitmaps = (build_bitmap(query).alias(name) for name, query in queries.items())
    candidates_df = filtered_df.groupBy("block").agg(postings).select("block", *bitmaps)
    return candidates_df.filter(" OR ".join(f"{name} != 0" for name in queries))
