"""A trigram index that prefilters candidate documents for regular expression search.

Each regex is compiled into a Boolean query over the trigrams that any match must contain (Cox,
"Regular Expression Matching with a Trigram Index", 2012). Trigrams are case-insensitive printable
ASCII, so a query may return false positives but never false negatives.
"""

import re
import string
from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from itertools import product
from operator import and_, or_
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    explode,
    length,
    lit,
    octet_length,
    sequence,
    size,
    substring,
    transform,
    translate,
    when,
)

from tastegrid.llm.expressions import let_bind

# Queries are in disjunctive normal form: an OR of clauses, each an AND of trigrams.
TrigramQuery = frozenset[frozenset[str]]
MATCH_ALL: TrigramQuery = frozenset([frozenset()])

MAX_ALTERNATIVES = 64
MAX_CLASS_SIZE = 6
BLOCK_BYTES = 512
# Nested character classes, octal escapes, and the Unicode and comment flags differ in Java.
UNSUPPORTED_SYNTAX_PATTERN = r"\[(?:\\.|[^\]\\])*\[|\\0|\(\?[a-z-]*[ux]"


def required_trigrams(pattern: str) -> TrigramQuery:
    """Return a trigram query satisfied by every text that contains a match for ``pattern``.

    Falls back to ``MATCH_ALL`` if no trigram is guaranteed to occur, or if the pattern uses syntax
    that differs between Python and Java.
    """
    if re.search(UNSUPPORTED_SYNTAX_PATTERN, pattern):
        return MATCH_ALL
    try:
        return _analyze_sequence(syntax.parse(pattern))[1]
    except re.error:
        return MATCH_ALL


def build_postings(docs: DataFrame, trigrams: Collection[str]) -> DataFrame:
    """Return a ``trigram, doc_id`` row for each of ``trigrams`` and each document containing it."""

    def split_into_blocks(text_bytes: Column) -> Column:
        starts = sequence(lit(1), length(text_bytes), lit(BLOCK_BYTES))
        return transform(
            starts, lambda start: substring(text_bytes, start, BLOCK_BYTES + 2)
        )

    block_col = col("data")
    case_variants = {
        "".join(chars)
        for trigram in trigrams
        for chars in product(*zip(trigram, trigram.upper()))
    }
    # Cast to binary because, unlike strings, it can be sliced at any offset in constant time.
    return (
        docs.filter(octet_length("text") > 0)
        .select(
            "doc_id",
            explode(let_bind(col("text").cast("binary"), split_into_blocks)).alias(
                "data"
            ),
        )
        .select(
            "doc_id", "data", explode(sequence(lit(1), length(block_col))).alias("at")
        )
        .select(
            "doc_id", substring(block_col, col("at"), 3).cast("string").alias("found")
        )
        .filter(col("found").isin(sorted(case_variants)))
        .select(
            translate("found", string.ascii_uppercase, string.ascii_lowercase), "doc_id"
        )
        .toDF("trigram", "doc_id")
        .distinct()
    )


def find_candidates(docs: DataFrame, queries: Mapping[int, TrigramQuery]) -> DataFrame:
    """Return ``doc_id, admitted`` for each document that satisfies at least one of ``queries``.

    ``admitted`` lists the keys of the satisfied queries. All posting lists are intersected in one
    aggregation by document, so a very common trigram does not cause skew. No query may be
    ``MATCH_ALL``.
    """
    query_trigrams = {
        trigram for query in queries.values() for clause in query for trigram in clause
    }
    doc_trigrams_df = (
        build_postings(docs, query_trigrams)
        .groupBy("doc_id")
        .agg(collect_set("trigram").alias("has"))
    )
    match_exprs = []
    for key, query in queries.items():
        clauses = sorted(map(sorted, query))
        conditions = (
            reduce(and_, (array_contains("has", trigram) for trigram in clause))
            for clause in clauses
        )
        match_exprs.append(when(reduce(or_, conditions), key))
    matched_keys = array_compact(array(*match_exprs).cast("array<int>")).alias(
        "admitted"
    )
    return doc_trigrams_df.select("doc_id", matched_keys).filter(size("admitted") > 0)


def _analyze_sequence(nodes: Iterable[tuple]) -> tuple[set[str] | None, TrigramQuery]:
    """Return the strings that a node sequence matches (None if too many) and its trigram query."""
    strings, query, is_exact = {""}, MATCH_ALL, True
    for node in nodes:
        node_strings, node_query = _analyze_node(*node)
        if (
            node_strings is not None
            and len(strings) * len(node_strings) <= MAX_ALTERNATIVES
        ):
            strings = {left + right for left in strings for right in node_strings}
        else:
            query = _and_queries(
                _and_queries(query, _query_from_strings(strings)), node_query
            )
            strings, is_exact = node_strings or {""}, False
    return strings if is_exact else None, _and_queries(
        query, _query_from_strings(strings)
    )


def _analyze_node(
    opcode: object, value: object
) -> tuple[set[str] | None, TrigramQuery]:
    if opcode is syntax.LITERAL and 0x20 <= value < 0x7F:
        return {chr(value).lower()}, MATCH_ALL
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}, MATCH_ALL
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(value[-1])
    if opcode is syntax.BRANCH:
        return _merge_alternatives([_analyze_sequence(branch) for branch in value[1]])
    if opcode is syntax.IN and len(value) <= MAX_CLASS_SIZE:
        return _merge_alternatives([_analyze_node(*member) for member in value])
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = value
        if (min_repeats, max_repeats) == (0, 1):
            return _merge_alternatives([_analyze_sequence([]), _analyze_sequence(body)])
        # Three repetitions are enough to cover all trigrams of a repeated subpattern.
        strings, query = _analyze_sequence([*body] * min(min_repeats, 3))
        return strings if min_repeats == max_repeats <= 3 else None, query
    return None, MATCH_ALL


def _merge_alternatives(
    alternatives: list[tuple[set[str] | None, TrigramQuery]],
) -> tuple[set[str] | None, TrigramQuery]:
    string_sets, queries = zip(*alternatives)
    return (
        None if None in string_sets else set().union(*string_sets)
    ), _drop_subsumed_clauses(set().union(*queries))


def _query_from_strings(strings: Iterable[str]) -> TrigramQuery:
    return _drop_subsumed_clauses(
        {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
    )


def _and_queries(first: TrigramQuery, second: TrigramQuery) -> TrigramQuery:
    """Return the AND of two queries.

    If that would have too many clauses, fall back to the shorter query, which is less selective.
    """
    if min(len(first), len(second)) > 1 and len(first) * len(second) > MAX_ALTERNATIVES:
        return min(first, second, key=len)
    return _drop_subsumed_clauses({left | right for left in first for right in second})


def _drop_subsumed_clauses(clauses: Collection[frozenset[str]]) -> TrigramQuery:
    return frozenset(
        clause for clause in clauses if not any(other < clause for other in clauses)
    )
