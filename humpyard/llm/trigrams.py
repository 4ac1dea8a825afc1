"""A trigram index for prefiltering the texts that a regular expression could match.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). A *query* is an OR of
clauses, and a clause is an AND of trigrams. Texts and queries are lowercased and queries use ASCII
only, so one index serves both case-sensitive and case-insensitive patterns.
"""

from collections.abc import Collection, Iterable, Mapping
from re import _parser as syntax

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_set

type Query = frozenset[frozenset[str]]

MATCH_ALL: Query = frozenset({frozenset()})

# Exceeding these limits makes a query less selective, but never causes false negatives.
_MAX_ALTERNATIVES = 64
_MAX_CHAR_CLASS_SIZE = 8

_WINDOW_BYTES = 1024


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies; ``MATCH_ALL`` if no trigram is required."""
    return _analyze_sequence(syntax.parse(pattern))[1]


def build_inverted_index(
    texts_df: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Index rows of ``row_key`` and ``text`` as distinct (``trigram``, ``row_key``) pairs.

    If ``trigrams`` is given, only their posting lists are built, and all other trigrams are
    filtered out before the shuffle.
    """
    starts_sql = f"sequence(1, length(content), {_WINDOW_BYTES})"
    windows_sql = f"transform({starts_sql}, start -> substring(content, start, {_WINDOW_BYTES + 2}))"
    postings_df = (
        texts_df.filter("octet_length(text) >= 3")
        .selectExpr("row_key", "CAST(lower(text) AS BINARY) AS content")
        .selectExpr("row_key", f"explode({windows_sql}) AS part")
        .filter("length(part) >= 3")
        .selectExpr(
            "row_key", "part", "explode(sequence(1, length(part) - 2)) AS place"
        )
        .selectExpr("substring(part, place, 3) AS trigram", "row_key")
    )
    if trigrams is not None:
        trigram_filter = pa.table({"trigram": pa.array(sorted(trigrams), pa.binary())})
        trigram_filter = broadcast(
            texts_df.sparkSession.createDataFrame(trigram_filter)
        )
        postings_df = postings_df.join(trigram_filter, "trigram", "left_semi")
    return postings_df.distinct()


def search(index_df: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Intersect posting lists to return each matching ``row_key`` and its query ``names``."""
    clauses = [(name, clause) for name, query in queries.items() for clause in query]
    terms = [
        {
            "name": name,
            "clause": clause_id,
            "needed": len(clause),
            "trigram": trigram.encode(),
        }
        for clause_id, (name, clause) in enumerate(clauses)
        for trigram in clause
    ]
    terms = index_df.sparkSession.createDataFrame(pa.Table.from_pylist(terms))
    return (
        index_df.join(broadcast(terms), "trigram")
        .groupBy("row_key", "name", "clause", "needed")
        .count()
        .filter("count = needed")
        .groupBy("row_key")
        .agg(collect_set("name").alias("names"))
    )


def _analyze_sequence(items: Iterable) -> tuple[set[str] | None, Query]:
    """Return a pattern's exact match set (``None`` if unknown or too large) and its query."""
    run_strings, query, is_exact = {""}, MATCH_ALL, True
    for opcode, argument in items:
        strings, node_query = _analyze_node(opcode, argument)
        if strings and len(run_strings) * len(strings) <= _MAX_ALTERNATIVES:
            run_strings = {
                prefix + suffix for prefix in run_strings for suffix in strings
            }
        else:
            query = _and_queries(
                _and_queries(query, _query_from_strings(run_strings)), node_query
            )
            run_strings, is_exact = strings or {""}, False
    return run_strings if is_exact else None, _and_queries(
        query, _query_from_strings(run_strings)
    )


def _analyze_node(opcode, argument) -> tuple[set[str] | None, Query]:
    match opcode:
        case syntax.LITERAL:
            return _expand_char_class([(opcode, argument)]), MATCH_ALL
        case syntax.IN:
            return _expand_char_class(argument), MATCH_ALL
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}, MATCH_ALL
        case syntax.SUBPATTERN:
            return _analyze_sequence(argument[-1])
        case syntax.BRANCH:
            strings, queries = zip(*map(_analyze_sequence, argument[1]))
            return set().union(*strings) if all(strings) else None, _simplify_clauses(
                set().union(*queries)
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            strings, query = _analyze_sequence(body)
            optional_strings = (
                strings | {""}
                if strings and (min_repeats, max_repeats) == (0, 1)
                else None
            )
            return optional_strings, query if min_repeats else MATCH_ALL
    return None, MATCH_ALL


def _expand_char_class(members: Iterable) -> set[str] | None:
    code_points = set()
    for opcode, argument in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return None
        low, high = argument if opcode == syntax.RANGE else (argument, argument)
        if high > 127:
            return None
        code_points.update(range(low, high + 1))
    characters = {chr(code_point).lower() for code_point in code_points}
    return characters if len(characters) <= _MAX_CHAR_CLASS_SIZE else None


def _query_from_strings(strings: set[str]) -> Query:
    return _simplify_clauses(
        {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
    )


def _and_queries(left_query: Query, right_query: Query) -> Query:
    conjunction = _simplify_clauses(
        {left | right for left in left_query for right in right_query}
    )
    return conjunction if len(conjunction) <= _MAX_ALTERNATIVES else left_query


def _simplify_clauses(clauses: set[frozenset[str]]) -> Query:
    return frozenset(
        clause for clause in clauses if not any(other < clause for other in clauses)
    )
