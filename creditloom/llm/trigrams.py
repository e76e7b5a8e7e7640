"""A trigram inverted index for regular expressions, after Cox, "Regular Expression Matching with a Trigram Index".

A pattern is compiled into a Boolean query over lower-case ASCII trigrams that every matching text
satisfies. Texts whose postings don't satisfy the query can be skipped.
"""

import re
import string
from collections.abc import Iterable
from functools import reduce
from operator import and_, or_
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.corpus import ROW_KEY_COLUMNS, row_key, text_or_empty

# A subpattern that expands to more strings than this is not selective enough to look up.
MAX_EXPANSIONS = 32
_MAX_CLASS_SIZE = 8

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Query(NamedTuple):
    """A Boolean AND or OR of terms, each a trigram or a nested query."""

    needs_all: bool
    terms: frozenset

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return {
            gram
            for term in self.terms
            for gram in ([term] if isinstance(term, str) else term.trigrams())
        }

    def holds(self, text_trigrams: Column) -> Column:
        """Return a Boolean column that evaluates the query against an array of a text's trigrams."""
        conditions = (
            (
                F.array_contains(text_trigrams, term)
                if isinstance(term, str)
                else term.holds(text_trigrams)
            )
            for term in self.terms
        )
        return reduce(
            and_ if self.needs_all else or_, conditions, F.lit(self.needs_all)
        )


MATCH_ALL = Query(True, frozenset())


def _all_of(terms: Iterable) -> Query:
    terms = frozenset(terms) - {MATCH_ALL}
    single_term = next(iter(terms)) if len(terms) == 1 else None
    return single_term if isinstance(single_term, Query) else Query(True, terms)


def _any_of(terms: Iterable[Query]) -> Query:
    terms = frozenset(terms)
    if MATCH_ALL in terms:
        return MATCH_ALL
    return next(iter(terms)) if len(terms) == 1 else Query(False, terms)


def _contains_any_query(literals: set[str]) -> Query:
    """Build a query for texts containing any of the literals. Superstrings of other literals are redundant."""
    minimal_literals = (
        word
        for word in literals
        if not any(other != word and other in word for other in literals)
    )
    return _any_of(
        _all_of(word[i : i + 3] for i in range(len(word) - 2))
        for word in minimal_literals
    )


def _as_query(known: set[str] | Query) -> Query:
    return known if isinstance(known, Query) else _contains_any_query(known)


def _expand_character_class(items: list) -> set[str] | Query:
    chars = set()
    for opcode, value in items:
        if opcode not in (_parser.LITERAL, _parser.RANGE):
            return MATCH_ALL
        low, high = (value, value) if opcode is _parser.LITERAL else value
        if high > 127:
            return MATCH_ALL
        chars.update(
            chr(code_point).translate(_ASCII_LOWERCASE_TABLE)
            for code_point in range(low, high + 1)
        )
    return chars if len(chars) <= _MAX_CLASS_SIZE else MATCH_ALL


def _analyze_element(opcode, value) -> set[str] | Query:
    """Return the strings a regex element can match if there are few, otherwise a query that all its matches satisfy."""
    if opcode is _parser.LITERAL:
        return _expand_character_class([(opcode, value)])
    if opcode is _parser.IN:
        return _expand_character_class(value)
    if opcode is _parser.AT:
        return {""}
    if opcode is _parser.SUBPATTERN:
        return _analyze_sequence(value[-1])
    if opcode is _parser.BRANCH:
        branches = [_analyze_sequence(branch) for branch in value[1]]
        if (
            all(isinstance(branch, set) for branch in branches)
            and sum(map(len, branches)) <= MAX_EXPANSIONS
        ):
            return set().union(*branches)
        return _any_of(map(_as_query, branches))
    if opcode in (_parser.MAX_REPEAT, _parser.MIN_REPEAT, _parser.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = value
        if (min_repeats, max_repeats) == (0, 1):
            body_result = _analyze_sequence(body)
            return body_result | {""} if isinstance(body_result, set) else MATCH_ALL
        required = _analyze_sequence(list(body) * min(min_repeats, 3))
        return required if min_repeats == max_repeats <= 3 else _as_query(required)
    return MATCH_ALL


def _analyze_sequence(elements: Iterable) -> set[str] | Query:
    """Apply :func:`_analyze_element` to a concatenation, taking the cross product of expansions up to the limit."""
    expansions, subqueries = {""}, []
    for element in elements:
        result = _analyze_element(*element)
        if isinstance(result, Query):
            subqueries += [_contains_any_query(expansions), result]
            expansions = {""}
        elif len(expansions) * len(result) > MAX_EXPANSIONS:
            subqueries.append(_contains_any_query(expansions))
            expansions = result
        else:
            expansions = {prefix + suffix for prefix in expansions for suffix in result}
    return (
        _all_of([*subqueries, _contains_any_query(expansions)])
        if subqueries
        else expansions
    )


def required_trigrams(pattern: str) -> Query:
    """Return a query that every matching text satisfies, or :data:`MATCH_ALL` if no trigram is required.

    Spark uses Java regex syntax. Patterns that Python parses differently or cannot parse, such as
    those with nested classes or Unicode case folding, also fall back to :data:`MATCH_ALL`.
    """
    if re.search(r"\[[^\]]*(\[|&&)|\(\?[a-zA-Z-]*[uUx]|\\[v0]", pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(_parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def build_index(docs: DataFrame, vocabulary: Iterable[str] | None = None) -> DataFrame:
    """Build the distinct postings ``(trigram, row_id, text_hash)`` of the lower-cased texts.

    With a vocabulary, only those posting lists are built, which is enough for a known set of rules.
    Without one, the index is complete and can be stored for use with future rules.
    """
    # Cast to binary so that substring takes constant time at any offset.
    encoded = docs.select(
        *row_key(), F.lower(text_or_empty()).cast("binary").alias("data")
    )
    starts = encoded.select(
        *ROW_KEY_COLUMNS,
        "data",
        F.explode(F.sequence(F.lit(1), F.greatest(F.length("data") - 2, F.lit(1))))
    )
    postings = starts.select(
        F.substring("data", F.col("col"), 3).cast("string").alias("trigram"),
        *ROW_KEY_COLUMNS
    )
    should_index = (
        F.is_valid_utf8("trigram")
        if vocabulary is None
        else F.col("trigram").isin(sorted(vocabulary))
    )
    return postings.filter(should_index).distinct()


def search_index(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Return the rows whose postings satisfy at least one query, with the ``names`` of the satisfied queries.

    Posting lists are intersected by grouping on the row key, so a very common trigram does not become a hot key.
    """
    vocabulary = set().union(*(query.trigrams() for query in queries.values()))
    postings = index.filter(F.col("trigram").isin(sorted(vocabulary)))
    row_trigrams = postings.groupBy(*ROW_KEY_COLUMNS).agg(
        F.collect_set("trigram").alias("present")
    )
    names = F.array_compact(
        F.array(
            *(
                F.when(query.holds(F.col("present")), name)
                for name, query in queries.items()
            )
        )
    )
    return row_trigrams.select(*ROW_KEY_COLUMNS, names.alias("names")).filter(
        F.size("names") > 0
    )
