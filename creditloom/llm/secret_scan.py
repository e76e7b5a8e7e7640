"""Finding credentials in texts with regular expressions behind a trigram index. All of it runs in the JVM."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm import trigrams
from creditloom.llm.corpus import (
    ROW_KEY_COLUMNS,
    select_keyed_texts,
    materialize_table,
    row_key,
)


@dataclass(frozen=True)
class Rule:
    """A kind of secret: the leftmost non-overlapping matches whose ``group`` has ``min_length`` characters.

    The pattern must not match the empty string. A match that is too short is dropped, not retried.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


# Generic forms: a value assigned to a telling name, an access key id, a long hexadecimal string.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Published formats of keys and tokens.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule(
        "web_token",
        r"(?<!\w)eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    Rule("bearer", r"(?<!\w)Bearer [A-Za-z0-9._~+/-]{20,}"),
    Rule("github", r"(?<!\w)gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"(?<!\w)[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"(?<!\w)AIza[A-Za-z0-9_-]{35}"),
    Rule("url_password", r"://[^\s/:@]{1,64}:[^\s/:@]{6,128}@"),
)

RULES = BASE_RULES + FORMAT_RULES


def _split_at_matches(rule: Rule) -> Column:
    """Each match of a rule in ``text``, with the text since the previous match and the group to measure."""
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.split("text", rule.pattern, -1).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, rule.group).alias("measured"),
    )
    return F.when(F.col("text").rlike(rule.pattern), pieces)


def _find_rule_matches(
    texts: DataFrame, rules: Sequence[tuple[int, Rule, Column]]
) -> DataFrame:
    """The matches of each numbered rule in the texts where its condition holds, as lengths."""
    tried = (
        F.struct(
            F.lit(number).alias("rule"),
            F.lit(rule.min_length).alias("min_length"),
            F.when(applies, _split_at_matches(rule)).alias("pieces"),
        )
        for number, rule, applies in rules
    )
    per_rule = texts.select(*ROW_KEY_COLUMNS, F.inline(F.array(*tried)))
    pieces = per_rule.select(
        *ROW_KEY_COLUMNS,
        "rule",
        "min_length",
        F.posexplode("pieces").alias("ordinal", "piece"),
    )
    return pieces.filter(F.col("piece.match").isNotNull()).select(
        *ROW_KEY_COLUMNS,
        "rule",
        "ordinal",
        F.length("piece.gap").alias("gap"),
        F.length("piece.match").alias("length"),
        (F.length("piece.measured") >= F.col("min_length")).alias("long_enough"),
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``(kind, start, end)`` in code points with the end excluded.

    Spans are ordered by start, then as the rules are. Those of different kinds may overlap. A rule
    with mandatory trigrams is run only on the texts that the index names for it, and any other on all
    texts. ``index`` is a stored :func:`trigrams.build_index` of the same documents; by default the
    posting lists that the rules need are built here. A null or empty text has no spans, and a long one is
    searched whole. Each row, repeated or without an id, gets its text's spans; other columns are ignored.
    """
    if not rules:
        raise ValueError("At least one rule is needed")
    queries = {
        str(number): trigrams.required_trigrams(rule.pattern)
        for number, rule in enumerate(rules)
    }
    indexed = {
        name: query for name, query in queries.items() if query != trigrams.MATCH_ALL
    }
    texts, found = select_keyed_texts(docs), []

    if unindexed := [
        (number, rule, F.lit(True))
        for number, rule in enumerate(rules)
        if str(number) not in indexed
    ]:
        found.append(_find_rule_matches(texts, unindexed))
    if indexed:
        if index is None:
            index = trigrams.build_index(
                docs, set().union(*(query.trigrams() for query in indexed.values()))
            )
        # As a table their size is known, so few candidates are broadcast and many are shuffled.
        candidates = materialize_table(trigrams.search_index(index, indexed))
        named = [
            (int(name), rules[int(name)], F.array_contains("names", name))
            for name in indexed
        ]
        found.append(_find_rule_matches(texts.join(candidates, ROW_KEY_COLUMNS), named))

    matches = reduce(DataFrame.union, found).distinct()
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy(*ROW_KEY_COLUMNS, "rule").orderBy("ordinal")
    )
    placed = matches.withColumn("end", end).filter("long_enough")
    span = F.struct((F.col("end") - F.col("length")).alias("start"), "rule", "end")
    per_row = placed.groupBy(*ROW_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )

    kinds = F.lit([rule.kind for rule in rules])
    spans = F.transform(
        "spans",
        lambda at: F.struct(
            kinds[at.rule].alias("kind"), at.start.alias("start"), at.end.alias("end")
        ),
    )
    rows = docs.select("doc_id", *row_key()).join(per_row, ROW_KEY_COLUMNS, "left")
    return rows.select("doc_id", F.coalesce(spans, F.array()).alias("spans"))
