"""Lenient cleaning functions for manually entered text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.parsing import parse_decimal

# Patterns for numbers in dirty text, the components of "12 Years and 3 Months", and list delimiters.
# The lookbehinds don't change what matches. They prevent quadratic time on long runs of digits or spaces.
NUMBER_PATTERN = r"-?[0-9]+\.?[0-9]*"
YEARS_PATTERN = r"(?<![0-9])([0-9]+)\s+Years"
MONTHS_PATTERN = r"(?<![0-9])([0-9]+)\s+Months"
AND_PATTERN = r"(?<!\s)\s+and\s+"
COMMA_PATTERN = r"(?:(?<! ) +)?, *"

MISSING = "na"
UNKNOWN = "unknown"


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null, matching how they are read back from CSV."""
    return F.nullif(text, F.lit(""))


def normalize(text: Column | str) -> Column:
    """Lowercase the text and trim spaces, but not tabs. Customer ids are matched in this form."""
    return F.trim(F.lower(text))


def number_text(text: Column | str) -> Column:
    """Return the first numeric substring, or null if there is none."""
    return F.regexp_substr(text, F.lit(NUMBER_PATTERN))


def extract_number(text: Column | str) -> Column:
    """Extract the first number as a 32-bit float: ``__41_`` gives 41, but ``1,234`` gives only 1."""
    return number_text(text).try_cast("float")


def needed_repair(text: Column, match: Column) -> Column:
    """Return true if parsing the text directly as a number fails or differs from its :func:`number_text` match."""
    parsed = parse_decimal(F.btrim(text, F.lit(" \t\n\r\f\v")), "float")
    is_unchanged = (
        text.eqNullSafe(match) | (text == "") | (parsed == match.try_cast("float"))
    )
    return ~F.coalesce(is_unchanged, F.lit(False))


def duration_in_months(text: Column | str) -> Column:
    """``12 Years and 3 Months`` as 147. Null unless both parts are there, spelled exactly so."""
    years, months = (
        empty_to_null(F.regexp_extract(text, pattern, 1)).try_cast("double")
        for pattern in (YEARS_PATTERN, MONTHS_PATTERN)
    )
    return years * 12 + months


def has_alphanumeric(text: Column) -> Column:
    """Return true if the text contains an ASCII letter or digit, unlike placeholders such as ``____``."""
    return text.rlike("[A-Za-z0-9]")


def clean_category(text: Column) -> Column:
    """Normalize a category, mapping null and placeholders to ``na``."""
    return F.when(has_alphanumeric(text), normalize(text)).otherwise(MISSING)


def restrict_category(text: Column, allowed: Sequence[str]) -> Column:
    """Normalize a category, mapping values outside ``allowed`` to ``unknown``."""
    category = normalize(text)
    return F.when(category.isin(*allowed), category).otherwise(UNKNOWN)


def recode_unknown(category: Column, placeholders: Sequence[str] = ()) -> Column:
    """Replace null and the given placeholders with ``unknown``."""
    is_known = ~category.isin(*placeholders) if placeholders else category.isNotNull()
    return F.when(is_known, category).otherwise(UNKNOWN)


def split_enumeration(text: Column | str, ignored: Sequence[str] = ()) -> Column:
    """Split ``B, A, and B`` into ``[b, a]``: normalized, deduplicated items in first-seen order. Null stays null."""
    comma_delimited = F.regexp_replace(F.lower(text), AND_PATTERN, ",")
    return F.array_except(
        F.split(F.trim(comma_delimited), COMMA_PATTERN), F.lit(["", *ignored])
    )


def item_count(items: Column | str) -> Column:
    """Return the size of an array, or 0 for null."""
    return F.coalesce(F.array_size(items), F.lit(0))


def empty_if_null(items: Column | str) -> Column:
    """Replace a null string array with an empty array."""
    return F.coalesce(items, F.array().cast("array<string>"))
