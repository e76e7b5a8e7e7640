"""Strict parsers for raw text. Malformed values become null instead of raising an error."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quantifiers are possessive so that matching takes linear time and constant stack space on any input.
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DECIMAL_PARTS = r"\A[+-]?([0-9]*+)\.?([0-9]*+)[eE]?(.*)"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?:{_QUOTED_FIELD}|[^",]*+)'
_FILENAME_DATE = r"([0-9]{4}_[0-9]{2}_[0-9]{2})\.csv\z"

# Ordered from narrowest to widest; a column with mixed numeric types is promoted to the widest one.
INFERRED_TYPES = ("int", "bigint", "double", "date", "string")


def parse_decimal(text: Column, kind: str = "double") -> Column:
    """Parse an ASCII decimal with optional sign, fraction and exponent. ``NaN``, ``1f`` and ``0x1`` give null."""
    return F.when(text.rlike(_DECIMAL), text.try_cast(kind))


def parse_integer(text: Column, kind: str = "int") -> Column:
    """Parse a decimal as in :func:`parse_decimal` and truncate it toward zero; null if it overflows the integer type.

    The exponent and truncation are applied to the string, since a double would round ``2.99999999999999999`` to 3.
    """
    integer_part, fraction, exponent = (
        F.regexp_extract(text, _DECIMAL_PARTS, group) for group in (1, 2, 3)
    )
    digits = F.concat(integer_part, fraction)
    significant = F.ltrim(digits, F.lit("0"))
    shift = F.coalesce(exponent.try_cast("double"), F.lit(0.0))
    num_int_digits = (
        F.length(integer_part) - (F.length(digits) - F.length(significant)) + shift
    )
    sign = F.when(text.startswith("-"), "-").otherwise("")
    integer_text = F.concat(
        sign, F.rpad(significant, num_int_digits.try_cast("int"), F.lit("0"))
    )
    truncated = F.when((significant == "") | (num_int_digits <= 0), "0").when(
        num_int_digits <= 19, integer_text
    )
    return (
        F.when(text.rlike(_INTEGER), text)
        .when(text.rlike(_DECIMAL), truncated)
        .try_cast(kind)
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_date_with_format(text: Column, date_format: str | None) -> Column:
    """Parse a date that exactly matches a format of ``yyyy``, ``MM``, ``dd`` and separators; null if no format is given."""
    if date_format is None:
        return F.lit(None).cast("date")
    fields = ("yyyy", "MM", "dd")
    if any(date_format.count(field) != 1 for field in fields):
        raise ValueError(f"{date_format!r} must hold each of yyyy, MM and dd once")
    pattern = "".join(
        "[0-9]" if character in "yMd" else re.escape(character)
        for character in date_format
    )
    parts = (
        F.substring(text, date_format.index(field) + 1, len(field)) for field in fields
    )
    return F.when(
        text.rlike(rf"\A{pattern}\z"), parse_iso_date(F.concat_ws("-", *parts))
    )


def day_in_path(path: Column | str, pattern: str = _FILENAME_DATE) -> Column:
    """Extract a date from a path using the first group of ``pattern``; by default a trailing ``yyyy_MM_dd.csv``."""
    return parse_iso_date(F.translate(F.regexp_extract(path, pattern, 1), "_", "-"))


def infer_type_index(text: Column) -> Column:
    """Return the index of the first type in ``INFERRED_TYPES`` that can represent the untrimmed text; null for null."""
    is_integer = text.rlike(_INTEGER)
    return (
        F.when(
            is_integer & text.try_cast("int").isNotNull(), INFERRED_TYPES.index("int")
        )
        .when(
            is_integer & text.try_cast("bigint").isNotNull(),
            INFERRED_TYPES.index("bigint"),
        )
        .when(text.rlike(_DECIMAL), INFERRED_TYPES.index("double"))
        .when(parse_iso_date(text).isNotNull(), INFERRED_TYPES.index("date"))
        .when(text.isNotNull(), INFERRED_TYPES.index("string"))
    )


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes; null if any field has malformed quoting."""
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"),
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(rf"({_FIELD}),"), 1),
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from :func:`split_csv_line`. Empty fields, quoted or not, become null."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    value = F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
    return F.nullif(value, F.lit(""))
