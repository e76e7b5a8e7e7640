"""Arithmetic with defined answers for missing values, infinities and zero denominators."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")


def double_array(values: Iterable[float]) -> Column:
    """An array literal of exactly these 64-bit numbers."""
    items = ", ".join(f"'{float(value)!r}'" for value in values)
    return F.expr(f"CAST(array({items}) AS array<double>)")


def nan_to_null(value: Column) -> Column:
    """NaN as null, so that it compares as unknown rather than as the greatest number."""
    return F.when(~F.isnan(value), value)


def is_finite(value: Column) -> Column:
    """False for NaN and the infinities, null for null."""
    return F.abs(value) < INFINITY


def finite_or_null(value: Column) -> Column:
    """The value if it is finite, else null."""
    return F.when(is_finite(value), value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """The 64-bit quotient if the denominator is positive, else 0. A null numerator gives null."""
    return F.when(
        denominator > 0, F.try_divide(numerator.cast("double"), denominator)
    ).otherwise(0.0)


def shifted_log(value: Column, minimum: Column | float | None) -> Column:
    """ln(value - minimum + 2) in 64 bits, which is ln 2 at the minimum."""
    return F.log(value.cast("double") - minimum + 2)


def to_cents(amount: Column) -> Column:
    """An amount in whole cents, halves rounded away from zero. The amount must fit a 64-bit count."""
    scaled = amount * 100
    whole = scaled.cast("long")
    return whole + ((scaled - whole) * 2).cast("long")
