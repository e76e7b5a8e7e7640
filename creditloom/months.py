"""Helpers for snapshot date parameters. Jobs filter on a tuple of dates rather than looping over it."""

from collections.abc import Sequence
from datetime import date, datetime

Months = Sequence[date]


def parse_date(value: str | date) -> date:
    """Convert a date, datetime or ``YYYY-MM-DD`` string to a date, raising ``ValueError`` for other strings."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return datetime.strptime(value, "%Y-%m-%d").date()


def month_starts(start: str | date, end: str | date) -> tuple[date, ...]:
    """Return the first day of each month from ``start`` to ``end`` inclusive; empty if ``end`` is in an earlier month."""
    first, last = (
        day.year * 12 + day.month - 1 for day in map(parse_date, (start, end))
    )
    return tuple(
        date(index // 12, index % 12 + 1, 1) for index in range(first, last + 1)
    )
