"""Date expressions for monthly snapshots."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.months import Months


def _format_date_literals(dates: Months) -> str:
    return ", ".join(f"DATE'{day.isoformat()}'" for day in dates)


def is_in_dates(dates: Months, column: str = "snapshot_date") -> Column:
    """Match exactly these dates. The predicate is pushed down to file scans as a partition or row-group filter."""
    return (
        F.expr(f"`{column}` IN ({_format_date_literals(dates)})")
        if dates
        else F.lit(False)
    )


def date_array(dates: Months) -> Column:
    """Return the dates as an array literal."""
    return F.expr(f"CAST(array({_format_date_literals(dates)}) AS array<date>)")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential calendar month index, so that differences ignore the day of the month."""
    return F.year(date_col) * 12 + F.month(date_col)
