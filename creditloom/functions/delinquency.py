"""Loan delinquency metrics derived from a single snapshot of due and overdue amounts."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of months and days in the 400-year Gregorian calendar cycle.
_CYCLE_MONTHS, _CYCLE_DAYS = 4_800, 146_097

# The arrears state is the number of missed installments, capped at this value.
MAX_ARREARS_STATE = 4

# Aging band labels, keyed by each band's minimum days past due.
AGING_BANDS = {90: "90+", 60: "60-89", 30: "30-59", 1: "1-29", 0: "0"}


def to_stored_amount(amount: Column) -> Column:
    """Cast an amount to its storage type, a 32-bit float, replacing null and NaN with 0."""
    zero = F.lit(0).cast("float")
    return F.coalesce(F.nanvl(amount.cast("float"), zero), zero)


def _clamp_to_int(value: Column) -> Column:
    """Cast a 64-bit integer to 32 bits, clamping out-of-range values to the nearest bound."""
    return F.when(
        value.isNotNull(), F.greatest(F.least(value, F.lit(2**31 - 1)), F.lit(-(2**31)))
    ).cast("int")


def installments_missed(overdue: Column, due: Column) -> Column:
    """Return the number of missed installments, rounded up: 0 if nothing is due, negative after overpayment."""
    return F.coalesce(
        _clamp_to_int(F.ceil(F.try_divide(overdue.cast("double"), due.cast("double")))),
        F.lit(0),
    )


def first_missed_date(snapshot_date: Column, missed_count: Column) -> Column:
    """Return the date ``missed_count`` months before the snapshot; null if none were missed or it precedes year 1."""
    months_since_year_one = (
        (F.year(snapshot_date) - date.min.year) * 12 + F.month(snapshot_date) - 1
    )
    return F.when(
        (missed_count > 0) & (missed_count <= months_since_year_one),
        F.add_months(snapshot_date, -missed_count),
    )


def days_past_due(
    snapshot_date: Column, missed_count: Column, overdue: Column
) -> Column:
    """Return the days since the first missed installment: 0 if not in arrears, null if in arrears with nothing due.

    Full 400-year calendar cycles are counted separately to avoid date overflow on very large counts.
    """
    remainder_days = F.datediff(
        snapshot_date, F.add_months(snapshot_date, -(missed_count % _CYCLE_MONTHS))
    )
    days = F.floor(missed_count / _CYCLE_MONTHS) * _CYCLE_DAYS + remainder_days
    return F.when(overdue > 0, F.when(missed_count > 0, _clamp_to_int(days))).otherwise(
        0
    )


def dpd_flag(dpd: Column, threshold: int | Column) -> Column:
    """Return 1 if days past due is at least ``threshold``, otherwise 0, including when it is null."""
    return F.when(dpd >= threshold, 1).otherwise(0)


def arrears_state(missed_count: Column, overdue: Column) -> Column:
    """Return the number of missed installments, clamped between 0 and ``MAX_ARREARS_STATE``."""
    return F.when(
        (overdue > 0) & (missed_count > 0),
        F.least(missed_count, F.lit(MAX_ARREARS_STATE)),
    ).otherwise(0)


def aging_band(dpd: Column) -> Column:
    """Map days past due to its label in ``AGING_BANDS``."""
    return F.coalesce(
        *(F.when(dpd >= min_dpd, label) for min_dpd, label in AGING_BANDS.items())
    )
