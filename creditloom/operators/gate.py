"""Data quality gate that validates each month of a table against a baseline of previously accepted months."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.months import Months
from creditloom.operators.schema import quoted


@dataclass(frozen=True)
class MonthProfile:
    """A month's row count and per-column null counts."""

    rows: int
    nulls: Mapping[str, int]


@dataclass(frozen=True)
class QualityResult:
    """A month's failed checks, in alphabetical order, and the row count of the baseline it was compared with."""

    failed_checks: list[str]
    baseline_rows: int


@dataclass(frozen=True)
class QualityGate:
    """Thresholds on how far a month may deviate from a baseline of the latest ``baseline_months`` accepted months.

    The row count may differ from the baseline mean by ``volume_factor`` in either direction, and a column's null
    rate may increase by ``null_rise``. Comparisons use exact arithmetic, so a value equal to a threshold passes.
    """

    baseline_months: int = 3
    volume_factor: Fraction = Fraction(2)
    null_rise: Fraction = Fraction(1, 4)

    def check(
        self, profile: MonthProfile | None, baseline: Sequence[MonthProfile]
    ) -> QualityResult:
        """Validate one month. Failures are ``empty`` (no rows), ``volume`` (row count) or a column name (null rate)."""
        baseline_rows = sum(p.rows for p in baseline)
        if profile is None or not baseline:
            return QualityResult(["empty"] if profile is None else [], baseline_rows)

        def null_rate_increase(name: str) -> Fraction:
            return Fraction(profile.nulls[name], profile.rows) - Fraction(
                sum(p.nulls[name] for p in baseline), baseline_rows
            )

        failed_checks = [
            name for name in profile.nulls if null_rate_increase(name) > self.null_rise
        ]
        volume_ratio = Fraction(profile.rows * len(baseline), baseline_rows)
        if max(volume_ratio, 1 / volume_ratio) > self.volume_factor:
            failed_checks.append("volume")
        return QualityResult(sorted(failed_checks), baseline_rows)

    def judge(
        self, profiles: Mapping[date, MonthProfile], months: Months
    ) -> dict[date, QualityResult]:
        """Validate ``months`` in date order. Passing months enter the baseline, as do profiled months not listed."""
        results, accepted_profiles = {}, []
        for month in sorted({*profiles, *months}):
            if month in months:
                results[month] = self.check(
                    profiles.get(month), accepted_profiles[::-1][: self.baseline_months]
                )
            if month not in months or not results[month].failed_checks:
                accepted_profiles.append(profiles[month])
        return results


def compute_monthly_profiles(df: DataFrame) -> dict[date, MonthProfile]:
    """Profile each snapshot date in one pass. Results are collected, so the number of dates must be bounded."""
    null_count_exprs = ", ".join(
        f"count_if({quoted(name)} IS NULL)" for name in df.columns
    )
    rows = (
        df.groupBy("snapshot_date")
        .agg(F.count("*"), F.expr(f"array({null_count_exprs})"))
        .collect()
    )
    return {
        month: MonthProfile(count, dict(zip(df.columns, nulls, strict=True)))
        for month, count, nulls in rows
    }
