"""Per-month statistics collected during a write: row count, checksum and frequent keys."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from creditloom.months import Months
from creditloom.operators.schema import quoted

# A key is reported if it has at least MIN_FREQUENT_ROWS rows in a month and ranks in the top MAX_FREQUENT_KEYS.
MIN_FREQUENT_ROWS = 300
MAX_FREQUENT_KEYS = 64

# Size of each month's frequent-items sketch. The count error is below 0.2% of the month's rows.
_MAX_TRACKED_KEYS = 1024

# Row hashes are summed as two signed 32-bit halves to avoid overflow.
_HASH_HALF_EXPRS = ("shiftright(_hash, 32)", "shiftright(shiftleft(_hash, 32), 32)")


@dataclass(frozen=True)
class MonthStats:
    """A month's row count, checksum (sum of row hashes) and estimated row count per frequent key."""

    rows: int = 0
    checksum: int = 0
    frequent_keys: dict[str | None, int] = field(default_factory=dict)


def _with_row_hash(rows: DataFrame) -> DataFrame:
    # Spark's hash functions skip nulls, so include null flags to detect a value moving to an adjacent null column.
    hash_args = ", ".join(
        f"{name}, isnull({name})" for name in map(quoted, sorted(rows.columns))
    )
    return rows.selectExpr("*", f"xxhash64({hash_args}) AS _hash")


def _build_month_stats(
    rows: int, high: int = 0, low: int = 0, top: Sequence[dict] = ()
) -> MonthStats:
    frequent_entries = (
        entry
        for entry in top
        if "item" in entry and entry["count"] >= MIN_FREQUENT_ROWS
    )
    key_counts = {
        entry["item"][1:] if entry["item"] else None: entry["count"]
        for entry in frequent_entries
    }
    return MonthStats(rows, (high << 32) + low, key_counts)


def compute_month_stats(rows: DataFrame, date_column: str) -> dict[date, MonthStats]:
    """Compute the row count and checksum per date in a single pass. The number of distinct dates must be bounded."""
    totals_df = (
        _with_row_hash(rows)
        .groupBy(date_column)
        .agg(F.count("*"), *(F.expr(f"sum({half})") for half in _HASH_HALF_EXPRS))
    )
    return {day: _build_month_stats(*metrics) for day, *metrics in totals_df.collect()}


class MonthObserver:
    """Collects per-month statistics while ``rows`` is written, including frequent values of an optional string ``key``."""

    def __init__(
        self,
        rows: DataFrame,
        date_column: str,
        months: Months,
        key: Column | None = None,
    ):
        def build_stats_expr(day: date) -> str:
            in_month = f"{date_column} = DATE'{day}'"
            high, low = (f"sum(if({in_month}, {half}, 0))" for half in _HASH_HALF_EXPRS)
            top_k_field = f", 'top', approx_top_k(if({in_month}, _key, NULL), {MAX_FREQUENT_KEYS + 1}, {_MAX_TRACKED_KEYS})"
            return f"named_struct('rows', count_if({in_month}), 'high', {high}, 'low', {low}{'' if key is None else top_k_field})"

        self._months = months
        self._observation = Observation()
        hashed_df = _with_row_hash(rows)
        if key is not None:
            # Null marks rows from other months, so encode null keys as an empty string and prefix all other keys.
            hashed_df = hashed_df.withColumn(
                "_key", F.coalesce(F.concat(F.lit("="), key), F.lit(""))
            )
        stats_expr = F.expr(
            f"to_json(array({', '.join(map(build_stats_expr, months))})) AS months"
        )
        self.rows = hashed_df.observe(self._observation, stats_expr).drop(
            "_hash", "_key"
        )

    def figures(self) -> dict[date, MonthStats]:
        """Return the statistics for each month. Only available after the rows have been written."""
        monthly_metrics = json.loads(self._observation.get["months"])
        return {
            day: _build_month_stats(**metrics)
            for day, metrics in zip(self._months, monthly_metrics, strict=True)
        }
