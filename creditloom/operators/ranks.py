"""Exact order statistics for many columns at once, without sorting a whole column in a single task.

All functions take the long format ``(column_name, value)`` produced by :func:`schema.unpivot_columns`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.workspace import materialize

# The rank error of the quantile sketch is at most the row count divided by this value.
_SKETCH_ACCURACY = 2_000


def with_running_totals(counts_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add ``<measure>_through``, the inclusive cumulative sum ordered by value, and ``<measure>_total``.

    ``counts_df`` has one row per column name and value. It is range-partitioned; each partition is
    summed independently and then offset by the totals of the preceding partitions. Range boundaries are
    sampled, so the partitioned data is materialized to ensure both steps see the same partitioning.
    """
    partitioned_df = materialize(
        counts_df.repartitionByRange("column_name", "value").withColumn(
            "_range", F.spark_partition_id()
        )
    )
    column_window = Window.partitionBy("column_name")
    offset_window = column_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy("column_name", "_range")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            "column_name",
            "_range",
            *(
                F.coalesce(F.sum(name).over(offset_window), F.lit(0)).alias(
                    f"{name}_through"
                )
                for name in measures
            ),
            *(
                F.sum(name).over(column_window).alias(f"{name}_total")
                for name in measures
            ),
        )
    )
    partition_window = Window.partitionBy("column_name", "_range").orderBy("value")
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Safe to broadcast: the number of offsets is at most the number of shuffle partitions plus columns.
    return (
        partitioned_df.join(F.broadcast(offsets_df), ["column_name", "_range"])
        .withColumns(
            {
                f"{name}_through": F.col(f"{name}_through")
                + F.sum(name).over(running_window)
                for name in measures
            }
        )
        .drop("_range")
    )


def count_values(values_df: DataFrame) -> DataFrame:
    """Count the ``rows`` per column name and value, so that frequent values do not become hot keys."""
    return values_df.groupBy("column_name", "value").agg(F.count("*").alias("rows"))


def value_at_rank(rank: Column) -> Column:
    """Return an aggregate expression for the value at a 1-based rank, using the running totals of ``rows``."""
    return F.min(F.when(F.col("rows_through") >= rank, F.col("value")))


def interpolated_quantile(probability: float) -> Column:
    """Return an aggregate expression for a linearly interpolated quantile, using the running totals of ``rows``."""
    rank = (F.col("rows_total") - 1) * probability + 1
    lower = value_at_rank(F.floor(rank))
    upper = value_at_rank(F.ceil(rank))
    return lower + (upper - lower) * F.first(rank - F.floor(rank))


def approx_quantile_bounds(probabilities: Sequence[float]) -> Column:
    """Return an aggregate expression for approximate lower and upper bounds of each quantile.

    The bounds come from a quantile sketch and are guaranteed to enclose the quantile's rank.
    """
    bound_probs = [
        min(max(p + sign * 2 / _SKETCH_ACCURACY, 0.0), 1.0)
        for p in probabilities
        for sign in (-1, 1)
    ]
    return F.percentile_approx("value", bound_probs, _SKETCH_ACCURACY)


def count_values_near_quantiles(
    values_df: DataFrame, bounds_df: DataFrame, num_quantiles: int
) -> DataFrame:
    """Like :func:`count_values`, but exact only for values inside or adjacent to the quantile bounds.

    The ``brackets`` column of ``bounds_df`` holds ``num_quantiles`` intervals per column name. Values
    between two intervals are collapsed to their minimum and maximum, which keeps the shuffle small.
    """
    bucket_expr = " + ".join(
        f"int(brackets[{2 * i}] <= value) + int(brackets[{2 * i + 1}] < value)"
        for i in range(num_quantiles)
    )
    in_bounds = " OR ".join(
        f"value BETWEEN brackets[{2 * i}] AND brackets[{2 * i + 1}]"
        for i in range(num_quantiles)
    )
    buckets_df = (
        values_df.join(F.broadcast(bounds_df), "column_name")
        .groupBy(
            "column_name", F.expr(bucket_expr), F.expr(f"if({in_bounds}, value, NULL)")
        )
        .agg(
            F.count("*").alias("rows"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    endpoint_counts = "if(low = high, map(low, rows), map(low, rows - 1, high, 1L))"
    return buckets_df.selectExpr(
        "column_name", f"explode({endpoint_counts}) AS (value, rows)"
    )


def compute_quantile_cuts(values_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the quantile ``cuts`` for each column name that has non-null values.

    The cut points are the values at ranks ceil(k * n / num_bins) for 0 < k < ``num_bins``.
    """
    cumulative_df = with_running_totals(
        count_values(values_df.filter(F.col("value").isNotNull())), ["rows"]
    )
    cuts = (
        value_at_rank(F.expr(f"({k} * rows_total + {num_bins - 1}) DIV {num_bins}"))
        for k in range(1, num_bins)
    )
    return cumulative_df.groupBy("column_name").agg(F.array(*cuts).alias("cuts"))


def bin_by_cuts(num_bins: int = 10) -> Column:
    """Return the bin index: the number of ``cuts`` strictly below ``value``. Nulls go to the extra bin ``num_bins``."""
    cuts_below = " + ".join(
        f"int(cuts[{index}] < value)" for index in range(num_bins - 1)
    )
    return F.expr(f"if(value IS NULL, {num_bins}, {cuts_below})")
