"""Feature screening metrics: discriminatory power between good and bad loans, and stability over time.

An ``outcomes_df`` holds feature rows with the counts of ``good`` and ``bad`` loans that each row represents.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.operators import ranks
from creditloom.operators.reports import fill_missing_combinations
from creditloom.operators.schema import unpivot_columns
from creditloom.workspace import materialize

# Additive smoothing for bin counts, to avoid log(0) on empty bins.
SMOOTHING = 0.5


def to_outcome_counts(df: DataFrame) -> DataFrame:
    """Derive ``good`` and ``bad`` counts from a 0/1 ``label``. Input that already has both is returned unchanged."""
    if {"good", "bad"} <= set(df.columns):
        return df
    return df.withColumns({"good": 1 - F.col("label"), "bad": F.col("label")})


def _outcome_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("good", "bad")]


def count_outcomes_by_value(
    outcomes_df: DataFrame, features: Sequence[str], dtype: str = "double"
) -> DataFrame:
    """Count the good and bad loans per ``column_name`` and ``value``, including null values."""
    return (
        unpivot_columns(outcomes_df, features, dtype, keep=["good", "bad"])
        .groupBy("column_name", "value")
        .agg(*_outcome_sums())
    )


def compute_auc_ks(outcomes_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's exact ROC AUC and Kolmogorov-Smirnov (KS) statistic over its non-null rows."""
    return fill_missing_combinations(
        compute_auc_ks_from_counts(count_outcomes_by_value(outcomes_df, features)),
        feature=features,
    )


def compute_auc_ks_from_counts(counts_df: DataFrame) -> DataFrame:
    """Like :func:`compute_auc_ks`, but from ``good`` and ``bad`` loan counts per ``column_name`` and ``value``."""
    cumulative_df = ranks.with_running_totals(
        counts_df.filter("value IS NOT NULL"), ["good", "bad"]
    )
    good_cdf, bad_cdf = (
        F.try_divide(f"{outcome}_through", f"{outcome}_total")
        for outcome in ("good", "bad")
    )
    good_ranked_below = F.col("good_through") - F.col("good") / 2
    return cumulative_df.groupBy(F.col("column_name").alias("feature")).agg(
        F.sum("bad").alias("bad_rows"),
        F.sum("good").alias("good_rows"),
        F.try_divide(
            F.sum(F.col("bad") * good_ranked_below),
            F.sum("bad").cast("double") * F.sum("good"),
        ).alias("auc"),
        F.max(F.abs(bad_cdf - good_cdf)).alias("ks"),
    )


def compute_quantile_bins(
    outcomes_df: DataFrame, features: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Count the good and bad rows per feature and approximately equal-frequency bin.

    Tied values share a bin, and nulls go to bin ``num_bins``. Each value's bin is derived from the number
    of rows below it, so the table is scanned only once.
    """
    is_not_null = F.col("value").isNotNull()
    counts_df = count_outcomes_by_value(outcomes_df, features).withColumn(
        "known", F.expr("if(value IS NULL, 0, good + bad)")
    )
    bin_index = F.when(
        is_not_null, F.expr(f"({num_bins} * (known_through - known)) DIV known_total")
    ).otherwise(num_bins)
    return (
        ranks.with_running_totals(counts_df, ["known"])
        .groupBy(
            F.col("column_name").alias("feature"), bin_index.cast("int").alias("bin")
        )
        .agg(
            F.max("value").alias("upper_value"),
            F.sum("good").alias("good_rows"),
            F.sum("bad").alias("bad_rows"),
        )
    )


def with_weight_of_evidence(bins_df: DataFrame) -> DataFrame:
    """Add per-bin ``woe`` and per-feature ``information_value``. Both are null if a feature lacks good or bad rows."""
    window = Window.partitionBy("feature")
    good_share, bad_share = (
        F.try_divide(F.col(name) + SMOOTHING, F.sum(name).over(window))
        for name in ("good_rows", "bad_rows")
    )
    woe_df = bins_df.withColumns(
        {"woe": F.log(good_share / bad_share), "gap": good_share - bad_share}
    )
    return woe_df.withColumn(
        "information_value", F.sum(F.col("gap") * F.col("woe")).over(window)
    ).drop("gap")


def compute_psi(
    df: DataFrame, features: Sequence[str], baseline_before: date, num_bins: int = 10
) -> DataFrame:
    """Compute the population stability index (PSI) per feature for each month on or after ``baseline_before``.

    Bins are the quantiles of the earlier (baseline) rows, plus one bin for nulls. ``df`` is scanned twice.
    """
    is_baseline = F.col("snapshot_date") < baseline_before
    cuts_df = ranks.compute_quantile_cuts(
        unpivot_columns(df.filter(is_baseline), features, "double"), num_bins
    )
    counts_df = (
        unpivot_columns(df, features, "double", keep=["snapshot_date"])
        .join(F.broadcast(cuts_df), "column_name", "left")
        .groupBy(
            F.col("column_name").alias("feature"),
            F.when(~is_baseline, F.col("snapshot_date")).alias("snapshot_date"),
            F.col("cuts").isNotNull().alias("has_cuts"),
            ranks.bin_by_cuts(num_bins).alias("bin"),
        )
        .count()
    )
    bin_counts = [f"sum(if(bin = {index}, count, 0))" for index in range(num_bins + 1)]
    shares = (
        f"({count} + {SMOOTHING}D) / (sum(count) + {SMOOTHING * len(bin_counts)}D)"
        for count in bin_counts
    )
    distributions_df = counts_df.groupBy("feature", "snapshot_date", "has_cuts").agg(
        F.sum("count").alias("row_count"),
        F.expr(f"array({', '.join(shares)})").alias("shares"),
    )
    baseline = F.max(F.when(F.col("snapshot_date").isNull(), F.col("shares"))).over(
        Window.partitionBy("feature")
    )
    terms = F.zip_with(
        "shares",
        "baseline",
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    psi = F.when(
        F.col("has_cuts"), F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
    )
    return (
        distributions_df.withColumn("baseline", baseline)
        .filter(F.col("snapshot_date").isNotNull())
        .select("feature", "snapshot_date", "row_count", psi.alias("psi"))
    )


def compute_segment_bad_rates(
    outcomes_df: DataFrame, segment_cols: Sequence[str]
) -> DataFrame:
    """Compute the loan count, distinct customers and bad rate per segment combination, including all subtotals."""
    cube_df = outcomes_df.cube(*segment_cols).agg(
        F.sum(F.col("good") + F.col("bad")).alias("row_count"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("bad").alias("bad_rows"),
    )
    return cube_df.withColumn("bad_rate", F.col("bad_rows") / F.col("row_count"))


def compute_item_bad_rates(
    outcomes_df: DataFrame, items_col: str = "loan_types"
) -> DataFrame:
    """Compute the bad rate and lift for each item and each co-occurring item pair in the ``items_col`` array.

    Rows are pre-aggregated by itemset, so pairs are generated once per distinct itemset and only from
    the items it contains.
    """
    itemsets_df = materialize(
        outcomes_df.groupBy(F.array_sort(items_col).alias("items")).agg(
            *_outcome_sums()
        )
    )
    loan_count = F.sum(F.col("good") + F.col("bad"))
    bad_count = F.sum("bad")
    overall_rate = F.lit(
        itemsets_df.select(F.try_divide(bad_count, loan_count)).first()[0]
    ).cast("double")
    exploded_df = itemsets_df.select(
        "*", F.posexplode("items").alias("position", "type_a")
    )
    items_suffix = F.slice("items", F.col("position") + 1, F.array_size("items"))
    return (
        exploded_df.select(
            "type_a", F.explode(items_suffix).alias("type_b"), "good", "bad"
        )
        .groupBy("type_a", "type_b")
        .agg(
            loan_count.alias("row_count"),
            bad_count.alias("bad_rows"),
            (bad_count / loan_count).alias("bad_rate"),
            F.try_divide(bad_count / loan_count, overall_rate).alias("lift"),
        )
    )
