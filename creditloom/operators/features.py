"""Transform silver data into model-ready features: outlier filtering, log transforms, ratios and category recoding."""

import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom import policy
from creditloom.functions import text
from creditloom.functions.numeric import ratio_or_zero, shifted_log
from creditloom.operators.schema import enforce_schema, numeric_columns, quoted
from creditloom.policy import Bound
from creditloom.schemas import SILVER_FEATURES_SCHEMA

log = logging.getLogger(__name__)


def is_within_bounds(*bounds: Bound) -> Column:
    """Return a predicate that is true if all bounds hold, false if any is violated, and otherwise null."""
    conditions = [
        f"{quoted(bound.column)} {comparison} {limit}"
        for bound in bounds
        for comparison, limit in (
            (">=", bound.at_least),
            ("<=", bound.at_most),
            ("<", bound.below),
        )
        if limit is not None
    ]
    return F.expr(" AND ".join(conditions) or "true")


def filter_outliers(
    df: DataFrame, bounds: Sequence[Bound] = policy.OUTLIER_BOUNDS
) -> DataFrame:
    """Keep the rows within all bounds. Nulls in bounded columns fail, so customers without financials are dropped."""
    return df.filter(is_within_bounds(*bounds))


def add_log_columns(
    df: DataFrame, columns: Sequence[str] = policy.LOG_COLUMNS
) -> DataFrame:
    """Add ``<column>_log`` = ln(1 + x), which is null unless x exceeds -1."""
    return df.withColumns({f"{name}_log": F.log1p(name) for name in columns})


def add_monthly_shifted_log(
    df: DataFrame, column: str = policy.SHIFTED_LOG_COLUMN
) -> DataFrame:
    """Add ``<column>_log``, shifted by the column's minimum for the same snapshot date.

    The minimums are one row per date, so they are broadcast; a window would put a whole month in one partition.
    """
    minimums_df = df.groupBy("snapshot_date").agg(F.min(column).alias("_minimum"))
    joined_df = df.join(F.broadcast(minimums_df), "snapshot_date", "left")
    return joined_df.select(
        *df.columns,
        shifted_log(F.col(column), F.col("_minimum")).alias(f"{column}_log"),
    )


def add_ratios(
    df: DataFrame, ratios: Mapping[str, tuple[str, str]] = policy.RATIOS
) -> DataFrame:
    """Add the ratio columns. A ratio is 0 unless its denominator is positive."""
    return df.withColumns(
        {
            name: ratio_or_zero(F.col(num), F.col(denom))
            for name, (num, denom) in ratios.items()
        }
    )


def recode_categories(
    df: DataFrame, employed: str = policy.EMPLOYED_OCCUPATION
) -> DataFrame:
    """Recode missing categories as ``unknown``, replace null arrays with empty ones and add ``is_employed``.

    Columns not present in ``df`` are skipped.
    """
    placeholders = {**policy.CATEGORY_PLACEHOLDERS, "payment_behaviour": ()}
    columns = set(df.columns)
    recoded = {
        name: text.recode_unknown(F.col(name), placeholders[name])
        for name in placeholders
        if name in columns
    }
    if "loan_types" in columns:
        recoded["loan_types"] = text.empty_if_null("loan_types")
    if "occupation" in columns:
        recoded["is_employed"] = F.when(F.col("occupation") == employed, 1).otherwise(0)
    return df.withColumns(recoded)


def drop_collinear(
    df: DataFrame, columns: Sequence[str] = policy.COLLINEAR_COLUMNS
) -> DataFrame:
    """Drop the columns made redundant by their log and ratio features."""
    return df.drop(*columns)


def to_gold_features(
    silver_df: DataFrame,
    bounds: Sequence[Bound] = policy.OUTLIER_BOUNDS,
    employed: str = policy.EMPLOYED_OCCUPATION,
) -> DataFrame:
    """Build the feature store rows. Each month is computed independently. ``silver_df`` is scanned twice."""
    inliers_df = filter_outliers(
        enforce_schema(silver_df, SILVER_FEATURES_SCHEMA, skip_missing=True), bounds
    )
    return recode_categories(
        drop_collinear(
            add_ratios(add_monthly_shifted_log(add_log_columns(inliers_df)))
        ),
        employed,
    )


def get_required_silver_columns(gold_columns: Collection[str]) -> list[str]:
    """Return the silver columns that :func:`to_gold_features` needs to compute ``gold_columns``."""
    # The bounded columns drive the outlier filter and include the inputs of all log and ratio features.
    required = {*gold_columns, *(bound.column for bound in policy.OUTLIER_BOUNDS)}
    if "is_employed" in required:
        required.add("occupation")
    return [name for name in SILVER_FEATURES_SCHEMA.names if name in required]


def to_analysis_features(
    silver_df: DataFrame, bounds: Sequence[Bound] = policy.OUTLIER_BOUNDS
) -> DataFrame:
    """Build the numeric table used for profiling: silver data with outliers removed and log columns added.

    Unlike in the feature store, the balance is shifted by its global minimum across all months. The aggregation
    that computes it runs eagerly and also logs the row counts before and after outlier filtering.
    """
    column = policy.SHIFTED_LOG_COLUMN
    in_bounds = is_within_bounds(*bounds)
    row_count, inlier_count, minimum = silver_df.agg(
        F.count("*"), F.count_if(in_bounds), F.min(F.when(in_bounds, F.col(column)))
    ).first()
    log.info(
        "%d silver rows, %d of them within the outlier bounds", row_count, inlier_count
    )
    key_columns = [
        name for name in ("customer_id", "snapshot_date") if name in silver_df.columns
    ]
    inliers_df = silver_df.filter(in_bounds).select(
        *key_columns, *numeric_columns(silver_df.schema)
    )
    return add_log_columns(inliers_df).withColumn(
        f"{column}_log", shifted_log(F.col(column), minimum)
    )
