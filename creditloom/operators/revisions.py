"""Resolve the current version of each record. All results are independent of arrival order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.text import has_alphanumeric, normalize
from creditloom.operators.joins import bloom_anti_join
from creditloom.operators.schema import quoted
from creditloom.policy import DEFAULT_LABEL
from creditloom.schemas import LOANS

LOAN_MONTH_KEY = ("loan_id", "snapshot_date")
CORRECTION_ORDER = ("received_at", "correction_id")


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, plus any additional per-key aggregates.

    Uses an aggregation instead of a window function, so each task shuffles only one row per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    max_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner"),
        *aggregates
    )
    return max_df.select(*keys, "_winner.*", *max_df.columns[len(keys) + 1 :])


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the last correction received per loan and date, breaking ties by highest id. Soft deletes are retained."""
    return get_max_row_per_key(corrections, LOAN_MONTH_KEY, CORRECTION_ORDER)


def merge_corrections(history: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert corrections into a loan history, whose correction metadata is null for uncorrected rows.

    The latest correction, including any applied by earlier merges, replaces all rows with its key.
    """
    is_corrected = F.col("correction_id").isNotNull()
    latest_df = get_latest_corrections(
        history.filter(is_corrected).unionByName(corrections)
    )
    changed_keys_df = corrections.select(*LOAN_MONTH_KEY).distinct()
    unchanged_df = bloom_anti_join(
        history.filter(~is_corrected), changed_keys_df, LOAN_MONTH_KEY
    )
    return unchanged_df.unionByName(latest_df).select(history.columns)


def to_loan_history(loans_df: DataFrame) -> DataFrame:
    """Convert loan rows to the history schema, with no corrections applied."""
    return loans_df.selectExpr(
        "bigint(NULL) AS correction_id",
        "CAST(NULL AS timestamp_ntz) AS received_at",
        "false AS is_deleted",
        "*",
    )


def get_active_records(history: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the rows that are not soft-deleted, selecting the loan columns and ``extra_cols``."""
    return history.filter(~F.col("is_deleted")).select(*LOANS.schema.names, *extra_cols)


def apply_corrections(loans_df: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the active loan rows after applying the corrections."""
    return get_active_records(merge_corrections(to_loan_history(loans_df), corrections))


def count_row_changes(
    before_df: DataFrame, after_df: DataFrame, group_col: str
) -> DataFrame:
    """Count the rows added and removed per ``group_col`` value, comparing entire rows.

    Duplicates are counted individually and the comparison is null-safe. A column missing from one
    table is treated as null in that table.
    """
    positive_df = after_df.withColumn("_sign", F.lit(1))
    negative_df = before_df.withColumn("_sign", F.lit(-1))
    signed_df = positive_df.unionByName(negative_df, allowMissingColumns=True)
    net_df = signed_df.groupBy(*map(quoted, signed_df.drop("_sign").columns)).agg(
        F.sum("_sign").alias("_net")
    )
    return net_df.groupBy(group_col).agg(
        F.expr("sum(greatest(_net, 0)) AS rows_added"),
        F.expr("sum(greatest(-_net, 0)) AS rows_removed"),
    )


def to_loan_status(
    arrears_df: DataFrame, dpd_threshold: int = DEFAULT_LABEL.dpd
) -> DataFrame:
    """Convert each dated arrears record to a loan status based on that record alone."""
    return arrears_df.filter(F.col("snapshot_date").isNotNull()).select(
        "loan_id",
        F.col("snapshot_date").alias("last_snapshot_date"),
        F.col("dpd").alias("current_dpd"),
        F.col("balance").alias("current_balance"),
        F.col("dpd").alias("worst_dpd"),
        F.when(F.col("dpd") >= dpd_threshold, F.col("snapshot_date")).alias(
            "first_bad_date"
        ),
    )


def merge_loan_statuses(statuses_df: DataFrame) -> DataFrame:
    """Aggregate statuses to one row per loan.

    Current values are the maxima on the latest snapshot date. The worst DPD and first bad date cover all dates.
    """

    def latest_value(name: str) -> Column:
        return F.max(F.struct("last_snapshot_date", name))[name].alias(name)

    return statuses_df.groupBy("loan_id").agg(
        F.max("last_snapshot_date").alias("last_snapshot_date"),
        latest_value("current_dpd"),
        latest_value("current_balance"),
        F.max("worst_dpd").alias("worst_dpd"),
        F.min("first_bad_date").alias("first_bad_date"),
    )


def build_category_history(snapshots_df: DataFrame, column: str) -> DataFrame:
    """Build the SCD Type 2 history of a categorical column for each customer; ``valid_to`` is exclusive.

    Placeholder values are skipped, and the minimum value per date is kept. This deduplicates to one row
    per customer and date before any window function is applied.
    """
    daily_df = (
        snapshots_df.dropna(subset=["customer_id", "snapshot_date"])
        .filter(has_alphanumeric(F.col(column)))
        .groupBy(
            normalize("customer_id").alias("customer_id"),
            F.col("snapshot_date").alias("valid_from"),
        )
        .agg(F.min(normalize(column)).alias(column))
    )
    window = Window.partitionBy("customer_id").orderBy("valid_from")
    changes_df = daily_df.withColumns(
        {
            "changed": ~F.col(column).eqNullSafe(F.lag(column).over(window)),
            "dates_left": F.count("*").over(Window.partitionBy("customer_id"))
            - F.row_number().over(window)
            + 1,
        }
    ).filter("changed")
    valid_to = F.lead("valid_from").over(window)
    return changes_df.select(
        "customer_id",
        "valid_from",
        valid_to.alias("valid_to"),
        column,
        valid_to.isNull().alias("is_current"),
        (F.col("dates_left") - F.lead("dates_left", 1, 0).over(window)).alias(
            "snapshots"
        ),
    )
