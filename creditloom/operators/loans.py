"""Label pipeline transformations: cast loan records, then derive delinquency and default labels. No step shuffles."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions import delinquency
from creditloom.functions.numeric import nan_to_null
from creditloom.functions.text import empty_to_null
from creditloom.operators.schema import enforce_schema, numeric_columns
from creditloom.policy import DEFAULT_LABEL, MATURITY_CUTOFF, LabelDefinition
from creditloom.schemas import (
    GOLD_LABELS_SCHEMA,
    LOAN_AMOUNT_COLUMNS,
    SILVER_LOANS_SCHEMA,
    TYPED_LOANS_SCHEMA,
)


def fill_numeric_zero(df: DataFrame) -> DataFrame:
    """Replace null and NaN with 0 in every numeric column."""
    return df.fillna(0, numeric_columns(df.schema))


def nan_amounts_to_null(loans_df: DataFrame) -> DataFrame:
    """Replace NaN with null in the loan amount columns."""
    return loans_df.withColumns(
        {name: nan_to_null(F.col(name)) for name in LOAN_AMOUNT_COLUMNS}
    )


def to_silver_loans(loans_df: DataFrame) -> DataFrame:
    """Cast string or typed loan rows to the loan schema and derive month on book, missed installments and days past due.

    Missing numeric values are filled with 0, so a row without an installment number gets month on book 0.
    Columns outside the loan schema are passed through.
    """
    snapshot_date = F.col("snapshot_date")
    overdue = F.col("overdue_amt")
    missed = F.col("installments_missed")
    typed_df = fill_numeric_zero(enforce_schema(loans_df, TYPED_LOANS_SCHEMA))
    with_missed_df = typed_df.withColumns(
        {
            "loan_id": empty_to_null("loan_id"),
            "customer_id": empty_to_null("customer_id"),
            "mob": F.col("installment_num"),
            "installments_missed": delinquency.installments_missed(
                overdue, F.col("due_amt")
            ),
        }
    )
    with_dpd_df = with_missed_df.withColumns(
        {
            "first_missed_date": delinquency.first_missed_date(snapshot_date, missed),
            "dpd": delinquency.days_past_due(snapshot_date, missed, overdue),
        }
    )
    return enforce_schema(with_dpd_df, SILVER_LOANS_SCHEMA)


def with_arrears(loans_df: DataFrame) -> DataFrame:
    """Add ``dpd`` and the arrears ``state`` to typed loan rows, for tracking loans over time.

    Amounts are normalized as in silver, and ``dpd`` is 0 where silver has null. Unlike in silver, a missing
    installment number stays null, and rows without a loan id are dropped because they belong to no loan.
    """
    overdue = F.col("overdue_amt")
    missed = F.col("installments_missed")
    normalized_df = loans_df.filter(F.col("loan_id").isNotNull()).withColumns(
        {
            name: delinquency.to_stored_amount(F.col(name))
            for name in ("due_amt", "overdue_amt", "balance")
        }
    )
    with_missed_df = normalized_df.withColumn(
        "installments_missed",
        delinquency.installments_missed(overdue, F.col("due_amt")),
    )
    return with_missed_df.withColumns(
        {
            "dpd": F.coalesce(
                delinquency.days_past_due(F.col("snapshot_date"), missed, overdue),
                F.lit(0),
            ),
            "state": delinquency.arrears_state(missed, overdue),
        }
    )


def filter_by_month_on_book(silver_loans_df: DataFrame, mob: int) -> DataFrame:
    """Return the records at exactly ``mob`` months on book."""
    return silver_loans_df.filter(F.col("mob") == mob)


def filter_matured_loans(
    loans_df: DataFrame, cutoff: date = MATURITY_CUTOFF
) -> DataFrame:
    """Return the records of loans that started before ``cutoff``."""
    return loans_df.filter(F.col("loan_start_date") < cutoff)


def to_labels(
    silver_loans_df: DataFrame, definition: LabelDefinition = DEFAULT_LABEL
) -> DataFrame:
    """Return one label per record at the definition's month on book. Arrears cured before then are ignored."""
    labeled_df = filter_by_month_on_book(silver_loans_df, definition.mob).withColumns(
        {
            "label": delinquency.dpd_flag(F.col("dpd"), definition.dpd),
            "label_def": F.lit(definition.name),
        }
    )
    return labeled_df.select(GOLD_LABELS_SCHEMA.names)
