"""Data quality checks for errors in the loan extract that the label pipeline would otherwise silently ignore."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.dates import date_array, month_index, month_start, is_in_dates
from creditloom.functions.numeric import nan_to_null, to_cents
from creditloom.months import Months
from creditloom.schemas import LOAN_AMOUNT_COLUMNS

VALID = "valid"

# Larger amounts are data entry errors, and doubles can't reliably represent them to the cent.
MAX_RECONCILED_AMOUNT = 1e12


def with_rule_violations(loans_df: DataFrame) -> DataFrame:
    """Add ``broken_rules``, the names of the rules each row violates. A rule that evaluates to null is not violated."""
    amounts = {name: nan_to_null(F.col(name)) for name in LOAN_AMOUNT_COLUMNS}
    required_values = [
        *map(F.col, ("loan_start_date", "tenure", "installment_num")),
        *amounts.values(),
    ]
    months_on_book = month_index("snapshot_date") - month_index("loan_start_date")
    rules = {
        "missing_key": F.greatest(
            *map(F.isnull, ("loan_id", "customer_id", "snapshot_date"))
        ),
        "missing_value": F.greatest(*map(F.isnull, required_values)),
        "off_month_start": F.dayofmonth("snapshot_date") != 1,
        "overdue_without_due": (amounts["overdue_amt"] > 0) & (amounts["due_amt"] == 0),
        "negative_amount": F.least(*amounts.values()) < 0,
        "installment_mismatch": F.col("installment_num") != months_on_book,
    }
    violations = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return loans_df.withColumn(
        "broken_rules", F.array_except(violations, F.array(F.lit(None).cast("string")))
    )


def count_rule_violations(checked_df: DataFrame) -> DataFrame:
    """Count rows per calendar month and rule. A row counts under every rule it violates, or as ``valid`` if none."""
    return (
        checked_df.select(
            month_start("snapshot_date").alias("report_month"),
            F.explode_outer("broken_rules").alias("rule"),
        )
        .fillna({"rule": VALID})
        .groupBy("report_month", "rule")
        .agg(F.count("*").alias("row_count"))
    )


def find_schedule_gaps(loans_df: DataFrame, months: Months) -> DataFrame:
    """Find the records in ``months`` that are expected from a loan's start date and tenure but are missing.

    A gap is trailing if the loan has no later record at all, as after an early payoff or write-off.
    """
    schedules_df = (
        loans_df.filter(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(
            month_index(F.min("loan_start_date")).alias("start"),
            F.max("tenure").alias("tenure"),
            F.max("snapshot_date").alias("last_report"),
            F.collect_set(F.when(is_in_dates(months), F.col("snapshot_date"))).alias(
                "reported"
            ),
        )
    )
    missing_df = schedules_df.withColumn(
        "snapshot_date", F.explode(F.array_except(date_array(months), "reported"))
    )
    installment = month_index("snapshot_date") - F.col("start")
    return missing_df.filter(installment.between(0, F.col("tenure"))).select(
        "loan_id",
        "snapshot_date",
        installment.alias("installment_num"),
        F.coalesce(F.col("last_report") <= F.col("snapshot_date"), F.lit(True)).alias(
            "is_trailing"
        ),
    )


def reconcile_balances(loans_df: DataFrame) -> DataFrame:
    """Return the loan months whose balance or overdue amount, in cents, doesn't reconcile with the previous month.

    A month is compared only if neither it nor the previous month has duplicate rows with conflicting amounts.
    """
    amount_columns = ("due_amt", "paid_amt", "overdue_amt", "balance")
    has_valid_amounts = (
        F.greatest(
            *(F.coalesce(F.abs(name), F.lit(float("inf"))) for name in amount_columns)
        )
        <= MAX_RECONCILED_AMOUNT
    )
    cents_df = loans_df.filter(
        F.col("loan_id").isNotNull() & has_valid_amounts
    ).withColumns({name: to_cents(F.col(name)) for name in amount_columns})
    is_consistent = F.least(*(F.min(name) == F.max(name) for name in amount_columns))
    consistent_df = (
        cents_df.groupBy("loan_id", "snapshot_date")
        .agg(
            is_consistent.alias("agreed"),
            *(F.min(name).alias(name) for name in amount_columns)
        )
        .filter("agreed")
    )
    loan_window = Window.partitionBy("loan_id").orderBy("snapshot_date")
    due, paid, overdue, balance = map(F.col, amount_columns)
    discrepancies_df = consistent_df.select(
        "loan_id",
        "snapshot_date",
        (balance - (F.lag(balance).over(loan_window) - paid)).alias(
            "balance_gap_cents"
        ),
        (overdue - (F.lag(overdue).over(loan_window) + due - paid)).alias(
            "overdue_gap_cents"
        ),
        (
            F.lag("snapshot_date").over(loan_window)
            == F.add_months("snapshot_date", -1)
        ).alias("adjacent"),
    )
    return discrepancies_df.filter(
        "adjacent AND (balance_gap_cents != 0 OR overdue_gap_cents != 0)"
    ).drop("adjacent")
