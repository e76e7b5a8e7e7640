"""Loan reports for label definition analysis and portfolio monitoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from creditloom.months import Months
from creditloom.operators import label_analysis, portfolio
from creditloom.plans import inputs
from creditloom.plans.inputs import DataInput
from creditloom.policy import (
    DEFAULT_LABEL,
    FINAL_INSTALLMENT,
    REPORTING_MONTHS,
    LabelDefinition,
)
from creditloom.schemas import LOANS
from creditloom.sources.monthly_store import MonthlyStore
from creditloom.workspace import resolve_output_path


def bad_rate_by_mob(
    spark: SparkSession,
    data: DataInput,
    months: Months = REPORTING_MONTHS,
    definition: LabelDefinition = DEFAULT_LABEL,
) -> DataFrame:
    """Compute the bad rate of matured loans by month on book. The best label month is where this curve plateaus."""
    return label_analysis.compute_bad_rate_curve(
        inputs.silver_loans(spark, data, months), definition.dpd
    )


def final_installment_outcomes(
    spark: SparkSession,
    data: DataInput,
    months: Months = REPORTING_MONTHS,
    definition: LabelDefinition = DEFAULT_LABEL,
) -> DataFrame:
    """Return matured loans at their final (tenth) installment, with days past due and a bad flag."""
    return label_analysis.get_final_outcomes(
        inputs.silver_loans(spark, data, months), definition.dpd
    )


def label_definition_grid(
    spark: SparkSession,
    data: DataInput,
    months: Months = REPORTING_MONTHS,
    thresholds: Sequence[int] = (1, 30, 60, 90),
    mobs: Sequence[int] = range(1, FINAL_INSTALLMENT + 1),
) -> DataFrame:
    """Compute the label count and bad rate for each candidate label definition."""
    return label_analysis.evaluate_label_definitions(
        inputs.silver_loans(spark, data, months), thresholds, mobs
    )


def ever_bad_labels(
    spark: SparkSession,
    data: DataInput,
    months: Months = REPORTING_MONTHS,
    definition: LabelDefinition = DEFAULT_LABEL,
    output: str | None = None,
) -> DataFrame:
    """Write and return ever-bad labels, partitioned by month. Arrears cured before the label month also count."""
    labels_df = label_analysis.compute_ever_bad_labels(
        inputs.load_arrears(spark, data, months), definition
    )
    store = MonthlyStore(
        spark,
        resolve_output_path(spark, "ever_bad_labels", output),
        labels_df.schema.toNullable(),
    )
    store.replace(labels_df.hint("rebalance", "snapshot_date"), months)
    return store.read(months)


def early_label_vs_final_outcome(
    spark: SparkSession,
    data: DataInput,
    months: Months = REPORTING_MONTHS,
    definition: LabelDefinition = DEFAULT_LABEL,
) -> DataFrame:
    """Compute the precision and recall of the label at each early month on book against the final outcome."""
    return label_analysis.compute_early_label_agreement(
        inputs.load_arrears(spark, data, months), definition.dpd
    )


def vintage_curves(
    spark: SparkSession,
    data: DataInput,
    months: Months = REPORTING_MONTHS,
    definition: LabelDefinition = DEFAULT_LABEL,
) -> DataFrame:
    """Compute the cumulative bad rate by origination month and month on book."""
    return label_analysis.compute_vintage_bad_rates(
        inputs.load_arrears(spark, data, months), definition.dpd
    )


def default_survival_curve(
    spark: SparkSession,
    data: DataInput,
    months: Months = REPORTING_MONTHS,
    definition: LabelDefinition = DEFAULT_LABEL,
) -> DataFrame:
    """Estimate the cumulative default rate by month on book, including loans that are still open (right-censored)."""
    return label_analysis.estimate_survival_curve(
        inputs.load_arrears(spark, data, months), definition.dpd
    )


def roll_rates(
    spark: SparkSession, data: DataInput, months: Months = REPORTING_MONTHS
) -> DataFrame:
    """Compute month-over-month transitions between delinquency states."""
    return portfolio.count_state_transitions(inputs.load_arrears(spark, data, months))


def arrears_episodes(
    spark: SparkSession, data: DataInput, months: Months = REPORTING_MONTHS
) -> DataFrame:
    """Return each continuous period a loan spends in arrears, with its duration, severity and cure status."""
    return portfolio.find_arrears_episodes(inputs.load_arrears(spark, data, months))


def arrears_projection(
    spark: SparkSession,
    data: DataInput,
    months: Months = REPORTING_MONTHS,
    steps: int = 12,
) -> DataFrame:
    """Project the delinquency state distribution of the latest month's loans over the next ``steps`` months."""
    return portfolio.project_states(
        inputs.load_arrears(spark, data, months), max(months), steps
    )


def portfolio_aging(
    spark: SparkSession, data: DataInput, months: Months = REPORTING_MONTHS
) -> DataFrame:
    """Compute the monthly loan count and outstanding balance by days-past-due bucket."""
    return portfolio.compute_aging_buckets(inputs.load_arrears(spark, data, months))


def top_customer_exposures(
    spark: SparkSession,
    data: DataInput,
    months: Months = REPORTING_MONTHS,
    count: int = 100,
) -> DataFrame:
    """Return the top customers by outstanding balance in each month, with their share of the portfolio."""
    return portfolio.get_top_exposures(
        inputs.source_rows(spark, data, LOANS, months), count
    )
