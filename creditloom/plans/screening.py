"""Feature screening reports and point-in-time features derived from each loan's pre-origination history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditloom.months import Months
from creditloom.operators import screening, training
from creditloom.plans import inputs
from creditloom.plans.inputs import GOLD_NUMERIC_COLUMNS, DataInput
from creditloom.policy import (
    CATEGORY_PLACEHOLDERS,
    DEFAULT_LABEL,
    REPORTING_MONTHS,
    LabelDefinition,
)
from creditloom.schemas import CLICKSTREAM, LOANS


def label_feature_coverage(
    spark: SparkSession,
    data: DataInput,
    months: Months = REPORTING_MONTHS,
    definition: LabelDefinition = DEFAULT_LABEL,
) -> DataFrame:
    """Report monthly label-to-feature join coverage by raw ID, by normalized ID and as of the loan decision date."""
    labels_df = inputs.labels(spark, data, months, definition)
    return training.compute_label_coverage(
        labels_df, inputs.gold_features(spark, data, months, columns=()), definition.mob
    )


def prior_loan_history(
    spark: SparkSession,
    data: DataInput,
    months: Months = REPORTING_MONTHS,
    definition: LabelDefinition = DEFAULT_LABEL,
) -> DataFrame:
    """For each loan, summarize the customer's prior loans as of its origination date."""
    return training.prior_loans(
        inputs.load_arrears(spark, data, months), definition.dpd
    )


def clickstream_before_loan(
    spark: SparkSession, data: DataInput, window_months: int = 6
) -> DataFrame:
    """For each loan, average the borrower's clickstream activity over the ``window_months`` before origination."""
    loans_df, clickstream_df = (
        inputs.source_rows(spark, data, source) for source in (LOANS, CLICKSTREAM)
    )
    return training.aggregate_pre_loan_activity(loans_df, clickstream_df, window_months)


def feature_drift(
    spark: SparkSession,
    data: DataInput,
    months: Months = REPORTING_MONTHS,
    baseline_before: date = date(2023, 7, 1),
) -> DataFrame:
    """Compute each numeric gold feature's monthly population stability index (PSI) against the baseline months."""
    return screening.compute_psi(
        inputs.gold_features(spark, data, months, GOLD_NUMERIC_COLUMNS),
        GOLD_NUMERIC_COLUMNS,
        baseline_before,
    )


def feature_information_value(
    spark: SparkSession,
    data: DataInput,
    months: Months = REPORTING_MONTHS,
    definition: LabelDefinition = DEFAULT_LABEL,
) -> DataFrame:
    """Bin each numeric feature into deciles and compute weight of evidence (WoE) and information value (IV)."""
    outcomes_df = inputs.load_feature_outcomes(
        spark, data, months, GOLD_NUMERIC_COLUMNS, definition
    )
    return screening.with_weight_of_evidence(
        screening.compute_quantile_bins(outcomes_df, GOLD_NUMERIC_COLUMNS)
    )


def feature_label_auc(
    spark: SparkSession,
    data: DataInput,
    months: Months = REPORTING_MONTHS,
    definition: LabelDefinition = DEFAULT_LABEL,
) -> DataFrame:
    """Compute the univariate AUC and KS statistic of each numeric feature, with bad loans as the positive class."""
    return screening.compute_auc_ks(
        inputs.load_feature_outcomes(
            spark, data, months, GOLD_NUMERIC_COLUMNS, definition
        ),
        GOLD_NUMERIC_COLUMNS,
    )


def bad_rate_by_segment(
    spark: SparkSession,
    data: DataInput,
    months: Months = REPORTING_MONTHS,
    definition: LabelDefinition = DEFAULT_LABEL,
    segments: Sequence[str] = tuple(CATEGORY_PLACEHOLDERS),
) -> DataFrame:
    """Compute bad rates for every combination of occupation, credit mix and payment behaviour, with all subtotals."""
    return screening.compute_segment_bad_rates(
        inputs.load_feature_outcomes(spark, data, months, segments, definition),
        segments,
    )


def loan_type_bad_rates(
    spark: SparkSession,
    data: DataInput,
    months: Months = REPORTING_MONTHS,
    definition: LabelDefinition = DEFAULT_LABEL,
) -> DataFrame:
    """Compute bad rates by the borrower's existing loan types, individually and in pairs."""
    return screening.compute_item_bad_rates(
        inputs.load_feature_outcomes(spark, data, months, ["loan_types"], definition)
    )
