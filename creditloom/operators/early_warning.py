"""Early-warning features that predict a loan's label from its first months of payment history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.delinquency import dpd_flag
from creditloom.policy import DEFAULT_LABEL, LabelDefinition

FEATURES = (
    "one_behind",
    "two_behind",
    "three_behind",
    "months_behind",
    "last_shortfall",
    "mean_shortfall",
    "arrears_share",
    "prepaid",
    "nothing_due",
    "short_label_month",
    "one_behind_in_short_month",
)


def build_early_warning_cases(
    silver_loans_df: DataFrame,
    observation_mob: int = 3,
    definition: LabelDefinition = DEFAULT_LABEL,
) -> DataFrame:
    """Return ``case_date``, ``label`` and ``FEATURES`` per loan reported at ``observation_mob`` and the label month.

    The case date is the first snapshot date at ``observation_mob`` months on book. Features use no later snapshots.
    """
    mob = F.col("mob")
    due = F.col("due_amt")
    overdue = F.col("overdue_amt")
    is_observed = mob <= observation_mob

    def clipped_ratio(numerator: Column, denominator: Column) -> Column:
        return F.when(
            is_observed & (denominator > 0),
            F.greatest(F.least(numerator / denominator, F.lit(1.0)), F.lit(-1.0)),
        )

    monthly_df = (
        silver_loans_df.filter(
            F.col("loan_id").isNotNull() & (is_observed | (mob == definition.mob))
        )
        .groupBy("loan_id", "snapshot_date")
        .agg(
            F.bool_or(mob == observation_mob).alias("is_seen_mob"),
            F.max(
                F.when(mob == definition.mob, dpd_flag(F.col("dpd"), definition.dpd))
            ).alias("label"),
            F.max(
                F.when(
                    is_observed & (F.col("dpd") > 0), F.col("installments_missed")
                ).otherwise(0)
            ).alias("behind"),
            F.max(clipped_ratio(due - F.col("paid_amt"), due)).alias("shortfall"),
            F.max(clipped_ratio(overdue, F.col("loan_amt"))).alias("arrears_share"),
            F.bool_or((mob == observation_mob) & (due == 0)).alias("nothing_due"),
        )
    )
    snapshot_date = F.col("snapshot_date")
    case_date = F.col("case_date")
    dated_df = monthly_df.withColumn(
        "case_date",
        F.min(F.when(F.col("is_seen_mob"), snapshot_date)).over(
            Window.partitionBy("loan_id")
        ),
    )

    def value_at_case_date(name: str) -> Column:
        return F.max(F.when(snapshot_date == case_date, F.col(name)))

    missed_installments = value_at_case_date("behind")
    # One missed installment is less than 30 days past due when the label date is March 1.
    label_date = F.add_months(case_date, definition.mob - observation_mob)
    is_short_month = (
        F.datediff(label_date, F.add_months(label_date, -1)) < definition.dpd
    )
    features = {
        "one_behind": missed_installments == 1,
        "two_behind": missed_installments == 2,
        "three_behind": missed_installments >= 3,
        "months_behind": F.count_if(
            (snapshot_date <= case_date) & (F.col("behind") > 0)
        ),
        "last_shortfall": value_at_case_date("shortfall"),
        "mean_shortfall": F.avg(F.when(snapshot_date <= case_date, F.col("shortfall"))),
        "arrears_share": value_at_case_date("arrears_share"),
        "prepaid": value_at_case_date("arrears_share") < 0,
        "nothing_due": value_at_case_date("nothing_due"),
        "short_label_month": is_short_month,
        "one_behind_in_short_month": is_short_month & (missed_installments == 1),
    }
    return (
        dated_df.groupBy("loan_id", "case_date")
        .agg(
            F.max("label").alias("label"),
            *(features[name].cast("double").alias(name) for name in FEATURES)
        )
        .dropna(subset=["case_date", "label"])
    )
