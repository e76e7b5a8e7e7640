"""Analyses for choosing a label definition: bad rates over time and how well early labels predict final outcomes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.dates import month_start
from creditloom.functions.delinquency import dpd_flag
from creditloom.operators.loans import filter_matured_loans
from creditloom.operators.reports import bad_rate_aggregates, fill_missing_combinations
from creditloom.policy import (
    DEFAULT_LABEL,
    FINAL_INSTALLMENT,
    MATURITY_CUTOFF,
    LabelDefinition,
)


def compute_bad_rates(
    silver_loans_df: DataFrame, by: Sequence[str], dpd: int = DEFAULT_LABEL.dpd
) -> DataFrame:
    """Compute the share of records at least ``dpd`` days past due in each group. Supports streaming DataFrames."""
    return silver_loans_df.groupBy(*by).agg(
        *bad_rate_aggregates(dpd_flag(F.col("dpd"), dpd))
    )


def compute_bad_rate_curve(
    silver_loans_df: DataFrame,
    dpd: int = DEFAULT_LABEL.dpd,
    cutoff: date = MATURITY_CUTOFF,
) -> DataFrame:
    """Compute the bad rate of matured loans at each month on book. It is not cumulative, so cures lower it."""
    return compute_bad_rates(
        filter_matured_loans(silver_loans_df, cutoff), ["mob"], dpd
    ).orderBy("mob")


def get_final_outcomes(
    silver_loans_df: DataFrame,
    dpd: int = DEFAULT_LABEL.dpd,
    installment: int = FINAL_INSTALLMENT,
    cutoff: date = MATURITY_CUTOFF,
) -> DataFrame:
    """Return the final-installment records of matured loans, flagging those at least ``dpd`` days past due."""
    final_df = filter_matured_loans(silver_loans_df, cutoff).filter(
        F.col("installment_num") == installment
    )
    return final_df.select(
        "loan_id",
        "customer_id",
        "loan_start_date",
        "snapshot_date",
        "overdue_amt",
        "balance",
        F.coalesce("dpd", F.lit(0)).alias("dpd"),
        dpd_flag(F.col("dpd"), dpd).alias("dpd_flag"),
    )


def evaluate_label_definitions(
    silver_loans_df: DataFrame, thresholds: Sequence[int], mobs: Sequence[int]
) -> DataFrame:
    """Compute the label store's row count and bad rate for every combination of DPD threshold and month on book."""
    per_mob_df = (
        silver_loans_df.filter(F.col("mob").isin(*mobs))
        .groupBy("mob")
        .agg(
            F.count("*").alias("label_rows"),
            *(
                F.count_if(F.col("dpd") >= days).alias(f"bad_{days}")
                for days in thresholds
            ),
        )
    )
    threshold_counts = F.array(
        *(
            F.struct(
                F.lit(days).alias("dpd_threshold"),
                F.col(f"bad_{days}").alias("bad_rows"),
            )
            for days in thresholds
        )
    )
    return (
        fill_missing_combinations(per_mob_df, mob=mobs)
        .select("mob", "label_rows", F.inline(threshold_counts))
        .select(
            "dpd_threshold",
            "mob",
            F.format_string("%ddpd_%dmob", "dpd_threshold", "mob").alias("label_def"),
            "label_rows",
            "bad_rows",
            F.try_divide("bad_rows", "label_rows").alias("bad_rate"),
        )
    )


def compute_ever_bad_labels(
    arrears_df: DataFrame, definition: LabelDefinition = DEFAULT_LABEL
) -> DataFrame:
    """Compute the point-in-time and ever-bad labels as of the label month for each loan that reached it."""
    mob = F.col("installment_num")
    is_bad = dpd_flag(F.col("dpd"), definition.dpd)
    at_label_month = mob == definition.mob
    return (
        arrears_df.filter(mob.between(0, definition.mob))
        .groupBy("loan_id")
        .agg(
            F.min(F.when(at_label_month, F.col("snapshot_date"))).alias(
                "snapshot_date"
            ),
            F.max(F.when(at_label_month, is_bad)).alias("label"),
            F.max(is_bad).alias("ever_label"),
            F.max("dpd").alias("worst_dpd"),
            F.min(F.when(is_bad == 1, mob)).alias("first_bad_mob"),
        )
        .filter(F.col("label").isNotNull())
    )


def compute_early_label_agreement(
    arrears_df: DataFrame,
    dpd: int = DEFAULT_LABEL.dpd,
    final_mob: int = FINAL_INSTALLMENT,
    cutoff: date = MATURITY_CUTOFF,
) -> DataFrame:
    """Compute the confusion matrix of the label against the final outcome for each month on book before ``final_mob``."""
    mob = F.col("installment_num")
    early_mobs = range(1, final_mob)

    def is_bad_at(target_mob: int) -> Column:
        return F.max(F.when(mob == target_mob, F.col("dpd") >= dpd))

    outcomes_df = (
        filter_matured_loans(arrears_df, cutoff)
        .filter(mob.between(1, final_mob))
        .groupBy("loan_id")
        .agg(
            F.array(*map(is_bad_at, early_mobs)).alias("early"),
            is_bad_at(final_mob).alias("late"),
        )
        .select("late", F.posexplode("early").alias("position", "early"))
    )
    early_bad = F.col("early")
    final_bad = F.col("late")
    counts_df = (
        outcomes_df.dropna()
        .groupBy((F.col("position") + 1).alias("mob"))
        .agg(
            F.count_if(early_bad & final_bad).alias("bad_both"),
            F.count_if(early_bad & ~final_bad).alias("bad_early_only"),
            F.count_if(~early_bad & final_bad).alias("bad_final_only"),
            F.count_if(~early_bad & ~final_bad).alias("good_both"),
        )
    )
    true_positives = F.col("bad_both")
    return fill_missing_combinations(counts_df, mob=early_mobs).withColumns(
        {
            "precision": F.try_divide(
                true_positives, true_positives + F.col("bad_early_only")
            ),
            "recall": F.try_divide(
                true_positives, true_positives + F.col("bad_final_only")
            ),
        }
    )


def compute_vintage_bad_rates(
    arrears_df: DataFrame, dpd: int = DEFAULT_LABEL.dpd
) -> DataFrame:
    """Compute the cumulative bad rate per vintage (loan start month) and month on book.

    Each loan is flagged at the month on book in which it is first observed and the one in which it first goes
    bad. Running sums of these flags give the curves without duplicating a loan for every later month.
    """
    loan_mobs_df = (
        arrears_df.dropna(subset=["loan_start_date", "installment_num"])
        .groupBy("loan_id", F.col("installment_num").alias("mob"))
        .agg(F.min("loan_start_date").alias("start"), F.max("dpd").alias("dpd"))
    )
    loan_window = Window.partitionBy("loan_id")
    mob = F.col("mob")
    flagged_df = loan_mobs_df.select(
        month_start(F.min("start").over(loan_window)).alias("vintage"),
        mob,
        (mob == F.min(mob).over(loan_window)).alias("first_seen"),
        (mob == F.min(F.when(F.col("dpd") >= dpd, mob)).over(loan_window)).alias(
            "first_bad"
        ),
    )
    counts_df = flagged_df.groupBy("vintage", "mob").agg(
        F.count("*").alias("observed_loans"),
        F.count_if("first_seen").alias("entering"),
        F.count_if("first_bad").alias("going_bad"),
    )
    vintage_window = Window.partitionBy("vintage")
    return counts_df.select(
        "vintage",
        "mob",
        F.sum("entering").over(vintage_window).alias("cohort_loans"),
        "observed_loans",
        F.sum("going_bad").over(vintage_window.orderBy("mob")).alias("ever_bad_loans"),
    ).withColumn("cumulative_bad_rate", F.col("ever_bad_loans") / F.col("cohort_loans"))


def estimate_survival_curve(
    arrears_df: DataFrame, dpd: int = DEFAULT_LABEL.dpd
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the cumulative bad rate per loan start year and month on book.

    A loan is at risk from its first observed month on book until it goes bad or is right-censored at its
    last observation. Immature loans therefore contribute their observed months and need not be excluded.
    """
    mob = F.col("installment_num")
    risk_periods_df = (
        arrears_df.dropna(subset=["loan_start_date", "installment_num"])
        .groupBy("loan_id")
        .agg(
            F.year(F.min("loan_start_date")).alias("start_year"),
            F.min(mob).alias("first_seen"),
            F.max(mob).alias("last_seen"),
            F.min(F.when(F.col("dpd") >= dpd, mob)).alias("first_bad"),
        )
    )
    event_mobs = {
        "entered": F.col("first_seen"),
        "went_bad": F.col("first_bad"),
        "lost_from_view": F.when(F.col("first_bad").isNull(), F.col("last_seen")),
    }
    event_counts_df = (
        risk_periods_df.select(
            "start_year",
            F.posexplode(F.array(*event_mobs.values())).alias("kind", "mob"),
        )
        .dropna()
        .groupBy("start_year", "mob")
        .agg(
            *(
                F.count_if(F.col("kind") == index).alias(name)
                for index, name in enumerate(event_mobs)
            )
        )
    )
    cumulative_window = Window.partitionBy("start_year").orderBy("mob")
    exits = F.col("went_bad") + F.col("lost_from_view")
    at_risk_df = event_counts_df.withColumn(
        "at_risk", F.sum(F.col("entered") - exits).over(cumulative_window) + exits
    )
    hazard = F.col("went_bad") / F.col("at_risk")
    return at_risk_df.select(
        "start_year",
        "mob",
        "at_risk",
        "went_bad",
        "lost_from_view",
        hazard.alias("hazard"),
        (1 - F.product(1 - hazard).over(cumulative_window)).alias(
            "cumulative_bad_rate"
        ),
    )
