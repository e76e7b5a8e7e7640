"""Point-in-time training tables that use only the data available at loan origination.

A single pooled account can hold a large share of all loans, which skews the customer key. Customer-level
values are therefore aggregated per customer and date, of which there are few, and then joined back with a
salted join to spread the hot keys.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.dates import month_index
from creditloom.functions.text import normalize
from creditloom.operators.joins import (
    as_of_join,
    latest_date_as_of,
    collect_snapshot_dates,
    salted_join,
)
from creditloom.operators.schema import quoted
from creditloom.policy import DEFAULT_LABEL
from creditloom.schemas import CLICK_MEASURES
from creditloom.workspace import materialize

_CUSTOMER_START_KEY = ["customer_id", "loan_start_date"]


def _to_loan_decisions(labels: DataFrame, mob: int) -> DataFrame:
    return labels.select(
        "loan_id",
        "label",
        F.col("snapshot_date").alias("label_date"),
        F.add_months("snapshot_date", -mob).alias("decision_date"),
        normalize("customer_id").alias("customer_id"),
    )


def is_decided_before(cutoff: date, mob: int = DEFAULT_LABEL.mob) -> Column:
    """Return a predicate for labels whose loan decision date is before ``cutoff``."""
    return F.add_months("snapshot_date", -mob) < cutoff


def join_labels_to_features(
    labels: DataFrame, features: DataFrame, mob: int = DEFAULT_LABEL.mob
) -> DataFrame:
    """Join each label to the customer's latest feature rows as of the loan decision, ``mob`` months earlier.

    Unmatched labels are dropped, and duplicates on either side fan out the result.
    """
    decisions = _to_loan_decisions(labels, mob)
    joined = as_of_join(
        decisions, features, "customer_id", "decision_date", "snapshot_date"
    )
    return joined.select(
        *decisions.columns,
        *(name for name in features.columns if name != "customer_id"),
    )


def count_outcomes(
    labels: DataFrame,
    features: DataFrame,
    mob: int = DEFAULT_LABEL.mob,
    known_by: Sequence[date] = (),
) -> DataFrame:
    """Return the feature rows matched by :func:`join_labels_to_features`, with ``good`` and ``bad`` label counts.

    Labels are aggregated before the join, so the result is never larger than ``features``, even when a
    pooled account has both many loans and many feature rows. If ``known_by`` cutoff dates are given, both counts
    are arrays with one element per cutoff, counting the labels dated on or before it. One join covers all cutoffs.
    """

    def sum_outcome(name: str) -> Column:
        cutoff_sums = (
            F.expr(f"sum(if(label_date <= DATE'{cutoff}', {name}, 0))")
            for cutoff in known_by
        )
        return (F.array(*cutoff_sums) if known_by else F.sum(name)).alias(name)

    decisions = _to_loan_decisions(labels, mob)
    if known_by:
        decisions = decisions.filter(F.col("label_date") <= max(known_by))
    decision_counts = decisions.groupBy(
        "customer_id", "decision_date", *(["label_date"] if known_by else [])
    ).agg(
        F.count_if(F.col("label") == 0).alias("good"),
        F.count_if(F.col("label") == 1).alias("bad"),
    )
    snapshot_counts = (
        decision_counts.join(
            collect_snapshot_dates(features, "customer_id", "snapshot_date"),
            "customer_id",
        )
        .groupBy(
            "customer_id", latest_date_as_of("decision_date").alias("snapshot_date")
        )
        .agg(sum_outcome("good"), sum_outcome("bad"))
    )
    return salted_join(
        features, lookups=[snapshot_counts], on=["customer_id", "snapshot_date"]
    )


def compute_label_coverage(
    labels: DataFrame, features: DataFrame, mob: int = DEFAULT_LABEL.mob
) -> DataFrame:
    """Count the labels per month that match features by raw ID, by normalized ID, and as of the decision date.

    Feature IDs are normalized, so a raw ID can match only if it is already in normalized form.
    """
    label_counts = labels.groupBy("snapshot_date", "customer_id").agg(
        F.count("*").alias("labels")
    )
    normalized_counts = label_counts.select(
        "snapshot_date",
        "labels",
        (F.col("customer_id") == normalize("customer_id")).alias("is_normalized"),
        normalize("customer_id").alias("customer_id"),
    )
    first_feature_dates = features.groupBy("customer_id").agg(
        F.min("snapshot_date").alias("known_from")
    )

    def count_labels_if(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("labels")).otherwise(0)).alias(name)

    has_features = F.col("known_from").isNotNull()
    return (
        normalized_counts.join(first_feature_dates, "customer_id", "left")
        .groupBy("snapshot_date")
        .agg(
            F.sum("labels").alias("label_rows"),
            count_labels_if(has_features & F.col("is_normalized"), "raw_matches"),
            count_labels_if(has_features, "normalized_matches"),
            count_labels_if(
                F.col("known_from") <= F.add_months("snapshot_date", -mob),
                "timely_matches",
            ),
        )
    )


def _get_originations(loans: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per loan with its minimum customer ID and start date, dropping loans that lack either."""
    per_loan = (
        loans.filter(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(
            F.min(normalize("customer_id")).alias("customer_id"),
            F.min("loan_start_date").alias("loan_start_date"),
            *aggregates,
        )
    )
    return materialize(per_loan.dropna(subset=_CUSTOMER_START_KEY))


def prior_loans(arrears: DataFrame, dpd: int = DEFAULT_LABEL.dpd) -> DataFrame:
    """For each loan, count the customer's earlier loans and how many were known to be bad by its start date.

    Loan starts and first bad reports are treated as events on the customer's timeline, so running sums
    replace a quadratic self-join.
    """
    loans = _get_originations(
        arrears,
        F.min(F.when(F.col("dpd") >= dpd, F.col("snapshot_date"))).alias("first_bad"),
    )
    start_date = F.col("loan_start_date")
    first_bad_date = F.col("first_bad")
    # A bad loan counts only toward loans that start after it did, and on or after its first bad report.
    known_bad_from = F.when(
        first_bad_date.isNotNull(),
        F.greatest(first_bad_date, F.date_add(start_date, 1)),
    )
    events = loans.select(
        "customer_id",
        F.posexplode(F.array(start_date, known_bad_from)).alias("kind", "day"),
    )
    daily_counts = (
        events.filter(F.col("day").isNotNull())
        .groupBy("customer_id", F.col("day").alias("loan_start_date"))
        .agg(
            F.count_if(F.col("kind") == 0).alias("started"),
            F.count_if(F.col("kind") == 1).alias("turned_bad"),
        )
    )
    running_window = (
        Window.partitionBy("customer_id")
        .orderBy(start_date)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    start_count = F.col("started")
    history = daily_counts.select(
        *_CUSTOMER_START_KEY,
        start_count,
        (F.sum(start_count).over(running_window) - start_count).alias("prior_loans"),
        F.sum("turned_bad").over(running_window).alias("prior_bad_loans"),
        F.datediff(
            start_date,
            F.max(F.when(start_count > 0, start_date)).over(preceding_window),
        ).alias("days_since_prior"),
    )
    joined = salted_join(
        loans, lookups=[history.filter(start_count > 0)], on=_CUSTOMER_START_KEY
    )
    return joined.select(
        "loan_id",
        *_CUSTOMER_START_KEY,
        "prior_loans",
        "prior_bad_loans",
        "days_since_prior",
    )


def aggregate_pre_loan_activity(
    loans: DataFrame,
    clickstream: DataFrame,
    months: int = 6,
    measures: Sequence[str] = CLICK_MEASURES,
) -> DataFrame:
    """For each loan, average the customer's clickstream measures over the ``months`` months before its start date.

    Each lookback window is exploded into the calendar months it overlaps and joined to the customer's daily
    aggregates. This turns a range join into an equi-join with at most one month of daily rows per join key.
    """
    if not 0 < months < 64:
        raise ValueError(
            "The window must be from 1 to 63 months, because its active months are bits of one integer"
        )
    loans = _get_originations(loans)
    start_date = F.col("loan_start_date")
    snapshot_date = F.col("snapshot_date")
    lookback_months = F.sequence(
        month_index(start_date) - months, month_index(F.date_sub(start_date, 1))
    )
    lookback_windows = (
        loans.select(_CUSTOMER_START_KEY)
        .distinct()
        .withColumn("month", F.explode(lookback_months))
    )

    agg_exprs = {
        f"{name}_{func}": f"{func}({quoted(name)})"
        for name in measures
        for func in ("sum", "count")
    }
    daily_activity = (
        clickstream.groupBy(
            normalize("customer_id").alias("customer_id"), snapshot_date
        )
        .agg(
            F.count("*").alias("click_rows"),
            *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()),
        )
        .withColumn("month", month_index(snapshot_date))
    )
    active_month_bitmask = F.bit_or(F.expr("shiftleft(1L, month % 64)"))
    activity = (
        lookback_windows.join(daily_activity, ["customer_id", "month"])
        .filter(
            (snapshot_date >= F.add_months(start_date, -months))
            & (snapshot_date < start_date)
        )
        .groupBy(_CUSTOMER_START_KEY)
        .agg(
            F.sum("click_rows").alias("click_rows"),
            F.bit_count(active_month_bitmask).alias("active_months"),
            *(
                F.expr(f"try_divide(sum({name}_sum), sum({name}_count)) AS {name}_mean")
                for name in measures
            ),
        )
    )
    joined = salted_join(loans, lookups=[activity], on=_CUSTOMER_START_KEY, how="left")
    return joined.select("loan_id", *activity.columns).fillna(
        0, ["click_rows", "active_months"]
    )
