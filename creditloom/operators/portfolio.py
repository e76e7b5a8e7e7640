"""Loan portfolio analytics: aging, arrears state transitions and top exposures.

Records are first deduplicated to one row per loan and month. This aggregation starts map-side, before the shuffle,
and limits each loan's window partition to one row per month regardless of how many duplicates there are.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from creditloom.functions.dates import month_index
from creditloom.functions.delinquency import (
    MAX_ARREARS_STATE,
    aging_band,
    to_stored_amount,
)
from creditloom.functions.text import normalize
from creditloom.workspace import create_small_df


def _loan_window() -> WindowSpec:
    return Window.partitionBy("loan_id").orderBy("snapshot_date")


def _max_per_loan_month(arrears_df: DataFrame, *columns: str) -> DataFrame:
    return arrears_df.groupBy("loan_id", "snapshot_date").agg(
        *(F.max(name).alias(name) for name in columns)
    )


def _with_next_month(loan_months_df: DataFrame, column: str) -> DataFrame:
    """Add ``next_<column>``: the value in the next calendar month, or null if that month is missing."""
    loan_window = _loan_window()
    is_consecutive = F.lead("snapshot_date").over(loan_window) == F.add_months(
        "snapshot_date", 1
    )
    return loan_months_df.withColumn(
        f"next_{column}", F.when(is_consecutive, F.lead(column).over(loan_window))
    )


def _count_state_pairs(arrears_df: DataFrame) -> DataFrame:
    """Count loans per month, state and next state. The next state is null for loans with no record in the next month."""
    return (
        _with_next_month(_max_per_loan_month(arrears_df, "state"), "state")
        .groupBy(
            "snapshot_date",
            F.col("state").alias("from_state"),
            F.col("next_state").alias("to_state"),
        )
        .agg(F.count("*").alias("loans"))
    )


def count_state_transitions(arrears_df: DataFrame) -> DataFrame:
    """Compute month-over-month loan counts and roll rates between each pair of arrears states."""
    transitions_df = _count_state_pairs(arrears_df).filter(
        F.col("to_state").isNotNull()
    )
    from_state_total = F.sum("loans").over(
        Window.partitionBy("snapshot_date", "from_state")
    )
    return transitions_df.withColumn("share", F.col("loans") / from_state_total)


def project_states(arrears_df: DataFrame, start: date, steps: int = 12) -> DataFrame:
    """Project the expected loans per arrears state for the ``steps`` months after ``start`` using a Markov chain.

    Spark aggregates the transitions of all loans; only the five-by-five count matrix is collected to the driver.
    """
    num_states = MAX_ARREARS_STATE + 1
    loans_at_start = F.sum(
        F.when(F.col("snapshot_date") == start, F.col("loans")).otherwise(0)
    )
    totals_df = (
        _count_state_pairs(arrears_df)
        .groupBy("from_state", "to_state")
        .agg(F.sum("loans"), loans_at_start)
    )

    transition_counts = np.zeros((num_states, num_states))
    initial_counts = np.zeros(num_states)
    for from_state, to_state, loan_count, start_count in totals_df.collect():
        initial_counts[from_state] += start_count
        if to_state is not None:
            transition_counts[from_state, to_state] = loan_count
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    projection = [
        (step, state, float(loan_count))
        for step in range(steps + 1)
        for state, loan_count in enumerate(
            initial_counts @ np.linalg.matrix_power(transition_matrix, step)
        )
    ]
    return create_small_df(
        arrears_df.sparkSession,
        projection,
        "step int, state int, expected_loans double",
    )


def find_arrears_episodes(arrears_df: DataFrame) -> DataFrame:
    """Find each run of consecutive months in arrears. An episode is cured if the next month's record has 0 DPD."""
    overdue_df = _with_next_month(_max_per_loan_month(arrears_df, "dpd"), "dpd").filter(
        F.col("dpd") > 0
    )
    # Gaps and islands: the month index minus the row number is constant within a run, so it identifies the run.
    run_id = month_index("snapshot_date") - F.row_number().over(_loan_window())
    return (
        overdue_df.withColumn("run", run_id)
        .groupBy("loan_id", "run")
        .agg(
            F.min("snapshot_date").alias("first_month"),
            F.max("snapshot_date").alias("last_month"),
            F.count("*").cast("int").alias("months"),
            F.max("dpd").alias("worst_dpd"),
            F.bool_or(F.col("next_dpd").eqNullSafe(0)).alias("cured"),
        )
        .drop("run")
    )


def compute_aging_buckets(arrears_df: DataFrame) -> DataFrame:
    """Compute the loan count and balance per month and days-past-due bucket."""
    buckets_df = (
        _max_per_loan_month(arrears_df, "dpd", "balance")
        .groupBy("snapshot_date", aging_band(F.col("dpd")).alias("band"))
        .agg(F.count("*").alias("loans"), F.sum("balance").alias("balance"))
    )
    total_balance = F.sum("balance").over(Window.partitionBy("snapshot_date"))
    return buckets_df.withColumn(
        "balance_share", F.try_divide("balance", total_balance)
    )


def get_top_exposures(loans_df: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each month's ``top_n`` customers by total loan balance, with their share of the portfolio.

    The monthly total is computed as an extra grouping set and ranked ahead of the customers. Spark applies the
    rank limit in every task before the shuffle, so no task processes all of a month's customers.
    """
    balances_df = (
        loans_df.dropna(subset=["loan_id", "customer_id"])
        .groupBy(
            "snapshot_date", normalize("customer_id").alias("customer_id"), "loan_id"
        )
        .agg(F.max(to_stored_amount(F.col("balance"))).alias("balance"))
    )
    exposures_df = balances_df.groupingSets(
        [["snapshot_date", "customer_id"], ["snapshot_date"]],
        "snapshot_date",
        "customer_id",
    ).agg(F.count("*").alias("loans"), F.sum("balance").alias("exposure"))

    month_window = Window.partitionBy("snapshot_date")
    is_customer = F.col("customer_id").isNotNull()
    row_num = F.row_number().over(
        month_window.orderBy(is_customer, F.desc("exposure"), "customer_id")
    )
    top_exposures_df = exposures_df.withColumn("place", row_num).filter(
        F.col("place") <= top_n + 1
    )
    total_exposure = F.max(F.when(~is_customer, F.col("exposure"))).over(month_window)
    return top_exposures_df.select(
        "snapshot_date",
        (F.col("place") - 1).alias("rank"),
        "customer_id",
        "loans",
        "exposure",
        F.try_divide("exposure", total_exposure).alias("book_share"),
    ).filter(is_customer)
