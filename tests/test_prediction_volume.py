"""Test that a single join produces the training data for all months. All data is synthetic."""

from datetime import date

from creditloom.operators import training
from creditloom.plans import predictions
from tests.builders import APR, FEB, JAN, MAR
from tests.comparison import assert_rows_equal


def test_outcome_counts_for_multiple_cutoffs_match_per_cutoff_counts(spark):
    labels_df = spark.createDataFrame(
        [
            ("1", "A", 0, FEB),
            ("2", "a", 1, MAR),
            ("2", "a", 1, MAR),
            ("3", "a", 1, APR),
            ("4", "b", 0, MAR),
        ]
        + [("5", None, 1, FEB), ("6", "b", 1, None), ("7", "b", 1, date(2023, 5, 1))],
        "loan_id string, customer_id string, label int, snapshot_date date",
    )
    features_df = spark.createDataFrame(
        [("a", JAN, 1), ("a", JAN, 1), ("a", MAR, 2), ("b", FEB, 3)],
        "customer_id string, snapshot_date date, x int",
    )
    cutoffs = [APR, JAN, MAR, FEB]
    counts_df = training.count_outcomes(labels_df, features_df, 1, known_by=cutoffs)
    for index, cutoff in enumerate(cutoffs):
        expected_df = training.count_outcomes(
            labels_df.filter(labels_df.snapshot_date <= cutoff), features_df, 1
        )
        actual_df = counts_df.selectExpr(
            "x", f"good[{index}] AS good", f"bad[{index}] AS bad"
        ).filter("good + bad > 0")
        assert_rows_equal(actual_df, expected_df.select("x", "good", "bad").collect())


def test_features_are_joined_once_for_training_and_once_for_the_backtest(
    spark, awkward_extracts, monkeypatch
):
    calls = []
    count_outcomes = training.count_outcomes

    def spy(*args, **kwargs):
        calls.append(kwargs)
        return count_outcomes(*args, **kwargs)

    monkeypatch.setattr(training, "count_outcomes", spy)
    report_df = predictions.prediction_store_backfill(
        spark, awkward_extracts, scored_months=[JAN, FEB, MAR]
    )
    assert report_df.count() == 3 and len(calls) == 2
