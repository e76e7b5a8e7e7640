"""Test the helpers for formatting reports and running actions concurrently."""

import threading

import pytest

from creditloom.concurrency import run_concurrently
from creditloom.operators import reports
from creditloom.workspace import create_small_df
from tests.builders import FEB, JAN
from tests.comparison import assert_rows_equal


def test_missing_combinations_get_zero_counts_and_null_metrics(spark):
    report_df = create_small_df(
        spark,
        [("a", JAN, 3, 0.5)],
        "source string, snapshot_date date, rows bigint, rate double",
    )
    filled_df = reports.fill_missing_combinations(
        report_df, snapshot_date=[JAN, FEB], source=["a", "b"]
    )
    assert_rows_equal(
        filled_df,
        [
            ("a", JAN, 3, 0.5),
            ("a", FEB, 0, None),
            ("b", JAN, 0, None),
            ("b", FEB, 0, None),
        ],
    )


def test_ordered_preview_is_deterministic(spark):
    df = spark.range(100).repartition(7)
    assert reports.format_report(reports.preview(df, 2, order_by=["id"])).split() == [
        "id",
        "0",
        "1",
    ]
    assert reports.preview(df).count() == 20


def test_actions_run_concurrently_and_preserve_result_order(spark):
    barrier = threading.Barrier(2, timeout=30)

    def wait_at_barrier(name):
        barrier.wait()
        return name

    assert run_concurrently(
        spark, [lambda: wait_at_barrier("first"), lambda: wait_at_barrier("second")]
    ) == ["first", "second"]


def test_failure_is_raised_only_after_all_actions_finish(spark):
    failed, results = threading.Event(), []

    def fail():
        failed.set()
        raise ValueError("broken")

    def finish_after_failure():
        failed.wait(30)
        results.append(spark.range(3).count())

    with pytest.raises(ValueError, match="broken"):
        run_concurrently(spark, [fail, finish_after_failure])
    assert results == [3]
