"""Test shuffle volume when publishing a version. All data is synthetic."""

from creditloom.plans import versions
from creditloom.plans.datamart import Datamart
from creditloom.sources import monthly_store
from tests.builders import FEB, JAN
from tests.comparison import assert_rows_equal
from tests.volume import generate_loans_df, count_shuffled_rows


def test_large_loan_book_is_published_without_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(monthly_store, "MAX_REGROUPED_BYTES", 0)
    mart = Datamart(spark, str(tmp_path))
    loans_df = generate_loans_df(spark, 4000)
    assert (
        count_shuffled_rows(
            spark, lambda: versions.publish_loans(mart, loans_df, [JAN, FEB], "first")
        )
        == 0
    )
    assert_rows_equal(
        versions.compute_loan_totals(mart, [JAN, FEB]),
        [(month, 2000, 0, 2000, 0) for month in (JAN, FEB)],
    )
