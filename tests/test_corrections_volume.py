"""Tests for shuffle volume when applying corrections. All rows are synthetic."""

from creditloom.operators.revisions import apply_corrections
from creditloom.schemas import CORRECTIONS
from tests.builders import JAN, loan_correction, create_source_df
from tests.volume import generate_loans_df, count_shuffled_rows


def test_loan_rows_without_a_correction_are_not_shuffled(uncoalesced_spark):
    spark, rows = uncoalesced_spark, []
    corrections = [
        loan_correction(1, 1, loan_id="L0", snapshot_date=JAN, is_deleted=True),
        loan_correction(2, 1, loan_id="L2", snapshot_date=JAN, balance=5.0),
        loan_correction(3, 1, loan_id="L1", snapshot_date=JAN, balance=6.0),
    ]
    merged_df = apply_corrections(
        generate_loans_df(spark, 4000),
        create_source_df(spark, CORRECTIONS, corrections),
    )
    assert count_shuffled_rows(spark, lambda: rows.extend(merged_df.collect())) < 100
    assert len(rows) == 4000 and "L0" not in {row.loan_id for row in rows}
    assert {(row.loan_id, row.balance) for row in rows if row.balance} == {
        ("L2", 5.0),
        ("L1", 6.0),
    }
