"""Test which lines and files the validation jobs quarantine. The malformed files are synthetic."""

from creditloom.plans import deliveries
from creditloom.schemas import LOANS
from tests.builders import write_extracts
from tests.comparison import assert_rows_equal


def make_file_rows(feed, *contents):
    return [
        {"file_id": file_id, "feed": feed, "path": f"{file_id}.csv", "content": text}
        for file_id, text in enumerate(contents)
    ]


def test_malformed_attribute_lines_are_quarantined_with_line_numbers(spark, tmp_path):
    content = '\r\nAGE,Name,age\r\n41,"""Test"", Jr",99\r\n\r\n42,too short\r\n43,stray"quote,1'
    extracts = write_extracts(
        tmp_path / "in", deliveries=make_file_rows("attributes", content, None)
    )
    records_df = deliveries.attribute_files_read(spark, extracts, str(tmp_path / "out"))
    assert_rows_equal(records_df, [(0, 3, None, '"Test", Jr', "41", None, None, None)])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out/malformed_lines")),
        [(0, 5, "42,too short"), (0, 6, '43,stray"quote,1')],
    )


def test_loan_files_with_missing_columns_are_rejected_and_invalid_values_counted(
    spark, tmp_path
):
    header = ",".join(LOANS.schema.names)
    complete_csv = (
        f"{header}\nL1, C1 ,2023-02-30,-3.9,3e9, 1.5 ,1e39,NaN,,.5,2023-07-01"
    )
    extracts = write_extracts(
        tmp_path / "in",
        deliveries=make_file_rows(
            "loans", complete_csv, header.replace("tenure", "term")
        ),
    )
    records_df = deliveries.loan_files_enforce_schema(
        spark, extracts, str(tmp_path / "out")
    )
    actual_df = records_df.select(
        "customer_id",
        "loan_start_date",
        "tenure",
        "installment_num",
        "loan_amt",
        "due_amt",
        "bad_values",
    )
    assert_rows_equal(actual_df, [(" C1 ", None, -3, None, 1.5, None, 4)])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out/rejected_files")),
        [(1, "1.csv", ["tenure"])],
    )
