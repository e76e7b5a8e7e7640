import pytest

from creditloom.cli import main
from creditloom.plans.datamart import Datamart
from creditloom.schemas import LOANS
from tests.builders import (
    FEB,
    JAN,
    applicant,
    loan_correction,
    write_inbox_file,
    finances,
    loan,
    write_extracts,
)
from tests.comparison import assert_rows_equal

DATE_RANGE_ARGS = ["--start", "2023-01-15", "--end", "2023-02-01"]


@pytest.fixture
def extracts(tmp_path):
    loans = [loan(overdue_amt=100.0), loan(snapshot_date=FEB, installment_num=7)]
    corrections = [loan_correction(1, 1)]
    return write_extracts(
        tmp_path / "in",
        loans=loans,
        attributes=[applicant()],
        financials=[finances()],
        corrections=corrections,
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["ingest", "--extracts", "in", "--datamart", "out"],
        [
            "ingest",
            "--extracts",
            "in",
            "--datamart",
            "out",
            "--snapshot-date",
            "2023-13-01",
        ],
        ["backfill", "--datamart", "out"],
        ["backfill", "--datamart", "out", "--extract", "nothing=in"],
        ["run", "no_such_job", "--extracts", "in"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2


def test_ingest_loads_single_snapshot_date(spark, extracts, tmp_path, capsys):
    extract_arg = f"loans={extracts}/loan_daily.parquet"
    main(
        [
            "ingest",
            "--extract",
            extract_arg,
            "--datamart",
            str(tmp_path / "mart"),
            "--snapshot-date",
            "2023-02-01",
        ]
    )
    assert "1 loans rows landed" in capsys.readouterr().out
    assert Datamart(spark, str(tmp_path / "mart")).bronze["loans"].months() == [FEB]


def test_ingest_loads_multiple_sources(spark, extracts, tmp_path, capsys):
    path_args = ["--extracts", extracts, "--datamart", str(tmp_path / "mart")]
    main(
        [
            "ingest",
            *path_args,
            "--snapshot-date",
            "2023-01-01",
            "--sources",
            "attributes",
            "clickstream",
        ]
    )
    assert capsys.readouterr().out.splitlines() == [
        "1 attributes rows landed for 2023-01-01",
        "0 clickstream rows landed for 2023-01-01",
    ]


def test_backfill_then_maintenance_and_reporting_commands(
    spark, extracts, tmp_path, capsys
):
    mart = Datamart(spark, str(tmp_path / "mart"))
    datamart_args = ["--datamart", str(tmp_path / "mart")]

    def read_labels():
        return mart.gold_labels.read().select("snapshot_date", "label", "label_def")

    main(["backfill", "--extracts", extracts, *datamart_args, *DATE_RANGE_ARGS])
    assert_rows_equal(read_labels(), [(JAN, 1, "30dpd_6mob")])
    main(["correct", "--extracts", extracts, *datamart_args, *DATE_RANGE_ARGS])
    assert_rows_equal(read_labels(), [(JAN, 0, "30dpd_6mob")])
    main(["relabel", *datamart_args, *DATE_RANGE_ARGS, "--dpd", "60", "--mob", "7"])
    assert_rows_equal(read_labels(), [(FEB, 0, "60dpd_7mob")])

    main(["inspect", *datamart_args])
    assert "credit_inquiry_to_loan_ratio" in capsys.readouterr().out
    main(["export", *datamart_args, "--output", str(tmp_path / "export")])
    assert (
        spark.read.csv(str(tmp_path / "export"), header=True).first().snapshot_date
        == "2023-01-01"
    )
    main(
        [
            "run",
            "portfolio_aging",
            *datamart_args,
            *DATE_RANGE_ARGS,
            "--save",
            str(tmp_path / "aging"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "aging")).count() == 2


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    write_inbox_file(tmp_path / "inbox", LOANS, [loan(installment_num=3)])
    main(
        [
            "stream",
            "gold_labels",
            "--inbox",
            str(tmp_path / "inbox"),
            "--output",
            str(tmp_path / "out"),
            "--mob",
            "3",
        ]
    )
    assert_rows_equal(
        Datamart(spark, str(tmp_path / "out")).gold_labels.read(),
        [("L1", "C1", 0, "30dpd_3mob", JAN)],
    )


def test_refresh_restore_expire_and_purge(spark, extracts, tmp_path, capsys):
    datamart_args = ["--datamart", str(tmp_path / "mart")]
    january_args = ["--start", "2023-01-01", "--end", "2023-01-01"]
    labels_table = Datamart(spark, str(tmp_path / "mart")).gold_labels
    main(["refresh", "--extracts", extracts, *datamart_args, *january_args])
    assert "gold_features" in capsys.readouterr().out
    main(["relabel", *datamart_args, *january_args, "--dpd", "60"])
    main(["restore", *datamart_args, "--version", "1"])
    assert_rows_equal(
        labels_table.read().select("label", "label_def"), [(1, "30dpd_6mob")]
    )
    main(["expire", *datamart_args, "--keep", "1"])
    main(["versions", *datamart_args])
    assert capsys.readouterr().out.endswith("expired: 1, 2\n")
    with pytest.raises(SystemExit, match="keeps no version 2"):
        main(["run", "roll_rates", *datamart_args, "--version", "2"])
    main(["purge", "--extracts", extracts, *datamart_args, "--cutoff", "2024-01-01"])
    assert labels_table.read().isEmpty()
