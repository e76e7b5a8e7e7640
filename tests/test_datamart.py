"""Tests for backfills, reruns and restarts of the eight datamart stores."""

import logging
from pathlib import Path

import pytest
from creditloom.months import month_starts
from creditloom.operators import revisions
from creditloom.plans import maintenance, stores
from creditloom.plans.datamart import Datamart
from creditloom.policy import LabelDefinition
from creditloom.schemas import CORRECTIONS, LOANS, MONTHLY_SOURCES
from creditloom.sources import csv_files
from creditloom.sources.extracts import read_extract
from creditloom.sources.monthly_store import MissingMonthsError, MonthlyStore
from tests.builders import (
    FEB,
    JAN,
    MAR,
    applicant,
    clicks,
    loan_correction,
    finances,
    create_source_df,
    loan,
    write_extracts,
)
from tests.comparison import assert_rows_equal

MONTHS = month_starts("2023-08-01", "2023-09-01")


def assert_stores_equal(mart, expected, store_names=None):
    for name in store_names or mart.stores:
        assert_rows_equal(
            mart.stores[name].read(), expected.stores[name].read().collect()
        )


def list_data_files(mart):
    return set(Path(mart.root).rglob("part-*"))


@pytest.fixture(scope="module")
def unbroken(spark, awkward_extracts, tmp_path_factory):
    mart = Datamart(spark, str(tmp_path_factory.mktemp("unbroken")))
    mart.backfill(awkward_extracts, MONTHS)
    assert (
        not mart.gold_labels.read().isEmpty()
        and not mart.gold_features.read().isEmpty()
    )
    return mart


@pytest.fixture
def mart(spark, tmp_path):
    return Datamart(spark, str(tmp_path / "mart"))


def test_single_month_backfills_and_reruns_match_range_backfill(
    mart, unbroken, awkward_extracts
):
    for month in (*reversed(MONTHS), MONTHS[0]):
        mart.backfill(awkward_extracts, [month])
    assert_stores_equal(mart, unbroken)


def test_rerun_with_empty_extracts_clears_all_stores(mart, tmp_path):
    extracts = write_extracts(
        tmp_path / "in",
        loans=[loan()],
        attributes=[applicant()],
        financials=[finances()],
        clickstream=[clicks()],
    )
    mart.backfill(extracts, [JAN])
    assert {
        row.row_count for row in stores.count_store_rows(mart, [JAN]).collect()
    } == {1}
    mart.backfill(write_extracts(tmp_path / "in"), [JAN])
    assert {
        row.row_count for row in stores.count_store_rows(mart, [JAN]).collect()
    } == {0}
    assert {
        (row.row_count, row.first_month)
        for row in stores.describe_stores(mart).collect()
    } == {(0, None)}


def run_interrupted_backfill(monkeypatch, mart, extracts, store, **backfill_kwargs):
    """Run a backfill that is interrupted after a partial write of the given store's first month."""
    original_replace = MonthlyStore.replace

    def interrupted_replace(self, df, months, *lineage):
        if self.path != mart.stores[store].path:
            return original_replace(self, df, months, *lineage)
        original_replace(self, df.limit(3), months[:1])
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(MonthlyStore, "replace", interrupted_replace)
        mart.backfill(extracts, MONTHS, **backfill_kwargs)


@pytest.mark.parametrize(
    "store", ["bronze_financials", "silver_loans", "gold_features"]
)
def test_restart_matches_uninterrupted_run_and_skips_completed_stores(
    mart, unbroken, awkward_extracts, monkeypatch, store
):
    run_interrupted_backfill(monkeypatch, mart, awkward_extracts, store)
    completed_files = {
        file for file in list_data_files(mart) if "bronze/loans" in str(file)
    }
    mart.backfill(awkward_extracts, MONTHS)
    assert_stores_equal(mart, unbroken)
    assert completed_files and completed_files <= list_data_files(mart)


def test_interrupted_run_is_not_resumed_with_different_arguments(
    mart, unbroken, awkward_extracts, monkeypatch
):
    run_interrupted_backfill(
        monkeypatch,
        mart,
        awkward_extracts,
        "gold_features",
        definition=LabelDefinition(90, 3),
    )
    mart.backfill(awkward_extracts, MONTHS)
    assert_stores_equal(mart, unbroken)


def test_interrupted_run_is_not_resumed_with_redelivered_extracts(
    mart, tmp_path, monkeypatch
):
    loan_row = loan(snapshot_date=MONTHS[0])
    run_interrupted_backfill(
        monkeypatch,
        mart,
        write_extracts(tmp_path / "in", loans=[loan_row]),
        "gold_labels",
        branches=["labels"],
    )
    mart.backfill(
        write_extracts(tmp_path / "in", loans=[loan_row] * 5),
        MONTHS,
        branches=["labels"],
    )
    assert mart.gold_labels.read().count() == 5


def test_missing_upstream_months_raise_without_deleting_data(unbroken):
    files_before = list_data_files(unbroken)
    with pytest.raises(MissingMonthsError):
        unbroken.build_labels([*MONTHS, JAN])
    assert list_data_files(unbroken) == files_before


def test_empty_month_range_is_noop(unbroken, awkward_extracts):
    files_before = list_data_files(unbroken)
    empty_range = month_starts("2023-09-01", "2023-08-31")
    unbroken.backfill(awkward_extracts, empty_range)
    unbroken.build_labels(empty_range, LabelDefinition(90, 9))
    assert list_data_files(unbroken) == files_before


def test_csv_extracts_with_uppercase_headers_match_parquet_extracts(
    spark, mart, sample_extracts, tmp_path
):
    extracts = sample_extracts("sf0.001")
    parquet_mart = Datamart(spark, str(tmp_path / "from_parquet"))
    for source in MONTHLY_SOURCES:
        df = read_extract(spark, extracts, source)
        uppercase_df = df.toDF(*map(str.upper, df.columns)).select(
            *reversed(df.columns)
        )
        csv_files.export_csv(
            uppercase_df, str(tmp_path / "csv" / f"{source.table}.csv")
        )
    mart.backfill(str(tmp_path / "csv"), MONTHS)
    parquet_mart.backfill(extracts, MONTHS)
    assert_stores_equal(
        mart,
        parquet_mart,
        ["silver_loans", "silver_features", "gold_labels", "gold_features"],
    )


def test_single_malformed_value_changes_inferred_column_type(spark, tmp_path):
    attributes = [
        applicant(),
        applicant(age="38_", name="two\nlines", snapshot_date=FEB),
    ]
    extracts = write_extracts(
        tmp_path, loans=[loan()], attributes=attributes, financials=[finances()]
    )
    types = {
        row[:2]: row[2:]
        for row in stores.bronze_inferred_types(
            spark, extracts, [JAN, FEB, MAR]
        ).collect()
    }
    assert types["attributes", "age"] == ("string", "int")
    assert types["financials", "interest_rate"] == ("int", "int")
    assert types["loans", "balance"] == ("double", "float")
    assert types["attributes", "ssn"] == ("string", None)


def test_silver_and_gold_features_exclude_pii(spark, unbroken):
    for store in (unbroken.silver_features, unbroken.gold_features):
        assert {"name", "ssn"}.isdisjoint(
            spark.read.option("mergeSchema", True).parquet(store.path).columns
        )


def test_silver_build_logs_cleaned_and_null_counts(mart, tmp_path, caplog):
    attributes = [applicant(age=age) for age in ("38", "38_", "_", None)]
    with caplog.at_level(logging.INFO, "creditloom"):
        mart.backfill(
            write_extracts(tmp_path / "in", attributes=attributes),
            [JAN],
            branches=["features"],
        )
    assert "age: 2 values cleaned, 2 null" in caplog.messages


def test_spark_job_count_is_independent_of_month_count(
    spark, awkward_extracts, tmp_path
):
    def count_spark_jobs(months):
        job_group = f"{len(months)} months"
        spark.sparkContext.setJobGroup(job_group, job_group)
        mart = Datamart(spark, str(tmp_path / str(len(months))))
        mart.land_extract(LOANS, awkward_extracts, months)
        mart.build_silver_loans(months)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert (
        0
        < count_spark_jobs(month_starts("2023-01-01", "2024-12-01"))
        == count_spark_jobs([JAN])
    )


def test_corrections_rerun_only_affected_months(spark, mart):
    months = [JAN, FEB, MAR]
    loans_df = create_source_df(
        spark, LOANS, [loan(snapshot_date=month) for month in months]
    )
    mart.run_label_branch(loans_df, months)
    march_files = {file for file in list_data_files(mart) if str(MAR) in str(file)}
    corrections = [
        loan_correction(1, 1, overdue_amt=100.0),
        loan_correction(2, 1, snapshot_date=FEB, is_deleted=True),
    ]
    assert maintenance.rerun_corrected_months(
        mart, loans_df, create_source_df(spark, CORRECTIONS, corrections), months
    ) == [JAN, FEB]
    assert_rows_equal(
        mart.gold_labels.read().select("snapshot_date", "label"), [(JAN, 1), (MAR, 0)]
    )
    assert march_files <= list_data_files(mart)


def test_corrections_merge_is_independent_of_order_and_batching(
    spark, awkward_extracts, tmp_path
):
    history_df = revisions.to_loan_history(read_extract(spark, awkward_extracts, LOANS))
    corrections_df = read_extract(spark, awkward_extracts, CORRECTIONS)
    table = maintenance.open_loan_history_table(spark, str(tmp_path))
    table.load_once(history_df)
    for batch_filter in (
        "day(received_at) = 3",
        "day(received_at) < 3",
        "day(received_at) = 1",
    ):
        table.merge(corrections_df.filter(batch_filter), revisions.merge_corrections)
    assert_rows_equal(
        table.read(), revisions.merge_corrections(history_df, corrections_df).collect()
    )


def test_subsequent_merge_preserves_previously_merged_corrections(spark, tmp_path):
    for corrections in (
        [loan_correction(2, 9, balance=1.0)],
        [loan_correction(1, 1, balance=2.0)],
    ):
        extracts = write_extracts(
            tmp_path / "in", loans=[loan(), loan()], corrections=corrections
        )
        merged_df = maintenance.loan_corrections_merge(
            spark, extracts, str(tmp_path / "out")
        )
        assert_rows_equal(merged_df.select("balance", "correction_id"), [(1.0, 2)])


def test_latest_features_upsert_is_idempotent_and_order_independent(spark, unbroken):
    august, september = ([month] for month in MONTHS)
    single_batch_df = maintenance.latest_features_upsert(spark, unbroken, [MONTHS])
    assert_rows_equal(
        maintenance.latest_features_upsert(
            spark, unbroken, [september, august, september]
        ),
        single_batch_df.collect(),
    )
