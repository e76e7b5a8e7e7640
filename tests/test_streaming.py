"""Stream jobs across stops, failures and rows that arrive out of order."""

import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from creditloom.operators import joins
from creditloom.plans.datamart import Datamart
from creditloom.schemas import ATTRIBUTES, CLICKSTREAM, CORRECTIONS, FINANCIALS, LOANS
from creditloom.sources import merged_table, monthly_store
from creditloom.streaming import job as stream_job
from creditloom.streaming.features import SilverFeatures
from creditloom.streaming.job import replay
from creditloom.streaming.loans import (
    BronzeLoans,
    CorrectedLoans,
    GoldLabels,
    LoanStatus,
)
from creditloom.streaming.monitors import BadRateMonitor
from tests.builders import (
    APR,
    FEB,
    JAN,
    MAR,
    NAN,
    applicant,
    clicks,
    loan_correction,
    write_inbox_file,
    finances,
    create_source_df,
    loan,
    write_extracts,
)
from tests.comparison import assert_rows_equal


@pytest.fixture
def feed(spark, tmp_path):
    """Delivers rows, runs a fresh job object on the same folders, and returns its result."""

    def run(job_type, *deliveries):
        for source, rows in deliveries:
            write_inbox_file(tmp_path / "inbox", source, rows)
        job = job_type(spark, str(tmp_path / "inbox"), str(tmp_path / "job"))
        job.run()
        return job.read()

    return run


def make_job_crashing_before_commit(job_type, method):
    """The job, but dying when a batch has been written and Spark has not yet recorded it as done."""

    def write_and_die(self, *arguments):
        getattr(job_type, method)(self, *arguments)
        raise RuntimeError("lost")

    return type(job_type.__name__, (job_type,), {method: write_and_die})


def test_bronze_appends_once_and_feeds_the_silver_stage(spark, feed, tmp_path):
    feed(
        BronzeLoans,
        (
            LOANS,
            [
                loan(),
                loan(snapshot_date=None),
                loan(snapshot_date=date(2023, 1, 15), balance=NAN),
            ],
        ),
    )
    feed(
        BronzeLoans,
        (
            LOANS,
            [loan(), loan(loan_id="", snapshot_date=date(2030, 1, 1), balance=None)],
        ),
    )
    assert_rows_equal(
        feed(BronzeLoans),
        [(JAN, 2, 1, 800.0), (None, 2, 1, 400.0), (date(2030, 1, 1), 1, 0, 0.0)],
    )

    mart = Datamart(spark, str(tmp_path / "job"))
    january = tmp_path / "job" / "bronze" / "loans" / f"snapshot_date={JAN}"
    (january / "left-by-a-lost-task.csv").write_text(
        next(january.glob("part-*")).read_text()
    )
    assert mart.build_silver_loans([JAN]) == {JAN: 2}
    with pytest.raises(RuntimeError, match="written by a stream"):
        mart.land(LOANS, create_source_df(spark, LOANS, []), [JAN])


def test_labels_are_published_once_across_resends_and_a_failure(feed):
    feed(GoldLabels, (LOANS, [loan(), loan(), loan(loan_id=None)]))
    with pytest.raises(StreamingQueryException, match="lost"):
        feed(
            make_job_crashing_before_commit(GoldLabels, "publish"),
            (LOANS, [loan(), loan(loan_id=""), loan(overdue_amt=100.0)]),
        )
    assert_rows_equal(
        feed(GoldLabels).select("loan_id", "label"), [("L1", 0), ("L1", 1), (None, 0)]
    )


def test_late_report_updates_the_worst_but_not_the_current_status(feed):
    feed(
        LoanStatus,
        (
            LOANS,
            [
                loan(snapshot_date=APR, balance=5.0),
                loan(snapshot_date=APR, overdue_amt=1.0, balance=1.0),
            ],
        ),
    )
    with pytest.raises(StreamingQueryException, match="lost"):
        feed(
            make_job_crashing_before_commit(LoanStatus, "upsert"),
            (LOANS, [loan(snapshot_date=MAR, overdue_amt=200.0)]),
        )
    assert_rows_equal(feed(LoanStatus), [("L1", APR, 31, 5.0, 59, MAR)])


def test_older_correction_does_not_undo_a_delete_but_a_newer_one_does(feed):
    deleted = loan_correction(1, 10, is_deleted=True)
    older = loan_correction(2, 5)
    newer = loan_correction(3, 10, balance=None)
    feed(CorrectedLoans, (CORRECTIONS, [deleted]))
    assert feed(CorrectedLoans, (CORRECTIONS, [older, deleted])).isEmpty()
    with pytest.raises(StreamingQueryException, match="lost"):
        feed(
            make_job_crashing_before_commit(CorrectedLoans, "upsert"),
            (CORRECTIONS, [newer, newer, older]),
        )
    assert_rows_equal(
        feed(CorrectedLoans).select("correction_id", "balance", "versions"),
        [(3, None, 3)],
    )


def test_batch_that_died_between_ledger_and_table_is_counted_once(
    spark, feed, tmp_path, monkeypatch
):
    upsert = merged_table.MergedTable.upsert

    def ledger_only(table, changes):
        if not table.path.endswith("ledger"):
            raise RuntimeError("lost")
        upsert(table, changes)

    shown = ["correction_id", "versions"]
    job = CorrectedLoans(spark, str(tmp_path / "inbox"), str(tmp_path / "job"))
    feed(CorrectedLoans, (CORRECTIONS, [loan_correction(1, 5)]))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(merged_table.MergedTable, "upsert", ledger_only)
        feed(
            CorrectedLoans,
            (CORRECTIONS, [loan_correction(1, 5), loan_correction(2, 10)]),
        )
    assert_rows_equal(job.read().select(shown), [(1, 1)])
    assert_rows_equal(feed(CorrectedLoans).select(shown), [(2, 2)])
    (ledger_file,) = job._ledger.read().inputFiles()
    assert spark.read.parquet(ledger_file).count() == 2


def test_late_match_replaces_the_row_with_nulls(spark, feed, tmp_path):
    shown = ["snapshot_date", "interest_rate", "fe_1"]
    first = (
        (ATTRIBUTES, [applicant()]),
        (FINANCIALS, []),
        (CLICKSTREAM, [clicks(snapshot_date=FEB)]),
    )
    assert_rows_equal(feed(SilverFeatures, *first).select(shown), [(JAN, None, None)])
    second = (ATTRIBUTES, [applicant(snapshot_date=FEB)]), (
        FINANCIALS,
        [finances(), finances()],
    )
    with pytest.raises(StreamingQueryException, match="lost"):
        feed(make_job_crashing_before_commit(SilverFeatures, "update"), *second)
    assert_rows_equal(
        feed(SilverFeatures).select(shown),
        [(JAN, 10, None), (JAN, 10, None), (FEB, None, 1.0)],
    )
    assert {"name", "ssn"}.isdisjoint(
        spark.read.parquet(str(tmp_path / "job" / "arrivals")).columns
    )


@pytest.mark.parametrize("lookup_limit", [joins.MAX_LOOKUP_VALUES, 0])
def test_a_batch_writes_only_the_rows_of_its_own_customers(
    spark, feed, tmp_path, monkeypatch, lookup_limit
):
    monkeypatch.setattr(joins, "MAX_LOOKUP_VALUES", lookup_limit)
    ids = [f"c{number}" for number in range(5000)] + [None, "", " "]
    applicants = [
        applicant(customer_id=one, snapshot_date=day)
        for one in ids
        for day in (JAN, FEB)
    ]
    feed(SilverFeatures, (ATTRIBUTES, applicants), (FINANCIALS, []), (CLICKSTREAM, []))
    before = set((tmp_path / "job" / "silver").rglob("*.parquet"))
    late = [finances(customer_id=f" C{number} ") for number in range(1000)] + [
        finances(customer_id=None)
    ]
    stored = feed(
        SilverFeatures, (FINANCIALS, late), (ATTRIBUTES, [applicant(customer_id="")])
    )
    after = set((tmp_path / "job" / "silver").rglob("*.parquet"))
    assert (
        before < after and spark.read.parquet(*map(str, after - before)).count() == 1001
    )
    matched = stored.filter("interest_rate IS NOT NULL").select(
        "customer_id", "snapshot_date"
    )
    assert_rows_equal(matched, [(one, JAN) for one in ids[:1000]])
    assert stored.count() == len(applicants) + 1


def test_readers_get_the_whole_previous_store_until_a_batch_is_published(
    spark, feed, tmp_path, monkeypatch
):
    def die(_):
        raise RuntimeError("lost")

    monkeypatch.setattr(monthly_store, "MAX_PARTS", 1)
    monkeypatch.setattr(stream_job, "KEPT_VERSIONS", 1)
    feed(
        SilverFeatures,
        (ATTRIBUTES, [applicant(), applicant(snapshot_date=FEB)]),
        (FINANCIALS, []),
        (CLICKSTREAM, []),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(monthly_store.MonthlyStore, "compact", die)
        feed(SilverFeatures, (FINANCIALS, [finances()]))
    store = Datamart(spark, str(tmp_path / "job")).silver_features
    assert_rows_equal(
        store.read().select("snapshot_date", "interest_rate"),
        [(JAN, None), (FEB, None)],
    )
    assert_rows_equal(
        feed(SilverFeatures).select("snapshot_date", "interest_rate"),
        [(JAN, 10), (FEB, None)],
    )
    assert (
        len(list((tmp_path / "job" / "silver").rglob("*.parquet")))
        == len(store.folders())
        == 2
    )


def test_label_and_feature_streams_share_a_folder(feed):
    feed(GoldLabels, (LOANS, [loan()]))
    assert (
        feed(
            SilverFeatures,
            (ATTRIBUTES, [applicant()]),
            (FINANCIALS, []),
            (CLICKSTREAM, []),
        ).count()
        == 1
    )
    assert feed(GoldLabels, (LOANS, [loan(loan_id="L2")])).count() == 2


def test_late_report_counts_in_its_own_month(feed):
    feed(BadRateMonitor, (LOANS, [loan(), loan(snapshot_date=FEB)]))
    figures = feed(BadRateMonitor, (LOANS, [loan(overdue_amt=100.0)]))
    assert_rows_equal(figures, [(JAN, 6, 2, 1, 0.5), (FEB, 6, 1, 0, 0.0)])


def test_running_job_picks_up_csv_files_as_they_arrive(spark, tmp_path):
    inbox = tmp_path / "inbox" / LOANS.table
    inbox.mkdir(parents=True)
    job = GoldLabels(spark, str(tmp_path / "inbox"), str(tmp_path / "job"), "csv")
    (query,) = job.start(every="100 milliseconds")
    try:
        draft = tmp_path / "january.csv"
        draft.write_text(
            ",".join(loan()).upper()
            + "\r\n"
            + ",".join(map(str, loan(overdue_amt=100.0).values()))
            + "\r\n"
        )
        draft.rename(inbox / draft.name)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.read(), [("L1", "C1", 1, "30dpd_6mob", JAN)])


def test_file_with_an_ancient_time_stamp_is_read(feed, tmp_path):
    feed(GoldLabels, (LOANS, [loan()]))
    known = set((tmp_path / "inbox" / LOANS.table).iterdir())
    write_inbox_file(tmp_path / "inbox", LOANS, [loan(loan_id="L2")])
    for restored in set((tmp_path / "inbox" / LOANS.table).iterdir()) - known:
        os.utime(restored, (0, 0))
    assert_rows_equal(feed(GoldLabels).select("loan_id"), [("L1",), ("L2",)])


def test_replay_parts_copies_and_leaves_no_personal_data(spark, tmp_path):
    extracts = write_extracts(tmp_path / "in", attributes=[applicant()] * 40)
    assert replay(SilverFeatures, spark, extracts, str(tmp_path / "job")).count() == 40
    delivered = spark.read.parquet(str(tmp_path / "job" / "inbox" / ATTRIBUTES.table))
    assert {"name", "ssn"}.isdisjoint(delivered.columns)
    assert delivered.select("_metadata.file_name").distinct().count() == 2


def test_replay_refuses_to_deliver_into_an_earlier_one(
    spark, awkward_extracts, tmp_path
):
    (tmp_path / "inbox").mkdir()
    with pytest.raises(FileExistsError):
        replay(GoldLabels, spark, awkward_extracts, str(tmp_path))
