"""Tests for store versioning: crash recovery, rollback, expiry and purging. All IDs and notes are synthetic."""

import gzip
import json
import re
from contextlib import suppress
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from creditloom import files
from creditloom.operators.joins import build_lookup_filter
from creditloom.plans import retention, versions
from creditloom.plans.datamart import Datamart
from creditloom.schemas import CUSTOMER_SOURCES, DATE, INT, LOANS, TEXT, make_schema
from creditloom.sources import month_figures, monthly_store
from creditloom.sources.monthly_store import MonthlyStore
from creditloom.workspace import create_small_df
from tests.builders import (
    FEB,
    JAN,
    MAR,
    applicant,
    clicks,
    finances,
    create_source_df,
    loan,
)
from tests.comparison import assert_rows_equal
from tests.test_query_plans import get_query_plan

NOTES_SCHEMA = make_schema(note=TEXT, snapshot_date=DATE, number=INT)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def inject_crash(monkeypatch, crash_step, *targets):
    """Patch the ``(owner, name)`` targets to raise ``SimulatedCrash`` at the zero-based ``crash_step``.

    Each call to a target counts as two steps: one before it runs and one after it returns.
    """
    step_counter = count()

    def with_crash(func):
        def wrapper(*args, **kwargs):
            if next(step_counter) == crash_step:
                raise SimulatedCrash
            result = func(*args, **kwargs)
            if next(step_counter) == crash_step:
                raise SimulatedCrash
            return result

        return wrapper

    for owner, name in targets:
        monkeypatch.setattr(owner, name, with_crash(getattr(owner, name)))


def create_notes_df(spark, *rows):
    return create_small_df(spark, rows, NOTES_SCHEMA).coalesce(1)


def list_data_files(root):
    return set(Path(root).rglob("part-*"))


@pytest.fixture
def store(spark, tmp_path):
    return MonthlyStore(spark, str(tmp_path / "store"), NOTES_SCHEMA)


@pytest.fixture
def mart(spark, tmp_path):
    return Datamart(spark, str(tmp_path / "mart"))


def publish(mart, *overdue_amounts):
    """Publish one loan record per month, starting in January, with the given overdue amounts."""
    rows = [
        loan(snapshot_date=month, overdue_amt=amount)
        for month, amount in zip((JAN, FEB), overdue_amounts)
    ]
    return versions.publish_loans(
        mart, create_source_df(mart.spark, LOANS, rows), [JAN, FEB], "arrears"
    )


def test_replace_is_atomic_at_every_crash_point(spark, store, monkeypatch):
    old_rows = [("old", JAN, 1), ("old", FEB, 1)]
    new_rows = [("new", JAN, 2)]
    snapshots = []
    store.replace(create_notes_df(spark, *old_rows), [JAN, FEB])
    targets = (
        (MonthlyStore, "_write"),
        (MonthlyStore, "_write_empty"),
        (files, "leave_marker"),
        (files, "write_once"),
    )
    for crash_step in range(2 * len(targets)):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            inject_crash(patch, crash_step, *targets)
            store.replace(create_notes_df(spark, *new_rows), [JAN, FEB])
        snapshots.append(
            sorted(MonthlyStore(spark, store.path, NOTES_SCHEMA).read().collect())
        )
    assert snapshots == [old_rows] * 7 + [new_rows]
    assert store.unneeded_folders()
    store.manifest.expire([1])
    assert not store.unneeded_folders() and len(list_data_files(store.path)) == 2


def test_reads_are_snapshot_isolated_and_partition_can_be_overwritten_from_itself(
    spark, store
):
    store.replace(create_notes_df(spark, ("a", JAN, 1), ("b", JAN, 2)), [JAN])
    snapshot_df = store.read()
    store.replace(snapshot_df.filter("number = 2"), [JAN])
    assert (snapshot_df.count(), store.read().count()) == (2, 1)


def test_interrupted_publish_is_not_visible_and_completes_on_retry(mart, monkeypatch):
    assert publish(mart, 0.0, 0.0) == 1
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, 1, (Datamart, "build_labels"))
        publish(mart, 100.0)
    assert_rows_equal(
        versions.compute_loan_totals(mart, [JAN, FEB]),
        [(JAN, 1, 0, 1, 0), (FEB, 1, 0, 1, 0)],
    )
    assert publish(mart, 100.0) == 2
    assert_rows_equal(
        versions.compute_loan_totals(mart, [JAN, FEB]),
        [(JAN, 1, 31, 1, 1), (FEB, 0, 0, 0, 0)],
    )


def test_expire_preserves_in_progress_publication(spark, mart):
    with mart.publication("slow") as draft:
        draft.store("notes", NOTES_SCHEMA).replace(
            create_notes_df(spark, ("a", JAN, 1)), [JAN]
        )
        mart.manifest.expire([])
    assert_rows_equal(mart.store("notes", NOTES_SCHEMA).read(), [("a", JAN, 1)])


def test_fingerprints_ignore_row_order_and_detect_duplicates_and_swapped_values(
    spark, tmp_path
):
    schema = make_schema(left=TEXT, right=TEXT, snapshot_date=DATE)
    store = MonthlyStore(spark, str(tmp_path), schema)
    rows = [("x", None, JAN), ("y", "z", JAN), ("y", "z", JAN), ("y", "z", FEB)]
    store.replace(create_small_df(spark, rows, schema), [JAN, FEB])

    def get_changed_months(new_rows):
        return store.changed_months(
            create_small_df(spark, new_rows, schema).repartition(3), [JAN, FEB, MAR]
        )

    assert get_changed_months(rows[::-1]) == [MAR]
    assert (
        get_changed_months([(None, "x", JAN), *rows[1:]])
        == get_changed_months(rows + rows[1:3])
        == [JAN, MAR]
    )
    assert get_changed_months(rows[:3]) == [FEB, MAR]


def test_superseding_appends_upsert_by_key_before_and_after_compaction(
    spark, store, monkeypatch
):
    monkeypatch.setattr(monthly_store, "MAX_PARTS", 3)
    rng, expected = Random(0), [
        (f"n{i}", month, 0) for i in range(200) for month in (JAN, FEB)
    ]
    store.replace(create_notes_df(spark, *expected), [JAN, FEB])
    base_folders = store.folders()
    for batch_id in range(1, 8):
        rows = [
            (rng.choice(["n1", "n2", "new", None]), rng.choice([JAN, FEB]), batch_id)
            for _ in range(4)
        ]
        expected = [
            row
            for row in expected
            if row[0] is None or row[:2] not in {new_row[:2] for new_row in rows}
        ] + rows
        store.append(create_notes_df(spark, *rows), [JAN, FEB], superseding="note")
        store.compact()
        assert_rows_equal(store.read(), expected)
    assert set(base_folders) < set(store.folders()) and len(store.folders()) <= 6
    assert sum(store.row_counts([JAN, FEB]).values()) == len(expected)
    with pytest.raises(ValueError, match="supersede"):
        store.append(create_notes_df(spark, ("n1", JAN, 9)), [JAN])


def test_files_are_sorted_by_lookup_column_and_lookup_filter_is_pushed_down(
    spark, tmp_path
):
    store = MonthlyStore(spark, str(tmp_path), NOTES_SCHEMA, lookup_column="number")
    store.append(
        create_notes_df(
            spark,
            *(("a", month, -number) for number in range(50) for month in (JAN, FEB)),
        ),
        [JAN, FEB, MAR],
    )
    assert [
        pq.read_table(file)["number"].to_pylist() for file in list_data_files(tmp_path)
    ] == [[*range(-49, 1)]] * 2
    filtered_df = store.read().filter(
        build_lookup_filter(
            create_notes_df(spark, ("", JAN, -3), ("", JAN, 7), ("", JAN, None)),
            "number",
        )
    )
    assert (
        "In(number" in re.search("PushedFilters: .*", get_query_plan(filtered_df))[0]
        and filtered_df.count() == 2
    )


def test_interrupted_purges_keep_stores_readable_and_retry_erases_customer_data(
    spark, mart, monkeypatch
):
    monkeypatch.setattr(month_figures, "MIN_FREQUENT_ROWS", 1)
    builders = zip(
        (LOANS, *CUSTOMER_SOURCES), (loan, applicant, finances, clicks), strict=True
    )
    source_rows = (
        (source, [build_row(customer_id="stays"), build_row(customer_id="forgotten")])
        for source, build_row in builders
    )
    mart.refresh(
        {
            source.name: create_source_df(spark, source, rows)
            for source, rows in source_rows
        },
        [JAN],
    )
    active_customers_df = create_small_df(spark, [("stays",)], "_customer string")

    def read_file_bytes(file):
        return (
            gzip.decompress(file.read_bytes())
            if file.suffix == ".gz"
            else file.read_bytes()
        )

    def count_files_with_purged_id():
        stored_files = (file for file in Path(mart.root).rglob("*") if file.is_file())
        texts = (
            str(
                pq.read_table(file)
                if file.suffix == ".parquet"
                else read_file_bytes(file)
            )
            for file in stored_files
        )
        return sum("forgotten" in text for text in texts)

    crash_cases = (
        ((MonthlyStore, "_write"), 5, 2),
        ((files, "write_once"), 0, 2),
        ((files, "remove"), 3, 1),
    )
    for target, crash_step, expected_count in crash_cases:
        with monkeypatch.context() as patch, suppress(SimulatedCrash):
            inject_crash(patch, crash_step, target)
            retention.purge(mart, active_customers_df)
        assert count_files_with_purged_id() and {
            store.read().count() for store in Datamart(spark, mart.root).stores.values()
        } == {expected_count}
    assert not any(retention.purge(mart, active_customers_df).values())
    assert not count_files_with_purged_id() and len(mart.manifest.history()) == 1
