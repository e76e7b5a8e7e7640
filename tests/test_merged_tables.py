"""Tests for MergedTable: files written by merges and upserts, and read consistency after a crash at any step."""

from contextlib import suppress
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from creditloom import files
from creditloom.schemas import INT, make_schema
from creditloom.sources import merged_table
from creditloom.sources.merged_table import MergedTable, partition_by_key
from creditloom.workspace import create_small_df
from tests.comparison import assert_rows_equal
from tests.test_versions import SimulatedCrash, inject_crash, list_data_files

KEY_VALUE_SCHEMA = make_schema(key=INT, value=INT)


def highest(stored, new):
    return stored.unionByName(new).groupBy("key").agg(F.max("value").alias("value"))


def create_key_value_df(spark, *rows):
    return create_small_df(spark, rows, KEY_VALUE_SCHEMA).coalesce(1)


def make_rows_with_overrides(overrides):
    return [(key, overrides.get(key, 1)) for key in range(20)]


def to_local_paths(uris):
    return {Path(urlparse(uri).path) for uri in uris}


@pytest.fixture
def empty(spark, tmp_path):
    return MergedTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        partition_by_key("key", 4),
        highest,
        "key",
    )


@pytest.fixture
def table(spark, empty):
    empty.load_once(create_key_value_df(spark, *reversed(make_rows_with_overrides({}))))
    return empty


def test_merge_rewrites_only_affected_partitions(spark, table):
    files_before = list_data_files(table.path)
    snapshot_df = table.read()
    table.merge(create_key_value_df(spark, (3, 5), (3, 0)), highest)
    assert (
        len({file.parent for file in list_data_files(table.path) ^ files_before}) == 1
    )
    assert_rows_equal(table.read(), make_rows_with_overrides({3: 5}))
    assert_rows_equal(snapshot_df, make_rows_with_overrides({}))


@pytest.mark.parametrize("step", range(6))
def test_upsert_is_atomic_and_retryable_after_crash_at_any_step(
    spark, table, monkeypatch, step
):
    updates = dict.fromkeys(range(6), 7)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, step, (DataFrameWriter, "parquet"), (files, "write_once"))
        table.upsert(create_key_value_df(spark, *updates.items()))
    reopened_table = replace(table)
    assert_rows_equal(
        reopened_table.read(), make_rows_with_overrides(updates if step == 5 else {})
    )
    reopened_table.upsert(create_key_value_df(spark, *updates.items()))
    assert_rows_equal(reopened_table.read(), make_rows_with_overrides(updates))


def test_load_once_reruns_after_crash_and_is_noop_after_success(
    spark, empty, monkeypatch
):
    with monkeypatch.context() as patch, suppress(SimulatedCrash):
        inject_crash(patch, 0, (files, "write_once"))
        empty.load_once(create_key_value_df(spark, (1, 1)))
    assert empty.read().isEmpty()
    for value in (2, 3):
        empty.load_once(create_key_value_df(spark, (None, value)))
    assert_rows_equal(empty.read(), [(None, 2)])


def test_small_upserts_do_not_rewrite_base_files_until_compaction(
    spark, empty, tmp_path
):
    empty.upsert(create_key_value_df(spark))
    empty.upsert(spark.range(50_000).selectExpr("int(id) AS key", "1 AS value"))
    files_before = list_data_files(tmp_path / "merged")
    for rows in ([(3, 5)], [], [(3, 5)]):
        empty.upsert(create_key_value_df(spark, *rows))
    assert list_data_files(tmp_path / "merged") == files_before
    assert_rows_equal(empty.read().groupBy("value").count(), [(1, 49_999), (5, 1)])

    empty.upsert(spark.range(30_000).selectExpr("int(id) AS key", "2 AS value"))
    assert (
        to_local_paths(empty.read().inputFiles())
        == list_data_files(tmp_path / "merged") - files_before
    )
    assert_rows_equal(
        empty.read().groupBy("value").count(), [(1, 20_000), (2, 29_999), (5, 1)]
    )


def test_exceeding_max_deltas_compacts_and_deletes_delta_files(
    spark, table, monkeypatch
):
    monkeypatch.setattr(merged_table, "MAX_DELTAS", 1)
    table = replace(table, kept_versions=1)
    for key in (3, 4):
        table.upsert(create_key_value_df(spark, (key, 9)))
    assert (
        to_local_paths(table.read().inputFiles())
        == list_data_files(table.path)
        == list_data_files(f"{table.path}/merged")
    )
    assert_rows_equal(table.read(), make_rows_with_overrides({3: 9, 4: 9}))


def test_lookup_prunes_partitions_and_files_are_sorted_by_key(spark, table):
    table.upsert(create_key_value_df(spark, (3, 5), (4, 6)))
    result_df = table.read_around(create_key_value_df(spark, (3, None)))
    assert_rows_equal(result_df, [(3, 5)])
    (base_file,) = to_local_paths(result_df.inputFiles()) & list_data_files(
        f"{table.path}/merged"
    )
    keys = pq.ParquetFile(base_file).read()["key"].to_pylist()
    assert len(keys) > 1 and keys == sorted(keys)


def test_previous_version_can_be_read_and_restored(spark, table):
    table.upsert(create_key_value_df(spark, (3, 5)))
    table.manifest.restore(1)
    assert_rows_equal(table.read(), make_rows_with_overrides({}))
    assert_rows_equal(table.read(version=2), make_rows_with_overrides({3: 5}))
