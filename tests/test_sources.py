"""Test stores, exports and working directories. The corrupted strings are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.types import ArrayType

from creditloom import workspace
from creditloom.schemas import DATE, FLOAT, INT, TEXT, make_schema
from creditloom.sources import csv_files
from creditloom.sources.monthly_store import (
    MissingMonthsError,
    MonthlyStore,
    read_dated_folders,
)
from creditloom.sources.tables import save_table
from creditloom.workspace import create_small_df
from tests.builders import APR, FEB, JAN, MAR
from tests.comparison import assert_rows_equal

NOTES_SCHEMA = make_schema(note=TEXT, snapshot_date=DATE, number=INT)
EDGE_CASE_TEXTS = [
    " x ",
    '"q", Jr',
    'a\\"b,',
    "a\\",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "#x",
    "\t",
    "é😀",
    '""',
    "\\N",
    "note",
    None,
]


@pytest.fixture(params=["parquet", "csv"])
def store(request, spark, tmp_path):
    return MonthlyStore(spark, str(tmp_path / "store"), NOTES_SCHEMA, request.param)


def create_notes_df(spark, *rows):
    return create_small_df(spark, rows, NOTES_SCHEMA)


def test_store_round_trips_edge_case_strings(spark, store):
    rows = [(note, JAN, None) for note in EDGE_CASE_TEXTS]
    store.replace(create_notes_df(spark, *rows), [JAN])
    assert_rows_equal(store.read(), rows)


def test_replace_overwrites_only_requested_partitions_even_without_new_rows(
    spark, store
):
    store.replace(
        create_notes_df(spark, *(("old", month, 1) for month in (JAN, FEB, MAR))),
        [JAN, FEB, MAR],
    )
    new_df = create_notes_df(
        spark, ("new", JAN, 2), ("new", JAN, 2), ("stray", MAR, 2), ("undated", None, 2)
    )
    assert store.replace(new_df, [JAN, FEB, APR]) == {JAN: 2, FEB: 0, APR: 0}
    assert_rows_equal(store.read(), [("new", JAN, 2), ("new", JAN, 2), ("old", MAR, 1)])
    assert store.months() == [JAN, FEB, MAR, APR]


def test_empty_store_is_readable(spark, store):
    store.replace(create_notes_df(spark), [JAN])
    assert store.read().dtypes == create_notes_df(spark).dtypes
    assert store.read([JAN]).isEmpty()


def test_reading_missing_partition_raises(spark, store):
    store.replace(create_notes_df(spark, ("a", JAN, 1)), [JAN])
    with pytest.raises(MissingMonthsError, match="2023-02-01"):
        store.read([JAN, FEB])


def test_failed_write_preserves_existing_partition(spark, store):
    store.replace(create_notes_df(spark, ("old", JAN, 1)), [JAN])
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "if(id = 3, raise_error('lost'), 'new') AS note",
        f"DATE'{JAN}' AS snapshot_date",
        "int(id) AS number",
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        store.replace(failing_df, [JAN])
    assert_rows_equal(store.read(), [("old", JAN, 1)])


def test_aborted_write_leaves_partitions_unchanged_until_retried(
    spark, store, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    store.replace(
        create_notes_df(spark, *(("old", month, 1) for month in (JAN, FEB, MAR))),
        [JAN, FEB, MAR],
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(MonthlyStore, "_write_empty", raise_interrupt)
        store.replace(create_notes_df(spark, ("new", JAN, 2)), [JAN, FEB])
    assert_rows_equal(store.read(), [("old", month, 1) for month in (JAN, FEB, MAR)])

    store.replace(create_notes_df(spark, ("new", JAN, 2)), [JAN, FEB])
    assert_rows_equal(store.read(), [("new", JAN, 2), ("old", MAR, 1)])


def test_empty_csv_partition_has_header(spark, tmp_path):
    MonthlyStore(spark, str(tmp_path), NOTES_SCHEMA, "csv").replace(
        create_notes_df(spark), [JAN]
    )
    assert [
        file.read_text() for file in tmp_path.glob("*/snapshot_date=2023-01-01/*.csv")
    ] == ["note,number\n"]


def test_csv_partition_with_missing_column_raises(spark, tmp_path):
    store = MonthlyStore(spark, str(tmp_path), NOTES_SCHEMA, "csv")
    store.replace(create_notes_df(spark), [JAN])
    Path(store.folders()[0], "part.csv").write_text("number\n1\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="header"):
        store.read().collect()


def test_dates_are_parsed_from_directory_names(spark, tmp_path):
    root = tmp_path / "copied_2020_05_05"
    for name, row_id in (
        ("features_2023_01_01.parquet", 1),
        ("features_2023_02_01.parquet", 2),
        ("features_old", 3),
    ):
        spark.range(row_id, row_id + 1).write.parquet(str(root / name))
    assert_rows_equal(
        read_dated_folders(spark, f"{root}/features_*"), [(1, JAN), (2, FEB), (3, None)]
    )


def test_export_distinguishes_empty_strings_and_arrays_from_null(spark, tmp_path):
    schema = make_schema(note=TEXT, items=ArrayType(TEXT), amount=FLOAT)
    rows = [(note, [note or ""], 0.1) for note in EDGE_CASE_TEXTS] + [
        ("", [], 3.4e38),
        (None, None, None),
    ]
    df = create_small_df(spark, rows, schema)
    csv_files.export_csv(df, str(tmp_path / "export"))
    assert_rows_equal(
        csv_files.read_export(spark, str(tmp_path / "export"), schema), df.collect()
    )


@pytest.mark.parametrize("write", [save_table, csv_files.export_csv])
def test_reports_and_exports_never_overwrite_existing_directory(spark, tmp_path, write):
    (tmp_path / "precious.txt").write_text("kept")
    with pytest.raises(AnalysisException, match="already exists"):
        write(create_notes_df(spark), str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "kept"


def test_csv_is_read_as_strings_unless_types_are_inferred(spark, tmp_path):
    path = tmp_path / "people.csv"
    path.write_text('name,age\n"""Test"", Jr",41\n')
    assert_rows_equal(csv_files.read_csv(spark, str(path)), [('"Test", Jr', "41")])
    assert_rows_equal(
        csv_files.read_csv(spark, str(path), infer_types=True), [('"Test", Jr', 41)]
    )


def test_csv_files_with_mismatched_column_order_raise(spark, tmp_path):
    (tmp_path / "a.csv").write_text("due,paid\n1,2\n")
    (tmp_path / "b.csv").write_text("paid,due\n2,1\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="header"):
        csv_files.read_csv(spark, str(tmp_path)).select("due").collect()


def test_intermediate_results_are_written_to_shared_directory(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        shared_dir in path
        for path in workspace.scratch_table(spark.range(3)).inputFiles()
    )
    assert workspace.resolve_output_dir(spark, "job").startswith(shared_dir)
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_only_inputs_with_too_few_files_are_repartitioned(spark, tmp_path):
    def create_parquet_df(num_files, num_rows):
        path = str(tmp_path / f"{num_files}-{num_rows}")
        spark.range(num_rows, numPartitions=num_files).selectExpr(
            "sha2(string(id), 256) AS text"
        ).write.parquet(path)
        return spark.read.parquet(path)

    for well_partitioned_df in (
        create_parquet_df(1, 10),
        create_parquet_df(16, 20_000),
    ):
        assert (
            workspace.repartition_small_input(well_partitioned_df)
            is well_partitioned_df
        )
    repartitioned_df = workspace.repartition_small_input(create_parquet_df(1, 20_000))
    assert repartitioned_df.rdd.getNumPartitions() >= min(
        spark.sparkContext.defaultParallelism, 2
    )
    assert repartitioned_df.distinct().count() == 20_000


def test_cluster_without_shared_directory_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
