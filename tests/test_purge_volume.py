"""Test shuffle volume and output files when building and purging the stores. All data is synthetic."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from creditloom.operators import customers, joins
from creditloom.plans import retention
from creditloom.plans.datamart import Datamart
from creditloom.schemas import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LOANS
from creditloom.sources import monthly_store
from tests.builders import FEB, JAN, applicant, clicks, finances, create_source_df, loan
from tests.comparison import assert_rows_equal
from tests.volume import generate_loans_df, count_shuffled_rows


def test_stores_are_compressed_and_bronze_is_csv_with_header(spark, tmp_path):
    mart = Datamart(spark, str(tmp_path))
    mart.refresh(
        {"loans": create_source_df(spark, LOANS, [loan(loan_id='a,"b"\nc')])},
        [JAN, FEB],
    )
    for partition_dir in mart.bronze["loans"].folders():
        (file,) = Path(partition_dir).glob("part-*")
        assert gzip.decompress(file.read_bytes()).startswith(b"loan_id,customer_id,")
    (file,) = Path(mart.silver_loans.folders([JAN])[0]).glob("part-*")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
    assert_rows_equal(mart.silver_loans.read().select("loan_id"), [('a,"b"\nc',)])


@pytest.mark.parametrize(("limit", "shuffled", "files"), [(2**40, 4000, 2), (0, 0, 8)])
def test_only_small_extracts_are_shuffled_on_ingestion(
    spark, tmp_path, monkeypatch, limit, shuffled, files
):
    monkeypatch.setattr(monthly_store, "MAX_REGROUPED_BYTES", limit)
    mart = Datamart(spark, str(tmp_path))
    loans_df = generate_loans_df(spark, 4000)
    assert (
        count_shuffled_rows(spark, lambda: mart.land(LOANS, loans_df, [JAN, FEB]))
        == shuffled
    )
    assert (
        mart.bronze["loans"].read().count() == 4000
        and len(list(tmp_path.rglob("part-*"))) == files
    )


def test_clickstream_features_are_cast_to_numeric_before_join(spark):
    raw_clicks_df = create_source_df(spark, CLICKSTREAM, [clicks(fe_1=7)]).selectExpr(
        "customer_id", "snapshot_date", "string(fe_1) fe_1"
    )
    applicants_df = create_source_df(spark, ATTRIBUTES, [applicant()])
    financials_df = create_source_df(spark, FINANCIALS, [finances()])
    assert (
        customers.join_customer_sources(applicants_df, financials_df, raw_clicks_df)
        .first()
        .fe_1
        == 7.0
    )


@pytest.mark.parametrize(
    ("blocks", "kind"), [(1, "bigint"), (2**16, "bigint"), (2**16, "int")]
)
def test_bloom_anti_join_is_exact_regardless_of_filter_saturation(
    either_spark, low_skew_limits, monkeypatch, blocks, kind
):
    monkeypatch.setattr(joins, "FILTER_BLOCKS", blocks)
    df = either_spark.range(3000).selectExpr(
        "id AS `a.b`", "nullif(if(id % 10 = 0, 3, id % 2000), 6) AS key"
    )
    excluded_keys_df = either_spark.range(0, 2000, 3).selectExpr(
        f"CAST(nullif(id, 9) AS {kind}) AS key"
    )
    expected = (
        df.join(excluded_keys_df, "key", "left_anti").select("`a.b`", "key").collect()
    )
    assert_rows_equal(joins.bloom_anti_join(df, excluded_keys_df, ["key"]), expected)


def test_purge_shuffles_retained_rows_only_to_identify_expired_rows(
    uncoalesced_spark, tmp_path
):
    spark = uncoalesced_spark
    mart = Datamart(spark, str(tmp_path))
    mart.land(LOANS, generate_loans_df(spark, 4000), [JAN, FEB])
    active_customers_df = spark.range(1, 100).selectExpr("concat('c', id) AS _customer")
    assert (
        count_shuffled_rows(spark, lambda: retention.purge(mart, active_customers_df))
        < 4500
    )
    assert mart.bronze["loans"].row_counts([JAN, FEB]) == {JAN: 1960, FEB: 2000}
