"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest

from creditloom.catalog import JOBS
from creditloom.operators import loans
from creditloom.plans import inputs
from creditloom.plans.datamart import Datamart
from creditloom.policy import REPORTING_MONTHS
from tests.builders import FEB, JAN


def get_query_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def test_labels_need_no_shuffle(spark, awkward_extracts):
    assert "Exchange" not in get_query_plan(
        inputs.labels(spark, awkward_extracts, REPORTING_MONTHS)
    )


def test_extract_scan_pushes_down_month_filter_and_prunes_columns(
    spark, awkward_extracts
):
    plan = get_query_plan(JOBS["roll_rates"](spark, awkward_extracts))
    assert "In(snapshot_date" in re.search(r"PushedFilters: .*", plan)[0]
    assert (
        "ReadSchema: struct<loan_id:string,due_amt:double,overdue_amt:double,snapshot_date:date>"
        in plan
    )


def test_store_reads_prune_partitions_and_push_down_mob_filter(
    spark, awkward_extracts, tmp_path
):
    store = Datamart(spark, str(tmp_path)).silver_loans
    store.replace(inputs.silver_loans(spark, awkward_extracts, [JAN, FEB]), [JAN, FEB])
    labels_df = loans.to_labels(store.read([FEB]))
    assert {
        re.search(r"snapshot_date=([^/]*)", path)[1] for path in labels_df.inputFiles()
    } == {"2023-02-01"}
    assert "EqualTo(mob,6)" in get_query_plan(labels_df)
    assert (
        "2023-02-01"
        in re.search(
            r"PartitionFilters: .*",
            get_query_plan(store.read().filter(f"snapshot_date = '{FEB}'")),
        )[0]
    )


def test_customer_sources_are_shuffled_once_each_and_pii_is_not_read(
    uncoalesced_spark, awkward_extracts
):
    plan = get_query_plan(
        inputs.silver_features(uncoalesced_spark, awkward_extracts, REPORTING_MONTHS)
    )
    assert plan.count("hashpartitioning") == 3
    assert "ssn" not in plan


def test_salted_join_still_shuffles_each_source_once_and_prunes_columns(
    uncoalesced_spark, awkward_extracts, low_skew_limits
):
    plan = get_query_plan(
        inputs.silver_features(
            uncoalesced_spark, awkward_extracts, REPORTING_MONTHS
        ).select("credit_mix")
    )
    assert "_piece" in plan and plan.count("hashpartitioning") == 3
    assert "fe_7" not in plan and "interest_rate" not in plan


def test_delivered_lines_are_parsed_only_after_rebalance(spark, awkward_extracts):
    plan = get_query_plan(JOBS["attribute_files_read"](spark, awkward_extracts))
    before_shuffle, _, after_shuffle = plan.partition("REBALANCE")
    assert "RLIKE" in after_shuffle and "RLIKE" not in before_shuffle


@pytest.mark.parametrize("name", ["top_customer_exposures"])
def test_rankings_apply_partial_limit_before_shuffle(spark, awkward_extracts, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_query_plan(JOBS[name](spark, awkward_extracts)),
    )
