"""Test incremental refresh and skew joins that use key counts collected at ingestion. All data is synthetic."""

import re

import pytest

from creditloom.operators import joins
from creditloom.plans import datamart, versions
from creditloom.plans.datamart import Datamart
from creditloom.policy import LabelDefinition
from creditloom.schemas import CLICKSTREAM, MONTHLY_SOURCES
from creditloom.sources import month_figures
from tests.builders import (
    FEB,
    JAN,
    MAR,
    NAN,
    applicant,
    clicks,
    finances,
    create_source_df,
    loan,
)
from tests.comparison import assert_rows_equal
from tests.test_query_plans import get_query_plan
from tests.test_versions import SimulatedCrash, inject_crash, list_data_files

MONTHS = [JAN, FEB, MAR]
DEFAULT_SOURCE_ROWS = {
    source.name: [make_row(snapshot_date=month) for month in MONTHS]
    for source, make_row in zip(
        MONTHLY_SOURCES, (loan, applicant, finances, clicks), strict=True
    )
}


@pytest.fixture
def mart(spark, tmp_path):
    return Datamart(spark, str(tmp_path / "mart"))


def delivery(spark, **rows):
    return {
        source.name: create_source_df(spark, source, rows[source.name])
        for source in MONTHLY_SOURCES
        if source.name in rows
    }


def get_rebuilt_partitions(months_by_store):
    return {name: months for name, months in months_by_store.items() if months}


def test_refresh_rebuilds_only_partitions_with_changed_inputs(spark, mart):
    mart.refresh(delivery(spark, **DEFAULT_SOURCE_ROWS), MONTHS)
    updated_rows = {
        **DEFAULT_SOURCE_ROWS,
        "loans": [loan(), loan(), loan(snapshot_date=FEB)],
        "attributes": [
            applicant(),
            applicant(snapshot_date=FEB, name="Renamed"),
            applicant(snapshot_date=MAR),
        ],
        "financials": DEFAULT_SOURCE_ROWS["financials"][::-1],
        "clickstream": [
            *DEFAULT_SOURCE_ROWS["clickstream"][:2],
            clicks(snapshot_date=MAR, fe_1=2),
        ],
    }
    report = versions.refresh_and_compare(
        mart, delivery(spark, **updated_rows), MONTHS
    ).collect()
    expected = [
        (name, JAN, True, 2, 1, 0)
        for name in ("bronze_loans", "silver_loans", "gold_labels")
    ]
    expected += [(name, MAR, True, 0, 0, 1) for name, *_ in expected]
    expected += [
        ("bronze_attributes", FEB, True, 1, 1, 1),
        ("silver_features", FEB, True, 1, 0, 0),
    ]
    expected += [
        (name, MAR, True, 1, 1, 1)
        for name in ("bronze_clickstream", "silver_features", "gold_features")
    ]
    assert len(report) == 24 and sorted(
        row for row in report if row[2:] != (False, 1, 0, 0)
    ) == sorted(expected)

    files_before = list_data_files(mart.root)
    version = mart.manifest.current().number
    assert not get_rebuilt_partitions(
        mart.refresh(delivery(spark, **updated_rows), MONTHS)
    )
    assert (list_data_files(mart.root), mart.manifest.current().number) == (
        files_before,
        version,
    )


def test_new_label_definition_rebuilds_only_labels_and_equivalent_nulls_are_ignored(
    spark, mart
):
    mart.refresh(delivery(spark, loans=[loan(balance=None, customer_id=None)]), [JAN])
    equivalent_sources = delivery(spark, loans=[loan(balance=NAN, customer_id="")])
    new_definition = LabelDefinition(90, 6)
    assert get_rebuilt_partitions(
        mart.refresh(equivalent_sources, [JAN], new_definition)
    ) == {"gold_labels": [JAN]}
    assert (
        len(
            get_rebuilt_partitions(
                mart.refresh(equivalent_sources, [JAN], new_definition, resume=False)
            )
        )
        == 3
    )


def test_restart_skips_partitions_committed_before_crash(spark, mart, monkeypatch):
    monkeypatch.setattr(datamart, "ROWS_PER_COMMIT", 2)
    sources = delivery(spark, loans=DEFAULT_SOURCE_ROWS["loans"])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, 2, (Datamart, "build_silver_loans"))
        mart.refresh(sources, MONTHS)
    assert get_rebuilt_partitions(
        Datamart(spark, mart.root).refresh(sources, MONTHS)
    ) == {"silver_loans": [MAR], "gold_labels": MONTHS}


def test_frequent_keys_are_detected_when_cardinality_exceeds_sketch_capacity(
    spark, mart
):
    customer_id_expr = "CASE WHEN id % 10 = 0 THEN ' Guest' WHEN id % 10 = 1 THEN '' ELSE string(id) END AS customer_id"
    df = spark.range(60_000, numPartitions=4).selectExpr(
        customer_id_expr, f"add_months(DATE'{JAN}', int(id >= 58000)) AS snapshot_date"
    )
    mart.land(
        CLICKSTREAM,
        create_source_df(spark, CLICKSTREAM, []).unionByName(
            df, allowMissingColumns=True
        ),
        [JAN, FEB],
    )
    counts = (
        Datamart(spark, mart.root).bronze[CLICKSTREAM.name].frequent_keys([JAN, FEB])
    )
    assert dict(counts) == pytest.approx(
        {("guest", JAN): 5800, (None, JAN): 5800}, abs=0.002 * 58_000
    )


def test_hot_keys_are_salted_without_sampling_bronze(
    spark, mart, low_skew_limits, monkeypatch
):
    monkeypatch.setattr(month_figures, "MIN_FREQUENT_ROWS", 3)
    monkeypatch.setattr(joins, "_sampled_sizes", None)
    plans = []
    store_silver_features = Datamart.store_silver_features

    def spy(self, rows, *args):
        plans.append(get_query_plan(rows))
        return store_silver_features(self, rows, *args)

    monkeypatch.setattr(Datamart, "store_silver_features", spy)
    source_rows = {
        "attributes": [
            applicant(),
            applicant(customer_id="pool"),
            *[applicant(customer_id=None)] * 9,
        ],
        "financials": [finances(), *[finances(customer_id=None)] * 20],
        "clickstream": [
            clicks(customer_id=key, fe_1=i)
            for key in ("POOL", "guest")
            for i in range(30)
        ],
    }
    mart.refresh(delivery(spark, **source_rows), [JAN])
    assert "_piece" in plans[0] and len(re.findall(r"\) Scan csv", plans[0])) == 3
    expected = [
        ("c1", 10, None),
        *[(None, None, None)] * 9,
        *(("pool", None, float(i)) for i in range(30)),
    ]
    assert_rows_equal(
        mart.silver_features.read().select("customer_id", "interest_rate", "fe_1"),
        expected,
    )
