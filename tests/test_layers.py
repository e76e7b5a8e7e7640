"""Tests for the bronze-to-silver and silver-to-gold transformations."""

import math
from datetime import date

import pytest

from creditloom.operators import customers, features, loans, schema
from creditloom.policy import LabelDefinition
from creditloom.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    FINANCIALS,
    FLOAT,
    GOLD_FEATURES_SCHEMA,
    INT,
    LOANS,
    SILVER_FEATURES_SCHEMA,
    make_schema,
)
from creditloom.workspace import create_small_df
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

JULY = date(2023, 7, 1)


def build_silver_features(spark, attributes, financials=(), clickstream=()):
    source_dfs = (
        create_source_df(spark, ATTRIBUTES, attributes),
        create_source_df(spark, FINANCIALS, financials),
        create_source_df(spark, CLICKSTREAM, clickstream),
    )
    return customers.to_silver_features(*source_dfs)


def test_derives_delinquency_columns_and_label(either_spark):
    # Inputs: snapshot_date, due_amt, overdue_amt. Expected: installments_missed, first_missed_date, dpd, label.
    cases = [
        (JULY, 0.0, 0.0, 0, None, 0, 0),
        (JULY, 1000.0, 1.0, 1, date(2023, 6, 1), 30, 1),
        (JULY, 1000.0, 2500.0, 3, date(2023, 4, 1), 91, 1),
        (MAR, 1000.0, 1000.0, 1, FEB, 28, 0),
        (date(2024, 3, 1), 1000.0, 1000.0, 1, date(2024, 2, 1), 29, 0),
        (JULY, 0.0, 500.0, 0, None, None, 0),
        (JULY, NAN, 500.0, 0, None, None, 0),
        (JULY, 1000.0, None, 0, None, 0, 0),
        (JULY, 1000.0, -1500.0, -1, None, 0, 0),
    ]
    rows = [
        loan(loan_id=str(n), snapshot_date=c[0], due_amt=c[1], overdue_amt=c[2])
        for n, c in enumerate(cases)
    ]
    silver_df = loans.to_silver_loans(create_source_df(either_spark, LOANS, rows))
    actual_df = silver_df.join(
        loans.to_labels(silver_df).select("loan_id", "label"), "loan_id"
    )
    expected = [(str(n), *case[3:]) for n, case in enumerate(cases)]
    assert_rows_equal(
        actual_df.select(
            "loan_id", "installments_missed", "first_missed_date", "dpd", "label"
        ),
        expected,
    )


def test_overflowing_arrears_are_clamped_and_labelled_bad(either_spark):
    rows = [loan(due_amt=1e-30, overdue_amt=1e30), loan(overdue_amt=1e300)]
    silver_df = loans.to_silver_loans(create_source_df(either_spark, LOANS, rows))
    assert_rows_equal(
        silver_df.select("installments_missed", "first_missed_date"),
        [(2**31 - 1, None)] * 2,
    )
    assert_rows_equal(loans.to_labels(silver_df).select("label"), [(1,)] * 2)


def test_large_arrears_keep_exact_counts_within_int_range(either_spark):
    rows = [
        loan(due_amt=2**-7, overdue_amt=overdue) for overdue in (1e6, -1e6, 525_000.0)
    ]
    silver_df = loans.to_silver_loans(create_source_df(either_spark, LOANS, rows))
    # 67,200,000 months equal 14,000 Gregorian 400-year cycles of 146,097 days each.
    expected = [
        (128_000_000, 2**31 - 1),
        (-128_000_000, 0),
        (67_200_000, 2_045_358_000),
    ]
    assert_rows_equal(silver_df.select("installments_missed", "dpd"), expected)
    assert_rows_equal(loans.to_labels(silver_df).select("label"), [(1,), (0,), (1,)])


def test_null_installment_num_defaults_mob_to_zero(spark):
    silver_df = loans.to_silver_loans(
        create_source_df(
            spark,
            LOANS,
            [loan(installment_num=None, tenure=None, loan_start_date=None)],
        )
    )
    assert_rows_equal(
        silver_df.select("mob", "tenure", "loan_start_date"), [(0, 0, None)]
    )


def test_raising_dpd_threshold_never_adds_bad_labels(spark):
    silver_df = loans.to_silver_loans(
        create_source_df(
            spark, LOANS, [loan(loan_id=str(n), overdue_amt=50.0 * n) for n in range(9)]
        )
    )
    bad_loan_ids = [
        set(
            loans.to_labels(silver_df, LabelDefinition(dpd))
            .filter("label = 1")
            .select("loan_id")
            .collect()
        )
        for dpd in (1, 60, 90)
    ]
    assert bad_loan_ids[0] > bad_loan_ids[1] > bad_loan_ids[2]


def test_enforce_schema_casts_leniently_and_keeps_extra_columns(either_spark):
    df = create_small_df(
        either_spark,
        [("x", "3.7", "oops"), ("y", "3e10", "1.5")],
        "note string, Count string, AMOUNT string",
    )
    typed_df = schema.enforce_schema(df, make_schema(count=INT, amount=FLOAT))
    assert typed_df.dtypes == [
        ("count", "int"),
        ("amount", "float"),
        ("note", "string"),
    ]
    assert_rows_equal(typed_df, [(3, None, "x"), (None, 1.5, "y")])


def test_missing_column_raises_unless_skipped(spark):
    df = create_source_df(spark, LOANS, [loan()]).drop("due_amt")
    with pytest.raises(schema.MissingColumnsError, match="due_amt"):
        loans.to_silver_loans(df)
    assert (
        "due_amt"
        not in schema.enforce_schema(df, LOANS.schema, skip_missing=True).columns
    )


def test_selects_columns_by_type_and_filters_complete_rows(spark):
    assert len(schema.numeric_columns(SILVER_FEATURES_SCHEMA)) == 38
    assert "loan_types" not in schema.categorical_columns(SILVER_FEATURES_SCHEMA)
    df = create_small_df(
        spark,
        [(1.0, 1), (NAN, 2), (-math.inf, 3), (None, 4), (5.0, None)],
        "a double, b int",
    )
    assert_rows_equal(schema.filter_complete_rows(df, ["a", "b"]), [(1.0, 1)])


def test_sources_join_on_normalized_customer_id_and_month(either_spark):
    silver_df = build_silver_features(
        either_spark,
        [
            applicant(customer_id=" C1 "),
            applicant(customer_id=None),
            applicant(customer_id=""),
        ],
        [
            finances(customer_id="c1", interest_rate="4.9_"),
            finances(interest_rate="3000000000"),
            finances(customer_id=None),
        ],
        [clicks(snapshot_date=FEB), clicks(customer_id="")],
    )
    assert silver_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in SILVER_FEATURES_SCHEMA
    ]
    unmatched = (None, None, "na", "unknown", 0, None)
    matched = [
        ("c1", rate, "good", "low_spent_small_value_payments", 2, None)
        for rate in (4, None)
    ]
    actual_df = silver_df.select(
        "customer_id",
        "interest_rate",
        "credit_mix",
        "payment_behaviour",
        "num_loan_types",
        "fe_1",
    )
    assert_rows_equal(actual_df, [*matched, unmatched, unmatched])


def test_filter_outliers_respects_bound_inclusivity_and_drops_nulls(either_spark):
    age_cases = {"17": False, "18": True, "100": True, "101": False, "?": False}
    financial_cases = [
        ("num_of_loan", "-100", True),
        ("num_of_loan", "20", True),
        ("num_of_loan", "21", False),
    ]
    financial_cases += [
        ("total_emi_per_month", "99999", True),
        ("total_emi_per_month", "100000", False),
    ]
    attributes = [applicant(customer_id=age, age=age) for age in age_cases] + [
        applicant(customer_id=v) for _, v, _ in financial_cases
    ]
    financials = [finances(customer_id=age) for age in age_cases] + [
        finances(customer_id=v, **{column: v}) for column, v, _ in financial_cases
    ]
    filtered_df = features.filter_outliers(
        build_silver_features(
            either_spark, [*attributes, applicant(customer_id="alone")], financials
        )
    )
    expected = [age for age, is_valid in age_cases.items() if is_valid] + [
        value for _, value, is_valid in financial_cases if is_valid
    ]
    assert_rows_equal(
        filtered_df.select("customer_id"), [(customer_id,) for customer_id in expected]
    )


def test_balance_is_shifted_per_month_in_gold_and_globally_for_analysis(either_spark):
    balances = [
        ("a", JAN, "-10"),
        ("b", JAN, "0"),
        ("c", FEB, "50"),
        ("outlier", FEB, "-100001"),
    ]
    silver_df = build_silver_features(
        either_spark,
        [
            applicant(customer_id=customer_id, snapshot_date=day)
            for customer_id, day, _ in balances
        ],
        [
            finances(customer_id=customer_id, snapshot_date=day, monthly_balance=value)
            for customer_id, day, value in balances
        ],
    )
    for features_df, shifted_balances in (
        (features.to_gold_features(silver_df), (2, 12, 2)),
        (features.to_analysis_features(silver_df), (2, 12, 62)),
    ):
        assert_rows_equal(
            features_df.select("customer_id", "monthly_balance_log"),
            zip("abc", map(math.log, shifted_balances), strict=True),
        )


def test_gold_recodes_unknowns_and_returns_null_for_undefined_log(either_spark):
    overrides = {
        "credit_mix": "_",
        "payment_of_min_amount": "NM",
        "type_of_loan": None,
        "outstanding_debt": "-1",
    }
    silver_df = build_silver_features(
        either_spark, [applicant(occupation=" Employed ")], [finances(**overrides)]
    )
    gold_df = features.to_gold_features(silver_df)
    actual_df = gold_df.select(
        "credit_mix",
        "payment_of_min_amount",
        "loan_types",
        "outstanding_debt_log",
        "is_employed",
    )
    assert_rows_equal(actual_df, [("unknown", "unknown", [], None, 1)])
    assert (
        features.to_gold_features(silver_df, employed="cook").first().is_employed == 0
    )


def test_empty_gold_features_have_full_schema(spark):
    gold_df = features.to_gold_features(build_silver_features(spark, [applicant()]))
    assert gold_df.isEmpty()
    assert gold_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in GOLD_FEATURES_SCHEMA
    ]
