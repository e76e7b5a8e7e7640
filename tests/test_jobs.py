"""End-to-end job tests against hand-computed results or reference implementations. All data is synthetic."""

import logging
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.functions.parsing import parse_integer
from creditloom.months import month_starts
from creditloom.operators.logistic import (
    LogisticModel,
    get_indicator_names,
    with_indicators,
)
from creditloom.operators.scorecard import Bin, Characteristic, Scorecard
from creditloom.plans import inputs, landing, models, portfolio, predictions, retention
from creditloom.plans.datamart import Datamart
from creditloom.policy import REPORTING_MONTHS
from creditloom.schemas import ATTRIBUTES, CLICKSTREAM
from creditloom.sources.extracts import read_raw
from creditloom.workspace import create_small_df
from tests.builders import (
    APR,
    FEB,
    JAN,
    MAR,
    applicant,
    clicks,
    finances,
    loan,
    write_extracts,
)
from tests.comparison import assert_rows_equal
from tests.test_models import reference_auc, reference_logistic_regression

JULY = date(2023, 7, 1)
NEXT_JAN = date(2024, 1, 1)
NEXT_JULY = date(2024, 7, 1)


def make_csv_file_row(file_id, feed, *rows):
    lines = [
        ",".join(rows[0]),
        *(",".join(f'"{value}"' for value in row.values()) for row in rows),
    ]
    return {
        "file_id": file_id,
        "feed": feed,
        "path": f"{file_id}.csv",
        "content": "\n".join(lines),
    }


def test_extra_columns_are_preserved_across_monthly_schema_drift(spark, tmp_path):
    incomplete_loan = {
        name: value
        for name, value in loan(loan_id="rejected").items()
        if name != "balance"
    }
    files = [
        make_csv_file_row(
            1,
            "loans",
            loan(Note="né"),
            loan(Note="", snapshot_date="01/01/2023"),
            loan(Note="x", snapshot_date="?"),
        ),
        make_csv_file_row(
            2,
            "loans",
            {
                **loan(snapshot_date=FEB),
                "dpd": "own",
                "a.b `c": "1",
                "ssn": "900-00-0002",
            },
        ),
        make_csv_file_row(3, "loans", incomplete_loan),
        make_csv_file_row(
            4,
            "attributes",
            applicant(note="seen"),
            applicant(customer_id="C2", note="no finances"),
        ),
        make_csv_file_row(5, "financials", finances(note="a, b"), finances(note="")),
    ]
    extracts = write_extracts(tmp_path / "in", deliveries=files)
    root = str(tmp_path / "mart")
    landing.delivered_files_backfill(spark, extracts, [FEB], output=root)
    report_df = landing.delivered_files_backfill(
        spark, extracts, [JAN, MAR], output=root
    )
    note_columns = ["attributes.note", "financials.note"]
    expected = [
        ("silver_loans", JAN, 2, 1, 2, ["loans.note"]),
        ("silver_features", JAN, 3, 4, 23, note_columns),
        ("gold_labels", JAN, 2, 0, 0, []),
        ("gold_features", JAN, 2, 3, 12, note_columns),
    ]
    assert_rows_equal(
        report_df, expected + [(row[0], MAR, 0, 0, 0, []) for row in expected]
    )
    silver_df = Datamart(spark, root).silver_loans.read(extras=True)
    assert "loans__ssn" not in silver_df.columns
    actual_df = silver_df.select(
        "snapshot_date", "dpd", "loans__dpd", "loans__a%2Eb%20%60c", "loans__note"
    )
    assert_rows_equal(
        actual_df,
        [
            (JAN, 0, None, None, "né"),
            (JAN, 0, None, None, None),
            (FEB, 0, "own", "1", None),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(f"{root}/quarantine/lines").select(
            "file_id", "line_no", "outcome"
        ),
        [(1, 4, "unreadable_date")],
    )
    assert_rows_equal(
        spark.read.parquet(f"{root}/quarantine/files").select(
            "file_id", "missing_columns"
        ),
        [(3, ["balance"])],
    )


def test_very_wide_file_is_ingested_with_other_files_into_silver(spark, tmp_path):
    wide_file = make_csv_file_row(
        1,
        "loans",
        loan(**{f"c{i}": "ab"[: i % 3] for i in range(2400)}, ssn="900-00-0003"),
    )
    header, line = wide_file["content"].split("\n")
    wide_file["content"] = f"{header},C998,c999\n{line},repeated,repeated"
    extracts = write_extracts(
        tmp_path / "in",
        deliveries=[
            wide_file,
            make_csv_file_row(2, "loans", loan(note="x"), loan(note="y")),
        ],
    )
    assert_rows_equal(
        landing.extract_files_landing(spark, extracts, [JAN]),
        [("loans", "landed", JAN, 3, 0, 33 + 1603)],
    )
    report_df = landing.delivered_files_backfill(spark, extracts, [JAN]).where(
        "store = 'silver_loans'"
    )
    extra_columns = sorted(
        [*(f"loans.c{i}" for i in range(2400) if i % 3), "loans.note"]
    )
    assert_rows_equal(report_df, [("silver_loans", JAN, 3, 1602, 2402, extra_columns)])


def test_csv_extract_keeps_extra_columns_and_logs_unparseable_dates(
    spark, tmp_path, caplog
):
    rows = [
        applicant(Branch="north", snapshot_date=day)
        for day in (JAN, "01/01/2023", "soon")
    ]
    (tmp_path / "people.csv").write_text(
        make_csv_file_row(1, "attributes", *rows)["content"]
    )
    mart = Datamart(spark, str(tmp_path / "mart"), "dd/MM/yyyy")
    with caplog.at_level(logging.WARNING):
        assert mart.land_extract(
            ATTRIBUTES, {"attributes": str(tmp_path / "people.csv")}, [JAN]
        ) == {JAN: 2}
    assert "1 attributes rows have an unreadable snapshot date" in caplog.text
    assert_rows_equal(
        mart.read_bronze(ATTRIBUTES, [JAN]).select("attributes__branch"),
        [("north",)] * 2,
    )


def test_parse_integer_truncates_without_float_rounding(either_spark):
    cases = {
        "2.99999999999999999": 2,
        "-2.9": -2,
        "+7": 7,
        ".5": 0,
        "12.": 12,
        "0.0123e3": 12,
        "1e9": 10**9,
        "19e-1": 1,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
        "1e999999999999": None,
        "0e99": 0,
        "1e-99": 0,
        "1f": None,
    }
    df = create_small_df(either_spark, [(text,) for text in cases], "text string")
    assert dict(df.select("text", parse_integer(F.col("text"))).collect()) == cases


def test_purged_stores_match_backfill_without_expired_customers(spark, tmp_path):
    def make_source_rows(*customers):
        return {
            "loans": [
                loan(customer_id=customer_id.upper(), snapshot_date=day)
                for customer_id, day, _ in customers
            ],
            "attributes": [
                applicant(customer_id=f" {customer_id}", snapshot_date=day)
                for customer_id, day, _ in customers
            ],
            "financials": [
                finances(
                    customer_id=customer_id, snapshot_date=day, monthly_balance=balance
                )
                for customer_id, day, balance in customers
            ],
            "clickstream": [
                clicks(customer_id="Stays", snapshot_date=date(2025, 3, 15)),
                clicks(customer_id=None),
            ],
        }

    retained = [("stays", JAN, "50"), ("stays", MAR, "7"), (" ", JAN, "60")]
    expired = [("goes", JAN, "1"), ("goes", FEB, "1")]
    extracts = write_extracts(tmp_path / "all", **make_source_rows(*retained, *expired))
    months = [JAN, FEB, MAR]
    report_df = retention.customer_retention_purge(
        spark, extracts, months, output=str(tmp_path / "purged")
    )
    features_report_df = report_df.where("store = 'gold_features'").drop("store")
    assert_rows_equal(
        features_report_df,
        [
            (JAN, 3, 2, float(np.log([2, 12]).mean())),
            (FEB, 1, 0, None),
            (MAR, 1, 1, float(np.log(2))),
        ],
    )

    purged_mart = Datamart(spark, str(tmp_path / "purged"))
    rebuilt_mart = Datamart(spark, str(tmp_path / "rebuilt"))
    rebuilt_mart.backfill(
        write_extracts(tmp_path / "fewer", **make_source_rows(*retained)), months
    )
    for name, store in purged_mart.stores.items():
        assert_rows_equal(store.read(), rebuilt_mart.stores[name].read().collect())
    active_customers_df = retention.get_active_customers(
        [read_raw(spark, extracts, CLICKSTREAM)], NEXT_JAN
    )
    assert not any(retention.purge(purged_mart, active_customers_df).values())


def test_monthly_scoring_trains_on_point_in_time_labels(
    spark, sample_extracts, tmp_path
):
    extracts = sample_extracts("sf0.01")
    scored_months = [JAN, date(2024, 3, 1)]
    report = {
        row[0]: row
        for row in predictions.prediction_store_backfill(
            spark, extracts, scored_months=scored_months
        ).collect()
    }
    assert (
        report[JAN].training_rows == 0
        and report[JAN].scored_rows > 0
        and report[JAN].mean_score is None
    )

    labelled_pdf = inputs.load_labelled_features(
        spark, extracts, REPORTING_MONTHS, inputs.GOLD_NUMERIC_COLUMNS
    ).toPandas()
    train_pdf = labelled_pdf[labelled_pdf.label_date <= scored_months[1]]
    test_pdf = labelled_pdf[labelled_pdf.snapshot_date == scored_months[1]]
    non_constant_columns = [
        name for name in inputs.GOLD_NUMERIC_COLUMNS if train_pdf[name].nunique() > 1
    ]
    weights = reference_logistic_regression(train_pdf, non_constant_columns)
    x_train = train_pdf[non_constant_columns].astype(float)
    x_test_scaled = (
        (test_pdf[non_constant_columns].astype(float) - x_train.mean())
        / x_train.std(ddof=0)
    ).fillna(0)
    expected_auc = reference_auc(
        x_test_scaled @ [weights[name] for name in non_constant_columns], test_pdf.label
    )
    actual = report[scored_months[1]]
    assert (actual.training_rows, actual.labelled_rows, actual.bad_rows) == (
        len(train_pdf),
        len(test_pdf),
        test_pdf.label.sum(),
    )
    assert actual.auc == pytest.approx(expected_auc, abs=0.005)


def test_weighted_fit_matches_fit_on_exploded_rows(spark):
    counts_df = spark.range(60).selectExpr(
        "sin(id) AS x",
        "if(id % 7 = 0, NULL, id) AS y",
        "id % 4 AS good",
        "int(sin(id) * 3 + 2.5) AS bad",
    )
    labels = F.concat(
        F.array_repeat(F.lit(0), F.col("good").cast("int")),
        F.array_repeat(F.lit(1), "bad"),
    )
    weighted_model = LogisticModel.fit(counts_df, ["x", "y"])
    unweighted_model = LogisticModel.fit(
        counts_df.select("x", "y", F.explode(labels).alias("label")), ["x", "y"]
    )
    assert weighted_model.intercept == pytest.approx(
        unweighted_model.intercept, abs=1e-4
    )
    for actual, expected in zip(
        weighted_model.terms, unweighted_model.terms, strict=True
    ):
        assert (actual.mean, actual.stddev, actual.coefficient) == pytest.approx(
            (expected.mean, expected.stddev, expected.coefficient), abs=1e-4
        )


def test_model_encodes_more_than_ten_categories(spark):
    df = spark.range(1100).selectExpr(
        "if(id < 60, 'rare', string(id % 10)) AS mix",
        "int(id < 55 OR id % 23 = 0) AS label",
    )
    features = get_indicator_names(df, ["mix"])
    encoded_df = with_indicators(df, features)
    scores = dict(
        encoded_df.select("mix", LogisticModel.fit(encoded_df, features).probability())
        .distinct()
        .collect()
    )
    assert len(features) == 11 and scores["rare"] > 0.7 > 0.1 > scores["3"]


def test_saved_scorecard_is_applied_without_refitting(spark, tmp_path, monkeypatch):
    rate = Characteristic(
        "interest_rate",
        (Bin(1, 1, 10.0, points=20), Bin(1, 1, points=-20), Bin(0, 0)),
        0.3,
    )
    mix = Characteristic(
        "credit_mix", (Bin(1, 1, category="good", points=5), Bin(1, 1, points=-45)), 0.2
    )
    Scorecard(600, (mix, rate)).to_table(spark).write.parquet(
        str(tmp_path / "out" / "scorecard")
    )
    monkeypatch.setattr(Scorecard, "build", None)
    customers = [("a", "5", "Good"), ("b", "30", "Good"), ("c", "30", "Bad")]
    loans = [
        ("a", JULY, 0),
        ("a", NEXT_JULY, 0),
        ("a", NEXT_JULY, 0),
        ("b", NEXT_JULY, 0),
        ("b", NEXT_JULY, 200),
        ("c", NEXT_JULY, 200),
    ]
    extracts = write_extracts(
        tmp_path / "in",
        attributes=[
            applicant(customer_id=customer_id) for customer_id, *_ in customers
        ],
        financials=[
            finances(
                customer_id=customer_id,
                interest_rate=interest_rate,
                credit_mix=credit_mix,
            )
            for customer_id, interest_rate, credit_mix in customers
        ],
        loans=[
            loan(customer_id=customer_id, snapshot_date=day, overdue_amt=float(overdue))
            for customer_id, day, overdue in loans
        ],
    )
    bands_df = models.scorecard_cutoffs(
        spark, extracts, output=str(tmp_path / "out")
    ).drop("expected_bad_rate")
    out_of_time_bands = [
        (620, 2, 0, 0.0, 0.4, 0.0),
        (580, 2, 1, 0.5, 0.8, 0.25),
        (520, 1, 1, 1.0, 1.0, 0.4),
    ]
    assert_rows_equal(
        bands_df,
        [
            ("training", 620, 1, 0, 0.0, 1.0, 0.0),
            *(("later", *band) for band in out_of_time_bands),
        ],
    )
    reasons_df = models.scorecard_reasons(
        spark, extracts, scorecard=str(tmp_path / "out" / "scorecard")
    )
    expected = (
        [("a", 625, [])] * 2
        + [("b", 585, ["interest_rate"])] * 2
        + [("c", 535, ["credit_mix", "interest_rate"])]
    )
    assert_rows_equal(reasons_df.select("customer_id", "score", "reasons"), expected)


def test_scorecard_jobs_run_sequentially_on_shared_output(
    spark, awkward_extracts, tmp_path
):
    scorecard_df = models.scorecard_build(spark, awkward_extracts, output=str(tmp_path))
    train_df = inputs.load_labelled_features(
        spark, awkward_extracts, REPORTING_MONTHS, []
    ).where(F.col("decision_date") < NEXT_JAN)
    loan_count = train_df.count()
    feature_counts_df = (
        scorecard_df.where("feature != 'base'")
        .groupBy("feature")
        .agg(F.sum(F.col("good_rows") + F.col("bad_rows")))
    )
    assert {row[1] for row in feature_counts_df.collect()} == {loan_count}
    bands_df = models.scorecard_cutoffs(spark, awkward_extracts, output=str(tmp_path))
    assert (
        bands_df.where("period = 'training'").agg(F.sum("row_count")).first()[0]
        == loan_count
    )


def test_survival_curve_matches_hand_computed_values(spark, tmp_path):
    months = month_starts("2023-04-01", "2023-07-01")
    arrears = {
        "bad early": [0, 200],
        "lost": [0, 0, 0],
        "bad late": [0, 0, 0, 200],
        "good": [0, 0, 0, 0],
    }
    rows = [
        loan(
            loan_id=loan_id,
            loan_start_date=APR,
            installment_num=mob,
            snapshot_date=months[mob],
            overdue_amt=float(overdue),
        )
        for loan_id, history in arrears.items()
        for mob, overdue in enumerate(history)
    ]
    curve_df = portfolio.default_survival_curve(
        spark, write_extracts(tmp_path, loans=rows)
    )
    expected = [
        (0, 4, 0, 0, 0.0, 0.0),
        (1, 4, 1, 0, 0.25, 0.25),
        (2, 3, 0, 1, 0.0, 0.25),
        (3, 2, 1, 1, 0.5, 0.625),
    ]
    assert_rows_equal(curve_df, [(2023, *step) for step in expected])


@pytest.fixture(scope="module")
def applicants(tmp_path_factory):
    """Write extracts for 60 applicants and one underage outlier, with ``fe_3 = fe_1 + fe_2``."""
    click_features = np.random.default_rng(0).integers(0, 100, (61, 2)).tolist()
    ages = [*range(20, 80), 5]
    extracts = write_extracts(
        tmp_path_factory.mktemp("applicants"),
        attributes=[applicant(customer_id=str(age), age=str(age)) for age in ages],
        financials=[
            finances(customer_id=str(age), annual_income=str(age**3)) for age in ages
        ],
        clickstream=[
            clicks(customer_id=str(age), fe_1=a, fe_2=b, fe_3=a + b)
            for age, (a, b) in zip(ages, click_features, strict=True)
        ],
    )
    return extracts, np.array(ages[:-1], float)
