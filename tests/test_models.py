"""Test models against reference implementations on small datasets and check their accuracy on held-out loans."""

import math
from datetime import date
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditloom.operators import early_warning, segmentation
from creditloom.operators.loans import to_silver_loans
from creditloom.operators.logistic import LogisticModel
from creditloom.operators.scorecard import (
    Bin,
    Scorecard,
    ScorecardSettings,
    build_cutoff_table,
    merge_to_monotonic_bins,
)
from creditloom.plans import inputs, models
from creditloom.policy import REPORTING_MONTHS
from creditloom.schemas import LOANS
from creditloom.workspace import create_small_df
from tests.builders import APR, MAR, create_source_df, loan


def to_partitioned_df(spark, pdf):
    return spark.createDataFrame(
        pa.Table.from_pandas(pdf, preserve_index=False)
    ).repartition(3)


def reference_auc(scores, labels):
    bad_count = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - bad_count * (bad_count + 1) / 2)
        / bad_count
        / (len(labels) - bad_count)
    )


def reference_logistic_regression(pdf, features):
    """Return the intercept and coefficients that minimize the default L2-regularized log loss."""
    values = pdf[features].astype(float).replace([np.inf, -np.inf], np.nan)
    design = np.column_stack(
        [np.ones(len(pdf)), ((values - values.mean()) / values.std(ddof=0)).fillna(0)]
    )
    weights = np.zeros(design.shape[1])
    ridge = np.diag([0] + [0.01] * len(features))
    for _ in range(25):
        probs = 1 / (1 + np.exp(-design @ weights))
        hessian = (design.T * probs * (1 - probs)) @ design / len(pdf) + ridge
        weights -= np.linalg.solve(
            hessian, design.T @ (probs - pdf.label) / len(pdf) + ridge @ weights
        )
    return dict(zip(["intercept", *features], weights, strict=True))


def generate_applications(seed, size):
    rng = np.random.default_rng(seed)
    rate = rng.normal(size=size)
    income = rng.normal(size=size)
    mix = rng.choice(["good", "bad", "plain"], size)
    default_prob = 1 / (1 + np.exp(2 - rate + 0.7 * income - 0.8 * (mix == "bad")))
    return pd.DataFrame(
        {
            "label": (rng.random(size) < default_prob).astype(int),
            "rate": rate,
            "rate_again": 3 * rate + 0.01 * rng.normal(size=size),
            "income": np.where(rng.random(size) < 0.1, np.nan, np.exp(income)),
            "noise": np.where(np.arange(size) == 0, np.inf, rng.normal(size=size)),
            "flat": 1.0,
            "absent": np.nan,
            "mix": np.where(np.arange(size) < 5, "o'dd", mix),
        }
    )


NUMERIC_FEATURES = ["rate", "rate_again", "income", "noise", "flat", "absent"]


def test_logistic_fit_matches_reference_and_round_trips(spark):
    pdf = generate_applications(1, 800)
    df = to_partitioned_df(spark, pdf)
    model = LogisticModel.fit(df, NUMERIC_FEATURES)
    assert {
        row.feature: row.coefficient for row in model.to_table(spark).collect()
    } == pytest.approx(reference_logistic_regression(pdf, NUMERIC_FEATURES), abs=1e-3)
    restored = LogisticModel.from_table(model.to_table(spark))
    assert (
        df.select(F.max(F.abs(restored.probability() - model.probability()))).first()[0]
        < 1e-12
    )


@pytest.mark.parametrize("size", [0, 50])
def test_model_without_both_classes_has_null_coefficients_and_constant_score(
    spark, size
):
    df = to_partitioned_df(spark, generate_applications(1, 50).assign(label=0))
    model = LogisticModel.fit(df.limit(size), NUMERIC_FEATURES)
    assert {row.coefficient for row in model.to_table(spark).collect()} == {None}
    assert df.select(model.probability()).distinct().collect() == [(0.5 / (size + 1),)]


def test_default_model_coefficients_match_reference(spark, sample_extracts):
    extracts = sample_extracts("sf0.01")
    labelled_df = inputs.load_labelled_features(spark, extracts, REPORTING_MONTHS)
    train_pdf = labelled_df.where("decision_date < '2024-01-01'").toPandas()
    actual = {
        row.feature: row.coefficient
        for row in models.default_model_coefficients(spark, extracts).collect()
    }
    assert actual == pytest.approx(
        reference_logistic_regression(train_pdf, inputs.GOLD_NUMERIC_COLUMNS), abs=1e-3
    )


def test_default_model_outperforms_interest_rate_baseline_out_of_time(
    spark, sample_extracts
):
    extracts = sample_extracts("sf0.1")
    scored_pdf = models.default_model_scores(spark, extracts).toPandas()
    labelled_df = inputs.load_labelled_features(
        spark, extracts, REPORTING_MONTHS, ["interest_rate"]
    )
    test_pdf = labelled_df.where("decision_date >= '2024-01-01'").toPandas()
    assert len(scored_pdf) == len(test_pdf) >= 5000
    assert (
        reference_auc(scored_pdf.score, scored_pdf.label)
        >= reference_auc(test_pdf.interest_rate, test_pdf.label) + 0.02
    )
    assert scored_pdf.score.mean() == pytest.approx(scored_pdf.label.mean(), abs=0.05)


def test_early_warning_outperforms_days_past_due_baseline_out_of_time(
    spark, sample_extracts
):
    extracts = sample_extracts("sf0.1")
    silver_df = inputs.silver_loans(spark, extracts, REPORTING_MONTHS)
    mob3_dpd_df = silver_df.where("mob = 3").fillna(0).groupBy("loan_id").max("dpd")
    scored_pdf = (
        models.early_warning_scores(spark, extracts)
        .join(mob3_dpd_df, "loan_id")
        .toPandas()
    )
    assert len(scored_pdf) >= 5000 and scored_pdf.case_date.min() == date(2024, 4, 1)
    assert reference_auc(scored_pdf.score, scored_pdf.label) >= reference_auc(
        scored_pdf["max(dpd)"], scored_pdf.label
    )
    assert scored_pdf.score.mean() == pytest.approx(scored_pdf.label.mean(), abs=0.05)


def test_early_warning_features_do_not_leak_data_after_case_date(spark):
    rows = []
    for loan_id, later_arrears in (("recovers", 0.0), ("sinks", 900.0)):
        rows += [
            loan(
                loan_id=loan_id,
                installment_num=3,
                snapshot_date=MAR,
                overdue_amt=100.0,
                paid_amt=0.0,
            )
        ] * 2
        rows += [
            loan(
                loan_id=loan_id,
                installment_num=mob,
                snapshot_date=APR,
                overdue_amt=later_arrears,
            )
            for mob in (2, 3, 6)
        ]
    rows += [
        loan(loan_id="too young", installment_num=3),
        loan(loan_id="unseen"),
        loan(loan_id=None, installment_num=3),
    ]
    cured, defaulted = sorted(
        early_warning.build_early_warning_cases(
            to_silver_loans(create_source_df(spark, LOANS, rows))
        ).collect()
    )
    assert (cured[:3], defaulted[:3]) == (("recovers", MAR, 0), ("sinks", MAR, 1))
    assert cured[3:] == defaulted[3:] and defaulted.one_behind == 1


@given(
    st.lists(
        st.tuples(st.integers(1, 40), st.integers(0, 40)), min_size=1, max_size=20
    ),
    st.booleans(),
    st.integers(0, 90),
)
def test_merged_bins_are_monotonic_meet_min_size_and_cover_all_rows(
    counts, increasing, min_rows
):
    merged = merge_to_monotonic_bins(
        [Bin(good, bad, float(upper)) for upper, (good, bad) in enumerate(counts)],
        increasing,
        min_rows,
    )
    assert sum(bin_.rows for bin_ in merged) == sum(map(sum, counts))
    assert len(merged) == 1 or min(bin_.rows for bin_ in merged) >= min_rows
    assert all(
        (low.bad / low.rows < high.bad / high.rows) == increasing
        for low, high in pairwise(merged)
    )
    assert merged[-1].up_to is None


def test_scorecard_selects_features_ranks_risk_and_is_calibrated(spark):
    settings = ScorecardSettings()
    fitted = Scorecard.build(
        to_partitioned_df(spark, generate_applications(2, 12_000)),
        NUMERIC_FEATURES,
        ["mix"],
        settings,
    )
    scorecard = Scorecard.from_table(fitted.to_table(spark))
    points = {
        feature.name: [bin_.points for bin_ in feature.bins[:-1]]
        for feature in scorecard.characteristics
    }
    assert set(points) in ({"rate", "income", "mix"}, {"rate_again", "income", "mix"})
    assert points["income"] == sorted(points["income"])

    scored_df = scorecard.apply(
        to_partitioned_df(spark, generate_applications(3, 12_000))
    )
    test_pdf = scored_df.toPandas()
    assert (
        reference_auc(-test_pdf.score, test_pdf.label)
        > reference_auc(test_pdf.rate, test_pdf.label) + 0.02
    )
    assert all("mix" in reasons for reasons in test_pdf.reasons[test_pdf.mix == "bad"])
    bands = build_cutoff_table(scored_df, "flat", settings).collect()
    assert all(
        band.bad_rate == pytest.approx(band.expected_bad_rate, abs=0.04)
        for band in bands
        if band.row_count > 1000
    )
    assert min(bands, key=lambda band: band.min_score)[-2:] == pytest.approx(
        (1, test_pdf.label.mean())
    )


def test_scorecard_without_bad_loans_assigns_base_points_to_all_rows(spark):
    df = to_partitioned_df(spark, generate_applications(1, 50).assign(label=0))
    scorecard = Scorecard.build(df, NUMERIC_FEATURES, ["mix"], ScorecardSettings())
    assert scorecard.apply(df).select("score", "reasons").distinct().collect() == [
        (scorecard.base_points, [])
    ]


def test_scorecard_jobs_handle_edge_case_extracts(spark, awkward_extracts, tmp_path):
    reasons = models.scorecard_reasons(
        spark, awkward_extracts, output=str(tmp_path)
    ).collect()
    assert reasons and all(
        row.score is not None and len(row.reasons) <= 3 for row in reasons
    )
    assert Scorecard.from_table(
        spark.read.parquet(str(tmp_path / "scorecard"))
    ).characteristics


def create_profiles_df(spark, points):
    return create_small_df(
        spark,
        [(str(i), 1, list(point)) for i, point in enumerate(points)],
        "customer_id string, click_rows long, profile array<double>",
    )


def test_segmentation_recovers_synthetic_clusters(spark):
    rng = np.random.default_rng(6)
    true_labels = rng.choice(5, 900, p=[0.6, 0.2, 0.1, 0.07, 0.03])
    points = rng.normal(scale=40, size=(5, 3))[true_labels] + rng.normal(size=(900, 3))
    assignments_df, centroids_df = segmentation.segment(
        create_profiles_df(spark, points.tolist()).repartition(4), ["x", "y", "z"]
    )
    actual = (
        assignments_df.toPandas()
        .astype({"customer_id": int})
        .sort_values("customer_id")
    )
    means = pd.DataFrame(points).groupby(actual.segment.to_numpy()).mean().to_numpy()
    assert (
        len(set(zip(true_labels, actual.segment, strict=True)))
        == 5
        == actual.segment.nunique()
    )
    assert actual.distance.tolist() == pytest.approx(
        np.linalg.norm(points - means[actual.segment], axis=1)
    )
    assert np.array(
        [row[2:] for row in sorted(centroids_df.collect())]
    ) == pytest.approx(means)


@pytest.mark.parametrize("distinct", [0, 1, 3, 5])
def test_segment_count_matches_distinct_profile_count(spark, distinct):
    points = [[10.0**power] for power in range(distinct)] + [[1.0]] * (
        200 if distinct else 0
    )
    assignments_df, _ = segmentation.segment(create_profiles_df(spark, points), ["x"])
    assert {row.segment for row in assignments_df.collect()} == set(range(distinct))
    assert all(
        math.isclose(row.distance, 0, abs_tol=1e-9) for row in assignments_df.collect()
    )


def reference_kmeans_inertia(points, n_clusters, n_init=40):
    """Return the lowest inertia over `n_init` k-means runs with k-means++ initialization."""
    rng, inertias = np.random.default_rng(0), []

    def squared_distances(centroids):
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    for _ in range(n_init):
        centroids = [rng.choice(points)]
        while len(centroids) < n_clusters:
            min_sq_distances = squared_distances(centroids).min(axis=1)
            centroids.append(
                rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
            )
        for _ in range(25):
            nearest = squared_distances(centroids).argmin(axis=1)
            centroids = [
                points[nearest == cluster].mean(axis=0)
                for cluster in np.unique(nearest)
            ]
        inertias.append(squared_distances(centroids).min(axis=1).sum())
    return min(inertias)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_sample_segments_converge_near_reference_inertia(spark, sample_extracts, scale):
    clicks_pdf = (
        pd.read_parquet(f"{sample_extracts(scale)}/clickstream.parquet")
        .drop(columns="snapshot_date")
        .dropna()
    )
    points = (
        clicks_pdf.drop(columns="customer_id")
        .groupby(clicks_pdf.customer_id.str.lower().str.strip(" "))
        .mean()
    )
    actual = (
        models.clickstream_segments(spark, sample_extracts(scale))
        .toPandas()
        .set_index("customer_id")
    )
    actual = actual.loc[points.index]
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - points.groupby(actual.segment).mean().to_numpy(),
        axis=2,
    )
    assert actual.distance.tolist() == pytest.approx(
        distances[np.arange(len(actual)), actual.segment]
    )
    assert (distances.argmin(axis=1) == actual.segment).mean() >= 0.98
    assert (actual.distance**2).sum() <= 1.2 * reference_kmeans_inertia(
        points.to_numpy(), 5
    )


def test_clickstream_jobs_handle_edge_case_extracts(spark, awkward_extracts, tmp_path):
    assignments_df = models.clickstream_segments(
        spark, awkward_extracts, output=str(tmp_path)
    )
    centroids_df = spark.read.parquet(str(tmp_path / "segment_centres"))
    assert centroids_df.select(F.count("*"), F.sum("customers")).first() == (
        5,
        assignments_df.count(),
    )
    assert models.clickstream_components(spark, awkward_extracts).count() == 5 * 20
