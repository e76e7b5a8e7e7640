"""Tests that compare distributed statistics with NumPy and pandas results on the full dataset."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.operators import comoments, correlation, screening
from creditloom.operators.correlation import CompleteCases
from tests.comparison import assert_rows_equal


def to_partitioned_df(spark, pdf: pd.DataFrame):
    """Convert a pandas DataFrame to a multi-partition Spark DataFrame, mapping NaN to null."""
    return spark.createDataFrame(
        pa.Table.from_pandas(pdf, preserve_index=False)
    ).repartition(5)


@pytest.fixture(scope="module")
def table():
    rng, size = np.random.default_rng(3), 600
    normal = rng.normal(size=size)
    pdf = pd.DataFrame(
        {
            "normal": normal,
            "related": np.where(
                rng.random(size) < 0.3, np.nan, 2 * normal + rng.normal(size=size)
            ),
            "lumpy": np.where(
                rng.random(size) < 0.4, 0, rng.integers(0, 9, size)
            ).astype(float),
            "heavy": rng.pareto(0.7, size),
            "far": 1e9 + rng.normal(size=size),
            "constant": np.full(size, 0.1),
            "single": np.where(np.arange(size) == 0, 4.0, np.nan),
            "absent": np.full(size, np.nan),
        }
    )
    pdf["constant_where_related"] = np.where(
        pdf["related"].isna(), 1e6 * rng.random(size), 0.3
    )
    pdf["only_with_small"] = np.where(pdf["heavy"] < 0.01, normal, np.nan)
    pdf.loc[5, "normal"] = np.inf
    return pdf


def get_finite_values(pdf, column):
    return pdf[column][np.isfinite(pdf[column])].to_numpy()


def test_correlations_use_pairwise_complete_rows(spark, table):
    actual = {
        row[:2]: row[2:]
        for row in correlation.pairwise_correlations(
            to_partitioned_df(spark, table), list(table)
        ).collect()
    }
    assert actual.keys() == set(combinations(sorted(table), 2))
    for pair, (count, coefficient) in actual.items():
        pair_pdf = table[list(pair)][np.isfinite(table[list(pair)]).all(axis=1)]
        assert count == len(pair_pdf)
        assert coefficient == (
            pytest.approx(np.corrcoef(pair_pdf.T)[0, 1], abs=1e-7)
            if pair_pdf.nunique().min() > 1
            else None
        )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([np.nan, 0.1, 0.3, -7.0, 1e8]), min_size=3, max_size=3
        ),
        min_size=2,
        max_size=12,
    ),
    st.data(),
)
def test_comoments_do_not_depend_on_how_rows_are_batched(rows, data):
    rows, split_index = np.array(rows), data.draw(st.integers(1, len(rows) - 1))
    merged = comoments.merge(
        comoments.compute_comoments(rows[:split_index]),
        comoments.compute_comoments(rows[split_index:]),
    )
    for i in range(3):
        for j in range(3):
            values = rows[np.isfinite(rows[:, i] + rows[:, j]), i]
            assert merged.n[i, j] == len(values)
            expected = values.var() * len(values) if len(set(values)) > 1 else 0.0
            assert merged.squares[i, j] == pytest.approx(expected, rel=1e-6, abs=0)


def reference_vif(target, predictors):
    residual = target - predictors @ np.linalg.lstsq(predictors, target, rcond=None)[0]
    total_ss = ((target - target.mean()) ** 2).sum() if target.std() else len(target)
    return (
        math.inf
        if (residual**2).sum() < 1e-10 * total_ss
        else total_ss / (residual**2).sum()
    )


def reference_vifs_by_column(pdf, columns):
    intercept = np.ones(len(pdf))
    return {
        column: reference_vif(
            pdf[column].to_numpy(),
            np.column_stack(
                [intercept, *(pdf[other] for other in columns if other != column)]
            ),
        )
        for column in columns
    }


@pytest.fixture(scope="module")
def collinear():
    rng = np.random.default_rng(4)
    a, b, c, d = rng.normal(3, 1, (4, 300))
    columns = {
        "a": a,
        "b": b,
        "sum": a + b,
        "c": c,
        "near_c": c + 0.1 * rng.normal(size=300),
        "d": d,
        "flat": 2.0,
    }
    return pd.DataFrame(columns).mask(rng.random((300, 7)) < 0.02)


def test_vif_matches_least_squares(spark, collinear):
    ranking = (
        CompleteCases.of(to_partitioned_df(spark, collinear), list(collinear))
        .inflation_factors()
        .collect()
    )
    complete_pdf = collinear.dropna().drop(columns="flat")
    expected = reference_vifs_by_column(complete_pdf, list(complete_pdf))
    expected["const"] = reference_vif(
        np.ones(len(complete_pdf)), complete_pdf.to_numpy()
    )
    assert {row.feature: row.vif for row in ranking} == pytest.approx(
        {**expected, "flat": None}
    )
    assert [
        (row.rank, row.feature) for row in ranking if row.vif in (math.inf, None)
    ] == [(1, "a"), (2, "b"), (3, "sum"), (8, "flat")]


def test_intercept_vif_is_infinite_when_columns_sum_to_a_constant(spark):
    pdf = pd.DataFrame({"yes": [0.0, 1, 1, 0, 1], "no": [1.0, 0, 0, 1, 0]})
    vif_df = CompleteCases.of(
        to_partitioned_df(spark, pdf), list(pdf)
    ).inflation_factors()
    assert {row.vif for row in vif_df.collect()} == {math.inf}


def test_stepwise_selection_matches_repeated_regressions(spark, collinear):
    complete_pdf = collinear.dropna()
    remaining = sorted(set(collinear) - {"flat"})
    expected = {"flat": (0, None)}
    while max((vifs := reference_vifs_by_column(complete_pdf, remaining)).values()) > 5:
        max_vif_feature = max(remaining, key=vifs.get)
        expected[max_vif_feature] = (len(expected), vifs[max_vif_feature])
        remaining.remove(max_vif_feature)
    expected |= {feature: (None, vif) for feature, vif in vifs.items()}
    for row in (
        CompleteCases.of(to_partitioned_df(spark, collinear), list(collinear))
        .stepwise_selection()
        .collect()
    ):
        assert row[1:] == pytest.approx(expected.pop(row.feature))
    assert not expected


def test_features_are_treated_as_constant_without_complete_cases(spark, table):
    cases = CompleteCases.of(to_partitioned_df(spark, table), ["normal", "absent"])
    assert_rows_equal(
        cases.inflation_factors(),
        [("absent", None, 1), ("const", None, 2), ("normal", None, 3)],
    )
    assert_rows_equal(
        cases.stepwise_selection(), [("absent", 0, None), ("normal", 0, None)]
    )
    assert_rows_equal(cases.correlations(), [("absent", "normal", 0, None)])
    assert cases.principal_components().isEmpty()


def test_principal_components_match_svd(spark, collinear):
    rescaled_df = to_partitioned_df(spark, collinear * np.arange(1, 8))
    actual_pdf = (
        CompleteCases.of(rescaled_df, list(collinear))
        .principal_components(4)
        .toPandas()
    )
    complete_pdf = collinear.dropna().drop(columns="flat")
    _, singular_values, vectors = np.linalg.svd(
        (complete_pdf - complete_pdf.mean()) / complete_pdf.std(ddof=0),
        full_matrices=False,
    )
    assert len(actual_pdf) == 4 * 7
    for number, component in actual_pdf.groupby("component"):
        vector = vectors[number - 1]
        loadings = component.set_index("feature").loading
        assert loadings[list(complete_pdf)].tolist() == pytest.approx(
            vector * np.sign(vector[np.abs(vector).argmax()]), abs=1e-8
        )
        assert loadings["flat"] == 0
        assert component.explained_share.iloc[0] == pytest.approx(
            singular_values[number - 1] ** 2 / (singular_values**2).sum()
        )


def test_auc_and_ks_match_brute_force(uncoalesced_spark, table):
    labelled_pdf = table.assign(
        label=(table["normal"] + table["lumpy"] / 4 > 1).astype(int)
    )
    actual_df = screening.compute_auc_ks(
        screening.to_outcome_counts(to_partitioned_df(uncoalesced_spark, labelled_pdf)),
        list(table),
    )
    for feature, bad_count, good_count, auc, ks in actual_df.collect():
        good, bad = (
            labelled_pdf[feature][labelled_pdf.label == label].dropna().to_numpy()
            for label in (0, 1)
        )
        assert (bad_count, good_count) == (len(bad), len(good))
        if not (len(bad) and len(good)):
            assert auc is None and ks is None
            continue
        assert auc == pytest.approx(
            (bad[:, None] > good).mean() + (bad[:, None] == good).mean() / 2
        )
        assert ks == pytest.approx(
            max(
                abs((bad <= threshold).mean() - (good <= threshold).mean())
                for threshold in [*good, *bad]
            )
        )
