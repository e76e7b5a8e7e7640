"""Test the quality gate and training set encoding against hand-computed results."""

import pytest
from pyspark.sql import functions as F

from creditloom.months import month_starts
from creditloom.operators.encoding import Encoding
from creditloom.operators.gate import QualityGate, MonthProfile, QualityResult
from creditloom.plans import releases
from creditloom.plans.datamart import Datamart
from creditloom.schemas import GOLD_FEATURES_SCHEMA
from creditloom.workspace import create_small_df
from tests.builders import FEB, JAN, MAR, NAN
from tests.comparison import assert_rows_equal


def test_thresholds_are_exact_and_baseline_includes_only_passing_months():
    cases = [
        (None, ["empty"], 0),
        ((100, 10), [], 0),
        ((201, 0), ["volume"], 100),
        ((200, 70), [], 100),
        ((74, 74), ["age", "volume"], 300),
        ((75, 0), [], 300),
        (None, ["empty"], 375),
        ((250, 0), [], 375),
        ((100, 39), ["age"], 525),
    ]
    months = month_starts("2023-01-01", "2023-09-01")
    profiles = {
        month: MonthProfile(counts[0], {"age": counts[1]})
        for month, (counts, *_) in zip(months, cases, strict=True)
        if counts
    }
    assert list(QualityGate().judge(profiles, months).values()) == [
        QualityResult(*expected) for _, *expected in cases
    ]


def test_later_run_uses_published_baseline_and_corrected_month_leaves_quarantine(
    spark, tmp_path
):
    def create_features_df(month, age):
        df = spark.range(4, numPartitions=1).select(
            F.lit(month).alias("snapshot_date"), F.lit(age).alias("age")
        )
        return create_small_df(spark, [], GOLD_FEATURES_SCHEMA).unionByName(
            df, allowMissingColumns=True
        )

    mart = Datamart(spark, str(tmp_path))
    releases.release_features(mart, create_features_df(JAN, 30), [JAN, FEB])
    for _ in range(2):
        assert releases.release_features(
            mart, create_features_df(MAR, None), [MAR]
        ) == {MAR: QualityResult(["age"], 4)}
    assert (
        mart.manifest.current().number == 2 and mart.gold_features.read([MAR]).isEmpty()
    )
    assert_rows_equal(
        mart.quarantined_features.read().select("snapshot_date", "failed_checks"),
        [(MAR, ["age"])] * 4,
    )

    releases.release_features(mart, create_features_df(MAR, 31), [MAR])
    assert (
        mart.gold_features.read().count() == 8
        and mart.quarantined_features.read().isEmpty()
    )


SCHEMA = "id int, x double, flat float, kind string, tags array<string>"
TRAINING_ROWS = [
    (1, 1.0, 0.1, "b", ["é", "z", "z"]),
    (2, 5.0, 0.1, "b", ["é", "Z"]),
    (3, NAN, 0.1, "rare", ["Z"]),
]
SCORING_ROWS = [
    (4, 7.0, 9.0, "unseen", ["z", "é"]),
    (5, float("inf"), None, None, None),
    (6, None, 0.1, "b", [None]),
]


@pytest.mark.parametrize("is_hot", [False, True])
def test_saved_encoding_applies_to_unseen_rows(request, spark, tmp_path, is_hot):
    if is_hot:
        request.getfixturevalue("low_skew_limits")
    Encoding.fit(
        create_small_df(spark, TRAINING_ROWS, SCHEMA),
        ["x", "flat"],
        ["kind", "tags"],
        min_rows=2,
    ).save(f"{tmp_path}/e")
    encoding = Encoding.load(spark, f"{tmp_path}/e")
    assert_rows_equal(encoding.tokens, [("kind=b", 1), ("tags=Z", 2), ("tags=é", 3)])
    expected = [
        (1, [0, 1, 3], -1.0, 0.0),
        (4, [0, 3], 2.0, 0.0),
        (5, [], 0.0, 0.0),
        (6, [1], 0.0, 0.0),
    ]
    assert_rows_equal(
        encoding.apply(
            create_small_df(spark, [TRAINING_ROWS[0], *SCORING_ROWS] * 7, SCHEMA),
            ["id"],
        ),
        expected * 7,
    )


def test_encoding_without_training_rows_returns_zeros(spark):
    empty_encoding = Encoding.fit(create_small_df(spark, [], SCHEMA), ["x"], ["kind"])
    assert_rows_equal(
        empty_encoding.apply(create_small_df(spark, SCORING_ROWS[:1], SCHEMA), ["id"]),
        [(4, [0], 0.0)],
    )
