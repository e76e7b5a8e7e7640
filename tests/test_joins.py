import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from creditloom.operators.joins import as_of_join, salted_join
from creditloom.workspace import create_small_df
from tests.builders import JAN
from tests.comparison import assert_rows_equal


def table(spark, value_column, **rows_per_key):
    rows = [
        (None if key == "null" else key, i % 7)
        for key, count in rows_per_key.items()
        for i in range(count)
    ]
    return create_small_df(spark, rows, f"key string, {value_column} int").repartition(
        8
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_with_skew_on_any_side(
    uncoalesced_spark, low_skew_limits, how
):
    spark = uncoalesced_spark
    left_df = table(
        spark,
        "a",
        left=60,
        middle=1,
        right=2,
        everywhere=9,
        alone=30,
        null=40,
        cold=1,
        sparse=3,
    )
    middle_df = table(
        spark, "b", left=2, middle=60, everywhere=8, guest=50, null=20, cold=1, sparse=4
    )
    right_df = table(spark, "c", left=1, middle=2, right=60, everywhere=7, null=20)
    lookup_df = table(spark, "d", left=1, right=1, everywhere=1, middle=1, null=1)
    expected_df = (
        left_df.join(lookup_df, "key", how)
        .join(middle_df, "key", how)
        .join(right_df, "key", how)
    )
    salted_df = salted_join(
        left_df, [middle_df, right_df], lookups=[lookup_df], on=["key"], how=how
    )
    assert salted_df.columns == expected_df.columns
    assert_rows_equal(salted_df, expected_df.collect())


def test_anti_join_keeps_unmatched_hot_and_null_keys(
    uncoalesced_spark, low_skew_limits
):
    left_df = table(uncoalesced_spark, "a", kept=40, removed=40, null=40)
    lookup_df = table(uncoalesced_spark, "b", removed=1, null=1)
    assert_rows_equal(
        salted_join(left_df, lookups=[lookup_df], on=["key"], how="left_anti"),
        left_df.join(lookup_df, "key", "left_anti").collect(),
    )


@pytest.mark.parametrize("hot_side", ["kept", "optional"])
@pytest.mark.parametrize(("value", "partitions"), [("id", 1), ("'identical'", 64)])
def test_hot_key_is_distributed_across_partitions(
    uncoalesced_spark, low_skew_limits, hot_side, value, partitions
):
    skewed_df = uncoalesced_spark.range(8000, numPartitions=partitions).selectExpr(
        "'pool' AS key", f"{value} AS a"
    )
    single_row_df = table(uncoalesced_spark, "b", pool=1)
    left_df, right_df = (
        (skewed_df, single_row_df) if hot_side == "kept" else (single_row_df, skewed_df)
    )
    partition_sizes = [
        row[1]
        for row in salted_join(left_df, [right_df], on=["key"], how="left")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) <= 3000


def test_unsupported_join_type_raises(spark):
    with pytest.raises(ValueError):
        salted_join(
            table(spark, "a", x=1), [table(spark, "b", x=1)], on=["key"], how="full"
        )


def test_as_of_join_matches_brute_force_reference(uncoalesced_spark, low_skew_limits):
    rng = random.Random(1)

    def generate_dated_rows(count):
        days = [JAN + timedelta(days=offset) for offset in range(12)] + [None]
        return [
            (rng.choice(["pool"] * 5 + ["a", "b", "c", None]), rng.choice(days), n)
            for n in range(count)
        ]

    events = generate_dated_rows(90)
    snapshots = generate_dated_rows(30)
    expected = []
    for key, day, event_id in events:
        candidates = [
            row
            for row in snapshots
            if key and day and row[0] == key and row[1] and row[1] <= day
        ]
        expected += [
            (key, day, event_id, *row[1:])
            for row in candidates
            if row[1] == max(other[1] for other in candidates)
        ]
    input_dfs = (
        create_small_df(uncoalesced_spark, events, "key string, asked date, event int"),
        create_small_df(
            uncoalesced_spark, snapshots, "key string, known date, snapshot int"
        ),
    )
    assert_rows_equal(as_of_join(*input_dfs, "key", "asked", "known"), expected)
