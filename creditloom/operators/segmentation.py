"""Customer segmentation by k-means clustering on mean clickstream features."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.concurrency import run_concurrently
from creditloom.functions.numeric import double_array
from creditloom.functions.text import normalize
from creditloom.operators.schema import filter_complete_rows, quoted
from creditloom.workspace import materialize, create_small_df

Centroid = list[float]


def build_customer_profiles(
    clickstream_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Aggregate each customer's complete rows into a row count and a ``profile`` array of feature means."""
    mean_exprs = ", ".join(f"avg({quoted(name)})" for name in features)
    return (
        filter_complete_rows(
            clickstream_df.filter(F.col("customer_id").isNotNull()), features
        )
        .groupBy(normalize("customer_id").alias("customer_id"))
        .agg(
            F.count("*").alias("click_rows"),
            F.expr(f"array({mean_exprs})").alias("profile"),
        )
    )


def _distances(centroids: Sequence[Centroid]) -> Column:
    """Return an array of the Euclidean distances from ``profile`` to each centroid."""

    def euclidean_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    return F.transform(F.array(*map(double_array, centroids)), euclidean_distance)


def _assign_nearest_centroid(
    profiles_df: DataFrame, centroids: Sequence[Centroid]
) -> DataFrame:
    distances_df = profiles_df.withColumn("distances", _distances(centroids))
    return distances_df.withColumn(
        "segment",
        (F.array_position("distances", F.array_min("distances")) - 1).cast("int"),
    )


def _fit_kmeans_with_restarts(
    profiles_df: DataFrame, k: int, num_runs: int
) -> list[Centroid]:
    vectors_df = profiles_df.select(
        array_to_vector("profile").alias("features")
    ).persist()
    try:
        tasks = [
            partial(KMeans(k=k, seed=seed, maxIter=50, tol=0.01).fit, vectors_df)
            for seed in range(num_runs)
        ]
        best_model = min(
            run_concurrently(profiles_df.sparkSession, tasks),
            key=lambda model: model.summary.trainingCost,
        )
        return [centroid.tolist() for centroid in best_model.clusterCenters()]
    finally:
        vectors_df.unpersist()


def segment(
    profiles_df: DataFrame, features: Sequence[str], k: int = 5, num_runs: int = 4
) -> tuple[DataFrame, DataFrame]:
    """Return each customer's ``segment`` and ``distance`` to its centroid, and the centroids (cluster means).

    K-means can converge to a poor local optimum, so the best of ``num_runs`` runs is kept. All ``k``
    segments are non-empty if there are at least that many distinct profiles.
    """
    spark = profiles_df.sparkSession
    profiles_df = materialize(profiles_df)
    centroid_schema = ", ".join(
        [
            "segment int",
            "customers bigint",
            *(f"{quoted(name)} double" for name in features),
        ]
    )
    if profiles_df.isEmpty():
        empty_df = profiles_df.selectExpr(
            "customer_id",
            "click_rows",
            "int(NULL) AS segment",
            "double(NULL) AS distance",
        )
        return empty_df, create_small_df(spark, [], centroid_schema)

    centroids = _fit_kmeans_with_restarts(profiles_df, k, num_runs)
    mean_profile = F.expr(
        f"array({', '.join(f'avg(profile[{i}])' for i in range(len(features)))})"
    )
    # Reseed empty clusters at the farthest profile. A centroid placed exactly on a profile always keeps
    # that member, so only a few iterations are needed.
    while True:
        assigned_df = _assign_nearest_centroid(profiles_df, centroids)
        clusters = sorted(
            assigned_df.groupBy("segment").agg(F.count("*"), mean_profile).collect()
        )
        centroids = [centroids[cluster.segment] for cluster in clusters]
        if len(centroids) == k:
            break
        max_distance, farthest_profile = assigned_df.select(
            F.max(F.struct(F.array_min("distances"), "profile"))
        ).first()[0]
        if not max_distance:
            break
        centroids.append(farthest_profile)

    cluster_means = [mean for _, _, mean in clusters]
    distance = _distances(cluster_means)[F.col("segment")].alias("distance")
    members_df = _assign_nearest_centroid(profiles_df, centroids).select(
        "customer_id", "click_rows", "segment", distance
    )
    centroid_rows = [
        (segment_id, size, *mean) for segment_id, (_, size, mean) in enumerate(clusters)
    ]
    return members_df, create_small_df(spark, centroid_rows, centroid_schema)
