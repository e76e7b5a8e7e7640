"""Tests for integer k-means and its pruned nearest-centroid search, checked against brute force."""

import hashlib
import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.llm import clustering, queries
from creditloom.llm.corpus import read_table
from creditloom.llm.shallot import Bounds, Centroids, NearestCentroidSearch
from creditloom.workspace import create_small_df
from tests.llm.corpora import to_multiset


def reference_kmeans(rows, clusters, dimensions, rounds):
    """Run k-means with exact Python integers; return the centroids and each valid row's id, cluster and squared distance."""
    quantized_rows = [
        (vec_id, [math.floor(64 * x) for x in values])
        for vec_id, values in rows
        if values
        and len(values) == dimensions
        and all(x is not None and math.isfinite(x) for x in values)
    ]
    seed_candidates = sorted(
        quantized_rows,
        key=lambda row: (
            row[0] is None,
            hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(),
        ),
    )
    centroids = [vector for _, vector in seed_candidates[:clusters]]

    def find_nearest_centroid(vector):
        squared_distances = [
            sum((a - b) ** 2 for a, b in zip(vector, centroid, strict=True))
            for centroid in centroids
        ]
        return squared_distances.index(min(squared_distances)), min(squared_distances)

    for _ in range(rounds):
        labels = [find_nearest_centroid(vector)[0] for _, vector in quantized_rows]
        for cluster_id in set(labels):
            members = [
                vector
                for (_, vector), label in zip(quantized_rows, labels, strict=True)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members, strict=True)
            ]
    return centroids, [
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in quantized_rows
    ]


def create_embeddings_df(spark, rows):
    df = create_small_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)
    return df.withColumns(
        {name: F.col("vec_id") for name in ("vector", "nearest", "cluster", "distance")}
    )


def assert_matches_reference_kmeans(spark, rows, clusters, dimensions, rounds):
    result = clustering.cluster_embeddings(
        create_embeddings_df(spark, rows), clusters, dimensions, rounds
    )
    centroids, expected = reference_kmeans(rows, clusters, dimensions, rounds)
    assert result.centroids == centroids
    assert to_multiset(result.assignments.collect()) == to_multiset(
        (*row[:2], clustering.as_long(row[2])) for row in expected
    )
    for cluster_id in range(len(centroids)):
        squared_distances = [
            squared_distance
            for _, label, squared_distance in expected
            if label == cluster_id
        ]
        assert (result.sizes[cluster_id], result.inertias[cluster_id]) == (
            len(squared_distances),
            sum(squared_distances),
        )


def test_handles_ties_duplicates_and_invalid_embeddings(spark):
    rng = Random(4)
    rows = [(i, [rng.randint(-3, 3) / 64 for _ in range(3)]) for i in range(400)]
    rows += (
        [(400 + i, [0.0, 0.01, -0.01]) for i in range(300)]
        + rows[:20]
        + [(None, [1.0, 1.0, 1.0])]
    )
    invalid_embeddings = [
        None,
        [],
        [1.0],
        [1.0] * 4,
        [0.0, None, 0.0],
        [math.nan, 0.0, 0.0],
        [0.0, 0.0, -math.inf],
    ]
    assert_matches_reference_kmeans(
        spark,
        [*rows, *enumerate(invalid_embeddings, 900)],
        clusters=9,
        dimensions=3,
        rounds=4,
    )


def test_large_values_do_not_lose_precision(spark):
    rng = Random(5)
    rows = [
        (i, [rng.choice((3e38, -1e17, 1e6, 0.5)) * rng.random(), 1.0])
        for i in range(60)
    ]
    assert_matches_reference_kmeans(spark, rows, clusters=4, dimensions=2, rounds=2)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_vectors_than_clusters(spark, count):
    assert_matches_reference_kmeans(
        spark, [(i, [i / 2]) for i in range(count)], 16, dimensions=1, rounds=3
    )


def test_sample_embeddings_match_reference_kmeans(spark, sample_extracts):
    folder = sample_extracts("sf0.01")
    rows = (
        read_table(spark, folder, "embeddings").select("vec_id", "embedding").collect()
    )
    centroids, expected = reference_kmeans(rows, clusters=16, dimensions=64, rounds=3)
    inertias = np.bincount(
        [row[1] for row in expected], [row[2] for row in expected]
    ).astype(int)
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    assert to_multiset(
        queries.embedding_clusters(spark, folder).collect()
    ) == to_multiset(
        (*row, inertias[row[1]], inertias.sum(), digests[row[1]]) for row in expected
    )


@pytest.mark.parametrize(
    ("spread", "noise", "share_computed"), [(1000, 30, 0.15), (3, 1, 1.0)]
)
def test_search_maintains_valid_bounds_and_prunes_distance_computations(
    spread, noise, share_computed
):
    rng = np.random.default_rng(0)
    blob_centers = rng.integers(-spread, spread, (40, 4))
    vectors = blob_centers[rng.integers(0, 40, 5000)] + rng.integers(
        -noise, noise + 1, (5000, 4)
    )
    centroids = Centroids.at(vectors[:40])
    bounds = Bounds.unknown(5000)
    num_computed = 0
    for _ in range(10):
        search = NearestCentroidSearch(vectors, centroids)
        bounds = search.assign(bounds)
        num_computed = num_computed + search.computed
        squared_distances = np.square(vectors[:, None] - centroids.points).sum(axis=2)
        nearest_distance, second_nearest_distance = np.sqrt(
            np.sort(squared_distances, axis=1)[:, :2].T
        )
        assert (bounds.nearest == squared_distances.argmin(axis=1)).all()
        assert (bounds.upper >= nearest_distance).all() and (
            bounds.lower <= second_nearest_distance
        ).all()
        means = centroids.points.copy()
        for cluster_id in np.unique(bounds.nearest):
            means[cluster_id] = np.floor(
                vectors[bounds.nearest == cluster_id].mean(axis=0)
            )
        centroids = Centroids.at(means, before=centroids.points)
    assert num_computed < share_computed * 10 * squared_distances.size
