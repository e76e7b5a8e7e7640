"""k-means over embeddings in exact integer arithmetic, so results are independent of partitioning.

Components are scaled and floored. Each iteration assigns every vector using the :mod:`shallot` search and
checkpoints it with its distance bounds to the shared directory, so the next iteration survives executor
loss. Tasks pre-aggregate their vectors by cluster, so only one row per task and cluster is shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm import arrays
from creditloom.llm.corpus import Scratch, materialize_table, map_batches
from creditloom.llm.shallot import (
    Bounds,
    Centroids,
    NearestCentroidSearch,
    to_exact_integers,
    squared_distances,
)
from creditloom.workspace import create_small_df

# Each centroid stores all others sorted by distance, so this limit caps the broadcast size at 200 MB.
MAX_CLUSTERS = 4096

# Larger than any float32 times a reasonable scale, yet small enough that squares don't overflow float64.
_MAX_COMPONENT = 1e150
_MAX_LONG = 2**63 - 1
_BOUND_COLUMN_TYPES = {
    "nearest": "int",
    "second": "int",
    "upper": "double",
    "lower": "double",
}


@dataclass(frozen=True)
class ClusteringResult:
    """Centroids in scaled units, with each cluster's size and inertia (sum of squared distances).

    ``assignments`` holds each vector's ``vec_id``, ``cluster`` and squared ``distance`` (null on 64-bit overflow).
    """

    centroids: list[list[int]]
    sizes: list[int]
    inertias: list[int]
    assignments: DataFrame


def as_long(value: int) -> int | None:
    """Return the value, or None if it exceeds the maximum of a long column."""
    return value if value <= _MAX_LONG else None


def _quantize_embeddings(
    embeddings: DataFrame, dimensions: int, scale: float
) -> DataFrame:
    def quantize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            values = (
                batch["embedding"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, dimensions)
            )
            is_valid = (np.abs(values) < _MAX_COMPONENT / scale).all(axis=1)
            vectors = np.floor(values[is_valid] * scale)
            yield [
                batch["vec_id"].filter(is_valid),
                arrays.to_binary_array(
                    vectors, dimensions * np.arange(len(vectors) + 1)
                ),
            ]

    typed_df = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    return map_batches(
        typed_df.filter(F.array_size("embedding") == dimensions),
        quantize_batches,
        "vec_id long, vector binary",
    )


def _decode_vectors(blobs: pa.Array) -> np.ndarray:
    return arrays.unpacked(blobs, np.float64)[0].reshape(len(blobs), -1)


def _assign_clusters(vectors_df: DataFrame, centroids: Centroids) -> DataFrame:
    """Assign each vector to its nearest centroid and update its bounds, reusing existing bounds if present."""
    broadcast_centroids = vectors_df.sparkSession.sparkContext.broadcast(
        vars(centroids)
    )
    has_bounds = "nearest" in vectors_df.columns

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        for batch in filter(len, batches):
            old_bounds = (
                Bounds(*(batch[name].to_numpy() for name in _BOUND_COLUMN_TYPES))
                if has_bounds
                else Bounds.unknown(len(batch))
            )
            new_bounds = NearestCentroidSearch(
                _decode_vectors(batch["vector"]), Centroids(**broadcast_centroids.value)
            ).assign(old_bounds)
            yield [
                batch["vec_id"],
                batch["vector"],
                *(getattr(new_bounds, name) for name in _BOUND_COLUMN_TYPES),
            ]

    return map_batches(
        vectors_df,
        assign_batches,
        ", ".join(
            ["vec_id long, vector binary", *map(" ".join, _BOUND_COLUMN_TYPES.items())]
        ),
    )


def _compute_batch_moments(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Compute the vector count, sum of squared norms and vector sum for each cluster in a batch."""
    order = np.argsort(batch["nearest"].to_numpy())
    clusters, (vectors,) = batch["nearest"].to_numpy()[order], to_exact_integers(
        _decode_vectors(batch["vector"])[order]
    )
    offsets = arrays.run_offsets(clusters)
    squared_norm_sums = np.add.reduceat(
        squared_distances(vectors, 0).astype(object), offsets[:-1]
    )
    moments = np.column_stack(
        [np.diff(offsets), squared_norm_sums, np.add.reduceat(vectors, offsets[:-1])]
    )
    return zip(clusters[offsets[:-1]].tolist(), moments, strict=True)


def _deserialize_moments(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for row in batch.to_pylist():
        yield row["cluster"], np.array(list(map(int, row["moments"])), object)


def _sum_moments(moments_of, batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    """Sum moments by cluster. Sums are serialized as decimal strings because they can overflow any exact numeric type."""
    totals = {}
    for batch in filter(len, batches):
        for cluster, moments in moments_of(batch):
            totals[cluster] = totals.get(cluster, 0) + moments
    yield [list(totals), [list(map(str, moments)) for moments in totals.values()]]


def _aggregate_cluster_moments(
    vectors_df: DataFrame, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate the results of :func:`_compute_batch_moments` by cluster across all partitions."""
    schema = "cluster int, moments array<string>"
    partial_sums_df = map_batches(
        vectors_df.select("nearest", "vector"),
        partial(_sum_moments, _compute_batch_moments),
        schema,
    )
    totals_df = map_batches(
        partial_sums_df.repartition("cluster"),
        partial(_sum_moments, _deserialize_moments),
        schema,
    )
    totals = np.zeros((len(centers), 2 + centers.shape[1]), object)
    for cluster, moments in _deserialize_moments(totals_df.toArrow()):
        totals[cluster] = moments
    return totals[:, 0], totals[:, 1], totals[:, 2:]


def _distances(vectors_df: DataFrame, centers: np.ndarray) -> DataFrame:
    broadcast_centers = vectors_df.sparkSession.sparkContext.broadcast(centers)

    def compute_distances(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        for batch in filter(len, batches):
            sq_distances = squared_distances(
                *to_exact_integers(
                    _decode_vectors(batch["vector"]),
                    broadcast_centers.value[batch["nearest"].to_numpy()],
                )
            )
            yield [
                batch["vec_id"],
                batch["nearest"],
                list(map(as_long, sq_distances.tolist())),
            ]

    return map_batches(
        vectors_df.select("vec_id", "vector", "nearest"),
        compute_distances,
        "vec_id long, cluster int, distance long",
    )


def cluster_embeddings(
    embeddings: DataFrame,
    clusters: int,
    dimensions: int,
    rounds: int = 10,
    scale: float = 64,
    seed: int = 1,
) -> ClusteringResult:
    """Run k-means on ``(vec_id, embedding)`` rows, quantizing each component ``x`` to ``floor(scale * x)``.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each iteration assigns
    every vector to its nearest centroid, breaking ties by lowest cluster index, and updates the centroid of each
    non-empty cluster to the floored mean of its vectors. A final assignment pass follows the last update.

    An embedding is dropped if it is null, its length differs from ``dimensions``, or any component is null,
    non-finite or above 1e150 in magnitude after scaling. With fewer vectors than clusters, every vector becomes an
    initial centroid, so empty input yields no centroids. Duplicate rows are all counted. During initialization,
    null ids sort last and rows with the same id are ordered by their serialized bytes. Other columns are ignored.
    """
    if not 1 <= clusters <= MAX_CLUSTERS or dimensions < 1 or rounds < 0 or scale <= 0:
        raise ValueError(
            f"Expected 1 to {MAX_CLUSTERS} clusters, positive dimensions and scale, and 0 or more rounds"
        )
    spark = embeddings.sparkSession
    with Scratch(spark) as scratch:
        vectors_df = _quantize_embeddings(embeddings, dimensions, scale)
        sample_key = F.sha2(
            F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
        )
        initial_vectors = [
            row.vector
            for row in vectors_df.orderBy(sample_key.asc_nulls_last(), "vector").take(
                clusters
            )
        ]
        if not initial_vectors:
            return ClusteringResult(
                [],
                [],
                [],
                create_small_df(spark, [], "vec_id long, cluster int, distance long"),
            )

        centroids = Centroids.at(
            _decode_vectors(pa.array(initial_vectors, pa.binary()))
        )
        for remaining_rounds in reversed(range(rounds + 1)):
            vectors_df = scratch.replace(
                vectors_df, _assign_clusters(vectors_df, centroids)
            )
            centers = centroids.points.astype(object)
            sizes, squared_norm_sums, vector_sums = _aggregate_cluster_moments(
                vectors_df, centers
            )
            means = np.where(
                sizes[:, None] > 0,
                vector_sums // np.maximum(sizes, 1)[:, None],
                centers,
            )
            # Stop early on convergence, since further iterations would produce the same assignment.
            if not remaining_rounds or np.array_equal(means, centers):
                break
            centroids = Centroids.at(means, before=centers)
        assignments = materialize_table(_distances(vectors_df, centroids.points))

    inertias = squared_norm_sums + (
        centers * (sizes[:, None] * centers - 2 * vector_sums)
    ).sum(axis=1)
    return ClusteringResult(
        centers.tolist(), sizes.tolist(), inertias.tolist(), assignments
    )
