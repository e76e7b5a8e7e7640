"""Nearest-centroid search for a single task's batch of integer vectors, using the Shallot algorithm (Borgelt, 2020).

Each vector stores an upper bound on the distance to its nearest centroid, a lower bound on the distance to all
others, and the index of its second-nearest centroid. While the upper bound is below the lower bound, no distance
is computed. Otherwise the search starts from the closer of the two stored centroids and visits its neighbours in
order of distance. It stops at the edge of a ball that must contain the two nearest centroids, and the ball
shrinks whenever a closer centroid is found.

Bounds are floats, rounded outwards, and are used only for pruning. The remaining candidates are compared by
exact squared distance, with ties broken by the lower centroid index.
"""

from dataclasses import dataclass

import numpy as np

# Safety margins well above the rounding error of a square root or a sum of two square roots.
_WIDER, _NARROWER = 1 + 2.0**-40, 1 - 2.0**-40


def to_exact_integers(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast integer-valued matrices to int64, or to Python ints if their squared distances could overflow."""
    max_abs = max(int(np.abs(matrix).max(initial=0)) for matrix in matrices)
    if 4 * max_abs**2 * matrices[0].shape[-1] < 2**63:
        return [matrix.astype(np.int64) for matrix in matrices]
    return [np.frompyfunc(int, 1, 1)(matrix) for matrix in matrices]


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the row-wise squared Euclidean distances between ``vectors`` and ``others``."""
    differences = vectors - others
    return (differences * differences).sum(axis=-1)


def _float_sqrt(squares: np.ndarray) -> np.ndarray:
    return np.sqrt(squares.astype(np.float64))


@dataclass(frozen=True)
class Centroids:
    """Centroids with their ``neighbours`` sorted by distance (``gaps``) and drift since the last update (``moved``)."""

    points: np.ndarray
    neighbours: np.ndarray
    gaps: np.ndarray
    moved: np.ndarray

    @classmethod
    def at(cls, points: np.ndarray, before: np.ndarray | None = None) -> "Centroids":
        """Precompute the search tables for one or more centroids. Each row of ``gaps`` ends with infinity."""
        points, before = to_exact_integers(points, points if before is None else before)
        distances = (
            np.stack(
                [_float_sqrt(squared_distances(points, point)) for point in points]
            )
            * _NARROWER
        )
        np.fill_diagonal(distances, np.inf)
        neighbours = np.argsort(distances, axis=1, kind="stable").astype(np.int32)
        drift = _float_sqrt(squared_distances(points, before)) * _WIDER
        return cls(
            points, neighbours, np.take_along_axis(distances, neighbours, axis=1), drift
        )


@dataclass(frozen=True)
class Bounds:
    """Per-vector centroid indexes and distance bounds carried between searches."""

    nearest: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def unknown(cls, count: int) -> "Bounds":
        """Return initial bounds for vectors that have not been assigned yet."""
        return cls(
            np.zeros(count, np.int32),
            np.zeros(count, np.int32),
            np.full(count, np.inf),
            np.zeros(count),
        )

    def loosened(self, drift: np.ndarray) -> "Bounds":
        """Return bounds relaxed to remain valid after each centroid has moved by its ``drift``."""
        second_max_drift, max_drift = np.sort(np.append(drift, 0))[-2:]
        max_other_drift = np.where(
            self.nearest == drift.argmax(), second_max_drift, max_drift
        )
        upper = (self.upper + drift[self.nearest]) * _WIDER
        lower = self.lower * _NARROWER - max_other_drift
        return Bounds(self.nearest.copy(), self.second.copy(), upper, lower)


class NearestCentroidSearch:
    """A single assignment step for a batch of vectors. ``computed`` counts the distance computations."""

    def __init__(self, vectors: np.ndarray, centroids: Centroids):
        self.vectors, self.points = to_exact_integers(vectors, centroids.points)
        self.centroids, self.computed = centroids, 0

    def assign(self, previous_bounds: Bounds) -> Bounds:
        """Assign each vector to its nearest centroid and return the updated bounds for the next search."""
        bounds = previous_bounds.loosened(self.centroids.moved)
        # A vector within half the distance from its centroid to the closest other centroid cannot change assignment.
        prune_threshold = np.maximum(
            bounds.lower, self.centroids.gaps[bounds.nearest, 0] / 2
        )
        rows = np.flatnonzero(bounds.upper >= prune_threshold)
        current_sq_dist = self._distances(rows, bounds.nearest[rows])
        bounds.upper[rows] = _float_sqrt(current_sq_dist) * _WIDER
        needs_search = bounds.upper[rows] >= prune_threshold[rows]
        rows = rows[needs_search]
        current_sq_dist = current_sq_dist[needs_search]

        nearest = bounds.nearest[rows]
        second = bounds.second[rows]
        second = np.where(
            second == nearest, self.centroids.neighbours[nearest, 0], second
        )
        top_ids, sq_dists = self._scan(
            rows,
            np.stack([nearest, second]),
            np.stack([current_sq_dist, self._distances(rows, second)]),
        )
        bounds.nearest[rows], bounds.second[rows] = top_ids
        bounds.upper[rows], bounds.lower[rows] = (
            _float_sqrt(sq_dists[0]) * _WIDER,
            _float_sqrt(sq_dists[1]) * _NARROWER,
        )
        return bounds

    def _distances(self, rows: np.ndarray, centroid_ids: np.ndarray) -> np.ndarray:
        self.computed += len(rows)
        return squared_distances(self.vectors[rows], self.points[centroid_ids])

    def _scan(
        self, rows: np.ndarray, top_ids: np.ndarray, sq_dists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's two nearest centroids and their squared distances, starting from any two candidates."""

        def is_closer(
            sq_dist: np.ndarray, centroid_id: np.ndarray, slot: int, idx: np.ndarray
        ) -> np.ndarray:
            return (sq_dist < sq_dists[slot, idx]) | (
                (sq_dist == sq_dists[slot, idx]) & (centroid_id < top_ids[slot, idx])
            )

        def sort_top_two(idx: np.ndarray) -> None:
            idx = idx[is_closer(sq_dists[1, idx], top_ids[1, idx], 0, idx)]
            top_ids[:, idx], sq_dists[:, idx] = top_ids[::-1, idx], sq_dists[::-1, idx]

        active = np.arange(len(rows))
        sort_top_two(active)
        (centre, initial_second), centre_dist = top_ids.copy(), _float_sqrt(sq_dists[0])
        for rank in range(len(self.points) - 1):
            active = active[
                self.centroids.gaps[centre[active], rank]
                <= (centre_dist[active] + _float_sqrt(sq_dists[1, active])) * _WIDER
            ]
            if not len(active):
                break
            centroid_id = self.centroids.neighbours[centre[active], rank]
            idx, centroid_id = (
                active[centroid_id != initial_second[active]],
                centroid_id[centroid_id != initial_second[active]],
            )
            sq_dist = self._distances(rows[idx], centroid_id)
            improved = is_closer(sq_dist, centroid_id, 1, idx)
            top_ids[1, idx[improved]], sq_dists[1, idx[improved]] = (
                centroid_id[improved],
                sq_dist[improved],
            )
            sort_top_two(idx[improved])
        return top_ids, sq_dists
