"""Per-partition aggregates for a correlation matrix, computed with matrix products over Arrow batches.

SQL aggregates for a thousand column pairs would need a thousand updates per row, while four matrix
products per batch give the same result. In every matrix, entry (a, b) describes column a over the rows
where both a and b are non-missing (pairwise deletion).
"""

import sys
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

SCHEMA = "a int, b int, n double, mean_a double, mean_b double, squares_a double, squares_b double, products double"

# A centred sum of squares below this fraction of the raw sum is unreliable due to catastrophic cancellation.
_CANCELLATION_LIMIT = 1e-4


class Comoments(NamedTuple):
    """Row counts, means, and centred sums of squares and cross-products."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def compute_comoments(values: np.ndarray) -> Comoments:
    """Compute the comoments of a rows-by-columns matrix, treating NaN and infinities as missing.

    If a column is constant over a pair's rows, its mean is exactly that value and its sum of squares is exactly zero.
    """
    is_valid = np.isfinite(values)
    median_indices = np.maximum(is_valid.sum(axis=0) - 1, 0) // 2
    medians = np.sort(np.where(is_valid, values, np.nan), axis=0)[
        median_indices, np.arange(values.shape[1])
    ]
    medians = np.nan_to_num(medians)
    shifted = np.where(is_valid, values - medians, 0.0)
    mask = is_valid.astype(float)

    n = mask.T @ mask
    sums = shifted.T @ mask
    raw_squares = (shifted * shifted).T @ mask
    offsets = sums / np.maximum(n, 1)
    result = Comoments(
        n,
        medians[:, None] + offsets,
        raw_squares - sums * offsets,
        shifted.T @ shifted - sums * offsets.T,
    )

    for a, b in np.argwhere(result.squares < _CANCELLATION_LIMIT * raw_squares):
        pair = values[is_valid[:, a] & is_valid[:, b]][:, [a, b]]
        means = pair[0] + (pair - pair[0]).mean(axis=0)
        centred = pair - means
        result.mean[a, b], result.squares[a, b] = (
            means[0],
            centred[:, 0] @ centred[:, 0],
        )
        result.products[a, b] = result.products[b, a] = centred[:, 0] @ centred[:, 1]
    return result


def merge(left: Comoments, right: Comoments) -> Comoments:
    """Merge the comoments of two sets of rows using the parallel update of Chan, Golub and LeVeque."""
    n = left.n + right.n
    right_weight = right.n / np.maximum(n, 1)
    delta = right.mean - left.mean
    return Comoments(
        n,
        np.where(left.n == 0, right.mean, left.mean + delta * right_weight),
        left.squares + right.squares + delta * delta * left.n * right_weight,
        left.products + right.products + delta * delta.T * left.n * right_weight,
    )


def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition into one ``SCHEMA`` row per column pair a <= b that has at least one observation."""
    partials = (
        compute_comoments(
            np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
        )
        for batch in batches
        if batch.num_rows
    )
    if (first := next(partials, None)) is None:
        return
    total = reduce(merge, partials, first)
    a, b = (index.astype(np.int32) for index in np.nonzero(np.triu(total.n)))
    yield pa.record_batch(
        {
            "a": a,
            "b": b,
            "n": total.n[a, b],
            "mean_a": total.mean[a, b],
            "mean_b": total.mean[b, a],
            "squares_a": total.squares[a, b],
            "squares_b": total.squares[b, a],
            "products": total.products[a, b],
        }
    )


# Pickle this module by value, so that executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
