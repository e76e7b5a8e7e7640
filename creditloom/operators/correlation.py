"""Single-pass pairwise Pearson correlations and the multicollinearity diagnostics derived from them.

Spark aggregates the rows into a few statistics per column pair. Variance inflation factors (VIF) and
principal components are then computed from the correlation matrix, at a cost independent of the row count.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.operators import comoments
from creditloom.operators.reports import fill_missing_combinations
from creditloom.operators.schema import filter_complete_rows, quoted
from creditloom.workspace import create_small_df

# A fit is treated as perfect when its unexplained variance ratio (1 - R^2) is below this tolerance.
PERFECT_FIT_TOLERANCE = 1e-10

# Eigenvalues and squared loadings below this tolerance are rounding error and are treated as zero.
_NOISE_TOLERANCE = 1e-13


def pairwise_comoments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the co-moments of each pair of column indices a <= b, over the rows where both values are finite."""
    doubles_df = df.selectExpr(
        *(f"double({quoted(name)}) AS {quoted(name)}" for name in columns)
    )
    partials_df = doubles_df.mapInArrow(comoments.of_partition, comoments.SCHEMA)

    # Each pair has one row per partition. Offset the means by their minimum so constant columns stay exact.
    window = Window.partitionBy("a", "b")
    n = F.col("n")
    partials_df = partials_df.withColumns(
        {f"least_{side}": F.min(f"mean_{side}").over(window) for side in "ab"}
    )
    offsets = {side: F.col(f"mean_{side}") - F.col(f"least_{side}") for side in "ab"}

    def merge_comoment(comoment_name: str, left: Column, right: Column) -> Column:
        between_partitions = F.sum(n * left * right) - F.sum(n * left) * F.sum(
            n * right
        ) / F.sum(n)
        return (F.sum(comoment_name) + between_partitions).alias(comoment_name)

    return partials_df.groupBy("a", "b").agg(
        F.sum(n).cast("long").alias("n"),
        (F.first("least_a") + F.sum(n * offsets["a"]) / F.sum(n)).alias("mean_a"),
        merge_comoment("squares_a", offsets["a"], offsets["a"]),
        merge_comoment("squares_b", offsets["b"], offsets["b"]),
        merge_comoment("products", offsets["a"], offsets["b"]),
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column pair's correlation over its pairwise-complete rows; null if either is constant on them."""
    sorted_columns = sorted(columns)
    scale = F.sqrt("squares_a") * F.sqrt("squares_b")
    coefficient = F.when(
        scale > 0,
        F.greatest(F.least(F.col("products") / scale, F.lit(1.0)), F.lit(-1.0)),
    )
    correlations_df = pairwise_comoments(df, sorted_columns).select(
        "a", "b", F.col("n").alias("pair_rows"), coefficient.alias("correlation")
    )
    names = F.lit(sorted_columns)
    indices = range(len(sorted_columns))
    return (
        fill_missing_combinations(correlations_df, a=indices, b=indices)
        .filter("a < b")
        .select(
            names[F.col("a")].alias("column_a"),
            names[F.col("b")].alias("column_b"),
            "pair_rows",
            "correlation",
        )
    )


@dataclass(frozen=True)
class CompleteCases:
    """Means, population standard deviations and correlations over the rows with no missing values in ``columns``.

    ``varying`` lists the non-constant columns. The arrays cover only those columns, in that order.
    """

    spark: SparkSession
    columns: list[str]
    row_count: int
    varying: list[str]
    means: np.ndarray
    deviations: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "CompleteCases":
        """Compute the statistics in a single pass over ``df``."""
        columns = sorted(columns)
        row_count = 0
        means = np.zeros(len(columns))
        products = np.zeros((len(columns), len(columns)))
        for pair in pairwise_comoments(
            filter_complete_rows(df, columns), columns
        ).collect():
            row_count, means[pair.a] = pair.n, pair.mean_a
            products[pair.a, pair.b] = products[pair.b, pair.a] = pair.products
        varying_idx = np.flatnonzero(np.diag(products) > 0)
        scales = np.sqrt(np.diag(products)[varying_idx])
        matrix = np.clip(
            products[np.ix_(varying_idx, varying_idx)] / np.outer(scales, scales), -1, 1
        )
        varying = [columns[index] for index in varying_idx]
        stddevs = scales / math.sqrt(row_count or 1)
        return cls(
            df.sparkSession,
            columns,
            row_count,
            varying,
            means[varying_idx],
            stddevs,
            matrix,
        )

    def correlations(self) -> DataFrame:
        """Return one row per column pair. The correlation is null if either column is constant."""
        correlation_by_pair = {
            (left, right): float(self.matrix[a, b])
            for a, left in enumerate(self.varying)
            for b, right in enumerate(self.varying)
        }
        pairs = [
            (left, right, self.row_count, correlation_by_pair.get((left, right)))
            for index, left in enumerate(self.columns)
            for right in self.columns[index + 1 :]
        ]
        return create_small_df(
            self.spark,
            pairs,
            "column_a string, column_b string, complete_rows bigint, correlation double",
        )

    def inflation_factors(self) -> DataFrame:
        """Return the VIF, 1 / (1 - R^2), of each column and of the intercept (``const``), highest first.

        The VIF is null for a constant column and infinite for a perfectly collinear one.
        """
        vifs = dict.fromkeys([*self.columns, "const"])
        vifs.update(self._factors(self.varying))
        if self.row_count:
            standardized_means = (self.means / self.deviations)[None, :]
            vifs["const"] = _clamp_vif(
                1 + _inverse_quadratic_forms(self.matrix, standardized_means)[0]
            )
        sorted_vifs = sorted(vifs.items(), key=lambda item: (-(item[1] or 0), item[0]))
        ranked_rows = [
            (name, vif, rank) for rank, (name, vif) in enumerate(sorted_vifs, start=1)
        ]
        return create_small_df(
            self.spark, ranked_rows, "feature string, vif double, rank int"
        )

    def stepwise_selection(self, threshold: float = 5.0) -> DataFrame:
        """Drop constant columns, then repeatedly drop the highest-VIF column until no VIF exceeds ``threshold``."""
        results = [(name, 0, None) for name in self.columns if name not in self.varying]
        vifs, step = self._factors(self.varying), 1
        while vifs and (max_vif := max(vifs.values())) > threshold:
            to_drop = min(
                name
                for name, vif in vifs.items()
                if math.isclose(vif, max_vif, rel_tol=1e-9)
            )
            results.append((to_drop, step, vifs[to_drop]))
            vifs, step = (
                self._factors([name for name in vifs if name != to_drop]),
                step + 1,
            )
        results += [(name, None, vif) for name, vif in vifs.items()]
        return create_small_df(
            self.spark, results, "feature string, dropped_round int, vif double"
        )

    def principal_components(self, n_components: int = 5) -> DataFrame:
        """Return the correlation matrix's leading eigenvectors, each signed so its largest loading is positive."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.matrix)
        rows = []
        for component, index in enumerate(
            np.argsort(-eigenvalues)[:n_components], start=1
        ):
            vector, eigenvalue = eigenvectors[:, index], max(
                float(eigenvalues[index]), 0.0
            )
            loadings = dict(
                zip(
                    self.varying,
                    vector * np.sign(vector[np.argmax(np.abs(vector))]),
                    strict=True,
                )
            )
            var_ratio = eigenvalue / len(self.varying)
            rows += [
                (component, name, float(loadings.get(name, 0)), eigenvalue, var_ratio)
                for name in self.columns
            ]
        schema = "component int, feature string, loading double, eigenvalue double, explained_share double"
        return create_small_df(self.spark, rows, schema)

    def _factors(self, columns: Sequence[str]) -> dict[str, float]:
        indices = [self.varying.index(name) for name in columns]
        diagonal = _inverse_quadratic_forms(
            self.matrix[np.ix_(indices, indices)], np.eye(len(indices))
        )
        return dict(zip(columns, map(_clamp_vif, diagonal), strict=True))


def _inverse_quadratic_forms(matrix: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute v' inverse(matrix) v for each row v; infinite if v is outside a singular matrix's column space."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    weights = (vectors @ eigenvectors) ** 2
    is_nonzero = eigenvalues > _NOISE_TOLERANCE
    is_outside_span = weights[:, ~is_nonzero].sum(
        axis=1
    ) > _NOISE_TOLERANCE * weights.sum(axis=1)
    return np.where(
        is_outside_span, np.inf, weights[:, is_nonzero] @ (1 / eigenvalues[is_nonzero])
    )


def _clamp_vif(value: float) -> float:
    return math.inf if value * PERFECT_FIT_TOLERANCE > 1 else max(float(value), 1.0)
