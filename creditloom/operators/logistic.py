"""A logistic regression model of loan default, fitted with Spark MLlib and stored as a small coefficient table.

The table format lets a credit officer review the model, and scoring takes a single column expression.
"""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.functions.numeric import double_array, is_finite
from creditloom.operators.profiling import top_values
from creditloom.operators.schema import unpivot_columns, quoted
from creditloom.operators.screening import to_outcome_counts
from creditloom.schemas import DOUBLE, TEXT, make_schema
from creditloom.workspace import create_small_df

INTERCEPT = "intercept"
# Number of hash buckets for categorical values that have no indicator column of their own.
CATEGORY_BUCKETS = 64

MODEL_TABLE_SCHEMA = make_schema(
    feature=TEXT,
    mean=DOUBLE,
    stddev=DOUBLE,
    coefficient=DOUBLE,
    training_bad_rate=DOUBLE,
)


@dataclass(frozen=True)
class ModelTerm:
    """A feature, the training statistics used to standardize it, and its coefficient on the standardized scale."""

    feature: str
    mean: float | None
    stddev: float | None
    coefficient: float | None = None


def _standardize_features(terms: Sequence[ModelTerm]) -> Column:
    """Return the array of standardized features, with 0 where a value is missing or the feature is constant."""
    values = F.expr(
        f"array({', '.join(f'double({quoted(term.feature)})' for term in terms)})"
    )
    means = double_array(term.mean or 0.0 for term in terms)
    scales = double_array(1 / term.stddev if term.stddev else 0.0 for term in terms)
    return F.transform(
        values,
        lambda value, i: F.when(
            is_finite(value), (value - means[i]) * scales[i]
        ).otherwise(0.0),
    )


def _compute_weighted_moments(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float, int]]:
    """Compute the mean, population standard deviation and count of each column's finite values, weighted by ``loans``.

    Columns with no finite values are omitted. Moments are computed for each of the few distinct weights and then
    pooled, which avoids the catastrophic cancellation of the sum-of-squares formula.
    """
    values_df = unpivot_columns(df, columns, "double", keep=["loans"]).filter(
        is_finite(F.col("value"))
    )
    moments_df = values_df.groupBy("column_name", "loans").agg(
        F.sum("loans").alias("weight"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
    )
    column_window = Window.partitionBy("column_name")
    weight = F.col("weight")
    # Average the offsets from the minimum mean so that a constant column's mean has no rounding error.
    min_mean = F.min("mean").over(column_window)
    mean_offset = F.sum(weight * (F.col("mean") - min_mean)).over(
        column_window
    ) / F.sum(weight).over(column_window)
    moments_df = moments_df.withColumn("overall", min_mean + mean_offset)
    variance = F.sum(
        weight * (F.col("variance") + F.pow(F.col("mean") - F.col("overall"), 2))
    ) / F.sum(weight)
    pooled_df = moments_df.groupBy("column_name").agg(
        F.first("overall"), F.sqrt(variance), F.sum(weight)
    )
    return {row.column_name: row[1:] for row in pooled_df.collect()}


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model. Unless training saw both classes, all coefficients are ``None`` and it predicts ``bad_rate``."""

    terms: tuple[ModelTerm, ...]
    intercept: float | None
    bad_rate: float

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], penalty: float = 0.005
    ) -> "LogisticModel":
        """Fit the model by minimizing the mean log loss per loan plus ``penalty`` times the sum of squared coefficients.

        ``df`` has either a 0/1 ``label`` or pre-aggregated ``good`` and ``bad`` loan counts. It is read twice.
        """
        outcomes_df = (
            to_outcome_counts(df)
            .withColumn("loans", F.col("good") + F.col("bad"))
            .filter("loans > 0")
        )
        moments = _compute_weighted_moments(
            outcomes_df.withColumn("bad_share", F.expr("bad / loans")),
            ["bad_share", *features],
        )
        terms = [
            ModelTerm(name, *moments.get(name, (None, None))[:2]) for name in features
        ]
        bad_rate, _, loan_count = moments.get("bad_share", (0.0, 0.0, 0))
        smoothed_rate = (bad_rate * loan_count + 0.5) / (loan_count + 1)
        if bad_rate in (0, 1):
            return cls(tuple(terms), None, smoothed_rate)

        intercept, coefficients = math.log(bad_rate / (1 - bad_rate)), {}
        if nonconstant_terms := [term for term in terms if term.stddev]:
            feature_vector = array_to_vector(_standardize_features(nonconstant_terms))
            estimator = LogisticRegression(
                family="binomial",
                weightCol="loans",
                regParam=2 * penalty,
                standardization=False,
                tol=1e-6,
                maxIter=500,
            )
            label_weights = F.posexplode(F.array("good", "bad")).alias("label", "loans")
            model = estimator.fit(
                outcomes_df.select(
                    feature_vector.alias("features"), label_weights
                ).filter("loans > 0")
            )
            intercept = model.intercept
            coefficients = {
                term.feature: float(model.coefficients[index])
                for index, term in enumerate(nonconstant_terms)
            }
        terms = [
            ModelTerm(
                term.feature,
                term.mean,
                term.stddev,
                coefficients.get(term.feature, 0.0),
            )
            for term in terms
        ]
        return cls(tuple(terms), intercept, smoothed_rate)

    def probability(self) -> Column:
        """Return the predicted probability of label 1, which is never null."""
        if self.intercept is None:
            return F.lit(self.bad_rate)
        coefficients = double_array(term.coefficient for term in self.terms)
        contributions = F.zip_with(
            _standardize_features(self.terms),
            coefficients,
            lambda value, coefficient: value * coefficient,
        )
        log_odds = F.aggregate(
            contributions, F.lit(self.intercept), lambda acc, x: acc + x
        )
        return 1 / (1 + F.exp(-log_odds))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per term and one for the intercept."""
        rows = [(*astuple(term), None) for term in self.terms]
        return create_small_df(
            spark,
            [*rows, (INTERCEPT, None, None, self.intercept, self.bad_rate)],
            MODEL_TABLE_SCHEMA,
        )

    @classmethod
    def from_table(cls, model_df: DataFrame) -> "LogisticModel":
        """Load a model from the output of :meth:`to_table`."""
        rows = {row.feature: row for row in model_df.collect()}
        intercept_row = rows.pop(INTERCEPT)
        terms = tuple(
            ModelTerm(name, row.mean, row.stddev, row.coefficient)
            for name, row in sorted(rows.items())
        )
        return cls(terms, intercept_row.coefficient, intercept_row.training_bad_rate)


def _hash_bucket(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(CATEGORY_BUCKETS))


def get_indicator_names(
    df: DataFrame, categorical_columns: Sequence[str], top_n: int = 10
) -> list[str]:
    """Return the names of a bounded set of 0/1 features that encode every value of the categorical columns.

    The ``top_n`` most frequent values are one-hot encoded as ``<column>=<value>``; the rest hash to ``<column>#<bucket>``.
    """
    one_hot_names = [
        f"{row.column_name}={row.value}"
        for row in sorted(top_values(df, categorical_columns, top_n).collect())
    ]
    values_df = unpivot_columns(df, categorical_columns, "string").filter(
        "value IS NOT NULL"
    )
    rare_values_df = values_df.filter(
        ~F.concat_ws("=", "column_name", "value").isin(one_hot_names)
    )
    buckets_df = rare_values_df.select(
        F.concat_ws("#", "column_name", _hash_bucket("value"))
    ).distinct()
    return one_hot_names + sorted(row[0] for row in buckets_df.collect())


def with_indicators(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a 0/1 column for each feature that follows the naming scheme of :func:`get_indicator_names`."""
    indicators = {}
    for name in features:
        if "=" in name:
            column, value = name.split("=", 1)
            indicators[name] = F.col(column).eqNullSafe(value)
        elif "#" in name:
            column, bucket = name.split("#")
            indicators[name] = F.col(column).isNotNull() & (
                _hash_bucket(column) == int(bucket)
            )
    return df.withColumns(
        {name: condition.cast("int") for name, condition in indicators.items()}
    )
