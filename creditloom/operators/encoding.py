"""Numeric feature encoding that is fitted on training data and can be applied to any dataset."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from creditloom.concurrency import run_concurrently
from creditloom.functions.numeric import is_finite
from creditloom.operators.joins import salted_join
from creditloom.operators.ranks import with_running_totals
from creditloom.operators.schema import unpivot_columns, quoted
from creditloom.schemas import DOUBLE, INT, TEXT, make_schema
from creditloom.sources.tables import save_table
from creditloom.workspace import create_small_df

COLUMNS_SCHEMA = make_schema(
    position=INT, column_name=TEXT, kind=TEXT, mean=DOUBLE, deviation=DOUBLE
)
TOKENS_SCHEMA = make_schema(token=TEXT, number=INT)


def _tokens(df: DataFrame, categorical_cols: Sequence[str]) -> Column:
    """Return a row's distinct tokens, such as ``occupation=nurse``: one per non-null value or array element."""

    def tokenize_column(name: str) -> Column:
        column = F.col(quoted(name))
        values = (
            F.coalesce(column, F.array())
            if isinstance(df.schema[name].dataType, ArrayType)
            else F.array(column)
        )
        return F.transform(values, lambda value: F.concat(F.lit(f"{name}="), value))

    tokens = F.concat(
        F.array().cast("array<string>"), *map(tokenize_column, categorical_cols)
    )
    return F.sort_array(F.array_distinct(F.array_compact(tokens)))


@dataclass(frozen=True)
class Encoding:
    """A fitted encoding: ``columns`` with each numeric mean and standard deviation, and a vocabulary of ``tokens``.

    The vocabulary stays distributed, since the cardinality of free-form categories grows with the row count.
    """

    columns: DataFrame
    tokens: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        min_rows: int = 10,
    ) -> "Encoding":
        """Fit scaling statistics on finite values, and index from 1 the tokens found in at least ``min_rows`` rows."""
        values_df = unpivot_columns(df, numeric_cols, "double").filter(
            is_finite(F.col("value"))
        )
        # A constant column gets a null standard deviation, regardless of rounding error in its mean.
        stddev = F.when(F.min("value") < F.max("value"), F.stddev_pop("value")).alias(
            "deviation"
        )
        stats_df = values_df.groupBy("column_name").agg(
            F.avg("value").alias("mean"), stddev
        )
        kinds = {
            **dict.fromkeys(numeric_cols, "number"),
            **dict.fromkeys(categorical_cols, "category"),
        }
        column_rows = [
            (position, name, kind)
            for position, (name, kind) in enumerate(kinds.items())
        ]
        columns_df = create_small_df(
            df.sparkSession, column_rows, COLUMNS_SCHEMA[:3]
        ).join(stats_df, "column_name", "left")

        counts_df = (
            df.select(F.explode(_tokens(df, categorical_cols)).alias("value"))
            .groupBy("value")
            .count()
        )
        frequent_df = counts_df.filter(F.col("count") >= min_rows).selectExpr(
            "'token' AS column_name", "value", "1 AS rows"
        )
        tokens_df = with_running_totals(frequent_df, ["rows"]).selectExpr(
            "value AS token", "int(rows_through) AS number"
        )
        return cls(columns_df.select(COLUMNS_SCHEMA.names), tokens_df)

    def save(self, path: str) -> None:
        """Write both tables under a new directory at ``path``."""
        write_tasks = [
            partial(save_table, df, f"{path}/{name}") for name, df in vars(self).items()
        ]
        run_concurrently(self.columns.sparkSession, write_tasks)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoding":
        """Load the encoding saved under ``path``."""
        columns_reader = spark.read.schema(COLUMNS_SCHEMA)
        tokens_reader = spark.read.schema(TOKENS_SCHEMA)
        return cls(
            columns_reader.parquet(f"{path}/columns"),
            tokens_reader.parquet(f"{path}/tokens"),
        )

    def apply(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Return ``passthrough_cols``, the sorted token indices as ``categories``, and the standardized numerics.

        Rare and unseen tokens map to index 0. Null or non-finite values become 0, as do columns that were constant
        when fitted. Each distinct token set is looked up once. ``df`` is rescanned, so it should be cheap to read.
        """
        columns = sorted(self.columns.collect())
        tokens = _tokens(
            df, [column.column_name for column in columns if column.kind == "category"]
        )
        tokenized_df = df.withColumn("_tokens", F.to_json(tokens))
        exploded_token = F.explode_outer(F.from_json("_tokens", "array<string>"))
        exploded_df = (
            tokenized_df.select("_tokens")
            .distinct()
            .withColumn("token", exploded_token)
        )
        token_index = F.when(F.col("token").isNotNull(), F.coalesce("number", F.lit(0)))
        by_token_set = salted_join(
            exploded_df, lookups=[self.tokens], on=["token"], how="left"
        ).groupBy("_tokens")
        categories_df = by_token_set.agg(
            F.sort_array(F.collect_set(token_index)).alias("categories")
        )

        def build_zscore_expr(name: str, mean: float, stddev: float | None) -> str:
            value = f"double({quoted(name)})"
            scaled = f"({value} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
            return f"if(abs({value}) < double('inf'), {scaled}, 0D) AS {quoted(name)}"

        numeric_exprs = (
            build_zscore_expr(c.column_name, c.mean, c.deviation)
            for c in columns
            if c.kind == "number"
        )
        joined_df = salted_join(tokenized_df, lookups=[categories_df], on=["_tokens"])
        return joined_df.selectExpr(
            *map(quoted, passthrough_cols), "categories", *numeric_exprs
        )
