"""Loaders for the input tables of reports and models.

Given a :class:`Datamart`, tables are read from its stores. Given extracts, they are derived on the
fly with the same operators, so a report can be run before any store exists.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creditloom.concurrency import run_concurrently
from creditloom.months import Months
from creditloom.operators import customers, features, loans, training
from creditloom.operators.schema import enforce_schema, numeric_columns
from creditloom.plans.datamart import Datamart
from creditloom.policy import DEFAULT_LABEL, LabelDefinition
from creditloom.schemas import (
    CUSTOMER_SOURCES,
    GOLD_FEATURES_SCHEMA,
    LOANS,
    SILVER_FEATURES_SCHEMA,
    Source,
)
from creditloom.sources.extracts import Extracts, read_extract
from creditloom.workspace import repartition_small_input, scratch_table

DataInput = Extracts | Datamart

SILVER_NUMERIC_COLUMNS = numeric_columns(SILVER_FEATURES_SCHEMA)
GOLD_NUMERIC_COLUMNS = numeric_columns(GOLD_FEATURES_SCHEMA)


def source_rows(
    spark: SparkSession, data: DataInput, source: Source, months: Months | None = None
) -> DataFrame:
    """Load a source's raw rows with its declared schema, optionally filtered to ``months``."""
    if isinstance(data, Datamart):
        return enforce_schema(data.bronze[source.name].read(months), source.schema)
    return read_extract(spark, data, source, months)


def load_customer_sources(
    spark: SparkSession, data: DataInput, months: Months | None
) -> dict[str, DataFrame]:
    """Load attributes, financials and clickstream, in that order, keyed by source name."""
    tables = run_concurrently(
        spark,
        [
            partial(source_rows, spark, data, source, months)
            for source in CUSTOMER_SOURCES
        ],
    )
    return {
        source.name: rows for source, rows in zip(CUSTOMER_SOURCES, tables, strict=True)
    }


def load_sources_for_cleaning(
    spark: SparkSession, data: DataInput, months: Months
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load attributes, financials and clickstream, repartitioning the first two if small to parallelize text cleaning."""
    attributes, financials, clickstream = load_customer_sources(
        spark, data, months
    ).values()
    return (
        repartition_small_input(attributes),
        repartition_small_input(financials),
        clickstream,
    )


def load_arrears(spark: SparkSession, data: DataInput, months: Months) -> DataFrame:
    """Load the loan reports that have a loan ID, with their days past due and arrears state."""
    return loans.with_arrears(source_rows(spark, data, LOANS, months))


def silver_loans(spark: SparkSession, data: DataInput, months: Months) -> DataFrame:
    """Load typed loan reports with their delinquency columns."""
    if isinstance(data, Datamart):
        return data.silver_loans.read(months)
    return loans.to_silver_loans(source_rows(spark, data, LOANS, months))


def labels(
    spark: SparkSession,
    data: DataInput,
    months: Months,
    definition: LabelDefinition = DEFAULT_LABEL,
) -> DataFrame:
    """Load the labels for the given label definition."""
    if isinstance(data, Datamart):
        return data.gold_labels.read(months).filter(f"label_def = '{definition.name}'")
    return loans.to_labels(silver_loans(spark, data, months), definition)


def silver_features(spark: SparkSession, data: DataInput, months: Months) -> DataFrame:
    """Load the joined and cleaned customer sources. The result is not materialized, so it is best read only once."""
    if isinstance(data, Datamart):
        return data.silver_features.read(months)
    return customers.to_silver_features(*load_sources_for_cleaning(spark, data, months))


def materialize_silver_features(
    spark: SparkSession, data: DataInput, months: Months, columns: Collection[str]
) -> DataFrame:
    """Materialize the selected silver columns for reuse, so the join and cleaning run only once."""
    rows = silver_features(spark, data, months).select(*columns)
    return rows if isinstance(data, Datamart) else scratch_table(rows)


def gold_features(
    spark: SparkSession,
    data: DataInput,
    months: Months,
    columns: Collection[str] = GOLD_FEATURES_SCHEMA.names,
) -> DataFrame:
    """Load the customer-month key and ``columns`` of the model-ready features. The result is cheap to re-read."""
    selected_columns = [
        name
        for name in GOLD_FEATURES_SCHEMA.names
        if name in columns or name in customers.CUSTOMER_MONTH_KEY
    ]
    if isinstance(data, Datamart):
        return data.gold_features.read(months).select(selected_columns)
    silver = materialize_silver_features(
        spark, data, months, features.get_required_silver_columns(selected_columns)
    )
    return features.to_gold_features(silver).select(selected_columns)


def load_analysis_features(
    spark: SparkSession, data: DataInput, months: Months, keys: Collection[str] = ()
) -> DataFrame:
    """Load the numeric silver columns with outliers removed and log transforms added. The result is cheap to re-read."""
    return features.to_analysis_features(
        materialize_silver_features(
            spark, data, months, [*keys, *SILVER_NUMERIC_COLUMNS]
        )
    )


def load_labelled_features(
    spark: SparkSession,
    data: DataInput,
    months: Months,
    columns: Collection[str] = GOLD_FEATURES_SCHEMA.names,
    definition: LabelDefinition = DEFAULT_LABEL,
) -> DataFrame:
    """Load the labels joined to the feature ``columns`` as of each loan's decision date."""
    return training.join_labels_to_features(
        labels(spark, data, months, definition),
        gold_features(spark, data, months, columns),
        definition.mob,
    )


def load_feature_outcomes(
    spark: SparkSession,
    data: DataInput,
    months: Months,
    columns: Collection[str],
    definition: LabelDefinition = DEFAULT_LABEL,
) -> DataFrame:
    """Load ``columns`` of the feature rows used for loan decisions, with their ``good`` and ``bad`` label counts."""
    return training.count_outcomes(
        labels(spark, data, months, definition),
        gold_features(spark, data, months, columns),
        definition.mob,
    )
