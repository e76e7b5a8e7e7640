"""Build the silver feature table by cleaning three customer sources and joining them by customer and month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom import policy
from creditloom.functions import text
from creditloom.functions.dates import month_start
from creditloom.operators.joins import KeyCounts, salted_join
from creditloom.operators.schema import enforce_schema, unpivot_columns
from creditloom.schemas import (
    CLICK_MEASURES,
    FLOAT,
    NUMERIC_TEXT_COLUMNS,
    PII_COLUMNS,
    SILVER_FEATURES_SCHEMA,
    make_schema,
)

CUSTOMER_MONTH_KEY = ("customer_id", "snapshot_date")


def drop_personal_data(attributes_df: DataFrame) -> DataFrame:
    """Drop the PII columns (names and social security numbers)."""
    return attributes_df.drop(*PII_COLUMNS)


def normalized_customer_id() -> Column:
    """Return the customer ID normalized for use as a join key. Empty IDs become null."""
    return text.normalize(text.empty_to_null("customer_id"))


def normalize_customer_ids(df: DataFrame) -> DataFrame:
    """Replace ``customer_id`` with :func:`normalized_customer_id`."""
    return df.withColumn("customer_id", normalized_customer_id())


def _repair_flag_name(column: str) -> str:
    return f"{column}_repaired"


def clean_numbers(df: DataFrame, flag_repairs: bool = False) -> DataFrame:
    """Extract numeric values from the dirty numeric text columns present in ``df``.

    With ``flag_repairs``, also add a ``<column>_repaired`` flag per column for :func:`audit_counters` to count.
    """
    existing_columns = {name.lower() for name in df.columns}
    columns = [name for name in NUMERIC_TEXT_COLUMNS if name in existing_columns]
    if "credit_history_age" in existing_columns:
        df = df.withColumn(
            "credit_history_age", text.duration_in_months("credit_history_age")
        )
    if not flag_repairs:
        return df.withColumns({name: text.extract_number(name) for name in columns})
    # Process the columns as arrays to keep the generated code small enough for the JVM to compile.
    matches_df = df.withColumn(
        "_texts", F.expr(f"CAST(array({', '.join(columns)}) AS array<string>)")
    ).withColumn("_matches", F.transform("_texts", text.number_text))
    return (
        matches_df.withColumn(
            "_repaired", F.zip_with("_texts", "_matches", text.needed_repair)
        )
        .withColumns(
            {
                name: F.expr(f"float(_matches[{index}])")
                for index, name in enumerate(columns)
            }
            | {
                _repair_flag_name(name): F.expr(f"_repaired[{index}]")
                for index, name in enumerate(columns)
            }
        )
        .drop("_texts", "_matches", "_repaired")
    )


def _cast_clickstream_measures(df: DataFrame) -> DataFrame:
    string_columns = [
        name
        for name, dtype in df.dtypes
        if name in CLICK_MEASURES and dtype == "string"
    ]
    return (
        enforce_schema(df, make_schema(**dict.fromkeys(string_columns, FLOAT)))
        if string_columns
        else df
    )


def join_customer_sources(
    attributes_df: DataFrame,
    financials_df: DataFrame,
    clickstream_df: DataFrame,
    flag_repairs: bool = False,
    key_counts: Sequence[KeyCounts] | None = None,
) -> DataFrame:
    """Left join the attributes to the financials and clickstream on customer ID and snapshot date.

    Null IDs never match and duplicate keys fan out. PII is dropped and numbers are cleaned before
    the join, so that neither names nor numeric text are shuffled. If the sources' ``key_counts`` by
    :func:`normalized_customer_id` and date are provided, each source is scanned only once.
    """
    applicants_df = clean_numbers(
        normalize_customer_ids(drop_personal_data(attributes_df)), flag_repairs
    )
    clicks_df = _cast_clickstream_measures(normalize_customer_ids(clickstream_df))
    right_dfs = [
        clean_numbers(normalize_customer_ids(financials_df), flag_repairs),
        clicks_df,
    ]
    return salted_join(
        applicants_df,
        right_dfs,
        on=CUSTOMER_MONTH_KEY,
        how="left",
        key_counts=key_counts,
    )


def clean_categories(
    joined_df: DataFrame, payment_behaviours: Sequence[str] = policy.PAYMENT_BEHAVIOURS
) -> DataFrame:
    """Normalize the categorical columns, split the list of loan types and cast to the silver schema."""
    cleaned_df = joined_df.withColumns(
        {
            **{
                name: text.clean_category(F.col(name))
                for name in policy.CATEGORY_PLACEHOLDERS
            },
            "payment_behaviour": text.restrict_category(
                F.col("payment_behaviour"), payment_behaviours
            ),
            "type_of_loan": text.empty_to_null("type_of_loan"),
            "loan_types": text.split_enumeration(
                text.empty_to_null("type_of_loan"), [policy.UNSPECIFIED_LOAN_TYPE]
            ),
        }
    )
    with_counts_df = cleaned_df.withColumn(
        "num_loan_types", text.item_count("loan_types")
    )
    return enforce_schema(with_counts_df, SILVER_FEATURES_SCHEMA, skip_missing=True)


def to_silver_features(
    attributes_df: DataFrame, financials_df: DataFrame, clickstream_df: DataFrame
) -> DataFrame:
    """Build the silver features for any number of months. Columns not in the schemas are passed through."""
    return clean_categories(
        join_customer_sources(attributes_df, financials_df, clickstream_df)
    )


def audit_counters() -> list[Column]:
    """Return ``<column>_cleaned`` and ``<column>_null`` aggregates per numeric column. Requires repair flags."""
    return [
        F.expr(counter)
        for name in NUMERIC_TEXT_COLUMNS
        for counter in (
            f"count_if({_repair_flag_name(name)}) AS {name}_cleaned",
            f"count_if({name} IS NULL) AS {name}_null",
        )
    ]


def audit_cleaning(
    attributes_df: DataFrame, financials_df: DataFrame, clickstream_df: DataFrame
) -> DataFrame:
    """Count the joined rows that needed repair and those left null, per month and numeric column."""
    joined_df = join_customer_sources(
        attributes_df, financials_df, clickstream_df, flag_repairs=True
    )
    stack_args = ", ".join(
        f"'{name}', {name}_cleaned, {name}_null" for name in NUMERIC_TEXT_COLUMNS
    )
    return (
        joined_df.groupBy("snapshot_date")
        .agg(*audit_counters())
        .selectExpr(
            "snapshot_date",
            f"stack({len(NUMERIC_TEXT_COLUMNS)}, {stack_args}) AS (column_name, cleaned_rows, null_rows)",
        )
    )


def summarize_number_quality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the values that are missing, are unparseable or contain extra characters, per calendar month and column.

    Also supports streaming DataFrames.
    """
    dated_df = df.filter(F.col("snapshot_date").isNotNull()).withColumn(
        "report_month", month_start("snapshot_date")
    )
    unpivoted_df = unpivot_columns(dated_df, columns, "string", keep=["report_month"])
    value = text.empty_to_null("value")
    match = F.col("match")
    return (
        unpivoted_df.withColumn("match", text.number_text("value"))
        .groupBy("report_month", "column_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("missing_rows"),
            F.count_if(value.isNotNull() & match.isNull()).alias("unreadable_rows"),
            F.count_if(match != value).alias("decorated_rows"),
            F.min(match.cast("float")).alias("min_value"),
            F.max(match.cast("float")).alias("max_value"),
        )
    )
