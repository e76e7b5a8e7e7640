"""Maintenance jobs that update existing stores: reruns, corrections and upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.dates import is_in_dates
from creditloom.months import Months, month_starts
from creditloom.operators import revisions
from creditloom.operators.loans import nan_amounts_to_null
from creditloom.operators.reports import (
    collect_distinct_dates,
    fill_missing_combinations,
)
from creditloom.plans import inputs
from creditloom.plans.datamart import Datamart
from creditloom.plans.inputs import DataInput
from creditloom.plans.stores import open_datamart, stage_silver_loans
from creditloom.policy import DEFAULT_LABEL, REPORTING_MONTHS, LabelDefinition
from creditloom.schemas import (
    ATTRIBUTES,
    CORRECTIONS,
    GOLD_FEATURES_SCHEMA,
    LOANS,
    make_schema,
    get_column_types,
)
from creditloom.sources.extracts import Extracts, read_extract
from creditloom.sources.merged_table import (
    DEFAULT_BUCKETS,
    MergedTable,
    partition_by_key,
    partition_by_month,
)
from creditloom.sources.tables import save_table
from creditloom.workspace import resolve_output_path

# Non-key columns of the lookup table. Order matters: it is also the sort order used to pick the latest record.
LOOKUP_COLUMNS = (
    "snapshot_date",
    "age",
    "interest_rate",
    "debt_to_income_ratio",
    "emi_to_income_ratio",
    "occupation",
    "credit_mix",
)

_YEAR_2023 = month_starts("2023-01-01", "2023-12-31")
_YEAR_2024 = month_starts("2024-01-01", "2024-12-31")
_STRICTER_LABEL = LabelDefinition(dpd=90, mob=9)


def label_store_redefine(
    spark: SparkSession,
    extracts: Extracts,
    months: Months = REPORTING_MONTHS,
    definition: LabelDefinition = DEFAULT_LABEL,
    rerun_months: Months = _YEAR_2023,
    new_definition: LabelDefinition = _STRICTER_LABEL,
    output: str | None = None,
) -> DataFrame:
    """Build the label store, relabel ``rerun_months`` with ``new_definition`` and return the full store.

    A rerun month with no loans matching the new definition is left empty. Other partitions are unchanged.
    """
    mart = open_datamart(spark, output)
    stage_silver_loans(mart, extracts, sorted({*months, *rerun_months}))
    mart.build_labels(months, definition)
    mart.build_labels(rerun_months, new_definition)
    return mart.gold_labels.read()


def rerun_corrected_months(
    mart: Datamart,
    loans: DataFrame,
    corrections: DataFrame,
    months: Months,
    definition: LabelDefinition = DEFAULT_LABEL,
) -> Months:
    """Apply corrections within ``months``, rerun the label branch for the affected months and return those months."""
    corrections = corrections.filter(is_in_dates(months))
    affected_months = collect_distinct_dates(corrections)
    corrected_df = revisions.apply_corrections(
        loans.filter(is_in_dates(affected_months)), corrections
    )
    mart.run_label_branch(corrected_df, affected_months, definition, resume=False)
    return affected_months


def late_rows_month_rerun(
    spark: SparkSession,
    extracts: Extracts,
    months: Months = REPORTING_MONTHS,
    definition: LabelDefinition = DEFAULT_LABEL,
    output: str | None = None,
) -> DataFrame:
    """Build the label branch, rerun only the months with corrections, and report label counts before and after."""
    mart = open_datamart(spark, output)
    loans_df = read_extract(spark, extracts, LOANS)

    def count_labels(suffix: str) -> DataFrame:
        counts = mart.gold_labels.read(months).groupBy("snapshot_date")
        counts = counts.agg(
            F.count("*").alias(f"labels_{suffix}"),
            F.sum("label").alias(f"bad_{suffix}"),
        )
        return fill_missing_combinations(counts, snapshot_date=months)

    mart.run_label_branch(loans_df, months, definition)
    before_df = count_labels("before")
    affected_months = rerun_corrected_months(
        mart, loans_df, read_extract(spark, extracts, CORRECTIONS), months, definition
    )
    return before_df.join(count_labels("after"), "snapshot_date").select(
        "snapshot_date",
        is_in_dates(affected_months).alias("rerun"),
        "labels_before",
        "bad_before",
        "labels_after",
        "bad_after",
    )


def open_loan_history_table(spark: SparkSession, path: str) -> MergedTable:
    """Open the loan history table, partitioned by month. Each row records the last correction applied to it."""
    return MergedTable(
        spark, path, CORRECTIONS.schema, partition_by_month("snapshot_date")
    )


def loan_corrections_merge(
    spark: SparkSession, extracts: Extracts, output: str | None = None
) -> DataFrame:
    """Merge late-arriving inserts, updates and deletes into the loan history table and return its active records.

    The first run does the initial load from the loan extract. Later runs on the same output only merge.
    """
    history_table = open_loan_history_table(
        spark, resolve_output_path(spark, "loan_history", output)
    )
    history_table.load_once(
        revisions.to_loan_history(read_extract(spark, extracts, LOANS))
    )
    history_table.merge(
        read_extract(spark, extracts, CORRECTIONS), revisions.merge_corrections
    )
    return nan_amounts_to_null(
        revisions.get_active_records(history_table.read(), "correction_id")
    )


def _get_latest_per_customer(rows: DataFrame) -> DataFrame:
    return revisions.get_max_row_per_key(rows, ["customer_id"], LOOKUP_COLUMNS)


def open_latest_features_table(
    spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS
) -> MergedTable:
    """Open the lookup table that holds the latest gold features for each customer."""
    column_types = get_column_types(GOLD_FEATURES_SCHEMA)
    schema = make_schema(
        **{name: column_types[name] for name in ("customer_id", *LOOKUP_COLUMNS)}
    )
    partitioning = partition_by_key("customer_id", buckets)
    return MergedTable(
        spark,
        path,
        schema,
        partitioning,
        lambda old, new: _get_latest_per_customer(old.unionByName(new)),
        "customer_id",
    )


def upsert_latest_features(table: MergedTable, gold_features: DataFrame) -> None:
    """Upsert the latest record for each customer. Stale or repeated loads leave the table unchanged."""
    table.upsert(_get_latest_per_customer(gold_features.select(table.schema.names)))


def latest_features_upsert(
    spark: SparkSession,
    data: DataInput,
    loads: Sequence[Months] = (_YEAR_2024, _YEAR_2023),
    buckets: int = DEFAULT_BUCKETS,
    output: str | None = None,
) -> DataFrame:
    """Upsert each batch of months in ``loads``, in order, into the latest-features lookup table and return it."""
    table = open_latest_features_table(
        spark, resolve_output_path(spark, "latest_features", output), buckets
    )
    features_df = inputs.gold_features(
        spark,
        data,
        sorted({month for batch in loads for month in batch}),
        LOOKUP_COLUMNS,
    )
    for months in loads:
        upsert_latest_features(table, features_df.filter(is_in_dates(months)))
    return table.read()


def occupation_history(
    spark: SparkSession, data: DataInput, output: str | None = None
) -> DataFrame:
    """Write and return each customer's occupation history with effective date ranges (SCD Type 2)."""
    history_df = revisions.build_category_history(
        inputs.source_rows(spark, data, ATTRIBUTES), "occupation"
    )
    return save_table(
        history_df, resolve_output_path(spark, "occupation_history", output)
    )
