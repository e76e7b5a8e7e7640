"""Jobs that build the stores from the extracts. Each returns the data it wrote or summary statistics for it."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from creditloom.concurrency import run_concurrently
from creditloom.months import Months, parse_date
from creditloom.operators import label_analysis, reports, training
from creditloom.operators.reports import (
    fill_missing_combinations,
    row_counts,
    union_tables,
)
from creditloom.operators.schema import enforce_schema
from creditloom.plans import inputs
from creditloom.plans.datamart import Datamart
from creditloom.policy import DEFAULT_LABEL, REPORTING_MONTHS, LabelDefinition
from creditloom.schemas import (
    ATTRIBUTES,
    CLICK_MEASURES,
    CUSTOMER_SOURCES,
    LABELLED_FEATURES_SCHEMA,
    LOANS,
    MONTHLY_SOURCES,
    SILVER_FEATURES_SCHEMA,
    SILVER_LOANS_SCHEMA,
    TEXT,
    Source,
    get_column_types,
)
from creditloom.sources.csv_files import export_csv, read_csv, read_export
from creditloom.sources.extracts import Extracts
from creditloom.sources.monthly_store import MonthlyStore, read_dated_folders
from creditloom.workspace import resolve_output_dir, create_small_df

log = logging.getLogger(__name__)


def open_datamart(spark: SparkSession, root: str | None = None) -> Datamart:
    """Open the datamart at ``root``, or a new one in the cluster's shared directory."""
    return Datamart(spark, resolve_output_dir(spark, "datamart", root))


def stage_silver_loans(mart: Datamart, extracts: Extracts, months: Months) -> None:
    """Load silver loans directly from the extract, for jobs that don't need the bronze layer."""
    mart.silver_loans.replace(inputs.silver_loans(mart.spark, extracts, months), months)


def stage_silver_features(mart: Datamart, extracts: Extracts, months: Months) -> None:
    """Load silver features directly from the extracts, for jobs that don't need the bronze layer."""
    mart.store_silver_features(
        inputs.silver_features(mart.spark, extracts, months), months
    )


def stage_gold(
    mart: Datamart, extracts: Extracts, months: Months, definition: LabelDefinition
) -> None:
    """Build both gold stores concurrently, skipping the layers they don't need."""

    def build_feature_store() -> None:
        stage_silver_features(mart, extracts, months)
        mart.build_features(months)

    def build_label_store() -> None:
        mart.gold_labels.replace(
            inputs.labels(mart.spark, extracts, months, definition), months
        )

    run_concurrently(mart.spark, [build_feature_store, build_label_store])


def bronze_loans_month(
    spark: SparkSession,
    extracts: Extracts,
    snapshot_date: str | date = "2023-07-01",
    output: str | None = None,
) -> DataFrame:
    """Ingest the raw loan records for a single snapshot date into bronze and return the stored rows."""
    snapshot_dates = [parse_date(snapshot_date)]
    mart = open_datamart(spark, output)
    mart.land_extract(LOANS, extracts, snapshot_dates)
    return enforce_schema(mart.bronze[LOANS.name].read(snapshot_dates), LOANS.schema)


def bronze_features(
    spark: SparkSession,
    extracts: Extracts,
    months: Months = REPORTING_MONTHS,
    output: str | None = None,
) -> DataFrame:
    """Ingest the three raw customer extracts into bronze and return control totals per source and month."""
    mart = open_datamart(spark, output)
    mart.land_customer_extracts(extracts, months)

    def compute_row_sizes(source: Source) -> DataFrame:
        types = get_column_types(source.schema)
        non_null_expr = " + ".join(f"int({name} IS NOT NULL)" for name in types)
        length_expr = " + ".join(
            f"coalesce(length({name}), 0L)"
            for name, dtype in types.items()
            if dtype == TEXT
        )
        bronze_df = mart.bronze[source.name].read(months)
        return bronze_df.selectExpr(
            "snapshot_date",
            "customer_id",
            f"{non_null_expr} AS filled",
            f"{length_expr} AS chars",
        )

    sizes_by_source = {
        source.name: compute_row_sizes(source) for source in CUSTOMER_SOURCES
    }
    totals_df = (
        union_tables(sizes_by_source, "source")
        .groupBy("source", "snapshot_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("customer_id").alias("customer_ids"),
            F.sum("filled").alias("filled_cells"),
            F.sum("chars").alias("text_chars"),
        )
    )
    return fill_missing_combinations(
        totals_df, source=list(sizes_by_source), snapshot_date=months
    )


def bronze_inferred_types(
    spark: SparkSession,
    extracts: Extracts,
    months: Months = REPORTING_MONTHS,
    output: str | None = None,
) -> DataFrame:
    """Ingest all sources and compare the type Spark infers for each bronze column with its silver type.

    A mismatch means that a tool relying on schema inference sees different data than the stores hold,
    such as dirty numbers as strings or amounts at a different precision. PII columns have no silver type.
    """
    mart = open_datamart(spark, output)

    def compare_types(source: Source) -> list[tuple]:
        mart.land_extract(source, extracts, months)
        schema = SILVER_LOANS_SCHEMA if source == LOANS else SILVER_FEATURES_SCHEMA
        silver_types = {field.name: field.dataType.simpleString() for field in schema}
        inferred_types = read_csv(
            spark, mart.bronze[source.name].folders(), infer_types=True, multi_line=True
        ).dtypes
        return [
            (source.name, name, dtype, silver_types.get(name))
            for name, dtype in [*inferred_types, ("snapshot_date", "date")]
        ]

    rows = chain.from_iterable(
        run_concurrently(
            spark, [partial(compare_types, source) for source in MONTHLY_SOURCES]
        )
    )
    return create_small_df(
        spark,
        rows,
        "source string, column_name string, inferred_type string, silver_type string",
    )


def silver_loans(
    spark: SparkSession,
    extracts: Extracts,
    months: Months = REPORTING_MONTHS,
    output: str | None = None,
) -> DataFrame:
    """Build and return silver loans: typed records with month on book, missed installments and days past due."""
    mart = open_datamart(spark, output)
    mart.land_extract(LOANS, extracts, months)
    mart.build_silver_loans(months)
    return mart.silver_loans.read(months)


def silver_features(
    spark: SparkSession,
    extracts: Extracts,
    months: Months = REPORTING_MONTHS,
    output: str | None = None,
) -> DataFrame:
    """Build and return silver features: the customer sources joined per month, cleaned and with PII removed."""
    mart = open_datamart(spark, output)
    mart.land_customer_extracts(extracts, months)
    mart.build_silver_features(months)
    return mart.silver_features.read(months)


def gold_labels(
    spark: SparkSession,
    extracts: Extracts,
    months: Months = REPORTING_MONTHS,
    definition: LabelDefinition = DEFAULT_LABEL,
    output: str | None = None,
) -> DataFrame:
    """Build and return the label store: whether each loan meets the DPD threshold at a fixed month on book."""
    mart = open_datamart(spark, output)
    stage_silver_loans(mart, extracts, months)
    mart.build_labels(months, definition)
    return mart.gold_labels.read(months)


def gold_features(
    spark: SparkSession,
    extracts: Extracts,
    months: Months = REPORTING_MONTHS,
    output: str | None = None,
) -> DataFrame:
    """Build and return the feature store: silver without outliers or collinear columns, plus log and ratio features."""
    mart = open_datamart(spark, output)
    stage_silver_features(mart, extracts, months)
    mart.build_features(months)
    return mart.gold_features.read(months)


def labelled_features(
    spark: SparkSession,
    extracts: Extracts,
    months: Months = REPORTING_MONTHS,
    definition: LabelDefinition = DEFAULT_LABEL,
    output: str | None = None,
) -> DataFrame:
    """Build and return the training table: each label joined to the features known at loan origination."""
    mart = open_datamart(spark, output)
    stage_gold(mart, extracts, months, definition)
    joined_df = training.join_labels_to_features(
        mart.gold_labels.read(months), mart.gold_features.read(), definition.mob
    )
    store = MonthlyStore(
        spark,
        f"{mart.root}/gold/labelled_features",
        LABELLED_FEATURES_SCHEMA,
        date_column="label_date",
    )
    store.replace(joined_df.hint("rebalance", "label_date"), months)
    return store.read(months)


def count_store_rows(mart: Datamart, months: Months) -> DataFrame:
    """Count the rows per store and month by scanning the data files."""
    store_dfs = run_concurrently(
        mart.spark, [partial(store.read, months) for store in mart.stores.values()]
    )
    dates_by_store = {
        name: df.select("snapshot_date")
        for name, df in zip(mart.stores, store_dfs, strict=True)
    }
    counts_df = (
        union_tables(dates_by_store, "store")
        .groupBy("store", "snapshot_date")
        .agg(F.count("*").alias("row_count"))
    )
    return fill_missing_combinations(
        counts_df, store=list(dates_by_store), snapshot_date=months
    )


def get_recorded_row_counts(mart: Datamart, months: Months) -> DataFrame:
    """Like :func:`count_store_rows`, but use the counts recorded at write time to avoid scanning the files."""
    counts_by_store = {
        name: store.row_counts(months) for name, store in mart.at().stores.items()
    }
    rows = (
        (name, day, count)
        for name, monthly_counts in counts_by_store.items()
        for day, count in monthly_counts.items()
    )
    return create_small_df(
        mart.spark, rows, "store string, snapshot_date date, row_count long"
    )


def datamart_backfill(
    spark: SparkSession,
    extracts: Extracts,
    months: Months = REPORTING_MONTHS,
    definition: LabelDefinition = DEFAULT_LABEL,
    output: str | None = None,
    resume: bool = True,
) -> DataFrame:
    """Backfill all eight stores for the given months and return row counts per store and month."""
    mart = open_datamart(spark, output)
    mart.backfill(extracts, months, definition, resume=resume)
    mart.show("gold_labels", "gold_features")
    return get_recorded_row_counts(mart, months)


def _join_monthly_stats(months: Months, *figures: DataFrame) -> DataFrame:
    """Full outer join monthly statistics on ``snapshot_date``, adding a row for each missing month."""
    joined_df = figures[0]
    for stats_df in figures[1:]:
        joined_df = joined_df.join(stats_df, "snapshot_date", "full")
    return fill_missing_combinations(joined_df, snapshot_date=months)


def label_store_backfill(
    spark: SparkSession,
    extracts: Extracts,
    months: Months = REPORTING_MONTHS,
    definition: LabelDefinition = DEFAULT_LABEL,
    output: str | None = None,
    resume: bool = True,
) -> DataFrame:
    """Backfill only the label branch and return monthly loan, overdue and label counts with the bad rate."""
    mart = open_datamart(spark, output)
    mart.backfill(extracts, months, definition, ["labels"], resume)
    loans_df = mart.silver_loans.read(months)
    labels_df = mart.gold_labels.read(months)

    def log_bad_rate_curve() -> None:
        curve_df = label_analysis.compute_bad_rate_curve(loans_df, definition.dpd)
        log.info("Bad rate by month on book\n%s", reports.format_report(curve_df))

    run_concurrently(spark, [log_bad_rate_curve, partial(mart.show, "gold_labels")])
    return _join_monthly_stats(
        months,
        loans_df.groupBy("snapshot_date").agg(
            F.count("*").alias("loan_rows"),
            F.count_if(F.col("overdue_amt") > 0).alias("overdue_rows"),
        ),
        labels_df.groupBy("snapshot_date").agg(
            *reports.bad_rate_aggregates(F.col("label"), "label_rows")
        ),
    )


def feature_store_backfill(
    spark: SparkSession,
    extracts: Extracts,
    months: Months = REPORTING_MONTHS,
    output: str | None = None,
    resume: bool = True,
) -> DataFrame:
    """Backfill only the feature branch and return monthly row counts for each layer."""
    mart = open_datamart(spark, output)
    mart.backfill(extracts, months, branches=["features"], resume=resume)
    mart.show("gold_features")
    return _join_monthly_stats(
        months,
        row_counts(mart.bronze[ATTRIBUTES.name].read(months), "attribute_rows"),
        row_counts(mart.silver_features.read(months), "silver_rows"),
        mart.gold_features.read(months)
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("gold_rows"),
            F.count_distinct("customer_id").alias("gold_customers"),
            F.count(F.coalesce(*CLICK_MEASURES)).alias("gold_rows_with_clickstream"),
            F.avg("monthly_balance_log").alias("mean_balance_log"),
        ),
    )


def control_totals(mart: Datamart, months: Months) -> DataFrame:
    """Return monthly control totals for the silver and gold stores, used to reconcile two builds."""

    def aggregate_by_month(store: MonthlyStore, *aggregates: Column) -> DataFrame:
        return store.read(months).groupBy("snapshot_date").agg(*aggregates)

    return _join_monthly_stats(
        months,
        aggregate_by_month(
            mart.silver_loans,
            F.count("*").alias("silver_loan_rows"),
            F.sum("dpd").alias("dpd_sum"),
        ),
        row_counts(mart.silver_features.read(months), "silver_feature_rows"),
        aggregate_by_month(
            mart.gold_labels,
            F.count("*").alias("label_rows"),
            F.sum("label").alias("bad_rows"),
        ),
        row_counts(mart.gold_features.read(months), "gold_feature_rows"),
    )


def describe_stores(
    mart: Datamart, names: Sequence[str] = ("gold_labels", "gold_features")
) -> DataFrame:
    """Return one row per store and column: data type, non-null count, and the store's row count and date range."""

    def describe_store(store: MonthlyStore) -> DataFrame:
        monthly_counts_df = (
            store.read()
            .groupBy("snapshot_date")
            .agg(
                F.count("*").alias("_rows"),
                *(F.expr(f"count({name}) AS _{name}") for name in store.schema.names),
            )
        )
        stack_args = ", ".join(
            f"'{field.name}', '{field.dataType.simpleString()}', coalesce(sum(_{field.name}), 0)"
            for field in store.schema
        )
        return monthly_counts_df.selectExpr(
            f"stack({len(store.schema)}, {stack_args}) AS (column_name, data_type, filled_rows)",
            "coalesce(sum(_rows), 0) AS row_count",
            "count(*) AS months",
            "min(snapshot_date) AS first_month",
            "max(snapshot_date) AS last_month",
        ).select(
            "column_name",
            "data_type",
            "row_count",
            "filled_rows",
            "months",
            "first_month",
            "last_month",
        )

    return union_tables(
        {name: describe_store(mart.stores[name]) for name in names}, "store"
    )


def gold_store_inspect(
    spark: SparkSession,
    extracts: Extracts,
    months: Months = REPORTING_MONTHS,
    definition: LabelDefinition = DEFAULT_LABEL,
    output: str | None = None,
) -> DataFrame:
    """Build both gold stores, log their first rows and return their schemas, row counts and date ranges."""
    mart = open_datamart(spark, output)
    stage_gold(mart, extracts, months, definition)
    mart.show("gold_labels", "gold_features")
    return describe_stores(mart)


def export_silver_features(mart: Datamart, path: str) -> DataFrame:
    """Export all silver feature months as one CSV dataset, with dates from the partition paths, and read it back."""
    store = mart.at().silver_features
    observation = Observation()
    # Months updated by a stream also contain superseded rows, which are only filtered out by store.read().
    has_updates = any(len(month.parts) > 1 for month in store.built().values())
    schema = store.schema
    df = (
        store.read()
        if has_updates
        else read_dated_folders(mart.spark, *store.folders()).select(schema.names)
    )
    export_csv(df.observe(observation, F.count("*").alias("rows")), path)
    log.info(
        "Exported %d rows of %d columns to %s",
        observation.get["rows"],
        len(schema),
        path,
    )
    return read_export(mart.spark, path, schema)


def silver_features_export(
    spark: SparkSession,
    extracts: Extracts,
    months: Months = REPORTING_MONTHS,
    output: str | None = None,
) -> DataFrame:
    """Build silver features and export them as CSV for profiling in other tools."""
    mart = open_datamart(spark, output)
    stage_silver_features(mart, extracts, months)
    return export_silver_features(mart, f"{mart.root}/exports/silver_features")
