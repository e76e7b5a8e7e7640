"""Jobs that build the stores from CSV files delivered by branch offices, allowing for schema drift between files."""

import logging
from collections.abc import Sequence
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.concurrency import run_concurrently
from creditloom.functions.dates import is_in_dates
from creditloom.functions.parsing import parse_iso_date
from creditloom.months import Months
from creditloom.operators import customers, deliveries, loans
from creditloom.operators.reports import fill_missing_combinations, union_tables
from creditloom.plans.datamart import Datamart
from creditloom.plans.stores import open_datamart
from creditloom.policy import DEFAULT_LABEL, REPORTING_MONTHS, LabelDefinition
from creditloom.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    DATE,
    DELIVERIES,
    FINANCIALS,
    LOANS,
    MONTHLY_SOURCES,
    PII_COLUMNS,
    TYPED_LOANS_SCHEMA,
    Source,
    make_bronze_schema,
    extra_column_name,
    filter_extra_columns,
    parse_extra_column_name,
    holds_rare_extras,
    make_schema,
    rare_extras_column_name,
    get_column_types,
)
from creditloom.sources.extracts import Extracts, read_extract
from creditloom.sources.monthly_store import MonthlyStore
from creditloom.workspace import scratch_table, create_small_df

log = logging.getLogger(__name__)

FALLBACK_DATE_FORMAT = "dd/MM/yyyy"
FILE_FEEDS = (LOANS, ATTRIBUTES, FINANCIALS)

# Up to this many of a feed's most frequent header names become columns. The rest are packed into one overflow
# column, laid out according to each line's own header.
MAX_EXTRA_COLUMNS = 128


def _raw_date_column(source: Source) -> str:
    return extra_column_name(source, "snapshot_date")


def _write_quarantine(mart: Datamart, rows: DataFrame, name: str) -> DataFrame:
    """Overwrite a quarantine table with the rows rejected by the latest ingestion, and read it back."""
    path = f"{mart.root}/quarantine/{name}"
    rows.write.parquet(path, mode="overwrite")
    return mart.spark.read.schema(rows.schema).parquet(path)


def _get_bronze_store(mart: Datamart, source: Source) -> MonthlyStore:
    if source.name in mart.bronze:
        return mart.bronze[source.name]
    return mart.store(
        f"bronze/{quote(source.name, safe='')}",
        make_bronze_schema(source),
        file_format="csv",
    )


def _get_top_header_names(lines: DataFrame, count: int) -> dict[str, list[str]]:
    """Return the top ``count`` header names per feed by line count. PII columns rank first, as silver must drop them."""
    header_counts = (
        lines.groupBy("feed", "header")
        .count()
        .select("feed", "count", F.explode("header").alias("name"))
    )
    sort_keys = ~F.col("name").isin(*PII_COLUMNS), F.desc("lines"), "name"
    rank = F.row_number().over(Window.partitionBy("feed").orderBy(*sort_keys))
    ranked = (
        header_counts.groupBy("feed", "name")
        .agg(F.sum("count").alias("lines"))
        .withColumn("rank", rank)
    )
    sorted_names = F.sort_array(F.collect_list(F.struct("rank", "name")))["name"]
    return dict(
        ranked.filter(F.col("rank") <= count)
        .groupBy("feed")
        .agg(sorted_names)
        .collect()
    )


def land_files(
    mart: Datamart,
    files: DataFrame,
    months: Months,
    second_format: str | None,
    required_sources: Sequence[Source] = FILE_FEEDS,
) -> tuple[list[Source], DataFrame]:
    """Overwrite ``months`` of each feed's bronze store with its files' lines, and quarantine rejected lines.

    ``files`` must have parsed headers. Returns the sources, including ``required_sources`` that have no files,
    and the quarantined lines. Bronze preserves each line's raw date string in an extra column. An unknown feed
    has only extra columns. A file may have any number of columns. Lines from other reporting months are skipped
    and left to the runs for those months.
    """
    valid_dates = sorted({*REPORTING_MONTHS, *months})
    lines = scratch_table(
        deliveries.with_snapshot_date_and_outcome(
            deliveries.parse_data_lines(files, keep=["feed"]),
            valid_dates,
            second_format,
        )
    )
    valid_lines = lines.filter((F.col("outcome") == "landed") & is_in_dates(months))
    header_names_by_feed = _get_top_header_names(valid_lines, MAX_EXTRA_COLUMNS + 1)
    known_sources = {source.name: source for source in MONTHLY_SOURCES}
    feeds = sorted(
        {*(source.name for source in required_sources), *header_names_by_feed}
    )
    sources = [
        known_sources.get(feed) or Source(feed, feed, make_schema(snapshot_date=DATE))
        for feed in feeds
    ]

    def write_bronze(source: Source) -> None:
        header_names = header_names_by_feed.get(source.name, [])
        extra_names = set(header_names[:MAX_EXTRA_COLUMNS]) - set(source.schema.names)
        column_mapping = {
            name: name for name in source.schema.names if name != "snapshot_date"
        }
        column_mapping |= {
            extra_column_name(source, name): name
            for name in ["snapshot_date", *sorted(extra_names)]
        }
        rows = valid_lines.filter(F.col("feed") == source.name)
        columns = deliveries.get_named_fields(column_mapping)
        if len(header_names) > MAX_EXTRA_COLUMNS:
            rows = deliveries.with_extra_fields(
                rows, list(column_mapping.values()), rare_extras_column_name(source)
            )
            columns.append(F.col(rare_extras_column_name(source)))
        rows = rows.select("snapshot_date", *columns)
        _get_bronze_store(mart, source).replace(
            rows.hint("rebalance", "snapshot_date"), months
        )

    run_concurrently(mart.spark, [partial(write_bronze, source) for source in sources])
    rejected_lines = lines.filter(F.col("outcome") != "landed").drop("header", "fields")
    return sources, _write_quarantine(mart, rejected_lines, "lines")


def _non_null_fields(columns: Sequence[str]) -> Column:
    """Build an array of a row's non-null values, each tagged with an ``origin`` such as ``loans.note``.

    Overflow columns of rare extras are unpacked into individual fields.
    """

    def make_field(origin: Column, value: Column) -> Column:
        return F.struct(origin.alias("origin"), value.cast("string").alias("value"))

    def unpack_overflow(name: str) -> Column:
        prefix = F.lit(f"{parse_extra_column_name(name)[0]}.")
        entries = F.map_entries(deliveries.parse_extra_fields(name))
        return F.transform(
            entries, lambda entry: make_field(F.concat(prefix, entry.key), entry.value)
        )

    regular_fields = (
        make_field(F.lit(".".join(parse_extra_column_name(name))), F.col(name))
        for name in columns
        if not holds_rare_extras(name)
    )
    overflow_fields = map(unpack_overflow, filter(holds_rare_extras, columns))
    fields = F.concat(
        F.array(*regular_fields).cast("array<struct<origin: string, value: string>>"),
        *overflow_fields,
    )
    return F.filter(fields, lambda field: field.value.isNotNull())


def extract_files_landing(
    spark: SparkSession,
    extracts: Extracts,
    months: Months = REPORTING_MONTHS,
    second_format: str | None = FALLBACK_DATE_FORMAT,
    output: str | None = None,
) -> DataFrame:
    """Ingest the delivered files into bronze, and return reconciliation counts by feed, outcome and date."""
    mart = open_datamart(spark, output)
    files = deliveries.with_header(read_extract(spark, extracts, DELIVERIES))
    sources, quarantine = land_files(mart, files, months, second_format)

    def read_landed_lines(source: Source) -> DataFrame:
        rows = _get_bronze_store(mart, source).read(months, extras=True)
        raw_date_column = _raw_date_column(source)
        non_null_count = F.size(
            _non_null_fields([name for name in rows.columns if name != raw_date_column])
        ).cast("long")
        return rows.select(
            F.lit(source.name).alias("feed"),
            F.lit("landed").alias("outcome"),
            "snapshot_date",
            F.col(raw_date_column).alias("delivered_date"),
            non_null_count.alias("filled"),
        )

    rejected_lines = quarantine.selectExpr(
        "feed", "outcome", "snapshot_date", "delivered_date", "0L AS filled"
    )
    used_fallback_format = (
        F.col("snapshot_date").isNotNull()
        & parse_iso_date(F.trim("delivered_date")).isNull()
    )
    all_lines = reduce(
        DataFrame.union,
        map(read_landed_lines, sources if months else ()),
        rejected_lines,
    )
    return all_lines.groupBy("feed", "outcome", "snapshot_date").agg(
        F.count("*").alias("line_count"),
        F.count_if(used_fallback_format).alias("second_format_lines"),
        F.sum("filled").alias("filled_values"),
    )


def _compute_extra_column_stats(rows: DataFrame) -> DataFrame:
    """Return per month the row count, and the count, total length and column names of non-null extra values."""
    fields = F.posexplode_outer(
        _non_null_fields(filter_extra_columns(rows.columns))
    ).alias("position", "field")
    return (
        rows.select("snapshot_date", fields)
        .groupBy("snapshot_date")
        .agg(
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("row_count"),
            F.count("field").alias("extra_values"),
            F.sum(F.length("field.value")).alias("extra_chars"),
            F.sort_array(F.collect_set("field.origin")).alias("extra_columns"),
        )
    )


def delivered_files_backfill(
    spark: SparkSession,
    extracts: Extracts,
    months: Months = REPORTING_MONTHS,
    definition: LabelDefinition = DEFAULT_LABEL,
    second_format: str | None = FALLBACK_DATE_FORMAT,
    output: str | None = None,
) -> DataFrame:
    """Build silver and gold from the delivered files, and report extra column statistics per store and month.

    Loan files with missing columns are rejected entirely; fields in the remaining loan files are parsed strictly.
    """
    mart = open_datamart(spark, output)
    files = read_extract(spark, extracts, DELIVERIES).filter(
        F.col("feed").isin([source.name for source in FILE_FEEDS])
    )
    files = deliveries.with_missing_columns(
        deliveries.with_header(files), TYPED_LOANS_SCHEMA.names
    )
    is_incomplete = (F.col("feed") == LOANS.name) & (
        F.array_size("missing_columns") > 0
    )
    rejected_files = _write_quarantine(
        mart,
        files.filter(is_incomplete).select("file_id", "path", "missing_columns"),
        "files",
    )
    log.info(
        "%d loan files lack a column and are listed in %s/quarantine/files",
        rejected_files.count(),
        mart.root,
    )
    land_files(mart, files.filter(~is_incomplete), months, second_format)

    def read_bronze(source: Source) -> DataFrame:
        return mart.read_bronze(source, months).drop(_raw_date_column(source))

    def run_label_branch() -> None:
        cast_schema = make_schema(
            **{
                name: dtype
                for name, dtype in get_column_types(TYPED_LOANS_SCHEMA).items()
                if name != "snapshot_date"
            }
        )
        mart.silver_loans.replace(
            loans.to_silver_loans(
                deliveries.cast_records(read_bronze(LOANS), cast_schema)
            ),
            months,
        )
        mart.build_labels(months, definition)

    def run_feature_branch() -> None:
        empty_clickstream = create_small_df(spark, [], CLICKSTREAM.schema)
        mart.store_silver_features(
            customers.to_silver_features(
                read_bronze(ATTRIBUTES), read_bronze(FINANCIALS), empty_clickstream
            ),
            months,
        )
        mart.build_features(months)

    run_concurrently(spark, [run_label_branch, run_feature_branch])
    store_names = ("silver_loans", "silver_features", "gold_labels", "gold_features")
    stats = union_tables(
        {
            name: _compute_extra_column_stats(
                mart.stores[name].read(months, extras=True)
            )
            for name in store_names
        },
        "store",
    )
    report = fill_missing_combinations(stats, store=store_names, snapshot_date=months)
    return report.withColumn("extra_columns", F.coalesce("extra_columns", F.array()))
