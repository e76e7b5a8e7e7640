"""Parse CSV files delivered as table rows, using each file's own header.

Spark's CSV reader applies one header to all files and does not expose line numbers, so lines and fields
are split here with column expressions. Multiline fields are not supported.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.functions import parsing
from creditloom.functions.dates import is_in_dates
from creditloom.functions.numeric import finite_or_null
from creditloom.months import Months
from creditloom.operators.joins import salted_join
from creditloom.operators.schema import quoted
from creditloom.schemas import DATE, FLOAT, TEXT, get_column_types
from creditloom.workspace import materialize

_LINE_BREAK_PATTERN = r"\r?\n"
_HEADER_LINE_PATTERN = r"\A(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)"


def with_header(deliveries_df: DataFrame) -> DataFrame:
    """Add ``header``, the lowercased names in the first non-empty line (null if there is none), and ``file_date``."""
    first_line = F.nullif(
        F.regexp_extract("content", _HEADER_LINE_PATTERN, 1), F.lit("")
    )
    return deliveries_df.withColumns(
        {
            "header": F.split(F.lower(first_line), ","),
            "file_date": parsing.day_in_path("path"),
        }
    )


def parse_data_lines(
    files_df: DataFrame, keep: Sequence[str] = (), keep_empty_files: bool = False
) -> DataFrame:
    """Return one row per non-empty line after the header: 1-based ``line_no``, ``line`` and still-quoted ``fields``.

    ``fields`` is null if the line is malformed (a stray quote or the wrong number of fields). With
    ``keep_empty_files``, every file yields at least one row, and ``line`` is null in non-data rows.
    """
    passthrough = ["file_id", "header", *keep]
    leading_newlines = F.regexp_extract("content", r"\A(?:\r?\n)*+", 0)
    lines_df = files_df.withColumn(
        "header_position", F.regexp_count(leading_newlines, F.lit(r"\n"))
    ).select(
        *passthrough,
        "header_position",
        F.posexplode_outer(F.split("content", _LINE_BREAK_PATTERN)).alias(
            "position", "text"
        ),
    )
    is_data = (F.col("position") > F.col("header_position")) & (F.col("text") != "")
    numbered_df = (lines_df if keep_empty_files else lines_df.filter(is_data)).select(
        *passthrough,
        (F.col("position") + 1).alias("line_no"),
        F.when(is_data, F.col("text")).alias("line"),
    )
    # A single file can hold a large share of all lines, so rebalance before parsing to avoid skew.
    parsed_df = numbered_df.hint("rebalance").withColumn(
        "fields", parsing.split_csv_line(F.col("line"))
    )
    return parsed_df.withColumn(
        "fields",
        F.when(F.array_size("fields") == F.array_size("header"), F.col("fields")),
    )


def _get_raw_field(name: str) -> Column:
    return F.get("fields", F.array_position("header", name).cast("int") - 1)


def _filter_without_pushdown(condition: Column, value: Column) -> Column:
    """Return a generator expression that emits ``value`` where ``condition`` holds and drops all other rows.

    Spark would push a plain filter below the rebalance and parse each line a second time to evaluate it.
    """
    return F.explode(F.when(condition, F.array(value)))


def to_text_records(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extract ``columns`` as strings from the well-formed lines. Columns missing from the header are null."""
    fields = F.col("fields")
    valid_df = lines_df.select(
        "file_id",
        "line_no",
        "header",
        _filter_without_pushdown(fields.isNotNull(), fields).alias("fields"),
    )
    selected_df = valid_df.select(
        "file_id", "line_no", *(_get_raw_field(name).alias(name) for name in columns)
    )
    return selected_df.withColumns(
        {name: parsing.unquote(F.col(name)) for name in columns}
    )


def with_snapshot_date_and_outcome(
    lines_df: DataFrame, months: Months, fallback_format: str | None = None
) -> DataFrame:
    """Add each line's raw ``delivered_date``, parsed ``snapshot_date`` and ingestion ``outcome`` for ``months``."""
    raw_date = F.col("delivered_date")
    snapshot_date = F.col("snapshot_date")
    dated_df = lines_df.withColumn(
        "delivered_date", parsing.unquote(_get_raw_field("snapshot_date"))
    ).withColumn(
        "snapshot_date",
        F.coalesce(
            parsing.parse_iso_date(F.trim(raw_date)),
            parsing.parse_date_with_format(F.trim(raw_date), fallback_format),
        ),
    )
    outcome = (
        F.when(F.col("fields").isNull(), "malformed")
        .when(raw_date.isNull(), "no_date")
        .when(snapshot_date.isNull(), "unreadable_date")
        .when(is_in_dates(months), "landed")
        .otherwise("off_schedule")
    )
    return dated_df.withColumn("outcome", outcome)


def get_named_fields(header_names: Mapping[str, str]) -> list[Column]:
    """Return string columns for a mapping of output column to header name; null where the header lacks the name."""
    return [
        parsing.unquote(_get_raw_field(header_name)).alias(column)
        for column, header_name in header_names.items()
    ]


def with_extra_fields(
    lines_df: DataFrame, known_fields: Sequence[str], column: str
) -> DataFrame:
    """Add a JSON object of each line's non-null fields, keyed by header name and excluding ``known_fields``.

    Duplicate header names keep their first field. Deduplicating by sorting is near-linear in the number of fields.
    """

    def build_entry(name: Column, index: Column) -> Column:
        return F.struct(
            name.alias("name"),
            index.alias("at"),
            parsing.unquote(F.get("fields", index)).alias("value"),
        )

    def is_extra_field(field: Column, index: Column) -> Column:
        is_duplicate = field["name"].eqNullSafe(
            F.get(quoted(column), index - 1)["name"]
        )
        return (
            field.value.isNotNull()
            & ~is_duplicate
            & ~field["name"].isin(list(known_fields))
        )

    entries_df = lines_df.withColumn(
        column, F.sort_array(F.transform("header", build_entry))
    )
    pairs = F.transform(
        F.filter(quoted(column), is_extra_field),
        lambda field: F.struct(field["name"], field.value),
    )
    return entries_df.withColumn(
        column, F.nullif(F.to_json(F.map_from_entries(pairs)), F.lit("{}"))
    )


def parse_extra_fields(column: str) -> Column:
    """Parse the JSON written by :func:`with_extra_fields` into a map from name to value."""
    return F.from_json(F.coalesce(quoted(column), F.lit("{}")), "map<string, string>")


def get_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their file ID and line number."""
    return lines_df.select(
        "file_id",
        "line_no",
        _filter_without_pushdown(F.col("fields").isNull(), F.col("line")).alias("line"),
    )


def with_missing_columns(
    files_df: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Add ``missing_columns``, the required columns that are absent from each file's header."""
    header_columns = F.coalesce("header", F.array().cast("array<string>"))
    return files_df.withColumn(
        "missing_columns", F.array_except(F.lit(list(required_columns)), header_columns)
    )


def cast_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Strictly cast string records to ``schema``. ``bad_values`` counts the fields that became null."""
    cast_exprs = {}
    for name, dtype in get_column_types(schema).items():
        trimmed = F.trim(name)
        if dtype == DATE:
            cast_exprs[name] = parsing.parse_iso_date(trimmed)
        elif dtype == FLOAT:
            cast_exprs[name] = finite_or_null(parsing.parse_decimal(trimmed, "float"))
        elif dtype != TEXT:
            cast_exprs[name] = parsing.parse_integer(trimmed, dtype.simpleString())

    def count_non_null() -> Column:
        return F.expr(" + ".join(f"int({name} IS NOT NULL)" for name in cast_exprs))

    typed_df = records_df.withColumns({"bad_values": count_non_null(), **cast_exprs})
    return typed_df.withColumn("bad_values", F.col("bad_values") - count_non_null())


def infer_types(deliveries_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, and count the values, per feed, file date and column.

    Each value's type is inferred individually, and only the narrowest and widest types are aggregated.
    """
    lines_df = parse_data_lines(
        with_header(deliveries_df), keep=["feed", "file_date"], keep_empty_files=True
    )
    # Header and malformed lines have null fields, so they contribute a null value for each column.
    cells_df = lines_df.select(
        "feed",
        "file_date",
        "fields",
        F.posexplode("header").alias("position", "column_name"),
    )
    values_df = cells_df.withColumn(
        "value", parsing.unquote(F.get("fields", "position"))
    )
    type_ranges_df = (
        values_df.withColumn("kind", parsing.infer_type_index(F.col("value")))
        .groupBy("feed", "file_date", "column_name")
        .agg(
            F.min("kind").alias("narrowest"),
            F.max("kind").alias("widest"),
            F.count("kind").alias("value_count"),
        )
    )
    narrowest = F.col("narrowest")
    widest = F.col("widest")
    date_index = parsing.INFERRED_TYPES.index("date")
    is_compatible = (widest != date_index) | (narrowest == date_index)
    inferred_type = F.when(
        is_compatible, F.lit(list(parsing.INFERRED_TYPES))[widest]
    ).otherwise("string")
    return type_ranges_df.select(
        "feed",
        "file_date",
        "column_name",
        inferred_type.alias("inferred_type"),
        "value_count",
    )


def audit_files(deliveries_df: DataFrame) -> DataFrame:
    """Return each file's date, line counts (total, malformed, matching that date) and the ID of its first copy.

    Duplicate files are detected by path and SHA-256 content hash, so the comparison does not shuffle file content.
    """
    lines_df = parse_data_lines(
        with_header(deliveries_df), keep=["feed", "file_date"], keep_empty_files=True
    )
    matches_file_date = parsing.unquote(_get_raw_field("snapshot_date")) == F.col(
        "file_date"
    ).cast("string")
    counts_df = lines_df.groupBy("file_id", "feed", "file_date").agg(
        F.count("line").alias("data_lines"),
        (F.count("line") - F.count("fields")).alias("malformed_lines"),
        F.count_if(matches_file_date).alias("on_date_lines"),
    )
    digests_df = materialize(
        deliveries_df.select(
            "file_id",
            "path",
            F.coalesce(F.sha2("content", 256), F.lit("")).alias("digest"),
        )
    )
    originals_df = digests_df.groupBy("path", "digest").agg(
        F.min("file_id").alias("first_file_id")
    )
    first_ids_df = salted_join(
        digests_df, lookups=[originals_df], on=["path", "digest"]
    )
    return counts_df.join(first_ids_df.select("file_id", "first_file_id"), "file_id")
