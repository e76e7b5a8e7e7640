"""Readers for raw extracts from upstream systems, in Parquet or CSV with a header."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom import files
from creditloom.functions.dates import is_in_dates
from creditloom.functions.parsing import parse_date_with_format
from creditloom.months import Months
from creditloom.operators.schema import enforce_schema, quoted, require_columns
from creditloom.schemas import Source, extra_column_name
from creditloom.sources.csv_files import read_csv

# A directory containing ``<table>.parquet`` or ``<table>.csv`` for each source, or a mapping of source name to path.
Extracts = str | Mapping[str, str]

UNREADABLE_DATE = "unreadable_date"


class MissingExtractError(LookupError):
    """Raised when no path was given for a source that a job requires."""


def get_extract_path(spark: SparkSession, extracts: Extracts, source: Source) -> str:
    """Return the path to a source's extract."""
    if isinstance(extracts, Mapping):
        if source.name not in extracts:
            raise MissingExtractError(
                f"No path was given for the {source.name} extract"
            )
        return extracts[source.name]
    parquet_path, csv_path = (
        f"{extracts}/{source.table}.{suffix}" for suffix in ("parquet", "csv")
    )
    return (
        csv_path
        if not files.exists(spark, parquet_path) and files.exists(spark, csv_path)
        else parquet_path
    )


def _read_extract_files(
    spark: SparkSession, extracts: Extracts, source: Source
) -> DataFrame:
    path = get_extract_path(spark, extracts, source)
    return (
        read_csv(spark, path)
        if ".csv" in path.rstrip("/").rpartition("/")[2]
        else spark.read.parquet(path)
    )


def _has_text_dates(df: DataFrame) -> bool:
    return dict(df.dtypes).get("snapshot_date", "date") != "date"


def read_raw(spark: SparkSession, extracts: Extracts, source: Source) -> DataFrame:
    """Read the source's columns as delivered, casting only ``snapshot_date``. Fails if a column is missing."""
    df = require_columns(
        _read_extract_files(spark, extracts, source), source.schema.names
    )
    return (
        df.withColumn("snapshot_date", F.col("snapshot_date").try_cast("date"))
        if _has_text_dates(df)
        else df
    )


def read_for_landing(
    spark: SparkSession,
    extracts: Extracts,
    source: Source,
    date_format: str | None = None,
) -> DataFrame:
    """Like :func:`read_raw`, but keep extra columns as strings, named by :func:`schemas.extra_column_name`.

    String dates that fail to cast are parsed with ``date_format``. :data:`UNREADABLE_DATE` flags those that fail both.
    """
    df = _read_extract_files(spark, extracts, source)
    extra_names = [
        name for name in df.columns if name.lower() not in source.schema.names
    ]
    df = require_columns(df, [*source.schema.names, *extra_names])
    extra_columns = (
        F.col(quoted(name)).cast("string").alias(extra_column_name(source, name))
        for name in extra_names
    )
    df = df.select(*source.schema.names, *extra_columns)
    if not _has_text_dates(df):
        return df
    raw_date = F.col("snapshot_date")
    parsed_date = F.coalesce(
        raw_date.try_cast("date"), parse_date_with_format(F.trim(raw_date), date_format)
    )
    return df.withColumns(
        {
            UNREADABLE_DATE: raw_date.isNotNull() & parsed_date.isNull(),
            "snapshot_date": parsed_date,
        }
    )


def read_extract(
    spark: SparkSession,
    extracts: Extracts,
    source: Source,
    months: Months | None = None,
) -> DataFrame:
    """Read an extract and cast it to the source's schema, optionally filtering to the exact dates in ``months``."""
    df = enforce_schema(read_raw(spark, extracts, source), source.schema)
    return df if months is None else df.filter(is_in_dates(months))
