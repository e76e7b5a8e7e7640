"""Helpers for building and formatting small report tables."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.workspace import create_small_df


def collect_distinct_dates(df: DataFrame, column: str = "snapshot_date") -> list[date]:
    """Return the sorted distinct dates of a column with no nulls. Dates are low-cardinality, so collecting is safe."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def union_tables(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Union tables that have the same columns, prepending a ``name_col`` column with each source table's name."""
    return reduce(
        DataFrame.unionByName,
        (df.select(F.lit(name).alias(name_col), "*") for name, df in tables.items()),
    )


def fill_missing_combinations(
    report_df: DataFrame, **dimensions: Sequence
) -> DataFrame:
    """Add a row to the report for every missing combination of dimension values.

    In the added rows, counts (the bigint columns) are 0 and other metrics are null. The report must
    have at most one row per combination and no other rows, which bounds the broadcast size.
    """
    grid_df = create_small_df(
        report_df.sparkSession,
        product(*dimensions.values()),
        report_df.select(*dimensions).schema.toNullable(),
    )
    count_cols = [
        name
        for name, dtype in report_df.dtypes
        if dtype == "bigint" and name not in dimensions
    ]
    joined_df = grid_df.join(F.broadcast(report_df), list(dimensions), "left")
    return (joined_df.fillna(0, count_cols) if count_cols else joined_df).select(
        report_df.columns
    )


def bad_rate_aggregates(flag: Column, count_col: str = "row_count") -> list[Column]:
    """Return aggregate expressions for the row count, ``bad_rows`` and ``bad_rate`` of a 0/1 flag."""
    return [
        F.count(flag).alias(count_col),
        F.count_if(flag == 1).alias("bad_rows"),
        F.avg(flag).alias("bad_rate"),
    ]


def row_counts(df: DataFrame, count_col: str = "row_count") -> DataFrame:
    """Count the rows per snapshot date."""
    return df.groupBy("snapshot_date").agg(F.count("*").alias(count_col))


def preview(
    df: DataFrame, num_rows: int = 20, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first rows. Ordering makes the preview reproducible but requires a full table scan."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)


def format_report(report_df: DataFrame) -> str:
    """Format a report or preview as aligned text for logging. The input is collected, so it must be small."""
    lines = [
        report_df.columns,
        *([str(value)[:40] for value in row] for row in report_df.collect()),
    ]
    widths = [max(map(len, cells)) for cells in zip(*lines, strict=True)]
    return "\n".join(
        "  ".join(cell.ljust(width) for cell, width in zip(line, widths, strict=True))
        for line in lines
    )
