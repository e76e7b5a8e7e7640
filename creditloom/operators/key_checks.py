"""Join key quality checks: cardinality, overlap between sources and duplicates."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.text import empty_to_null, normalize
from creditloom.months import Months
from creditloom.operators.customers import normalize_customer_ids
from creditloom.operators.reports import fill_missing_combinations, union_tables
from creditloom.operators.schema import quoted


def _union_customer_ids(sources: Mapping[str, DataFrame]) -> DataFrame:
    return union_tables(
        {
            name: df.select("snapshot_date", "customer_id")
            for name, df in sources.items()
        },
        "source",
    )


def count_distinct_customers(
    sources: Mapping[str, DataFrame], months: Months
) -> DataFrame:
    """Count distinct raw and normalized customer ids per source and month. Null counts as one id."""
    raw_ids_df = (
        _union_customer_ids(sources)
        .withColumn("customer_id", empty_to_null("customer_id"))
        .distinct()
    )
    counts_df = (
        raw_ids_df.groupBy("source", "snapshot_date", normalize("customer_id"))
        .agg(F.count("*").alias("spellings"))
        .groupBy("source", "snapshot_date")
        .agg(F.sum("spellings").alias("raw_ids"), F.count("*").alias("normalized_ids"))
    )
    return fill_missing_combinations(
        counts_df, source=list(sources), snapshot_date=months
    )


def count_customer_overlap(
    sources: Mapping[str, DataFrame], months: Months
) -> DataFrame:
    """Count distinct normalized ids per month in each source (``<source>_ids``) and common to all (``shared_ids``).

    Aggregating the union of the ids avoids running a distinct per source and intersecting the results.
    """
    presence_df = (
        normalize_customer_ids(_union_customer_ids(sources))
        .groupBy("snapshot_date", "customer_id")
        .agg(*(F.bool_or(F.col("source") == name).alias(name) for name in sources))
    )
    counts_df = presence_df.groupBy("snapshot_date").agg(
        *(F.count_if(name).alias(f"{name}_ids") for name in sources),
        F.count_if(F.expr(" AND ".join(map(quoted, sources)))).alias("shared_ids"),
    )
    return fill_missing_combinations(counts_df, snapshot_date=months)


def _row_hash(columns: list[str]) -> Column:
    """Return a 64-bit hash of the columns. ``xxhash64`` skips nulls, so each column's null flag is hashed as well."""
    return F.expr(
        f"xxhash64({', '.join(f'{name}, isnull({name})' for name in map(quoted, columns))})"
    )


def to_key_hashes(df: DataFrame, key: str, normalized: bool = False) -> DataFrame:
    """Return the snapshot date, key and a hash of the non-key columns for each row with a non-null key."""
    return df.filter(F.col(key).isNotNull()).select(
        "snapshot_date",
        (normalize(key) if normalized else F.col(key)).alias("key"),
        _row_hash([name for name in df.columns if name != key]).alias("digest"),
    )


def count_duplicate_keys(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate keys, and those with conflicting rows, per source and month in :func:`to_key_hashes` output.

    Hashes are shuffled instead of full rows. They are compared within a key, so a conflict is missed once in 2**64.
    """
    per_key_df = (
        union_tables(sources, "source")
        .groupBy("source", "snapshot_date", "key")
        .agg(
            F.count("*").alias("rows"),
            (F.min("digest") != F.max("digest")).alias("conflicting"),
        )
    )
    return per_key_df.groupBy("source", "snapshot_date").agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("key_count"),
        F.count_if(F.col("rows") > 1).alias("repeated_keys"),
        F.count_if("conflicting").alias("conflicting_keys"),
        F.max("rows").alias("max_rows_per_key"),
    )
