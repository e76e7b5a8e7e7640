"""Data retention jobs that purge long-inactive customers from all stores."""

import logging
from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.concurrency import run_concurrently
from creditloom.functions.text import normalize
from creditloom.months import Months
from creditloom.operators.joins import bloom_anti_join
from creditloom.plans.datamart import Datamart
from creditloom.plans.stores import open_datamart, count_store_rows
from creditloom.policy import REPORTING_MONTHS
from creditloom.schemas import MONTHLY_SOURCES
from creditloom.sources.extracts import Extracts, read_raw
from creditloom.sources.monthly_store import MonthlyStore
from creditloom.workspace import materialize, scratch_table

log = logging.getLogger(__name__)

RETENTION_CUTOFF = date(2024, 1, 1)


def _customer() -> Column:
    return F.nullif(normalize("customer_id"), F.lit("")).alias("_customer")


def get_active_customers(sources: Iterable[DataFrame], cutoff: date) -> DataFrame:
    """Return the distinct customers with a record dated on or after ``cutoff`` in any source."""
    recent_dfs = (df.filter(F.col("snapshot_date") >= cutoff) for df in sources)
    return (
        reduce(DataFrame.union, (df.select(_customer()) for df in recent_dfs))
        .dropna()
        .distinct()
    )


def _find_expired_customers(
    stores: Mapping[str, MonthlyStore], active_df: DataFrame
) -> tuple[DataFrame, dict[str, Months]]:
    """Return the stored customers missing from ``active_df`` and, for each store, the months that contain them."""
    if not stores:
        return active_df.limit(0), {}
    customer_dfs = (
        store.read()
        .select(_customer(), "snapshot_date", F.lit(index).alias("_store"))
        .dropna()
        for index, store in enumerate(stores.values())
    )
    # No aggregation follows this join in the same query, so AQE can split partitions skewed by a pooled account.
    expired_rows_df = scratch_table(
        reduce(DataFrame.union, customer_dfs).join(active_df, "_customer", "left_anti")
    )
    months_by_store_index = dict(
        expired_rows_df.groupBy("_store")
        .agg(F.array_sort(F.collect_set("snapshot_date")))
        .collect()
    )
    affected_months = {
        name: months_by_store_index.get(index, []) for index, name in enumerate(stores)
    }
    return (
        scratch_table(expired_rows_df.select("_customer").distinct()),
        affected_months,
    )


def _purge_customers(store: MonthlyStore, expired: DataFrame, months: Months) -> None:
    df = store.read(months, extras=True).withColumn("_customer", _customer())
    store.replace(bloom_anti_join(df, expired, ["_customer"]).drop("_customer"), months)


def purge(mart: Datamart, active_df: DataFrame) -> dict[str, Months]:
    """Delete customers missing from ``active_df`` from every store, and return the months rewritten per store.

    Rows without a customer ID are retained. The feature store is rebuilt from silver rather than filtered,
    because its log-transformed balance depends on each month's minimum balance. All changes are committed as
    one version, which expires all earlier versions, so an interrupted purge leaves every store readable and
    the next run completes it.

    Superseded directories are deleted if this run wrote them. Those from earlier runs are listed in a warning
    and by :meth:`Datamart.unneeded_folders`, and the purge is not complete until they have been deleted.
    """
    with mart.publication("inactive customers erased", keep=1) as draft:
        stores = {**draft.stores, "quarantined_features": draft.quarantined_features}
        stores = {name: store for name, store in stores.items() if store.months()}
        expired_df, affected_months = _find_expired_customers(stores, active_df)
        stores_to_filter = [
            name
            for name, months in affected_months.items()
            if months and name != "gold_features"
        ]
        run_concurrently(
            mart.spark,
            [
                partial(
                    _purge_customers, stores[name], expired_df, affected_months[name]
                )
                for name in stores_to_filter
            ],
        )
        draft.build_features(affected_months.get("gold_features", []))
    log.info(
        "Months rewritten: %s",
        ", ".join(
            f"{len(months)} of {name}" for name, months in affected_months.items()
        ),
    )
    if stale_dirs := mart.unneeded_folders():
        log.warning(
            "Delete these folders of earlier runs, which may still hold erased rows:\n%s",
            "\n".join(stale_dirs),
        )
    return affected_months


def customer_retention_purge(
    spark: SparkSession,
    extracts: Extracts,
    months: Months = REPORTING_MONTHS,
    cutoff: date = RETENTION_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Build all stores, purge customers with no activity since ``cutoff``, and report row counts before and after."""
    mart = open_datamart(spark, output)
    mart.backfill(extracts, months)
    before_df = materialize(
        count_store_rows(mart, months).withColumnRenamed("row_count", "rows_before")
    )
    purge(
        mart,
        get_active_customers(
            (read_raw(spark, extracts, source) for source in MONTHLY_SOURCES), cutoff
        ),
    )

    after_df = count_store_rows(mart, months).withColumnRenamed(
        "row_count", "rows_after"
    )
    grouped_features = mart.gold_features.read(months).groupBy(
        F.lit("gold_features").alias("store"), "snapshot_date"
    )
    mean_balance_df = grouped_features.agg(
        F.avg("monthly_balance_log").alias("mean_balance_log")
    )
    return before_df.join(after_df, ["store", "snapshot_date"]).join(
        mean_balance_df, ["store", "snapshot_date"], "left"
    )
