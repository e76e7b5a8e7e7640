"""Incremental updates to the silver feature store from three independent streams."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from creditloom.functions.dates import is_in_dates
from creditloom.operators import customers
from creditloom.operators.joins import build_lookup_filter
from creditloom.plans.datamart import Datamart
from creditloom.schemas import ATTRIBUTES, CUSTOMER_SOURCES, PII_COLUMNS
from creditloom.sources.extracts import Extracts
from creditloom.streaming.job import StreamJob, replay

_KEY_COLUMN = "customer_month"


class SilverFeatures(StreamJob):
    """Appends incoming rows to a log without their PII, and recomputes the join only for customers in the batch.

    A stream-stream outer join can't retract a row that it has emitted with nulls, and a match may arrive
    arbitrarily late. Each affected customer-month is therefore rejoined from the log and upserted into the store,
    which then matches a batch build. The log and the store grow in small parts that are compacted as they
    accumulate, and each micro-batch commits to both in a single version.
    """

    sources = CUSTOMER_SOURCES

    def writers(self) -> dict[str, DataStreamWriter]:
        tagged_streams = (
            customers.drop_personal_data(self.arrivals(source)).withColumn(
                "source", F.lit(source.name)
            )
            for source in self.sources
        )
        combined_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tagged_streams,
        )
        return {
            "features": combined_df.filter(
                is_in_dates(self.months)
            ).writeStream.foreachBatch(self.update)
        }

    def update(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the log and upsert its customers into the store. This is idempotent."""
        self.publish_once("features", batch_id, partial(self._rejoin, rows, batch_id))

    def _rejoin(self, rows: DataFrame, batch_id: int, draft: Datamart) -> None:
        customer_id = customers.normalized_customer_id()
        # An applicant with a null ID matches nothing and must be joined only once, so its key includes the batch ID.
        lookup_key = F.xxhash64(
            customer_id, "snapshot_date", F.when(customer_id.isNull(), batch_id)
        )
        rows = rows.filter(
            customer_id.isNotNull() | (F.col("source") == ATTRIBUTES.name)
        ).withColumn(_KEY_COLUMN, lookup_key)
        log_store = draft.store(
            "arrivals", rows.schema.toNullable(), lookup_column=_KEY_COLUMN
        )
        existing_months = set(log_store.months())
        updated_months = log_store.append(
            rows.hint("rebalance", "snapshot_date"), self.months
        )
        if not updated_months:
            return

        log_df = log_store.read(updated_months)
        if existing_months.intersection(updated_months):
            key_filter = build_lookup_filter(rows, _KEY_COLUMN)
            batch_keys_df = rows.select(_KEY_COLUMN).distinct()
            log_df = (
                log_df.join(batch_keys_df, _KEY_COLUMN, "left_semi")
                if key_filter is None
                else log_df.filter(key_filter)
            )
        source_dfs = (
            log_df.filter(F.col("source") == source.name).select(
                [name for name in source.schema.names if name not in PII_COLUMNS]
            )
            for source in self.sources
        )
        features_df = customers.to_silver_features(*source_dfs).hint(
            "rebalance", "snapshot_date"
        )
        draft.silver_features.append(
            features_df, updated_months, superseding="customer_id"
        )
        log_store.compact()
        draft.silver_features.compact()

    def read(self) -> DataFrame:
        store = self.mart.at().silver_features
        return store.read(store.months())


def stream_silver_features(
    spark: SparkSession, extracts: Extracts, output: str | None = None
) -> DataFrame:
    """Stream the three customer extracts into the silver feature store and return its contents."""
    return replay(SilverFeatures, spark, extracts, output)
