"""Streaming jobs for loan reports and their corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from creditloom.functions.dates import is_in_dates
from creditloom.operators import loans, revisions
from creditloom.operators.joins import build_lookup_filter
from creditloom.operators.reports import collect_distinct_dates
from creditloom.operators.schema import blanks_to_null
from creditloom.plans.datamart import Datamart
from creditloom.schemas import (
    CORRECTIONS,
    DATE,
    FLOAT,
    INT,
    LOANS,
    LONG,
    TEXT,
    make_schema,
    get_column_types,
)
from creditloom.sources import csv_files
from creditloom.sources.extracts import Extracts
from creditloom.sources.merged_table import (
    DEFAULT_BUCKETS,
    MergeFunction,
    MergedTable,
    partition_by_key,
    partition_by_month,
)
from creditloom.sources.monthly_store import MonthlyStore
from creditloom.streaming.job import KEPT_VERSIONS, StreamJob, replay
from creditloom.workspace import materialize

LOAN_STATUS_SCHEMA = make_schema(
    loan_id=TEXT,
    last_snapshot_date=DATE,
    current_dpd=INT,
    current_balance=FLOAT,
    worst_dpd=INT,
    first_bad_date=DATE,
)


class BronzeLoans(StreamJob):
    """Appends raw month-start reports to the bronze store and quarantines all others in a separate table.

    Spark's file sink logs the files of each committed micro-batch, and readers see only those. The store has
    the same layout as a datamart's bronze loans, so the silver stage can be run on the job's folder.
    """

    sources = (LOANS,)

    @property
    def _store(self) -> MonthlyStore:
        return MonthlyStore(
            self.spark, f"{self.folder}/bronze/{LOANS.name}", LOANS.schema, "csv"
        )

    @property
    def _set_aside(self) -> str:
        return f"{self.folder}/set_aside/{LOANS.name}"

    def writers(self) -> dict[str, DataStreamWriter]:
        loans_df = blanks_to_null(self.arrivals(LOANS))
        is_month_start = F.dayofmonth("snapshot_date").eqNullSafe(1)
        bronze_writer = (
            loans_df.filter(is_month_start)
            .writeStream.format("csv")
            .partitionBy("snapshot_date")
        )
        return {
            "bronze": bronze_writer.options(
                **csv_files.WRITE_OPTIONS, path=self._store.path
            ),
            "set_aside": loans_df.filter(~is_month_start)
            .writeStream.format("parquet")
            .option("path", self._set_aside),
        }

    def read(self) -> DataFrame:
        """Return control totals per stored month, with quarantined rows grouped under a null date."""
        quarantined_df = (
            self.spark.read.schema(LOANS.schema)
            .parquet(self._set_aside)
            .drop("snapshot_date")
        )
        return (
            self._store.read()
            .unionByName(quarantined_df, allowMissingColumns=True)
            .groupBy("snapshot_date")
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("loan_id").alias("loans"),
                F.coalesce(F.sum("balance"), F.lit(0.0)).alias("balance_sum"),
            )
        )


class GoldLabels(StreamJob):
    """Appends each distinct label to the label store exactly once, even if its report is redelivered.

    Labels are deduplicated against the store itself. A micro-batch is compared only with the months it covers, and
    a small one only with the Parquet pages that may contain its loans. Small appends are compacted as they accumulate.
    """

    sources = (LOANS,)

    def writers(self) -> dict[str, DataStreamWriter]:
        silver_df = loans.to_silver_loans(
            self.arrivals(LOANS).filter(is_in_dates(self.months))
        )
        return {
            "labels": loans.to_labels(
                silver_df, self.definition
            ).writeStream.foreachBatch(self.publish)
        }

    def publish(self, labels: DataFrame, batch_id: int) -> None:
        """Append the labels that no earlier micro-batch has published."""

        def append_new_labels(draft: Datamart) -> None:
            store, new_df = draft.gold_labels, labels.distinct()
            if built_months := store.months():
                new_df = materialize(new_df)
                published_df = store.read(
                    [
                        day
                        for day in collect_distinct_dates(new_df)
                        if day in built_months
                    ]
                )
                loan_filter = build_lookup_filter(new_df, "loan_id")
                new_df = new_df.exceptAll(
                    published_df
                    if loan_filter is None
                    else published_df.filter(loan_filter)
                )
            store.append(new_df.hint("rebalance", "snapshot_date"), self.months)
            store.compact()

        self.publish_once("labels", batch_id, append_new_labels)

    def read(self) -> DataFrame:
        store = self.mart.at().gold_labels
        return store.read(store.months())


class LoanStatus(StreamJob):
    """Upserts each loan's current and worst delinquency. A late-arriving report never overwrites a newer one."""

    sources = (LOANS,)
    buckets = DEFAULT_BUCKETS

    @property
    def _table(self) -> MergedTable:
        path = f"{self.folder}/loan_status"
        partitioning = partition_by_key("loan_id", self.buckets)
        return MergedTable(
            self.spark,
            path,
            LOAN_STATUS_SCHEMA,
            partitioning,
            _merge_statuses,
            "loan_id",
            KEPT_VERSIONS,
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        status_df = revisions.to_loan_status(
            loans.with_arrears(self.arrivals(LOANS)), self.definition.dpd
        )
        return {"status": status_df.writeStream.foreachBatch(self.upsert)}

    def upsert(self, status_df: DataFrame, _batch_id: int) -> None:
        """Merge a micro-batch into the table. This is idempotent because only minimums and maximums are kept."""
        self._table.upsert(revisions.merge_loan_statuses(status_df))

    def read(self) -> DataFrame:
        return self._table.read()


class CorrectedLoans(StreamJob):
    """Upserts and deletes loan reports according to their latest corrections, regardless of arrival order.

    A ledger of the correction IDs seen so far distinguishes new versions from redeliveries. A micro-batch reads only
    the ledger months it covers, and a small one only the Parquet pages that may contain its loans.
    """

    sources = (CORRECTIONS,)

    def _by_month(
        self, name: str, schema: StructType, merge_fn: MergeFunction
    ) -> MergedTable:
        path = f"{self.folder}/{name}"
        return MergedTable(
            self.spark,
            path,
            schema,
            partition_by_month("snapshot_date"),
            merge_fn,
            "loan_id",
            KEPT_VERSIONS,
        )

    @property
    def _table(self) -> MergedTable:
        return self._by_month(
            "corrected_loans",
            make_schema(**get_column_types(CORRECTIONS.schema), versions=LONG),
            _merge_latest_corrections,
        )

    @property
    def _ledger(self) -> MergedTable:
        return self._by_month(
            "ledger",
            make_schema(loan_id=TEXT, snapshot_date=DATE, correction_id=LONG),
            _merge_distinct,
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "corrections": self.arrivals(CORRECTIONS).writeStream.foreachBatch(
                self.upsert
            )
        }

    def upsert(self, corrections: DataFrame, _batch_id: int) -> None:
        """Record a micro-batch's IDs in the ledger, then upsert each key's latest correction and version count.

        Both steps are idempotent.
        """
        ledger = self._ledger
        ids_df = corrections.select(ledger.schema.names)
        ledger.upsert(ids_df)
        version_counts_df = (
            ledger.read_around(ids_df)
            .groupBy(*revisions.LOAN_MONTH_KEY)
            .agg(F.count("*").alias("versions"))
        )
        self._table.upsert(
            revisions.get_latest_corrections(corrections).join(
                version_counts_df, list(revisions.LOAN_MONTH_KEY)
            )
        )

    def read(self) -> DataFrame:
        return loans.nan_amounts_to_null(
            revisions.get_active_records(
                self._table.read(), "correction_id", "versions"
            )
        )


def _merge_statuses(stored: DataFrame, new: DataFrame) -> DataFrame:
    return revisions.merge_loan_statuses(stored.unionByName(new))


def _merge_distinct(stored: DataFrame, new: DataFrame) -> DataFrame:
    return stored.unionByName(new).distinct()


def _merge_latest_corrections(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Return each key's latest correction and maximum version count, which an older correction can also raise."""
    latest_df = revisions.get_max_row_per_key(
        stored.unionByName(new),
        revisions.LOAN_MONTH_KEY,
        revisions.CORRECTION_ORDER,
        F.max("versions").alias("most"),
    )
    return latest_df.drop("versions").withColumnRenamed("most", "versions")


def stream_bronze_loans(
    spark: SparkSession, extracts: Extracts, output: str | None = None
) -> DataFrame:
    """Stream the loan extract into bronze and return control totals for the written data."""
    return replay(BronzeLoans, spark, extracts, output)


def stream_gold_labels(
    spark: SparkSession, extracts: Extracts, output: str | None = None
) -> DataFrame:
    """Stream the loan extract into the label store and return the deduplicated labels."""
    return replay(GoldLabels, spark, extracts, output)


def stream_loan_status(
    spark: SparkSession, extracts: Extracts, output: str | None = None
) -> DataFrame:
    """Stream the loan extract into a table of each loan's current and worst delinquency and return it."""
    return replay(LoanStatus, spark, extracts, output)


def stream_corrections_upsert(
    spark: SparkSession, extracts: Extracts, output: str | None = None
) -> DataFrame:
    """Stream the corrections into an empty table and return the active corrected reports."""
    return replay(CorrectedLoans, spark, extracts, output)
