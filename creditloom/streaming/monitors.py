"""Streaming monthly metrics. The state is a few aggregates per month, regardless of data volume."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from creditloom.functions.dates import is_in_dates
from creditloom.operators import customers, label_analysis, loans
from creditloom.schemas import FINANCIAL_NUMERIC_COLUMNS, FINANCIALS, LOANS
from creditloom.sources.extracts import Extracts
from creditloom.streaming.job import StreamJob, replay


class Monitor(StreamJob):
    """A streaming aggregation whose complete result is written to ``<folder>/figures`` after every micro-batch."""

    @abstractmethod
    def figures(self) -> DataFrame:
        """Return the streaming aggregation that computes the metrics."""

    @property
    def _table(self) -> str:
        return f"{self.folder}/figures"

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "figures": self.figures()
            .writeStream.outputMode("complete")
            .foreachBatch(self.publish)
        }

    def publish(self, figures: DataFrame, _batch_id: int) -> None:
        """Overwrite the published metrics. This is idempotent because they come from checkpointed state."""
        figures.write.parquet(self._table, mode="overwrite")

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self._table)


class BadRateMonitor(Monitor):
    """Tracks the bad rate per snapshot month and month on book. A late report updates its own snapshot month."""

    sources = (LOANS,)

    def figures(self) -> DataFrame:
        silver_df = loans.to_silver_loans(
            self.arrivals(LOANS).filter(is_in_dates(self.months))
        )
        return label_analysis.compute_bad_rates(
            silver_df, ["snapshot_date", "mob"], self.definition.dpd
        )


class CleaningMonitor(Monitor):
    """Tracks data quality per month and numeric financial column.

    Reports the value range and the counts of values that are missing, unparseable or contain stray characters.
    """

    sources = (FINANCIALS,)

    def figures(self) -> DataFrame:
        return customers.summarize_number_quality(
            self.arrivals(FINANCIALS), FINANCIAL_NUMERIC_COLUMNS
        )


def stream_bad_rate_monitor(
    spark: SparkSession, extracts: Extracts, output: str | None = None
) -> DataFrame:
    """Stream the loan extract and return the bad rate per snapshot month and month on book."""
    return replay(BadRateMonitor, spark, extracts, output)


def stream_cleaning_monitor(
    spark: SparkSession, extracts: Extracts, output: str | None = None
) -> DataFrame:
    """Stream the financial extract and return data quality metrics per month and numeric column."""
    return replay(CleaningMonitor, spark, extracts, output)
