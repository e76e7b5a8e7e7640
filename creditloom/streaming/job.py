"""What all stream jobs share: an inbox of arriving files, checkpoints, and a way to be started."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from creditloom import files
from creditloom.concurrency import run_concurrently
from creditloom.months import Months
from creditloom.plans.datamart import Datamart
from creditloom.policy import DEFAULT_LABEL, REPORTING_MONTHS, LabelDefinition
from creditloom.schemas import PII_COLUMNS, Source
from creditloom.sources import csv_files
from creditloom.sources.extracts import Extracts, read_extract
from creditloom.workspace import resolve_output_dir

# Spark ignores files stamped this long before the newest one it has seen. No two time stamps are so far apart.
_MAX_FILE_AGE = f"{2**62}ms"

# A backlog is worked off in batches of about this much per source.
DEFAULT_BATCH_BYTES = 64 * 2**30

# A reader of a stream's stores and tables has this many batches' time before its version expires.
KEPT_VERSIONS = 16


@dataclass(frozen=True)
class StreamJob(ABC):
    """Reads ``<inbox>/<table>/`` for each of its sources and keeps its tables and checkpoints under ``folder``.

    A job started on the folder of a stopped or failed one carries on without losing or doubling rows.
    ``months`` and ``definition`` apply to the jobs that mirror a monthly store or label loans.
    """

    sources: ClassVar[tuple[Source, ...]]

    spark: SparkSession
    inbox: str
    folder: str
    file_format: str = "parquet"
    months: Months = REPORTING_MONTHS
    definition: LabelDefinition = DEFAULT_LABEL
    batch_bytes: int = DEFAULT_BATCH_BYTES

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """The job's streaming queries, by the names of their checkpoints."""

    @abstractmethod
    def read(self) -> DataFrame:
        """The job's result so far, from what it has written."""

    @cached_property
    def mart(self) -> Datamart:
        """The monthly stores in the job's folder."""
        return Datamart(self.spark, self.folder)

    def publish_once(
        self, stream: str, batch_id: int, write: Callable[[Datamart], None]
    ) -> None:
        """Publish all that a stream's batch writes to the monthly stores as one version, unless that has happened."""
        if batch_id > self.mart.manifest.current().batches.get(stream, -1):
            with self.mart.publication(
                f"batch {batch_id} of {stream}", KEPT_VERSIONS, {stream: batch_id}
            ) as draft:
                write(draft)

    def arrivals(self, source: Source) -> DataFrame:
        """The stream of a source's rows."""
        reader = self.spark.readStream.schema(source.schema)
        reader = reader.options(
            maxFileAge=_MAX_FILE_AGE, maxBytesPerTrigger=self.batch_bytes
        )
        if self.file_format == "csv":
            reader = reader.options(**csv_files.DELIVERY_OPTIONS)
        return reader.load(f"{self.inbox}/{source.table}", self.file_format)

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        """Start polling at an interval such as ``1 minute``, or without one, work off what has arrived and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return [
            writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
            .trigger(**trigger)
            .start()
            for name, writer in self.writers().items()
        ]

    def run(self, every: str | None = None) -> None:
        """Start the job and wait until it ends. If one of its queries fails, all are stopped."""
        queries = self.start(every)

        def watch(query: StreamingQuery) -> None:
            try:
                query.awaitTermination()
            except Exception:
                for other in queries:
                    other.stop()
                raise

        run_concurrently(self.spark, [partial(watch, query) for query in queries])


def _row_identity(rows: DataFrame) -> Column:
    """What tells the rows of an extract apart, alike in every scan: Parquet numbers them, CSV has only their values."""
    if all(path.endswith(".parquet") for path in rows.inputFiles()):
        return F.col("_metadata.row_index")
    return F.struct("*")


def replay(
    job_type: type[StreamJob],
    spark: SparkSession,
    extracts: Extracts,
    output: str | None = None,
) -> DataFrame:
    """Feed whole extracts to a new stream job and return its result, to check it against the batch stores.

    The rows come in two deliveries that ignore dates and keys, so many of them are out of order and copies
    of a row often arrive apart. The job stops after the first and is started afresh for the second. Names
    and social security numbers, which no stream job reads, are not copied into the inbox.
    """
    folder = resolve_output_dir(spark, job_type.__name__, output)
    inbox = f"{folder}/inbox"
    if files.exists(spark, inbox):
        raise FileExistsError(
            f"{folder} holds an earlier replay, whose rows would be delivered twice"
        )

    def deliver(source: Source, is_first: bool) -> None:
        rows = read_extract(spark, extracts, source).drop(*PII_COLUMNS)
        share = rows.filter((F.xxhash64(_row_identity(rows)) < 0) == is_first)
        share.write.parquet(f"{inbox}/{source.table}", mode="append")

    for is_first in (True, False):
        run_concurrently(
            spark, [partial(deliver, source, is_first) for source in job_type.sources]
        )
        job = job_type(spark, inbox, folder)
        job.run()
    return job.read()
