"""Shared utilities for corpus operators: document readers, row keys, text batching and temporary tables."""

import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom import files
from creditloom.llm import arrays
from creditloom.workspace import repartition_small_input, get_shared_dir

# Composite key that identifies rows even when ids are null or duplicated. Rows with the same key are duplicates.
ROW_KEY_COLUMNS = ["row_id", "text_hash"]
MAX_ID = 2**63 - 1

_ARROW_BATCH_BYTES_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", str(8 * 2**20))
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Each session's original shuffle cleanup setting, with one entry per active write overriding it (a reference count).
_saved_session_settings: dict[SparkSession, list[str]] = {}
_settings_lock = threading.Lock()


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<directory>/<name>.parquet``."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def read_documents(spark: SparkSession, directory: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning small inputs so that even a single file uses all cores."""
    return repartition_small_input(read_table(spark, directory, "documents"))


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def valid_text(column: str = "text") -> Column:
    """Apply :func:`text_or_empty` and replace invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(column)).alias(column)


def row_key() -> list[Column]:
    """Return the expressions that compute a document's :data:`ROW_KEY_COLUMNS`."""
    row_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))
    return [row_id.alias("row_id"), F.xxhash64(text_or_empty()).alias("text_hash")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's :data:`ROW_KEY_COLUMNS` and ``text``, replacing null text with the empty string."""
    return docs.select(*row_key(), text_or_empty().alias("text"))


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a ``document`` struct to avoid name collisions, and add :data:`ROW_KEY_COLUMNS`."""
    return docs.select(F.struct("*").alias("document"), *row_key())


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` equals ``fold``; false for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        F.lit(False),
    )


def sample_by_hash(df: DataFrame, sample_size: int) -> DataFrame:
    """Deterministically sample up to ``sample_size`` distinct rows, ordered by the 64-bit hash column ``draw``.

    A pre-filter keeps about twice that many rows, so the data collected doesn't grow with the number of tasks.
    """
    fraction = 2 * sample_size / max(df.count(), 1)
    candidates_df = (
        df.where(F.col("draw") < int(fraction * 2**64) - 2**63) if fraction < 1 else df
    )
    return candidates_df.distinct().orderBy("draw", *df.columns).limit(sample_size)


def format_spans(spans: Column) -> Column:
    """Format an array of ``(kind, start, end)`` structs as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a generator that yields lists of columns, casting them to ``schema``.

    Text rows are large, so this sets a session-wide 8 MB Arrow batch limit unless one is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF[0], None) is None:
        conf.set(*_ARROW_BATCH_BYTES_CONF)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            typed_columns = [
                (
                    column.cast(field.type)
                    if isinstance(column, pa.Array)
                    else pa.array(column, field.type)
                )
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(typed_columns, schema=arrow_schema)
        # Python workers are reused across tasks and would otherwise retain freed Arrow buffers in later stages.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = arrays.SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_bytes`` of text. A single longer text is never split."""
    for batch in batches:
        for start, end in arrays.chunk_ranges(
            arrays.byte_lengths(batch[column]) + arrays.ROW_OVERHEAD, target_bytes
        ):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    kernel: Callable[..., Sequence],
    result_schema: str,
    *,
    inputs: Sequence[str] = ("text",),
    slice_bytes: int = arrays.SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to slices of the ``inputs`` columns, replacing them with the columns in ``result_schema``."""
    passthrough_fields = [field for field in df.schema if field.name not in inputs]
    passthrough_names = [field.name for field in passthrough_fields]

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunk in slice_text_batches(batches, slice_bytes, inputs[0]):
            yield [
                *(chunk[name] for name in passthrough_names),
                *kernel(*(chunk[name] for name in inputs)),
            ]

    return map_batches(
        df,
        apply_kernel,
        StructType(passthrough_fields + StructType.fromDDL(result_schema).fields),
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as an action finishes instead of waiting for garbage collection.

    When several threads share a session, the last one to exit restores the original setting.
    """
    with _settings_lock:
        saved_values = _saved_session_settings.setdefault(spark, [])
        saved_values.append(
            saved_values[0] if saved_values else spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _settings_lock:
            original_value = saved_values.pop()
            if not saved_values:
                del _saved_session_settings[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def _new_temp_path(spark: SparkSession) -> str:
    return f"{get_shared_dir(spark)}/creditloom/corpus-{uuid.uuid4().hex}"


def _write(df: DataFrame, path: str) -> DataFrame:
    with _eager_shuffle_cleanup(df.sparkSession):
        df.write.parquet(path, mode="errorifexists", compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_table(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back. The files are deleted on application exit."""
    path = _new_temp_path(df.sparkSession)
    materialized_df = _write(df, path)
    files.delete_on_exit(df.sparkSession, path)
    return materialized_df


class Scratch:
    """Context manager for temporary tables in the shared directory. They survive executor loss and are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = _new_temp_path(spark)
        self._tables: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        files.remove(self._spark, self._folder)

    def table(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to a temporary table and read it back."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        self._tables.append((_write(df, path), path))
        return self._tables[-1][0]

    def replace(self, previous_df: DataFrame, df: DataFrame) -> DataFrame:
        """Materialize the next iteration with :meth:`table`, then delete ``previous_df`` if this instance wrote it."""
        materialized_df = self.table(df)
        for stored_df, path in self._tables:
            if stored_df is previous_df:
                files.remove(self._spark, path)
        return materialized_df
