"""Jobs that parse, validate and audit the CSV files delivered by branch offices."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.concurrency import run_concurrently
from creditloom.operators import deliveries
from creditloom.schemas import ATTRIBUTES, DELIVERIES, LOANS, TYPED_LOANS_SCHEMA, Source
from creditloom.sources.extracts import Extracts, read_extract
from creditloom.sources.tables import save_table
from creditloom.workspace import resolve_output_dir

log = logging.getLogger(__name__)


def _read_source_files(
    spark: SparkSession, extracts: Extracts, source: Source
) -> DataFrame:
    return deliveries.with_header(
        read_extract(spark, extracts, DELIVERIES).filter(F.col("feed") == source.name)
    )


def _set_aside(rows: DataFrame, folder: str, what: str) -> None:
    log.info("%d %s are listed in %s", save_table(rows, folder).count(), what, folder)


def attribute_files_read(
    spark: SparkSession, extracts: Extracts, output: str | None = None
) -> DataFrame:
    """Read attribute file records as raw strings, quarantining malformed lines in ``<output>/malformed_lines``."""
    output_dir = resolve_output_dir(spark, "attribute_files", output)
    lines = deliveries.parse_data_lines(_read_source_files(spark, extracts, ATTRIBUTES))
    _set_aside(
        deliveries.get_malformed_lines(lines),
        f"{output_dir}/malformed_lines",
        "malformed lines",
    )
    return deliveries.to_text_records(lines, ATTRIBUTES.schema.names)


def loan_files_enforce_schema(
    spark: SparkSession, extracts: Extracts, output: str | None = None
) -> DataFrame:
    """Cast loan file records to the loan schema, nulling and counting invalid values.

    Files with missing columns are listed in ``<output>/rejected_files``, and malformed lines in ``<output>/malformed_lines``.
    """
    output_dir = resolve_output_dir(spark, "loan_files", output)
    files = deliveries.with_missing_columns(
        _read_source_files(spark, extracts, LOANS), TYPED_LOANS_SCHEMA.names
    )
    has_all_columns = F.array_size("missing_columns") == 0
    rejected_files = files.filter(~has_all_columns).select(
        "file_id", "path", "missing_columns"
    )
    lines = deliveries.parse_data_lines(files.filter(has_all_columns))
    run_concurrently(
        spark,
        [
            partial(
                _set_aside,
                rejected_files,
                f"{output_dir}/rejected_files",
                "rejected files",
            ),
            partial(
                _set_aside,
                deliveries.get_malformed_lines(lines),
                f"{output_dir}/malformed_lines",
                "malformed lines",
            ),
        ],
    )
    return deliveries.cast_records(
        deliveries.to_text_records(lines, TYPED_LOANS_SCHEMA.names), TYPED_LOANS_SCHEMA
    )


def extract_type_inference(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Infer each column's type per feed and month to show where dirty data causes schema drift."""
    return deliveries.infer_types(read_extract(spark, extracts, DELIVERIES))


def extract_file_audit(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Validate each file's lines against its header and the date in its path, and flag duplicate deliveries."""
    return deliveries.audit_files(read_extract(spark, extracts, DELIVERIES))
