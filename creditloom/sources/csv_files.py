"""CSV I/O for extracts, bronze stores and exports. Files have a header row and escape quotes by doubling them."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from creditloom.schemas import TEXT, make_schema, get_column_types

_DIALECT = {"header": True, "escape": '"'}
WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark maps CSV columns by position, so fail on any file whose header doesn't match the expected schema.
DELIVERY_OPTIONS = {**_DIALECT, "enforceSchema": False}

# For files written with WRITE_OPTIONS, which may contain multiline values.
READ_OPTIONS = {**DELIVERY_OPTIONS, "lineSep": "\n", "multiLine": True}


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    infer_types: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files that share a header. Columns are strings unless ``infer_types`` is set, which adds a second pass.

    Large files are split across tasks unless ``multi_line`` is set to allow multiline values.
    """
    return spark.read.options(
        **DELIVERY_OPTIONS, inferSchema=infer_types, multiLine=multi_line
    ).csv(path)


def _get_array_columns(schema: StructType) -> dict[str, ArrayType]:
    return {
        name: dtype
        for name, dtype in get_column_types(schema).items()
        if isinstance(dtype, ArrayType)
    }


def export_csv(rows: DataFrame, path: str) -> None:
    """Write a new CSV dataset with headers and one part file per task. Array columns are serialized as JSON."""
    serialized_df = rows.withColumns(
        {name: F.to_json(name) for name in _get_array_columns(rows.schema)}
    )
    serialized_df.write.options(**WRITE_OPTIONS).csv(path, mode="errorifexists")


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read :func:`export_csv` output losslessly, keeping empty strings and empty arrays distinct from null."""
    array_columns = _get_array_columns(schema)
    csv_schema = make_schema(
        **{**get_column_types(schema), **dict.fromkeys(array_columns, TEXT)}
    )
    # Use a nullValue that matches no real value, so only unquoted empty fields are read as null.
    serialized_df = spark.read.options(**READ_OPTIONS, nullValue=uuid.uuid4().hex).csv(
        path, schema=csv_schema
    )
    return serialized_df.withColumns(
        {name: F.from_json(name, dtype) for name, dtype in array_columns.items()}
    )
