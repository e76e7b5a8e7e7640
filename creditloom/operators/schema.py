"""Schema enforcement and type-based column and row selection."""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

from creditloom.schemas import DOUBLE, FLOAT, INT, TEXT, get_column_types


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns that its schema requires."""


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def _resolve_column_names(
    df: DataFrame, required: Iterable[str] = ()
) -> dict[str, str]:
    source_names = {name.lower(): name for name in df.columns}
    if missing := [name for name in required if name.lower() not in source_names]:
        raise MissingColumnsError(f"Missing columns: {', '.join(missing)}")
    return source_names


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly ``columns``, in the given order and casing, matching source names case-insensitively."""
    if df.columns == list(columns):
        return df
    source_names = _resolve_column_names(df, columns)
    return df.selectExpr(
        *(f"{quoted(source_names[name.lower()])} AS {quoted(name)}" for name in columns)
    )


def _build_cast_expr(name: str, source_type: DataType, target_type: DataType) -> str:
    expr = quoted(name)
    if source_type.simpleString() == target_type.simpleString():
        return expr
    if source_type == TEXT and target_type in (INT, FLOAT):
        # Cast strings via double to match double inputs: '3.7' truncates to 3, and floats round identically.
        expr = f"try_cast({expr} AS double)"
    return f"try_cast({expr} AS {target_type.simpleString()})"


def enforce_schema(
    df: DataFrame, schema: StructType, skip_missing: bool = False
) -> DataFrame:
    """Cast the schema's columns and put them first; other columns follow unchanged.

    Values that cannot be cast become null. A missing column raises :class:`MissingColumnsError` unless
    ``skip_missing`` is set.
    """
    source_names = _resolve_column_names(df, () if skip_missing else schema.names)
    source_types = get_column_types(df.schema)
    matched = [
        (source_names.pop(field.name.lower()), field)
        for field in schema
        if field.name.lower() in source_names
    ]
    casts = [
        f"{_build_cast_expr(name, source_types[name], field.dataType)} AS {quoted(field.name)}"
        for name, field in matched
    ]
    return df.selectExpr(*casts, *map(quoted, source_names.values()))


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings and NaN with null, since CSV files represent all three the same way."""
    templates = {
        TEXT: "nullif({0}, '') AS {0}",
        FLOAT: "if(isnan({0}), NULL, {0}) AS {0}",
    }
    templates[DOUBLE] = templates[FLOAT]
    return df.selectExpr(
        *(
            templates.get(field.dataType, "{0}").format(quoted(field.name))
            for field in df.schema
        )
    )


def numeric_columns(schema: StructType, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name
        for field in schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def categorical_columns(schema: StructType, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the columns that are neither numeric nor arrays."""
    skip_types = (NumericType, ArrayType)
    return [
        field.name
        for field in schema
        if not isinstance(field.dataType, skip_types) and field.name not in exclude
    ]


def filter_complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with null, NaN or infinity in any of the numeric ``columns``."""
    return df.filter(
        " AND ".join(f"abs(double({quoted(name)})) < double('inf')" for name in columns)
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], dtype: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to long format: the ``keep`` columns, ``column_name`` and ``value`` cast to ``dtype``.

    This allows statistics for many columns to be computed in a single pass with one small expression.
    """
    casts = (f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}" for name in columns)
    return df.selectExpr(*map(quoted, keep), *casts).unpivot(
        list(keep), None, "column_name", "value"
    )
