"""Write-once Parquet tables, such as reports, models and quarantined records."""

from pyspark.sql import DataFrame


def save_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new table and read it back, so that downstream steps don't recompute it.

    Fails if the path already exists, so an existing model or report is never overwritten.
    """
    rows.write.parquet(
        path, mode="errorifexists", partitionBy=list(partition_by) or None
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)
