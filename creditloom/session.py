"""Spark session setup for the CLI. Library functions work with any session they are given."""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A backfill compiles several hundred stages, and the default cache size of 100 would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes wide tables slow to plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(master: str | None = None, **config_overrides: str) -> SparkSession:
    """Get or create a session with the library's config. Unless given, master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName("creditloom").config(
        map={**SPARK_CONFIG, **config_overrides}
    )
    return (builder.master(master) if master else builder).getOrCreate()
