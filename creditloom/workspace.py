"""Job utilities for intermediate results, default output paths and input size estimates.

Files are written to the cluster's shared directory, the session's ``spark.checkpoint.dir``, so they
survive the loss of any executor.
"""

import logging
import tempfile
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom import files

log = logging.getLogger(__name__)

_MIN_BYTES_PER_PARTITION = 128 * 2**10
_MAX_REPARTITION_BYTES = 512 * 2**20


def get_shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared directory. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="creditloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(
    spark: SparkSession, job_name: str, output: str | None = None
) -> str:
    """Return a job's output directory: ``output`` if given, otherwise a unique path under the shared directory."""
    output_dir = (
        output or f"{get_shared_dir(spark)}/creditloom/{job_name}-{uuid.uuid4().hex}"
    )
    log.info("%s writes to %s", job_name, output_dir)
    return output_dir


def resolve_output_path(
    spark: SparkSession, table_name: str, output: str | None = None
) -> str:
    """Return the output path for a single table: ``table_name`` under the :func:`resolve_output_dir` directory."""
    return f"{resolve_output_dir(spark, table_name, output)}/{table_name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, for results that are reused or iterated on."""
    if rows.sparkSession.sparkContext.getCheckpointDir() is None:
        get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that later reads get column pruning and size statistics.

    The table is written to its own new directory, which is deleted when the application exits.
    """
    spark = rows.sparkSession
    scratch_dir = f"{get_shared_dir(spark)}/creditloom/scratch-{uuid.uuid4().hex}"
    rows.write.parquet(scratch_dir, mode="errorifexists")
    files.delete_on_exit(spark, scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, which Spark also uses to choose broadcast joins."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_largest_input_bytes(rows: DataFrame) -> int:
    """Return the estimated size of the largest input table in the query plan. Joins don't inflate this estimate."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input with few files, so that expensive string processing doesn't run on a single core.

    Larger inputs already have enough partitions and are returned unchanged.
    """
    size_bytes = estimate_size_bytes(rows)
    num_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _MIN_BYTES_PER_PARTITION,
    )
    if (
        num_partitions < 2
        or size_bytes > _MAX_REPARTITION_BYTES
        or len(rows.inputFiles()) >= num_partitions
    ):
        return rows
    return rows.repartition(num_partitions)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as parameters or per-column statistics, via Arrow to avoid Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
