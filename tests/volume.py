"""Helpers for measuring shuffle volume and generating enough synthetic data to make the measurement meaningful."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from creditloom.schemas import LOANS
from tests.builders import JAN, create_source_df


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the total shuffle write records across its stages."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = (
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )
    return sum(attempt.shuffleWriteRecords() for attempt in attempts)


def generate_loans_df(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate loans with sequential IDs from ``L0``, spread over 100 customers and four partitions.

    Even-numbered loans have a January snapshot date and odd-numbered loans a February one.
    """
    loans_df = spark.range(num_rows, numPartitions=4).selectExpr(
        "concat('L', id) AS loan_id",
        "concat('C', id % 100) AS customer_id",
        "6 AS installment_num",
        f"add_months(DATE'{JAN}', int(id % 2)) AS snapshot_date",
    )
    return create_source_df(spark, LOANS, []).unionByName(
        loans_df, allowMissingColumns=True
    )
