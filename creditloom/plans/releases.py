"""Jobs that publish data for downstream consumers: quality-checked feature partitions and encoded training sets."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.concurrency import run_concurrently
from creditloom.functions.dates import is_in_dates
from creditloom.months import Months
from creditloom.operators import training
from creditloom.operators.encoding import Encoding
from creditloom.operators.gate import (
    QualityGate,
    QualityResult,
    compute_monthly_profiles,
)
from creditloom.operators.reports import fill_missing_combinations, row_counts
from creditloom.plans import inputs
from creditloom.plans.datamart import Datamart
from creditloom.plans.inputs import GOLD_NUMERIC_COLUMNS, DataInput
from creditloom.plans.stores import open_datamart, stage_gold
from creditloom.policy import (
    DEFAULT_LABEL,
    REPORTING_MONTHS,
    TRAINING_CUTOFF,
    VALIDATION_START,
    LabelDefinition,
)
from creditloom.schemas import GOLD_FEATURES_SCHEMA
from creditloom.sources.tables import save_table
from creditloom.workspace import resolve_output_dir, scratch_table, create_small_df

ENCODED_CATEGORIES = (
    "occupation",
    "credit_mix",
    "payment_of_min_amount",
    "payment_behaviour",
    "loan_types",
)
DEFAULT_QUALITY_GATE = QualityGate()


def _quality_results_to_df(
    spark: SparkSession, verdicts: dict[date, QualityResult]
) -> DataFrame:
    rows = (
        (month, result.failed_checks, result.baseline_rows)
        for month, result in verdicts.items()
    )
    return create_small_df(
        spark,
        rows,
        "snapshot_date date, failed_checks array<string>, baseline_rows long",
    )


def release_features(
    mart: Datamart,
    candidates_df: DataFrame,
    months: Months,
    gate: QualityGate = DEFAULT_QUALITY_GATE,
) -> dict[date, QualityResult]:
    """Publish or quarantine each monthly partition of gold features in full, committing a single version.

    Previously published months count towards the baseline. Only changed partitions are written, so the
    call is idempotent. ``candidates_df`` is read more than once and should be cheap to re-evaluate.
    """
    candidates_df = candidates_df.filter(is_in_dates(months)).select(
        GOLD_FEATURES_SCHEMA.names
    )
    published_months = [
        month
        for month, metadata in sorted(mart.gold_features.built().items())
        if metadata.rows and month not in months
    ]
    baseline_months = {
        prior
        for month in months
        for prior in [m for m in published_months if m < month][-gate.baseline_months :]
    }
    results = gate.judge(
        compute_monthly_profiles(
            candidates_df.union(mart.gold_features.read(sorted(baseline_months)))
        ),
        months,
    )

    failed_months = [month for month, result in results.items() if result.failed_checks]
    passed_df = candidates_df.filter(~is_in_dates(failed_months))
    failed_df = candidates_df.filter(is_in_dates(failed_months)).join(
        F.broadcast(_quality_results_to_df(mart.spark, results)), "snapshot_date"
    )
    months_to_publish = mart.gold_features.changed_months(passed_df, months)
    quarantine_store = mart.quarantined_features
    changed_quarantine_months = quarantine_store.changed_months(
        failed_df,
        [*failed_months, *set(months).intersection(quarantine_store.months())],
    )
    if months_to_publish or changed_quarantine_months:
        with mart.publication(
            f"{len(failed_months)} of {len(results)} feature months quarantined"
        ) as draft:
            publish_task = partial(
                draft.gold_features.replace, passed_df, months_to_publish
            )
            run_concurrently(
                mart.spark,
                [
                    publish_task,
                    partial(
                        draft.quarantined_features.replace,
                        failed_df,
                        changed_quarantine_months,
                    ),
                ],
            )
    return results


def feature_store_quality_gate(
    spark: SparkSession,
    data: DataInput,
    months: Months = REPORTING_MONTHS,
    gate: QualityGate = DEFAULT_QUALITY_GATE,
    output: str | None = None,
) -> DataFrame:
    """Publish feature months that pass row count and null checks against earlier months, and quarantine the rest."""
    mart = open_datamart(spark, output)
    report_df = _quality_results_to_df(
        spark,
        release_features(mart, inputs.gold_features(spark, data, months), months, gate),
    )
    for count_col, store in (
        ("published_rows", mart.gold_features),
        ("quarantined_rows", mart.quarantined_features),
    ):
        counts_df = row_counts(
            store.read([month for month in store.months() if month in months]),
            count_col,
        )
        report_df = report_df.join(
            fill_missing_combinations(counts_df, snapshot_date=months), "snapshot_date"
        )
    return report_df


def training_sets_build(
    spark: SparkSession,
    data: DataInput,
    months: Months = REPORTING_MONTHS,
    definition: LabelDefinition = DEFAULT_LABEL,
    validation_start: date = VALIDATION_START,
    test_start: date = TRAINING_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Write numeric training, validation and out-of-time test sets, fitting the encoding on the training set only.

    Loans are split by decision date. The encoding is saved alongside the sets, and the saved copy is applied
    to all three, so new applicants can later be encoded the same way.
    """
    output_dir = resolve_output_dir(spark, "training_sets", output)
    mart = data
    if not isinstance(data, Datamart):
        mart = Datamart(spark, f"{output_dir}/stores")
        stage_gold(mart, data, months, definition)
    snapshot = mart.at()
    decision_date = F.col("decision_date")
    labels_df = inputs.labels(spark, snapshot, months, definition)
    features_df = snapshot.gold_features.read(months)
    split = (
        F.when(decision_date < validation_start, "train")
        .when(decision_date < test_start, "validation")
        .otherwise("test")
    )
    dataset_df = scratch_table(
        training.join_labels_to_features(
            labels_df, features_df, definition.mob
        ).withColumn("split", split)
    )

    Encoding.fit(
        dataset_df.filter("split = 'train'"), GOLD_NUMERIC_COLUMNS, ENCODED_CATEGORIES
    ).save(f"{output_dir}/encoding")
    passthrough_cols = ["loan_id", "customer_id", "decision_date", "label", "split"]
    return save_table(
        Encoding.load(spark, f"{output_dir}/encoding").apply(
            dataset_df, passthrough_cols
        ),
        f"{output_dir}/sets",
        "split",
    )
