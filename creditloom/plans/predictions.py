"""Monthly default prediction store. Each month's model is trained only on labels available at that point in time."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.concurrency import run_concurrently
from creditloom.functions.dates import is_in_dates
from creditloom.months import Months, month_starts
from creditloom.operators import screening, training
from creditloom.operators.logistic import MODEL_TABLE_SCHEMA, LogisticModel
from creditloom.operators.reports import fill_missing_combinations
from creditloom.plans import inputs
from creditloom.plans.inputs import GOLD_NUMERIC_COLUMNS, DataInput
from creditloom.policy import DEFAULT_LABEL, REPORTING_MONTHS, LabelDefinition
from creditloom.schemas import DATE, DOUBLE, LONG, TEXT, make_schema, get_column_types
from creditloom.sources.monthly_store import MonthlyStore
from creditloom.workspace import resolve_output_dir, scratch_table

MODELS_SCHEMA = make_schema(
    **get_column_types(MODEL_TABLE_SCHEMA), training_rows=LONG, snapshot_date=DATE
)
PREDICTIONS_SCHEMA = make_schema(customer_id=TEXT, score=DOUBLE, snapshot_date=DATE)

SCORED_MONTHS = month_starts("2024-01-01", "2024-12-01")


def _fit_monthly_model(day: date, place: int, history: DataFrame) -> DataFrame:
    train_df = history.select(
        *(F.col(name)[place].alias(name) for name in ("good", "bad")),
        *GOLD_NUMERIC_COLUMNS,
    )
    loan_count = train_df.select(F.sum(F.col("good") + F.col("bad"))).first()[0] or 0
    model_df = LogisticModel.fit(train_df, GOLD_NUMERIC_COLUMNS).to_table(
        history.sparkSession
    )
    return model_df.withColumns(
        {"training_rows": F.lit(loan_count).cast("long"), "snapshot_date": F.lit(day)}
    )


def _score_month(day: date, models: MonthlyStore, features: DataFrame) -> DataFrame:
    model = LogisticModel.from_table(models.read([day]))
    score = (
        F.lit(None).cast("double") if model.intercept is None else model.probability()
    )
    return features.filter(F.col("snapshot_date") == day).select(
        "customer_id", score.alias("score"), "snapshot_date"
    )


def _backtest(outcomes_df: DataFrame) -> DataFrame:
    """Compute labelled and bad loan counts and the AUC of the scores for each feature month."""
    grouped_by_score = outcomes_df.groupBy(
        F.col("snapshot_date").cast("string").alias("column_name"),
        F.col("score").alias("value"),
    )
    score_counts_df = scratch_table(
        grouped_by_score.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    )
    loan_counts_df = score_counts_df.groupBy(F.col("column_name").alias("feature")).agg(
        F.sum(F.col("good") + F.col("bad")).alias("labelled_rows"),
        F.sum("bad").alias("bad_rows"),
    )
    metrics_df = loan_counts_df.join(
        screening.compute_auc_ks_from_counts(score_counts_df).select("feature", "auc"),
        "feature",
        "left",
    )
    return metrics_df.withColumn("snapshot_date", F.col("feature").cast("date")).drop(
        "feature"
    )


def prediction_store_backfill(
    spark: SparkSession,
    data: DataInput,
    months: Months = REPORTING_MONTHS,
    definition: LabelDefinition = DEFAULT_LABEL,
    scored_months: Months = SCORED_MONTHS,
    output: str | None = None,
) -> DataFrame:
    """Retrain the default model for each scored month, save the models and scores, and return a backtest report.

    A month's scores are null unless its training data contains both good and bad loans.
    """
    if not scored_months:
        raise ValueError("At least one month must be scored")
    output_dir = resolve_output_dir(spark, "predictions", output)
    model_store = MonthlyStore(spark, f"{output_dir}/models", MODELS_SCHEMA)
    score_store = MonthlyStore(spark, f"{output_dir}/scores", PREDICTIONS_SCHEMA)
    labels_df = scratch_table(inputs.labels(spark, data, months, definition))
    features_df = scratch_table(
        inputs.gold_features(spark, data, months, GOLD_NUMERIC_COLUMNS)
    )

    outcome_counts_df = training.count_outcomes(
        labels_df, features_df, definition.mob, known_by=scored_months
    )
    history_df = scratch_table(
        outcome_counts_df.select("good", "bad", *GOLD_NUMERIC_COLUMNS)
    )
    model_dfs = run_concurrently(
        spark,
        [
            partial(_fit_monthly_model, month, index, history_df)
            for index, month in enumerate(scored_months)
        ],
    )
    model_store.replace(reduce(DataFrame.union, model_dfs).coalesce(1), scored_months)
    score_dfs = run_concurrently(
        spark,
        [
            partial(_score_month, month, model_store, features_df)
            for month in scored_months
        ],
    )
    score_store.replace(reduce(DataFrame.union, score_dfs), scored_months)

    scored_df = score_store.read(scored_months)
    # Include unscored months: the as-of join matches each loan to its customer's latest snapshot, scored or not.
    unscored_df = features_df.filter(~is_in_dates(scored_months)).select(
        "customer_id", "snapshot_date"
    )
    outcomes_df = training.count_outcomes(
        labels_df,
        scored_df.unionByName(unscored_df, allowMissingColumns=True),
        definition.mob,
    )
    report_df = (
        model_store.read(scored_months)
        .select("snapshot_date", "training_rows")
        .distinct()
        .join(
            scored_df.groupBy("snapshot_date").agg(
                F.count("*").alias("scored_rows"), F.avg("score").alias("mean_score")
            ),
            "snapshot_date",
            "left",
        )
        .join(
            _backtest(outcomes_df.filter(is_in_dates(scored_months))),
            "snapshot_date",
            "left",
        )
    )
    return fill_missing_combinations(report_df, snapshot_date=scored_months)
