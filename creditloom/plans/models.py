"""Model training and scoring jobs. Each model is saved as a table, and scoring uses the saved copy.

Training reads each feature row once, weighted by the number of loans matched to it. Loans are joined to
feature rows only for loan-level results, and then only to the score columns.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom import files
from creditloom.concurrency import run_concurrently
from creditloom.months import Months
from creditloom.operators import early_warning, screening, segmentation, training
from creditloom.operators.correlation import CompleteCases
from creditloom.operators.logistic import (
    LogisticModel,
    get_indicator_names,
    with_indicators,
)
from creditloom.operators.reports import union_tables
from creditloom.operators.scorecard import (
    Scorecard,
    ScorecardSettings,
    build_cutoff_table,
)
from creditloom.plans import inputs
from creditloom.plans.inputs import GOLD_NUMERIC_COLUMNS, DataInput
from creditloom.policy import (
    DEFAULT_LABEL,
    REPORTING_MONTHS,
    TRAINING_CUTOFF,
    LabelDefinition,
)
from creditloom.schemas import CLICK_MEASURES, CLICKSTREAM
from creditloom.sources.tables import save_table
from creditloom.workspace import materialize, resolve_output_path, scratch_table

log = logging.getLogger(__name__)

# Categorical features that describe a customer's credit behaviour.
CREDIT_CATEGORIES = ("credit_mix", "payment_of_min_amount", "payment_behaviour")

DEFAULT_SCORECARD_SETTINGS = ScorecardSettings()


@dataclass(frozen=True)
class _History:
    """Labels and features, split into training and out-of-time sets by a cutoff on the loan decision date."""

    labels: DataFrame
    features: DataFrame
    mob: int
    cutoff: date

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        data: DataInput,
        months: Months,
        definition: LabelDefinition,
        cutoff: date,
    ) -> "_History":
        load_labels = partial(
            scratch_table, inputs.labels(spark, data, months, definition)
        )
        load_features = partial(
            inputs.gold_features,
            spark,
            data,
            months,
            [*GOLD_NUMERIC_COLUMNS, *CREDIT_CATEGORIES],
        )
        return cls(
            *run_concurrently(spark, [load_labels, load_features]),
            definition.mob,
            cutoff,
        )

    def _labels(self, earlier: bool) -> DataFrame:
        return self.labels.filter(
            training.is_decided_before(self.cutoff, self.mob) == earlier
        )

    def outcomes(self, earlier: bool, rows: DataFrame | None = None) -> DataFrame:
        """Return the feature rows, or ``rows`` derived from them, with ``good`` and ``bad`` loan counts.

        Counts training loans if ``earlier`` is true, and out-of-time loans otherwise.
        """
        return training.count_outcomes(
            self._labels(earlier), self.features if rows is None else rows, self.mob
        )

    def later_loans(self, scored_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return each out-of-time loan with ``columns`` from the scored feature row as of its decision date."""
        joined_df = training.join_labels_to_features(
            self._labels(False), scored_df, self.mob
        )
        return joined_df.select(
            "loan_id", "customer_id", "decision_date", "label", *columns
        )


def _materialize_scores(scored_df: DataFrame, *columns: str) -> DataFrame:
    return scratch_table(scored_df.select("customer_id", "snapshot_date", *columns))


def _save_model(
    model: LogisticModel, spark: SparkSession, job: str, output: str | None
) -> DataFrame:
    return save_table(
        model.to_table(spark).coalesce(1), resolve_output_path(spark, job, output)
    )


def default_model_coefficients(
    spark: SparkSession,
    data: DataInput,
    months: Months = REPORTING_MONTHS,
    definition: LabelDefinition = DEFAULT_LABEL,
    cutoff: date = TRAINING_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Fit and save a ridge logistic model of default on standardized numeric features, and return its coefficients."""
    train_df = _History.of(spark, data, months, definition, cutoff).outcomes(
        earlier=True
    )
    model = LogisticModel.fit(
        materialize(train_df.select("good", "bad", *GOLD_NUMERIC_COLUMNS)),
        GOLD_NUMERIC_COLUMNS,
    )
    model_df = _save_model(model, spark, "default_coefficients", output)
    return model_df.select("feature", "mean", "stddev", "coefficient")


def default_model_scores(
    spark: SparkSession,
    data: DataInput,
    months: Months = REPORTING_MONTHS,
    definition: LabelDefinition = DEFAULT_LABEL,
    cutoff: date = TRAINING_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Train on loans decided before ``cutoff`` and predict the probability of default for each out-of-time loan."""
    history = _History.of(spark, data, months, definition, cutoff)
    train_df = materialize(history.outcomes(earlier=True))
    feature_cols = [
        *GOLD_NUMERIC_COLUMNS,
        *get_indicator_names(train_df, CREDIT_CATEGORIES),
    ]
    model_df = _save_model(
        LogisticModel.fit(with_indicators(train_df, feature_cols), feature_cols),
        spark,
        "default_model",
        output,
    )

    scores_df = _materialize_scores(
        score_with_model(model_df, history.features), "score"
    )
    metrics = screening.compute_auc_ks(
        history.outcomes(earlier=False, rows=scores_df), ["score"]
    ).first()
    log.info(
        "Area under the ROC curve on %d scored loans: %s",
        metrics.good_rows + metrics.bad_rows,
        metrics.auc,
    )
    return history.later_loans(scores_df, ["score"])


def score_with_model(model_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Add a ``score`` column with the probability predicted by a saved logistic model."""
    model = LogisticModel.from_table(model_df)
    encoded_df = with_indicators(rows, [term.feature for term in model.terms])
    return encoded_df.select(*rows.columns, model.probability().alias("score"))


def early_warning_scores(
    spark: SparkSession,
    data: DataInput,
    months: Months = REPORTING_MONTHS,
    definition: LabelDefinition = DEFAULT_LABEL,
    seen_mob: int = 3,
    cutoff: date = TRAINING_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Predict the probability that a loan will be labelled bad from its payments up to month on book ``seen_mob``.

    The model is trained on cases dated before ``cutoff``. Scoring starts once all training labels are known.
    """
    cases_df = materialize(
        early_warning.build_early_warning_cases(
            inputs.silver_loans(spark, data, months), seen_mob, definition
        )
    )
    model = LogisticModel.fit(
        cases_df.filter(F.col("case_date") < cutoff),
        early_warning.FEATURES,
        penalty=0.0005,
    )
    test_df = cases_df.filter(
        F.col("case_date") >= F.add_months(F.lit(cutoff), definition.mob - seen_mob)
    )
    return score_with_model(
        _save_model(model, spark, "early_warning_model", output), test_df
    ).select("loan_id", "case_date", "label", "score")


def _build_and_save_scorecard(
    history: _History, settings: ScorecardSettings, path: str
) -> DataFrame:
    scorecard = Scorecard.build(
        materialize(history.outcomes(earlier=True)),
        GOLD_NUMERIC_COLUMNS,
        CREDIT_CATEGORIES,
        settings,
    )
    return save_table(scorecard.to_table(history.labels.sparkSession).coalesce(1), path)


def _load_or_build_scorecard(
    history: _History,
    settings: ScorecardSettings,
    scorecard_path: str | None,
    output: str | None,
) -> Scorecard:
    """Load the scorecard from ``scorecard_path`` if given, else from ``output``, building it there if missing."""
    spark = history.labels.sparkSession
    path = scorecard_path or resolve_output_path(spark, "scorecard", output)
    if scorecard_path or files.exists(spark, f"{path}/_SUCCESS"):
        return Scorecard.from_table(spark.read.parquet(path))
    return Scorecard.from_table(_build_and_save_scorecard(history, settings, path))


def scorecard_build(
    spark: SparkSession,
    data: DataInput,
    months: Months = REPORTING_MONTHS,
    definition: LabelDefinition = DEFAULT_LABEL,
    cutoff: date = TRAINING_CUTOFF,
    settings: ScorecardSettings = DEFAULT_SCORECARD_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Build and save a scorecard from loans decided before ``cutoff``, and return the points for each bin."""
    history = _History.of(spark, data, months, definition, cutoff)
    return _build_and_save_scorecard(
        history, settings, resolve_output_path(spark, "scorecard", output)
    )


def scorecard_cutoffs(
    spark: SparkSession,
    data: DataInput,
    months: Months = REPORTING_MONTHS,
    definition: LabelDefinition = DEFAULT_LABEL,
    cutoff: date = TRAINING_CUTOFF,
    settings: ScorecardSettings = DEFAULT_SCORECARD_SETTINGS,
    output: str | None = None,
    scorecard: str | None = None,
) -> DataFrame:
    """Validate a saved scorecard by score band on training and out-of-time loans, and evaluate each score cutoff."""
    history = _History.of(spark, data, months, definition, cutoff)
    scores_df = _materialize_scores(
        _load_or_build_scorecard(history, settings, scorecard, output).apply(
            history.features
        ),
        "score",
    )
    outcomes_by_period = {
        "training": history.outcomes(True, scores_df),
        "later": history.outcomes(False, scores_df),
    }
    return build_cutoff_table(
        union_tables(outcomes_by_period, "period"), "period", settings
    )


def scorecard_reasons(
    spark: SparkSession,
    data: DataInput,
    months: Months = REPORTING_MONTHS,
    definition: LabelDefinition = DEFAULT_LABEL,
    cutoff: date = TRAINING_CUTOFF,
    settings: ScorecardSettings = DEFAULT_SCORECARD_SETTINGS,
    output: str | None = None,
    scorecard: str | None = None,
) -> DataFrame:
    """Score each out-of-time loan with a saved scorecard and add its top three reason codes by points lost."""
    history = _History.of(spark, data, months, definition, cutoff)
    scored_df = _load_or_build_scorecard(history, settings, scorecard, output).apply(
        history.features
    )
    return history.later_loans(
        _materialize_scores(scored_df, "score", "reasons"), ["score", "reasons"]
    )


def clickstream_segments(
    spark: SparkSession, data: DataInput, count: int = 5, output: str | None = None
) -> DataFrame:
    """Cluster customers by clickstream behaviour, write the centroids and return the segment assignments."""
    profiles_df = segmentation.build_customer_profiles(
        inputs.source_rows(spark, data, CLICKSTREAM), CLICK_MEASURES
    )
    assignments_df, centroids_df = segmentation.segment(
        profiles_df, CLICK_MEASURES, count
    )
    save_table(
        centroids_df.coalesce(1), resolve_output_path(spark, "segment_centres", output)
    )
    return assignments_df


def clickstream_components(
    spark: SparkSession, data: DataInput, count: int = 5
) -> DataFrame:
    """Return the top principal components of the clickstream measures, several of which are nearly collinear."""
    return CompleteCases.of(
        inputs.source_rows(spark, data, CLICKSTREAM), CLICK_MEASURES
    ).principal_components(count)
