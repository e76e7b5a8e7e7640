"""Points-based credit scorecard: monotonic binning, weight of evidence (WoE), logistic regression and scaling.

Spark computes the row counts for each feature's fine bins, and those few dozen counts are merged on
the driver. Feature selection, model fitting and scoring use the row-level data.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.functions.numeric import double_array
from creditloom.operators import screening
from creditloom.operators.correlation import CompleteCases
from creditloom.operators.logistic import LogisticModel
from creditloom.workspace import materialize, create_small_df

BASE = "base"
_SCORECARD_SCHEMA = (
    "feature string, bin int, above double, up_to double, category string, is_rest boolean, good_rows bigint, "
    "bad_rows bigint, woe double, information_value double, points int"
)


@dataclass(frozen=True)
class ScorecardSettings:
    """Scorecard configuration. By default, 600 points correspond to 50:1 odds, and every 20 points double the odds."""

    base_points: int = 600
    base_odds: float = 50.0
    points_to_double_odds: int = 20
    fine_bins: int = 20
    min_bin_share: float = 0.05
    min_information_value: float = 0.02
    max_correlation: float = 0.8
    max_features: int = 15

    @property
    def points_per_log_odds(self) -> float:
        return self.points_to_double_odds / math.log(2)

    def points_for(self, good_log_odds: float) -> float:
        """Convert the log odds of a good outcome to a score."""
        return self.base_points + self.points_per_log_odds * (
            good_log_odds - math.log(self.base_odds)
        )

    def bad_probability(self, score: Column) -> Column:
        """Convert a score to the probability of a bad outcome."""
        return 1 / (
            1
            + self.base_odds
            * F.exp((score - self.base_points) / self.points_per_log_odds)
        )


@dataclass(frozen=True)
class Bin:
    """A numeric bin with an upper bound, or a single category.

    A bin with neither is the highest numeric bin or the catch-all bin.
    """

    good: int
    bad: int
    up_to: float | None = None
    category: str | None = None
    woe: float = 0.0
    points: int = 0

    @property
    def rows(self) -> int:
        return self.good + self.bad

    def joined(self, next_bin: "Bin") -> "Bin":
        """Merge this bin with the next higher bin."""
        return Bin(self.good + next_bin.good, self.bad + next_bin.bad, next_bin.up_to)


@dataclass(frozen=True)
class Characteristic:
    """A binned feature. The last bin is a catch-all for missing numeric values, or rare and unseen categories."""

    name: str
    bins: tuple[Bin, ...]
    information_value: float

    @classmethod
    def weighed(
        cls, name: str, bins: Sequence[Bin], min_rows: float
    ) -> "Characteristic":
        """Build a characteristic by computing each bin's WoE. Bins with fewer than ``min_rows`` rows get a WoE of 0."""
        total_good = sum(bin_.good for bin_ in bins)
        total_bad = sum(bin_.bad for bin_ in bins)
        woe_bins, information_value = [], 0.0
        for bin_ in bins:
            good_share = (bin_.good + screening.SMOOTHING) / total_good
            bad_share = (bin_.bad + screening.SMOOTHING) / total_bad
            woe = math.log(good_share / bad_share) if bin_.rows >= min_rows else 0.0
            woe_bins.append(replace(bin_, woe=woe))
            information_value += (good_share - bad_share) * woe
        return cls(name, tuple(woe_bins), information_value)

    def look_up(self, bin_values: Sequence[float]) -> Column:
        """Return an expression that maps each row to the entry of ``bin_values`` for its bin."""
        *regular_bins, _ = self.bins
        if regular_bins[0].category is not None:
            index = (
                F.array_position(
                    F.lit([bin_.category for bin_ in regular_bins]), F.col(self.name)
                ).cast("int")
                - 1
            )
            bin_index = F.when(index >= 0, index)
        else:
            value = F.col(self.name)
            upper_bounds = double_array(bin_.up_to for bin_ in regular_bins[:-1])
            bin_index = F.when(
                value.isNotNull(),
                F.array_size(F.filter(upper_bounds, lambda bound: bound < value)),
            )
        return double_array(bin_values)[F.coalesce(bin_index, F.lit(len(regular_bins)))]


def merge_to_monotonic_bins(
    fine_bins: Sequence[Bin], increasing: bool, min_rows: float
) -> list[Bin]:
    """Merge adjacent bins until each has at least ``min_rows`` rows and the bad rate is strictly monotonic."""

    def is_monotonic(lower: Bin, higher: Bin) -> bool:
        delta = higher.bad * lower.rows - lower.bad * higher.rows
        return delta > 0 if increasing else delta < 0

    merged: list[Bin] = []
    for position, bin_ in enumerate(fine_bins, start=1):
        # The last bin has no successor, so it is merged with the previous bin if it is too small.
        required_rows = min_rows if position == len(fine_bins) else 0
        while merged and (
            merged[-1].rows < min_rows
            or bin_.rows < required_rows
            or not is_monotonic(merged[-1], bin_)
        ):
            bin_ = merged.pop().joined(bin_)
        merged.append(bin_)
    return [*merged[:-1], replace(merged[-1], up_to=None)]


def _build_numeric_candidates(
    df: DataFrame, features: Sequence[str], min_rows: float, num_bins: int
) -> list[Characteristic]:
    candidates = []
    bin_counts = sorted(
        screening.compute_quantile_bins(df, features, num_bins).collect()
    )
    for name, feature_rows in groupby(bin_counts, key=lambda row: row.feature):
        bins = {
            row.bin: Bin(row.good_rows, row.bad_rows, row.upper_value)
            for row in feature_rows
        }
        null_bin = bins.pop(num_bins, Bin(0, 0))
        if fine_bins := list(bins.values()):
            binnings = [
                [*merge_to_monotonic_bins(fine_bins, increasing, min_rows), null_bin]
                for increasing in (True, False)
            ]
            characteristics = (
                Characteristic.weighed(name, binning, min_rows) for binning in binnings
            )
            candidates.append(
                max(characteristics, key=lambda char: char.information_value)
            )
    return candidates


def _build_categorical_candidates(
    df: DataFrame, features: Sequence[str], min_rows: float, totals: Bin
) -> list[Characteristic]:
    counts_df = screening.count_outcomes_by_value(df, features, "string").filter(
        "value IS NOT NULL"
    )
    # Safe to collect: each frequent category covers a minimum share of the rows, which bounds their number.
    frequent_categories = sorted(
        counts_df.filter(F.col("good") + F.col("bad") >= min_rows).collect()
    )
    candidates = []
    for name, feature_rows in groupby(
        frequent_categories, key=lambda row: row.column_name
    ):
        bins = [Bin(row.good, row.bad, category=row.value) for row in feature_rows]
        other_bin = Bin(
            totals.good - sum(bin_.good for bin_ in bins),
            totals.bad - sum(bin_.bad for bin_ in bins),
        )
        candidates.append(Characteristic.weighed(name, [*bins, other_bin], min_rows))
    return candidates


def _select_features(
    woe_df: DataFrame, candidates: Sequence[Characteristic], settings: ScorecardSettings
) -> list[str]:
    """Select features by descending information value, skipping any highly correlated with one already selected.

    Correlations are computed over the feature rows, not weighted by loan count.
    """
    cases = CompleteCases.of(woe_df, [candidate.name for candidate in candidates])
    selected: list[int] = []
    for candidate in sorted(
        candidates, key=lambda candidate: (-candidate.information_value, candidate.name)
    ):
        if candidate.name in cases.varying and len(selected) < settings.max_features:
            index = cases.varying.index(candidate.name)
            if all(
                abs(cases.matrix[index, other]) <= settings.max_correlation
                for other in selected
            ):
                selected.append(index)
    return [cases.varying[index] for index in selected]


@dataclass(frozen=True)
class Scorecard:
    """An additive scorecard: base points plus the points of each characteristic's bin. Higher means lower risk."""

    base_points: int
    characteristics: tuple[Characteristic, ...]

    @classmethod
    def build(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        settings: ScorecardSettings,
    ) -> "Scorecard":
        """Fit a scorecard on rows with a ``label`` or ``good`` and ``bad`` loan counts. Scans ``df`` several times."""
        df = screening.to_outcome_counts(df)
        totals = Bin(
            *(total or 0 for total in df.select(F.sum("good"), F.sum("bad")).first())
        )
        intercept_only = cls(
            round(
                settings.points_for(math.log((totals.good + 0.5) / (totals.bad + 0.5)))
            ),
            (),
        )
        if not (totals.good and totals.bad):
            return intercept_only
        min_rows = settings.min_bin_share * totals.rows
        binned = (
            _build_numeric_candidates(df, numeric_cols, min_rows, settings.fine_bins)
            if numeric_cols
            else []
        )
        binned += (
            _build_categorical_candidates(df, categorical_cols, min_rows, totals)
            if categorical_cols
            else []
        )
        candidates = {
            char.name: char
            for char in binned
            if char.information_value >= settings.min_information_value
        }
        if not candidates:
            return intercept_only

        woe_cols = (
            char.look_up([bin_.woe for bin_ in char.bins]).alias(name)
            for name, char in candidates.items()
        )
        woe_df = materialize(df.select("good", "bad", *woe_cols))
        model = LogisticModel.fit(
            woe_df, _select_features(woe_df, list(candidates.values()), settings)
        )
        # A lower-risk bin must never score fewer points, so drop features with a wrong-sign coefficient and refit.
        while len(
            valid_features := [
                term.feature for term in model.terms if term.coefficient < 0
            ]
        ) < len(model.terms):
            model = LogisticModel.fit(woe_df, valid_features)

        base_log_odds = -model.intercept
        characteristics = []
        for term in model.terms:
            slope, char = -term.coefficient / term.stddev, candidates[term.feature]
            base_log_odds -= slope * term.mean
            bins = (
                replace(
                    bin_, points=round(settings.points_per_log_odds * slope * bin_.woe)
                )
                for bin_ in char.bins
            )
            characteristics.append(replace(char, bins=tuple(bins)))
        return cls(round(settings.points_for(base_log_odds)), tuple(characteristics))

    def apply(self, df: DataFrame, max_reasons: int = 3) -> DataFrame:
        """Add ``score`` and ``reasons`` (reason codes): the features scoring furthest below their maximum points."""
        feature_names = F.lit([char.name for char in self.characteristics]).cast(
            "array<string>"
        )
        bin_points = F.array(
            *(
                char.look_up([bin_.points for bin_ in char.bins])
                for char in self.characteristics
            )
        )
        max_points = double_array(
            max(bin_.points for bin_ in char.bins) for char in self.characteristics
        )
        gaps = F.transform(
            "_points",
            lambda points, i: F.struct(
                (points - max_points[i]).alias("gap"), feature_names[i].alias("name")
            ),
        )
        shortfalls = F.array_sort(F.filter(gaps, lambda x: x["gap"] < 0))
        score = F.aggregate("_points", F.lit(self.base_points), lambda acc, x: acc + x)
        return (
            df.withColumn("_points", bin_points.cast("array<int>"))
            .withColumns(
                {"score": score, "reasons": F.slice(shortfalls, 1, max_reasons)["name"]}
            )
            .drop("_points")
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the scorecard to a DataFrame with one row per bin and one for the base points.

        A numeric bin covers the range from ``above`` (exclusive) to ``up_to`` (inclusive).
        """
        rows = [
            (BASE, 0, None, None, None, False, None, None, None, None, self.base_points)
        ]
        for char in self.characteristics:
            for index, bin_ in enumerate(char.bins):
                lower_bound = char.bins[index - 1].up_to if index else None
                is_catch_all = index == len(char.bins) - 1
                metrics = (
                    bin_.good,
                    bin_.bad,
                    bin_.woe,
                    char.information_value,
                    bin_.points,
                )
                rows.append(
                    (
                        char.name,
                        index,
                        lower_bound,
                        bin_.up_to,
                        bin_.category,
                        is_catch_all,
                        *metrics,
                    )
                )
        return create_small_df(spark, rows, _SCORECARD_SCHEMA)

    @classmethod
    def from_table(cls, scorecard_df: DataFrame) -> "Scorecard":
        """Deserialize a scorecard from the output of :meth:`to_table`."""
        sorted_rows = sorted(
            scorecard_df.collect(), key=lambda row: (row.feature, row.bin)
        )
        rows_by_feature = {
            name: list(rows)
            for name, rows in groupby(sorted_rows, key=lambda row: row.feature)
        }
        (base_row,) = rows_by_feature.pop(BASE)
        characteristics = tuple(
            Characteristic(
                name,
                tuple(
                    Bin(
                        row.good_rows,
                        row.bad_rows,
                        row.up_to,
                        row.category,
                        row.woe,
                        row.points,
                    )
                    for row in rows
                ),
                rows[0].information_value,
            )
            for name, rows in rows_by_feature.items()
        )
        return cls(base_row.points, characteristics)


def build_cutoff_table(
    scored_df: DataFrame, group_col: str, settings: ScorecardSettings
) -> DataFrame:
    """Compute observed and expected bad rates per group and score band, and the effect of a cutoff at each band.

    The band width is ``points_to_double_odds``. A cutoff approves its own band and all higher bands.
    """
    band_width = settings.points_to_double_odds
    band = (
        (F.floor(F.col("score") / band_width) * band_width)
        .cast("int")
        .alias("min_score")
    )
    loan_count = F.col("good") + F.col("bad")
    bands_df = (
        screening.to_outcome_counts(scored_df)
        .groupBy(group_col, band)
        .agg(
            F.sum(loan_count).alias("row_count"),
            F.sum("bad").alias("bad_rows"),
            (F.sum("bad") / F.sum(loan_count)).alias("bad_rate"),
            (
                F.sum(loan_count * settings.bad_probability(F.col("score")))
                / F.sum(loan_count)
            ).alias("expected_bad_rate"),
        )
    )
    window = Window.partitionBy(group_col)
    approved, approved_bad = (
        F.sum(name).over(window.orderBy(F.desc("min_score")))
        for name in ("row_count", "bad_rows")
    )
    return bands_df.withColumns(
        {
            "approval_rate": approved / F.sum("row_count").over(window),
            "approved_bad_rate": approved_bad / approved,
        }
    )
