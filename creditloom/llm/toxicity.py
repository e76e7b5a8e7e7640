"""Toxicity scoring with weak supervision.

Lexicon and pattern voters (labelling functions) are applied to every training text, with the lexicons adapted
to labelled rows when available. A label model fitted on all the votes converts each text's votes into a soft
label. A logistic regression classifier is then trained on those labels, using votes and hashed words as features.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm import arrays, label_model
from creditloom.llm.corpus import (
    Scratch,
    sample_by_hash,
    map_texts,
    text_or_empty,
    valid_text,
)
from creditloom.llm.label_model import UNKNOWN, LabelModel
from creditloom.llm.toxicity_voters import (
    VoterEnsemble,
    Voter,
    TokenizedTexts,
    adapt_voters,
)

THRESHOLD = 0.5
WORD_BITS = 20

# Forward selection adds word features whose score statistic is significant after multiple testing correction.
_SELECTION_ROUNDS = 6
_WORDS_PER_ROUND = 32
_SIGNIFICANCE_THRESHOLD = 2 * np.log(2**WORD_BITS)
_L2_PENALTY = 0.1
_SLICE_BYTES = 2**19

# Maximum fraction of a sample's byte budget per document, so that a few long texts cannot dominate the sample.
_MAX_DOCUMENT_SHARE = 1 / 16


@dataclass(frozen=True)
class ToxicityModel:
    """The voter ensemble, the fitted label model, and the classifier's bias, vote weights and word bucket weights."""

    panel: VoterEnsemble
    labels: LabelModel
    bias: float
    vote_weights: np.ndarray
    buckets: np.ndarray
    bucket_weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text in a batch."""
        tokens = TokenizedTexts(texts)
        logits = self.bias + self.panel.votes(texts, tokens) @ self.vote_weights
        return _sigmoid(
            logits
            + _build_presence_matrix(
                _word_buckets(tokens), tokens.offsets, self.buckets
            )
            @ self.bucket_weights
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _word_buckets(tokens: TokenizedTexts) -> np.ndarray:
    return (tokens.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int32)


def _build_presence_matrix(
    word_buckets: np.ndarray, offsets: np.ndarray, selected_buckets: np.ndarray
) -> np.ndarray:
    """Build a boolean ``(text, bucket)`` matrix marking which of the selected hash buckets occur in each text."""
    bucket_to_column = np.zeros(2**WORD_BITS, np.uint8)
    bucket_to_column[selected_buckets] = np.arange(1, len(selected_buckets) + 1)
    match_indices = np.flatnonzero(bucket_to_column[word_buckets])
    presence = np.zeros((len(offsets) - 1, len(selected_buckets)), bool)
    presence[
        np.searchsorted(offsets, match_indices, "right") - 1,
        bucket_to_column[word_buckets[match_indices]] - 1,
    ] = True
    return presence


def _fit_logistic_regression(
    design_matrix: np.ndarray, targets: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression to soft targets using Newton's method, with a weak L2 penalty centred on ``prior``."""

    def loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + _L2_PENALTY / 2 * np.square(weights - prior).sum()

    weights = prior.copy()
    for _ in range(50):
        probs = _sigmoid(design_matrix @ weights)
        hessian = (
            design_matrix.T * (probs * (1 - probs))
        ) @ design_matrix + _L2_PENALTY * np.eye(len(prior))
        gradient = design_matrix.T @ (probs - targets) + _L2_PENALTY * (weights - prior)
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while np.abs(step).max() > 1e-4 and loss(weights - step) > current_loss:
            step /= 2
        weights -= step
        if np.abs(step).max() <= 1e-4:
            break
    return weights


def _fit_classifier(
    vote_matrix: np.ndarray,
    word_buckets: np.ndarray,
    offsets: np.ndarray,
    targets: np.ndarray,
    is_toxic_voter: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Fit the classifier with forward selection and return its bias, vote weights, word buckets and bucket weights."""
    text_ids = arrays.offsets_to_segment_ids(offsets)
    selected_buckets = np.empty(0, np.int64)
    for remaining_rounds in reversed(range(_SELECTION_ROUNDS + 1)):
        design_matrix = np.column_stack(
            [
                np.ones(len(targets)),
                vote_matrix,
                _build_presence_matrix(word_buckets, offsets, selected_buckets),
            ]
        )
        weights = _fit_logistic_regression(
            design_matrix,
            targets,
            np.concatenate(
                [
                    [-0.5],
                    np.where(is_toxic_voter, 1, -2),
                    np.zeros(len(selected_buckets)),
                ]
            ),
        )
        probs = _sigmoid(design_matrix @ weights)
        gradient = np.bincount(word_buckets, (probs - targets)[text_ids], 2**WORD_BITS)
        hessian_diag = np.bincount(
            word_buckets, (probs * (1 - probs))[text_ids], 2**WORD_BITS
        )
        statistic = gradient**2 / (hessian_diag + 1)
        statistic[selected_buckets] = 0
        significant = np.flatnonzero(statistic > _SIGNIFICANCE_THRESHOLD)
        if not remaining_rounds or not len(significant):
            break
        selected_buckets = np.append(
            selected_buckets,
            significant[
                np.argsort(-statistic[significant], kind="stable")[:_WORDS_PER_ROUND]
            ],
        )
    return (
        weights[0],
        weights[1 : 1 + len(is_toxic_voter)],
        selected_buckets,
        weights[1 + len(is_toxic_voter) :],
    )


def _select_within_budget(sizes: Sequence[int], budget: int) -> np.ndarray:
    """Return a mask of items selected greedily in order, skipping any that exceed the remaining budget."""
    selected = np.zeros(len(sizes), bool)
    for i, size in enumerate(sizes):
        if size <= budget:
            selected[i], budget = True, budget - size
    return selected


def _collect_sample(
    docs: DataFrame, candidates_df: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, pa.Table]:
    """Collect the texts and rows of a hash-based sample of ``candidates_df``, which must have ``draw`` and ``size``."""
    sampled_rows = sample_by_hash(
        candidates_df.filter(F.col("size") <= max_bytes * _MAX_DOCUMENT_SHARE), max_rows
    ).toArrow()
    sampled_rows = sampled_rows.filter(
        _select_within_budget(sampled_rows["size"].to_pylist(), max_bytes)
    )
    sample_keys_df = F.broadcast(
        docs.sparkSession.createDataFrame(sampled_rows.select(["draw"]))
    )
    texts = (
        docs.select(_sampling_hash(), valid_text())
        .join(sample_keys_df, "draw", "left_semi")
        .distinct()
        .toArrow()
    )
    sample = texts.join(sampled_rows, "draw", join_type="inner").sort_by("draw")
    return sample["text"].combine_chunks(), sample


def _sampling_hash() -> Column:
    return F.xxhash64("doc_id", text_or_empty()).alias("draw")


def train(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] | None = None,
    sample_rows: int = 10_000,
    sample_bytes: int = 2**24,
) -> ToxicityModel:
    """Train a toxicity model on the documents, with optional ``labels`` ``(doc_id, toxic)`` for a subset of them.

    The label model is fitted on vote counts from all rows. Unless ``voters`` is given, the lexicons are adapted to
    a sample of the labelled rows. The classifier is fitted on a sample of all rows. Each sample is limited to
    ``sample_rows`` distinct rows and ``sample_bytes`` of text, and excludes rows larger than a sixteenth of that.
    Null and conflicting labels are treated as unknown. With no training signal, the model falls back to a
    majority vote.
    """
    if labels is None:
        labels = docs.select("doc_id", F.lit(None).alias("toxic")).limit(0)
    label = (F.col("toxic").cast("int") != 0).cast("int")
    resolved_labels_df = labels.groupBy("doc_id").agg(
        F.when(F.min(label) == F.max(label), F.min(label)).alias("known")
    )
    input_df = docs.select(
        "doc_id",
        _sampling_hash(),
        F.octet_length(text_or_empty()).alias("size"),
        valid_text(),
    )

    with Scratch(docs.sparkSession) as scratch:
        if voters is None:
            labelled_rows = scratch.table(
                input_df.drop("text")
                .join(resolved_labels_df.dropna(), "doc_id")
                .drop("doc_id")
            )
            texts, labelled_rows = _collect_sample(
                docs, labelled_rows, sample_rows, sample_bytes
            )
            voters = adapt_voters(texts, labelled_rows["known"].to_numpy() == 1)
        ensemble = VoterEnsemble(voters)
        is_toxic_voter = np.array([voter.toxic for voter in voters])
        voter_bits = 1 << np.arange(len(voters))

        def compute_vote_bitmasks(batch: pa.Array) -> list:
            return [ensemble.votes(batch, TokenizedTexts(batch)) @ voter_bits]

        def unpack_votes_and_labels(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            return (table["votes"].to_numpy()[:, None] & voter_bits) > 0, table[
                "known"
            ].to_numpy()

        votes_df = map_texts(
            input_df, compute_vote_bitmasks, "votes long", slice_bytes=_SLICE_BYTES
        )
        votes_df = scratch.table(
            votes_df.join(resolved_labels_df, "doc_id", "left")
            .fillna(UNKNOWN, "known")
            .drop("doc_id")
        )
        pattern_counts = votes_df.groupBy("votes", "known").count().toArrow()
        pattern_counts = pattern_counts.sort_by(
            [("votes", "ascending"), ("known", "ascending")]
        )
        fitted_label_model = label_model.fit(
            *unpack_votes_and_labels(pattern_counts),
            pattern_counts["count"].to_numpy(),
            is_toxic_voter,
        )
        texts, sample = _collect_sample(docs, votes_df, sample_rows, sample_bytes)

    tokens, (vote_matrix, known_labels) = TokenizedTexts(
        texts
    ), unpack_votes_and_labels(sample)
    features = arrays.distinct_per_segment(_word_buckets(tokens), tokens.offsets)
    return ToxicityModel(
        ensemble,
        fitted_label_model,
        *_fit_classifier(
            vote_matrix,
            *features,
            fitted_label_model.posterior(vote_matrix, known_labels),
            is_toxic_voter,
        ),
    )


def _score_rows(df: DataFrame, model: ToxicityModel) -> DataFrame:
    return map_texts(
        df,
        lambda texts: [model.scores(texts)],
        "score double",
        slice_bytes=_SLICE_BYTES,
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the toxicity probability ``score``, and ``predicted`` (1 if ``score`` >= 0.5, else 0).

    Scores depend only on the text, which is never truncated. Null or empty text is scored like any other text with
    no toxic votes. Duplicate rows and rows with a null ID each get their own result. Extra columns are ignored.
    """
    scored_df = _score_rows(docs.select("doc_id", valid_text()), model)
    return scored_df.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that :func:`score` predicts to be non-toxic, preserving all input columns."""
    scored_df = _score_rows(
        docs.select(F.struct("*").alias("document"), valid_text()), model
    )
    return scored_df.filter(F.col("score") < THRESHOLD).select("document.*")
