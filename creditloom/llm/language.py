"""Language identification by multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, and every run of characters other than letters and marks becomes one space.
"""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm import arrays
from creditloom.llm.corpus import (
    Scratch,
    map_batches,
    map_texts,
    slice_text_batches,
    valid_text,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 18
NUM_BUCKETS = 2**BUCKET_BITS

# Caps the collected and broadcast model at 128 MB (eight bytes per weight).
MAX_WEIGHTS = 2**24

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_DENSE_LANGUAGES = 32


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order, their log priors, and a sparse matrix of n-gram log probabilities.

    ``floors`` holds each language's log probability for unobserved buckets. ``offsets``, ``buckets`` and
    ``gains`` form a CSR matrix with one row per language, storing how far each observed bucket exceeds that
    floor. Bucket indices are right-shifted by ``folded_bits``.
    """

    languages: list[str]
    log_priors: np.ndarray
    floors: np.ndarray
    offsets: np.ndarray
    buckets: np.ndarray
    gains: np.ndarray
    folded_bits: int


def _normalize_code_points(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized, space-padded code points, their offsets, and a mask of texts containing a letter."""
    code_points, offsets = arrays.code_points(
        pc.binary_join_element_wise(" ", texts, " ", "")
    )
    char_map = np.full(code_points.max() + 1, _SPACE, np.uint32)
    is_letter = np.zeros(len(char_map), bool)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            char_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    has_letter = np.logical_or.reduceat(is_letter[code_points], offsets[:-1])
    code_points = char_map[code_points]
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    return (
        code_points[keep_mask],
        arrays.lengths_to_offsets(
            np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
        ),
        has_letter,
    )


def count_ngrams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return n-gram counts as a CSR matrix ``(row offsets, buckets, counts)``, plus a mask of rows with a letter."""
    code_points, offsets, has_letter = _normalize_code_points(texts)
    row_bits = arrays.offsets_to_segment_ids(offsets).astype(np.uint32) << np.uint32(
        BUCKET_BITS
    )
    hashes = np.ones(len(code_points), np.uint32)
    keys = []
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        hashes = (hashes + np.roll(code_points, 1 - length)) * _HASH_MULTIPLIER
        keys.append(
            (row_bits | (hashes >> np.uint32(32 - BUCKET_BITS)))[
                arrays.valid_window_mask(offsets, length)
            ]
        )
    keys = np.sort(np.concatenate(keys))
    run_offsets = arrays.run_offsets(keys)
    keys = keys[run_offsets[:-1]]
    row_offsets = np.searchsorted(
        keys >> np.uint32(BUCKET_BITS), np.arange(len(offsets), dtype=np.uint32)
    )
    return (
        row_offsets,
        (keys & np.uint32(NUM_BUCKETS - 1)).astype(np.intp),
        np.diff(run_offsets),
        has_letter,
    )


def _count_ngrams_per_language(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    """Yield a partition's n-gram counts by language. The extra bucket ``NUM_BUCKETS`` holds the document count.

    The first ``_MAX_DENSE_LANGUAGES`` languages are pre-aggregated in dense arrays. Counts for any others are
    emitted per text and aggregated by Spark.
    """
    dense_counts = {}
    for batch in slice_text_batches(batches):
        offsets, buckets, counts, has_letter = count_ngrams(batch["text"])
        sparse_rows = []
        for row, language in compress(enumerate(batch["lang"].to_pylist()), has_letter):
            if (
                language not in dense_counts
                and len(dense_counts) < _MAX_DENSE_LANGUAGES
            ):
                dense_counts[language] = np.zeros(NUM_BUCKETS + 1, np.int64)
            if language in dense_counts:
                row_slice = slice(offsets[row], offsets[row + 1])
                np.add.at(dense_counts[language], buckets[row_slice], counts[row_slice])
                dense_counts[language][NUM_BUCKETS] += 1
            else:
                sparse_rows.append(row)
        if sparse_rows:
            indices = arrays.concat_ranges(
                offsets[sparse_rows], np.diff(offsets)[sparse_rows]
            )
            yield [
                batch["lang"].take(arrays.offsets_to_segment_ids(offsets)[indices]),
                buckets[indices],
                counts[indices],
            ]
            yield [
                batch["lang"].take(sparse_rows),
                np.full(len(sparse_rows), NUM_BUCKETS),
                np.ones(len(sparse_rows), np.int64),
            ]
    for language, counts in dense_counts.items():
        observed_buckets = np.flatnonzero(counts)
        yield [
            pa.repeat(language, len(observed_buckets)),
            observed_buckets,
            counts[observed_buckets],
        ]


def _observed_bucket_mask(buckets: np.ndarray) -> np.ndarray:
    """Return a mask of the buckets observed in any language.

    Unobserved buckets carry no evidence, and scoring them would favour the language with the least training text.
    """
    is_observed = np.zeros(NUM_BUCKETS, bool)
    is_observed[buckets] = True
    return is_observed


def train(
    examples: DataFrame, smoothing: float = 0.1, max_weights: int = MAX_WEIGHTS
) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and a letter in ``text``. Duplicate rows are all counted.

    Any number of languages is supported; each is collected as a single row of its observed buckets. If the
    total number of weights exceeds ``max_weights``, the bucket count is halved repeatedly until the model fits.
    """
    labelled = examples.select(F.col("lang").cast("string"), valid_text()).filter(
        F.col("lang").isNotNull()
    )
    partial_counts = map_batches(
        labelled, _count_ngrams_per_language, "lang string, bucket int, count long"
    )
    with Scratch(examples.sparkSession) as scratch:
        counts = scratch.table(
            partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
        )
        doc_counts = counts.filter(F.col("bucket") == NUM_BUCKETS).select(
            "lang", F.col("count").alias("documents")
        )
        ngrams, folded_bits = counts.filter(F.col("bucket") < NUM_BUCKETS), 0
        while folded_bits < BUCKET_BITS and ngrams.count() > max_weights:
            rebucketed = ngrams.groupBy(
                "lang", F.shiftright("bucket", 1).alias("bucket")
            ).agg(F.sum("count").alias("count"))
            ngrams, folded_bits = scratch.replace(ngrams, rebucketed), folded_bits + 1
        gain = F.log1p(F.col("count") / smoothing).cast("float").alias("gain")
        per_language = ngrams.groupBy("lang").agg(
            F.sum("count"), F.sort_array(F.collect_list(F.struct("bucket", gain)))
        )
        table = (
            per_language.toDF("lang", "grams", "weights")
            .join(doc_counts, "lang")
            .orderBy("lang")
            .toArrow()
        )

    weights = table["weights"].combine_chunks()
    doc_counts = table["documents"].to_numpy()
    buckets, gains = (
        weights.flatten().field(name).to_numpy() for name in ("bucket", "gain")
    )
    floors = np.log(
        smoothing
        / (table["grams"].to_numpy() + smoothing * _observed_bucket_mask(buckets).sum())
    )
    log_priors = np.log(doc_counts / doc_counts.sum())
    offsets = arrays.lengths_to_offsets(weights.value_lengths().to_numpy())
    return LanguageModel(
        table["lang"].to_pylist(),
        log_priors,
        floors,
        offsets,
        buckets,
        gains,
        folded_bits,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the most likely language ``lang_pred`` and its posterior probability ``score``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties are broken alphabetically. Long texts are not truncated. Every input row produces one
    output row, including duplicates and rows with a null id. Other columns are ignored.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        (model.buckets, model.gains, _observed_bucket_mask(model.buckets))
    )
    labels = np.array([*model.languages, UNDETERMINED], object)
    log_priors = model.log_priors
    floors = model.floors
    language_offsets = model.offsets.tolist()
    folded_bits = model.folded_bits

    def predict(texts: pa.Array) -> list:
        if not len(log_priors):
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        offsets, buckets, counts, has_letter = count_ngrams(texts)
        (model_buckets, gains, is_observed), dense_gains = (
            broadcast_weights.value,
            np.zeros(NUM_BUCKETS, np.float32),
        )
        buckets = buckets >> folded_bits
        counts = counts.astype(np.float64)
        scores = log_priors + np.outer(
            np.add.reduceat(is_observed[buckets] * counts, offsets[:-1]), floors
        )
        for language_index, (start, end) in enumerate(pairwise(language_offsets)):
            dense_gains[model_buckets[start:end]] = gains[start:end]
            scores[:, language_index] += np.add.reduceat(
                dense_gains[buckets] * counts, offsets[:-1]
            )
            dense_gains[model_buckets[start:end]] = 0
        posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        return [
            labels[np.where(has_letter, scores.argmax(axis=1), -1)],
            np.where(has_letter, posterior, 0.0),
        ]

    return map_texts(
        docs.select("doc_id", valid_text()), predict, "lang_pred string, score double"
    )
