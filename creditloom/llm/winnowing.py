"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every k-gram of ``gram_size`` code points is hashed, and the minimum of each window of ``window_size``
consecutive hashes is selected, taking the rightmost on ties. Two texts with a common substring of
``gram_size + window_size - 1`` code points therefore share a selected hash, and the recorded positions locate
the match. Matches shorter than ``gram_size`` are never reported. A text shorter than one window uses its
minimum hash, a text shorter than one k-gram is treated as a single k-gram, and an empty or null text has an
empty fingerprint.

A fingerprint is a binary value of :data:`ENTRY_DTYPE` entries, ordered by position.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.llm import arrays
from creditloom.llm.corpus import map_batches, map_texts, slice_text_batches, valid_text

KGRAM_SIZE = 16
WINDOW_SIZE = 33

ENTRY_DTYPE = np.dtype([("hash", "<i8"), ("position", "<u4")])


def winnow(
    texts: pa.Array, gram_size: int, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected fingerprint entries for a batch of texts, and the offsets of each text's entries."""
    code_points, offsets = arrays.code_points(texts)
    hashes, offsets = arrays.shingle_hashes(
        code_points + np.uint32(1), offsets, gram_size
    )
    selected = arrays.sliding_argmin(hashes, window_size)[
        arrays.valid_window_mask(offsets, window_size)
    ]
    selected = selected[arrays.run_start_mask(selected)]

    lengths = np.diff(offsets)
    short_rows = np.flatnonzero((lengths > 0) & (lengths < window_size))
    if len(short_rows):
        spans = zip(offsets[short_rows], lengths[short_rows], strict=True)
        min_indices = [
            start + arrays.sliding_argmin(hashes[start : start + count], count)[0]
            for start, count in spans
        ]
        selected = np.sort(np.concatenate([selected, min_indices]))

    entry_offsets = np.searchsorted(selected, offsets)
    entries = np.empty(len(selected), ENTRY_DTYPE)
    entries["hash"] = hashes[selected].view(np.int64)
    entries["position"] = (
        selected - offsets[arrays.offsets_to_segment_ids(entry_offsets)]
    )
    return entries, entry_offsets


def _to_hash_sets(entries: np.ndarray, offsets: np.ndarray) -> list[set[int]]:
    hashes = entries["hash"].tolist()
    return [set(hashes[start:end]) for start, end in pairwise(offsets.tolist())]


def _jaccard(left: set[int], right: set[int]) -> float:
    overlap = len(left & right)
    return overlap / (len(left) + len(right) - overlap) if left or right else 1.0


def compute_fingerprints(
    docs: DataFrame, gram_size: int = KGRAM_SIZE, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each row. Identical texts get identical fingerprints in any batch.

    Long texts are not truncated. Duplicate rows and rows with a null ID each get a result; other columns are ignored.
    """
    return compare_fingerprints(
        docs.select("doc_id", "text"), [], gram_size, window_size
    )


def build_fingerprint_index(
    docs: DataFrame, gram_size: int = KGRAM_SIZE, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Return one ``(doc_id, hash, position)`` row per entry. Join on ``hash`` to locate shared passages."""

    def generate_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_text_batches(batches):
            entries, offsets = winnow(batch["text"], gram_size, window_size)
            yield [
                batch["doc_id"].take(arrays.offsets_to_segment_ids(offsets)),
                entries["hash"],
                entries["position"],
            ]

    return map_batches(
        docs.select("doc_id", valid_text()),
        generate_entries,
        "doc_id long, hash long, position long",
    )


def compare_fingerprints(
    df: DataFrame,
    other_columns: Sequence[str],
    gram_size: int = KGRAM_SIZE,
    window_size: int = WINDOW_SIZE,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Fingerprint each row's ``text`` and ``other_columns``, and compute their similarity.

    Returns the ``keep`` columns, ``fingerprint``, and for each other column ``<name>_fingerprint`` and
    ``<name>_likeness``: the Jaccard similarity of its hashes to those of ``text``, or 1 if both are empty.
    """
    if gram_size < 1 or window_size < 1:
        raise ValueError("gram and window must be positive")

    def kernel(texts: pa.Array, *other_texts: pa.Array) -> list:
        fingerprints = winnow(texts, gram_size, window_size)
        columns = [arrays.to_binary_array(*fingerprints)]
        hash_sets = _to_hash_sets(*fingerprints) if other_texts else []
        for other in other_texts:
            other_fingerprints = winnow(other, gram_size, window_size)
            columns += [
                arrays.to_binary_array(*other_fingerprints),
                list(map(_jaccard, hash_sets, _to_hash_sets(*other_fingerprints))),
            ]
        return columns

    inputs = ["text", *other_columns]
    extra_schema = "".join(
        f", {name}_fingerprint binary, {name}_likeness double" for name in other_columns
    )
    return map_texts(
        df.select(*keep, *map(valid_text, inputs)),
        kernel,
        f"fingerprint binary{extra_schema}",
        inputs=inputs,
    )
