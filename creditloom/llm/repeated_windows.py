"""Exact substring deduplication using a suffix sort truncated at the threshold length.

A byte is removed if it lies in a window of ``length`` bytes that also occurs at another position.
Suffixes are sorted by most-significant-digit radix passes over only their first ``length`` bytes, so
the groups that still have several members at the end are exactly the duplicate windows.

The leading digit is the partition key. It is the window's anchor (minimizer), the minimum hash of its
shorter substrings. Equal windows have equal anchors, and adjacent windows usually share one, so a chunk
of consecutive windows is shuffled as a single row. Suffixes with a unique anchor are filtered out before
any text is shuffled, and identical chunks are sorted only once. A skewed anchor with too many distinct
chunks, as at the edge of boilerplate, is split using a longer anchor, and ultimately the whole window.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm import arrays
from creditloom.llm.corpus import (
    ROW_KEY_COLUMNS,
    Scratch,
    select_keyed_texts,
    materialize_table,
    map_batches,
    row_key,
    text_or_empty,
    slice_text_batches,
)

# Skew threshold bounds. A bucket is split if its chunk count exceeds the per-partition average, clamped to this range.
MIN_CROWD = 500
MAX_CROWD = 5_000

# Each split divides the number of candidate anchor positions in a window by this factor.
_NARROWING = 12
_MAX_CHUNK_SIZE = 4096

# Caps the broadcast size. Chunks beyond this limit have too few copies to fill a task.
_HOT_CHUNKS_PER_PARTITION = 4


def stretches(
    data: np.ndarray, offsets: np.ndarray, length: int, positions: int
) -> tuple[np.ndarray, ...]:
    """Group consecutive windows that share an anchor into chunks, given ``positions`` candidate anchors per window.

    Returns each chunk's start position, window count and anchor, and whether the anchor recurs within the chunk.
    """
    hashes = arrays.rolling_hashes(data, length - positions + 1)
    starts = np.flatnonzero(arrays.valid_window_mask(offsets, length))
    anchor_idx = arrays.sliding_argmin(hashes, positions)[starts]
    anchors = hashes[anchor_idx]
    is_run_start = arrays.run_start_mask(anchors)
    is_run_start[1:] |= np.diff(starts) > 1
    is_run_start[
        np.searchsorted(starts, offsets[offsets <= starts[-1]]) if len(starts) else []
    ] = True
    runs = np.flatnonzero(is_run_start)
    counts = np.diff(runs, append=len(starts))
    n_chunks = (counts - 1) // _MAX_CHUNK_SIZE + 1
    runs = np.repeat(runs, n_chunks) + _MAX_CHUNK_SIZE * arrays.concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    counts = np.diff(runs, append=len(starts))
    return (
        starts[runs],
        counts,
        anchors[runs].view(np.int64),
        anchor_idx[runs] != anchor_idx[runs + counts - 1],
    )


def find_repeated_suffixes(
    data: np.ndarray, starts: np.ndarray, groups: np.ndarray, length: int
) -> np.ndarray:
    """Return the indexes of suffixes whose first ``length`` bytes match another suffix in the same group.

    Group ids must be in ascending order. Each pass reads the next eight bytes as a radix digit, sorts the
    groups whose members differ on that digit, and drops singleton groups.
    """
    digits = arrays.sliding_uint64(data, ">")
    active = np.arange(len(starts))
    for depth in range(0, length, 8):
        if not len(active):
            break
        digit = digits[starts + depth].astype(np.uint64) >> np.uint64(
            8 * max(depth + 8 - length, 0)
        )
        mismatch = (digit[1:] != digit[:-1]) & (groups[1:] == groups[:-1])
        if depth and not mismatch.any():
            continue
        needs_split = np.zeros(groups[-1] + 1, bool)
        needs_split[groups[1:][mismatch]] = True
        to_sort = np.flatnonzero(needs_split[groups])
        order = to_sort[np.lexsort((digit[to_sort], groups[to_sort]))]
        active[to_sort], starts[to_sort], digit[to_sort] = (
            active[order],
            starts[order],
            digit[order],
        )
        is_group_start = arrays.run_start_mask(groups, digit)
        has_match = ~(is_group_start & np.roll(is_group_start, -1))
        active = active[has_match]
        starts = starts[has_match]
        groups = np.cumsum(is_group_start)[has_match]
    return active


def _split_into_chunks(rows: DataFrame, length: int, positions: int) -> DataFrame:
    """Return one row per chunk of ``text``, passing other columns through. ``start`` and ``size`` are in bytes."""
    passthrough_schema = rows.drop("text").schema

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_text_batches(batches):
            data, offsets = arrays.flatten_bytes(batch["text"])
            starts, counts, anchors, recurs = stretches(
                data, offsets, length, positions
            )
            row_idx = np.searchsorted(offsets, starts, "right") - 1
            passthrough_cols = [
                batch[name].take(row_idx) for name in passthrough_schema.names
            ]
            yield [
                *passthrough_cols,
                starts - offsets[row_idx],
                counts + length - 1,
                anchors,
                recurs,
            ]

    chunk_schema = "start int, size int, anchor long, recurs boolean"
    return map_batches(
        rows, chunk_batches, ", ".join([passthrough_schema.toDDL(), chunk_schema])
    )


def _find_bucket_repeats(unique_chunks: DataFrame, length: int) -> DataFrame:
    """Return the byte ranges ``(digest, first, last)`` covered by duplicate windows within each anchor bucket."""

    def find_ranges(batch: pa.RecordBatch, bucket_offsets: np.ndarray) -> list:
        data, offsets = arrays.flatten_bytes(batch["text"])
        counts = np.diff(offsets) - length + 1
        has_copy = batch["copies"].to_numpy() > 1
        starts = arrays.concat_ranges(offsets[:-1], counts)
        is_repeated = np.repeat(has_copy, counts)
        # Skip sorting buckets where every chunk has a copy, since all their windows are already known duplicates.
        bucket_ids = arrays.offsets_to_segment_ids(bucket_offsets)
        to_check = np.flatnonzero(
            np.repeat(
                ~np.logical_and.reduceat(has_copy, bucket_offsets[:-1])[bucket_ids],
                counts,
            )
        )
        groups = np.repeat(bucket_ids, counts)[to_check]
        is_repeated[
            to_check[find_repeated_suffixes(data, starts[to_check], groups, length)]
        ] = True

        starts = starts[is_repeated]
        row_idx = np.repeat(np.arange(len(counts)), counts)[is_repeated]
        runs = arrays.run_offsets(starts - np.arange(len(starts)), row_idx)
        row_idx = row_idx[runs[:-1]]
        first = starts[runs[:-1]]
        last = starts[runs[1:] - 1]
        return [
            batch["digest"].take(row_idx),
            first - offsets[row_idx],
            last - offsets[row_idx] + length,
        ]

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        for batch, offsets in arrays.align_batches_to_groups(batches, "anchor"):
            bucket_sizes = np.add.reduceat(
                arrays.byte_lengths(batch["text"]), offsets[:-1]
            )
            for first, last in arrays.chunk_ranges(bucket_sizes, arrays.SLICE_BYTES):
                bounds = offsets[first : last + 1]
                yield find_ranges(
                    batch.slice(bounds[0], bounds[-1] - bounds[0]), bounds - bounds[0]
                )

    buckets = unique_chunks.repartition("anchor").sortWithinPartitions("anchor")
    return map_batches(buckets, process_batches, "digest binary, first int, last int")


def _text_digest() -> Column:
    return F.unhex(F.substring(F.sha2("text", 256), 1, 32)).alias("digest")


def _piece(size: Column) -> Column:
    return F.substring("text", F.col("start") + 1, size).alias("text")


def _find_covered_ranges(
    pieces: DataFrame,
    key_cols: list[str],
    length: int,
    positions: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the byte ranges ``(first, last)`` covered by duplicate windows in each text identified by ``key_cols``.

    ``pieces`` has one row per chunk, with ``key_cols``, ``start``, ``anchor``, ``text`` and ``copies``.
    """
    pieces = scratch.table(pieces.withColumn("digest", _text_digest()))
    unique_chunks = scratch.table(
        pieces.groupBy("anchor", "digest", "text").agg(F.sum("copies").alias("copies"))
    )
    n_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = min(
        max(unique_chunks.count() // n_partitions, MIN_CROWD), MAX_CROWD
    )
    skewed_anchors = scratch.table(
        unique_chunks.groupBy("anchor")
        .count()
        .filter(F.col("count") > skew_threshold)
        .select("anchor")
    )

    if positions == 1 or skewed_anchors.isEmpty():
        ranges = _find_bucket_repeats(unique_chunks, length)
    else:
        next_positions = max(positions // _NARROWING, 1)
        parents = unique_chunks.join(skewed_anchors, "anchor", "left_semi")
        parents = parents.select(
            F.col("digest").alias("parent"),
            "copies",
            "text",
            F.col("text").alias("whole"),
        )
        subchunks = _split_into_chunks(
            parents, length, next_positions
        ).withColumnRenamed("whole", "text")
        subchunks = subchunks.select(
            "parent", "copies", "start", "anchor", _piece(F.col("size"))
        )
        ranges = _find_bucket_repeats(
            unique_chunks.join(skewed_anchors, "anchor", "left_anti"), length
        )
        ranges = ranges.union(
            _find_covered_ranges(subchunks, ["parent"], length, next_positions, scratch)
        )

    # Merge before joining, so each chunk has few ranges no matter how finely it was split.
    ranges = (
        _merged(ranges, ["digest"])
        .select("digest", F.inline("spans"))
        .toDF("digest", "first", "last")
    )
    ranges = scratch.table(ranges)
    positions = pieces.select(*key_cols, "start", "digest")
    # Broadcast the ranges of hot chunks to avoid skew: a shuffle join would send all their occurrences to one task.
    frequent = (
        unique_chunks.filter(F.col("copies") > skew_threshold)
        .orderBy(F.desc("copies"), "digest")
        .select("digest")
    )
    hot_keys = F.broadcast(
        scratch.table(frequent.limit(_HOT_CHUNKS_PER_PARTITION * n_partitions))
    )
    joined = positions.join(hot_keys, "digest", "left_anti").join(ranges, "digest")
    joined = joined.union(
        positions.join(
            F.broadcast(ranges.join(hot_keys, "digest", "left_semi")), "digest"
        )
    )
    return joined.select(
        *key_cols,
        *((F.col("start") + F.col(bound)).alias(bound) for bound in ("first", "last")),
    )


def _merged(ranges: DataFrame, key_cols: list[str]) -> DataFrame:
    """Merge each key's overlapping or adjacent ranges into sorted ``spans``."""
    grouped = ranges.groupBy(*key_cols).agg(
        F.collect_set(F.struct("first", "last")).alias("both")
    )
    bounds = grouped.select(
        *key_cols,
        F.sort_array("both.first").alias("starts"),
        F.sort_array("both.last").alias("ends"),
    )
    # With starts and ends sorted separately, there is a gap wherever an end comes before the next start.
    starts = F.filter(
        "starts", lambda start, i: (i == 0) | (F.get("ends", i - 1) < start)
    )
    ends = F.filter(
        "ends", lambda end, i: F.coalesce(end < F.get("starts", i + 1), F.lit(True))
    )
    return bounds.select(
        *key_cols, F.arrays_zip(starts.alias("start"), ends.alias("end")).alias("spans")
    )


def _find_repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    positions = max(3 * length // 5, 1)
    texts = select_keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    with Scratch(docs.sparkSession) as scratch:
        chunks = scratch.table(_split_into_chunks(texts, length, positions))
        anchor_counts = chunks.groupBy("anchor").agg(
            F.sum(1 + F.col("recurs").cast("int")).alias("suffixes")
        )
        shared_anchors = scratch.table(
            anchor_counts.filter("suffixes > 1").select("anchor")
        )
        chunks = chunks.join(shared_anchors.hint("shuffle_hash"), "anchor", "left_semi")
        candidates = scratch.table(
            chunks.groupBy(*ROW_KEY_COLUMNS).agg(
                F.collect_set(F.struct("start", "size", "anchor")).alias("runs")
            )
        )
        pieces = texts.join(candidates.hint("shuffle_hash"), ROW_KEY_COLUMNS).select(
            *ROW_KEY_COLUMNS, "text", F.inline("runs")
        )
        pieces = pieces.select(
            *ROW_KEY_COLUMNS,
            "start",
            "anchor",
            _piece(F.col("size")),
            F.lit(1).alias("copies"),
        )
        return materialize_table(
            _merged(
                _find_covered_ranges(
                    pieces, ROW_KEY_COLUMNS, length, positions, scratch
                ),
                ROW_KEY_COLUMNS,
            )
        )


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every substring of at least ``length`` bytes that occurs more than once in the corpus.

    Returns ``doc_id``, ``n_bytes``, the removed ``spans`` as byte ranges ``(start, end)``, and the ``kept`` bytes.

    All occurrences are removed, including the first, and duplicates are detected on the original input.
    Matching windows may overlap or lie in the same text, but never cross a text boundary. Duplicate rows
    count as copies of each other. A span boundary may split a multi-byte character, so ``kept`` is binary.
    Null text is treated as empty, and text shorter than ``length`` is unchanged. Null or duplicate ids do
    not affect the result, and other columns are ignored.
    """
    if length < 1:
        raise ValueError("The length must be positive")
    rows = docs.select(
        "doc_id", *row_key(), text_or_empty().cast("binary").alias("data")
    )
    rows = rows.join(
        _find_repeated_spans(docs, length).hint("shuffle_hash"), ROW_KEY_COLUMNS, "left"
    )
    rows = rows.select("doc_id", "data", F.coalesce("spans", F.array()).alias("spans"))
    kept_segments = F.zip_with(
        F.concat(F.array(F.lit(0)), "spans.end"),
        F.concat("spans.start", F.array(F.length("data"))),
        lambda start, end: F.substring("data", start + 1, end - start).cast("string"),
    )
    kept_bytes = F.array_join(kept_segments, "").cast("binary")
    return rows.select(
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        "spans",
        kept_bytes.alias("kept"),
    )
