"""Exact Jaccard similarity self-join on word shingles using universe partitioning (Deng, Li, Wen and Feng, 2015).

Similar sets differ in at most ``H`` shingles, a bound derived from their sizes. Sets are grouped into
size bands, and each band hashes shingles into more than ``H`` segments. To find candidates, a set allocates
a probe budget of ``H + 1`` units across its segments: one unit finds sets with an identical subset in that
segment, and two also find those one deletion away. By the pigeonhole principle, no allocation misses a match,
so units are allocated to the shortest posting lists, which avoids boilerplate and empty segments.

A first pass indexes only the subsets. A set with ``H + 1`` subsets that no other set shares has a zero-cost
allocation and cannot match, so deletion neighbourhoods are built only for the remaining sets.

Text is split into words on ASCII whitespace, with A to Z lowercased. A text's set contains its distinct shingles,
or its whole word sequence if that is shorter than one shingle. Shingles are compared by 64-bit hash.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm import arrays, verification
from creditloom.llm.corpus import (
    ROW_KEY_COLUMNS,
    Scratch,
    wrap_documents,
    select_keyed_texts,
    materialize_table,
    map_batches,
    map_texts,
    row_key,
)
from creditloom.llm.postings import Postings, find_shared_postings

# Maximum set size in each band. Wider bands are probed by fewer neighbouring bands, but need more segments.
BAND_UPPER_BOUNDS = np.array([int(8 * 1.5**band) for band in range(50)])

# Extra segments as a fraction of the minimum count, so the budget allocation can skip expensive ones.
EXTRA_SEGMENT_RATIO = Fraction(1, 8)

_BAND_MASK = 63


@dataclass(frozen=True)
class PartitionScheme:
    """Size bands and segment partitioning for a Jaccard similarity threshold."""

    threshold: Fraction

    def distance(self, size, other_size):
        """Return the maximum symmetric difference between similar sets of the given sizes."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )

    def largest_partner(self, size):
        """Return the size of the largest set that can be similar to a set of the given size."""
        return size * self.threshold.denominator // self.threshold.numerator

    def segment_count(self, band: np.ndarray) -> np.ndarray:
        """Return the number of segments in each band."""
        min_segments = (
            self.distance(BAND_UPPER_BOUNDS[band], BAND_UPPER_BOUNDS[band]) + 1
        )
        return (
            min_segments
            + min_segments
            * EXTRA_SEGMENT_RATIO.numerator
            // EXTRA_SEGMENT_RATIO.denominator
            + 1
        )

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(set, band)`` pairs that index each non-empty set in its own band and those of larger possible matches."""
        own_band = np.searchsorted(BAND_UPPER_BOUNDS, sizes)
        last_band = np.searchsorted(BAND_UPPER_BOUNDS, self.largest_partner(sizes))
        band_counts = np.where(
            sizes > 0,
            np.minimum(last_band, len(BAND_UPPER_BOUNDS) - 1) - own_band + 1,
            0,
        )
        return np.repeat(np.arange(len(sizes)), band_counts), arrays.concat_ranges(
            own_band, band_counts
        )

    def subsets(
        self,
        values: np.ndarray,
        offsets: np.ndarray,
        set_ids: np.ndarray,
        bands: np.ndarray,
    ) -> tuple:
        """Return subset hashes for the ``(set, band)`` pairs, their offsets by pair, the shingles, and each shingle's subset id.

        A subset hash is the sum of its shingles plus a salt for the band and segment, so a deletion is a subtraction.
        """
        sizes = np.diff(offsets)[set_ids]
        segment_counts = self.segment_count(bands)
        subset_offsets = arrays.lengths_to_offsets(segment_counts)
        shingles = values[arrays.concat_ranges(offsets[set_ids], sizes)]
        segments = (
            (shingles >> np.uint64(32))
            * np.repeat(segment_counts.astype(np.uint64), sizes)
        ) >> np.uint64(32)
        shingle_subset_ids = segments.view(np.int64) + np.repeat(
            subset_offsets[:-1], sizes
        )
        subset_hashes = arrays.mix(
            arrays.concat_ranges((bands + 1) << 32, segment_counts).view(np.uint64)
        )
        np.add.at(subset_hashes, shingle_subset_ids, shingles)
        return subset_hashes, subset_offsets, shingles, shingle_subset_ids


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct word shingles, and their offsets."""
    data, offsets = arrays.flatten_bytes(texts)
    data = data | (((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5)
    starts, lengths = arrays.find_word_spans(
        offsets, (data != ord(" ")) & ((data < 9) | (data > 13))
    )
    word_hashes = arrays.hash_spans(data, starts, lengths)
    offsets = np.searchsorted(starts, offsets)
    return arrays.distinct_per_segment(
        *arrays.shingle_hashes(word_hashes, offsets, width)
    )


def _compute_signatures(
    docs: DataFrame, width: int, scheme: PartitionScheme
) -> DataFrame:
    """Compute each row's set digest (``node``), set size, subset ``keys``, and minimum shared subset count per band."""

    def compute_batch_signatures(texts: pa.Array) -> list:
        values, offsets = build_shingle_sets(texts, width)
        sizes = np.diff(offsets)
        digests = np.diff(
            np.append(np.uint64(0), np.cumsum(arrays.mix(values)))[offsets]
        )
        set_ids, bands = scheme.bands(sizes)
        subset_hashes, subset_offsets, _, _ = scheme.subsets(
            values, offsets, set_ids, bands
        )
        segment_counts = np.diff(subset_offsets)
        keys = (subset_hashes.view(np.int64) & ~_BAND_MASK) | np.repeat(
            bands, segment_counts
        )
        max_distance = scheme.distance(
            sizes[set_ids],
            np.minimum(
                BAND_UPPER_BOUNDS[bands], scheme.largest_partner(sizes[set_ids])
            ),
        )
        required_counts = pa.StructArray.from_arrays(
            [bands, segment_counts - max_distance], ["band", "needed"]
        )
        set_offsets = np.searchsorted(set_ids, np.arange(len(offsets)))
        packed_keys = arrays.to_binary_array(keys, subset_offsets[set_offsets])
        return [
            digests.view(np.int64),
            sizes,
            packed_keys,
            arrays.to_list_array(required_counts, set_offsets),
        ]

    result_schema = "node long, n_shingles long, keys binary, needs array<struct<band: long, needed: long>>"
    return map_texts(
        select_keyed_texts(docs),
        compute_batch_signatures,
        result_schema,
        slice_bytes=4 * arrays.SLICE_BYTES,
    )


def _filter_candidate_sets(signatures: DataFrame) -> DataFrame:
    """Keep sets that share enough subsets to have a possible match, with the qualifying ``bands`` and one row key each."""

    def extract_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[Postings]:
        for batch in batches:
            keys, offsets = arrays.unpacked(batch["keys"], np.int64)
            yield keys, np.repeat(batch["node"].to_numpy(), np.diff(offsets))

    estimated_postings = (signatures.agg(F.sum("n_shingles")).first()[0] or 0) // 3
    shared_postings = find_shared_postings(
        signatures.select("node", "keys"), extract_postings, estimated_postings
    )
    # Duplicate postings only inflate the count, which may keep extra candidates but never drops a match.
    shared_counts = shared_postings.groupBy(
        "node", F.col("key").bitwiseAND(_BAND_MASK).alias("band")
    ).count()
    distinct_sets = signatures.groupBy("node").agg(
        F.min(F.struct(*ROW_KEY_COLUMNS, "needs")).alias("first")
    )
    required_counts = distinct_sets.select(
        "node", "first.row_id", "first.text_hash", F.inline("first.needs")
    )
    candidates = required_counts.join(shared_counts, ["node", "band"]).filter(
        F.col("count") >= F.col("needed")
    )
    return candidates.groupBy("node", *ROW_KEY_COLUMNS).agg(
        F.collect_list("band").alias("bands")
    )


def _build_subset_index(shingle_sets: DataFrame, scheme: PartitionScheme) -> DataFrame:
    """Build an inverted index, by ``key``, of each subset and its single-deletion variants (flagged ``deleted``).

    ``units`` is a set's probe budget in its own band, where it searches for matches no larger than itself.
    """

    def build_entries(batch: pa.RecordBatch) -> list:
        values, offsets = arrays.unpacked(batch["payload"], np.uint64)
        bands = batch["bands"].flatten().to_numpy()
        set_ids = batch["bands"].value_parent_indices().to_numpy()
        subset_hashes, subset_offsets, shingles, shingle_subset_ids = scheme.subsets(
            values, offsets, set_ids, bands
        )
        sizes = np.diff(offsets)[set_ids]
        probe_budgets = np.where(
            np.searchsorted(BAND_UPPER_BOUNDS, sizes) == bands,
            scheme.distance(sizes, sizes) + 1,
            0,
        )
        subset_ids = np.append(np.arange(len(subset_hashes)), shingle_subset_ids)
        pair_ids = arrays.offsets_to_segment_ids(subset_offsets)[subset_ids]
        return [
            np.append(subset_hashes, subset_hashes[shingle_subset_ids] - shingles).view(
                np.int64
            ),
            np.arange(len(subset_ids)) >= len(subset_hashes),
            batch["node"].to_numpy()[set_ids][pair_ids],
            subset_ids - subset_offsets[pair_ids],
            probe_budgets[pair_ids],
        ]

    def index_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for start, end in arrays.chunk_ranges(
                arrays.byte_lengths(batch["payload"]), 4 * arrays.SLICE_BYTES
            ):
                yield build_entries(batch.slice(start, end - start))

    return map_batches(
        shingle_sets,
        index_batches,
        "key long, deleted boolean, node long, segment int, units int",
    )


def _build_candidate_buckets(index: DataFrame, scratch: Scratch) -> DataFrame:
    """Allocate each set's probe budget at minimum cost and return the posting lists as ``(key, node, probes)``."""
    is_deletion = F.col("deleted")
    level = F.col("level")
    posting_counts = index.groupBy("key").agg(
        F.count_if(~is_deletion).alias("subsets"),
        F.count_if(is_deletion).alias("deletions"),
    )
    # A match between two deletion variants is not a candidate, so keep only keys with at least one full subset.
    entries = scratch.table(
        index.join(
            scratch.table(posting_counts.filter("subsets > 0")).hint("shuffle_hash"),
            "key",
        )
    )

    segment_costs = (
        entries.filter("units > 0")
        .groupBy("node", "segment", "units")
        .agg(
            F.sum(F.when(~is_deletion, F.col("subsets") - 1)).alias("equal"),
            F.sum(
                F.when(is_deletion, F.col("subsets")).otherwise(F.col("deletions"))
            ).alias("one_apart"),
        )
    )
    # A segment's second unit never costs less than its first, so greedily taking the cheapest units is valid.
    unit_costs = F.array("equal", F.greatest("equal", "one_apart"))
    candidate_units = segment_costs.select(
        "node", "segment", "units", F.posexplode(unit_costs).alias("unit", "cost")
    )
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy("cost", "unit", "segment")
    )
    allocated_units = candidate_units.withColumn("rank", rank).filter(
        "rank <= units AND cost > 0"
    )
    probe_levels = allocated_units.groupBy("node", "segment").agg(
        (F.max("unit") + 1).alias("level")
    )

    postings = entries.filter("subsets + deletions > 1").join(
        probe_levels, ["node", "segment"], "left"
    )
    postings = postings.withColumn(
        "level", F.when(F.col("units") > 0, F.coalesce(level, F.lit(0))).otherwise(0)
    )

    def build_posting(in_deletion_list: Column, is_probe: Column) -> Column:
        return F.struct(
            F.xxhash64("key", in_deletion_list).alias("key"), is_probe.alias("probes")
        )

    # Each entry goes in the posting list for its type (subset or deletion). With two units it also probes the other list.
    own_posting = build_posting(is_deletion, ~is_deletion & (level > 0))
    cross_probe = build_posting(~is_deletion, F.lit(True))
    return postings.select(
        "node",
        F.inline(
            F.when(level == 2, F.array(own_posting, cross_probe)).otherwise(
                F.array(own_posting)
            )
        ),
    )


def _find_duplicate_components(
    docs: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``first`` flag (smallest key in its component) per distinct row."""
    if width < 1:
        raise ValueError("A shingle needs at least one word")
    scheme = PartitionScheme(verification.to_exact_fraction(threshold))

    def serialize_shingle_sets(texts: pa.Array) -> list:
        values, offsets = build_shingle_sets(texts, width)
        return [arrays.to_binary_array(values, offsets), np.diff(offsets)]

    with Scratch(docs.sparkSession) as scratch:
        signatures = scratch.table(_compute_signatures(docs, width, scheme))
        candidates = scratch.table(_filter_candidate_sets(signatures))
        candidate_texts = (
            select_keyed_texts(docs)
            .join(candidates.hint("shuffle_hash"), ROW_KEY_COLUMNS)
            .dropDuplicates(["node"])
            .drop(*ROW_KEY_COLUMNS)
        )
        shingle_sets = scratch.table(
            map_texts(
                candidate_texts, serialize_shingle_sets, "payload binary, elements long"
            )
        )
        candidate_groups = verification.build_candidate_groups(
            scratch.table(
                _build_candidate_buckets(
                    _build_subset_index(shingle_sets, scheme), scratch
                )
            ),
            scratch,
        )
        components = verification.find_similar_components(
            candidate_groups,
            shingle_sets,
            lambda payloads: arrays.unpacked(payloads, np.uint64),
            scheme.threshold,
            scratch,
        )

        # Empty sets match nothing, not even each other, so each gets a singleton component.
        memberships = (
            signatures.select(*ROW_KEY_COLUMNS, "node", "n_shingles")
            .distinct()
            .join(components, "node", "left")
        )
        singleton_id = F.when(F.col("n_shingles") == 0, F.xxhash64(*ROW_KEY_COLUMNS))
        # Identical sets have the same size, so also grouping by size guards against digest collisions among billions of sets.
        size_check = (
            F.when(F.col("component").isNull(), F.col("n_shingles"))
            .otherwise(-1)
            .alias("check")
        )
        component = F.coalesce(singleton_id, "component", "node").alias("component")
        memberships = scratch.table(
            memberships.select(*ROW_KEY_COLUMNS, "n_shingles", component, size_check)
        )

        min_keys = memberships.groupBy("component", "check").agg(
            F.min(F.struct(*ROW_KEY_COLUMNS)).alias("least")
        )
        with_min_key = memberships.join(scratch.table(min_keys), ["component", "check"])
        is_first = (F.struct(*ROW_KEY_COLUMNS) == F.col("least")).alias("first")
        return materialize_table(
            with_min_key.select(
                *ROW_KEY_COLUMNS,
                "n_shingles",
                F.col("least.row_id").alias("component_id"),
                is_first
            )
        )


def near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, set size ``n_shingles``, and ``component_id``, the smallest id in the connected component.

    Two documents are connected if their Jaccard similarity is greater than or equal to the threshold. A document
    with no words matches nothing. ``component_id`` is null only if every id in the component is null. Rows with
    the same id are evaluated separately by their text. Null text is treated as empty, long texts are not
    truncated, duplicate rows each get a result, and other columns are ignored.
    """
    docs_with_components = docs.select("doc_id", *row_key()).join(
        _find_duplicate_components(docs, width, threshold), ROW_KEY_COLUMNS
    )
    min_doc_id = F.when(
        F.col("component_id") == F.col("row_id"), F.col("doc_id")
    ).otherwise(F.col("component_id"))
    return docs_with_components.select(
        "doc_id", "n_shingles", min_doc_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`near_duplicates` component, preserving all columns.

    Rows with the same id and text are deduplicated.
    """
    representative_keys = (
        _find_duplicate_components(docs, width, threshold)
        .filter("first")
        .select(*ROW_KEY_COLUMNS)
    )
    return (
        wrap_documents(docs)
        .join(representative_keys.hint("shuffle_hash"), ROW_KEY_COLUMNS, "left_semi")
        .dropDuplicates(ROW_KEY_COLUMNS)
        .select("document.*")
    )
