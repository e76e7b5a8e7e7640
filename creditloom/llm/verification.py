"""Compute exact connected components of similar sets from candidate buckets, without materializing all pairs.

Buckets with the same minimum node are merged into a group. Each group is split into tiles of bounded size
that all include that node, and a task compares the sets within a tile exactly and emits a spanning forest.
This fully resolves small groups, and connects most of a large group of near-duplicates in linear time.
Large groups are then compared across tiles, skipping pairs that are both in the group's main (largest)
component. This is also linear as long as few sets fall outside that component. A group with many such sets,
such as lines generated from one template, is first regrouped by the exact :mod:`prefix_filter`. As a result,
no edge between candidates is missed, and no task holds more than two tiles.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm import arrays
from creditloom.llm.corpus import Scratch, map_batches
from creditloom.llm.prefix_filter import ToSets, build_prefix_groups
from creditloom.llm.union_find import (
    connected_components,
    relabel_components,
    union_pairs,
)

# Target tile size: about TILE_SETS sets, or fewer if their total element count would exceed TILE_ELEMENTS.
TILE_SETS = 256
TILE_ELEMENTS = 2**19

# A group's tiles are compared pairwise if at most this many fall outside its main component.
MAX_STRAY_TILES = 4

# After this many rounds of prefix filtering, remaining groups fall back to pairwise tile comparison.
_MAX_REGROUP_ROUNDS = 3

_MAX_PAIRWISE_SETS = 4
_MAX_RARE_FREQUENCY = 8
_MATMUL_BLOCK_COLUMNS = 4096


def to_exact_fraction(threshold: float) -> Fraction:
    """Convert a decimal similarity threshold to a fraction, so that ties are decided in exact integer arithmetic."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10_000)


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return a matrix whose upper triangle holds the pairwise intersection sizes of arrays of distinct values."""
    num_sets = len(sets)
    sizes = np.zeros((num_sets, num_sets), np.int64)
    if num_sets <= _MAX_PAIRWISE_SETS:
        for left, right in combinations(range(num_sets), 2):
            # A stable sort merges two sorted sets in linear time.
            merged = np.sort(np.concatenate([sets[left], sets[right]]), kind="stable")
            sizes[left, right] = np.count_nonzero(merged[1:] == merged[:-1])
        return sizes

    values = np.concatenate(sets)
    order = arrays.argsort_hashes(values)
    values = values[order]
    rows = arrays.offsets_to_segment_ids(
        arrays.lengths_to_offsets([len(s) for s in sets])
    )[order]
    frequencies = np.diff(arrays.run_offsets(values))
    entry_frequencies = np.repeat(frequencies, frequencies)

    # Count co-occurrences directly for rare values, and with a matrix product for frequent ones.
    is_rare = (entry_frequencies > 1) & (entry_frequencies <= _MAX_RARE_FREQUENCY)
    rare_values = values[is_rare]
    rare_rows = rows[is_rare]
    for lag in range(1, min(_MAX_RARE_FREQUENCY, num_sets)):
        is_match = rare_values[lag:] == rare_values[:-lag]
        flat_indices = rare_rows[lag:][is_match] * num_sets + rare_rows[:-lag][is_match]
        sizes += np.bincount(flat_indices, minlength=num_sets * num_sets).reshape(
            num_sets, num_sets
        )
    sizes += sizes.T.copy()

    common_rows = rows[entry_frequencies > _MAX_RARE_FREQUENCY]
    offsets = arrays.lengths_to_offsets(frequencies[frequencies > _MAX_RARE_FREQUENCY])
    for start in range(0, len(offsets) - 1, _MATMUL_BLOCK_COLUMNS):
        block = offsets[start : start + _MATMUL_BLOCK_COLUMNS + 1]
        incidence = np.zeros((len(block) - 1, num_sets), np.float32)
        incidence[
            arrays.offsets_to_segment_ids(block), common_rows[block[0] : block[-1]]
        ] = 1
        sizes += (incidence.T @ incidence).astype(np.int64)
    return sizes


def _links(tiles: DataFrame, to_sets: ToSets, threshold: Fraction) -> DataFrame:
    """Return edges ``(a, b)`` that connect the ``vertex`` values of similar sets within each ``tile``."""
    numerator = threshold.numerator
    denominator = threshold.denominator

    def compute_edges(batch: pa.RecordBatch, tile_offsets: np.ndarray) -> list:
        values, offsets = to_sets(batch["payload"])
        sets = np.split(values, offsets[1:-1])
        sizes = np.diff(offsets)
        pairs = [np.empty((2, 0), np.int64)]
        for start, end in pairwise(tile_offsets.tolist()):
            overlaps = intersection_sizes(sets[start:end])
            set_sizes = sizes[start:end]
            left, right = np.nonzero(
                (denominator + numerator) * overlaps
                >= numerator * (set_sizes[:, None] + set_sizes)
            )
            pairs.append(np.stack([left, right])[:, left < right] + start)
        vertices = batch["vertex"].to_numpy()
        roots = vertices[union_pairs(*np.concatenate(pairs, axis=1), len(vertices))]
        return [vertices[roots != vertices], roots[roots != vertices]]

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        for batch, offsets in arrays.align_batches_to_groups(batches, "label", "tile"):
            tile_bytes = np.add.reduceat(
                arrays.byte_lengths(batch["payload"]) + arrays.ROW_OVERHEAD,
                offsets[:-1],
            )
            for first, last in arrays.chunk_ranges(tile_bytes, arrays.SLICE_BYTES):
                chunk_offsets = offsets[first : last + 1]
                yield compute_edges(
                    batch.slice(chunk_offsets[0], chunk_offsets[-1] - chunk_offsets[0]),
                    chunk_offsets - chunk_offsets[0],
                )

    partitioned = tiles.select("label", "tile", "vertex", "payload").repartition(
        "label", "tile"
    )
    return map_batches(
        partitioned.sortWithinPartitions("label", "tile"),
        process_partition,
        "a long, b long",
    )


def build_candidate_groups(buckets: DataFrame, scratch: Scratch) -> DataFrame:
    """Merge buckets ``(key, node, probes)`` into groups and return the group members ``(label, node, probes)``.

    Two nodes are a candidate pair if they share a bucket in which at least one of them has ``probes`` set.
    """
    labels = buckets.groupBy("key").agg(
        F.min("node").alias("label"),
        F.max("node").alias("last"),
        F.max("probes").alias("probed"),
    )
    # Materialize the labels so that Spark can split a skewed join, e.g. when one bucket holds a third of the nodes.
    members = buckets.join(
        scratch.table(labels.filter("probed AND label != last").select("key", "label")),
        "key",
    )
    return scratch.table(
        members.groupBy("label", "node").agg(F.max("probes").alias("probes"))
    )


def _tile_count() -> Column:
    return F.ceil(
        F.sum(F.greatest("elements", F.lit(TILE_ELEMENTS // TILE_SETS))) / TILE_ELEMENTS
    ).alias("tiles")


def _tile_id() -> Column:
    return F.pmod(F.xxhash64("node"), "tiles")


def _assign_sides(members: DataFrame, group_key: str, scratch: Scratch) -> DataFrame:
    """Regroup the members of large groups by ``main`` component or ``label``, and assign each a ``side``."""
    counts = members.groupBy("label", "component").count()
    main_components = counts.groupBy("label").agg(
        F.max(F.struct("count", "component"))["component"].alias("main")
    )
    members = members.join(scratch.table(main_components), "label").withColumn(
        "label", F.col(group_key)
    )
    grouped = members.groupBy("label", "main", "node", "component", "elements")
    # Members are tiled by side, a bitmask: bit 0 marks probing nodes, bit 1 marks nodes in the main component.
    side = F.max("probes").cast("long") + 2 * (
        F.col("component") == F.col("main")
    ).cast("long")
    return scratch.table(grouped.agg(side.alias("side")).drop("main"))


def _replicate_to_tile_pairs(members: DataFrame, layout: DataFrame) -> DataFrame:
    """Replicate the members of each side in the layout to every tile pair that could still yield a new edge."""
    other_sides = layout.select(
        "label", F.col("side").alias("other_side"), F.col("tiles").alias("other_tiles")
    )

    needs_comparison = F.expr(
        "(side | other_side) & 1 = 1 AND side & other_side & 2 = 0"
    )
    paired = (
        members.join(layout, ["label", "side"])
        .join(other_sides, "label")
        .filter(needs_comparison)
    )
    paired = paired.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("other_tiles") - 1))
    )
    member_tile = 4 * _tile_id() + F.col("side")
    other_tile = 4 * F.col("other") + F.col("other_side")
    pair_id = F.shiftleft(F.least(member_tile, other_tile), 32) + F.greatest(
        member_tile, other_tile
    )
    return paired.select(
        "label", pair_id.alias("tile"), "node", F.col("component").alias("vertex")
    )


def find_similar_components(
    groups: DataFrame,
    payloads: DataFrame,
    to_sets: ToSets,
    threshold: Fraction,
    scratch: Scratch,
    depth: int = 0,
) -> DataFrame:
    """Return ``node`` and ``component`` for members of :func:`build_candidate_groups` that are similar to another.

    ``payloads`` has columns ``node``, ``payload`` and ``elements``, a bound on the set size. ``to_sets`` converts
    payloads to non-empty sets of 64-bit values. Two sets are connected if their Jaccard similarity is at least
    the threshold. ``depth`` is the number of times the prefix filter has already split these groups.
    """
    node_payloads = payloads.select("node", "payload")
    sized_members = groups.join(payloads.select("node", "elements"), "node")
    # Materialize the few large groups so that Spark can use a broadcast join or split a skewed one.
    large_groups = scratch.table(
        sized_members.groupBy("label").agg(_tile_count()).filter("tiles > 1")
    )
    members = groups.join(large_groups, "label", "left").fillna(1, "tiles")

    label_node_tiles = F.when(
        F.col("node") == F.col("label"), F.sequence(F.lit(0), F.col("tiles") - 1)
    )
    tiles = members.select(
        "label",
        "node",
        F.explode(F.coalesce(label_node_tiles, F.array(_tile_id()))).alias("tile"),
    )
    tiles = tiles.join(node_payloads, "node").withColumnRenamed("node", "vertex")
    components = connected_components(_links(tiles, to_sets, threshold), scratch)

    if large_groups.isEmpty():
        return components
    components = scratch.table(components)
    large_members = sized_members.join(large_groups, "label", "left_semi").join(
        components, "node", "left"
    )
    large_members = large_members.withColumn(
        "component", F.coalesce("component", "node")
    )
    # A large near-duplicate cluster spans many groups, so merge them. Groups split by the prefix filter stay separate.
    members_with_side = _assign_sides(
        large_members, "label" if depth else "main", scratch
    )
    non_main_tiles = F.sum(F.when(F.col("side") < 2, F.col("tiles")).otherwise(0)).over(
        Window.partitionBy("label")
    )
    needs_regroup = (non_main_tiles > MAX_STRAY_TILES) & (depth < _MAX_REGROUP_ROUNDS)
    layout = scratch.table(
        members_with_side.groupBy("label", "side")
        .agg(_tile_count())
        .withColumn("scattered", needs_regroup)
    )
    edges = _links(
        _replicate_to_tile_pairs(
            members_with_side, layout.filter("NOT scattered")
        ).join(node_payloads, "node"),
        to_sets,
        threshold,
    )

    if not layout.filter("scattered").isEmpty():
        pool = (F.col("label") if depth else F.lit(0)).alias("pool")
        to_regroup = members_with_side.join(
            layout.filter("scattered"), "label", "left_semi"
        ).select(pool, "node", "component")
        subgroups = build_prefix_groups(
            to_regroup.distinct().join(node_payloads, "node"),
            to_sets,
            threshold,
            scratch,
        )
        subgroup_components = find_similar_components(
            subgroups, payloads, to_sets, threshold, scratch, depth + 1
        )
        return connected_components(
            edges.union(components).union(subgroup_components), scratch
        )
    merged = connected_components(edges, scratch)
    return relabel_components(components, merged).union(
        merged.join(components, "node", "left_anti")
    )
