"""Connected components by distributed union-find.

Each task contracts its local edges into star graphs. A node that belongs to several stars adds edges between
their centres, and this much smaller edge set is contracted the same way until no edges remain. Centres are
picked in a new pseudo-random order on each pass, so even a long chain takes a logarithmic number of passes.
"""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm import arrays
from creditloom.llm.corpus import Scratch, map_batches

EDGES_PER_BATCH = 2**20


def union_pairs(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Union the given pairs and return the root (smallest set member) for each of ``size`` elements."""
    parent = np.arange(size)
    while len(left):
        left, right = parent[left], parent[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return parent


def _contract_to_stars(edges: DataFrame, seed: int) -> DataFrame:
    def build_stars(buffer: list[pa.RecordBatch]) -> list:
        endpoints = np.concatenate(
            [batch[column].to_numpy() for column in (0, 1) for batch in buffer]
        )
        _, first_indices, ranks = np.unique(
            arrays.mix(endpoints.view(np.uint64) + np.uint64(seed)),
            return_index=True,
            return_inverse=True,
        )
        nodes = endpoints[first_indices]
        return [nodes, nodes[union_pairs(*np.split(ranks, 2), len(nodes))]]

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= EDGES_PER_BATCH:
                yield build_stars(buffer)
                buffer = []
        if buffer:
            yield build_stars(buffer)

    return map_batches(edges, process_partition, "node long, centre long")


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``node`` of an edge list (two long columns) with its ``component``, a representative node ID."""
    levels = []
    for seed in count():
        # A node has at most one centre per local union-find run, regardless of its degree.
        stars = (
            _contract_to_stars(edges, seed)
            .groupBy("node")
            .agg(F.collect_set("centre").alias("centres"))
        )
        level = scratch.table(
            stars.select("node", F.array_min("centres").alias("component"), "centres")
        )
        levels.append(level.select("node", "component"))
        shared_nodes = level.filter(F.size("centres") > 1)
        if shared_nodes.isEmpty():
            break
        edges = shared_nodes.select(
            "component", F.explode("centres").alias("centre")
        ).filter("component != centre")

    components = levels.pop()
    while levels:
        components = relabel_components(levels.pop(), components)
    return components


def relabel_components(df: DataFrame, merges: DataFrame) -> DataFrame:
    """Remap ``component`` using the ``node`` to ``component`` mapping in ``merges``, keeping unmapped values."""
    mapping = merges.select(
        F.col("node").alias("component"), F.col("component").alias("into")
    )
    joined = df.join(mapping, "component", "left")
    return joined.withColumn("component", F.coalesce("into", "component")).select(
        df.columns
    )
