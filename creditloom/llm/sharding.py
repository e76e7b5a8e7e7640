"""Shard a corpus using consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes (points) on a 64-bit hash ring. A text maps to the first point at or after
its hash. If that point's shard is full, the text overflows clockwise to the next shard with spare capacity.
This bounds the load on every shard, and adding a shard moves few rows beyond those the new shard receives.

Rows are assigned in three phases (the ``wave`` column): duplicate groups first, so they stay co-located; then
groups too large to co-locate; then unique texts, which fill the remaining capacity. Each phase runs in ring
order. Rows in the same phase between two adjacent points form a queue and probe the same sequence of shards.
The ring traversal therefore only needs each queue's total weight, and the number of queues is independent of
corpus size. Each row then looks up its shard from its offset within its queue.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm import arrays
from creditloom.llm.corpus import (
    ROW_KEY_COLUMNS,
    Scratch,
    wrap_documents,
    materialize_table,
    map_batches,
    row_key,
    text_or_empty,
)
from creditloom.workspace import create_small_df

# Limits the data collected to the driver and broadcast, which is a few numbers per ring point.
MAX_RING_POINTS = 2**20

# Duplicate groups that would fill more than this fraction of a shard are assigned in a separate phase.
_LARGE_GROUP_SHARE = 0.25
_GROUPS, _LARGE_GROUPS, _SINGLES = range(3)


@dataclass(frozen=True)
class HashRing:
    """A hash ring with ``virtual_nodes`` points per shard and a load cap of ``1 + slack`` times the mean.

    ``balance`` selects whether load is measured in ``rows`` or ``bytes``.
    """

    shards: int
    balance: str = "rows"
    slack: float = 0.0
    virtual_nodes: int = 256

    def __post_init__(self):
        if self.balance not in ("rows", "bytes") or self.slack < 0:
            raise ValueError(
                "Shards are balanced by rows or by bytes, with a slack of at least 0"
            )
        if (
            min(self.shards, self.virtual_nodes) < 1
            or self.shards * self.virtual_nodes > MAX_RING_POINTS
        ):
            raise ValueError(
                f"A ring has from 1 to {MAX_RING_POINTS} points; many shards need fewer virtual nodes"
            )

    @cached_property
    def points(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted ring positions and their shard IDs. A shard's positions are independent of the other shards."""
        shard_ids, node_ids = np.divmod(
            np.arange(self.shards * self.virtual_nodes), self.virtual_nodes
        )
        positions = arrays.mix(
            (((shard_ids + 1) << 32) + node_ids).view(np.uint64)
        ).view(np.int64)
        order = np.argsort(positions)
        return positions[order], shard_ids[order]

    def first_points(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of the first ring point at or after each hash."""
        positions, _ = self.points
        return np.searchsorted(positions, hashes) % len(positions)

    def capacities(self, total_weight: int) -> list[int]:
        """Return each shard's capacity. With no slack, capacities sum to the total and differ by at most one."""
        base, remainder = divmod(total_weight, self.shards)
        return [
            base + (shard < remainder) + ceil(self.slack * base)
            for shard in range(self.shards)
        ]

    def admit(
        self, queues: Sequence[tuple[int, int]]
    ) -> Iterator[list[tuple[int, int]]]:
        """Assign each ``(first point, weight)`` queue to shards clockwise and yield its ``(end, shard)`` ranges."""
        shard_ids = self.points[1].tolist()
        free_capacity = self.capacities(sum(weight for _, weight in queues))
        for point, weight in queues:
            assigned, ranges = 0, []
            while assigned < weight:
                shard = shard_ids[point % len(shard_ids)]
                if allocation := min(free_capacity[shard], weight - assigned):
                    free_capacity[shard] -= allocation
                    assigned += allocation
                    ranges.append((assigned, shard))
                point += 1
            yield ranges


def _add_cumulative_weight(
    df: DataFrame, keys: list[str], weight: Column, output_col: str, row_count: int
) -> DataFrame:
    """Add an exclusive running sum of ``weight``, partitioned by ``keys`` and ordered by the 64-bit hash ``draw``.

    The hash range is split into about ``sqrt(row_count)`` buckets (the ``lane`` column). Summing within and
    across buckets separately keeps window partitions small even if every row has the same keys.
    """
    bucket_keys = [*keys, "lane"]
    preceding = (Window.unboundedPreceding, -1)
    df = df.withColumn(
        "lane", F.shiftright("draw", 63 - max(row_count.bit_length() // 2 - 1, 0))
    )
    preceding_buckets = Window.partitionBy(keys).orderBy("lane").rowsBetween(*preceding)
    offsets_df = df.groupBy(bucket_keys).agg(F.sum(weight).alias("total"))
    offsets_df = offsets_df.select(
        *bucket_keys,
        F.coalesce(F.sum("total").over(preceding_buckets), F.lit(0)).alias(output_col),
    )
    bucket_sum = F.sum(weight).over(
        Window.partitionBy(bucket_keys)
        .orderBy("draw", *ROW_KEY_COLUMNS, "doc_id")
        .rowsBetween(*preceding)
    )
    result_df = df.join(offsets_df.hint("merge"), bucket_keys).withColumn(
        output_col, F.col(output_col) + F.coalesce(bucket_sum, F.lit(0))
    )
    return result_df.drop("lane", "draw")


def _assign_queues(df: DataFrame, ring: HashRing, scratch: Scratch) -> DataFrame:
    """Add each row's queue key (``wave``, ``point``) and sort key (``draw``). Only large groups are salted."""
    total_weight = df.agg(F.sum("weight")).first()[0] or 0
    is_large = F.sum("weight") > _LARGE_GROUP_SHARE * total_weight / ring.shards
    phase = F.when(F.count("*") > 1, F.when(is_large, _LARGE_GROUPS).otherwise(_GROUPS))
    # Materialize the groups so Spark can split a skewed join, e.g. when one text makes up a third of the corpus.
    groups_df = scratch.table(df.groupBy("text_hash").agg(phase.alias("wave")).dropna())
    phased_df = df.join(groups_df, "text_hash", "left").fillna(_SINGLES, "wave")

    def add_ring_points(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [*batch.columns, ring.first_points(batch["text_hash"].to_numpy())]

    queued_df = map_batches(
        phased_df,
        add_ring_points,
        f"{phased_df.schema.toNullable().toDDL()}, point int",
    )
    return queued_df.withColumn(
        "draw",
        F.xxhash64(
            "text_hash", F.when(F.col("wave") == _LARGE_GROUPS, F.col("row_id"))
        ),
    )


def _compute_placements(docs: DataFrame, ring: HashRing) -> DataFrame:
    text_bytes = text_or_empty().cast("binary")
    size = F.length(text_bytes).cast("long") + 8
    weight = size if ring.balance == "bytes" else F.lit(1).cast("long")
    metric_cols = (
        size.alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        weight.alias("weight"),
    )
    queue_keys = ["wave", "point"]

    with Scratch(docs.sparkSession) as scratch:
        queued_df = scratch.table(
            _assign_queues(
                scratch.table(docs.select("doc_id", *row_key(), *metric_cols)),
                ring,
                scratch,
            )
        )
        queues = sorted(
            map(tuple, queued_df.groupBy(queue_keys).agg(F.sum("weight")).collect())
        )
        assignments = zip(
            queues,
            ring.admit([(point, weight) for _, point, weight in queues]),
            strict=True,
        )
        routes_df = create_small_df(
            docs.sparkSession,
            ((phase, point, ranges) for (phase, point, _), ranges in assignments),
            "wave int, point int, stretches array<struct<end: long, shard: int>>",
        )
        row_count = queued_df.count()
        routed_df = _add_cumulative_weight(
            queued_df, queue_keys, F.col("weight"), "ahead", row_count
        ).join(F.broadcast(routes_df), queue_keys)
        shard = F.get(
            F.filter("stretches", lambda shard_range: shard_range.end > F.col("ahead")),
            0,
        ).shard
        assigned_df = routed_df.select(
            "doc_id", *ROW_KEY_COLUMNS, "size", "text_crc32", shard.alias("shard")
        )
        assigned_df = scratch.table(assigned_df).withColumn(
            "draw", F.xxhash64(*ROW_KEY_COLUMNS)
        )
        return materialize_table(
            _add_cumulative_weight(assigned_df, ["shard"], F.lit(1), "slot", row_count)
        )


def assign_shards(docs: DataFrame, ring: HashRing) -> DataFrame:
    """Return each row's ``doc_id``, ``size`` (UTF-8 text bytes plus 8), ``text_crc32``, ``shard`` and ``slot``.

    Slots are contiguous zero-based indices within a shard, in deterministic pseudo-random order. When balancing
    by rows with no slack, shard row counts differ by at most one. When balancing by bytes, a shard can exceed
    its capacity by less than one document. Duplicate texts share a shard unless duplicates alone fill it, in
    which case they overflow like any other row.

    Null text is treated as empty, and long texts are hashed and measured without truncation. Duplicate rows and
    rows with a null ID each get their own slot. Empty input returns no rows, and extra columns are ignored.
    """
    return _compute_placements(docs, ring).select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )


def write_shards(docs: DataFrame, ring: HashRing, path: str) -> None:
    """Write the rows as Parquet under ``<path>/shard=<number>``, sorted by slot. The path must not already exist.

    Files contain ``slot`` and a ``document`` struct that nests all input columns to avoid name collisions. Rows
    with the same ID and text are treated as duplicates: one of them is written once per occurrence.
    """
    slots_df = _compute_placements(docs, ring).select(*ROW_KEY_COLUMNS, "shard", "slot")
    max_slot = slots_df.agg(F.max("slot")).first()[0] or 0
    files_per_shard = max(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // ring.shards,
        1,
    )
    partition_id = F.col("shard") * files_per_shard + F.floor(
        F.col("slot") / (max_slot // files_per_shard + 1)
    )
    output_df = (
        wrap_documents(docs)
        .dropDuplicates(ROW_KEY_COLUMNS)
        .join(slots_df, ROW_KEY_COLUMNS)
        .select("shard", "slot", "document")
    )
    partitioned_df = output_df.repartitionById(
        ring.shards * files_per_shard, partition_id.cast("int")
    )
    partitioned_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, mode="errorifexists", partitionBy="shard"
    )
