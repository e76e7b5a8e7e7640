"""Filtering of postings down to the few keys shared by more than one node.

Nearly all signatures in a corpus are unique. Shuffling them as packed arrays instead of rows costs only
16 bytes per posting plus a sort, and only the shared ones are expanded into rows.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.llm import arrays
from creditloom.llm.corpus import map_batches

# Target number of postings a task sorts at once, on both the map and reduce sides of the shuffle.
POSTINGS_PER_SORT = 2**20

Postings = tuple[np.ndarray, np.ndarray]


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    return keys.view(np.uint64) * np.uint64(arrays.GOLDEN_RATIO_64)


def _deduplicate_postings(
    keys: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct postings sorted by key hash, and a mask of those whose key is shared."""
    order = arrays.argsort_hashes(_hash_keys(keys))
    keys, nodes = keys[order], nodes[order]
    tie_indices = np.flatnonzero(_duplicate_key_mask(keys))
    nodes[tie_indices] = nodes[tie_indices][
        np.lexsort((nodes[tie_indices], _hash_keys(keys[tie_indices])))
    ]
    is_first = arrays.run_start_mask(keys, nodes)
    keys = keys[is_first]
    return keys, nodes[is_first], _duplicate_key_mask(keys)


def _duplicate_key_mask(keys: np.ndarray) -> np.ndarray:
    is_first = arrays.run_start_mask(keys)
    return ~(is_first & np.roll(is_first, -1))


def _partition_postings(buffered: list[Postings], num_slots: int) -> Iterator[list]:
    """Hash-partition postings into packed rows by slot.

    The first posting of each key is routed by key hash, colocating it with matches from other tasks. If a key is
    already known to be shared, all its postings are also spread evenly across slots and flagged as ``known``.
    This avoids skew: however hot a key is, only one of its postings per call is routed by key.
    """

    def pack_by_slot(
        sorted_hashes: np.ndarray, known_shared: bool, *columns: np.ndarray
    ) -> list:
        slot_ids = (
            (sorted_hashes >> np.uint64(32)) * np.uint64(num_slots)
        ) >> np.uint64(32)
        offsets = arrays.run_offsets(slot_ids)
        used_slots = slot_ids[offsets[:-1]].view(np.int64)
        return [
            used_slots,
            np.full(len(used_slots), known_shared),
            *(arrays.to_binary_array(column, offsets) for column in columns),
        ]

    keys, nodes, is_shared = _deduplicate_postings(
        *map(np.concatenate, zip(*buffered, strict=True))
    )
    is_first = arrays.run_start_mask(keys)
    yield pack_by_slot(
        _hash_keys(keys[is_first]), False, keys[is_first], nodes[is_first]
    )
    if is_shared.any():
        keys, nodes = keys[is_shared], nodes[is_shared]
        salted_hashes = arrays.mix((keys ^ nodes).view(np.uint64))
        order = arrays.argsort_hashes(salted_hashes)
        yield pack_by_slot(salted_hashes[order], True, keys[order], nodes[order])


def find_shared_postings(
    df: DataFrame,
    generate_postings: Callable[[Iterable[pa.RecordBatch]], Iterable[Postings]],
    estimated_count: int,
) -> DataFrame:
    """Return the postings ``(key, node)`` whose key has at least two distinct nodes. The result may have duplicates.

    ``generate_postings`` yields arrays of 64-bit keys and nodes from a partition's batches. ``estimated_count``
    is the approximate total number of postings, used to choose the number of slots.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slots = max(8 * num_partitions, estimated_count // POSTINGS_PER_SORT)

    def pack_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        buffered, num_buffered = [], 0
        for keys, nodes in generate_postings(batches):
            buffered.append((keys, nodes))
            num_buffered += len(keys)
            if num_buffered >= POSTINGS_PER_SORT:
                yield from _partition_postings(buffered, num_slots)
                buffered, num_buffered = [], 0
        if num_buffered:
            yield from _partition_postings(buffered, num_slots)

    def filter_shared(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        for batch, offsets in arrays.align_batches_to_groups(batches, "slot"):
            for start, end in zip(offsets[:-1], offsets[1:], strict=True):
                slot_batch = batch.slice(start, end - start)
                (keys, row_offsets), (nodes, _) = (
                    arrays.unpacked(slot_batch[name], np.int64)
                    for name in ("keys", "nodes")
                )
                known_shared = np.repeat(
                    slot_batch["known"].to_numpy(zero_copy_only=False),
                    np.diff(row_offsets),
                )
                deduped_keys, deduped_nodes, is_shared = _deduplicate_postings(
                    keys[~known_shared], nodes[~known_shared]
                )
                yield [
                    np.append(deduped_keys[is_shared], keys[known_shared]),
                    np.append(deduped_nodes[is_shared], nodes[known_shared]),
                ]

    packed = map_batches(
        df, pack_postings, "slot long, known boolean, keys binary, nodes binary"
    )
    return map_batches(
        packed.repartition("slot").sortWithinPartitions("slot"),
        filter_shared,
        "key long, node long",
    )
