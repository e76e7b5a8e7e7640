"""Tests for consistent hashing with bounded loads, checked against a sequential reference implementation."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from creditloom.llm import queries, sharding
from creditloom.llm.corpus import read_table, row_key
from creditloom.llm.sharding import HashRing
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)


def generate_skewed_corpus(num_base_texts: int, hot: int = 0) -> list[tuple]:
    rng = Random(num_base_texts)
    texts = [generate_text(rng, rng.choice((1, 5, 40))) for _ in range(num_base_texts)]
    texts += [
        text for text in texts[: num_base_texts // 20] for _ in range(rng.randint(1, 4))
    ] + ["viral post"] * hot
    return list(enumerate(texts))


def reference_shard_assignment(docs_df, ring):
    """Assign rows one at a time to the first shard with spare capacity, clockwise from the row's hash."""
    keyed_df = docs_df.select("doc_id", *row_key())
    rows = keyed_df.select(
        "*",
        F.xxhash64("text_hash").alias("by_text"),
        F.xxhash64("text_hash", "row_id").alias("by_id"),
    )
    rows, (positions, owners) = rows.collect(), ring.points
    text_counts = Counter(row.text_hash for row in rows)
    remaining_capacity = ring.capacities(len(rows))

    def sort_key(row):
        priority = (
            2
            if text_counts[row.text_hash] == 1
            else int(text_counts[row.text_hash] > len(rows) / ring.shards / 4)
        )
        tiebreaker = row.by_id if priority == 1 else row.by_text
        return (
            priority,
            int((positions < row.text_hash).sum()) % len(positions),
            tiebreaker,
            row.row_id,
        )

    for row in sorted(rows, key=sort_key):
        shard = next(
            owner
            for owner in np.roll(owners, -sort_key(row)[1])
            if remaining_capacity[owner]
        )
        remaining_capacity[shard] -= 1
        yield row.doc_id, shard


def assert_contiguous_slots(assignments):
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    "ring", [HashRing(7, virtual_nodes=16), HashRing(24, slack=0.25)]
)
def test_shard_assignment_matches_sequential_reference(spark, ring):
    rows = [*generate_skewed_corpus(900, hot=500), *make_edge_case_rows()]
    docs_df = create_documents_df(spark, rows)
    assignments = sharding.assign_shards(docs_df, ring).collect()
    assert to_multiset((row.doc_id, row.shard) for row in assignments) == to_multiset(
        reference_shard_assignment(docs_df, ring)
    )
    encoded_rows = ((doc_id, (text or "").encode()) for doc_id, text in rows)
    assert to_multiset(row[:3] for row in assignments) == to_multiset(
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded_rows
    )
    assert_contiguous_slots(assignments)


def test_adding_shard_moves_few_rows_and_duplicates_are_colocated(spark):
    rows = generate_skewed_corpus(6000)
    before, after = (
        dict(
            sharding.assign_shards(
                create_documents_df(spark, rows, num_partitions), HashRing(num_shards)
            )
            .select("doc_id", "shard")
            .collect()
        )
        for num_shards, num_partitions in ((24, 2), (25, 5))
    )
    assert (
        sum(before[doc_id] != after[doc_id] for doc_id in before) < 3 * len(rows) / 25
    )
    assert np.ptp(np.bincount(list(after.values()), minlength=25)) <= 1
    assert len({(text, before[doc_id]) for doc_id, text in rows}) == len(
        {text for _, text in rows}
    )


def test_shard_bytes_exceed_capacity_by_at_most_one_document(spark):
    assignments = sharding.assign_shards(
        create_documents_df(spark, generate_skewed_corpus(3000, hot=6000)),
        HashRing(10, "bytes"),
    ).collect()
    sizes = [row.size for row in assignments]
    assert np.bincount([row.shard for row in assignments], sizes).max() <= sum(
        sizes
    ) / 10 + max(sizes)
    assert_contiguous_slots(assignments)


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    docs_df = create_documents_df(
        spark, [*generate_skewed_corpus(200), *make_edge_case_rows()]
    )
    ring = HashRing(3)
    sharding.write_shards(docs_df, ring, str(tmp_path / "shards"))
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select("document.*").collect()
    ) == to_multiset(docs_df.collect())
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("count", [0, 5])
def test_fewer_rows_than_shards(spark, count):
    assignments = sharding.assign_shards(
        create_documents_df(spark, [(None, None)] * count), HashRing(24)
    ).collect()
    assert to_multiset(assignments) == to_multiset(
        (None, 8, 0, shard, 0) for shard in range(count)
    )


def test_sample_corpus_is_balanced(spark, sample_extracts):
    assignments = queries.document_shards(spark, sample_extracts("sf0.01")).collect()
    doc_ids = (
        read_table(spark, sample_extracts("sf0.01"), "documents")
        .select("doc_id")
        .collect()
    )
    assert to_multiset(row[:1] for row in assignments) == to_multiset(doc_ids)
    assert np.ptp(np.bincount([row.shard for row in assignments], minlength=24)) <= 1
    assert_contiguous_slots(assignments)


@pytest.mark.parametrize(
    "arguments", [(0,), (4, "keys"), (4, "rows", -0.1), (2**20, "rows", 0, 2)]
)
def test_hash_ring_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        HashRing(*arguments)
