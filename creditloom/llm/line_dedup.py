"""Exact and near-duplicate line removal across a corpus.

Each line is represented by its set of ``shingle``-length code point shingles, or by the whole line if it is
shorter. MinHash LSH generates candidates, which are verified by exact Jaccard similarity. Only the first line of
each connected component is kept, ordered by ``doc_id`` and then position. Lines are split on line feeds. Blank
lines are formatting rather than content, so they are always kept.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm import arrays, verification
from creditloom.llm.corpus import (
    ROW_KEY_COLUMNS,
    Scratch,
    wrap_documents,
    select_keyed_texts,
    materialize_table,
    map_batches,
    slice_text_batches,
    valid_text,
)
from creditloom.llm.postings import Postings, find_shared_postings

_WHITESPACE = " \t\n\r\f\v"

# Size of the per-task cache that avoids recomputing MinHash signatures for repeated lines.
_MAX_CACHED_LINES = 2**18


@dataclass(frozen=True)
class LineSimilarity:
    """Shingle size, Jaccard threshold and LSH banding parameters for near-duplicate line detection."""

    shingle: int = 5
    threshold: float = 0.8
    bands: int = 24
    rows_per_band: int = 7

    def recall(self, similarity: float) -> float:
        """Return the probability that two lines with this similarity collide in at least one band.

        With the defaults, this is 0.996 at a similarity of 0.8 and 0.9999 at 0.85.
        """
        return 1 - (1 - similarity**self.rows_per_band) ** self.bands

    def sets(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of each line's distinct shingles, and the per-line offsets."""
        code_points, offsets = arrays.code_points(lines)
        return arrays.distinct_per_segment(
            *arrays.shingle_hashes(code_points + np.uint32(1), offsets, self.shingle)
        )

    def band_keys(self, lines: pa.Array) -> np.ndarray:
        """Return one LSH key per band and line by hashing the band's MinHash values, each from its own permutation.

        Each odd multiplier produces a new permutation of the hashes. Taking the min and max of the unsigned and
        signed views gives four orderings per permutation, which are assigned to different bands.
        """
        hashes, starts = self._short_hashes(lines)
        orderings = [
            (reducer, values)
            for values in (hashes, hashes.view(np.int32))
            for reducer in (np.minimum, np.maximum)
        ]
        num_hashes = self.bands * self.rows_per_band
        multipliers = arrays.mix(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(
            np.uint32
        ) | np.uint32(1)
        keys = np.repeat(
            np.arange(self.bands, dtype=np.uint64)[:, None] << np.uint64(32),
            len(lines),
            axis=1,
        )
        minhashes = np.empty(keys.shape, np.uint32)
        for row_multipliers in multipliers.reshape(self.rows_per_band, self.bands):
            for band in range(0, self.bands, len(orderings)):
                hashes *= row_multipliers[band]
                for (reducer, values), band_minhashes in zip(
                    orderings, minhashes[band:]
                ):
                    reducer.reduceat(
                        values, starts, out=band_minhashes.view(values.dtype)
                    )
            keys += minhashes
            keys *= np.uint64(arrays.GOLDEN_RATIO_64)
        return keys.view(np.int64)

    def _short_hashes(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a 32-bit hash of the shingle starting at each code point, and each line's start offset.

        The last ``shingle - 1`` positions of a line have no full shingle. They are filled with the line's first
        hash, which does not affect its MinHash values.
        """
        code_points, offsets = arrays.code_points(
            pc.utf8_rpad(lines, self.shingle, "\n")
        )
        hashes = np.zeros(len(code_points), np.uint32)
        multiplier = np.uint32(arrays.GOLDEN_RATIO_64 >> 32)
        for shift in range(self.shingle):
            hashes[: len(code_points) - shift] += code_points[shift:]
            hashes *= multiplier
        hashes ^= hashes >> np.uint32(16)
        hashes *= multiplier
        hashes ^= hashes >> np.uint32(15)
        for offset_from_end in range(1, self.shingle):
            hashes[offsets[1:] - offset_from_end] = hashes[offsets[:-1]]
        return hashes, offsets[:-1]


def _is_blank(line: Column) -> Column:
    # Trimming scans the whole line, so short-circuit on the first character, which rules out nearly all lines.
    return (line < "!") & (F.btrim(line, F.lit(_WHITESPACE)) == "")


def _split_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of non-blank lines, each ``line`` with its row key, its ``position`` in the text and two hashes.

    ``node`` is the line's id. ``check`` resolves ``node`` collisions, a few of which are expected among billions
    of lines.
    """
    for batch in slice_text_batches(batches, 16 * arrays.SLICE_BYTES):
        line_lists = pc.split_pattern(batch["text"], "\n")
        texts, row_indices = (
            line_lists.flatten(),
            line_lists.value_parent_indices().to_numpy(),
        )
        positions = np.arange(len(texts)) - line_lists.offsets.to_numpy()[row_indices]
        lines = pa.record_batch(
            {name: batch[name].take(row_indices) for name in ROW_KEY_COLUMNS}
            | {"position": positions, "line": texts}
        )
        is_blank = pc.or_(
            pc.equal(pc.binary_length(texts), 0), pc.ascii_is_space(texts)
        )
        for line_batch in slice_text_batches(
            [lines.filter(pc.invert(is_blank))], column="line"
        ):
            line_bytes = (
                line_batch["line"]
                .cast(pa.large_binary())
                .to_numpy(zero_copy_only=False)
            )
            digests = np.frombuffer(
                b"".join([hashlib.sha256(line).digest() for line in line_bytes]), "<i8"
            )
            with_node_ids = line_batch.append_column("node", pa.array(digests[::4]))
            yield with_node_ids.append_column(
                "check", pa.array(digests[1::4].astype(np.int32))
            )


def _extract_line_occurrences(texts: DataFrame) -> DataFrame:
    """Return the output of :func:`_split_lines` without the ``line`` column."""

    def extract_occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        for batch in _split_lines(batches):
            yield batch.drop_columns("line").columns

    schema = "row_id long, text_hash long, position int, node long, check int"
    return map_batches(
        texts.select(*ROW_KEY_COLUMNS, valid_text()), extract_occurrences, schema
    )


def _find_candidate_groups(
    texts: DataFrame, num_lines: int, similarity: LineSimilarity, scratch: Scratch
) -> DataFrame:
    """Group the lines that share an LSH bucket, using :func:`verification.build_candidate_groups`."""

    def generate_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[Postings]:
        # Initialize each cache slot with an id that maps to a different slot, to avoid false hits.
        cached_nodes = np.arange(1, _MAX_CACHED_LINES + 1)
        for batch in _split_lines(batches):
            nodes = batch["node"].to_numpy()
            cache_slots = nodes % _MAX_CACHED_LINES
            is_new = cached_nodes[cache_slots] != nodes
            cached_nodes[cache_slots] = nodes
            if is_new.any():
                yield similarity.band_keys(
                    batch["line"].filter(is_new)
                ).ravel(), np.tile(nodes[is_new], similarity.bands)

    buckets = scratch.table(
        find_shared_postings(
            texts.select(*ROW_KEY_COLUMNS, valid_text()),
            generate_postings,
            num_lines * similarity.bands,
        )
    )
    return verification.build_candidate_groups(
        buckets.withColumn("probes", F.lit(True)), scratch
    )


def _filter_candidate_occurrences(
    occurrences: DataFrame, candidates: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return occurrences of lines that repeat or are LSH candidates (``is_candidate``). No others can be removed."""
    node_refs = occurrences.selectExpr("node", "false AS is_candidate").union(
        candidates.selectExpr("node", "true")
    )
    node_counts = node_refs.groupBy("node").agg(
        F.max("is_candidate").alias("is_candidate"), F.count("*").alias("mentions")
    )
    # Materialize this side so Spark can split skewed join partitions, e.g. when one line is a third of the corpus.
    candidate_nodes = scratch.table(node_counts.filter("mentions > 1").drop("mentions"))
    return scratch.table(occurrences.join(candidate_nodes.hint("shuffle_hash"), "node"))


def _extract_line_payloads(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return each distinct ``node`` with its line as ``payload``, extracted from the first text containing it."""

    def extract_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            line_lists = pc.split_pattern(batch["text"], "\n")
            requested = batch["wanted"].flatten()
            starts = line_lists.offsets.take(batch["wanted"].value_parent_indices())
            lines = line_lists.flatten().take(
                pc.add(starts, requested.field("position"))
            )
            yield [requested.field("node"), lines, pc.binary_length(lines)]

    first_occurrences = (
        occurrences.groupBy("node")
        .agg(F.min(F.struct(*ROW_KEY_COLUMNS, "position")).alias("first"))
        .select("node", "first.*")
    )
    by_row = first_occurrences.groupBy(ROW_KEY_COLUMNS).agg(
        F.collect_list(F.struct("node", "position")).alias("wanted")
    )
    source_texts = texts.join(by_row.hint("shuffle_hash"), ROW_KEY_COLUMNS).select(
        valid_text(), "wanted"
    )
    return map_batches(
        source_texts, extract_payloads, "node long, payload string, elements int"
    ).dropDuplicates(["node"])


def _find_lines_to_remove(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the positions of the lines to remove (``removed``) for each row that has any.

    ``borrowed`` counts the removed lines whose first occurrence is in another row. Duplicate rows keep the
    same lines.
    """
    texts = select_keyed_texts(docs)
    threshold = verification.to_exact_fraction(similarity.threshold)
    with Scratch(docs.sparkSession) as scratch:
        occurrences = scratch.table(_extract_line_occurrences(texts))
        groups = _find_candidate_groups(texts, occurrences.count(), similarity, scratch)
        candidates = _filter_candidate_occurrences(occurrences, groups, scratch)
        payloads = scratch.table(
            _extract_line_payloads(texts, candidates.filter("is_candidate"))
        )
        components = scratch.table(
            verification.find_similar_components(
                groups, payloads, similarity.sets, threshold, scratch
            )
        )
        clustered = candidates.join(components, "node", "left").select(
            F.struct(*ROW_KEY_COLUMNS, "position").alias("place"),
            F.coalesce("component", "node").alias("component"),
            F.when(F.col("component").isNull(), F.col("check"))
            .otherwise(0)
            .alias("check"),
        )
        clusters = clustered.groupBy("component", "check").agg(
            F.min("place").alias("first"), F.count("*").alias("copies")
        )
        duplicate_clusters = scratch.table(clusters.filter("copies > 1"))
        duplicates = clustered.join(duplicate_clusters, ["component", "check"]).filter(
            "place != first"
        )
        is_cross_doc = F.col("place").dropFields("position") != F.col(
            "first"
        ).dropFields("position")
        removed_lines = F.sort_array(
            F.collect_set(F.struct("place.position", is_cross_doc.alias("is_borrowed")))
        )
        removals = duplicates.groupBy("place.row_id", "place.text_hash").agg(
            removed_lines.alias("lost")
        )
        cross_doc_count = F.size(F.filter("lost", lambda line: line.is_borrowed)).alias(
            "borrowed"
        )
        return materialize_table(
            removals.select(
                *ROW_KEY_COLUMNS,
                F.col("lost.position").alias("removed"),
                cross_doc_count
            )
        )


def _apply_line_dedup(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each row as a ``document`` struct with its deduplicated text (``kept``) and ``removed`` line positions."""
    joined = wrap_documents(docs).join(
        _find_lines_to_remove(docs, similarity).hint("shuffle_hash"),
        ROW_KEY_COLUMNS,
        "left",
    )
    joined = joined.select(
        "document",
        "removed",
        "borrowed",
        F.split("document.text", "\n", -1).alias("lines"),
    )
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    deduped_text = F.array_join(
        F.transform(kept_positions, lambda position: F.get("lines", position)), "\n"
    )
    return joined.select(
        "document",
        F.when(F.col("removed").isNull(), F.col("document.text"))
        .otherwise(deduped_text)
        .alias("kept"),
        F.coalesce("removed", F.array()).alias("removed"),
        F.coalesce(F.array_size("lines"), F.lit(0)).alias("n_lines"),
        F.try_divide(
            "borrowed", F.size(F.filter("lines", lambda line: ~_is_blank(line)))
        ).alias("borrowed_share"),
    )


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, the original ``n_lines``, ``n_removed`` and ``removed``.

    ``removed`` holds zero-based line numbers. A null text stays null and has no lines. Different texts with the
    same id are ordered by hash. Rows with the same id and text count as one document, and each gets the same
    result. The similarity threshold is inclusive. Null ids sort last, and other columns are ignored.
    """
    return _apply_line_dedup(docs.select("doc_id", "text"), similarity).select(
        "document.doc_id",
        F.col("kept").alias("text"),
        F.col("n_lines").cast("long"),
        F.size("removed").cast("long").alias("n_removed"),
        "removed",
    )


def drop_repeated_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    min_duplicate_ratio: float = 2 / 3,
    max_boilerplate_chars: int = 500,
) -> DataFrame:
    """Deduplicate lines as in :func:`dedup_lines`, keeping all columns and dropping rows reduced to blanks or stubs.

    A stub is the remainder of a near-duplicate document: at least ``min_duplicate_ratio`` of its non-blank lines
    appear in earlier documents, and at least the same fraction of its characters was removed. It must also have
    lost more than ``max_boilerplate_chars`` characters, so a short page with a long header and footer is kept.
    Texts that were already null or blank are also kept.
    """
    original_length = F.length("document.text")
    removed_chars = original_length - F.length("kept")
    is_stub = (
        (removed_chars > max_boilerplate_chars)
        & (removed_chars >= min_duplicate_ratio * original_length)
        & (F.col("borrowed_share") >= min_duplicate_ratio)
    )
    should_drop = (F.size("removed") > 0) & (_is_blank(F.col("kept")) | is_stub)
    # Filter with explode: a plain filter would be pushed below the projection, rebuilding each text twice.
    updated = F.when(
        ~should_drop, F.array(F.col("document").withField("text", F.col("kept")))
    )
    return (
        _apply_line_dedup(docs, similarity)
        .select(F.explode(updated).alias("document"))
        .select("document.*")
    )
