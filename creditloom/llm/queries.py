"""Queries that run each corpus operator with its production settings on the tables in a data directory."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm import (
    clustering,
    decontamination,
    jaccard_join,
    language,
    line_dedup,
    periodic_runs,
    personal_data,
    repeated_windows,
    secret_scan,
    sentence_pieces,
    sharding,
    toxicity,
)
from creditloom.llm.corpus import in_fold, read_documents, read_table, format_spans
from creditloom.workspace import repartition_small_input, create_small_df


def _span_summary(base_spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Return per-kind counts and a digest of the rule-based spans, for comparing runs, plus all spans as text."""

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return [
        *map(count_kind, kinds),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    ]


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the personal data spans in each document, with counts of the rule-based matches."""
    docs = read_documents(spark, data_dir)
    pii_df = personal_data.find_personal_data(docs, personal_data.train_on_corpus(docs))
    return pii_df.select(
        "doc_id",
        *_span_summary(
            F.filter("spans", lambda span: span.by_rule), personal_data.KINDS
        ),
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    return sentence_pieces.encode(
        read_documents(spark, data_dir), sentence_pieces.PieceModel.load()
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the corpus and flagging the rest ``held_out``."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    predictions = language.identify_language(
        docs, language.train(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential spans in each document, with match counts for the generic rules."""
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    base_spans = F.filter("spans", lambda span: span.kind.isin(kinds))
    return secret_scan.find_secrets(read_documents(spark, data_dir)).select(
        "doc_id", *_span_summary(base_spans, kinds)
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items that overlap each document."""
    return decontamination.find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on four fifths of the corpus and flagging the rest ``held_out``."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = toxicity.train(
        docs.filter(~held_out), read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings and return per-document removal counts and a digest of the remainder."""
    removed_bytes = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return repeated_windows.remove_repeats(
        read_documents(spark, data_dir), length=200
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return line_dedup.dedup_lines(read_documents(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class at a Jaccard threshold of 0.85 on four-word shingles."""
    return jaccard_join.near_duplicates(
        read_documents(spark, data_dir), width=4, threshold=0.85
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards whose row counts differ by at most one.

    ``grown_shard`` is null: with bounded loads, a row's shard after resizing depends on other rows, not just its key.
    """
    ring = sharding.HashRing(shards=24, balance="rows")
    return sharding.assign_shards(read_documents(spark, data_dir), ring).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit(ring.balance).alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 16 clusters after three iterations, with inertias and a centroid digest."""
    embeddings = repartition_small_input(read_table(spark, data_dir, "embeddings"))
    result = clustering.cluster_embeddings(
        embeddings, clusters=16, dimensions=64, rounds=3
    )
    digests = (
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in result.centroids
    )
    total_inertia = clustering.as_long(sum(result.inertias))
    summaries = create_small_df(
        spark,
        (
            (i, clustering.as_long(result.inertias[i]), total_inertia, digest)
            for i, digest in enumerate(digests)
        ),
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return result.assignments.join(F.broadcast(summaries), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, first longest run, and digests of the runs and collapsed text."""
    longest = F.get(
        "runs",
        F.array_position("runs.length", F.array_max("runs.length")).cast("int") - 1,
    )
    lines = F.transform(
        "runs",
        lambda run: F.concat(
            F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")
        ),
    )
    return (
        periodic_runs.find_runs(docs, min_words=6, min_repeats=4)
        .withColumn("longest", longest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "longest.*",
            F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
