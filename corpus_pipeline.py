"""Prepare raw documents for training: filter toxic content, deduplicate, decontaminate, then tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` and
``benchmark`` tables. Every stage but the last returns the retained rows with all input columns,
regardless of their names. All stages accept an empty table. Null or empty text is never flagged or treated
as a duplicate, and produces no tokens. Null ids sort last, and one row from each set of duplicates is retained.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    sentence_pieces,
    toxicity,
)
from creditloom.llm.corpus import read_table
from creditloom.sources.tables import save_table
from creditloom.workspace import resolve_output_dir, repartition_small_input


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a weakly supervised classifier trained on these documents and all their labels."""
    docs = repartition_small_input(docs)
    return toxicity.drop_toxic(
        docs, toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines, keeping the first occurrence, and drop documents left blank or too short."""
    deduped_df = line_dedup.drop_repeated_lines(repartition_small_input(docs))
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join.drop_near_duplicates(
        repartition_small_input(docs), width=5, threshold=0.8
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 13-gram with a benchmark item, allowing up to two mismatched words."""
    return decontamination.drop_contaminated(
        repartition_small_input(docs), read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    return sentence_pieces.encode(
        repartition_small_input(docs), sentence_pieces.PieceModel.load()
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result under ``output`` or the shared directory."""
    output_dir = resolve_output_dir(spark, "corpus_pipeline", output)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
