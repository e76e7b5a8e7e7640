"""End-to-end tests for the corpus pipeline, using a synthetic corpus with one case per stage."""

from random import Random

from pyspark.sql import functions as F

import corpus_pipeline
from creditloom.sources.tables import save_table
from creditloom.workspace import create_small_df
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    words,
)


def write_input_tables(spark, folder, rows, benchmark_text):
    create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    ).write.parquet(f"{folder}/documents.parquet")
    create_small_df(
        spark, [(1, 1), (2, 0), (3, None)], "doc_id long, toxic int"
    ).write.parquet(f"{folder}/labels.parquet")
    create_small_df(
        spark, [(0, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = Random(0)
    benchmark_text = generate_text(rng, 20)
    footer = generate_text(rng, 12)
    story_tokens = words(rng, 120)
    rewrapped_text = "\n".join(
        " ".join(story_tokens[pos : pos + 10]) for pos in range(0, 120, 10)
    )
    rows = [
        (1, f"{generate_text(rng, 30)} you stupid worthless idiot"),
        (2, f"{generate_text(rng, 30)}\n{footer}"),
        (3, f"{(body := generate_text(rng, 30))}\n{footer}!"),
        (4, " ".join(story_tokens)),
        (6, rewrapped_text),
        (7, f"{generate_text(rng, 30)} {benchmark_text} {generate_text(rng, 30)}"),
        *make_edge_case_rows(),
    ]
    write_input_tables(spark, tmp_path, rows, benchmark_text)
    tokens_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    remaining_ids = to_multiset((doc_id,) for doc_id, _ in rows)
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, ([1], [], [6, 9020], [7])
    ):
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        remaining_ids -= to_multiset((doc_id,) for doc_id in dropped_ids)
        assert (
            stage_df.schema == docs_df.schema
            and to_multiset(stage_df.select("doc_id").collect()) == remaining_ids
        )
    assert stage_df.filter("doc_id = 3").select(
        "text", "n_chars", "kept"
    ).collect() == [(body, len(body), "own kept")]
    assert (
        to_multiset(tokens_df.filter("round_trip").select("doc_id").collect())
        == remaining_ids
    )


def test_stages_preserve_input_columns_when_collected_and_when_written(spark, tmp_path):
    rng = Random(1)
    lines = [generate_text(rng, 15) for _ in range(12)]
    footer = generate_text(rng, 40)
    benchmark_text = generate_text(rng, 20)
    texts = [
        "\n".join([*lines, footer]),
        "\n".join([generate_text(rng, 15), *lines[1:-1], generate_text(rng, 15)]),
        f"{(body := generate_text(rng, 6))}\n{footer}",
        "\n".join([repeated_line := generate_text(rng, 5)] * 9),
        "you stupid worthless idiot",
        f"see {benchmark_text}",
        None,
    ]
    write_input_tables(spark, tmp_path, [], benchmark_text)
    rows = [
        (doc_id, text, f"l{doc_id}", None, [doc_id])
        for doc_id, text in enumerate(texts, 10)
    ]
    schema = "doc_id long, text string, lang string, source string, removed array<int>"
    docs_df = save_table(
        create_small_df(spark, rows, schema).coalesce(1), f"{tmp_path}/stored"
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_df = stage(spark, docs_df, str(tmp_path))
        docs_df = save_table(stage_df, f"{tmp_path}/{name}")
        assert to_multiset(stage_df.collect()) == to_multiset(docs_df.collect())
    # The near-duplicate with two changed lines is dropped entirely; documents 12 and 13 only lose their duplicate lines.
    trimmed_rows = [
        (12, body, "l12", None, [12]),
        (13, repeated_line, "l13", None, [13]),
    ]
    assert to_multiset(docs_df.collect()) == to_multiset(
        [rows[0], *trimmed_rows, rows[6]]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_input_tables(spark, tmp_path, [], None)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
