"""Tests for tokenization, fingerprinting, language identification and toxicity. All abusive sentences are synthetic."""

import math
import os
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from creditloom.llm import (
    arrays,
    label_model,
    language,
    queries,
    sentence_pieces,
    toxicity,
    winnowing,
)
from creditloom.llm.corpus import read_table
from creditloom.llm.sentence_pieces import PieceModel
from creditloom.llm.toxicity_voters import (
    VoterEnsemble,
    Voter,
    TokenizedTexts,
    adapt_voters,
)
from creditloom.workspace import create_small_df
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    words,
)


@pytest.fixture(scope="module")
def serialized():
    return Path(os.environ["TOKENIZER_DIR"], sentence_pieces.DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def pieces(serialized):
    return PieceModel.parse(serialized)


def generate_random_texts():
    rng = Random(0)
    parts = [
        *"aeinrst  \n\t.,0é中😀\x00",
        "the",
        "ing",
        "    ",
        "<s>",
        "<0x41>",
        "====",
        "Привет",
        "tion",
    ]
    return ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(1500)] + [
        " " * 70,
        generate_text(rng, 2000),
    ]


def test_token_ids_match_sentencepiece(serialized, pieces):
    texts = generate_random_texts()
    assert pieces.encode(pa.array(texts)).to_pylist() == SentencePieceProcessor(
        model_proto=serialized
    ).encode(texts)


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_segmentation_score_matches_sentencepiece(serialized, byte_fallback):
    # Reuse the vocabulary as a unigram model with random scores.
    model = sentencepiece_model_pb2.ModelProto.FromString(serialized)
    rng = Random(1)
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        model.trainer_spec.UNIGRAM,
        byte_fallback,
    )
    for entry in model.pieces:
        entry.score = -rng.randint(2**10, 2**13) / 2**9
        if entry.type == entry.BYTE and not byte_fallback:
            entry.type = entry.CONTROL
    texts = generate_random_texts()[:1500]
    unigram_proto = model.SerializeToString()
    actual = PieceModel.parse(unigram_proto).encode(pa.array(texts))
    expected = SentencePieceProcessor(model_proto=unigram_proto).encode(texts)
    for actual_ids, expected_ids in zip(actual.to_pylist(), expected, strict=True):
        assert sum(model.pieces[token_id].score for token_id in actual_ids) == sum(
            model.pieces[token_id].score for token_id in expected_ids
        )


def test_encode_decode_round_trip(spark, pieces):
    rows = [*enumerate(generate_random_texts()[:100]), *make_edge_case_rows()]
    tokens_df = sentence_pieces.encode(create_documents_df(spark, rows), pieces)
    assert tokens_df.filter("NOT round_trip OR n_tokens != size(token_ids)").isEmpty()
    assert to_multiset(
        sentence_pieces.decode(tokens_df, pieces).collect()
    ) == to_multiset((doc_id, text or "") for doc_id, text in rows)
    assert (
        sentence_pieces.encode(create_documents_df(spark, []), pieces).collect() == []
    )
    malformed_df = create_small_df(
        spark,
        [(1, None), (2, [1, None, 3 + 0xFF, 2])],
        "doc_id long, token_ids array<int>",
    )
    assert to_multiset(
        sentence_pieces.decode(malformed_df, pieces).collect()
    ) == to_multiset([(1, ""), (2, "�")])


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("ab😀\x00", max_size=40), min_size=1, max_size=5),
    st.integers(1, 7),
    st.integers(1, 9),
)
def test_winnowing_selects_the_rightmost_minimum_of_each_window(
    texts, kgram_size, window_size
):
    entries, offsets = winnowing.winnow(pa.array(texts), kgram_size, window_size)
    for text, fingerprints in zip(texts, np.split(entries, offsets[1:-1]), strict=True):
        kgrams = (
            [
                text[i : i + kgram_size]
                for i in range(max(len(text) - kgram_size + 1, 1))
            ]
            if text
            else []
        )
        hashes = [
            int(
                arrays.rolling_hashes(
                    np.array([ord(c) + 1 for c in kgram]), kgram_size
                )[0]
            )
            for kgram in kgrams
        ]
        starts = range(max(len(kgrams) - window_size + 1, 1)) if kgrams else ()
        expected_positions = {
            min(
                range(s, min(s + window_size, len(kgrams))),
                key=lambda i: (hashes[i] >> 32, -i),
            )
            for s in starts
        }
        assert [(int(h) % 2**64, int(i)) for h, i in fingerprints] == [
            (hashes[i], i) for i in sorted(expected_positions)
        ]


def test_winnowing_locates_shared_passage_at_guarantee_threshold(spark):
    rng = Random(3)
    length = winnowing.KGRAM_SIZE + winnowing.WINDOW_SIZE - 1
    passages = [generate_text(rng, 30)[:length] for _ in range(40)]
    rows = [
        (
            n + 100 * side,
            generate_text(rng, 40)[: 50 + 70 * side] + text + generate_text(rng, 9),
        )
        for n, text in enumerate(passages)
        for side in (0, 1)
    ]
    index_df = winnowing.build_fingerprint_index(create_documents_df(spark, rows))
    pairs_df = (
        index_df.alias("a")
        .join(index_df.alias("b"), "hash")
        .filter("a.doc_id < b.doc_id")
    )
    result_df = pairs_df.selectExpr(
        "a.doc_id", "b.doc_id", "b.position - a.position"
    ).distinct()
    assert to_multiset(result_df.collect()) == to_multiset(
        (n, n + 100, 70) for n in range(40)
    )


def test_fingerprints_handle_edge_case_rows(spark):
    rows = make_edge_case_rows()
    expected = [
        (
            doc_id,
            winnowing.winnow(
                pa.array([text or ""]), winnowing.KGRAM_SIZE, winnowing.WINDOW_SIZE
            )[0].tobytes(),
        )
        for doc_id, text in rows
    ]
    assert to_multiset(
        winnowing.compute_fingerprints(create_documents_df(spark, rows)).collect()
    ) == to_multiset(expected)
    similarity_df = winnowing.compare_fingerprints(
        create_documents_df(spark, rows).withColumn("same", F.col("text")),
        ["same", "kept"],
    )
    assert set(
        map(tuple, similarity_df.select("same_likeness", "kept_likeness").collect())
    ) == {(1.0, 0.0)}
    assert (
        winnowing.compute_fingerprints(create_documents_df(spark, [])).collect() == []
    )


def test_jaccard_similarity_and_index_match_selected_kgrams(spark):
    def get_fingerprints(text):
        return winnowing.winnow(
            pa.array([text or ""]), winnowing.KGRAM_SIZE, winnowing.WINDOW_SIZE
        )[0]

    def get_kgrams(text):
        return {
            text[i : i + winnowing.KGRAM_SIZE]
            for i in get_fingerprints(text)["position"].tolist()
        }

    rng = Random(5)
    text = generate_text(rng, 300)
    pairs = [
        (prefix_length, text, text[:prefix_length] + generate_text(rng, 100))
        for prefix_length in range(200, 2200, 400)
    ]
    result_df = winnowing.compare_fingerprints(
        create_small_df(spark, pairs, "doc_id long, text string, other string"),
        ["other"],
    )
    expected = [
        (
            doc_id,
            len(get_kgrams(a) & get_kgrams(b)) / len(get_kgrams(a) | get_kgrams(b)),
        )
        for doc_id, a, b in pairs
    ]
    assert sorted(result_df.select("doc_id", "other_likeness").collect()) == expected
    assert all(0 < similarity < 1 for _, similarity in expected)
    expected_entries = (
        (doc_id, *entry)
        for doc_id, doc_text in make_edge_case_rows()
        for entry in get_fingerprints(doc_text).tolist()
    )
    assert to_multiset(
        winnowing.build_fingerprint_index(
            create_documents_df(spark, make_edge_case_rows())
        ).collect()
    ) == to_multiset(expected_entries)


def test_language_scores_match_naive_bayes(spark):
    def get_ngrams(text):
        return [
            f" {text} "[i : i + n]
            for n in range(1, 5)
            for i in range(len(text) + 3 - n)
        ]

    examples = [("abab ab", "x"), ("ba", "x"), ("bbc cb", "y")]
    invalid_examples = [(None, "y"), ("12 !", "y"), ("cccc", None)]
    model = language.train(
        create_small_df(spark, examples + invalid_examples, "text string, lang string")
    )
    ngrams_by_lang = {
        lang: [
            ngram
            for text, label in examples
            if label == lang
            for ngram in get_ngrams(text)
        ]
        for lang in "xy"
    }
    vocab = set(ngrams_by_lang["x"] + ngrams_by_lang["y"])
    x, y = (
        prior
        * math.prod(
            (ngrams_by_lang[lang].count(g) + 0.1)
            / (len(ngrams_by_lang[lang]) + 0.1 * len(vocab))
            for g in get_ngrams("bc a")
            if g in vocab
        )
        for lang, prior in (("x", 2), ("y", 1))
    )
    result = language.identify_language(
        create_documents_df(spark, [(1, "BC, 7 a!")]), model
    ).first()
    assert (result.lang_pred, result.score) == (
        "x" if x > y else "y",
        pytest.approx(max(x, y) / (x + y), abs=1e-5),
    )

    rows = make_edge_case_rows()
    result = language.identify_language(
        create_documents_df(spark, rows), model
    ).selectExpr("doc_id", "lang_pred = 'und'", "score = 0")
    assert to_multiset(result.collect()) == to_multiset(
        (i, *[not any(map(str.isalpha, text or ""))] * 2) for i, text in rows
    )


def test_language_identification_handles_empty_training_set_and_ties(spark):
    docs_df = create_documents_df(spark, [(1, "word")])
    empty_model = language.train(create_small_df(spark, [], "text string, lang string"))
    assert language.identify_language(docs_df, empty_model).collect() == [
        (1, "und", 0.0)
    ]
    tied_model = language.train(
        create_small_df(
            spark, [("word", "b"), ("word", "a")], "text string, lang string"
        )
    )
    assert language.identify_language(docs_df, tied_model).collect() == [(1, "a", 0.5)]
    assert (
        language.identify_language(create_documents_df(spark, []), tied_model).collect()
        == []
    )


@pytest.mark.parametrize("max_weights", [language.MAX_WEIGHTS, 150_000])
def test_language_identification_scales_to_1000_languages(spark, max_weights):
    rng = Random(0)
    alphabets = {
        f"l{i}": "".join(map(chr, rng.sample(range(0x4E00, 0x9000), 3)))
        for i in range(1000)
    }
    examples = [
        (" ".join(words(rng, 80, letters)), lang) for lang, letters in alphabets.items()
    ]
    model = language.train(
        create_small_df(spark, examples, "text string, lang string"),
        max_weights=max_weights,
    )
    assert len(model.languages) == 1000 and len(model.gains) <= max_weights
    assert (model.folded_bits > 0) == (max_weights < language.MAX_WEIGHTS)
    rows = [
        (doc_id, " ".join(words(rng, 20, letters)))
        for doc_id, letters in enumerate(alphabets.values())
    ]
    assert (
        language.identify_language(create_documents_df(spark, rows), model)
        .filter("lang_pred != concat('l', doc_id)")
        .isEmpty()
    )


def test_held_out_language_accuracy(spark, sample_extracts):
    data_dir = sample_extracts("sf0.01")
    eval_df = (
        queries.languages(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "documents"), "doc_id")
    )
    assert eval_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97


def test_label_model_recovers_accuracies_and_duplicate_voter_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(40_000) < 0.3
    vote_probs = np.array([[0.02, 0.05, 0.2, 0.03, 0.7], [0.7, 0.6, 0.5, 0.5, 0.1]])
    votes = rng.random((len(true_labels), 5)) < vote_probs[true_labels.astype(int)]
    votes = np.column_stack([votes, votes[:, 2]])
    is_positive = np.array([True, True, True, True, False, True])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = label_model.fit(
        patterns, np.full(len(counts), label_model.UNKNOWN), counts, is_positive
    )
    true_accuracies = [
        (true_labels[votes[:, voter]] == is_positive[voter]).mean()
        for voter in range(6)
    ]
    assert model.prior == pytest.approx(
        0.3, abs=0.04
    ) and model.accuracies == pytest.approx(true_accuracies, abs=0.06)
    assert model.correlations[2, 5] > 0.95 and abs(model.correlations[0, 1]) < 0.1
    assert model.parents[5] == 2 or model.parents[2] == 5


def test_posterior_matches_enumerated_joint_distribution():
    vote_probs = np.random.default_rng(1).uniform(0.1, 0.9, (4, 2, 2))
    parents = [-1, 0, 0, -1]
    model = label_model.LabelModel(
        0.3, np.array(parents), vote_probs, np.zeros(4), np.eye(4)
    )
    patterns = list(np.ndindex(2, 2, 2, 2))
    joint = np.array([[0.7, 0.3]] * 16)
    for (row, votes), label, (voter, parent) in product(
        enumerate(patterns), (0, 1), enumerate(parents)
    ):
        prob = vote_probs[voter, label, votes[parent] if parent >= 0 else 0]
        joint[row, label] *= prob if votes[voter] else 1 - prob
    assert joint.sum() == pytest.approx(1)
    posterior = model.posterior(
        np.array(patterns, bool), np.full(16, label_model.UNKNOWN)
    )
    assert posterior == pytest.approx(joint[:, 1] / joint.sum(axis=1))


def test_logistic_regression_weights_match_gradient_descent():
    rng = np.random.default_rng(2)
    features = rng.integers(0, 2, (80, 4)).astype(float)
    targets = rng.random(80)
    prior = rng.normal(size=4)
    weights = np.zeros(4)
    for _ in range(5000):
        weights -= 0.02 * (
            features.T @ (1 / (1 + np.exp(-features @ weights)) - targets)
            + 0.1 * (weights - prior)
        )
    assert toxicity._fit_logistic_regression(features, targets, prior) == pytest.approx(
        weights, abs=1e-3
    )


def test_long_texts_do_not_truncate_training_sample(spark):
    rows = [
        (doc_id, "word " * (400 if doc_id % 20 == 0 else 1)) for doc_id in range(300)
    ]
    docs_df = create_documents_df(spark, rows)
    texts, _ = toxicity._collect_sample(
        docs_df,
        docs_df.select(toxicity._sampling_hash(), F.octet_length("text").alias("size")),
        300,
        2100,
    )
    assert len(texts) == 285
    assert toxicity._select_within_budget([4, 9, 5, 2, 1], 10).tolist() == [
        True,
        False,
        True,
        False,
        True,
    ]


def test_known_labels_propagate_to_unlabelled_rows_with_same_votes():
    # Three voters agree, a fourth is the only one to flag other toxic rows, and a fifth votes when the rest abstain.
    votes = np.array([[1, 1, 1, 0, 0], [0, 0, 0, 1, 0], [0, 0, 0, 0, 1]] * 2, bool)
    labels = np.array([1, 1, 0, *[label_model.UNKNOWN] * 3])
    counts = np.array([70, 30, 900, 7_000, 3_000, 90_000])
    model = label_model.fit(
        votes, labels, counts, np.array([True, True, True, True, False])
    )
    assert model.posterior(votes, labels)[3:] == pytest.approx([1, 1, 0], abs=0.1)


def test_toxicity_learns_unlisted_abuse_and_harmless_listed_words(spark):
    rng = Random(2)

    def make_text(doc_id):
        phrases = [
            "you idiot",
            "what a MORON!",
            f"grub{words(rng, 1)[0]}",
            "the trash can",
        ]
        return f"{generate_text(rng, 30)} {phrases[doc_id % 10] if doc_id % 10 < 4 else ''} {generate_text(rng, 30)}"

    docs_df = create_documents_df(
        spark,
        [(doc_id, make_text(doc_id)) for doc_id in range(600)] + make_edge_case_rows(),
    )
    labels = [(doc_id, int(doc_id % 10 < 3)) for doc_id in range(200)] + [
        (0, 1),
        (5, 1),
        (300, None),
        (None, 1),
    ]
    model = toxicity.train(
        docs_df.filter("doc_id IS NULL OR doc_id NOT BETWEEN 400 AND 599"),
        create_small_df(spark, labels, "doc_id long, toxic int"),
    )
    is_toxic = F.expr("coalesce(doc_id < 600 AND doc_id % 10 < 3, false)")
    scored_df = toxicity.score(docs_df, model)
    assert (
        scored_df.count() == docs_df.count()
        and scored_df.filter(F.col("predicted") != is_toxic.cast("int")).isEmpty()
    )
    assert to_multiset(toxicity.drop_toxic(docs_df, model).collect()) == to_multiset(
        docs_df.filter(~is_toxic).collect()
    )


def test_voter_requires_min_distinct_words_and_min_share():
    voter = Voter("pair", True, "grub slug mud*", at_least=2, min_share=0.01)
    texts = pa.array(
        [
            "grub SLUG",
            "grub grub grub",
            "muddy mudlark",
            "grub slug " + "leaf " * 300,
            "",
        ]
    )
    assert VoterEnsemble([voter]).votes(texts, TokenizedTexts(texts))[
        :, 0
    ].tolist() == [True, False, True, False, False]


def test_ambiguous_words_trigger_vote_only_when_cooccurring():
    rng = Random(3)
    ambiguous_words = words(rng, 12)

    def make_text(count):
        return " ".join(words(rng, 40) + rng.sample(ambiguous_words, count))

    counts = [3] * 60 + [1] * 60 + [0] * 100
    voters = adapt_voters(pa.array(map(make_text, counts)), np.array(counts) == 3)
    held_out_texts = pa.array(map(make_text, [3] * 20 + [1] * 20))
    votes = VoterEnsemble(voters).votes(held_out_texts, TokenizedTexts(held_out_texts))[
        :, [voter.name == "suggestive_2" for voter in voters]
    ]
    assert votes[:, 0].tolist() == [True] * 20 + [False] * 20


def test_toxicity_falls_back_to_voters_without_training_data(spark):
    model = toxicity.train(create_documents_df(spark, []))
    scored_df = toxicity.score(
        create_documents_df(spark, [(1, "stupid loser"), (2, "good day"), (3, None)]),
        model,
    )
    assert to_multiset(
        scored_df.select("doc_id", "predicted").collect()
    ) == to_multiset([(1, 1), (2, 0), (3, 0)])
    assert toxicity.score(create_documents_df(spark, []), model).collect() == []


def test_held_out_toxicity_accuracy(spark, sample_extracts):
    data_dir = sample_extracts("sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    eval_df = scored_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    metric_exprs = "avg(int(toxic = predicted))", "sum(toxic * predicted) / sum(toxic)"
    accuracy, recall = eval_df.selectExpr(*metric_exprs).first()
    assert accuracy > 0.98 and recall > 0.9
