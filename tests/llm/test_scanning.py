"""Tests for PII detection, secret scanning and decontamination. All addresses, numbers and credentials are fake."""

import hashlib
import re
from itertools import combinations, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm import (
    arrays,
    decontamination,
    personal_data,
    queries,
    secret_scan,
    span_examples,
    tagger,
    trigrams,
)
from creditloom.llm.corpus import Scratch
from creditloom.llm.spaced_seeds import SpacedSeeds, match_positions
from creditloom.workspace import create_small_df
from tests.llm import written_examples
from tests.llm.corpora import (
    to_multiset,
    replace_random_tokens,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    words,
)


def uses_python_udf(df) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow|ArrowEval",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )


def reference_rule_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value):
        return (
            sum(
                d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
                for i, d in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.-_+ (é0",
                "b.c",
                "@d.e",
                "1.2",
                "256",
                "0042",
                "4111 1111 ",
                "+49 30 ",
            ]
        ),
        max_size=24,
    )
)
def test_rule_spans_match_reference_regexes(parts):
    assert personal_data.find_rule_spans("".join(parts)) == reference_rule_spans(
        "".join(parts)
    )


def test_rules_avoid_excessive_backtracking_on_long_input():
    assert (
        personal_data.find_rule_spans("a" * 300_000 + " @x " + "9" * 300_000 + ".1.1.1")
        == []
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    return personal_data.train_on_corpus(
        create_documents_df(
            spark,
            [(doc_id, generate_text(rng, 90)) for doc_id in range(200)]
            + make_edge_case_rows(),
        )
    )


def test_tagger_finds_held_out_spans(model):
    examples = span_examples.generate_examples(
        [generate_text(Random(9), 3000)], 400, seed=1
    )
    predictions = model.spans(
        *arrays.code_points(pa.array([text for text, _ in examples]))
    )
    num_correct = sum(
        len(set(spans) & set(predicted))
        for (_, spans), predicted in zip(examples, predictions, strict=True)
    )
    assert num_correct > 0.9 * sum(
        len(spans) for _, spans in examples
    ) and num_correct > 0.9 * sum(map(len, predictions))


def test_tagger_finds_spans_in_handwritten_sentences_without_rules(model):
    examples = list(
        map(written_examples.labelled, written_examples.ANNOTATED_SENTENCES)
    )
    predictions = model.spans(
        *arrays.code_points(pa.array([text for text, _ in examples]))
    )
    actual = {
        (text, *span)
        for (text, _), spans in zip(examples, predictions, strict=True)
        for span in spans
    }
    actual = {span for span in actual if personal_data._is_plausible_span(*span)}
    expected = {(text, *span) for text, spans in examples for span in spans}
    assert len(actual & expected) >= 0.9 * max(len(actual), len(expected))


def test_training_on_labelled_spans_learns_custom_format(spark):
    def make_example(rng):
        prefix = generate_text(rng, 3)
        phone = f"{rng.randrange(10**5):05d}_{rng.randrange(10**5):05d}"
        return f"{prefix} {phone} {generate_text(rng, 3)}", [
            ("phone", len(prefix) + 1, len(prefix) + 12)
        ]

    rows = [
        *map(make_example, [Random(0)] * 300),
        (None, None),
        ("", []),
        ("no spans", None),
        ("x" * 20_000, []),
    ]
    labelled_df = create_small_df(
        spark,
        rows,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )
    texts, spans = zip(*map(make_example, [Random(1)] * 20), strict=True)
    trained_model = personal_data.train_on_spans(labelled_df, steps=100)
    assert trained_model.spans(*arrays.code_points(pa.array(texts))) == list(spans)


def test_query_counts_and_hashes_rule_based_spans(spark, model, tmp_path, monkeypatch):
    monkeypatch.setattr(personal_data, "train_on_corpus", lambda _: model)
    rows = [
        (1, "é 10.0.0.7 or a@b.cd, then +1 202 555 0175 or call (212) 555-0147"),
        (2, None),
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    rule_spans = "email:14:20,ip:2:10,phone:27:42"
    assert sorted(queries.personal_data_spans(spark, str(tmp_path)).collect()) == [
        (
            1,
            1,
            1,
            0,
            1,
            hashlib.sha256(rule_spans.encode()).hexdigest(),
            f"{rule_spans},phone:51:65",
        ),
        (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def test_masking_preserves_edge_case_rows(spark, model):
    masked_df = personal_data.mask_personal_data(
        create_documents_df(spark, make_edge_case_rows()), model
    )
    assert to_multiset(masked_df.collect()) == to_multiset(
        (doc_id, text or "") for doc_id, text in make_edge_case_rows()
    )


def test_spans_are_not_split_at_window_boundaries(model):
    filler = generate_text(Random(4), 200)
    starts = range(tagger.STRIDE - 20, tagger.STRIDE + 4)
    texts = [f"{filler[: start - 1]} (212) 555-0147 {filler}" for start in starts]
    assert model.spans(*arrays.code_points(pa.array(texts))) == [
        [("phone", start, start + 14)] for start in starts
    ]


def test_skipping_clean_text_matches_full_viterbi_decoding(model):
    text, _ = max(
        span_examples.generate_examples([generate_text(Random(1), 500)], 50, seed=2),
        key=lambda e: len(e[1]) - len(e[0]) // 240 * 9,
    )
    code_points, offsets = arrays.code_points(pa.array([text]))
    window = np.zeros((tagger.STRIDE + 2 * tagger.MARGIN, 1), np.uint8)
    window[tagger.MARGIN :][: len(text), 0] = tagger.classify_characters(code_points)
    expected_tags = tagger.viterbi(
        model.emissions(window)[tagger.MARGIN :][: len(text), :, 0],
        offsets,
        model.transitions,
    )
    actual_tags = np.zeros(len(text), int)
    for kind, start, end in model.spans(code_points, offsets)[0]:
        actual_tags[start:end] = 1 + model.kinds.index(kind)
    assert expected_tags.any() and actual_tags.tolist() == expected_tags.tolist()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = tagger.Tagger(
        ("a", "b"), *(w.astype(float) for w in tagger.init_tagger("ab", rng).weights)
    )
    windows = rng.integers(0, 9, (4, 1))
    tags = np.array([[0], [1], [1], [2]])

    def compute_loss():
        scores = network.emissions(windows)[:, :, 0]
        path_scores = {
            path: scores[range(4), path].sum()
            + network.transitions[path[:-1], path[1:]].sum()
            for path in np.ndindex(3, 3, 3, 3)
        }
        emission_loss = (
            np.logaddexp.reduce(scores, axis=1).sum()
            - scores[range(4), tags[:, 0]].sum()
        )
        return (
            np.logaddexp.reduce(list(path_scores.values()))
            - path_scores[0, 1, 1, 2]
            + emission_loss
        )

    for weights, gradient in zip(
        network.weights, tagger.compute_gradients(network, windows, tags), strict=True
    ):
        step = 1e-6 * rng.normal(size=weights.shape)
        loss_before = compute_loss()
        weights += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_tagger_supplements_rules_and_ignores_clean_text(spark, model):
    text = "😀 mail ann.lee@example.org or call (212) 555-0147 about card 4111111111111112 from 10.0.0.7 today"
    rows = [
        (1, text),
        (2, "Version 2.0 of 1999 costs $1,200.50 at 10:30:00 on 2024-01-31"),
        *make_edge_case_rows(),
    ]
    spans = [
        ("email", 7, 26, True),
        ("ip", 83, 91, True),
        ("card", 61, 77, False),
        ("phone", 35, 49, False),
    ]
    result_df = personal_data.find_personal_data(
        create_documents_df(spark, rows), model
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        (doc_id, spans if doc_id == 1 else []) for doc_id, _ in rows
    )
    masked_text = (
        personal_data.mask_personal_data(create_documents_df(spark, rows[:1]), model)
        .first()
        .text
    )
    assert (
        masked_text
        == "😀 mail <EMAIL> or call <PHONE> about card <CARD> from <IP> today"
    )
    assert (
        personal_data.find_personal_data(
            create_documents_df(spark, []), model
        ).collect()
        == []
    )


def reference_secret_spans(text, rules):
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_secrets_match_full_scan(spark):
    rng = Random(8)
    parts = [
        "PassWord",
        "passwd",
        "api_key",
        "APIKEY",
        "token",
        "secret",
        '"',
        "'",
        " ",
        "=",
        ": ",
        "short",
        "😀İ",
        "\n",
        "AKIA",
        "ABCDEFGH234567",
        "0123456789abcdef",
        "abcdef012345678",
        "x+/_.=-yyyyyy",
        "ghp_" + "A1" * 18,
        "xoxb-1234567890",
        "-----BEGIN RSA PRIVATE KEY-----",
        "db://admin:notreal123@host",
        "token=",
        "secret = '",
    ]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randint(1, 30))))
        for doc_id in range(400)
    ]
    rows += [
        rows[0],
        (rows[1][0], rows[2][1]),
        (None, rows[3][1]),
        (500, "token=0123456789abcdef " * 3000),
        *make_edge_case_rows(),
    ]
    result_df = secret_scan.find_secrets(create_documents_df(spark, rows))
    assert not uses_python_udf(result_df)
    assert to_multiset(result_df.collect()) == to_multiset(
        (doc_id, reference_secret_spans(text, secret_scan.RULES))
        for doc_id, text in rows
    )


def test_prebuilt_index_supports_custom_rules(spark):
    docs_df = create_documents_df(
        spark, [(1, "é ACME-1234"), (2, "acme-12"), (3, None)]
    )
    rules = [secret_scan.Rule("acme", "ACME-[0-9]{4}")]
    result_df = secret_scan.find_secrets(docs_df, rules, trigrams.build_index(docs_df))
    assert to_multiset(result_df.collect()) == to_multiset(
        [(1, [("acme", 2, 11)]), (2, []), (3, [])]
    )
    assert secret_scan.find_secrets(create_documents_df(spark, [])).collect() == []


def test_extracts_required_trigrams_from_regex():
    assert trigrams.required_trigrams("AKIA[A-Z0-9]+") == trigrams.Query(
        True, frozenset({"aki", "kia"})
    )
    assert {"pas", "swd", "i_k", "pik", "ken"} <= trigrams.required_trigrams(
        secret_scan.RULES[0].pattern
    ).trigrams()
    for pattern in ("[0-9a-f]{16,}", "abc|d", "(abc)*", r"\p{Alpha}abc", "(?iu)secret"):
        assert trigrams.required_trigrams(pattern) == trigrams.MATCH_ALL


PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "ab", "Ba", "abc", "[ab]", "[^a]", "."]),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(
            ["{}{}", "{}{}", "({}|{})", "({})?{}", "({})+{}", "({}){{2}}{}"]
        ),
        inner,
        inner,
    ),
    max_leaves=7,
)


@settings(max_examples=300, deadline=None)
@given(PATTERNS, st.data())
def test_every_match_satisfies_its_trigram_query(pattern, data):
    text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcB")).lower()

    def is_satisfied(term):
        return (
            term in text
            if isinstance(term, str)
            else (all if term.needs_all else any)(map(is_satisfied, term.terms))
        )

    assert is_satisfied(trigrams.required_trigrams(pattern))


def find_overlapping_items(text, items, seeds):
    doc_tokens = re.findall(r"[^\W_]+", (text or "").lower())
    matched_ids = set()
    for item_id, item_text in items:
        item_tokens = re.findall(r"[^\W_]+", (item_text or "").lower())
        width = min(len(item_tokens), seeds.window)
        if 0 < width <= len(doc_tokens) and set(doc_tokens) & set(item_tokens):
            is_equal = np.array(doc_tokens)[:, None] == np.array(item_tokens)
            match_counts = sum(
                is_equal[
                    i : len(doc_tokens) - width + 1 + i,
                    i : len(item_tokens) - width + 1 + i,
                ].astype(int)
                for i in range(width)
            )
            if match_counts.max() >= width - seeds.tolerance(width):
                matched_ids.add(item_id)
    return sorted(matched_ids)


@pytest.mark.parametrize("broadcast_limit", [decontamination.MAX_BROADCAST_SEEDS, 0])
def test_contamination_matches_brute_force(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", broadcast_limit)
    rng = Random(6)
    passages = [
        words(rng, size, "abcdefgh") for size in (3, 7, 10, 13, 14, 20, 45, 1, 5, 12)
    ]
    passages += [
        passages[6][:prefix_length] + words(rng, 9) for prefix_length in (7, 11, 16)
    ]
    items = [
        (item_id, " ".join(tokens).title() + "?")
        for item_id, tokens in enumerate(passages)
    ]
    items += [items[4], (20, None), (21, "")]
    rows = []
    for doc_id in range(300):
        tokens = rng.choice(passages)[rng.choice((0, 0, 1, 6)) :]
        tokens = replace_random_tokens(
            rng, tokens, min(rng.choice((0, 1, 2, 3, 8)), len(tokens))
        )
        rows.append(
            (
                doc_id,
                ", ".join(
                    [
                        *words(rng, rng.choice((0, 9))),
                        *tokens,
                        *words(rng, rng.choice((0, 9))),
                    ]
                ),
            )
        )
    rows += [
        (None, items[5][1]),
        (400, items[5][1] + items[6][1]),
        (400, items[5][1] + items[6][1]),
        *make_edge_case_rows(),
    ]
    docs_df = create_documents_df(spark, rows)
    benchmark_df = create_small_df(spark, items, "item_id long, text string")
    expected = [
        (
            doc_id,
            bool(item_ids := find_overlapping_items(text, items, SpacedSeeds())),
            item_ids,
        )
        for doc_id, text in rows
    ]
    result_df = decontamination.find_contamination(docs_df, benchmark_df)
    assert not uses_python_udf(result_df)
    assert to_multiset(result_df.drop("overlaps").collect()) == to_multiset(expected)
    assert result_df.where("doc_id = 400").first().overlaps == [
        (0, 20, 5),
        (20, 33, 11),
        (20, 38, 12),
        (20, 65, 6),
    ]


def test_contamination_detects_short_items_and_cjk_text(spark):
    sentence = "".join(chr(0x4E00 + 7 * i) for i in range(40))
    items = [
        (1, "Who wrote the first dictionary?"),
        (2, f"{sentence}。"),
        (3, "これはなんですか"),
    ]
    rows = [
        (1, "who wrote the first dictionary"),
        (2, "Who wrote the second dictionary?"),
        (3, f"abc{sentence[:9]}猫{sentence[10:20]}"),
        (4, f"{sentence[:10]} 質問:これはなんですか?"),
    ]
    docs_df = create_documents_df(spark, rows)
    benchmark_df = create_small_df(spark, items, "item_id long, text string")
    result_df = decontamination.find_contamination(docs_df, benchmark_df).select(
        "doc_id", "overlaps"
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        [(1, [(0, 5, 1)]), (2, []), (3, [(1, 21, 2)]), (4, [(12, 20, 3)])]
    )
    assert decontamination.drop_contaminated(
        docs_df, benchmark_df, SpacedSeeds(words_per_substitution=5)
    ).isEmpty()


@pytest.mark.parametrize("stem_words", [7, 10])
def test_prefix_shared_by_all_items_produces_no_seed_hits(spark, stem_words):
    rng = Random(stem_words)
    prefix = generate_text(rng, stem_words)
    items, rows = (
        [(i, " ".join([prefix, *words(rng, 12, letters)])) for i in range(1000)]
        for letters in ("abcdefghijklm", "nopqrstuvwxyz")
    )
    benchmark_df = create_small_df(spark, items, "item_id long, text string")
    with Scratch(spark) as scratch:
        windows_df = decontamination._build_benchmark_windows(
            benchmark_df, SpacedSeeds()
        ).drop("item_id")
        index_df = scratch.table(
            decontamination._select_rarest_seeds(windows_df, SpacedSeeds(), scratch)
        )
        hits_df = decontamination._find_seed_hits(
            create_documents_df(spark, [*rows, (-1, items[0][1])]),
            index_df,
            SpacedSeeds().window,
        )
        assert {row.row_id for row in hits_df.collect()} == {-1}


@pytest.mark.parametrize(
    "seeds",
    [SpacedSeeds(), SpacedSeeds(("##-#", "###"), 9, 1, words_per_substitution=3)],
)
def test_seed_covers_tolerate_all_allowed_substitutions(seeds):
    for length in range(1, seeds.window + 1):
        position_sets = [
            set(match_positions(*placement)) for placement in seeds.placements(length)
        ]
        assert seeds.covers(length) and all(
            max(positions) < length for positions in position_sets
        )
        for cover, substituted in product(
            seeds.covers(length), combinations(range(length), seeds.tolerance(length))
        ):
            assert any(position_sets[i].isdisjoint(substituted) for i in cover)


def test_contamination_handles_empty_tables(spark):
    benchmark_df = create_small_df(
        spark, [(None, generate_text(Random(0), 20))], "item_id long, text string"
    )
    docs_df = create_documents_df(spark, [(1, generate_text(Random(0), 20)), (2, None)])
    assert (
        decontamination.find_contamination(
            create_documents_df(spark, []), benchmark_df
        ).collect()
        == []
    )
    assert (
        decontamination.drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 2
    )
    assert (
        decontamination.drop_contaminated(docs_df, benchmark_df).collect()
        == docs_df.where("doc_id = 2").collect()
    )


def test_rejects_masks_that_can_miss_overlaps():
    with pytest.raises(ValueError, match="can miss"):
        SpacedSeeds(masks=("######",))
