"""Tests for substring, document and line deduplication and their building blocks, checked against brute force."""

import hashlib
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from functools import partial
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm import (
    arrays,
    jaccard_join,
    line_dedup,
    prefix_filter,
    queries,
    repeated_windows,
    union_find,
    verification,
)
from creditloom.llm.corpus import MAX_ID, Scratch, read_table
from creditloom.llm.postings import find_shared_postings
from creditloom.workspace import create_small_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    to_multiset,
    find_connected_components,
    replace_random_tokens,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    words,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_substring_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[pos : pos + length]
        for data in texts
        for pos in range(len(data) - length + 1)
    )
    for (doc_id, _), data in zip(rows, texts, strict=True):
        duplicate_mask = np.zeros(len(data) + 1, bool)
        for pos in range(len(data) - length + 1):
            if window_counts[data[pos : pos + length]] > 1:
                duplicate_mask[pos : pos + length] = True
        spans = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(data), spans, np.frombuffer(data, np.uint8)[
            ~duplicate_mask[:-1]
        ].tobytes()


@pytest.mark.parametrize(("length", "crowd"), [(200, 500), (45, 2)])
def test_repeated_windows_match_brute_force(spark, monkeypatch, length, crowd):
    monkeypatch.setattr(repeated_windows, "MIN_CROWD", crowd)
    monkeypatch.setattr(repeated_windows, "MAX_CROWD", crowd)
    rng = Random(7)
    passage = generate_text(rng, 70)
    letters = "".join(rng.choices(string.ascii_letters, k=3 * length))
    texts = [
        f"{generate_text(rng, rng.randint(0, 40))} {passage[rng.randint(0, 60):]} {generate_text(rng, 9)}"
        for _ in range(40)
    ]
    full_window = letters[:length]
    short_window = letters[length : 2 * length - 1]
    split_window = letters[2 * length :]
    texts += [
        f"1{full_window}2",
        f"3{full_window}4",
        f"5{short_window}6",
        f"7{short_window}8",
        split_window,
        split_window[:20],
        split_window[20:],
    ]
    texts += [
        "abc" * length,
        "z" * length,
        "y" * (length + 1),
        (repeated_text := generate_text(rng, 50)) + " é " + repeated_text,
    ]
    texts += ["".join(rng.choices("01", weights=(30, 1), k=900)) for _ in range(4)]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = repeated_windows.remove_repeats(
        create_documents_df(spark, rows), length
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        reference_substring_dedup(rows, length)
    )


def word_shingles(text, width):
    tokens = re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(ASCII_LOWER))
    return {
        tuple(tokens[pos : pos + width])
        for pos in range(max(len(tokens) - width + 1, 1))
    } - {()}


def reference_jaccard_clusters(rows, width, threshold_percent):
    rows = sorted(rows, key=lambda row: MAX_ID if row[0] is None else row[0])
    shingle_sets = [word_shingles(text, width) for _, text in rows]

    def is_similar(left, right):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        return overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        )

    return [
        (row[0], len(shingles), rows[label][0])
        for row, shingles, label in zip(
            rows, shingle_sets, find_connected_components(len(rows), is_similar)
        )
    ]


def generate_near_duplicates():
    rng, texts = Random(3), []
    boilerplate = words(rng, 90)
    for size in (1, 3, 4, 9, 10, 15, 23, 30, 43, 64, 95, 140, 300):
        base = words(rng, size)
        texts += [
            base,
            [word.upper() for word in base],
            base[1:],
            base + words(rng, max(size // 7, 1)),
        ]
        texts += [
            replace_random_tokens(rng, base, min(num_replacements, size))
            for num_replacements in (1, 1, 2, 3, 6)
        ]
    cluster_tokens = words(rng, 110)
    chain_tokens = words(rng, 400)
    texts += [
        replace_random_tokens(rng, cluster_tokens, rng.choice((1, 1, 2, 3)))
        for _ in range(70)
    ]
    texts += [chain_tokens[start : start + 100] for start in range(0, 300, 7)]
    texts += [boilerplate + words(rng, rng.randint(5, 30)) for _ in range(40)]
    # Boundary case: sharing 17 of 20 shingles gives a Jaccard similarity of exactly 0.85.
    texts += [(boundary_tokens := words(rng, 23)), boundary_tokens[:20]]
    rng.shuffle(texts)
    return [
        (doc_id, rng.choice(" \t\n").join(tokens))
        for doc_id, tokens in enumerate(texts)
    ]


@pytest.mark.parametrize(("width", "percent", "tile_sets"), [(4, 85, 256), (5, 80, 6)])
def test_jaccard_join_matches_brute_force(
    spark, monkeypatch, width, percent, tile_sets
):
    monkeypatch.setattr(verification, "TILE_ELEMENTS", tile_sets * 2048)
    monkeypatch.setattr(verification, "TILE_SETS", tile_sets)
    rows = [*generate_near_duplicates(), *make_edge_case_rows()]
    result_df = jaccard_join.near_duplicates(
        create_documents_df(spark, rows), width, percent / 100
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        reference_jaccard_clusters(rows, width, percent)
    )


def test_sample_corpus_matches_brute_force(spark, sample_extracts):
    folder = sample_extracts("sf0.01")
    rows = read_table(spark, folder, "documents").select("doc_id", "text").collect()
    assert to_multiset(
        queries.near_duplicate_classes(spark, folder).collect()
    ) == to_multiset(reference_jaccard_clusters(rows, 4, 85))
    assert to_multiset(
        queries.repeated_passages(spark, folder).collect()
    ) == to_multiset(
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in reference_substring_dedup(rows, 200)
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(Random(1), 80)
    docs_df = create_documents_df(
        spark,
        [
            (5, text),
            (2, text + " end"),
            (2, text + " end"),
            (None, text),
            (7, None),
            (8, ""),
        ],
    )
    deduped_df = jaccard_join.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    extra_values = [f"own {name}" for name in CONFLICTING_COLUMNS]
    assert to_multiset(deduped_df.collect()) == to_multiset(
        [
            (2, text + " end", *extra_values),
            (7, None, *extra_values),
            (8, "", *extra_values),
        ]
    )


def reference_line_dedup(rows):
    occurrences = sorted(
        {
            (MAX_ID if doc_id is None else doc_id, pos, line)
            for doc_id, text in rows
            for pos, line in enumerate((text or "").split("\n"))
            if line.strip()
        }
    )
    shingle_sets = [
        {line[pos : pos + 5] for pos in range(max(len(line) - 4, 1))}
        for *_, line in occurrences
    ]
    labels = find_connected_components(
        len(occurrences),
        lambda a, b: 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b]),
    )
    duplicates = {
        occurrence
        for index, occurrence in enumerate(occurrences)
        if labels[index] != index
    }
    for doc_id, text in rows:
        lines = [] if text is None else text.split("\n")
        removed_positions = [
            pos
            for pos, line in enumerate(lines)
            if (MAX_ID if doc_id is None else doc_id, pos, line) in duplicates
        ]
        deduped_text = text and "\n".join(
            line for pos, line in enumerate(lines) if pos not in removed_positions
        )
        yield doc_id, deduped_text, len(lines), len(
            removed_positions
        ), removed_positions


def test_line_dedup_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(verification, "TILE_ELEMENTS", 8 * 2048)
    monkeypatch.setattr(verification, "TILE_SETS", 8)
    rng = Random(5)
    bases = [words(rng, size) for size in (1, 4, 12, 25, 25, 60)]
    chain_tokens = words(rng, 90)
    lines = [
        " ".join(replace_random_tokens(rng, base, min(rng.randint(0, 4), len(base))))
        for base in bases
        for _ in range(25)
    ]
    lines += [
        " ".join(chain_tokens[start : start + 30]) for start in range(0, 60, 2)
    ] + ["", " ", "ok", "ok", "no"] * 4
    rng.shuffle(lines)
    rows = [
        (doc_id, "\n".join(lines[doc_id::40])) for doc_id in range(40)
    ] + make_edge_case_rows()
    assert to_multiset(
        line_dedup.dedup_lines(create_documents_df(spark, rows)).collect()
    ) == to_multiset(reference_line_dedup(rows))


def test_drops_documents_with_only_duplicate_lines(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, "first line\n\nsecond one"),
            (2, "second one\n"),
            (3, "first line\nthird"),
            (4, None),
            (5, "\n"),
        ],
    )
    deduped_df = line_dedup.drop_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(1, "first line\n\nsecond one"), (3, "third"), (4, None), (5, "\n")]
    assert to_multiset(
        deduped_df.select("doc_id", "text", "removed").collect()
    ) == to_multiset((*row, "own removed") for row in expected)


def test_drops_near_duplicate_but_keeps_short_document_with_shared_boilerplate(spark):
    rng = Random(8)
    header, *body, footer = (generate_text(rng, 12) for _ in range(10))
    texts = [
        [header, *body, footer],
        [header, "brief note", footer],
        [header, *body[1:], "new ending", footer],
    ]
    rows = list(enumerate(map("\n".join, texts)))
    deduped_df = line_dedup.drop_repeated_lines(
        create_documents_df(spark, rows, partitions=1)
    ).select("doc_id", "text")
    assert to_multiset(deduped_df.collect()) == to_multiset(
        [rows[0], (1, "brief note")]
    )


def generate_templated_lines(count):
    rng = Random(count)
    template = "All rights reserved by the publisher of this page, which was made for visitor {} and nobody else"
    names = (
        rng.choices(string.ascii_letters, k=rng.randint(5, 22)) for _ in range(count)
    )
    return [template.format("".join(name)) for name in names]


def test_line_dedup_scales_linearly_on_templated_lines_without_missing_matches(
    spark, monkeypatch
):
    tile_counts = Counter()
    original_links = verification._links

    def spy_links(tiles_df, *args):
        tile_counts[num_lines] += tiles_df.count()
        return original_links(tiles_df, *args)

    monkeypatch.setattr(verification, "_links", spy_links)
    monkeypatch.setattr(verification, "TILE_ELEMENTS", 16 * 2048)
    monkeypatch.setattr(verification, "TILE_SETS", 16)
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", 2)
    for num_lines in (3200, 800):
        rows = list(enumerate(generate_templated_lines(num_lines)))
        actual_rows = line_dedup.dedup_lines(create_documents_df(spark, rows)).collect()
    assert 0 < sum(row.n_removed for row in actual_rows) < 400
    assert to_multiset(actual_rows) == to_multiset(reference_line_dedup(rows))
    assert tile_counts[3200] < 5 * tile_counts[800]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_prefix_groups_cover_all_similar_pairs(spark, threshold):
    rng = Random(11)
    sets = [
        {int(rng.paretovariate(0.6)) % 40 for _ in range(rng.randint(1, 25))}
        for _ in range(600)
    ]
    rows = [
        (0, node, node, np.array(sorted(elements), np.uint64).tobytes())
        for node, elements in enumerate(sets)
    ]
    sets_df = create_small_df(
        spark, rows, "pool long, node long, component long, payload binary"
    )
    groups = defaultdict(dict)
    with Scratch(spark) as scratch:
        groups_df = prefix_filter.build_prefix_groups(
            sets_df, partial(arrays.unpacked, dtype=np.uint64), threshold, scratch
        )
        for label, node, probes in groups_df.collect():
            groups[node][label] = probes
    pairs = combinations(range(len(sets)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    assert len(similar_pairs) > 100
    for a, b in similar_pairs:
        assert any(
            groups[a][label] or groups[b][label]
            for label in groups[a].keys() & groups[b].keys()
        )


def test_lsh_banding_meets_expected_recall_at_threshold():
    rng = Random(2)
    similarity = line_dedup.LineSimilarity()
    # Each pair shares 80 of 100 shingles, for a Jaccard similarity of 0.8.
    lines = ["".join(rng.choices(string.ascii_letters, k=104)) for _ in range(3000)]
    left, right = (
        similarity.band_keys(pa.array([line[span] for line in lines]))
        for span in (slice(94), slice(10, None))
    )
    assert similarity.recall(0.8) > 0.995
    assert (left == right).any(axis=0).mean() > 0.99


@pytest.mark.parametrize("union", [5, 10, 25, 1000])
def test_band_collision_rate_matches_theory_for_short_and_long_lines(union):
    rng = Random(union)
    similarity = line_dedup.LineSimilarity()
    lines = [
        "".join(rng.choices("abcdefghijklmnop é中😀", k=union + 4)) for _ in range(3000)
    ]
    left, right = (
        similarity.band_keys(pa.array([line[start:] for line in lines]))
        for start in (0, union // 5)
    )
    assert (left == right).mean() == pytest.approx(
        0.8**similarity.rows_per_band, abs=0.01
    )
    assert (left == right).any(axis=0).mean() > 0.99


def test_band_keys_depend_only_on_shingle_set():
    similarity = line_dedup.LineSimilarity(bands=7)
    lines = ["ab", "ababab", "é", "bababababa", "ab\x00"]
    keys = similarity.band_keys(pa.array(lines))
    assert np.array_equal(
        keys, np.hstack([similarity.band_keys(pa.array([line])) for line in lines])
    )
    assert (
        np.array_equal(keys[:, 1], keys[:, 3])
        and len(np.unique(keys)) == 4 * similarity.bands
    )


@pytest.mark.parametrize("bits", [3, 20, 64])
@pytest.mark.parametrize("count", [0, 1, 4096])
def test_argsort_hashes_matches_stable_argsort(bits, count):
    values = (
        np.random.default_rng(bits)
        .integers(2**bits, size=count, dtype=np.uint64)
        .repeat(2)
    )
    assert np.array_equal(
        arrays.argsort_hashes(values), np.argsort(values, kind="stable")
    )


def test_union_find_merges_long_chains_across_partitions(uncoalesced_spark):
    edges = [(node, node + 1) for node in range(600) if node != 299] + [
        (1000, leaf) for leaf in range(1001, 1200)
    ]
    with Scratch(uncoalesced_spark) as scratch:
        components_df = union_find.connected_components(
            create_small_df(uncoalesced_spark, edges, "a long, b long").repartition(8),
            scratch,
        )
        members = (
            components_df.groupBy("component").agg({"node": "collect_list"}).collect()
        )
    assert sorted(sorted(nodes) for _, nodes in members) == [
        [*range(300)],
        [*range(300, 601)],
        [*range(1000, 1200)],
    ]


def test_find_shared_postings_keeps_only_keys_with_multiple_nodes(spark):
    postings = (
        [(0, node) for node in range(500)]
        + [(key, key) for key in range(1, 900)]
        + [(7, 7)] * 9
        + [(8, -1)]
    )
    postings_df = create_small_df(spark, postings, "key long, node long").repartition(5)
    shared_df = find_shared_postings(
        postings_df,
        lambda batches: ((b["key"].to_numpy(), b["node"].to_numpy()) for b in batches),
        0,
    )
    assert set(map(tuple, shared_df.collect())) == {
        (0, node) for node in range(500)
    } | {(8, 8), (8, -1)}


@pytest.mark.parametrize("count", [3, 40])
def test_intersection_sizes(count):
    rng = Random(count)
    sets = [
        {int(rng.paretovariate(0.4)) % 500 for _ in range(80)} for _ in range(count)
    ]
    sizes = verification.intersection_sizes(
        [np.array(sorted(elements), np.uint64) for elements in sets]
    )
    assert all(
        sizes[a, b] == len(sets[a] & sets[b]) for b in range(count) for a in range(b)
    )


@pytest.mark.parametrize(
    "operator",
    [
        repeated_windows.remove_repeats,
        line_dedup.dedup_lines,
        jaccard_join.near_duplicates,
    ],
)
def test_empty_table(spark, operator):
    assert operator(create_documents_df(spark, [])).collect() == []
