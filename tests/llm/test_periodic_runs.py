"""Tests for periodic run detection, checked against a brute-force search over all periods."""

import re
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm import arrays, periodic_runs
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    words,
)


def reference_periodic_runs(tokens, min_words=6, min_repeats=4):
    """Return ``(start, length, period)`` for each maximal periodic run, using its smallest period."""
    token_ids = np.unique(tokens, return_inverse=True)[1]
    min_period_by_span = {}
    for period in range(1, len(tokens) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                token_ids[period:] == token_ids[:-period], prepend=False, append=False
            )
        )
        for start, end in boundaries.reshape(-1, 2).tolist():
            if end + period - start >= max(min_words, min_repeats * period):
                min_period_by_span.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_run_removal(text):
    tokens = re.findall(r"[^\x20\x09-\x0d]+", text or "")
    runs = reference_periodic_runs(np.array(tokens, object))
    removed_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return (
        len(tokens),
        runs,
        " ".join(
            token for pos, token in enumerate(tokens) if pos not in removed_positions
        ),
    )


def nested_repeats(inner):
    return st.lists(st.tuples(inner, st.integers(1, 6)), max_size=3).map(
        lambda parts: [token for part, repeats in parts for token in part * repeats][
            :400
        ]
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.recursive(
            st.lists(st.integers(0, 2), max_size=7), nested_repeats, max_leaves=6
        ),
        max_size=4,
    ),
    st.integers(1, 9),
    st.integers(3, 5),
)
def test_compute_runs_matches_brute_force_on_concatenated_texts(
    texts, min_words, min_repeats
):
    offsets = arrays.lengths_to_offsets([len(text) for text in texts])
    flat_tokens = np.array([token for text in texts for token in text], np.int64)
    runs = periodic_runs.compute_runs(flat_tokens, offsets, min_words, min_repeats)
    assert list(zip(*(column.tolist() for column in runs), strict=True)) == [
        (start + offset, length, period)
        for text, offset in zip(texts, offsets.tolist())
        for start, length, period in reference_periodic_runs(
            text, min_words, min_repeats
        )
    ]


def test_runs_and_collapsed_texts_match_brute_force(spark):
    rng = Random(13)
    texts = [
        "a a a a a",
        "a a a a a a",
        "a A a a a a",
        "a a a a a a",
        "x\ty\nx\x0by\x0cx\ry  x y",
        "x y x y x y x",
    ]
    for period in (1, 2, 3, 7, 8, 9, 33, 500):
        phrase = words(rng, period)
        texts += [
            " ".join(
                [*words(rng, 3), *(phrase * 7)[: 4 * period + length_delta], "end"]
            )
            for length_delta in (-1, 0, 5)
        ]
    texts += [
        " ".join((["ha"] * 6 + ["😀"]) * 5),
        " ".join(rng.choices("ab", k=3000)),
        "ho ho ho",
        "ho ho ho",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual_rows = periodic_runs.find_runs(
        create_documents_df(spark, rows, partitions=1)
    ).collect()
    assert to_multiset(actual_rows) == to_multiset(
        (doc_id, *reference_run_removal(text)) for doc_id, text in rows
    )


def test_long_repetition_is_detected_as_single_run(spark):
    phrase = [word for word, _ in groupby(words(Random(1), 1000))]
    (row,) = periodic_runs.find_runs(
        create_documents_df(spark, [(1, " ".join(["so", *phrase * 300]))])
    ).collect()
    assert (row.runs, row.collapsed) == (
        [(1, 300 * len(phrase), len(phrase))],
        " ".join(["so", *phrase]),
    )


def test_empty_table(spark):
    assert periodic_runs.find_runs(create_documents_df(spark, [])).collect() == []


def test_rejects_min_repeats_below_three(spark):
    with pytest.raises(ValueError):
        periodic_runs.find_runs(create_documents_df(spark, []), min_repeats=2)
