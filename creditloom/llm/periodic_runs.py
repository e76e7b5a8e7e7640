"""Detection of consecutively repeated phrases using a dictionary of basic factors (Karp, Miller and Rosenberg).

The dictionary assigns ids to phrases of 1, 2, 4, ... words, so they can be compared in constant time. At each
length, every occurrence is linked to the next one within twice that length. Inside a run these links form an
arithmetic progression, whose step is a candidate period. Each candidate is extended in both directions using the
dictionary, and among candidates covering the same span the smallest period is kept.

No run is missed: at the first length that is at least the run's period, the phrase at the start of the run
cannot recur less than one period later.

Words are split on ASCII whitespace and compared exactly. Only phrases that occur more than once in their text get
an id, so ordinary prose needs few levels, and a text of n words needs at most log n.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from creditloom.llm import arrays
from creditloom.llm.corpus import map_texts, valid_text

_UNIQUE = -1
_SLICE_BYTES = 2**20


class BasicFactors:
    """Dictionary of basic factors over concatenated texts. Phrases never span texts or share an id across them."""

    def __init__(self, word_ids: np.ndarray, offsets: np.ndarray):
        self.names: list[np.ndarray] = []
        self._texts = arrays.offsets_to_segment_ids(offsets)
        self._ends = offsets[1:][self._texts]
        self._words = word_ids

    def build(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Build each level and yield ``(length, positions, ids)`` of its repeated phrases, sorted by id and position."""
        num_words, length = len(self._words), 1
        positions = np.arange(num_words)
        keys = self._texts * num_words + self._words
        while len(positions):
            order = np.argsort(keys, kind="stable")
            is_first = arrays.run_start_mask(keys[order])
            is_repeated = ~(is_first & np.roll(is_first, -1))
            positions = positions[order][is_repeated]
            phrase_ids = np.cumsum(is_first)[is_repeated]
            id_table = np.full(num_words, _UNIQUE, np.int32)
            id_table[positions] = phrase_ids
            self.names.append(id_table)
            yield length, positions, phrase_ids

            positions = np.flatnonzero(id_table != _UNIQUE)
            positions = positions[positions + length < self._ends[positions]]
            positions = positions[id_table[positions + length] != _UNIQUE]
            keys = (
                id_table[positions].astype(np.int64) * (num_words + 1)
                + id_table[positions + length]
            )
            length *= 2

    def agreement(
        self, positions: np.ndarray, shifts: np.ndarray, backwards: bool
    ) -> np.ndarray:
        """Return the longest common extension, in words, of ``positions`` and ``positions + shifts``.

        Matching runs forwards from each position, or over the preceding words if ``backwards`` is set.
        """
        match_lengths = np.zeros(len(positions), np.int64)
        for level, id_table in reversed(list(enumerate(self.names))):
            starts = (
                positions - match_lengths - 2**level
                if backwards
                else positions + match_lengths
            )
            in_bounds = np.flatnonzero(
                (starts >= 0) & (starts + shifts < len(id_table))
            )
            left_ids = id_table[starts[in_bounds]]
            right_ids = id_table[(starts + shifts)[in_bounds]]
            match_lengths[
                in_bounds[(left_ids == right_ids) & (left_ids != _UNIQUE)]
            ] += (2**level)
        return match_lengths


def _find_progressions(
    length: int, positions: np.ndarray, phrase_ids: np.ndarray, steps: int
) -> np.ndarray:
    """Return the start position and step of each progression with at least ``steps`` equal gaps, as two rows."""
    gaps = np.where(phrase_ids[1:] == phrase_ids[:-1], np.diff(positions), 0)
    offsets = arrays.run_offsets(gaps)
    starts = offsets[:-1]
    # Steps of at most half the phrase length were already found at a shorter length.
    starts = starts[
        (np.diff(offsets) >= steps)
        & (gaps[starts] > length // 2)
        & (gaps[starts] <= 2 * length)
    ]
    starts = starts[np.argsort(positions[starts])]
    # Adjacent positions with the same step belong to the same run, so keep only the first.
    starts = starts[
        arrays.run_start_mask(positions[starts] - np.arange(len(starts)), gaps[starts])
    ]
    return np.stack([positions[starts], gaps[starts]])


def compute_runs(
    word_ids: np.ndarray, offsets: np.ndarray, min_words: int, min_repeats: int
) -> tuple[np.ndarray, ...]:
    """Return the starts, lengths and periods of the runs in concatenated word ids, sorted by start and period."""
    factors = BasicFactors(word_ids, offsets)
    candidates = [
        _find_progressions(*level, steps=min_repeats - 2) for level in factors.build()
    ]
    positions, periods = np.concatenate(
        [np.empty((2, 0), np.int64), *candidates], axis=1
    )
    starts = positions - factors.agreement(positions, periods, backwards=True)
    lengths = (
        positions
        + periods
        + factors.agreement(positions, periods, backwards=False)
        - starts
    )

    selected = np.flatnonzero(lengths >= np.maximum(min_words, min_repeats * periods))
    selected = selected[
        np.lexsort((periods[selected], lengths[selected], starts[selected]))
    ]
    selected = selected[arrays.run_start_mask(starts[selected], lengths[selected])]
    selected = selected[np.lexsort((periods[selected], starts[selected]))]
    return starts[selected], lengths[selected], periods[selected]


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with per-text offsets."""
    data, offsets = arrays.flatten_bytes(texts)
    in_word = (data != ord(" ")) & ((data < 9) | (data > 13))
    starts, lengths = arrays.find_word_spans(offsets, in_word)
    words = arrays.to_binary_array(data[in_word], arrays.lengths_to_offsets(lengths))
    return words.view(pa.large_string()), np.searchsorted(starts, offsets)


def find_runs(docs: DataFrame, min_words: int = 6, min_repeats: int = 4) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` as ``(start, length, period)`` in words, and the ``collapsed`` text.

    A run is a maximal span in which words one ``period`` apart are equal, reported with its smallest period. It
    covers at least ``min_words`` words and ``min_repeats`` periods; ``min_repeats`` must be 3 or more. Runs may
    overlap and are sorted by start, then period. ``collapsed`` drops every word that falls after the first period
    of any run, and joins the rest with spaces.

    A null or blank text has no words or runs and collapses to an empty string. Long texts are not truncated, and
    period length is unbounded. Every input row produces one output row, including duplicates and rows with a null
    id. Empty input returns no rows, and other columns are ignored.
    """
    if min_repeats < 3:
        raise ValueError("A run must repeat its period at least three times")

    def detect_runs(texts: pa.Array) -> list:
        words, offsets = _words(texts)
        word_ids = words.dictionary_encode().indices.to_numpy()
        starts, lengths, periods = compute_runs(
            word_ids, offsets, min_words, min_repeats
        )
        run_offsets = np.searchsorted(starts, offsets)
        relative_starts = starts - offsets[arrays.offsets_to_segment_ids(run_offsets)]
        runs = pa.StructArray.from_arrays(
            [relative_starts, lengths, periods], ["start", "length", "period"]
        )

        start_counts, end_counts = (
            np.bincount(starts + shift, minlength=len(words) + 1)
            for shift in (periods, lengths)
        )
        keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
        kept_words = arrays.to_list_array(
            words.filter(keep_mask), arrays.lengths_to_offsets(keep_mask)[offsets]
        )
        return [
            np.diff(offsets),
            arrays.to_list_array(runs, run_offsets),
            pc.binary_join(kept_words, pa.scalar(" ", words.type)),
        ]

    result_schema = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return map_texts(
        docs.select("doc_id", valid_text()),
        detect_runs,
        result_schema,
        slice_bytes=_SLICE_BYTES,
    )
