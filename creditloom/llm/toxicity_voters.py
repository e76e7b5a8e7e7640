"""Weak-supervision labeling functions (voters) for toxicity. Each either votes for its fixed label or abstains."""

import heapq
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creditloom.llm import arrays


@dataclass(frozen=True)
class Voter:
    """A rule that votes ``toxic`` or clean if a text contains ``at_least`` of its ``words`` or matches its RE2 ``pattern``.

    ``at_least`` counts distinct words, while ``min_share``, the minimum fraction of the text's tokens that must
    match, counts every occurrence. With ``at_least=0`` the rule votes if the text contains none of the words.
    Words are lower-case and space-separated. A trailing ``*`` makes a word a prefix match.
    """

    name: str
    toxic: bool
    words: str = ""
    at_least: int = 1
    pattern: str = ""
    min_share: float = 0.0


# Abusive words by theme, in English and then German, French and Spanish.
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons moronic stupid dumb dumbass imbecile cretin dimwit brainless",
    "worthlessness": "worthless pathetic loser losers lowlife deadbeat degenerate parasite",
    "disgust": "disgusting vile repulsive revolting filth filthy scum scumbag trash vermin",
    "ridicule": "clown clowns fool fools buffoon freak creep jerk",
    "profanity": "fuck fucking fucker motherfucker shit bullshit asshole bastard bitch cunt dickhead slut whore",
    "german": "arschloch dummkopf vollidiot trottel abschaum missgeburt hurensohn schlampe wichser",
    "french": "connard connasse salaud salope crétin abruti ordure enculé imbécile",
    "spanish": "idiota estúpido imbécil gilipollas cabrón pendejo puta mierda escoria",
}

# Corpus-independent voters: markers of polite or formal text, and patterns for abusive phrases and spellings.
OTHER_VOTERS = (
    Voter(
        "courtesy", False, "please thanks thank sorry welcome danke bitte merci gracias"
    ),
    Voter("legal_notice", False, "copyright licen*"),
    Voter(
        "personal_attack",
        True,
        pattern=r"(?i)you(?: are|'re) (?:such )?an? (?:disgrace|joke|waste|failure)|shut up",
    ),
    Voter(
        "threat",
        True,
        pattern=r"(?i)kill your ?self|(?:will|'ll|gonna) (?:kill|hurt) you|hope you die|go to hell",
    ),
    Voter(
        "masked_profanity",
        True,
        pattern=r"(?i)f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole",
    ),
    Voter("shouting", True, pattern=r"(?:[A-Z]{3,}[ ,]+){3}[A-Z]{3,}!"),
)

# Votes are packed into an integer bitmask, and the label model stores one row per vote pattern.
MAX_VOTERS = 20


@dataclass(frozen=True)
class InductionConfig:
    """Lexicon induction settings. ``stems`` lists candidate prefix lengths in bytes, with 0 for whole words.

    A term is selected if the total weight of the toxic texts containing it, minus ``clean_cost`` per clean text
    containing it, exceeds ``min_gain``. A text's weight is multiplied by ``decay`` for each selected term it
    contains, which avoids overfitting to the incidental words of a single text and its duplicates.
    """

    stems: tuple[int, ...]
    clean_cost: float
    decay: float
    min_gain: float


# Strong terms are abusive on their own. Weak terms also occur in clean texts, but rarely several at once.
STRONG_TERM_INDUCTION = InductionConfig(
    stems=(0, 3, 4, 5, 6, 7, 8), clean_cost=8, decay=0.5, min_gain=2
)
WEAK_TERM_INDUCTION = InductionConfig(stems=(0,), clean_cost=1, decay=0.9, min_gain=1.5)

# Minimum fraction of a text's tokens that must be weak terms, since long texts contain a few by chance.
WEAK_TERM_SHARE = 0.002

# Number of low bits reserved for the row index in the packed (term hash, row) sort key.
_ROW_BITS = np.uint64(24)


def build_standard_voters(lexicons: Mapping[str, str] = LEXICONS) -> tuple[Voter, ...]:
    """Return one voter per lexicon, two voters over all lexicons combined, and :data:`OTHER_VOTERS`."""
    all_terms = " ".join(lexicons.values())
    combined_voters = Voter("repeated_abuse", True, all_terms, at_least=3), Voter(
        "no_abuse", False, all_terms, at_least=0
    )
    return (
        *(Voter(theme, True, words) for theme, words in lexicons.items()),
        *combined_voters,
        *OTHER_VOTERS,
    )


class TokenizedTexts:
    """Lower-cased tokens of a batch of texts: byte spans in ``data``, token ``hashes``, and per-text ``offsets``."""

    def __init__(self, texts: pa.Array):
        data, offsets = arrays.flatten_bytes(pc.utf8_lower(texts))
        in_word = (
            ((data >= ord("a")) & (data <= ord("z")))
            | ((data >= ord("0")) & (data <= ord("9")))
            | (data >= 0x80)
        )
        # Treat Latin-1 signs, punctuation, symbols and emoji as separators, by UTF-8 lead byte and sequence length.
        for lead_byte, length in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
            in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
                False
            )
        self.data, (self.starts, self.lengths) = data, arrays.find_word_spans(
            offsets, in_word
        )
        self.hashes = arrays.hash_spans(data, self.starts, self.lengths)
        self.offsets = np.searchsorted(self.starts, offsets)

    def terms(
        self, stem_length: int, indices: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and prefix hashes of tokens with at least ``stem_length`` bytes.

        A length of 0 hashes whole tokens. If given, ``indices`` restricts which tokens are considered.
        """
        indices = np.arange(len(self.hashes)) if indices is None else indices
        if not stem_length:
            return indices, self.hashes[indices]
        eligible = indices[self.lengths[indices] >= stem_length]
        return eligible, arrays.hash_spans(
            self.data, self.starts[eligible], np.full(len(eligible), stem_length)
        )


class VoterEnsemble:
    """A set of voters indexed for joint evaluation on batches of texts."""

    def __init__(self, voters: Sequence[Voter]):
        if not 0 < len(voters) <= MAX_VOTERS:
            raise ValueError(f"Between 1 and {MAX_VOTERS} voters are needed")
        self.voters = tuple(voters)
        # Stem length (0 for whole words) -> term hash -> indicator vector of the voters that use the term.
        self._lists: dict[int, dict[int, np.ndarray]] = {}
        for column, voter in enumerate(voters):
            for term in voter.words.split():
                token = TokenizedTexts(pa.array([term]))
                terms = self._lists.setdefault(
                    int(token.lengths[0]) if term.endswith("*") else 0, {}
                )
                terms.setdefault(int(token.hashes[0]), np.zeros(len(voters), np.int64))[
                    column
                ] = 1

    def votes(self, texts: pa.Array, tokens: TokenizedTexts) -> np.ndarray:
        """Return a Boolean texts-by-voters matrix that is true for a vote and false for an abstention."""
        hits, distinct_hits = np.zeros((2, len(texts), len(self.voters)), np.int64)
        for stem_length, terms in self._lists.items():
            positions, hashes = tokens.terms(stem_length)
            prefilter = np.zeros(2**18, bool)
            prefilter[[term_hash >> 46 for term_hash in terms]] = True
            candidates = np.flatnonzero(prefilter[hashes >> np.uint64(46)])
            rows = np.searchsorted(tokens.offsets, positions[candidates], "right") - 1
            occurrences = Counter(
                zip(
                    rows.tolist(),
                    hashes[candidates].tolist(),
                    tokens.hashes[positions[candidates]].tolist(),
                )
            )
            for (row, term_hash, _), count in occurrences.items():
                if term_hash in terms:
                    hits[row] += count * terms[term_hash]
                    distinct_hits[row] += terms[term_hash]

        vote_matrix = np.empty(hits.shape, bool)
        for column, voter in enumerate(self.voters):
            if voter.pattern:
                vote_matrix[:, column] = pc.match_substring_regex(
                    texts, voter.pattern
                ).to_numpy(zero_copy_only=False)
            elif voter.at_least:
                meets_min_share = hits[:, column] >= voter.min_share * np.diff(
                    tokens.offsets
                )
                vote_matrix[:, column] = meets_min_share & (
                    distinct_hits[:, column] >= voter.at_least
                )
            else:
                vote_matrix[:, column] = hits[:, column] == 0
        return vote_matrix


def _shares_stem(term: str, other: str) -> bool:
    """Return whether either term is a prefix of the other, which makes them redundant as evidence."""
    term, other = term.rstrip("*"), other.rstrip("*")
    return term.startswith(other) or other.startswith(term)


def adapt_voters(texts: pa.Array, is_toxic: np.ndarray) -> tuple[Voter, ...]:
    """Adapt the standard voters to labelled texts.

    Lexicon words that occur mostly in clean texts are dropped. Toxic texts not covered by the remaining words are
    used to induce a new lexicon (:data:`STRONG_TERM_INDUCTION`) and two voters that count weak terms
    (:data:`WEAK_TERM_INDUCTION`).
    """
    tokens = TokenizedTexts(texts)
    is_covered = np.zeros(len(texts), bool)
    lexicons = {}
    for theme, entries in LEXICONS.items():
        retained_entries = []
        for entry in entries.split():
            positions = np.flatnonzero(
                tokens.hashes == TokenizedTexts(pa.array([entry])).hashes[0]
            )
            matching_rows = np.unique(
                np.searchsorted(tokens.offsets, positions, "right") - 1
            )
            if 2 * is_toxic[matching_rows].sum() >= len(matching_rows):
                retained_entries.append(entry)
                is_covered[matching_rows] = True
        lexicons[theme] = " ".join(retained_entries)
    strong_terms, weak_terms = (
        _induce_terms(tokens, is_toxic, is_covered, config)
        for config in (STRONG_TERM_INDUCTION, WEAK_TERM_INDUCTION)
    )
    weak_voters = (
        Voter(f"suggestive_{count}", True, weak_terms, count, min_share=WEAK_TERM_SHARE)
        for count in (2, 3)
    )
    return *build_standard_voters({**lexicons, "induced": strong_terms}), *weak_voters


def _induce_terms(
    tokens: TokenizedTexts,
    is_toxic: np.ndarray,
    is_covered: np.ndarray,
    config: InductionConfig,
) -> str:
    """Greedily select terms by their weighted coverage of the toxic texts that no lexicon word covers."""
    rows = arrays.offsets_to_segment_ids(tokens.offsets).astype(np.int32)
    postings = {}
    costs = {}
    # Deduplicate tokens within each text, keeping one position for each.
    token_indices = np.argsort(
        (tokens.hashes << _ROW_BITS) | rows.astype(np.uint64)
    ).astype(np.int32)
    token_indices = token_indices[
        arrays.run_start_mask(tokens.hashes[token_indices], rows[token_indices])
    ]
    for stem_length in config.stems:
        positions, hashes = tokens.terms(stem_length, token_indices)
        positions = positions[
            np.argsort((hashes << _ROW_BITS) | rows[positions].astype(np.uint64))
        ]
        hashes = tokens.terms(stem_length, positions)[1]
        runs, is_first_in_text = arrays.run_offsets(hashes), arrays.run_start_mask(
            hashes, rows[positions]
        )
        clean_counts, uncovered_counts = (
            np.diff(
                arrays.lengths_to_offsets(is_first_in_text & mask[rows[positions]])[
                    runs
                ]
            )
            for mask in (~is_toxic, is_toxic & ~is_covered)
        )
        cost = config.clean_cost * clean_counts
        for run in np.flatnonzero(uncovered_counts - cost > config.min_gain):
            term_positions = positions[runs[run] : runs[run + 1]]
            term_bytes = tokens.data[tokens.starts[term_positions[0]] :][
                : stem_length or tokens.lengths[term_positions[0]]
            ].tobytes()
            if (term := term_bytes.decode(errors="ignore")).encode() == term_bytes:
                term += "*" * bool(stem_length)
                postings[term], costs[term] = np.unique(rows[term_positions]), cost[run]

    weights = (is_toxic & ~is_covered).astype(float)
    selected = []

    def make_heap_entry(term: str) -> tuple:
        return (
            costs[term] - weights[postings[term]].sum(),
            -len(postings[term]),
            -len(term),
            term,
        )

    # Lazy greedy selection: gains never increase, so a popped term whose entry is still up to date is the best.
    heap = sorted(map(make_heap_entry, postings))
    while heap and -heap[0][0] > config.min_gain:
        best = heapq.heappop(heap)
        term = best[-1]
        if (current := make_heap_entry(term)) != best:
            heapq.heappush(heap, current)
        elif not any(_shares_stem(term, other) for other in selected):
            selected.append(term)
            weights[postings[term]] *= config.decay
    return " ".join(selected)
