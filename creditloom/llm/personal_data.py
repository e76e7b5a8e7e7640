"""PII detection and masking for e-mail addresses, IP addresses, card numbers and phone numbers.

Strict rules match the well-formed cases. A neural tagger also runs on every text to catch what the rules miss,
such as phone numbers without a country code and card numbers with an invalid check digit. It tags an ambiguous
digit sequence only when it is introduced by a context word such as "call" or "card".
"""

import re
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm import arrays, span_examples, tagger
from creditloom.llm.corpus import sample_by_hash, map_texts, text_or_empty, valid_text
from creditloom.llm.tagger import Span, Tagger

KINDS = ("email", "ip", "card", "phone")

# An e-mail address is a sequence of these characters followed by a domain.
LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")

# The lookbehind does not change the matches, but keeps the search linear on long digit sequences.
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SLICE_BYTES = 2**18
_SNIPPET_LENGTH = 400
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, by_rule: boolean>>"


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return len(octets) == 4 and all(
        re.fullmatch("[0-9]{1,3}", octet) and int(octet) <= 255 for octet in octets
    )


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield e-mail spans by scanning backwards from each domain, which takes linear time even on very long words."""
    min_start = 0
    for domain in DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def find_rule_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, sorted by kind and start."""
    rules: list[tuple[str, re.Pattern, Callable[[str], bool]]] = [
        ("ip", IP_PATTERN, _is_ip),
        (
            "card",
            CARD_PATTERN,
            lambda value: 13 <= len(digits := _extract_digits(value)) <= 19
            and _passes_luhn(digits),
        ),
        ("phone", PHONE_PATTERN, lambda value: 9 <= len(_extract_digits(value)) <= 15),
    ]
    spans = [("email", *span) for span in _find_email_spans(text)]
    for kind, pattern, is_valid in rules:
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def _is_plausible_span(text: str, kind: str, start: int, end: int) -> bool:
    """Check that a tagged span has no adjacent alphanumeric character and meets the basic format of its kind."""
    value = text[start:end]
    if text[max(start - 1, 0) : start].isalnum() or text[end : end + 1].isalnum():
        return False
    if kind == "email":
        return "@" in value[1:-1] and "." in value.partition("@")[2]
    if kind == "ip":
        return _is_ip(value)
    return len(_extract_digits(value)) in (
        range(13, 20) if kind == "card" else range(10, 16)
    )


def _combine_spans(
    text: str, tagged_spans: list[Span]
) -> list[tuple[str, int, int, bool]]:
    spans = [(*span, True) for span in find_rule_spans(text)]
    covered = bytearray(len(text))
    for _, start, end, _ in spans:
        covered[start:end] = b"\1" * (end - start)
    spans += [
        (*span, False)
        for span in tagged_spans
        if not any(covered[span[1] : span[2]]) and _is_plausible_span(text, *span)
    ]
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def train_on_spans(
    labelled: DataFrame,
    max_examples: int = 5_000,
    max_chars: int = 10_000,
    steps: int = tagger.TRAINING_STEPS,
) -> Tagger:
    """Train a tagger on rows of ``text`` and ``spans`` ``(kind, start, end)``, such as hand-labelled data.

    Training uses a sample of up to ``max_examples`` distinct rows. Texts longer than ``max_chars`` are skipped.
    """
    eligible = labelled.select(
        F.xxhash64("text").alias("draw"), valid_text(), "spans"
    ).filter(F.length("text") <= max_chars)
    sample = sample_by_hash(eligible, max_examples).collect()
    examples = [
        (row.text, [(span.kind, span.start, span.end) for span in row.spans or []])
        for row in sample
    ]
    return tagger.train(examples, KINDS, steps)


def train_on_corpus(
    docs: DataFrame, max_snippets: int = 1_000, num_examples: int = 15_000
) -> Tagger:
    """Train a tagger on an unlabelled corpus by inserting synthetic PII into up to ``max_snippets`` sampled snippets."""
    hashed_docs = docs.select(
        F.xxhash64("doc_id").alias("draw"), text_or_empty().alias("text")
    )
    start = 1 + F.pmod(
        "draw", F.greatest(F.length("text") - _SNIPPET_LENGTH, F.lit(1))
    ).cast("int")
    snippets = hashed_docs.select(
        "draw",
        F.make_valid_utf8(F.substring("text", start, _SNIPPET_LENGTH)).alias("snippet"),
    )
    sampled_snippets = [
        row.snippet for row in sample_by_hash(snippets, max_snippets).collect()
    ]
    return tagger.train(
        span_examples.generate_examples(sampled_snippets, num_examples), KINDS
    )


def _find_spans_per_text(texts: pa.Array, model: Tagger) -> list[list[tuple]]:
    code_points, offsets = arrays.code_points(texts)
    tagged_spans = model.spans(code_points, offsets)
    # Every PII kind contains a digit or "@", so texts with neither can be skipped.
    trigger_positions = np.flatnonzero(
        ((code_points >= ord("0")) & (code_points <= ord("9")))
        | (code_points == ord("@"))
    )
    has_trigger = np.diff(np.searchsorted(trigger_positions, offsets)) > 0
    return [
        (
            _combine_spans(texts[row].as_py(), tagged_spans[row])
            if has_trigger[row]
            else []
        )
        for row in range(len(texts))
    ]


def find_personal_data(docs: DataFrame, model: Tagger) -> DataFrame:
    """Return ``doc_id`` and ``spans`` as ``(kind, start, end, by_rule)`` in code points, sorted by kind and start.

    ``end`` is exclusive. All rule-based spans are included, and those of different kinds may overlap. Tagger
    spans are added only where they do not overlap a rule-based span. A null or empty text has no spans, and long
    texts are not truncated. Every input row produces one output row, including duplicates and rows with a null
    id. Other columns are ignored.
    """
    texts = docs.select("doc_id", valid_text())
    return map_texts(
        texts,
        lambda batch: [_find_spans_per_text(batch, model)],
        f"spans {_SPANS_TYPE}",
        slice_bytes=_SLICE_BYTES,
    )


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def mask_personal_data(docs: DataFrame, model: Tagger) -> DataFrame:
    """Return ``doc_id`` and ``text`` with each span replaced by a placeholder such as ``<EMAIL>``.

    Overlapping spans share one placeholder. A null text becomes an empty string, and other edge cases are
    handled as in :func:`find_personal_data`.
    """

    def mask_texts(texts: pa.Array) -> list:
        return [
            list(
                map(_mask_spans, texts.to_pylist(), _find_spans_per_text(texts, model))
            )
        ]

    return map_texts(
        docs.select("doc_id", valid_text()),
        mask_texts,
        "text string",
        slice_bytes=_SLICE_BYTES,
    )
