"""Generate labelled spans for the PII tagger by inserting synthetic values into text from the corpus.

Some formats are PII in any context. Other digit sequences are PII only after a context keyword, and are
generated equally often after unrelated keywords so that the tagger has to learn from context.
"""

import re
import string
from collections.abc import Sequence
from random import Random

from creditloom.llm.tagger import Span

# Templates for synthetic values. Placeholders: 9 is a digit, 4 a card's leading digit, # a number up to 255,
# y a year, w a word and x a hexadecimal digit.
VALUE_TEMPLATES = {
    "email": (
        "w@w.w",
        "w.w@w.w",
        "w99@w.w",
        "w.99@w9.w.w",
        "w_w@w-w.w",
        "w+w@w.w.w",
        "w.w9@w.w",
        "w-w9999@w.w.w",
    ),
    "ip": ("#.#.#.#",),
    "card": ("4999 9999 9999 9999", "4999-9999-9999-9999", "4999 999999 99999"),
    "phone": (
        "+9 (999) 999-9999",
        "+9 999 999 9999",
        "+99 99 9999 9999",
        "+99 9 99 99 99 99",
        "+99999999999",
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "1-999-999-9999",
    ),
}

# Negative examples: numbers and codes that are not PII.
NEGATIVE_TEMPLATES = (
    "9",
    "99",
    "999",
    "9999",
    "999999",
    "9.9",
    "9.9.9",
    "v9.99.9",
    "99.99",
    "$9,999.99",
    "9,999,999",
    "99%",
    "+9",
    "9,999,999,999",
    "9.999999999999",
    "(y)",
    "y y y y",
    "y-y",
    "y-99-99",
    "y-99-99 99:99",
    "99/99/y",
    "99.99.y",
    "99:99:99",
    "9 99 999",
    "w99",
    "@w",
    "w.w",
    "w://w.w/w/999",
    "xxxxxxxx",
    "x" * 32,
    '= "' + "x" * 40 + '"',
    "xxxxxxxx-xxxx-xxxx-xxxx-xxxxxxxxxxxx",
)

# Keywords that precede a phone number, a card number or a non-PII number, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "phone": "call call phone phone tel tel telephone mobile cell fax dial ring contact whatsapp hotline telefon handy "
    "téléphone tél teléfono móvil",
    "card": "card card card visa mastercard amex karte kreditkarte carte tarjeta",
    None: "order invoice id isbn ean serial ref ticket tracking time timestamp total size code account item number",
}

_KEYWORD_SEPARATORS = (" ",) * 6 + (
    ": ",
    ": ",
    ":",
    ". ",
    ".: ",
    " : ",
    " - ",
    " #",
    " = ",
    " at ",
    " on ",
    " is ",
    " me at ",
)
_KEYWORD_SEPARATORS += (" us on ", " no. ", " number ", " number: ", " number is ")
_LEFT_DELIMITERS = (" ",) * 8 + ("\n", ": ", ":", "=", " (", " <", ' "', " | ")
_RIGHT_DELIMITERS = (" ",) * 8 + (
    ". ",
    ", ",
    ".\n",
    "\n",
    ") ",
    " (",
    "> ",
    '" ',
    ":",
    "!! ",
    "*** ",
    "%%% ",
    "; ",
)


def _randomize_case(text: str, rng: Random) -> str:
    return rng.choice(
        (text,) * 5 + (text.upper(), text.capitalize(), text.capitalize())
    )


def _fill_template(template: str, rng: Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[0] == "w":
            return "".join(
                rng.choices(
                    string.ascii_lowercase, k=rng.choice((1, 2, 3, 3, 4, 5, 7, 9, 13))
                )
            )
        if match[0] == "#":
            return str(rng.randrange(rng.choice((10, 256, 256))))
        if match[0] == "y":
            return str(rng.randint(1900, 2040))
        return rng.choice(
            {"9": string.digits, "4": "3456", "x": "0123456789abcdef"}[match[0]]
        )

    return _randomize_case(re.sub("[94#ywx]", fill_placeholder, template), rng)


def _random_digit_template(kind: str, rng: Random) -> str:
    """Return a randomly grouped template with the digit count of a phone or card number."""
    if kind == "card":
        groups = rng.choice(
            ((4, 4, 4, 4), (4, 4, 4, 4), (4, 6, 5), (4, 4, 5), (4, 4, 4, 4, 3))
        )
        return (
            rng.choice("4441")
            + rng.choice(("", "", " ", "-")).join("9" * size for size in groups)[1:]
        )
    remaining, groups = rng.randint(10, 12), []
    while remaining:
        groups.append(
            "9" * min(rng.choice((1, 2, 2, 3, 3, 3, 4, 4, 4, 5, 7)), remaining)
        )
        remaining -= len(groups[-1])
    separator = rng.choice(("", " ", " ", " ", "-", "."))
    prefix_format = rng.choice(
        ("{}" + separator,) * 6 + ("({}) ", "{}/", "{} / ", "+{} ", "+{} (0)")
    )
    return prefix_format.format(rng.choice("09") + groups[0][1:]) + separator.join(
        groups[1:]
    )


def _generate_mention(rng: Random) -> tuple[str, str | None, str]:
    """Return a context prefix (possibly empty), a PII kind (``None`` for negatives) and a synthetic value."""
    kind = rng.choice(("phone", "phone", "card"))
    roll = rng.random()
    if roll < 0.4:
        kind = rng.choice([*VALUE_TEMPLATES, None, None])
        return (
            "",
            kind,
            _fill_template(
                rng.choice(VALUE_TEMPLATES.get(kind, NEGATIVE_TEMPLATES)), rng
            ),
        )
    template = _random_digit_template(kind, rng)
    context_kind = kind if roll < 0.7 else None
    context = _randomize_case(
        rng.choice(CONTEXT_KEYWORDS[context_kind].split()), rng
    ) + rng.choice(_KEYWORD_SEPARATORS)
    is_unambiguous = template in VALUE_TEMPLATES[kind] or template[0] in "+("
    return (
        context if roll < 0.85 else "",
        kind if is_unambiguous else context_kind,
        _fill_template(template, rng),
    )


def generate_examples(
    corpus_texts: Sequence[str], num_examples: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``(text, PII spans)`` pairs by interleaving corpus words with synthetic PII and negative values.

    Corpus words containing a digit or an at sign are excluded because their true label is unknown.
    """
    rng = Random(seed)
    words = [
        word
        for text in corpus_texts
        for word in text.split(" ")
        if not re.search("[0-9@]", word)
    ] or ["text"]

    def sample_phrase(max_words: int) -> str:
        start = rng.randrange(len(words))
        return " ".join(words[start : start + rng.randint(1, max_words)])

    examples = []
    for _ in range(num_examples):
        text, spans = "", []
        for mention_idx in range(rng.randint(1, 6)):
            context, kind, value = _generate_mention(rng)
            if mention_idx or rng.random() < 0.7:
                text += _randomize_case(
                    sample_phrase(rng.choice((2, 3, 8))), rng
                ) + rng.choice(_LEFT_DELIMITERS)
            text += context
            if kind:
                spans.append((kind, len(text), len(text) + len(value)))
            text += value + rng.choice(_RIGHT_DELIMITERS)
        examples.append(
            (text + sample_phrase(3) if rng.random() < 0.5 else text.rstrip(), spans)
        )
    return examples
