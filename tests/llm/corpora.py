"""Small synthetic corpora and helpers for testing the corpus operators."""

from collections import Counter
from random import Random

from pyspark.sql import functions as F

from creditloom.workspace import create_small_df

# Column names that the operators use internally for intermediate results.
CONFLICTING_COLUMNS = (
    "row_id",
    "text_hash",
    "document",
    "node",
    "score",
    "spans",
    "removed",
    "words",
    "first",
    "kept",
    "line",
)


def create_documents_df(spark, rows, partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` pairs, with extra columns to expose name collisions."""
    docs_df = create_small_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    return docs_df.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    )


def words(
    rng: Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéß"
) -> list[str]:
    """Generate random words; duplicates are unlikely."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(count)]


def generate_text(rng: Random, count: int) -> str:
    return " ".join(words(rng, count))


def replace_random_tokens(
    rng: Random, tokens: list[str], num_replacements: int
) -> list[str]:
    """Return a copy of the tokens with ``num_replacements`` of them replaced by random words."""
    positions = set(rng.sample(range(len(tokens)), num_replacements))
    return [
        words(rng, 1)[0] if pos in positions else token
        for pos, token in enumerate(tokens)
    ]


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows with null, empty, blank, tiny, non-BMP and very long texts, a duplicate row, a duplicate id and null ids."""
    rng = Random(first_id)
    duplicate_text = generate_text(rng, 60)
    texts = [
        None,
        None,
        "",
        " \t\n\n",
        "x",
        "\x00\x00",
        "😀 𝒳 İ ▁ 中文",
        "a" * 30_000,
        generate_text(rng, 20_000),
    ]
    rows = list(enumerate(texts, first_id))
    rows += [(first_id + 20, duplicate_text)] * 2 + [
        (first_id + 21, generate_text(rng, 40)) for _ in range(2)
    ]
    return [*rows, (None, generate_text(rng, 40)), (None, None)]


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset, turning lists into tuples and bytearrays into bytes so they are hashable."""

    def to_hashable(value):
        if isinstance(value, bytearray):
            return bytes(value)
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, rows))


def find_connected_components(num_nodes: int, is_linked) -> list[int]:
    """Label each node with the smallest index in its connected component, using brute-force pairwise checks."""
    labels = list(range(num_nodes))
    for right in range(num_nodes):
        for left in range(right):
            if labels[left] != labels[right] and is_linked(left, right):
                low, high = sorted((labels[left], labels[right]))
                labels = [low if label == high else label for label in labels]
    return labels
