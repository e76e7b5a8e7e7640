"""Detect benchmark items in training text using spaced seeds, tolerating a few changed words. Runs entirely in the JVM.

Words are lowercased runs of letters, marks and digits; in scripts without spaces, each character is a word.
A document overlaps an item if one of its word windows matches one of the item's, up to a few substitutions. A
seed is the hash of the words selected by a mask. Identical windows across all items form an equivalence class.
Each class is indexed by its rarest cover: a set of seeds of which at least one matches in any overlap. Joining
on seeds therefore has no false negatives, and a prefix common to many items is not used as a seed unless
matching it is itself an overlap. Each hit is verified against its surrounding words before aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.corpus import (
    ROW_KEY_COLUMNS,
    Scratch,
    wrap_documents,
    select_keyed_texts,
    materialize_table,
    row_key,
    text_or_empty,
)
from creditloom.llm.spaced_seeds import SpacedSeeds, random_hit_cost, match_positions
from creditloom.operators.joins import salted_join
from creditloom.workspace import create_small_df

# Unicode ranges for Thai and Lao, Myanmar, Khmer, kana, and Han characters.
UNSPACED_SCRIPT_RANGES = r"฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\x{20000}-\x{3FFFF}"
WORD_PATTERN = rf"(?:[a-z]++|[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED_SCRIPT_RANGES}]])++|[\p{{L}}\p{{N}}]\p{{M}}*+"

# Broadcast up to this many benchmark seeds (about 100 MB); above that, fall back to a shuffle join.
MAX_BROADCAST_SEEDS = 2_000_000


def _words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(WORD_PATTERN), 0).alias(
        "words"
    )


def _seeds_at_position(masks: Sequence[str], position_col: str) -> Column:
    """Return an array with each mask's seed at a position in ``words``, or null where the mask runs past the end."""

    def build_seed_sql(mask: str) -> str:
        word_exprs = ", ".join(
            f"get(words, {position_col} + {offset})" for offset in match_positions(mask)
        )
        return f"if({position_col} + {len(mask)} <= size(words), xxhash64(hash('{mask}'), {word_exprs}), NULL)"

    return F.expr(f"array({', '.join(map(build_seed_sql, masks))})")


def _build_benchmark_windows(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Explode each item into sliding windows of ``words``, giving identical windows the same ``class`` hash."""
    items = benchmark.select("item_id", _words()).filter(F.size("words") > 0)
    starts = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - seeds.window + 1, F.lit(1)))
    )
    windows = items.withColumn("at", starts).select(
        "item_id", F.slice("words", "at", seeds.window).alias("words")
    )
    return windows.withColumn("class", F.unhex(F.md5(F.array_join("words", " "))))


def _select_rarest_seeds(
    classes: DataFrame, seeds: SpacedSeeds, scratch: Scratch
) -> DataFrame:
    """Select the seeds of each class's lowest-cost cover, with their ``mask`` and ``offset`` in the window.

    A seed's cost is the number of classes that have it at that offset, plus its mask's random hit cost.
    """
    placement_rows = [
        (
            length,
            mask,
            offset,
            random_hit_cost(mask),
            [
                n
                for n, cover in enumerate(seeds.covers(length))
                if placement_idx in cover
            ],
        )
        for length in range(1, seeds.window + 1)
        for placement_idx, (mask, offset) in enumerate(seeds.placements(length))
    ]
    masks = sorted({row[1] for row in placement_rows})
    schema = "length int, mask string, offset int, chance double, covers array<int>"
    placements = create_small_df(classes.sparkSession, placement_rows, schema)
    class_placements = classes.join(
        F.broadcast(placements.filter(F.size("covers") > 0)),
        F.size("words") == F.col("length"),
    )
    seed = F.get(
        _seeds_at_position(masks, "offset"),
        F.array_position(F.lit(masks), F.col("mask")).cast("int") - 1,
    )
    candidates = class_placements.select(
        "class", "mask", "offset", "chance", "covers", seed.alias("seed")
    )

    shared_seed_counts = (
        candidates.groupBy("seed", "offset").count().filter("count > 1")
    )
    candidates_with_counts = salted_join(
        candidates, lookups=[shared_seed_counts], on=["seed", "offset"], how="left"
    ).fillna(1, "count")
    cover_ids = range(
        max(len(seeds.covers(length)) for length in range(1, seeds.window + 1))
    )
    cost_exprs = ", ".join(
        f"sum(if(array_contains(covers, {cover_id}), count + chance, NULL))"
        for cover_id in cover_ids
    )
    class_costs = candidates_with_counts.groupBy("class").agg(
        F.expr(f"array({cost_exprs}) AS costs"),
        F.collect_list(F.struct("mask", "offset", "seed", "covers")).alias("offers"),
    )
    with_best_cover = class_costs.selectExpr(
        "class",
        "array_position(costs, array_min(costs)) - 1 AS cheapest",
        "inline(offers)",
    )
    return with_best_cover.filter("array_contains(covers, int(cheapest))").select(
        "class", "mask", "offset", "seed"
    )


def _find_seed_hits(docs: DataFrame, index: DataFrame, window_size: int) -> DataFrame:
    """Find each indexed ``seed`` in the documents, with its position ``at`` and context ``around`` starting at ``first``."""
    num_seeds, masks = index.agg(F.count("*"), F.collect_set("mask")).first()
    masks, benchmark_seeds = sorted(masks) or ["#"], index.select("seed").distinct()
    positions = F.sequence(
        F.lit(0), F.greatest(F.size("words") - min(map(len, masks)), F.lit(0))
    )
    doc_positions = docs.select(*row_key(), _words()).withColumn(
        "at", F.explode(positions)
    )
    doc_seeds = doc_positions.withColumn(
        "seed", F.explode(_seeds_at_position(masks, "at"))
    ).dropna(subset="seed")
    if num_seeds <= MAX_BROADCAST_SEEDS:
        hits = doc_seeds.join(F.broadcast(benchmark_seeds), "seed")
    else:
        # Avoid shuffling the full text with every seed: drop it, then join it back for documents with hits.
        matched_seeds = doc_seeds.drop("words").join(
            benchmark_seeds.hint("merge"), "seed", "left_semi"
        )
        hits_by_row = matched_seeds.groupBy(*ROW_KEY_COLUMNS).agg(
            F.collect_set(F.struct("at", "seed")).alias("hits")
        )
        hits = (
            select_keyed_texts(docs)
            .join(hits_by_row, ROW_KEY_COLUMNS)
            .select(*ROW_KEY_COLUMNS, _words(), "hits")
            .select("*", F.inline("hits"))
        )
    context_start = F.greatest(F.col("at") - window_size + 1, F.lit(0))
    context_words = F.slice(
        "words", context_start + 1, F.col("at") - context_start + window_size
    )
    return hits.select(
        *ROW_KEY_COLUMNS,
        "at",
        "seed",
        context_start.alias("first"),
        context_words.alias("around"),
    )


def _matches(
    docs: DataFrame, windows: DataFrame, seeds: SpacedSeeds, scratch: Scratch
) -> DataFrame:
    """Return the ``start`` and ``length`` of each document window that matches a ``class``. May contain duplicates."""
    classes = scratch.table(windows.select("class", "words").distinct())
    index = scratch.table(_select_rarest_seeds(classes, seeds, scratch))
    hits = scratch.table(_find_seed_hits(docs, index, seeds.window))

    index_with_words = index.drop("mask").join(classes.hint("merge"), "class")
    start = F.col("at") - F.col("offset")
    length = F.size("words")
    word_match_exprs = (
        f"int(get(words, {i}) = get(around, at - offset - first + {i}))"
        for i in range(seeds.window)
    )
    mismatches = length - F.expr(
        " + ".join(f"coalesce({term}, 0)" for term in word_match_exprs)
    )
    max_mismatches = F.get(
        F.lit([seeds.tolerance(size) for size in range(seeds.window + 1)]), length
    )
    in_bounds = (start >= 0) & (start + length <= F.col("first") + F.size("around"))
    verified_hits = salted_join(hits, [index_with_words], on=["seed"]).filter(
        in_bounds & (mismatches <= max_mismatches)
    )
    return verified_hits.select(
        *ROW_KEY_COLUMNS, "class", start.alias("start"), length.alias("length")
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Merge matching windows into an ``overlaps`` array for each contaminated row."""
    with Scratch(docs.sparkSession) as scratch:
        windows = scratch.table(_build_benchmark_windows(benchmark, seeds))
        matches = scratch.table(_matches(docs, windows, seeds, scratch).distinct())
        item_matches = salted_join(
            matches, [windows.select("class", "item_id").distinct()], on=["class"]
        )
        starts_by_item = item_matches.groupBy(
            *ROW_KEY_COLUMNS, "item_id", "length"
        ).agg(F.sort_array(F.collect_set("start")).alias("all"))

        def is_disjoint(start: Column, neighbour_idx: Column) -> Column:
            return F.coalesce(
                F.abs(start - F.get("all", neighbour_idx)) >= F.col("length"),
                F.lit(True),
            )

        first_window_starts = F.filter(
            "all", lambda start, i: is_disjoint(start, i - 1)
        ).alias("start")
        last_window_starts = F.filter(
            "all", lambda start, i: is_disjoint(start, i + 1)
        ).alias("last")
        spans = starts_by_item.select(
            *ROW_KEY_COLUMNS,
            "item_id",
            "length",
            F.inline(F.arrays_zip(first_window_starts, last_window_starts)),
        )
        overlap = F.struct(
            "start", (F.col("last") + F.col("length")).alias("end"), "item_id"
        )
        return materialize_table(
            spans.groupBy(*ROW_KEY_COLUMNS).agg(
                F.sort_array(F.collect_set(overlap)).alias("overlaps")
            )
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated`` flag, matched ``item_ids`` and ``overlaps``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An overlap is ``(start, end, item_id)`` in document
    word offsets, end exclusive, formed by merging overlapping matched windows of the same item. An item shorter
    than the window, even a single word, must match in full, within :meth:`SpacedSeeds.tolerance`. An item with
    no words never matches. A null ``item_id`` is reported as null, and duplicate items are reported once.

    Null or empty text is never contaminated, and an empty benchmark flags nothing. Long texts are not truncated.
    Every input row, including duplicates and rows with null ids, gets the result for its own text. Other columns
    are ignored.
    """
    docs_with_overlaps = docs.select("doc_id", *row_key()).join(
        _find_overlaps(docs, benchmark, seeds), ROW_KEY_COLUMNS, "left"
    )
    overlaps = F.coalesce("overlaps", F.array())
    return docs_with_overlaps.select(
        "doc_id",
        F.col("overlaps").isNotNull().alias("contaminated"),
        F.sort_array(F.array_distinct(overlaps["item_id"])).alias("item_ids"),
        overlaps.alias("overlaps"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, keeping all columns. Matched items are not reported."""
    with Scratch(docs.sparkSession) as scratch:
        contaminated_keys = materialize_table(
            _matches(docs, _build_benchmark_windows(benchmark, seeds), seeds, scratch)
            .select(*ROW_KEY_COLUMNS)
            .distinct()
        )
    return (
        wrap_documents(docs)
        .join(contaminated_keys, ROW_KEY_COLUMNS, "left_anti")
        .select("document.*")
    )
