"""Skew-resistant equi-joins for data where one key accounts for a large share of the rows.

Typical hot keys are pooled accounts, guest ids and null ids. Adaptive query execution can't split them on the
nullable side of an outer join or in a chain of joins, so they are counted and then salted. The counts come
from the stores, which compute them on write, or else from a sample.
The counts only affect partitioning; the result is always the same as that of an unsalted join.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.operators.schema import quoted
from creditloom.schemas import INT, make_schema, get_column_types
from creditloom.workspace import estimate_size_bytes, create_small_df

ROWS_PER_PIECE = 100_000

# Skip sampling if Spark estimates the key columns at fewer bytes than this; a single task can handle them.
MIN_KEY_BYTES = 4 * 2**20

# Expected sampled rows per table for a key that is hot due to the product of its row counts in two tables.
_SAMPLED_ROWS_PER_HOT_KEY = 10

# Maximum hot keys to salt per shuffle partition. Any smaller key accounts for a small part of one task's work.
HOT_KEYS_PER_PARTITION = 16

# Maximum number of values in a lookup filter that is pushed down to the file scan.
MAX_LOOKUP_VALUES = 2_000

# Maximum Bloom filter rows and 64-bit words per row. This caps it at 8 MB regardless of the number of keys.
FILTER_BLOCKS = 2**16
_WORDS_PER_BLOCK = 16

# Row counts of a table's frequent keys. Every key listed must occur in the table.
KeyCounts = Mapping[tuple, float]


def salted_join(
    rows: DataFrame,
    right_dfs: Sequence[DataFrame] = (),
    *,
    lookups: Sequence[DataFrame] = (),
    on: Sequence[str],
    how: str = "inner",
    key_counts: Sequence[KeyCounts] | None = None,
) -> DataFrame:
    """Join ``rows`` with ``lookups``, which have at most one row per key, and then with ``right_dfs``.

    ``how`` is ``inner`` or ``left``, or ``left_anti`` when joining only lookups. For each hot key, the
    table with the most rows for that key is split into salt buckets, and the other tables' matching rows are
    replicated to every bucket. Unless ``key_counts`` is given for ``rows`` and each of ``right_dfs``, their
    key columns are scanned eagerly, so they should be cheap to read twice.
    """
    if how not in (("inner", "left") if right_dfs else ("inner", "left", "left_anti")):
        raise ValueError(f"Unsupported join type: {how}")
    keys = list(on)
    # Null keys never match, so they only matter on the preserved side of an outer join.
    has_key = " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)
    input_dfs = [
        rows.filter(has_key) if how == "inner" else rows,
        *(right_df.filter(has_key) for right_df in right_dfs),
    ]
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_sizes = (
        _sampled_sizes(input_dfs, keys, partitions)
        if key_counts is None
        else _get_frequent_key_sizes(key_counts)
    )
    hot_keys = _plan_hot_key_splits(key_sizes, partitions)
    if not hot_keys:
        return reduce(
            lambda left, right: left.join(right, keys, how),
            [*lookups, *right_dfs],
            rows,
        )

    key_types = get_column_types(rows.select(keys).schema)
    schema = make_schema(
        **{f"_hot_{key}": dtype for key, dtype in key_types.items()},
        _split_table=INT,
        _pieces=INT,
    )
    splits_df = F.broadcast(create_small_df(rows.sparkSession, hot_keys, schema))
    salted_keys = [*keys, "_split_table", "_piece"]

    joined_df = _add_salt(input_dfs[0], 0, splits_df, keys)
    for lookup_df in lookups:
        joined_df = joined_df.join(
            _add_salt(lookup_df, None, splits_df, keys), salted_keys, how
        )
    for table_index, right_df in enumerate(input_dfs[1:], start=1):
        salted_df = _add_salt(right_df, table_index, splits_df, keys).withColumn(
            "_found", F.lit(True)
        )
        # A key split on this table is known to have matches, so drop replicas that joined to an empty salt bucket.
        is_valid = F.col("_found").isNotNull() | (F.col("_split_table") != table_index)
        joined_df = (
            joined_df.join(salted_df, salted_keys, how).filter(is_valid).drop("_found")
        )
    return joined_df.drop("_split_table", "_piece")


def _get_frequent_key_sizes(
    key_counts: Sequence[KeyCounts],
) -> dict[tuple, Sequence[float]]:
    """Return per-table row counts for keys that are frequent in any table. Null keys match no right-side rows."""
    left_counts, *right_counts = key_counts
    return {
        key: [
            left_counts.get(key, 0),
            *(0 if None in key else counts.get(key, 0) for counts in right_counts),
        ]
        for table_counts in key_counts
        for key in table_counts
    }


def _sampled_sizes(
    dfs: Sequence[DataFrame], keys: list[str], partitions: int
) -> dict[tuple, Sequence[float]]:
    """Estimate per-table row counts for the most skewed keys from a sample."""
    key_dfs = (
        df.selectExpr(*map(quoted, keys), f"{index} AS _table")
        for index, df in enumerate(dfs)
    )
    union_df = reduce(DataFrame.union, key_dfs)
    if estimate_size_bytes(union_df) < MIN_KEY_BYTES:
        return {}
    count_columns = [f"_rows_{index}" for index in range(len(dfs))]
    fraction = min(_SAMPLED_ROWS_PER_HOT_KEY / math.sqrt(ROWS_PER_PIECE), 1.0)
    # Don't scale up a key's first sampled row, or every rare key in the sample would look frequent.
    sizes_df = (
        union_df.sample(fraction, seed=0)
        .groupBy(keys)
        .agg(
            *(
                F.expr(f"1 + (count_if(_table = {index}) - 1) / {fraction}D AS {name}")
                for index, name in enumerate(count_columns)
            )
        )
    )
    join_size = F.expr(
        " * ".join(f"greatest(double({name}), 1)" for name in count_columns)
    )
    hot_keys_df = (
        sizes_df.withColumn("_work", join_size)
        .filter(F.col("_work") > ROWS_PER_PIECE)
        .orderBy(F.desc("_work"))
    )
    hot_key_rows = hot_keys_df.take(HOT_KEYS_PER_PARTITION * partitions)
    return {row[: len(keys)]: row[len(keys) : -1] for row in hot_key_rows}


def _plan_hot_key_splits(
    key_sizes: Mapping[tuple, Sequence[float]], partitions: int
) -> list[tuple]:
    """Return each hot key's values, the index of the table to split and the number of salt buckets."""
    join_sizes = {
        key: math.prod(max(count, 1) for count in counts)
        for key, counts in key_sizes.items()
    }
    hot_keys = sorted(
        (key for key in join_sizes if join_sizes[key] > ROWS_PER_PIECE),
        key=join_sizes.get,
        reverse=True,
    )
    # More buckets than this would only add replication without increasing parallelism.
    max_buckets = 4 * partitions
    return [
        (
            *key,
            key_sizes[key].index(max(key_sizes[key])),
            min(math.ceil(join_sizes[key] / ROWS_PER_PIECE), max_buckets),
        )
        for key in hot_keys[: HOT_KEYS_PER_PARTITION * partitions]
    ]


def _salt(rows: DataFrame, keys: list[str]) -> Column:
    """Return a per-row salt that, unlike a random one, is reproducible when a task is retried.

    Hashing two non-key columns distinguishes most rows while still letting Spark prune the other columns.
    The input partition id distinguishes identical rows across partitions.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    return F.hash(
        F.spark_partition_id(), *map(quoted, value_columns[:1] + value_columns[-1:])
    )


def _add_salt(
    rows: DataFrame, table_index: int | None, splits_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Assign each row to one salt bucket if its key is split on this table, else replicate it to all buckets."""
    is_hot = [F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in keys]
    salted_df = rows.withColumn("_salt", _salt(rows, keys)).join(
        splits_df, is_hot, "left"
    )
    num_buckets = F.coalesce("_pieces", F.lit(1))
    split_table = F.coalesce("_split_table", F.lit(0))
    assigned_bucket = F.array(F.pmod("_salt", num_buckets))
    all_buckets = F.sequence(F.lit(0), num_buckets - 1)
    bucket = F.explode(
        F.when(split_table == table_index, assigned_bucket).otherwise(all_buckets)
    )
    return salted_df.select(
        *map(quoted, rows.columns),
        split_table.alias("_split_table"),
        bucket.alias("_piece"),
    )


def bloom_anti_join(
    rows: DataFrame, exclude_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left anti join ``rows`` with ``exclude_df``, which has at most one row per key. Best when few rows match.

    A Bloom filter of the excluded keys is broadcast, and only rows that might match are shuffled for the
    exact join. More keys raise the false positive rate but never change the result.
    Both tables are read several times.
    """
    keys = [quoted(key) for key in on]
    columns = [quoted(name) for name in rows.columns]
    exclude_df = exclude_df.select(keys)
    if rows.select(keys).dtypes != exclude_df.dtypes:
        # Equal values of different types have different hashes.
        return salted_join(rows, lookups=[exclude_df], on=on, how="left_anti").select(
            columns
        )

    key_hash = f"xxhash64({', '.join(keys)})"
    block = f"pmod(shiftright({key_hash}, 32), {FILTER_BLOCKS})"
    word = f"int(pmod({key_hash}, {_WORDS_PER_BLOCK}))"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (8, 14, 20, 26)
    )
    words = ", ".join(
        f"bit_or(if(_word = {index}, _bits, 0L))" for index in range(_WORDS_PER_BLOCK)
    )
    bitmasks_df = exclude_df.selectExpr(
        f"{block} AS _block", f"{word} AS _word", f"{bitmask} AS _bits"
    )
    bloom_df = F.broadcast(
        bitmasks_df.groupBy("_block").agg(F.expr(f"array({words}) AS _words"))
    )

    has_key = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    might_match = F.expr(
        f"_block = {block} AND (~_words[{word}] & ({bitmask})) = 0 AND {has_key}"
    )
    unmatched_df, candidates_df = (
        rows.join(bloom_df, might_match, how) for how in ("left_anti", "left_semi")
    )
    return unmatched_df.union(
        salted_join(candidates_df, lookups=[exclude_df], on=on, how="left_anti").select(
            columns
        )
    )


def build_lookup_filter(values_df: DataFrame, column: str) -> Column | None:
    """Build a filter on the distinct values of ``column``, including null, that enables data skipping on sorted files.

    Return None if there are more than :data:`MAX_LOOKUP_VALUES` values; the caller must then use a join.
    """
    values = [
        row[0]
        for row in values_df.select(column).distinct().take(MAX_LOOKUP_VALUES + 1)
    ]
    if len(values) > MAX_LOOKUP_VALUES:
        return None
    in_values = F.col(column).isin([value for value in values if value is not None])
    return in_values | F.col(column).isNull() if None in values else in_values


def collect_snapshot_dates(
    snapshots_df: DataFrame, key: str, snapshot_date: str
) -> DataFrame:
    """Collect each key's distinct snapshot dates into a ``dates`` array, whose size is bounded by the date range."""
    return snapshots_df.groupBy(key).agg(F.collect_set(snapshot_date).alias("dates"))


def latest_date_as_of(event_date: str) -> Column:
    """Return the latest date in the ``dates`` array on or before the event date, or null if there is none."""
    return F.array_max(F.filter("dates", lambda day: day <= F.col(event_date)))


def as_of_join(
    events_df: DataFrame,
    snapshots_df: DataFrame,
    key: str,
    event_date: str,
    snapshot_date: str,
) -> DataFrame:
    """Join each event to all rows of its key's latest snapshot on or before the event date.

    Looking up that date first turns the range join into an equi-join, which avoids producing
    intermediate rows that would be discarded.
    """
    joined_df = salted_join(
        events_df,
        [snapshots_df],
        lookups=[collect_snapshot_dates(snapshots_df, key, snapshot_date)],
        on=[key],
    )
    return joined_df.filter(F.col(snapshot_date) == latest_date_as_of(event_date)).drop(
        "dates"
    )
