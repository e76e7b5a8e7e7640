"""Exact prefix filtering for many sets that overlap but fall below the similarity threshold, such as templated lines.

Each set's elements are ordered by ascending frequency. Two similar sets must share an element in a short prefix
of both orderings, and in an even shorter prefix of the smaller set (Xiao, Wang, Lin and Yu, 2008). Elements from
a common template sort last, so they generate a candidate pair only if the template alone could meet the threshold.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm import arrays
from creditloom.llm.corpus import Scratch, map_batches, slice_text_batches
from creditloom.operators.joins import salted_join

ToSets = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def _explode_elements(sets: DataFrame, to_sets: ToSets) -> DataFrame:
    def explode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
        for batch in slice_text_batches(batches, column="payload"):
            values, offsets = to_sets(batch["payload"])
            row_indices = arrays.offsets_to_segment_ids(offsets)
            passthrough_columns = (
                batch[name].take(row_indices) for name in ("pool", "node", "component")
            )
            yield [
                *passthrough_columns,
                np.diff(offsets)[row_indices],
                values.view(np.int64),
            ]

    return map_batches(
        sets,
        explode_batches,
        "pool long, node long, component long, size long, element long",
    )


def build_prefix_groups(
    sets: DataFrame, to_sets: ToSets, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Build candidate groups ``(label, node, probes)`` from sets ``(pool, node, component, payload)``.

    Each group is labelled with the node of its smallest probing set. Any two similar sets in the same pool and
    different components share a group in which at least one of them has ``probes`` set. Element frequencies are
    computed per pool, so filtering a group again splits it by a second element.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    join_keys = ["pool", "element"]
    elements = scratch.table(_explode_elements(sets, to_sets))
    shared_counts = elements.groupBy(join_keys).count().filter("count > 1")
    most_frequent_first = Window.partitionBy("pool", "node").orderBy(
        F.desc("count"), "element"
    )
    # ``rest`` is an upper bound on the overlap of two sets whose first shared element is this one.
    ranked = salted_join(elements, lookups=[shared_counts], on=join_keys)
    ranked = ranked.withColumn(
        "rest", F.row_number().over(most_frequent_first).cast("long")
    )
    max_match_size = F.expr(
        f"rest * {numerator + denominator} div {numerator} - size"
    ).alias("reach")
    prefixes = ranked.filter(f"rest * {denominator} >= size * {numerator}").select(
        *elements.columns, max_match_size
    )
    prefixes = scratch.table(
        prefixes.withColumn("probes", F.col("reach") >= F.col("size"))
    )

    element_stats = prefixes.groupBy(join_keys).agg(
        F.min(F.when(F.col("probes"), F.struct("size", "node"))).alias("smallest"),
        F.max(F.when(F.col("probes"), F.col("reach"))).alias("farthest"),
        (F.min("component") != F.max("component")).alias("is_open"),
    )
    members = salted_join(
        prefixes,
        lookups=[element_stats.filter("is_open AND smallest IS NOT NULL")],
        on=join_keys,
    )
    size_filtered = members.filter("reach >= smallest.size AND size <= farthest")
    groups = size_filtered.groupBy(F.col("smallest.node").alias("label"), "node")
    return scratch.table(groups.agg(F.max("probes").alias("probes")))
