"""Record linkage of customers connected, directly or transitively, by a shared social security number (SSN)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.text import normalize
from creditloom.operators.joins import salted_join
from creditloom.workspace import materialize, scratch_table

# The format of a valid SSN, and the placeholder entered when the SSN is unknown.
SSN_PATTERN = r"\A[0-9]{3}-[0-9]{2}-[0-9]{4}\z"
SSN_PLACEHOLDER = "000-00-0000"


def _node_priority(node_column: str, iteration: int) -> Column:
    """Return a node's sort key: its id in iteration 0, to contract stars around a minimum id at once, then a reseeded hash."""
    priority = F.xxhash64(F.lit(iteration), node_column) if iteration else F.lit(0)
    return F.struct(priority.alias("order"), F.col(node_column).alias("node"))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map every ``node`` of the undirected edges ``(a, b)`` to the ``root`` of its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into whichever
    of itself and its neighbours comes first in a fresh pseudo-random order. Each iteration is expected to remove
    a constant fraction of the nodes, so even a long chain takes a logarithmic number of iterations.
    """
    contractions = []
    for iteration in count():
        # Use a table rather than a checkpoint, which would let Spark's size estimates compound across iterations.
        edges_df = scratch_table(
            edges_df.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if edges_df.isEmpty():
            break
        endpoints_df = edges_df.withColumn("node", F.explode(F.array("a", "b")))
        min_priority = F.min(
            F.least(_node_priority("a", iteration), _node_priority("b", iteration))
        )
        roots_df = materialize(
            endpoints_df.groupBy("node").agg(min_priority["node"].alias("root"))
        )
        contractions.append(roots_df)
        roots_by_edge = salted_join(
            endpoints_df, lookups=[roots_df], on=["node"]
        ).groupBy("a", "b")
        edges_df = roots_by_edge.agg(
            F.min("root").alias("low"), F.max("root").alias("high")
        ).selectExpr("low AS a", "high AS b")

    # Replay the contractions in reverse so each node inherits the final root of the node it was merged into.
    components_df = edges_df.toDF("node", "root")
    for roots_df in reversed(contractions):
        resolved_df = salted_join(
            roots_df,
            lookups=[components_df.toDF("root", "final_root")],
            on=["root"],
            how="left",
        )
        components_df = resolved_df.select(
            "node", F.coalesce("final_root", "root").alias("root")
        )
    return components_df


def group_customers_by_ssn(attributes_df: DataFrame) -> DataFrame:
    """Return each customer with their group's id (its minimum customer id) and size. SSNs are not returned.

    Customers sharing an SSN are each linked to the minimum id among them, which avoids generating all pairs.
    """
    customers_df = attributes_df.filter(F.col("customer_id").isNotNull()).withColumn(
        "customer_id", normalize("customer_id")
    )
    valid_ssn_df = customers_df.filter(
        F.col("ssn").rlike(SSN_PATTERN) & (F.col("ssn") != SSN_PLACEHOLDER)
    ).select("ssn", "customer_id")
    id_bounds_df = valid_ssn_df.groupBy("ssn").agg(
        F.min("customer_id").alias("a"), F.max("customer_id").alias("last")
    )
    edges_df = salted_join(
        valid_ssn_df, lookups=[id_bounds_df.filter("a != last")], on=["ssn"]
    )

    components_df = scratch_table(
        connected_components(edges_df.select("a", F.col("customer_id").alias("b")))
    )
    groups_df = components_df.groupBy("root").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    linked_df = salted_join(
        components_df, lookups=[groups_df], on=["root"]
    ).withColumnRenamed("node", "customer_id")
    return (
        customers_df.select("customer_id")
        .distinct()
        .join(linked_df, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("group_id", "customer_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
