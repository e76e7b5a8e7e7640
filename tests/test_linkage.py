"""Tests for customer record linkage. All social security numbers are synthetic."""

import random
from itertools import pairwise

from creditloom.operators.linkage import connected_components, group_customers_by_ssn
from creditloom.schemas import ATTRIBUTES
from creditloom.workspace import create_small_df
from tests.builders import applicant, create_source_df
from tests.comparison import assert_rows_equal


def test_connected_components_handles_long_chains_stars_and_cycles(uncoalesced_spark):
    chain_nodes = random.Random(2).sample(range(30_000), 30_000)
    star_edges = [(50_000, leaf) for leaf in range(40_000, 40_400)]
    edges = [
        *pairwise(chain_nodes),
        *star_edges,
        (70_000, 70_001),
        (70_001, 70_000),
        (70_000, 70_000),
    ]
    components = {}
    for node, root in connected_components(
        create_small_df(uncoalesced_spark, edges, "a int, b int")
    ).collect():
        components.setdefault(root, []).append(node)
    expected = [sorted(chain_nodes), [*range(40_000, 40_400), 50_000], [70_000, 70_001]]
    assert sorted(map(sorted, components.values())) == expected


def test_only_valid_ssns_link_customers(spark):
    customer_ssns = [
        ("B", "900-00-0001"),
        (" c", "900-00-0001"),
        ("C", "900-00-0002"),
        ("A", "900-00-0002"),
        (None, "900-00-0001"),
    ]
    customer_ssns += [
        (customer_id, ssn)
        for ssn in ("000-00-0000", "900000003", "900-00-0004\n", None)
        for customer_id in "XY"
    ]
    groups_df = group_customers_by_ssn(
        create_source_df(
            spark,
            ATTRIBUTES,
            [
                applicant(customer_id=customer_id, ssn=ssn)
                for customer_id, ssn in customer_ssns
            ],
        )
    )
    assert_rows_equal(
        groups_df,
        [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("x", "x", 1), ("y", "y", 1)],
    )
