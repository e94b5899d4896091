"""Test connected components across multiple partitions."""

import random

from tablewright.llm.components import connected_components
from tests.helpers import settings, table
from tests.llm.corpus import brute_force_components


def test_handles_chains_stars_self_loops_and_duplicate_edges(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(-(2**40), 2**40), 600)
    chain = list(zip(nodes[:200], nodes[1:200]))
    star = [(nodes[200], n) for n in nodes[200:400]]
    edges = [
        *chain,
        *star,
        *star,
        *[tuple(rng.choices(nodes[400:], k=2)) for _ in range(120)],
    ]
    # Read each file of an intermediate table as a separate partition.
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        actual = connected_components(
            table(spark, "a long, b long", *edges).repartition(7)
        )
    expected = brute_force_components(nodes, edges)
    assert dict(actual.collect()) == {
        node: component_id
        for node, component_id in expected.items()
        if component_id != node
    }


def test_empty_edge_list_returns_no_rows(spark):
    assert connected_components(table(spark, "a long, b long")).collect() == []
