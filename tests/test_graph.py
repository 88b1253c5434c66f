"""Test graph operators against brute-force results on star, chain, ring and small components."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from ledgerdock.operators.graph import (
    EDGES_PER_TASK,
    connected_components,
    find_nearest_origins,
)
from ledgerdock.runtime.metadata import create_metadata_table
from tests.support import to_multiset


def generate_mixed_graph_edges():
    """Return edges for a long-tailed star, a ring and small components, with self-loops and duplicates."""
    rng = random.Random(0)
    star = [("hub", f"leaf{n}") for n in range(60)]
    tail = list(pairwise(["leaf0", *(f"tail{n}" for n in range(36))]))
    ring = list(pairwise(f"ring{n % 12}" for n in range(13)))
    random_edges = [
        (f"n{rng.randrange(70)}", f"n{rng.randrange(70)}") for _ in range(30)
    ]
    return star + tail + ring + random_edges + [("n1", "n1"), ("hub", "leaf1")]


def shortest_path_lengths(start, edges):
    distances = {start: 0}
    bidirectional_edges = [*edges, *((dst, src) for src, dst in edges)]
    while frontier := {
        b: distances[a] + 1
        for a, b in bidirectional_edges
        if a in distances and b not in distances
    }:
        distances |= frontier
    return distances


def test_connected_components_match_brute_force(spark):
    edges = generate_mixed_graph_edges()
    edges_df = create_metadata_table(spark, edges, "src string, dst string")
    components = defaultdict(list)
    for node, component_id in connected_components(edges_df).collect():
        components[component_id].append(node)
    expected = {tuple(sorted(shortest_path_lengths(src, edges))) for src, _ in edges}
    assert to_multiset(map(sorted, components.values())) == to_multiset(expected)


@pytest.mark.parametrize("edges_per_task", [30, EDGES_PER_TASK])
def test_nearest_origins_match_brute_force(spark, edges_per_task):
    edges = generate_mixed_graph_edges()
    seeds = {
        "leaf7": "b",
        "leaf8": "a",
        "ring0": "d",
        "ring6": "c",
        "n1": "",
        "alone": "z",
    }
    expected = {}
    for seed, origin in seeds.items():
        for node, distance in shortest_path_lengths(seed, edges).items():
            expected[node] = min(
                expected.get(node, (distance, origin)), (distance, origin)
            )
    actual = find_nearest_origins(
        create_metadata_table(spark, edges, "src string, dst string"),
        create_metadata_table(spark, seeds.items(), "node string, origin string"),
        edges_per_task,
    )
    assert to_multiset(actual) == to_multiset(
        (node, *nearest) for node, nearest in expected.items()
    )


def test_nearest_origins_traverses_entire_long_chain(spark):
    length = 1500
    chain = spark.range(length).selectExpr("string(id) AS src", "string(id + 1) AS dst")
    seeds = create_metadata_table(spark, [("0", "start")], "node string, origin string")
    actual = find_nearest_origins(chain, seeds)
    assert to_multiset(actual) == to_multiset(
        (str(n), n, "start") for n in range(length + 1)
    )
