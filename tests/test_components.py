"""Tests for connected components against a set-merging reference implementation."""

import random
from itertools import pairwise

from dealprism.operators.components import connected_components
from tests.compare import assert_rows_equal
from tests.tables import make_df


def reference_component_roots(edges):
    component_by_node = {}
    for edge in edges:
        merged = set(edge).union(*(component_by_node.get(node, ()) for node in edge))
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(nodes))
        for node, nodes in component_by_node.items()
        if node != min(nodes)
    ]


def test_matches_reference_on_chains_stars_self_loops_and_random_edges(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(500), 500)),
        *pairwise(range(500, 700)),
        *((999, leaf) for leaf in range(700, 900)),
        *((rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(120)),
        (1000, 1000),
        (501, 500),
    ]
    components_df = connected_components(
        make_df(spark, "a bigint, b bigint", *edges, (3, None)), "a", "b"
    )
    assert_rows_equal(components_df, reference_component_roots(edges))


def test_empty_graph_returns_no_rows(spark):
    assert_rows_equal(
        connected_components(make_df(spark, "a bigint, b bigint"), "a", "b"), []
    )
