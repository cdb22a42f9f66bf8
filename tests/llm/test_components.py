"""Tests for connected components, including limits too low for the edges to fit in one task."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stopline.llm.components import EDGES_PER_TASK, connected_components, union_find
from tests.llm.brute_force import smallest_reachable


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_union_find_returns_smallest_reachable_node(edges):
    roots = smallest_reachable(edges)
    src_nodes, dst_nodes = np.array(edges, int).reshape(-1, 2).T
    assert list(union_find(20, src_nodes, dst_nodes)) == [
        roots.get(node, node) for node in range(20)
    ]


@pytest.mark.parametrize("edges_per_task", [10, EDGES_PER_TASK])
def test_components_match_reference_for_chain_star_and_random_edges(
    spark, edges_per_task
):
    rng = random.Random(0)
    chain = rng.sample(range(-200, 200), 400)
    edges = [*zip(chain, chain[1:]), *((1_500, leaf) for leaf in range(1_000, 1_400))]
    edges += [
        (rng.randrange(2_000, 2_500), rng.randrange(2_000, 2_500)) for _ in range(300)
    ]
    rng.shuffle(edges)
    result = connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_per_task
    )
    expected = [
        (node, root) for node, root in smallest_reachable(edges).items() if node != root
    ]
    assert sorted(map(tuple, result.collect())) == sorted(expected)


def test_handles_string_nodes_with_duplicate_edges_self_loops_and_nulls(spark):
    edges = [("b", "é"), ("é", "b"), ("é", "a"), ("x", "x"), ("y", None), (None, None)]
    result = connected_components(spark.createDataFrame(edges, "a string, b string"))
    assert sorted(map(tuple, result.collect())) == [("b", "a"), ("é", "a")]


def test_empty_input_returns_no_components(spark):
    assert (
        connected_components(spark.createDataFrame([], "a long, b long")).collect()
        == []
    )
