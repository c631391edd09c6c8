from __future__ import annotations

import random

import pytest

from tablegate.operators import graph
from tests import models
from tests.helpers import collect_multiset, create_df

EDGES_SCHEMA = "child bigint, parent bigint"
CHAIN_EDGES = {(node, node - 1) for node in range(1001, 1200)}


@pytest.fixture
def passes(monkeypatch) -> list:
    """Record each intermediate DataFrame that a graph traversal materializes."""
    materialized_dfs = []
    materialize = graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df, **kwargs: materialized_dfs.append(df) or materialize(df, **kwargs),
    )
    return materialized_dfs


def generate_cyclic_graph(seed: int) -> set[tuple[int, int]]:
    """Return the edges of a random multi-parent DAG, plus a self-loop and a three-node cycle."""
    rng = random.Random(seed)
    dag_edges = {
        (node, rng.randrange(node))
        for node in range(1, 80)
        for _ in range(rng.randrange(3))
    }
    return dag_edges | {(50, 50), (60, 61), (61, 62), (62, 60)}


def test_find_roots(spark, passes):
    rng = random.Random(2)
    parents = (
        {node: rng.choice([None, 999, *range(60)]) for node in range(60)}
        | dict(CHAIN_EDGES)
        | {5: 5}
    )

    def find_root_and_depth(node, depth=0):
        while parents[node] in parents and depth <= len(parents):
            node, depth = parents[node], depth + 1
        return (None, None) if parents[node] in parents else (node, depth)

    roots_df = graph.find_roots(
        create_df(spark, "node bigint, parent bigint", parents.items())
    )
    assert sorted(collect_multiset(roots_df).elements()) == sorted(
        (node, *find_root_and_depth(node)) for node in parents
    )
    assert len(passes) <= 10


def test_longest_paths(spark, passes):
    edges = (
        generate_cyclic_graph(3)
        | CHAIN_EDGES
        | {(1000, 79), (1100, 3), (2000, 1199), (2000, 1001)}
    )
    lengths = models.longest_paths(edges)
    result_df = graph.longest_paths(
        create_df(spark, EDGES_SCHEMA, [*edges, *CHAIN_EDGES])
    )
    assert sorted(collect_multiset(result_df).elements()) == sorted(
        {(child, lengths[child]) for child, _ in edges}
    )
    assert len(passes) <= 40


def test_longest_paths_converges_quickly_on_deep_graph_with_cycle(spark, passes):
    layered_edges = {
        (node, node // 2 * 2 - step) for node in range(2, 400) for step in (1, 2)
    }
    result_df = graph.longest_paths(
        create_df(
            spark, EDGES_SCHEMA, layered_edges | {(900, 900), (901, 900), (901, 399)}
        )
    )
    assert dict(result_df.collect()) == {node: node // 2 for node in range(2, 400)} | {
        900: None,
        901: None,
    }
    assert len(passes) <= 12


def test_longest_paths_resolves_wide_graph_layer_by_layer(spark):
    layered_edges = {
        (node, node // 6 * 6 - step) for node in range(6, 30) for step in range(1, 7)
    }
    assert dict(
        graph.longest_paths(create_df(spark, EDGES_SCHEMA, layered_edges)).collect()
    ) == {n: n // 6 for n in range(6, 30)}


@pytest.mark.parametrize(
    ("upward", "seeds"), [(True, {1199, 62}), (False, {0, 60, 7777})]
)
def test_find_reachable_nodes(spark, passes, upward, seeds):
    edges = generate_cyclic_graph(4) | CHAIN_EDGES | {(1000, 0)}
    traversal_edges = edges if upward else {(parent, child) for child, parent in edges}
    expected = set(seeds)
    while (
        frontier := {target for source, target in traversal_edges if source in expected}
        - expected
    ):
        expected |= frontier
    seeds_df = create_df(spark, "node bigint", [(seed,) for seed in seeds])
    assert sorted(
        collect_multiset(
            graph.find_reachable_nodes(
                seeds_df, create_df(spark, EDGES_SCHEMA, edges), upward
            )
        ).elements()
    ) == sorted(zip(expected))
    assert len(passes) <= 40


def test_traversals_terminate_on_empty_graph(spark):
    empty_df = create_df(spark, EDGES_SCHEMA, [])
    assert graph.longest_paths(empty_df).isEmpty()
    assert graph.find_roots(empty_df.toDF("node", "parent")).isEmpty()
