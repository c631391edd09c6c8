"""Tests for nearest neighbor search against a brute-force baseline."""

from __future__ import annotations

import numpy as np
import pytest

from tablegate.llm.kd_tree import KdPartitioner, KdTree
from tablegate.llm.neighbors import (
    SearchConfig,
    chi_square_quantile,
    find_nearest_neighbors,
)
from tests.helpers import create_df, collect_sorted

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, shard string, score string"


@pytest.mark.parametrize("shard_rows", [1500, 40], ids=["few cells", "many cells"])
@pytest.mark.parametrize("shape", ["directions", "clusters", "lengths"])
def test_recall_is_high_and_scores_are_exact(spark, shape, shard_rows):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 48))
    if shape == "clusters":
        vectors += 4 * rng.normal(size=(30, 48))[rng.integers(30, size=3000)]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "lengths":
        vectors *= rng.lognormal(size=(3000, 1))
    vectors = vectors.astype(np.float32).astype(float)
    embeddings = create_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    config = SearchConfig(shard_rows=shard_rows, block_rows=80)
    neighbors = collect_sorted(
        find_nearest_neighbors(embeddings.where("vec_id % 20 = 0"), embeddings, config)
    )
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (query, int(neighbor))
        for query in range(0, 3000, 20)
        for neighbor in np.argsort(-scores[query])[:20]
    }
    assert len(
        ground_truth & {(query, neighbor) for query, _, neighbor, _ in neighbors}
    ) >= 0.93 * len(ground_truth)
    assert [row[:2] for row in neighbors] == [
        (query, rank) for query in range(0, 3000, 20) for rank in range(1, 21)
    ]
    assert [row[3] for row in neighbors] == pytest.approx(
        [scores[query, neighbor] for query, _, neighbor, _ in neighbors], rel=1e-12
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [-np.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-3.0, 0.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (3, [2.0, 1.0]),
        (4, [1.0]),
    ]
    embeddings = create_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])],
    )
    neighbors_df = find_nearest_neighbors(
        embeddings.where("vec_id NOT IN (1, 2, 3)"), embeddings
    )
    assert collect_sorted(neighbors_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -3.0),
    ]
    assert (
        find_nearest_neighbors(embeddings, embeddings.limit(0)).isEmpty()
        and find_nearest_neighbors(embeddings.limit(0), embeddings).isEmpty()
    )


@pytest.mark.parametrize("shard_rows", [700, 50], ids=["large shards", "small shards"])
def test_breaks_ties_between_identical_vectors_by_id(spark, shard_rows):
    vector = np.random.default_rng(1).normal(size=64).tolist()
    embeddings = create_df(
        spark, EMBEDDINGS_SCHEMA, [(vec_id, vector) for vec_id in range(1500)]
    )
    neighbors_df = find_nearest_neighbors(
        embeddings.where("vec_id = 2"),
        embeddings,
        SearchConfig(k=4, shard_rows=shard_rows),
    )
    assert collect_sorted(neighbors_df, "rank", "vec_id") == [
        (1, 0),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_kd_tree_shell_query_matches_brute_force():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(5000, 4))
    centers = rng.normal(size=(30, 4))
    inner = rng.uniform(0, 0.5, 30)
    outer = rng.uniform(0.5, 2, 30)
    hit_counts = np.zeros((30, 5000), int)
    for query_indices, point_indices, in_shell in KdTree(points, np.arange(5000)).shell(
        centers, inner, outer, np.arange(30)
    ):
        hit_counts[np.ix_(query_indices, point_indices)] += in_shell
    squared_distances = np.square(centers[:, None] - points).sum(axis=2)
    assert (
        hit_counts
        == (
            (squared_distances > inner[:, None]) & (squared_distances <= outer[:, None])
        )
    ).all()


def test_chi_square_quantiles_match_reference_values():
    assert [chi_square_quantile(0.95, dof) for dof in (2, 12)] == pytest.approx(
        [5.991, 21.026], abs=1e-3
    )


def test_clustered_vectors_need_far_fewer_dot_products_than_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = (
        rng.normal(size=(6000, 32))
        + 8 * rng.normal(size=(100, 32))[rng.integers(100, size=6000)]
    )
    vectors = (
        (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
        .astype(np.float32)
        .astype(float)
    )
    embeddings = create_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    n_verified = spark.sparkContext.accumulator(0)
    neighbors_df = find_nearest_neighbors(
        embeddings.where("vec_id % 20 = 0"),
        embeddings,
        SearchConfig(shard_rows=200),
        n_verified,
    )
    rankings = np.argsort(-vectors[::20] @ vectors.T)
    ground_truth = {
        (20 * i, int(neighbor))
        for i, neighbors in enumerate(rankings[:, 1:21])
        for neighbor in neighbors
    }
    assert len(
        ground_truth & set(collect_sorted(neighbors_df, "query_id", "vec_id"))
    ) >= 0.93 * len(ground_truth)
    assert len(ground_truth) <= n_verified.value < 0.03 * rankings.size


def test_partitioner_routes_queries_to_all_cells_in_range_and_prunes_most_others():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(5000, 3))
    centers = rng.normal(size=(40, 3))
    partitioner = KdPartitioner(points[:1000], 6)
    squared_radii = [np.full(40, squared_radius) for squared_radius in (-1, 0.02, 0.2)]
    visits = [
        (row, cell)
        for n in (0, 1)
        for cell, rows in partitioner.reached(centers, *squared_radii[n : n + 2])
        for row in rows
    ]
    query_indices, point_indices = np.nonzero(
        np.square(centers[:, None] - points).sum(axis=2) <= 0.2
    )
    assert set(zip(query_indices, partitioner.holding(points)[point_indices])) <= set(
        visits
    )
    assert len(set(visits)) == len(visits) < 0.2 * 40 * 64
