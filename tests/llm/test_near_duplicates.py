"""Tests that the similarity join matches brute-force results without comparing all pairs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from tablegate.llm import set_join
from tablegate.llm.components import connected_components
from tablegate.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from tests.helpers import collect_multiset, create_df, collect_sorted
from tests.llm.corpus import documents, generate_text

SHINGLE_SETS_SCHEMA = "set_no bigint, size bigint, shingles array<bigint>"


def make_shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[pos : pos + width])
        for pos in range(max(len(words) - width + 1, bool(words)))
    )


def links(texts: list, similarity: SimilarityConfig) -> dict[tuple[int, int], float]:
    shingle_sets = [make_shingles(text, similarity.width) for text in texts]
    return {
        (left, right): len(a & b) / len(a | b)
        for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    }


def label_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


@pytest.fixture(scope="module")
def texts() -> list:
    """Generate clusters of incrementally edited texts near the similarity threshold, many sharing a passage."""
    rng = random.Random(0)
    corpus = [
        None,
        "",
        " \n",
        "",
        "Two Words",
        "two\twords",
        "É a",
        "é a",
        "a\u00a0b",
        "a b",
    ]
    for seed in range(40):
        cluster = [
            (
                generate_text(seed, rng.choice([5, 9, 14, 30, 70, 200]))
                + " "
                + generate_text(99, 25) * (seed % 2)
            ).split()
        ]
        for _ in range(rng.randint(0, 12)):
            words = list(rng.choice(cluster))
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                "xyz", k=rng.randint(0, 2)
            )
            cluster.append(words)
        corpus += map(" ".join, cluster)
    corpus += [" ".join(rng.choices("ab", k=rng.randint(20, 70))) for _ in range(60)]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(boundary=40), SimilarityConfig(2, 60, 10**6)],
    ids=str,
)
def test_similarity_groups_match_brute_force(spark, texts, similarity):
    expected = label_components(len(texts), links(texts, similarity))
    groups_df = find_similarity_groups(documents(spark, enumerate(texts)), similarity)
    assert collect_sorted(
        groups_df, "doc_id", "n_shingles", "component_id", "component_size"
    ) == [
        (doc_id, len(make_shingles(text, similarity.width)), root, expected.count(root))
        for doc_id, (text, root) in enumerate(zip(texts, expected))
    ]


@pytest.mark.parametrize("boundary", [0, 28, 10**6])
def test_finds_all_similar_pairs_for_any_size_boundary(spark, texts, boundary):
    shingle_sets = [make_shingles(text, 5) for text in texts]
    expected_pairs = {
        (
            *sorted(
                (
                    shingle_sets.index(shingle_sets[left]),
                    shingle_sets.index(shingle_sets[right]),
                )
            ),
            jaccard,
        )
        for (left, right), jaccard in links(texts, SimilarityConfig()).items()
        if jaccard < 1
    }
    assert 0.8 in {pair[2] for pair in expected_pairs}
    pairs_df = find_similar_pairs(
        documents(spark, enumerate(texts)), SimilarityConfig(boundary=boundary)
    )
    assert collect_multiset(pairs_df) == Counter(expected_pairs)


def test_uses_subset_enumeration_for_small_sets_with_long_posting_lists(spark):
    rng = random.Random(1)
    small_sets = [sorted(rng.sample(range(150), 12)) for _ in range(600)]
    large_sets = [
        list(range(1000 * (n // 2 + 1) + n % 2, 1000 * (n // 2 + 1) + 500))
        for n in range(6)
    ]
    sets_df = create_df(
        spark,
        SHINGLE_SETS_SCHEMA,
        [
            (set_no, len(shingles), shingles)
            for set_no, shingles in enumerate(small_sets + large_sets)
        ],
    )
    assert set_join.SetJoin(sets_df, 80).boundary == 16


def test_large_near_duplicate_cluster_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    candidate_counts = []
    original_verify = set_join.SetJoin._verified

    def count_and_verify(join, candidates):
        candidate_counts.append(candidates.distinct().count())
        return original_verify(join, candidates)

    monkeypatch.setattr(set_join.SetJoin, "_verified", count_and_verify)
    words = generate_text(5, 150).split()
    near_duplicates = [
        " ".join([*words[: n % 150], f"edit{n}", *words[n % 150 + 1 :]])
        for n in range(600)
    ]
    assert collect_multiset(
        find_similarity_groups(documents(spark, enumerate(near_duplicates))),
        "component_id",
    ) == {(0,): 600}
    assert sum(candidate_counts) < 6 * len(near_duplicates)


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    long_text = generate_text(1, 50_000)
    short_text = generate_text(2, 40)
    rows = [
        (5, long_text),
        (None, long_text),
        (3, long_text + " more"),
        (3, short_text),
        (3, short_text),
        (9, None),
        (8, ""),
        (None, "alone"),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [rows[2], rows[3], *rows[5:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_maps_long_shuffled_chains_to_their_roots(spark):
    nodes = random.Random(3).sample(range(200), 200)
    edges = [
        (a, b) for chain in (nodes[:150], nodes[150:]) for a, b in zip(chain, chain[1:])
    ] + [(4, 4)]
    components_df = connected_components(create_df(spark, "a bigint, b bigint", edges))
    assert collect_sorted(components_df) == [
        (node, root)
        for node, root in enumerate(label_components(200, edges))
        if node != root
    ]
