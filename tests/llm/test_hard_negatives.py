from __future__ import annotations

import math

import numpy as np
import pytest

from tablegate.llm.hard_negatives import SCORE_LIMIT, mine_hard_negatives
from tablegate.llm.segment_bounds import SummarisedVectors, find_top_k_in_bands
from tests.helpers import executed_plan, create_df, collect_sorted

# Includes extra columns whose names collide with the operator's internal columns.
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int, vector int, bands int, scope int, shard int, score int"


def brute_force_hard_negatives(rows: list[tuple], anchor_ids: set[int]) -> list[tuple]:
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and abs(x) < 1e9 for x in vector
        ):
            row = label, [math.floor(256 * x) for x in vector]
            valid_rows[vec_id] = min(valid_rows.get(vec_id, row), row)
    triplets = []
    for anchor in sorted(anchor_ids & valid_rows.keys()):
        label, anchor_vector = valid_rows[anchor]
        scores = {
            other: sum(x * y for x, y in zip(anchor_vector, valid_rows[other][1]))
            for other in valid_rows.keys() - {anchor}
        }
        ranked = sorted(scores, key=lambda other: (-scores[other], other))
        for positive in [other for other in ranked if valid_rows[other][0] == label][
            :5
        ]:
            band = range(50 * scores[positive], 95 * scores[positive] + 1)
            negatives = [
                other
                for other in ranked
                if valid_rows[other][0] != label and 100 * scores[other] in band
            ]
            for rank, negative in enumerate(negatives[:3], start=1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


def collect_hard_negatives(spark, rows: list[tuple], **sizes: int) -> list[tuple]:
    embeddings = create_df(spark, EMBEDDINGS_SCHEMA, rows)
    return collect_sorted(
        mine_hard_negatives(embeddings, embeddings.where("vec_id % 5 = 0"), **sizes)
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"block_anchors": 30, "shard_rows": 70}],
    ids=["one tile", "many tiles"],
)
def test_triplets_match_brute_force_with_ties_duplicates_and_invalid_rows(spark, sizes):
    rng = np.random.default_rng(1)
    rows = [(n, rng.normal(size=19).tolist(), int(rng.integers(4))) for n in range(300)]
    rows += [
        (n, (rng.integers(-1, 2, 3) / 256).tolist(), n % 3 + 4) for n in range(300, 400)
    ]
    rows += [(n, rows[7][1], int(n % 9 == 0)) for n in range(400, 600)]
    invalid_vectors = [None, [1.0, None], [math.nan], [-math.inf], [1e300]]
    rows += [(600 + 5 * n, vector, 1) for n, vector in enumerate(invalid_vectors)] + [
        (None, [9.0], 1),
        (630, [9.0], None),
    ]
    rows += [
        (635, [], 2),
        (640, [0.0] * 19, 3),
        (645, [1e6, -1e6], 0),
        (-5, [1.0] * 40, 99),
    ]
    rows += [(0, [9.0], 3), *rows[:20]]
    expected = brute_force_hard_negatives(rows, set(range(-5, 700, 5)))
    assert (
        len(expected) > 1_000
        and collect_hard_negatives(spark, rows, **sizes) == expected
    )


def test_score_band_bounds_are_inclusive(spark):
    scores = {
        1: (100, 0),
        2: (96, 1),
        3: (95, 1),
        4: (50, 1),
        6: (49, 1),
        7: (-100, 0),
        8: (-60, 1),
    }
    rows = [
        (0, [1 / 256], 0),
        *((vec_id, [score / 256], label) for vec_id, (score, label) in scores.items()),
    ]
    assert collect_hard_negatives(spark, rows) == [
        (0, 1, 1, 3, 100, 95),
        (0, 1, 2, 4, 100, 50),
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0], 1)], [(0, [1.0], 1), (1, [1.0], 1)]],
    ids=["none", "one", "alike"],
)
def test_too_few_rows_return_no_triplets(spark, rows):
    assert collect_hard_negatives(spark, rows) == []


def test_plan_has_no_cartesian_or_nested_loop_join(spark):
    embeddings = create_df(
        spark, EMBEDDINGS_SCHEMA, [(n, [1.0 + n], n % 2) for n in range(20)]
    )
    plan = executed_plan(mine_hard_negatives(embeddings, embeddings))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize("width", [1, 2, 7, 64, 200])
def test_score_bounds_hold_at_every_level_and_tighten_at_finer_levels(width):
    vectors = np.random.default_rng(width).integers(-(2**26), 2**26, (40, width))
    summaries = SummarisedVectors.of(np.arange(40), np.zeros(40), vectors)
    scores = vectors @ vectors.T
    error_bounds = [deviations @ deviations.T for deviations in summaries.deviations]
    assert all(
        (abs(scores - means @ means.T) <= bound).all()
        for means, bound in zip(summaries.means, error_bounds)
    )
    assert all(
        (finer <= coarser * (1 + 1e-12)).all()
        for coarser, finer in zip(error_bounds, error_bounds[1:])
    )


def test_prunes_most_pairs_for_clustered_vectors():
    rng = np.random.default_rng(3)
    centroids = np.repeat(rng.integers(-60, 60, (100, 8)), 8, axis=1)
    vectors = centroids[rng.integers(100, size=8_000)] + rng.integers(
        -6, 6, (8_000, 64)
    )
    candidates = SummarisedVectors.of(np.arange(8_000), np.zeros(8_000), vectors)
    anchors = SummarisedVectors.of(np.arange(-100, 0), np.zeros(100), vectors[:100])
    top_k = find_top_k_in_bands(
        anchors,
        np.full((100, 1), -SCORE_LIMIT),
        np.full((100, 1), SCORE_LIMIT),
        candidates,
        5,
        True,
    )
    assert (
        top_k.rows.reshape(100, 5)
        == np.argsort(-vectors[:100] @ vectors.T, kind="stable")[:, :5]
    ).all()
    assert top_k.n_scored < 0.03 * 100 * 8_000
