"""Tests for assigning rows to partition directories on write."""

from __future__ import annotations

import pytest

from tablegate import Batch
from tablegate.operators.frames import define
from tablegate.store import index
from tablegate.store.index import (
    HASHED_ID_THRESHOLD,
    IDS_PER_SHARD,
    SHARDS_PER_SPAN,
    Extent,
    partition_exprs,
)
from tests.helpers import executed_plan, create_df, collect_sorted

IDS_PER_SPAN = IDS_PER_SHARD * SHARDS_PER_SPAN


def test_partition_values_within_extent_are_plan_literals(spark):
    df = spark.range(5, 20_000, 5_000).toDF("submission_id")
    result_df = define(
        df, **partition_exprs(Extent(4, 5, 15_005, [0, 1, 2, 3]), "write")
    )
    assert "5_15005_write_0" in executed_plan(result_df)
    assert set(collect_sorted(result_df, "shard", "ids")) == {
        ("span0", "5_15005_write_0")
    }


@pytest.mark.parametrize(
    "ids",
    [
        [7],
        [-1, 0, IDS_PER_SHARD],
        [-IDS_PER_SPAN - 1, 9, IDS_PER_SHARD, 5 * IDS_PER_SHARD, IDS_PER_SPAN + 3],
        [
            -(2**63),
            -HASHED_ID_THRESHOLD,
            HASHED_ID_THRESHOLD - 1,
            HASHED_ID_THRESHOLD,
            2**63 - 1,
        ],
    ],
)
def test_precomputed_partition_values_match_per_row_computation(
    spark, monkeypatch, ids
):
    extent = Batch.mentioned_in(
        create_df(spark, "submission_id bigint", zip(ids))
    ).extent
    nearby_ids = [
        submission_id + offset
        for submission_id in ids
        for offset in (
            -IDS_PER_SPAN,
            -IDS_PER_SHARD,
            -1,
            0,
            1,
            IDS_PER_SHARD,
            IDS_PER_SPAN,
        )
    ]
    df = create_df(
        spark,
        "submission_id bigint",
        [(None,), *((n,) for n in nearby_ids if -(2**63) <= n < 2**63)],
    )
    precomputed = collect_sorted(define(df, **partition_exprs(extent, "write")))
    monkeypatch.setattr(index, "NAMED_FOLDERS", 0)
    assert precomputed == collect_sorted(define(df, **partition_exprs(extent, "write")))
