"""Tests for the DataFrame utilities that handle data skew and checkpointing."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tablegate import runtime
from tablegate.operators.frames import (
    aggregate,
    collect_bounded,
    skew_join,
    number_rows,
    split_by_size,
)
from tablegate.paths import path_exists
from tests.helpers import (
    SMALL_CLUSTER_CONF,
    collect_multiset,
    executed_plan,
    create_df,
    collect_sorted,
    override_conf,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    range_df = spark.range(0, 30_000, 1, 8)
    return range_df.selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key", "md5(string(id)) AS text"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_two_aggregations(spark, skewed, how):
    def join_and_aggregate(join_fn):
        right_df = aggregate(
            spark.range(1000).selectExpr("id DIV 2 AS key"), ["key"], n="count(*)"
        )
        return aggregate(
            join_fn(skewed, right_df, ["key"], how),
            ["key"],
            checksum="bit_xor(xxhash64(*))",
            n="count(*)",
        )

    with override_conf(spark, SMALL_CLUSTER_CONF):
        assert "skew=true" in executed_plan(join_and_aggregate(skew_join))
        assert "skew=true" not in executed_plan(join_and_aggregate(type(skewed).join))
        assert collect_multiset(join_and_aggregate(skew_join)) == collect_multiset(
            join_and_aggregate(type(skewed).join)
        )


def test_skew_join_does_not_match_null_keys(spark):
    keys_df = create_df(spark, "key bigint", [(None,), (1,)])
    assert collect_sorted(skew_join(keys_df, keys_df, ["key"])) == [(1,)]


def test_skew_join_matches_keys_of_different_integer_widths(spark):
    assert (
        skew_join(
            create_df(spark, "key bigint", [(1,)]),
            create_df(spark, "key int", [(1,)]),
            ["key"],
        ).count()
        == 1
    )


@pytest.mark.parametrize("groups", [["key"], []])
def test_number_rows_matches_row_number_when_groups_span_partitions(
    spark, skewed, groups
):
    with override_conf(spark, SMALL_CLUSTER_CONF):
        numbered_df = number_rows(skewed, groups, ["text"], "line_no")
        assert "SinglePartition" not in executed_plan(numbered_df)
    window_expr = f"row_number() OVER (PARTITION BY {', '.join(groups) or 'id * 0'} ORDER BY text)"
    assert collect_multiset(numbered_df, "id", "line_no") == collect_multiset(
        skewed, "id", window_expr
    )


def test_split_by_size_limits_part_size_and_does_not_split_small_groups(skewed):
    parts_df = aggregate(
        split_by_size(skewed, ["key"], "text", ["id"], 32_000),
        ["key", "part", "n_parts"],
        n="count(*)",
    )
    rows = parts_df.collect()
    assert sum(row.n for row in rows) == 30_000
    assert max(row.n for row in rows) < 1200
    assert {row.n_parts for row in rows if row.key} == {1}


def test_split_by_size_produces_no_empty_parts(spark):
    df = create_df(
        spark,
        "key int, id int, text string",
        [(1, 1, "x" * 1000), (1, 2, "y"), (1, 3, "z")],
    )
    parts = collect_sorted(
        split_by_size(df, ["key"], "text", ["id"], 10)
        .select("part", "n_parts")
        .distinct()
    )
    assert {n_parts for _, n_parts in parts} == {len(parts)}


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 2 things"):
        collect_bounded(spark.range(3), 2, "things")


def test_materialize_writes_to_checkpoint_dir(spark):
    files = runtime.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def exists_on_disk(df) -> bool:
        return path_exists(spark, df.inputFiles()[0])

    unscoped_df = runtime.materialize(spark.range(3))
    with runtime.scratch_scope(spark):
        (scoped_df,) = runtime.run_concurrently(
            spark, [lambda: runtime.materialize(unscoped_df)]
        )
        assert exists_on_disk(scoped_df)
    assert exists_on_disk(unscoped_df) and not exists_on_disk(scoped_df)


def test_cluster_without_checkpoint_dir_raises():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.scratch_folder(mock_spark)
