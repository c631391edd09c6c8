"""Tests for the shuffle and file rewrite costs of deleting submissions."""

from __future__ import annotations

import pytest

from tablegate import Batch
from tablegate.store import SubmissionTable, tables
from tests.helpers import (
    SMALL_CLUSTER_CONF,
    data_files,
    executed_plan,
    collect_sorted,
    override_conf,
)

SCHEMA = "submission_id bigint, number bigint"
REMAINING_ROWS = [(number // 10, number) for number in range(3000) if number // 10 % 7]


def create_populated_table(spark, path, **options) -> SubmissionTable:
    table = SubmissionTable(spark, str(path), SCHEMA, **options)
    table.append(
        spark.range(0, 3000, 1, 1).selectExpr(
            "id DIV 10 AS submission_id", "id AS number"
        ),
        clustered=True,
    )
    return table


@pytest.fixture
def every_seventh(spark) -> Batch:
    return Batch.of_ids(spark, range(0, 300, 7))


def test_delete_does_not_shuffle_remaining_rows(
    spark, tmp_path, every_seventh, monkeypatch
):
    table = create_populated_table(spark, tmp_path / "table", file_rows=1000)
    original_write = SubmissionTable._write
    plans = []

    def write_spy(self, df, *args):
        plans.append(executed_plan(df))
        original_write(self, df, *args)

    monkeypatch.setattr(SubmissionTable, "_write", write_spy)
    with override_conf(spark, SMALL_CLUSTER_CONF):
        table.delete(every_seventh)
    assert len(plans) == 1 and "ShuffleQueryStage" not in plans[0]
    assert (
        collect_sorted(table.read()) == REMAINING_ROWS
        and len(data_files(table.path)) == 3
    )


def test_file_with_multiple_input_splits_is_rewritten_as_one_file(
    spark, tmp_path, every_seventh
):
    with override_conf(spark, {"parquet.block.row.count.limit": "500"}):
        table = create_populated_table(spark, tmp_path / "table")
    with override_conf(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        assert len(set(collect_sorted(table.read(), "spark_partition_id()"))) > 1
        table.delete(every_seventh)
    assert (
        collect_sorted(table.read()) == REMAINING_ROWS
        and len(data_files(table.path)) == 1
    )


def test_delete_handles_batch_above_broadcast_threshold(
    spark, tmp_path, every_seventh, monkeypatch
):
    table = create_populated_table(spark, tmp_path / "table", file_rows=1000)
    monkeypatch.setattr(tables, "BROADCAST_IDS", 5)
    with override_conf(spark, SMALL_CLUSTER_CONF):
        table.delete(every_seventh)
    assert (
        collect_sorted(table.read()) == REMAINING_ROWS
        and len(data_files(table.path)) == 3
    )
