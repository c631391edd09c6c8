"""Tests for map-side reduction of large DataFrames, so shuffle size scales with the batch rather than the store."""

from __future__ import annotations

import pytest

from tablegate import Batch, compare_revisions
from tablegate.operators.diffs import diff_records
from tablegate.operators.reduction import BLOOM_FILTER_WORDS, bloom_anti_join
from tablegate.plans.staging import stage_documents
from tests import samples
from tests.helpers import (
    collect_multiset,
    data_files,
    create_df,
    collect_sorted,
    get_plan_metrics,
)

PAIRS_SCHEMA = "prev_id bigint, next_id bigint"


def count_shuffled_rows(df) -> int:
    return sum(get_plan_metrics(df, "Exchange", "shuffleRecordsWritten"))


@pytest.mark.parametrize("n_words", [1, 64, BLOOM_FILTER_WORDS])
def test_bloom_anti_join_matches_left_anti_join_at_any_filter_saturation(
    spark, n_words
):
    join_keys = ["name", "number"]
    left_df = spark.range(3_000).selectExpr(
        "nullif(string(id % 3), '2') name", "int(nullif(id % 1000, 5)) number", "id"
    )
    right_df = spark.range(0, 40_000, 2).selectExpr(
        "nullif(string(id % 3), '2') AS name", "id % 20000 AS number"
    )
    assert collect_multiset(
        bloom_anti_join(left_df, right_df, join_keys, n_words)
    ) == collect_multiset(left_df.join(right_df, join_keys, "left_anti"))


def test_diff_skips_identical_tables_before_shuffle(spark):
    records_df = spark.range(200_000).selectExpr(
        "id % 2 AS submission_id",
        "if(id < 6, 'Sites', 'Taxa') AS class_name",
        "if(id < 2, -id, id DIV 2) AS public_id",
    )
    diff_df = diff_records(create_df(spark, PAIRS_SCHEMA, [(0, 1)]), records_df)
    assert collect_sorted(diff_df) == [
        (0, 1, "Sites", -1, "added"),
        (0, 1, "Sites", 0, "removed"),
    ]
    assert count_shuffled_rows(diff_df) < 50


def test_digests_are_cached_and_invalidated_on_restaging(spark, store):
    def stage(document_id: int, submission_id: int, *public_ids: int) -> None:
        records_xml = "".join(
            f'<r clonedId="{public_id}"/>' for public_id in public_ids
        )
        document_xml = f"<a><Taxa>{records_xml}</Taxa><Sites><r/></Sites></a>"
        stage_documents(
            store,
            samples.documents(spark, (document_id, submission_id, 1, document_xml)),
        )

    pairs_df = create_df(spark, PAIRS_SCHEMA, [(1, 2), (1, 9)])
    stage(1, 1, 5, 6)
    stage(2, 2, 6, 5, 5)
    assert compare_revisions(store, pairs_df).isEmpty()
    files_before = data_files(store.path)
    assert (
        compare_revisions(store, pairs_df).isEmpty()
        and data_files(store.path) == files_before
    )
    stage(3, 2, 6, 7)
    assert store.digests.read(Batch.of_ids(spark, [2])).isEmpty()
    assert collect_sorted(compare_revisions(store, pairs_df)) == [
        (1, 2, "Taxa", 5, "removed"),
        (1, 2, "Taxa", 7, "added"),
    ]
