from __future__ import annotations

import pytest

from tablegate import Batch, Registration, compact
from tablegate.plans.ledger import register, reopen, set_pending
from tablegate.store import tables
from tests.helpers import (
    collect_multiset,
    count_jobs,
    data_files,
    create_df,
    collect_sorted,
)


def read_statuses(store) -> list[tuple]:
    return collect_sorted(
        store.headers.read(), "submission_id", "submission_name", "status_text"
    )


@pytest.fixture
def both(spark, store) -> Batch:
    batch = Batch.of_ids(spark, [1, 2])
    register(store, batch, Registration("first"))
    return batch


def test_state_change_runs_one_append_only_job(spark, store, both):
    files_before = data_files(store.path)
    batch = Batch.of_ids(spark, [1])
    assert count_jobs(spark, lambda: set_pending(store, batch)) == 1
    assert files_before < data_files(store.path)
    assert read_statuses(store) == [(1, "first", "Pending"), (2, "first", "New")]


def test_reregistration_is_append_only_and_keeps_first_registration(spark, store, both):
    set_pending(store, both)
    files_before = data_files(store.path)
    register(store, Batch.of_ids(spark, [2, 3]), Registration("second"))
    assert files_before < data_files(store.path)
    assert read_statuses(store) == [
        (1, "first", "Pending"),
        (2, "first", "New"),
        (3, "second", "New"),
    ]


def test_state_change_does_not_register_submission_and_is_reset_by_registration(
    spark, store, both
):
    set_pending(store, Batch.of_ids(spark, [2, 3]))
    assert read_statuses(store) == [(1, "first", "New"), (2, "first", "Pending")]
    register(store, Batch.of_ids(spark, [3]))
    assert read_statuses(store)[2] == (3, None, "New")


def test_last_write_wins_despite_clock_rollback_and_null_values(
    spark, store, both, monkeypatch
):
    schema = store.promotions.schema
    store.promotions.update(
        both,
        create_df(spark, schema, [(1, "held_back", "why"), (2, "held_back", "why")]),
    )
    with monkeypatch.context() as patch:
        patch.setattr(tables.time, "time_ns", lambda: 0)
        store.promotions.update(both, create_df(spark, schema, [(1, "promoted", None)]))
    assert collect_sorted(store.promotions.read()) == [
        (1, "promoted", None),
        (2, "held_back", "why"),
    ]


def test_compaction_drops_superseded_entries(spark, store, both):
    for transition in (set_pending, reopen, set_pending, reopen):
        transition(store, both)
    set_pending(store, Batch.of_ids(spark, [2]))
    rows_before = collect_multiset(store.headers.read_with_entry())
    compact(store)
    assert collect_multiset(store.headers.read_with_entry()) == rows_before
    assert spark.read.parquet(store.headers.path).count() == 4
