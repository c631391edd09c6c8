from __future__ import annotations

import os
from datetime import datetime

import pytest

from tablegate import Batch, Policy, Registration
from tablegate.operators.checks import SYSTEM_IDS
from tablegate.plans import ledger
from tablegate.streaming import intake
from tests import samples
from tests.helpers import data_files, create_df, collect_sorted


def make_event(
    event_id: int,
    event_type: str,
    hour: int,
    submission_id: int,
    name: str | None = None,
) -> tuple:
    return (
        event_id,
        event_type,
        datetime(2024, 1, 1, hour),
        datetime(2024, 1, 2),
        event_id,
        submission_id,
        name,
    )


def test_ledger_handles_out_of_order_and_duplicate_events(spark, store, tmp_path):
    inbox = str(tmp_path / "inbox")
    checkpoint = str(tmp_path / "checkpoint")

    def ingest_events(*events: tuple) -> list[tuple]:
        create_df(spark, "submission_log", events).write.parquet(inbox, "append")
        event_stream = intake.parquet_stream(spark, inbox, "submission_log")
        intake.stream_ledger(store, event_stream, checkpoint).awaitTermination()
        return collect_sorted(
            store.activity.read(),
            "submission_id",
            "submission_name",
            "state_id",
            "n_events",
        )

    pending_event = make_event(1, "pending", 9, 1)
    assert ingest_events(
        pending_event, pending_event, make_event(2, "register", 5, 2, "later")
    ) == [(1, None, None, 1), (2, "later", 1, 1)]
    assert collect_sorted(ledger.unregistered_events(store), "event_id") == [(1,)]
    late_events = [
        make_event(3, "register", 8, 1, "first"),
        make_event(4, "register", 4, 2, "earlier"),
        make_event(5, "claim", 6, 2),
    ]
    assert ingest_events(pending_event, *late_events) == [
        (1, "first", 2, 2),
        (2, "earlier", 1, 3),
    ]
    assert collect_sorted(
        store.headers.read(), "submission_name", "status_text", "claim_user_id"
    ) == [
        ("earlier", "New", 5),
        ("first", "Pending", None),
    ]


def test_events_apply_to_imported_headers(spark, store):
    ledger.register(store, Batch.of_ids(spark, [1]), Registration("imported"))
    ledger.record_events(
        store, create_df(spark, "submission_log", [make_event(7, "claim", 1, 1)])
    )
    assert collect_sorted(
        store.headers.read(), "submission_name", "state_id", "claim_user_id"
    ) == [("imported", 1, 7)]


def test_workbooks_get_one_verdict_each_even_if_empty_or_old(
    spark, catalog, store, tmp_path
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run_checks() -> list[tuple]:
        policy = Policy(rules=(), checks=SYSTEM_IDS)
        query = intake.stream_workbook_checks(
            store, catalog, str(inbox), str(tmp_path / "checkpoint"), policy=policy
        )
        query.awaitTermination()
        return collect_sorted(store.verdicts.read(), "submission_id", "verdict")

    (inbox / "1~a.xlsx").write_bytes(b"")
    (inbox / "2~b.xlsx").write_bytes(b"")
    assert run_checks() == [(1, "unreadable"), (2, "unreadable")]
    (inbox / "1~again.xlsx").write_bytes(samples.build_workbook(samples.VALID_SHEETS))
    (inbox / "30~old.xlsx").write_bytes(samples.build_workbook(samples.INVALID_SHEETS))
    os.utime(inbox / "30~old.xlsx", (1e9, 1e9))
    (inbox / "_no id.xlsx").write_bytes(samples.build_workbook(samples.VALID_SHEETS))
    assert run_checks() == [
        (1, "passed"),
        (2, "unreadable"),
        (3, "passed"),
        (30, "failed"),
    ]
    assert collect_sorted(store.quarantine.read(), "submission_id") == [(1,), (2,)]


def test_stream_compacts_micro_batch_files(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(intake, "BATCHES_PER_COMPACTION", 2)
    for event in (
        make_event(1, "register", 1, 7, "bog"),
        make_event(2, "pending", 2, 7),
    ):
        create_df(spark, "submission_log", [event]).coalesce(1).write.parquet(
            str(tmp_path / "inbox"), "append"
        )
    event_stream = intake.parquet_stream(
        spark, str(tmp_path / "inbox"), "submission_log", files_per_batch=1
    )
    intake.stream_ledger(
        store, event_stream, str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert [
        len(data_files(table.path))
        for table in (store.events, store.headers, store.activity)
    ] == [1, 1, 1]
    assert collect_sorted(store.headers.read(), "submission_name", "status_text") == [
        ("bog", "Pending")
    ]
