"""Tests for ingesting uploads with unusual file names, missing ids, late arrival or multiple parts."""

from __future__ import annotations

from datetime import datetime

import pytest

from tablegate import (
    Batch,
    Policy,
    deliver,
    documents_from_folder,
    read_uploads,
    remove,
)
from tablegate.plans.checking import check_workbooks
from tablegate.plans.ledger import register
from tablegate.plans.staging import parse_and_validate_documents, stage_documents
from tests import samples
from tests.helpers import count_jobs, data_files, create_df, collect_sorted
from tests.samples import build_site_document

UPLOADS_SCHEMA = "submission_id bigint, document_id bigint, file_name string, sent_at timestamp_ntz, content binary"
NO_CHECKS_POLICY = Policy(rules=(), checks=())
LONG_NAMES = ("n" * 296, "Образцы_пыльцы_озеро_Имандра_весна_2024", "one.part-2-of-3")


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month)


def test_late_arriving_workbook_does_not_overwrite_newer_verdict(
    spark, catalog, store, tmp_path
):
    newer = (
        1,
        None,
        LONG_NAMES[0] + ".xls",
        day(2),
        samples.build_workbook(samples.VALID_SHEETS),
    )
    older = (
        1,
        None,
        "old.xlsx",
        day(1),
        samples.build_workbook(samples.INVALID_SHEETS),
    )
    for i, upload in enumerate([newer, older]):
        deliver(create_df(spark, UPLOADS_SCHEMA, [upload]), str(tmp_path / str(i)))
        result = check_workbooks(
            store,
            catalog,
            read_uploads(spark, str(tmp_path / str(i))),
            NO_CHECKS_POLICY,
        )
    assert result.verdicts.is_empty() and result.repaired.values.isEmpty()
    assert collect_sorted(store.verdicts.read(), "file_name", "verdict") == [
        (newer[2], "passed")
    ]


def test_distinct_malformed_files_with_same_name_are_each_quarantined_once(
    spark, store, tmp_path
):
    (tmp_path / "in").mkdir()
    for content in (b"<made", b"<up", b"<up"):
        (tmp_path / "in" / "1~a.xml").write_bytes(content)
        parse_and_validate_documents(
            store, documents_from_folder(spark, str(tmp_path / "in"))
        )
    assert collect_sorted(store.quarantine.read(), "content") == [
        (b"<made",),
        (b"<up",),
    ]


def test_multipart_uploads_with_same_name_and_no_id_are_not_merged_or_overwritten(
    spark, store, tmp_path
):
    (tmp_path / "in").mkdir()

    def ingest_parts(**parts: str) -> list[tuple]:
        for part, text in parts.items():
            (tmp_path / "in" / f"data.part-{part[-1]}-of-2.xml").write_text(text)
        stage_documents(store, documents_from_folder(spark, str(tmp_path / "in")))
        return collect_sorted(store.staged().values, "submission_id", "column_value")

    initial_rows = ingest_parts(
        part1=build_site_document("a1"), part2=build_site_document("a2")
    )
    assert initial_rows == [(1, "a1"), (1, "a2")]
    # The deliberately truncated part is quarantined, which consumes submission id 2.
    assert (
        ingest_parts(part2=build_site_document("b2"))
        == ingest_parts(part1="<cut")
        == initial_rows
    )
    assert ingest_parts(part1=build_site_document("b1")) == [
        *initial_rows,
        (3, "b1"),
        (3, "b2"),
    ]
    files_before = data_files(store.staging["values"].path)
    ingest_parts(part1=build_site_document("a1"), part2=build_site_document("a2"))
    assert data_files(store.staging["values"].path) == files_before
    assert collect_sorted(store.quarantine.read(), "submission_id", "status") == [
        (2, "malformed")
    ]


def test_highest_submission_id_runs_no_jobs_and_persists_after_removal(
    spark, catalog, store
):
    register(store, Batch.of_ids(spark, [40, 10**9]))
    remove(store, catalog, [10**9], clear_header=True)
    assert (
        count_jobs(spark, store.highest_submission_id) == 0
        and store.highest_submission_id() == 10**9
    )
