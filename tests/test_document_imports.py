from __future__ import annotations

import shutil
from dataclasses import replace

import pytest

from tablegate import explode_submissions, remove
from tablegate.plans import explode
from tablegate.plans.explode import evolve_entities
from tablegate.plans.staging import archive_documents, stage_documents
from tests.helpers import collect_sorted
from tests.samples import documents, build_site_document

TAXA = '<Taxa><r id="1"><species>Betula</species><shelfMark>B 12</shelfMark></r></Taxa>'


def read_site_names(store, catalog) -> list[tuple]:
    return collect_sorted(
        store.entities(catalog, "sites"), "submission_id", "site_name"
    )


def read_statuses(store) -> list[tuple]:
    return collect_sorted(store.headers.read(), "submission_id", "status_text")


def test_remove_matches_staged_only_submission(spark, catalog, store):
    stage_documents(store, documents(spark, (1, 1, 1, build_site_document("a"))))
    assert collect_sorted(remove(store, catalog, [1, 2]), "remove_key") == [("2",)]
    assert store.staged().values.isEmpty()


def test_archive_keeps_latest_text_regardless_of_arrival_order(spark, store):
    # The malformed XML is intentional test data.
    for document in [
        (2, 1, 5, "not\r\nxml å"),
        (1, 1, 5, "<older/>"),
        (2, 1, 5, "not\r\nxml å"),
        (3, 1, 9, None),
    ]:
        archive_documents(store, documents(spark, document))
    assert collect_sorted(store.archive.read(), "document_id", "string(content)") == [
        (2, "not\r\nxml å")
    ]
    assert collect_sorted(store.deliveries.read()) == [(1, 1), (1, 2)]
