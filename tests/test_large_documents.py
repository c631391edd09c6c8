"""Tests for reading large documents in blocks and parsing them in chunks. All test data is synthetic."""

from __future__ import annotations

import tracemalloc

import pytest

from tablegate import documents_from_folder
from tablegate.operators.shred import measure_documents, shred
from tablegate.sources import documents
from tablegate.sources.xml_records import RecordReader
from tests.helpers import collect_multiset, collect_sorted
from tests.samples import build_site_document

EXISTING_RECORDS_XML = "".join(
    f'<r id="{record_id}" clonedId="{record_id}"/>' for record_id in range(40)
)
TAXA = f'<Taxa length="7">{EXISTING_RECORDS_XML}<r id="77"><species>{"Bétula 🌳 " * 60}</species></r><r><other/></r></Taxa><Taxa/>'
PROLOG = f'<?xml version="1.0"?><!--{" " * 400}-->'
LARGE_DOCUMENT = (
    PROLOG
    + build_site_document(*(f"å &amp; <![CDATA[<{n}>]]>" for n in range(60)), more=TAXA)
    + "\n" * 400
)


@pytest.fixture
def folder(tmp_path) -> str:
    (tmp_path / "in box").mkdir()
    file_contents = {
        "1~long å.xml": LARGE_DOCUMENT,
        "2~broken at the end.xml": LARGE_DOCUMENT + "<",
        "3~short.xml": build_site_document("a"),
    }
    for name, text in file_contents.items():
        (tmp_path / "in box" / name.replace("å", "%C3%A5")).write_text(text)
    return str(tmp_path / "in box")


def test_chunked_parse_matches_full_parse_and_yields_no_rows_for_malformed_document(
    spark, folder, monkeypatch
):
    unchunked_df = documents.parse_documents(documents_from_folder(spark, folder))
    monkeypatch.setattr(documents, "PIECE_BYTES", 97)
    blocks_df = documents_from_folder(spark, folder, block_bytes=333)
    chunked_df = documents.parse_documents(
        blocks_df.union(blocks_df.where("block % 2 = 0"))
    )
    assert [*map(collect_multiset, shred(chunked_df))] == [
        *map(collect_multiset, shred(unchunked_df))
    ]
    assert collect_sorted(
        measure_documents(chunked_df),
        "submission_id",
        "status",
        "root_tag",
        "n_tables",
        "n_records",
    ) == [
        (1, "ok", "data-upload", 3, 102),
        (2, "malformed", None, None, None),
        (3, "ok", "data-upload", 1, 1),
    ]
    assert collect_sorted(blocks_df, "max(length(content))") == [(333,)]
    assert max(
        collect_multiset(
            chunked_df.where("status = 'ok'"), "size(flatten(runs.records))"
        )
    ) <= (5,)


def test_record_reader_does_not_buffer_entire_document():
    chunk = b'<r id="1"><name class="text">some words</name></r>\n' * 200
    reader, n_records = RecordReader(None), 0
    tracemalloc.start()
    for i, data in enumerate([b"<a><Sites>", *[chunk] * 500, b"</Sites></a>"]):
        n_records += sum(
            len(run[-1]) for run in reader.feed(memoryview(data), is_final=i == 501)
        )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_records == 100_000 and peak_bytes < 500 * len(chunk) / 10
