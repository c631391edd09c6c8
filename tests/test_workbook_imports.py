from __future__ import annotations

from pathlib import Path

import pytest

from tablegate import (
    Bundle,
    ExchangeFormat,
    Policy,
    Store,
    documents_from_folder,
)
from tablegate.plans.exports import export_xml
from tablegate.plans.staging import stage_documents
from tests import samples
from tests.helpers import collect_multiset, collect_sorted

NO_CHECKS_POLICY = Policy(rules=(), checks=())


def snapshot_store(store: Store, catalog) -> dict:
    tables = {
        **store.staging,
        "headers": store.headers,
        "findings": store.findings,
        "quarantine": store.quarantine,
    }
    entities = {
        name: collect_multiset(store.entities(catalog, name))
        for name in ("sites", "field_finds")
    }
    return {
        name: collect_multiset(table.read()) for name, table in tables.items()
    } | entities


@pytest.fixture(scope="module")
def root(tmp_path_factory) -> Path:
    root_dir = tmp_path_factory.mktemp("import")
    (root_dir / "uploads").mkdir()
    (root_dir / "uploads" / "1~bog.xlsx").write_bytes(
        samples.build_workbook(samples.VALID_SHEETS)
    )
    (root_dir / "uploads" / "2~twins.xlsx").write_bytes(
        samples.build_workbook(samples.INVALID_SHEETS)
    )
    (root_dir / "uploads" / "3~broken.xlsx").write_bytes(b"made up, and no workbook")
    return root_dir


def test_large_submission_is_exported_in_parts_and_staged_only_when_complete(
    spark, catalog, store, tmp_path
):
    exchange_format = ExchangeFormat("upload", "net.example.")
    # Inject a BEL control character, which is not allowed in XML.
    rows = [
        ["system_id", "site_name"],
        *([n, f"site {n}"] for n in range(200)),
        [None, "no id"],
        [200, "bell\x07"],
    ]
    bundle: Bundle = samples.bundle(spark, catalog, sites=rows)
    export_xml(bundle, str(tmp_path / "xml"), wire=exchange_format, document_bytes=8000)
    assert len(list((tmp_path / "xml").glob("*.xml"))) > 3
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "xml/_report/problems")),
        "row_no",
        "column_name",
        "problem",
    ) == [
        (202, None, "no_id"),
        (203, "site_name", "forbidden_character"),
    ]
    with pytest.raises(FileExistsError):
        export_xml(bundle, str(tmp_path / "xml"))

    parts = documents_from_folder(spark, str(tmp_path / "xml"))
    assert stage_documents(store, parts.where("part > 1"), exchange_format).is_empty()
    assert collect_sorted(store.missing_parts.read(), "from_part", "to_part") == [
        (1, 1)
    ]
    stage_documents(store, parts.where("part = 1"), exchange_format)
    assert collect_sorted(store.staged().records, "system_id") == list(zip(range(201)))
