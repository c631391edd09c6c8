"""Test that records are parsed only for documents that get staged. All documents are synthetic test data."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from tablegate.operators.shred import shred_columns
from tablegate.plans import staging
from tablegate.runtime import materialize
from tablegate.sources import documents as reading
from tablegate.sources.documents import documents_from_parts, parse_documents
from tests.helpers import executed_plan, create_df, collect_sorted
from tests.samples import documents, build_site_document


@pytest.fixture
def parsed_texts(monkeypatch) -> list[str]:
    """Capture the text of every field that is parsed and materialized during staging."""
    texts = []

    def spy_materialize(df, **options):
        materialized_df = materialize(df, **options)
        if "runs" in materialized_df.columns:
            texts.extend(
                text
                for (text,) in collect_sorted(
                    materialized_df,
                    "explode(flatten(flatten(runs.records).fields).text)",
                )
            )
        return materialized_df

    monkeypatch.setattr(staging, "materialize", spy_materialize)
    return texts


def test_stored_part_is_not_revalidated_when_final_part_arrives(
    spark, store, monkeypatch
):
    validated_parts = []
    original_validate = reading._judged
    timestamp = datetime(2024, 1, 1)

    def spy_validate(blocks_df):
        validated_parts.extend(collect_sorted(blocks_df, "part"))
        return original_validate(blocks_df)

    monkeypatch.setattr(reading, "_judged", spy_validate)
    for part, name in enumerate(["first", "second"], start=1):
        parts_df = create_df(
            spark,
            "document_parts",
            [
                (
                    part,
                    1,
                    part,
                    2,
                    "split.xml",
                    timestamp,
                    timestamp,
                    build_site_document(name),
                )
            ],
        )
        staging.stage_documents(store, documents_from_parts(parts_df))
    assert validated_parts == [(1,), (2,)]
    assert collect_sorted(store.staged().values, "part", "column_value") == [
        (1, "first"),
        (2, "second"),
    ]


def test_stored_document_with_missing_block_is_malformed(spark):
    complete_df = documents(spark, (1, 1, 1, build_site_document("whole")))
    truncated_df = documents(spark, (2, 2, 1, "<data-upload>")).withColumn(
        "n_blocks", F.lit(2)
    )
    assert collect_sorted(
        reading.recheck_documents(complete_df.union(truncated_df)),
        "document_id",
        "status",
    ) == [(1, "ok"), (2, "malformed")]


def test_superseded_late_and_duplicate_documents_are_not_parsed(
    spark, store, parsed_texts
):
    latest_document = (2, 1, 5, build_site_document("newest"))
    staging.stage_documents(
        store,
        documents(spark, (1, 1, 4, build_site_document("superseded")), latest_document),
    )
    staging.stage_documents(
        store, documents(spark, (3, 1, 3, build_site_document("late")), latest_document)
    )
    assert parsed_texts == ["newest"]
    assert collect_sorted(store.staged().values, "document_id", "column_value") == [
        (2, "newest")
    ]


def test_shred_columns_does_not_scan_records(spark):
    tables_xml = '<Old><r clonedId="1"><a/></r></Old><Mixed><r clonedId="1"><a/></r><r><b/><c/></r><r><d/></r></Mixed>'
    columns_df = shred_columns(
        parse_documents(documents(spark, (1, 1, 1, f"<root>{tables_xml}</root>")))
    )
    assert "lambdafunction" not in executed_plan(columns_df)
    assert collect_sorted(columns_df, "class_name", "field_no", "column_name") == [
        ("Mixed", 1, "b"),
        ("Mixed", 2, "c"),
    ]
