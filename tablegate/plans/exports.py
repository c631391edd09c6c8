"""Export submissions as exchange XML, or upload documents as TSV relations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tablegate.bundle import Bundle
from tablegate.functions.sql import literal, is_in
from tablegate.functions.wire import DEFAULT_FORMAT, NULL_MARKER, ExchangeFormat
from tablegate.operators.encode import (
    DOCUMENT_BYTES,
    assemble_documents,
    encode_records,
    encoding_problems,
)
from tablegate.operators.frames import define
from tablegate.operators.shred import shred
from tablegate.operators.staging import Staging
from tablegate.paths import create_output_folder
from tablegate.plans.staging import parse_and_validate_documents
from tablegate.runtime import SCRATCH_OPTIONS, run_concurrently, materialize
from tablegate.sources.documents import ONE_BLOCK, write_documents
from tablegate.sources.jdbc import Database
from tablegate.sources.live import send_upload
from tablegate.sources.tsv import read_tsv, write_tsv
from tablegate.store import Batch, Store

# Readers skip names that start with an underscore, so the report can share a folder with the documents.
REPORT_FOLDER = "_report/problems"
# Records consist mostly of repeated tags, which zstd compresses far more efficiently than the default codec.
_RECORD_OPTIONS = {**SCRATCH_OPTIONS, "compression": "zstd"}


def export_xml(
    bundle: Bundle,
    folder: str,
    table_names: Sequence[str] | None = None,
    wire: ExchangeFormat = DEFAULT_FORMAT,
    document_bytes: int = DOCUMENT_BYTES,
) -> DataFrame:
    """Write a bundle, or only the named tables, as XML documents in a new folder, and return the encoded records.

    A Parquet report next to the documents lists the rows skipped for a missing id and the values in which
    invalid XML characters were replaced. The bundle is read several times, so it should be materialized.
    """
    table_filter = is_in(
        "table_name", [table.table_name for table in bundle.catalog.select(table_names)]
    )
    spark = bundle.values.sparkSession
    create_output_folder(spark, folder)

    def encode_and_write() -> DataFrame:
        records = materialize(
            encode_records(bundle, wire).where(table_filter), options=_RECORD_OPTIONS
        )
        write_documents(assemble_documents(records, wire, document_bytes), folder)
        return records

    problems = encoding_problems(bundle).where(table_filter)
    return run_concurrently(
        spark,
        [encode_and_write, lambda: problems.write.parquet(f"{folder}/{REPORT_FOLDER}")],
    )[0]


def as_documents(
    batch: Batch, records: DataFrame, wire: ExchangeFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Assemble a batch's encoded records into documents. A submission with no records gets an empty document."""
    uploads = batch.submissions.to(
        StructType.fromDDL(
            "submission_id bigint, file_name string, sent_at timestamp_ntz"
        )
    )
    documents = uploads.join(assemble_documents(records, wire), "submission_id", "left")
    content = f"binary(coalesce(content, {literal(f'<{wire.root_tag}/>')}))"
    metadata = {
        "document_id": "0L",
        "delivery_id": "0L",
        "encoding": "'utf-8'",
        **ONE_BLOCK,
    }
    return define(
        documents.fillna({"part": 1, "n_parts": 1}), content=content, **metadata
    )


def upload_as_tsv(
    store: Store,
    documents: DataFrame,
    folder: str,
    wire: ExchangeFormat = DEFAULT_FORMAT,
) -> Staging:
    """Shred documents into four TSV relations in a new folder, and load those as upload tables.

    Returns the upload tables, which have only string columns and hold only the latest upload.
    """
    return upload_relations(
        store, shred(parse_and_validate_documents(store, documents), wire), folder
    )


def upload_relations(
    store: Store, staging: Staging, folder: str, database: Database | None = None
) -> Staging:
    """Like :func:`upload_as_tsv`, for any staging relations. The upload tables are stored in ``database`` if given."""

    def load_via_tsv(name: str, relation: DataFrame) -> DataFrame:
        write_tsv(relation, f"{folder}/{name}")
        raw_df = read_tsv(store.spark, f"{folder}/{name}", relation.columns)
        return store.replace_upload(name, raw_df) if database is None else raw_df

    uploads = run_concurrently(
        store.spark,
        [partial(load_via_tsv, *item) for item in staging._asdict().items()],
    )
    # Upload one table at a time to stay within the database's connection limit.
    return Staging(
        *(
            uploads
            if database is None
            else map(partial(send_upload, database), Staging._fields, uploads)
        )
    )


def cast_upload_tables(store: Store, uploads: Staging) -> Staging:
    """Cast upload tables to the staging schemas. Tags are never null, so a null marker in a tag is literal text."""

    def cast_table(name: str, upload: DataFrame) -> DataFrame:
        schema = StructType.fromDDL(store.staging[name].schema)
        filled = upload.fillna(
            {
                tag: NULL_MARKER
                for tag in ("class_name", "column_name")
                if tag in upload.columns
            }
        )
        return filled.select(
            *(filled[column].cast(schema[column].dataType) for column in upload.columns)
        )

    return Staging(*(cast_table(*item) for item in uploads._asdict().items()))
