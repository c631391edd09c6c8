"""Flatten parsed exchange documents into the staging DataFrames without shuffling the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablegate.functions.values import as_id
from tablegate.functions.wire import DEFAULT_FORMAT, TRAILER_NAME, ExchangeFormat
from tablegate.operators.frames import aggregate, define
from tablegate.operators.staging import ORIGIN, Staging

# Sort key for the documents of a submission. The highest value is the latest version.
VERSION = "struct(sent_at, n_parts, document_id, revision)"


def shred(
    documents: DataFrame, wire_format: ExchangeFormat = DEFAULT_FORMAT
) -> Staging:
    """Build all four staging DataFrames. Materialize the parsed documents first to avoid reparsing them for each."""
    return Staging(
        shred_tables(documents),
        shred_columns(documents),
        shred_records(documents),
        shred_values(documents, wire_format),
    )


def shred_tables(documents: DataFrame) -> DataFrame:
    """Return each table element with its declared and actual record counts."""
    last_runs = _explode_runs(documents).where("is_last")
    return last_runs.selectExpr(
        *ORIGIN,
        f"{as_id('length')} AS record_count",
        "bigint(n_before + size(records)) AS n_found",
    )


def shred_columns(documents: DataFrame) -> DataFrame:
    """Infer the columns of each table element from the fields of its first new record."""
    return (
        _explode_runs(documents)
        .selectExpr(
            *ORIGIN, "posexplode(get(records, first_new).fields) AS (position, field)"
        )
        .selectExpr(
            *ORIGIN,
            "position + 1 AS field_no",
            "field.tag AS column_name",
            "field.type AS column_type",
        )
    )


def shred_records(documents: DataFrame) -> DataFrame:
    """Return each record with its system and public ids. The public id falls back to the trailer field."""
    trailer = f"get(fields.text, int(array_position(fields.tag, '{TRAILER_NAME}')) - 1)"
    return define(
        record_elements(documents), public_text=f"coalesce(cloned_id, {trailer})"
    ).selectExpr(
        *ORIGIN,
        "record_no",
        f"{as_id('id')} AS system_id",
        f"{as_id('public_text')} AS public_id",
        "cloned_id IS NULL AS is_new",
    )


def shred_values(
    documents: DataFrame, wire_format: ExchangeFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return each field with its record ids, its foreign key ids if any, and its cleaned text."""
    record_columns = [*ORIGIN, "record_no", "system_id", "public_id"]
    return (
        define(
            record_elements(documents),
            system_id=as_id("id"),
            public_id=as_id("cloned_id"),
        )
        .selectExpr(*record_columns, "posexplode(fields) AS (position, field)")
        .selectExpr(
            *record_columns,
            "position + 1 AS field_no",
            "field.tag AS column_name",
            "field.type AS column_type",
            f"{as_id('field.id')} AS fk_system_id",
            f"{as_id('field.cloned_id')} AS fk_public_id",
            f"{wire_format.clean('field.text', 'field.type')} AS column_value",
        )
    )


def record_elements(documents: DataFrame) -> DataFrame:
    """Return each raw record with its position, ``id``, ``cloned_id`` and ``fields``."""
    return (
        _explode_runs(documents)
        .selectExpr(*ORIGIN, "n_before", "posexplode(records) AS (position, record)")
        .selectExpr(*ORIGIN, "n_before + position + 1 AS record_no", "record.*")
    )


def measure_documents(documents: DataFrame) -> DataFrame:
    """Return each delivery's ``status`` and, if ok, its ``root_tag, n_tables, n_records, n_fields, n_chars``."""
    flattened = define(
        define(documents, records="flatten(runs.records)"),
        texts="flatten(records.fields).text",
    )
    sizes = {
        "n_tables": "array_size(array_remove(runs.is_last, false))",
        "n_records": "array_size(records)",
        "n_fields": "array_size(texts)",
        "n_chars": "length(array_join(texts, ''))",
    }
    delivery_key = [
        "submission_id",
        "document_id",
        "n_parts",
        "part",
        "delivery_id",
        "status",
    ]
    totals = {name: f"sum({name})" for name in sizes}
    return aggregate(
        define(flattened, **sizes), delivery_key, root_tag="max(root_tag)", **totals
    )


def deduplicate_parts(deliveries: DataFrame) -> DataFrame:
    """Given valid deliveries, return the ids, ``sent_at`` and ``file_name`` of each part's latest by delivery id."""
    part_key = ["submission_id", "document_id", "n_parts", "part"]
    return aggregate(
        deliveries, part_key, last="max(struct(delivery_id, sent_at, file_name))"
    ).select(*part_key, "last.*")


def current_versions(parts: DataFrame) -> DataFrame:
    """Return each submission's latest complete document from the output of :func:`deduplicate_parts`.

    Columns: ``submission_id``, the ``VERSION`` fields, and the ``file_name`` of the first part. A document's
    ``revision`` increases whenever one of its parts is superseded by a later delivery.
    """
    documents = aggregate(
        parts,
        ["submission_id", "document_id", "n_parts"],
        sent_at="max(sent_at)",
        revision="sum(CAST(delivery_id AS decimal(28)))",
        file_name="min_by(file_name, part)",
        n_found="count(*)",
    )
    latest_expr = f"max(struct({VERSION} AS version, file_name))"
    latest_complete = aggregate(
        documents.where("n_found = n_parts"), ["submission_id"], newest=latest_expr
    )
    return latest_complete.select(
        "submission_id", "newest.version.*", "newest.file_name"
    )


def _explode_runs(documents: DataFrame) -> DataFrame:
    return documents.selectExpr("submission_id", "document_id", "part", "inline(runs)")
