"""Allocate submission ids to uploads that arrive without one."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablegate.functions.sql import literal
from tablegate.operators.frames import aggregate, define, skew_join, number_rows
from tablegate.operators.reduction import apply_bloom_filter
from tablegate.plans.parts import match_unidentified_parts
from tablegate.runtime import materialize, materialize_if_any, compute_aggregates
from tablegate.sources.documents import SOURCE_HASH, check_documents
from tablegate.store import Batch, Store

WORKBOOK, DOCUMENT = "workbook", "document"


def with_submission_ids(store: Store, uploads: DataFrame, kind: str) -> DataFrame:
    """Fill each null ``submission_id`` with a new id, greater than any in the store or in ``uploads``.

    Within a ``kind``, an upload is identified by its ``document_id``, falling back to its file name and content.
    Unrelated files with the same name therefore become separate submissions, while a redelivery or rerun reuses its id.
    Parts of a multipart document with no id are buffered until the set is complete, then identified by their combined
    content. Ids are allocated in upload id order and persisted before use; if an upload is later rejected, its id is
    never registered.
    """
    id_stats = compute_aggregates(
        uploads.select("submission_id"),
        lacking="any(submission_id IS NULL)",
        highest="max(submission_id)",
    )
    if not id_stats["lacking"]:
        return uploads
    unassigned = uploads.where("submission_id IS NULL")
    if kind == DOCUMENT:
        unassigned = _with_document_ids(store, unassigned)
    else:
        unassigned = define(
            unassigned,
            document_id="coalesce(document_id, xxhash64(file_name, content))",
        )
    upload_keys = unassigned.selectExpr(
        f"{literal(kind)} AS upload_kind", "document_id AS upload_id"
    )
    upload_keys = materialize(upload_keys.distinct())
    new_keys = materialize_if_any(
        upload_keys.join(
            _existing_allocations(store, upload_keys), upload_keys.columns, "left_anti"
        )
    )
    if not new_keys.isEmpty():
        max_id = max(store.highest_submission_id(), id_stats["highest"] or 0)
        numbered = number_rows(new_keys, [], ["upload_id"], "number")
        allocated = Batch.of(define(numbered, submission_id=f"number + {max_id}L"))
        store.upload_ids.append(allocated.submissions, allocated)
    id_lookup = materialize(
        _existing_allocations(store, upload_keys).selectExpr(
            "upload_id AS document_id", "submission_id"
        )
    )
    assigned = skew_join(unassigned.drop("submission_id"), id_lookup, ["document_id"])
    return uploads.where("submission_id IS NOT NULL").unionByName(assigned)


def _existing_allocations(store: Store, upload_keys: DataFrame) -> DataFrame:
    return apply_bloom_filter(
        store.upload_ids.read(), upload_keys, upload_keys.columns
    ).join(upload_keys, upload_keys.columns)


def _with_document_ids(store: Store, documents: DataFrame) -> DataFrame:
    """Fill in missing document ids. An invalid part joins no set, so it keeps its own digest and is quarantined."""
    unidentified = define(documents.where("document_id IS NULL"), source=SOURCE_HASH)
    multiblock_hashes = aggregate(
        unidentified.where("n_blocks > 1"),
        ["source"],
        blocks="bit_xor(DISTINCT xxhash64(block, content))",
    )
    hashed = skew_join(
        unidentified, materialize_if_any(multiblock_hashes), ["source"], "left"
    )
    digest_expr = "xxhash64(file_name, if(n_blocks > 1, NULL, content), blocks)"
    hashed = define(hashed, document_id=digest_expr).select(documents.columns)
    part_key = ["document_id", "n_parts", "part"]
    valid_parts = materialize_if_any(
        check_documents(hashed.where("n_parts > 1"))
        .where("status = 'ok'")
        .select(part_key)
    )
    identified = documents.where("document_id IS NOT NULL").unionByName(
        hashed.join(valid_parts, part_key, "left_anti")
    )
    if valid_parts.isEmpty():
        return identified
    return identified.unionByName(
        match_unidentified_parts(store, hashed.join(valid_parts, part_key, "left_semi"))
    )
