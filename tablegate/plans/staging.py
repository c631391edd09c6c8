"""Write submissions to the staging relations and the archive, replacing older versions with newer ones."""

from __future__ import annotations

from collections.abc import Callable, Container
from functools import partial

from pyspark.sql import DataFrame

from tablegate.functions.wire import DEFAULT_FORMAT, ExchangeFormat
from tablegate.operators.frames import define, skew_join
from tablegate.operators.shred import (
    VERSION,
    current_versions,
    shred,
    deduplicate_parts,
)
from tablegate.operators.staging import Staging, adopt, enrich_staging
from tablegate.plans.ledger import reopen
from tablegate.plans.parts import buffer_parts
from tablegate.plans.uploads import DOCUMENT, with_submission_ids
from tablegate.runtime import (
    LARGE_ROW_OPTIONS,
    run_concurrently,
    materialize,
    attach_observation,
    scratch_folder,
)
from tablegate.sources.documents import (
    BLOCK_KEY,
    DELIVERY_KEY,
    DOCUMENT_KEY,
    check_documents,
    deduplicate_documents,
    parse_documents,
    parse_valid_documents,
    recheck_documents,
)
from tablegate.store import Batch, Store


def begin_staging(store: Store, batch: Batch) -> None:
    """Mark a batch's versions as incomplete until :func:`write_staging` finishes.

    If the run is interrupted, the next one neither trusts partial writes nor lets an older document replace them.
    """
    store.versions.update(batch, define(batch.submissions, complete="false"))
    for table in store.conclusions():
        table.delete(batch)


def write_staging(
    store: Store,
    batch: Batch,
    staging: Staging,
    wire: ExchangeFormat = DEFAULT_FORMAT,
    clustered: Container[str] = (),
) -> None:
    """Replace all four relations for a batch after :func:`begin_staging`, and mark its versions as complete.

    Relations listed in ``clustered`` are written without a shuffle.
    """
    relations = enrich_staging(staging, wire)._asdict().items()
    writes = [
        partial(store.staging[name].replace, batch, df, name in clustered)
        for name, df in relations
    ]
    run_concurrently(store.spark, writes)
    store.versions.update(batch, define(batch.submissions, complete="true"))


def import_external_staging(
    store: Store,
    records: DataFrame,
    values: DataFrame,
    wire: ExchangeFormat = DEFAULT_FORMAT,
) -> Batch:
    """Import externally staged records and values into the store."""
    batch = Batch.of(
        records.select("submission_id").union(values.select("submission_id")).distinct()
    )
    begin_staging(store, batch)
    write_staging(store, batch, adopt(records, values), wire)
    return batch


def parse_and_validate_documents(store: Store, documents: DataFrame) -> DataFrame:
    """Parse documents once, quarantine the invalid ones, and return both valid and invalid documents.

    Missing submission ids are allocated. Parts are buffered, and earlier parts of the sets they complete are included.
    """
    return _validate_documents(store, documents, parse_documents, parse_documents)


def prevalidate_documents(store: Store, documents: DataFrame) -> DataFrame:
    """Like :func:`parse_and_validate_documents`, but check syntax only, keeping the content and extracting no records.

    Many documents are superseded, already staged or missing parts, so callers filter them first and call
    :func:`read_records` only on those they stage.
    """
    return _validate_documents(store, documents, check_documents, recheck_documents)


def read_records(usable: DataFrame) -> DataFrame:
    """Parse prevalidated documents with status ``ok``, materializing the result for all staging relations to share."""
    return materialize(parse_valid_documents(usable), options=LARGE_ROW_OPTIONS)


def select_newer(store: Store, validated: DataFrame) -> tuple[Batch, DataFrame]:
    """Return the submissions with a complete, valid document newer than the staged version, and those documents."""
    valid_documents = validated.where("status = 'ok'")
    return _newer_documents(
        valid_documents, store.versions.read(Batch.mentioned_in(valid_documents))
    )


def stage_documents(
    store: Store, documents: DataFrame, wire: ExchangeFormat = DEFAULT_FORMAT
) -> Batch:
    """Stage each submission's latest well-formed document, unless the stored version is at least as recent.

    The result is unaffected by out-of-order or duplicate delivery of documents and their parts. A registered
    submission that is restaged becomes New until its entity rows are rebuilt. Returns the staged batch.
    """
    return Batch.outliving(
        store.spark,
        lambda: _stage(
            store, prevalidate_documents(store, documents), read_records, wire
        ),
    )


def stage_parsed(
    store: Store, parsed: DataFrame, wire: ExchangeFormat = DEFAULT_FORMAT
) -> Batch:
    """Stage documents that are already parsed and validated. See :func:`stage_documents`."""
    return _stage(store, parsed, lambda df: df, wire)


def archive_documents(store: Store, documents: DataFrame) -> Batch:
    """Archive each submission's latest raw document, even if malformed, and return the archived batch.

    The latest document is selected using only ids and timestamps, so superseded content is never shuffled.
    """
    documents = with_submission_ids(store, documents, DOCUMENT).where(
        "content IS NOT NULL"
    )
    delivered = materialize(documents.select("submission_id", "document_id").distinct())
    archived = archived_versions(store, Batch.mentioned_in(delivered))
    batch, latest_documents = _newer_documents(
        documents, define(archived, complete="true")
    )
    run_concurrently(
        store.spark,
        [
            lambda: store.archive.replace(
                batch, deduplicate_documents(latest_documents)
            ),
            lambda: store.deliveries.insert_new(delivered, delivered.columns),
        ],
    )
    return batch


def archived_versions(store: Store, batch: Batch | None = None) -> DataFrame:
    """Return the version and file name of each submission's archived document."""
    return current_versions(deduplicate_parts(store.archive.read(batch)))


def newer_versions(incoming: DataFrame, stored: DataFrame) -> Batch:
    """Return incoming versions that are newer than any stored one, or equal to one that is not ``complete``."""
    existing = stored.selectExpr("submission_id", f"{VERSION} AS held", "complete")
    should_replace = (
        f"held IS NULL OR if(complete, {VERSION} > held, {VERSION} >= held)"
    )
    return Batch.of(
        incoming.join(existing, "submission_id", "left")
        .where(should_replace)
        .select(incoming.columns)
    )


def _validate_documents(
    store: Store,
    documents: DataFrame,
    validate: Callable[[DataFrame], DataFrame],
    validate_stored: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    folder = scratch_folder(store.spark)
    is_invalid = "status != 'ok'"
    is_multipart = "status = 'ok' AND n_parts > 1 AND piece = 0"
    validated = validate(with_submission_ids(store, documents, DOCUMENT))
    validated, observation = attach_observation(
        validated, unusable=f"any({is_invalid})", split=f"any({is_multipart})"
    )
    validated = materialize(validated, into=folder, options=LARGE_ROW_OPTIONS)

    def quarantine() -> None:
        if observation.get["unusable"]:
            store.set_aside(validated.where(is_invalid), BLOCK_KEY)

    def with_buffered_parts() -> DataFrame:
        if not observation.get["split"]:
            return validated
        buffered = buffer_parts(store, validated.where(is_multipart))
        return materialize(
            validate_stored(buffered), into=folder, options=LARGE_ROW_OPTIONS
        )

    return run_concurrently(store.spark, [quarantine, with_buffered_parts])[-1]


def _stage(
    store: Store,
    validated: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    wire: ExchangeFormat,
) -> Batch:
    batch, latest_documents = select_newer(store, validated)

    def prepare_batch() -> None:
        begin_staging(store, batch)
        reopen(store, batch)

    if not batch.is_empty():
        parsed, _ = run_concurrently(
            store.spark, [partial(parse, latest_documents), prepare_batch]
        )
        write_staging(store, batch, shred(parsed, wire), wire)
    return batch


def _newer_documents(
    documents: DataFrame, stored: DataFrame
) -> tuple[Batch, DataFrame]:
    parts = deduplicate_parts(documents)
    batch = newer_versions(current_versions(parts), stored)
    selected_keys = materialize(
        skew_join(parts, batch.submissions, DOCUMENT_KEY, "left_semi").select(
            DELIVERY_KEY
        )
    )
    return batch, documents.join(selected_keys, DELIVERY_KEY, "left_semi")
