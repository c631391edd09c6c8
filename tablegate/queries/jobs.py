"""Trial runs of the jobs that load, update and delete store data. Each reports the resulting state of the store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablegate.bundle import COLUMN_KEY
from tablegate.catalog import Catalog
from tablegate.operators.events import resolve_keys
from tablegate.operators.frames import aggregate, define
from tablegate.plans import explode, ledger, promotion
from tablegate.plans.compaction import compact
from tablegate.plans.constraints import check_constraints
from tablegate.plans.imports import (
    ImportOptions,
    import_cells,
    import_documents,
    import_workbooks,
)
from tablegate.plans.removal import apply_removals
from tablegate.plans.reports import (
    added_column_fill,
    awaited_parts,
    class_totals,
    document_outcomes,
    entity_fill,
    file_counts,
    rows_per_table,
    stored_counts,
)
from tablegate.plans.revisions import compare_revisions
from tablegate.plans.staging import import_external_staging, stage_documents
from tablegate.queries.inputs import (
    Inputs,
    scratch_output,
    scratch_store,
    scratch_target,
)
from tablegate.runtime import run_concurrently, materialize
from tablegate.sources.csv_dump import read_csv_dump
from tablegate.sources.documents import documents_from_parts, documents_from_table
from tablegate.store import Batch, Store

# The registration trial first ingests uploads received before this date, then all uploads.
FIRST_INTAKE_END_DATE = "2024-07-01"
# Number of ingestion runs that populate the store for the compaction trial.
INTAKE_RUNS = 3


def import_loaded_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Import the loaded submissions that pass validation, and return their typed abundances with resolved keys."""
    inputs = Inputs(spark, folder)
    store = scratch_store(spark)
    catalog = inputs.catalog()
    import_cells(store, catalog, inputs.table("sheet_cells"))
    return store.entities(catalog, "abundances").select(
        "submission_id",
        "local_db_id",
        "abundance",
        "analysis_entity_id",
        "analysis_entity_public_id",
        "taxon_id",
        "taxon_public_id",
        "abundance_element_id",
        "abundance_element_public_id",
    )


def import_split_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Import multipart documents in two runs, and report each submission's stored data or waiting status."""
    inputs = Inputs(spark, folder)
    store = scratch_store(spark)
    catalog = inputs.catalog()
    parts = inputs.table("document_parts")
    for run_filter in ("xxhash64(part_id) < 0", "xxhash64(part_id) >= 0"):
        import_documents(store, catalog, documents_from_parts(parts.where(run_filter)))
    return document_outcomes(store, catalog, parts)


def awaited_document_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Stage multipart documents, and list the missing parts that block a submission or a newer version of it."""
    store = scratch_store(spark)
    stage_documents(
        store, documents_from_parts(Inputs(spark, folder).table("document_parts"))
    )
    return awaited_parts(store)


def import_tsv_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Import the current documents via TSV upload tables, and return the stored totals per class."""
    inputs = Inputs(spark, folder)
    store = scratch_store(spark)
    catalog = inputs.catalog()
    import_documents(store, catalog, inputs.documents(), ImportOptions(transfer="tsv"))
    return class_totals(store, catalog)


def register_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Register and stage each accepted workbook and document as a separate submission with a new id."""
    inputs = Inputs(spark, folder)
    store = scratch_store(spark)
    catalog = inputs.catalog()
    options = ImportOptions(archive=True, explode=False)
    ledger.record_events(store, inputs.table("submission_log"))
    column_mapping = {"submission_id": "document_id", "file_bytes": "content"}
    workbooks = define(
        inputs.table("workbook_files").withColumnsRenamed(column_mapping),
        sent_at="received_at",
    )
    for run_filter in (f"received_at < '{FIRST_INTAKE_END_DATE}'", "true"):
        run_workbooks, run_documents = (
            define(uploads.where(run_filter), submission_id="bigint(NULL)")
            for uploads in (workbooks, inputs.table("exchange_documents"))
        )
        import_workbooks(store, catalog, run_workbooks, options)
        import_documents(store, catalog, documents_from_table(run_documents), options)
    registered = store.upload_ids.read().join(
        store.headers.read().drop("state_id"), "submission_id"
    )
    return stored_counts(store, registered).select(
        "upload_kind",
        "upload_id",
        "submission_id",
        "source_name",
        "state_id",
        "status_text",
        "n_records",
        "n_values",
    )


def promote_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the pending submissions into a copy of the target, and return the target keys of the promoted rows."""
    inputs = Inputs(spark, folder)
    store = scratch_store(spark)
    catalog = inputs.catalog()
    target, *_ = run_concurrently(
        spark,
        [
            lambda: scratch_target(inputs, catalog),
            lambda: _stage_and_build_entities(store, catalog, inputs),
            lambda: ledger.record_events(store, inputs.table("submission_log")),
        ],
    )
    promotion.promote_submissions(store, target)
    return promotion.promoted_keys(store, target)


def check_target_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Build the entity rows of all staged submissions, and list the cells that violate target constraints."""
    inputs = Inputs(spark, folder)
    store = scratch_store(spark)
    catalog = inputs.catalog()
    _stage_and_build_entities(store, catalog, inputs)
    check_constraints(store, catalog, inputs.target_rows())
    return store.violations.read()


def write_csv_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Export the repaired tables of valid submissions to CSV, then read them back and compute column statistics."""
    inputs = Inputs(spark, folder)
    output_path = scratch_output(spark)
    options = ImportOptions(csv_folder=output_path, register=False)
    import_cells(
        scratch_store(spark), inputs.catalog(), inputs.table("sheet_cells"), options
    )
    cells = read_csv_dump(spark, output_path).selectExpr(
        "* EXCEPT (texts)", "explode_outer(texts) AS (column_name, text)"
    )
    stats = aggregate(
        cells,
        COLUMN_KEY,
        n_rows="count(*)",
        n_values="count(text)",
        n_chars="sum(length(text))",
    )
    return stats.where("n_values > 0")


def explode_stored_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the entity tables of all staged submissions, and count their rows, populated cells and rejected cells."""
    inputs = Inputs(spark, folder)
    store = scratch_store(spark)
    catalog = inputs.catalog()
    ledger.register(
        store,
        import_external_staging(
            store, inputs.table("staged_records"), inputs.table("staged_values")
        ),
    )
    explode.explode_submissions(store, catalog)
    return entity_fill(store, catalog)


def evolve_entity_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Build the entity tables from the catalog schema, then add and backfill any staged columns they are missing."""
    inputs = Inputs(spark, folder)
    store = scratch_store(spark)
    catalog = inputs.catalog()
    explode.evolve_entities(
        store, catalog, _stage_and_build_entities(store, catalog, inputs)
    )
    return added_column_fill(store, catalog)


def submission_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Build the header table from registration events, apply state changes and claims, and return it.

    Events for unregistered submissions are written to a report.
    """
    events = Inputs(spark, folder).table("submission_log")
    store = scratch_store(spark)
    ledger.record_events(store, events.where("event_type = 'register'"))
    ledger.record_events(store, events.where("event_type != 'register'"))
    ledger.unregistered_events(store).write.parquet(scratch_output(spark))
    return store.headers.read()


def find_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the user-supplied id or name in each removal request to a submission."""
    events = Inputs(spark, folder).table("submission_log")
    requests = (
        events.where("event_type = 'remove'")
        .select("event_id", "remove_key")
        .distinct()
    )
    return resolve_keys(requests, events.where("event_type = 'register'"), "remove_key")


def remove_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the logged removal requests to the staged submissions, and count the remaining rows per submission.

    Unmatched requests are written to a report.
    """
    inputs = Inputs(spark, folder)
    store = scratch_store(spark)
    catalog = inputs.catalog()
    events = inputs.table("submission_log")
    staged_batch, _ = run_concurrently(
        spark,
        [
            lambda: _stage_and_build_entities(store, catalog, inputs),
            lambda: ledger.record_events(
                store, events.where("event_type = 'register'")
            ),
        ],
    )
    all_submissions = Batch.of(
        store.headers.read().select("submission_id").union(staged_batch.ids).distinct()
    )
    apply_removals(store, catalog, _get_removal_requests(events)).write.parquet(
        scratch_output(spark)
    )
    return stored_counts(store, all_submissions.ids).selectExpr(
        "submission_id",
        "state_id IS NOT NULL AS has_header",
        "n_records",
        "n_values",
        "n_entity_rows",
    )


def diff_stored_records(spark: SparkSession, folder: str) -> DataFrame:
    """Compare stored digests to find the public ids that differ between each submission and the one it revises."""
    inputs = Inputs(spark, folder)
    store = scratch_store(spark)
    stage_task = partial(
        import_external_staging,
        store,
        inputs.table("staged_records"),
        inputs.table("staged_values"),
    )
    run_concurrently(
        spark,
        [
            stage_task,
            partial(ledger.record_events, store, inputs.table("submission_log")),
        ],
    )
    return compare_revisions(store)


def compact_store(spark: SparkSession, folder: str) -> DataFrame:
    """Populate a store over several runs, apply the logged removal requests, and compact it.

    Returns the remaining row count per submission and table, with the table's file counts before and after compaction.
    """
    inputs = Inputs(spark, folder)
    store = scratch_store(spark)
    catalog = inputs.catalog()
    events = inputs.table("submission_log")
    for run in range(INTAKE_RUNS):
        run_filter = f"pmod(xxhash64(submission_id), {INTAKE_RUNS}) = {run}"
        stage_task = partial(
            _stage_and_build_entities, store, catalog, inputs, run_filter
        )
        register_task = partial(
            ledger.record_events,
            store,
            events.where(f"event_type = 'register' AND {run_filter}"),
        )
        run_concurrently(spark, [stage_task, register_task])
    apply_removals(store, catalog, _get_removal_requests(events))
    counts_before = materialize(file_counts(store, "n_files_before"))
    compact(store)
    file_stats = counts_before.join(file_counts(store, "n_files_after"), "table_path")
    return (
        rows_per_table(store)
        .join(materialize(file_stats), "table_path")
        .drop("table_path")
    )


def _get_removal_requests(events: DataFrame) -> DataFrame:
    requests = events.where("event_type = 'remove'")
    return requests.select(
        "event_id", "remove_key", "clear_header", "clear_exploded"
    ).distinct()


def _stage_and_build_entities(
    store: Store, catalog: Catalog, inputs: Inputs, share: str = "true"
) -> Batch:
    batch = import_external_staging(
        store,
        *(
            inputs.table(name).where(share)
            for name in ("staged_records", "staged_values")
        ),
    )
    explode.write_entities(store, store.entity_layouts(catalog), batch)
    return batch
