"""Streaming queries that keep a store up to date.

Each ``stream_*`` function starts and returns a query. With an ``interval`` such as ``"1 minute"``, the query runs until
stopped. Without one, it processes the available data and terminates, and the next run with the same ``checkpoint``
directory resumes from there. Every micro-batch adds small files, so each stream periodically compacts the store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablegate.catalog import Catalog
from tablegate.functions.wire import DEFAULT_FORMAT, ExchangeFormat
from tablegate.plans.checking import Policy, check_workbooks
from tablegate.plans.compaction import compact
from tablegate.plans.imports import ImportOptions, import_documents
from tablegate.plans.ledger import record_events
from tablegate.plans.staging import stage_documents
from tablegate.runtime import materialize, scratch_scope
from tablegate.sources.documents import documents_from_parts, documents_from_table
from tablegate.sources.files import (
    accept_late_files,
    as_uploads,
    stream_files,
    read_underscore_files,
    with_empty_files,
)
from tablegate.sources.schemas import SCHEMAS
from tablegate.store import Store

FILES_PER_BATCH = 100_000
BATCHES_PER_COMPACTION = 50


def parquet_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files arriving in a directory, using the declared schema of the given input table."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return accept_late_files(reader).parquet(folder)


def stream_documents(
    store: Store,
    documents: DataFrame,
    checkpoint: str,
    interval: str | None = None,
    wire: ExchangeFormat = DEFAULT_FORMAT,
) -> StreamingQuery:
    """Stage the latest well-formed document for each submission from a stream of ``exchange_documents`` rows."""
    stream_df = documents_from_table(documents)
    return _start_query(
        store,
        stream_df,
        lambda batch_df, _: stage_documents(store, batch_df, wire),
        checkpoint,
        interval,
    )


def stream_parts(
    store: Store,
    catalog: Catalog,
    parts: DataFrame,
    checkpoint: str,
    interval: str | None = None,
    options: ImportOptions = ImportOptions(),
) -> StreamingQuery:
    """Import each multipart document from a stream of ``document_parts`` rows in the micro-batch that completes it.

    Parts are buffered in the store rather than in streaming state, so document size and arrival delay are unbounded.
    """

    def import_batch(batch_df: DataFrame, _: int) -> None:
        import_documents(store, catalog, batch_df, options)

    return _start_query(
        store, documents_from_parts(parts), import_batch, checkpoint, interval
    )


def stream_ledger(
    store: Store, events: DataFrame, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Update submission headers and activity from a stream of ``submission_log`` rows."""
    return _start_query(
        store,
        events,
        lambda batch_df, _: record_events(store, batch_df),
        checkpoint,
        interval,
    )


def stream_workbook_checks(
    store: Store,
    catalog: Catalog,
    folder: str,
    checkpoint: str,
    interval: str | None = None,
    policy: Policy = Policy(),
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Validate workbooks as they are moved into an upload directory, and store the findings and verdict for each.

    Spark's file source ignores files whose names start with an underscore, so those are validated on every startup.
    """
    spark = store.spark

    def validate_batch(files_df: DataFrame, batch_id: int) -> None:
        # The file source omits empty files, but its checkpoint log for the batch still lists them.
        log_df = spark.read.json(
            f"{checkpoint}/sources/0/{{{batch_id},{batch_id}.compact}}",
            "path string, batchId long",
        )
        all_files_df = with_empty_files(
            materialize(files_df), log_df.where(f"batchId = {batch_id}")
        )
        check_workbooks(store, catalog, as_uploads(all_files_df, folder), policy)

    if not (underscore_files_df := read_underscore_files(spark, folder)).isEmpty():
        with scratch_scope(spark):
            check_workbooks(
                store, catalog, as_uploads(underscore_files_df, folder), policy
            )
    return _start_query(
        store,
        stream_files(spark, folder, files_per_batch),
        validate_batch,
        checkpoint,
        interval,
    )


def _start_query(
    store: Store,
    stream_df: DataFrame,
    job: Callable[[DataFrame, int], object],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            job(batch_df, batch_id)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            compact(store)

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
