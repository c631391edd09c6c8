"""Delete submissions from a store."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from tablegate.catalog import Catalog
from tablegate.operators.events import resolve_keys
from tablegate.operators.frames import aggregate
from tablegate.plans.ledger import registrations
from tablegate.runtime import run_concurrently, materialize
from tablegate.store import Batch, Store


def remove(
    store: Store,
    catalog: Catalog,
    keys: Iterable[int | str],
    clear_header: bool = False,
    clear_exploded: bool = True,
) -> DataFrame:
    """Remove submissions by id or name. See :func:`apply_removals`."""
    rows = [(str(key), clear_header, clear_exploded) for key in keys]
    requests = store.spark.createDataFrame(
        rows, "remove_key string, clear_header boolean, clear_exploded boolean"
    )
    return apply_removals(store, catalog, requests)


def apply_removals(store: Store, catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Apply removal requests (``remove_key, clear_header, clear_exploded``) and return those matching no submission.

    Staged rows, the archived document and buffered parts are always deleted. The header is deleted if any request
    sets ``clear_header``. Entity rows are deleted unless every request sets ``clear_exploded`` to false.
    """
    unregistered = (
        store.versions.read()
        .select("submission_id")
        .union(store.parts.read().select("submission_id"))
    )
    known_submissions = registrations(store).unionByName(
        unregistered, allowMissingColumns=True
    )
    resolved = materialize(resolve_keys(requests, known_submissions, "remove_key"))
    removals = Batch.of(
        aggregate(
            resolved.where("submission_id IS NOT NULL"),
            ["submission_id"],
            clear_header="bool_or(coalesce(clear_header, false))",
            clear_exploded="bool_or(coalesce(clear_exploded, true))",
        )
    )
    header_removals = removals.where("clear_header")
    entity_removals = removals.where("clear_exploded")

    def clear_headers() -> None:
        names = store.headers.read(header_removals).select(
            "submission_id", "submission_name"
        )
        store.cleared_names.insert_new(names, names.columns, header_removals)
        store.headers.delete(header_removals)

    # Delete these first so an interrupted run leaves nothing that could be resumed or mistaken for fully staged.
    store.archive.delete(removals)
    store.versions.delete(removals)
    staged_tables = (
        *store.staging.values(),
        *store.conclusions(),
        store.parts,
        store.missing_parts,
    )
    table_names = {table.table_name for table in catalog.tables}
    clear_entities = partial(
        store.entity_tables.delete_typed, entity_removals, table_names
    )
    run_concurrently(
        store.spark,
        [
            clear_headers,
            clear_entities,
            *(partial(table.delete, removals) for table in staged_tables),
        ],
    )
    return resolved.where("n_matches = 0")
