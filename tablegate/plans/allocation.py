"""Allocate public ids for the new lookup rows defined in helper columns, and insert those rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tablegate.bundle import ROW_KEY, TABLE_KEY, Bundle
from tablegate.catalog import Catalog, TableSpec
from tablegate.functions.sql import quote_identifier, literal
from tablegate.functions.values import as_type
from tablegate.operators.frames import define
from tablegate.operators.helper_columns import build_helper_rows, parse_helper_cells
from tablegate.plans.sequences import with_public_ids
from tablegate.runtime import (
    run_concurrently,
    materialize,
    materialize_if_any,
    materialize_with_metrics,
)
from tablegate.store import Batch, Store

ALLOCATION_KEY = [*TABLE_KEY, "change_request", "pk_name", "system_id"]


def validate_helper_cells(store: Store, bundle: Bundle) -> DataFrame:
    """Parse the helper cells once, quarantine the malformed ones, and return all cells, including malformed ones."""
    cells = materialize(parse_helper_cells(bundle))
    store.malformed_cells.insert_new(cells.where("NOT well_formed"), [*ROW_KEY, "text"])
    return cells


def allocate_ids(
    store: Store,
    catalog: Catalog,
    cells: DataFrame,
    target_rows: DataFrame,
    change_request: str = "",
) -> DataFrame:
    """Assign a new public id to each row defined by the parsed cells, and insert it. Returns all stored allocations.

    Ids come from a range above the table's high-water mark, ordered by submission and system id, so allocation is
    deterministic. They are persisted before any row is inserted: a rerun reuses them and inserts only the rows
    that are still missing. Allocations are scoped to a ``change_request``; under another, the same rows get new ids.
    """
    helper_rows = define(
        build_helper_rows(cells, catalog), change_request=literal(change_request)
    )
    batch = Batch.of(cells.select("submission_id").distinct())
    unallocated = materialize_if_any(
        helper_rows.join(
            store.allocations.read_around(batch), ALLOCATION_KEY, "left_anti"
        )
    )
    if not unallocated.isEmpty():
        allocated = with_public_ids(
            store, catalog, unallocated, ["submission_id", "system_id"], target_rows
        )
        store.allocations.append(allocated, batch)

    to_insert = store.allocations.read(batch).join(
        store.inserted_ids(batch), ["table_name", "public_id"], "left_anti"
    )
    to_insert, metrics = materialize_with_metrics(
        to_insert, tables="collect_set(table_name)"
    )
    tables = catalog.select(metrics["tables"])
    run_concurrently(
        store.spark,
        [partial(_insert_rows, store, table, to_insert, batch) for table in tables],
    )
    return store.allocations.read()


def _insert_rows(
    store: Store, table: TableSpec, allocations: DataFrame, batch: Batch
) -> None:
    column_exprs = {
        c.column_name: as_type(f"attributes[{literal(c.column_name)}]", c.spark_type)
        for c in table.columns
    }
    column_exprs[table.pk_name] = "public_id"
    column_exprs |= {
        "submission_id": "submission_id",
        "allocation": "struct(table_name, public_id)",
    }
    rows = allocations.where(f"table_name = {literal(table.table_name)}")
    rows = define(rows, attributes="from_json(row_json, 'map<string, string>')")
    rows = rows.selectExpr(
        *(f"{sql} AS {quote_identifier(name)}" for name, sql in column_exprs.items())
    )
    store.lookup_table(table).append(rows, batch)
