"""Build the typed entity tables of staged submissions."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.catalog import Catalog
from tablegate.functions.sql import is_in
from tablegate.functions.wire import DEFAULT_FORMAT, ExchangeFormat
from tablegate.operators.entities import (
    EntityLayout,
    pivot_records,
    typed_columns,
    uncatalogued_fields,
    with_extra_fields,
)
from tablegate.operators.frames import aggregate, define
from tablegate.plans.ledger import reopen, set_pending
from tablegate.runtime import (
    materialize,
    materialize_with_metrics,
    attach_observation,
    scratch_scope,
)
from tablegate.store import Batch, Store
from tablegate.store.index import IDS_PER_SHARD, LANE

# Maximum number of columns added across a store's entity tables. Further fields go into each table's overflow map.
MAX_ADDED_COLUMNS = 5_000
# Each row has a null for every column of the other tables in its write, so very large catalogs are written in chunks.
COLUMNS_PER_WRITE = 500


def explode_submissions(
    store: Store,
    catalog: Catalog,
    batch: Batch | None = None,
    dry_run: bool = False,
    add_missing_columns: bool = False,
    wire: ExchangeFormat = DEFAULT_FORMAT,
) -> list[str]:
    """Build or rebuild the entity rows of a batch, or of all staged submissions, and set them to Pending.

    Submissions that are not fully staged are skipped. Returns the names of the tables that received rows;
    a dry run returns them without writing anything.
    """
    batch = Batch.of(store.complete_versions(batch))
    if dry_run:
        class_to_table = {
            table.java_class: table.table_name for table in catalog.tables
        }
        values = (
            store.staging["values"]
            .read(batch)
            .where(f"system_id IS NOT NULL AND {is_in('class_name', class_to_table)}")
        )
        return sorted(
            class_to_table[name]
            for (name,) in values.select("class_name")
            .distinct()
            .take(len(class_to_table))
        )
    reopen(store, batch)
    return finalize_submissions(store, catalog, batch, add_missing_columns, wire)


def finalize_submissions(
    store: Store,
    catalog: Catalog,
    staged: Batch,
    add_missing_columns: bool,
    wire: ExchangeFormat,
) -> list[str]:
    """Write the entity tables of a fully staged batch, then set it to Pending. Every import ends with this step."""
    if add_missing_columns:
        _add_columns(store, catalog, staged)
    written_tables = write_entities(store, store.entity_layouts(catalog), staged, wire)
    set_pending(store, staged)
    return written_tables


def write_entities(
    store: Store,
    layouts: Sequence[EntityLayout],
    batch: Batch,
    wire: ExchangeFormat = DEFAULT_FORMAT,
) -> list[str]:
    """Replace the batch's rows in the given entity tables. Returns the names of the tables that received rows.

    The values are read and pivoted once for all tables.
    """
    values = store.staging["values"].read(batch)
    with scratch_scope(store.spark):
        records = pivot_records(values, layouts, wire)
        if any(layout.added for layout in layouts) or store.refused_columns.index(
            batch
        ):
            records = with_extra_fields(
                records, values, layouts, store.refused_columns.read(batch), wire
            )
        return replace_entities(
            store, layouts, batch, repartition_by_table(records, batch)
        )


def repartition_by_table(records: DataFrame, batch: Batch) -> DataFrame:
    """Repartition records by table and submission id range, so that each task writes few files.

    A narrow batch has few lanes, so it is partitioned by shard to avoid skew: otherwise a few tasks would write
    all of its largest table.
    """
    partition_expr = f"submission_id DIV {IDS_PER_SHARD}" if batch.is_narrow else LANE
    return (
        define(records, lane=partition_expr)
        .hint("rebalance", "table_name", "lane")
        .drop("lane")
    )


def replace_entities(
    store: Store, layouts: Sequence[EntityLayout], batch: Batch, records: DataFrame
) -> list[str]:
    """Like :func:`write_entities`, for records that are already pivoted and repartitioned.

    All tables share a single write unless their combined columns exceed ``COLUMNS_PER_WRITE``.
    """
    columns = {
        layout.table.table_name: typed_columns(layout, "added" in records.columns)
        for layout in layouts
    }
    store.entity_tables.delete_typed(batch, columns)
    chunks = list(_chunk_columns(columns))
    written_tables = []
    if len(chunks) > 1:
        records = materialize(records, partition_by=["table_name"])
    for chunk in chunks:
        chunk_records, observation = attach_observation(
            records.where(is_in("table_name", chunk)), tables="collect_set(table_name)"
        )
        store.entity_tables.append_typed(batch, chunk_records, chunk)
        written_tables += observation.get["tables"]
    return sorted(written_tables)


def evolve_entities(
    store: Store, catalog: Catalog, batch: Batch, wire: ExchangeFormat = DEFAULT_FORMAT
) -> list[str]:
    """Evolve the entity schemas with the batch's new staged fields and backfill them. Returns the affected tables."""
    evolved_tables = _add_columns(store, catalog, batch)
    if evolved_tables:
        layouts = [
            layout
            for layout in store.entity_layouts(catalog)
            if layout.table.table_name in evolved_tables
        ]
        write_entities(store, layouts, batch, wire)
    return evolved_tables


def _chunk_columns(
    columns: Mapping[str, dict[str, str]],
) -> Iterator[dict[str, dict[str, str]]]:
    chunk = {}
    for table_name, column_exprs in columns.items():
        if (
            chunk
            and sum(map(len, chunk.values())) + len(column_exprs) > COLUMNS_PER_WRITE
        ):
            yield chunk
            chunk = {}
        chunk[table_name] = column_exprs
    if chunk:
        yield chunk


def _add_columns(store: Store, catalog: Catalog, batch: Batch) -> list[str]:
    """Add entity columns for the batch's new fields, and return the names of the affected tables.

    Beyond ``MAX_ADDED_COLUMNS``, the fields found in the fewest submissions are recorded for the overflow map.
    """
    added = {
        layout.table.table_name: layout.added
        for layout in store.entity_layouts(catalog)
    }
    known_columns = catalog.per_table(
        lambda table: added[table.table_name], "array<string>"
    )
    fields = uncatalogued_fields(store.staging["values"].read(batch), catalog)
    missing = fields.where(f"NOT array_contains({known_columns}, column_name)")
    missing, metrics = materialize_with_metrics(
        missing, tables="collect_set(table_name)"
    )
    column_key = ["table_name", "column_name"]
    ranked = aggregate(missing, column_key, n_submissions="count(*)").orderBy(
        F.desc("n_submissions"), *column_key
    )
    selected = materialize(
        ranked.limit(max(0, MAX_ADDED_COLUMNS - sum(map(len, added.values()))))
    )
    store.refused_columns.replace(
        batch, missing.join(selected, column_key, "left_anti")
    )
    if new_columns := selected.select(column_key).collect():
        store.add_entity_columns(new_columns)
    return sorted(metrics["tables"])
