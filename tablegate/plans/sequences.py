"""Allocate public ids from reserved ranges, with one sequence per target table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tablegate.catalog import Catalog
from tablegate.functions.sql import typed_literal, literal, is_in
from tablegate.operators.frames import aggregate, define, number_rows
from tablegate.store import Store


def with_public_ids(
    store: Store,
    catalog: Catalog,
    rows: DataFrame,
    order_by: Sequence[str],
    target_keys: DataFrame,
) -> DataFrame:
    """Add a consecutive ``public_id`` to stored rows, by ``order_by`` per ``table_name``; null in keyless tables."""
    has_primary_key = is_in(
        "table_name",
        [table.table_name for table in catalog.tables if table.pk_name is not None],
    )
    ranges = reserve_ids(
        store,
        dict(rows.where(has_primary_key).groupBy("table_name").count().collect()),
        target_keys,
    )
    start_ids = typed_literal(
        {name: ids.start for name, ids in ranges.items()}, "map<string, bigint>"
    )
    numbered = number_rows(rows, ["table_name"], order_by, "rank")
    return define(numbered, public_id=f"{start_ids}[table_name] + rank - 1").drop(
        "rank"
    )


def reserve_ids(
    store: Store, counts: Mapping[str, int], target_keys: DataFrame
) -> dict[str, range]:
    """Reserve the requested number of positive ids per table, above any id previously reserved or in the target.

    The high-water marks are saved before the ids are used, so an interrupted run may leave a gap but never allocates
    the same id twice.
    """
    if not counts:
        return {}
    high_water_marks = store.public_id_marks()
    used_ids = target_keys.select("table_name", "public_id")
    if not high_water_marks:
        used_ids = used_ids.union(store.allocated_ids())
    max_ids = {name: high_water_marks.get(name, 0) for name in counts}
    max_ids |= dict(ids_above_high_water_mark(used_ids, max_ids).collect())
    store.save_public_id_marks(
        high_water_marks
        | {name: max_ids[name] + count for name, count in counts.items()}
    )
    return {
        name: range(max_ids[name] + 1, max_ids[name] + count + 1)
        for name, count in counts.items()
    }


def ids_above_high_water_mark(
    keys: DataFrame, high_water_marks: Mapping[str, int]
) -> DataFrame:
    """Return ``table_name, highest`` for tables where another writer has used ids above the high-water mark.

    The predicate is pushed down to the source, where Parquet statistics or a database index skip ids up to the mark.
    """
    predicate = " OR ".join(
        f"(table_name = {literal(name)} AND public_id > {mark}L)"
        for name, mark in high_water_marks.items()
    )
    return aggregate(keys.where(predicate), ["table_name"], highest="max(public_id)")
