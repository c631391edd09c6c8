"""Insert the entity rows of pending submissions into the target with newly allocated public ids.

A foreign key with only a system id is a *dependency* on that row of the same submission, and resolves to that row's
new id. Ids are persisted before any row is inserted, and a submission is marked as promoted only after all its rows
are inserted. An interrupted run is therefore safe to retry: it reuses the ids and inserts only the missing rows.

A promotion applies to one version of a submission. If the submission is resent, its additional rows are inserted too.
Target rows are immutable, so a version that modifies or drops a promoted row is held back for curator review.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tablegate.catalog import Catalog, ColumnSpec, TableSpec
from tablegate.functions.sql import quote_identifier, literal
from tablegate.operators.entities import (
    OVERFLOW,
    REJECTED,
    EntityLayout,
    public_id_column,
)
from tablegate.operators.frames import (
    aggregate,
    define,
    empty_frame,
    skew_join,
    no_broadcast,
    union_all,
)
from tablegate.operators.graph import longest_paths
from tablegate.plans.constraints import check_constraints
from tablegate.plans.ledger import PENDING
from tablegate.plans.sequences import with_public_ids
from tablegate.runtime import run_concurrently, materialize
from tablegate.store import Batch, Store, Target

PROMOTED, HELD_BACK = "promoted", "held_back"

_ENTITY_KEY = ["submission_id", "table_name", "system_id"]
_PARENT_KEY = ["submission_id", "parent_table", "parent_id"]
_DEPENDENCIES_TYPE = (
    "array<struct<column_name: string, parent_table: string, parent_id: bigint>>"
)


def promote_submissions(
    store: Store, target: Target, batch: Batch | None = None, strict: bool = False
) -> Batch:
    """Promote the Pending submissions whose current version is not yet promoted, optionally limited to ``batch``.

    Returns those submissions with their ``outcome`` and ``reason``. An entire submission is held back if a parent row
    is missing, its rows have a dependency cycle, or a previously promoted row has changed. With ``strict``,
    submissions that violate a target constraint are also held back. Later runs retry held-back submissions.
    """

    def run_promotion() -> Batch:
        pending = store.headers.read_with_entry(batch).where(f"state_id = {PENDING}")
        versions = pending.selectExpr("submission_id", "entry_no AS header_entry")
        candidates = Batch.of(
            versions.join(
                store.promoted_versions.read(batch), versions.columns, "left_anti"
            )
        )
        rows = materialize(
            candidates.keep(_entity_rows(store, target.catalog, candidates))
        )
        dependencies = rows.selectExpr(*_ENTITY_KEY, "inline(awaited)").where(
            "parent_id IS NOT NULL"
        )
        rows_with_waves = materialize(_with_waves(rows.drop("awaited"), dependencies))
        errors = [
            *_find_unresolvable_dependencies(rows_with_waves, dependencies),
            _find_changed_rows(store.promoted_rows.read(candidates), rows_with_waves),
        ]
        if strict:
            failed = check_constraints(
                store, target.catalog, target.keys(), candidates
            ).where("n_violations > 0")
            errors.append(
                define(
                    failed.submissions,
                    reason="n_violations || ' violation(s) of constraints'",
                )
            )
        outcomes = Batch.of(_outcomes(candidates, errors))
        accepted = Batch.of(
            outcomes.where(f"outcome = '{PROMOTED}'").keep(candidates.submissions)
        )
        if not accepted.is_empty():
            _allocate_public_ids(store, target, accepted, rows_with_waves, dependencies)
            _insert_parents_first(store, target, accepted)
        store.promotions.update(outcomes, outcomes.submissions)
        store.promoted_versions.update(accepted, accepted.submissions)
        return outcomes

    return Batch.outliving(store.spark, run_promotion)


def promoted_keys(store: Store, target: Target) -> DataFrame:
    """Return the target's primary and foreign key values for promoted rows, with the wave and parent system id."""
    key_dfs = [
        empty_frame(store.spark, "a bigint, b string, c bigint, d string, e bigint")
    ]
    for table in target.catalog.tables:
        key_columns = [
            *filter(None, [table.pk_name]),
            *(key.column_name for key in _foreign_keys(table, target.catalog)),
        ]
        if key_columns and target.table(table).exists():
            stack_args = ", ".join(
                f"{literal(name)}, {quote_identifier(name)}" for name in key_columns
            )
            inserted = target.table(table).read().where("submission_id IS NOT NULL")
            entity_key_exprs = (
                "submission_id",
                literal(table.table_name),
                "local_db_id",
            )
            key_dfs.append(
                inserted.selectExpr(
                    *entity_key_exprs, f"stack({len(key_columns)}, {stack_args})"
                )
            )
    stored_keys = union_all(
        df.toDF(*_ENTITY_KEY, "column_name", "stored_id") for df in key_dfs
    )
    enriched = stored_keys.join(no_broadcast(store.promoted_rows.read()), _ENTITY_KEY)
    return enriched.selectExpr(
        *stored_keys.columns,
        "parents[column_name].system_id AS parent_system_id",
        "wave",
    )


def _foreign_keys(table: TableSpec, catalog: Catalog) -> list[ColumnSpec]:
    return [
        key
        for key in table.foreign_keys
        if not catalog.ignores(key) and key.column_name != table.pk_name
    ]


def _entity_rows(store: Store, catalog: Catalog, batch: Batch) -> DataFrame:
    """Return the key, dependencies (``awaited``) and ``digest`` of a batch's entity rows; may include other rows."""
    table_by_class = {table.java_class: table.table_name for table in catalog.tables}
    entity_dfs = [
        empty_frame(
            store.spark,
            f"a bigint, b string, c bigint, d {_DEPENDENCIES_TYPE}, e bigint",
        )
    ]
    for table in (
        table
        for table in catalog.tables
        if store.entity_table(EntityLayout(table)).index(batch)
    ):
        dependencies_sql = ", ".join(
            f"struct({literal(key.column_name)}, {literal(table_by_class.get(key.class_name, key.class_name))}, "
            f"if({quote_identifier(public_id_column(key.column_name))} IS NULL, {quote_identifier(key.column_name)}, NULL))"
            for key in _foreign_keys(table, catalog)
        )
        entity_key_exprs = ("submission_id", literal(table.table_name), "local_db_id")
        stored = (
            store.entity_table(EntityLayout(table))
            .read_around(batch)
            .drop(REJECTED, OVERFLOW)
        )
        # to_json omits nulls, so adding a column to the catalog later does not change the digest.
        digest_expr = "xxhash64(to_json(struct(*), map('timeZone', 'UTC')))"
        entity_dfs.append(
            stored.selectExpr(
                *entity_key_exprs,
                f"CAST(array({dependencies_sql}) AS {_DEPENDENCIES_TYPE})",
                digest_expr,
            )
        )
    return union_all(df.toDF(*_ENTITY_KEY, "awaited", "digest") for df in entity_dfs)


def _with_waves(rows: DataFrame, dependencies: DataFrame) -> DataFrame:
    edges = dependencies.selectExpr(
        f"struct({', '.join(_ENTITY_KEY)}) AS child",
        "struct(submission_id, parent_table AS table_name, parent_id AS system_id) AS parent",
    )
    depths = longest_paths(edges).selectExpr("node.*", "length", "true AS waits")
    return rows.join(no_broadcast(depths), _ENTITY_KEY, "left").selectExpr(
        *rows.columns, "int(if(waits, length, 0)) AS wave"
    )


def _find_unresolvable_dependencies(
    rows: DataFrame, dependencies: DataFrame
) -> list[DataFrame]:
    missing = skew_join(
        dependencies,
        no_broadcast(rows.select(_ENTITY_KEY).toDF(*_PARENT_KEY)),
        _PARENT_KEY,
        "left_anti",
    ).selectExpr(
        "submission_id",
        "concat_ws(' ', table_name, system_id, 'awaits the missing row', parent_id, 'of', parent_table) AS reason",
    )
    circular = rows.where("wave IS NULL").selectExpr(
        "submission_id",
        "concat_ws(' ', table_name, system_id, 'lies on or behind a cycle of references') AS reason",
    )
    return [missing, circular]


def _find_changed_rows(promoted: DataFrame, rows: DataFrame) -> DataFrame:
    reason = "concat_ws(' ', table_name, system_id, 'was promoted from an earlier version and has changed or gone')"
    return define(
        promoted.join(no_broadcast(rows), [*_ENTITY_KEY, "digest"], "left_anti"),
        reason=reason,
    )


def _outcomes(candidates: Batch, errors: list[DataFrame]) -> DataFrame:
    defaults = define(candidates.ids, reason="string(NULL)")
    reasons = union_all(
        df.select("submission_id", "reason") for df in (defaults, *errors)
    )
    per_submission = aggregate(reasons, ["submission_id"], reason="min(reason)")
    return per_submission.selectExpr(
        "submission_id",
        f"if(reason IS NULL, '{PROMOTED}', '{HELD_BACK}') AS outcome",
        "reason",
    )


def _allocate_public_ids(
    store: Store,
    target: Target,
    accepted: Batch,
    rows: DataFrame,
    dependencies: DataFrame,
) -> None:
    """Allocate public ids to rows that lack one, and persist each row with its parents' public ids."""
    existing = store.promoted_rows.read_around(accepted)
    new_rows = materialize(
        accepted.keep(rows).join(no_broadcast(existing), _ENTITY_KEY, "left_anti")
    )
    order_by = ["submission_id", "wave", "system_id"]
    allocated = materialize(
        with_public_ids(store, target.catalog, new_rows, order_by, target.keys())
    )
    id_lookup = (
        allocated.select(*_ENTITY_KEY, "public_id")
        .union(existing.select(*_ENTITY_KEY, "public_id"))
        .toDF(*_PARENT_KEY, "public_id")
    )
    parent_struct = (
        "struct(parent_table AS table_name, parent_id AS system_id, public_id)"
    )
    parents_by_column = (
        f"map_from_entries(collect_list(struct(column_name, {parent_struct})))"
    )
    parents = aggregate(
        skew_join(dependencies, no_broadcast(id_lookup), _PARENT_KEY),
        _ENTITY_KEY,
        parents=parents_by_column,
    )
    store.promoted_rows.append(
        allocated.join(no_broadcast(parents), _ENTITY_KEY, "left"), accepted
    )


def _insert_parents_first(store: Store, target: Target, accepted: Batch) -> None:
    """Write tables in topological order, one commit each. Tables blocked by a cycle are written one wave at a time."""
    rows = store.promoted_rows.read(accepted).hint("rebalance", "table_name")
    rows = materialize(rows, partition_by=["table_name"])
    edges = rows.selectExpr(
        "table_name", "wave", "explode_outer(map_values(parents).table_name) AS parent"
    )
    tables = aggregate(
        edges, ["table_name"], parents="collect_set(parent)", last_wave="max(wave)"
    ).collect()
    remaining = {
        table.table_name: set(table.parents) - {table.table_name} for table in tables
    }

    def insert_tables(table_names: list[str], df: DataFrame) -> None:
        run_concurrently(
            store.spark,
            [
                partial(_insert, store, target, accepted, name, df)
                for name in table_names
            ],
        )

    while ready := [
        name for name, parents in remaining.items() if parents.isdisjoint(remaining)
    ]:
        insert_tables(ready, rows)
        remaining = {
            name: parents for name, parents in remaining.items() if name not in ready
        }
    for wave in range(
        max(
            (table.last_wave + 1 for table in tables if table.table_name in remaining),
            default=0,
        )
    ):
        insert_tables(list(remaining), rows.where(f"wave = {wave}"))


def _insert(
    store: Store, target: Target, accepted: Batch, name: str, rows: DataFrame
) -> None:
    table = target.catalog.find(name)
    join_keys = ["submission_id", "local_db_id"]
    table_rows = rows.where(f"table_name = {literal(name)}")
    table_rows = table_rows.selectExpr(
        "submission_id",
        "system_id AS local_db_id",
        "struct(public_id, parents) AS `new ids`",
    )
    new_rows = table_rows.join(
        no_broadcast(target.table(table).read_around(accepted)), join_keys, "left_anti"
    )
    entities = (
        store.entity_table(EntityLayout(table))
        .read_around(accepted)
        .join(no_broadcast(new_rows), join_keys)
    )
    key_exprs = {
        key.column_name: f"coalesce({quote_identifier(public_id_column(key.column_name))}, "
        f"`new ids`.parents[{literal(key.column_name)}].public_id)"
        for key in table.foreign_keys
    }
    if table.pk_name is not None:
        key_exprs[table.pk_name] = "`new ids`.public_id"
    target.table(table).append(define(entities, **key_exprs), accepted)
