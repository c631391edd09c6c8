"""Row identity and foreign key resolution.

A row has a *system id*, scoped to one table of one submission, and may have a *public id*, which identifies a
row in the target database. Foreign keys hold system ids, and the target needs both.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tablegate.bundle import ROW_KEY, TABLE_KEY, VALUE_KEY, Bundle, aggregate_by_row
from tablegate.catalog import Catalog, TableSpec
from tablegate.functions.sql import is_in
from tablegate.operators.frames import (
    aggregate,
    define,
    skew_join,
    missing_keys,
    no_broadcast,
)
from tablegate.operators.reduction import bloom_anti_join
from tablegate.runtime import materialize

PARENT_KEY = ["submission_id", "parent_table", "key_id"]

IS_NEW = "system_id IS NOT NULL AND public_id IS NULL"


def classify_rows(bundle: Bundle) -> DataFrame:
    """Label each row ``existing`` (it has a public id), ``new`` (only a system id) or ``skipped`` (neither)."""
    return bundle.rows.selectExpr(
        *ROW_KEY,
        f"CASE WHEN public_id IS NOT NULL THEN 'existing' WHEN {IS_NEW} THEN 'new' ELSE 'skipped' END AS row_kind",
        "coalesce(system_id, public_id) AS local_id",
        "public_id",
    )


def foreign_key_values(bundle: Bundle, columns: Iterable[str] = VALUE_KEY) -> DataFrame:
    """Select ``columns``, ``parent_table`` and ``key_id`` (null if not an id) for each non-null foreign key value."""
    parent_table_expr = f"{bundle.catalog.column_facts('fk_table_name')}.fk_table_name"
    return bundle.values.where("is_fk").selectExpr(
        *columns, f"{parent_table_expr} AS parent_table", "id AS key_id"
    )


def referenced_keys(bundle: Bundle) -> DataFrame:
    """Return the distinct ids referenced by foreign keys per submission and parent table, with ``n_references``."""
    return aggregate(
        foreign_key_values(bundle), PARENT_KEY, n_references="count(key_id)"
    ).where("n_references > 0")


def referenced_ids(bundle: Bundle, parent_tables: Iterable[str]) -> DataFrame:
    """Return ``submission_id, table_name, id`` for each reference to the given parent tables, including duplicates."""
    references = foreign_key_values(bundle).where(
        f"key_id IS NOT NULL AND {is_in('parent_table', parent_tables)}"
    )
    return references.selectExpr(
        "submission_id", "parent_table AS table_name", "key_id AS id"
    )


def resolve_references(references: DataFrame, bundle: Bundle) -> DataFrame:
    """Add ``fk_public_id`` and ``resolution`` to rows that have ``submission_id, parent_table, key_id``.

    A key that matches exactly one parent row resolves to that row's public id. Any other key is assumed to be a public
    id already. Parents are aggregated to one row per id first, so duplicate ids never cause join fan-out.
    """
    parents = aggregate(
        bundle.rows.selectExpr(
            "submission_id",
            "table_name AS parent_table",
            "system_id AS key_id",
            "public_id",
        ).where(is_in("parent_table", bundle.catalog.parent_names)),
        PARENT_KEY,
        _parents="count(*)",
        _public_id="max(public_id)",
    )
    resolved = define(
        skew_join(references, parents, PARENT_KEY, "left"),
        fk_public_id="CASE WHEN _parents = 1 THEN _public_id ELSE key_id END",
        resolution="""CASE
            WHEN key_id IS NULL THEN 'null'
            WHEN _parents = 1 THEN if(_public_id IS NULL, 'new', 'existing')
            ELSE 'assumed_public' END""",
    )
    return resolved.drop("_parents", "_public_id")


def resolve_foreign_keys(bundle: Bundle) -> DataFrame:
    """Return one row per submitted row and foreign key column, with the parent's system id and public id."""
    catalog = bundle.catalog
    fk_ids = no_broadcast(
        aggregate_by_row(
            bundle.values.where("is_fk"),
            catalog,
            ids=("id", TableSpec.foreign_key_names),
        )
    )
    references = (
        skew_join(
            bundle.rows.select(ROW_KEY).join(fk_ids, ROW_KEY, "left"),
            bundle.tables,
            TABLE_KEY,
        )
        .selectExpr("*", f"posexplode({catalog.foreign_keys()}) AS (slot, foreign_key)")
        .where("array_contains(columns, foreign_key.column_name)")
        .selectExpr(*ROW_KEY, "foreign_key.*", "ids[slot] AS key_id")
    )
    return resolve_references(references, bundle).selectExpr(
        *ROW_KEY, "column_name", "key_id AS fk_system_id", "fk_public_id", "resolution"
    )


def dangling_references(bundle: Bundle) -> DataFrame:
    """Return ``submission_id, table_name, id`` for referenced ids missing from a submitted, non-empty table.

    An export adds a stub record for each, so that every exported foreign key resolves to a record.
    """
    parent_tables = bundle.catalog.parent_names
    parent_rows = bundle.rows.where(is_in("table_name", parent_tables))
    parent_ids = parent_rows.selectExpr(
        *TABLE_KEY, "coalesce(system_id, public_id) AS id"
    )
    missing_ids = missing_keys(
        referenced_ids(bundle, parent_tables), parent_ids, parent_ids.columns
    )
    return skew_join(
        missing_ids, parent_rows.select(TABLE_KEY).distinct(), TABLE_KEY, "left_semi"
    )


def public_keys(target_rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the distinct ``table_name, public_id`` of target tables with a primary key, and their ``pk_name``."""
    tables_with_pk = [
        table.table_name for table in catalog.tables if table.pk_name is not None
    ]
    distinct_keys = (
        target_rows.where(is_in("table_name", tables_with_pk))
        .select("table_name", "public_id")
        .distinct()
    )
    return define(distinct_keys, pk_name=catalog.pk_name())


def unknown_public_keys(bundle: Bundle, target_rows: DataFrame) -> DataFrame:
    """Return referenced ids that are assumed public (their table was not submitted) but are missing from the target."""
    submitted_tables = bundle.tables.selectExpr(
        "submission_id", "table_name AS parent_table"
    )
    target_keys = target_rows.selectExpr(
        "table_name AS parent_table", "public_id AS key_id"
    )
    assumed_public = skew_join(
        referenced_keys(bundle),
        submitted_tables,
        ["submission_id", "parent_table"],
        "left_anti",
    )
    return bloom_anti_join(
        materialize(assumed_public), target_keys, target_keys.columns
    ).select(*PARENT_KEY, "n_references")


def foreign_key_coverage(bundle: Bundle) -> DataFrame:
    """Report, for each foreign key of each submitted table, whether its column and parent table were submitted."""
    catalog = bundle.catalog
    n_referencing = catalog.per_table(
        lambda spec: len(catalog.referencing(spec.table_name)), "bigint", "parent_table"
    )
    return (
        with_submitted_tables(bundle.tables)
        .selectExpr("*", f"inline({catalog.foreign_keys()})")
        .selectExpr(
            *TABLE_KEY,
            "column_name",
            f"{catalog.pk_name()} AS pk_name",
            "parent_table",
            "parent_column",
            "array_contains(columns, column_name) AS column_present",
            "coalesce(array_contains(submitted_tables, parent_table), false) AS parent_submitted",
            f"coalesce({n_referencing}, 0) AS n_referencing",
        )
    )


def with_submitted_tables(tables: DataFrame) -> DataFrame:
    """Add ``submitted_tables``, an array of all table names in the submission. Its size is bounded by the catalog."""
    return define(
        tables,
        submitted_tables="collect_list(table_name) OVER (PARTITION BY submission_id)",
    )
