"""Pivot staged values back into typed, wide entity tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablegate.catalog import Catalog, TableSpec
from tablegate.functions.names import snake_case, build_snake_case_map
from tablegate.functions.sql import typed_literal, quote_identifier, literal, is_in
from tablegate.functions.values import as_type
from tablegate.functions.wire import (
    DEFAULT_FORMAT,
    TRAILER_NAME,
    ExchangeFormat,
    has_content,
)
from tablegate.operators.frames import aggregate, define, skew_join, no_broadcast
from tablegate.operators.staging import VALUE_ORDER
from tablegate.operators.unpivot import field_layout, field_text, parent_id
from tablegate.runtime import materialize_if_any

RECORD_KEY = ["submission_id", "table_name", "system_id"]
# Lists the columns of an entity row whose staged text could not be cast to the catalog type.
REJECTED = "rejected_columns"
# Holds the added fields of an entity row that exceed the table's column limit.
OVERFLOW = "overflow_fields"
_RESERVED_COLUMNS = ("submission_id", "local_db_id", REJECTED, OVERFLOW)

# System ids with more values than this are deduplicated to the latest value per field before pivoting.
SKEW_THRESHOLD_VALUES = 10_000


def public_id_column(foreign_key: str) -> str:
    """Return the name of the public id column paired with a foreign key, e.g. ``site_public_id`` for ``site_id``."""
    return foreign_key.removesuffix("_id") + "_public_id"


@dataclass(frozen=True)
class EntityLayout:
    """Column layout of an entity table: the catalog columns, followed by the ``added`` staged fields as strings."""

    table: TableSpec
    added: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """DDL schema of the columns that follow ``submission_id`` and ``local_db_id``."""
        types = {}
        for column in self.table.columns:
            if column.is_fk:
                types[column.column_name] = types[
                    public_id_column(column.column_name)
                ] = "bigint"
            else:
                types[column.column_name] = column.spark_type
        types |= {REJECTED: "array<string>", OVERFLOW: "map<string, string>"}
        types.update({self.stored_name(name): "string" for name in self.added})
        return ", ".join(
            f"{quote_identifier(name)} {data_type}" for name, data_type in types.items()
        )

    def stored_name(self, added: str) -> str:
        """Return the column name for an added field, prefixing it if the name is reserved.

        XML names cannot contain spaces, so the prefixed name cannot collide with another field.
        """
        reserved_names = {
            *_RESERVED_COLUMNS,
            *(public_id_column(key.column_name) for key in self.table.foreign_keys),
        }
        return f"staged {added}" if added in reserved_names else added


def pivot_records(
    values: DataFrame,
    layouts: Sequence[EntityLayout],
    wire: ExchangeFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Pivot the values of all given tables to one row per record in a single shuffle.

    ``field_1``, ``field_2``, ... follow each table's column order. Duplicate fields resolve to the latest value.
    Values are collected into lists, so skewed keys are detected first with a count over just the id columns.
    """
    tags = {
        layout.table.java_class: [
            column.xml_column_name for column in layout.table.columns
        ]
        for layout in layouts
    }
    position_expr = f"int(array_position({typed_literal(tags, 'map<string, array<string>>')}[class_name], column_name))"
    fields = define(_record_values(values, layouts), slot=position_expr)
    # Counting across tables avoids reading string columns. It may flag extra ids, but deduplicating them is harmless.
    id_columns = ["submission_id", "system_id"]
    counts = aggregate(values.where("system_id IS NOT NULL"), id_columns, n="count(*)")
    skewed_keys = materialize_if_any(counts.where(f"n > {SKEW_THRESHOLD_VALUES}"))
    deduplicated = _latest_field_values(
        skew_join(fields, skewed_keys, id_columns, "left_semi"), "slot"
    )
    field_expr = f"""struct(fk_system_id, fk_public_id, {has_content("column_value")} AS sent,
        {wire.clean("column_value", "column_type")} AS text)"""
    pivot_input = skew_join(fields, skewed_keys, id_columns, "left_anti").unionByName(
        deduplicated
    )
    # Spark evaluates the collect_list() argument in interpreted mode, so build the entries first to use codegen.
    entries = define(
        pivot_input,
        entry=f"if(slot > 0, struct({VALUE_ORDER}, slot, {field_expr} AS field), NULL)",
    )
    latest_first = "sort_array(collect_list(entry), false)"
    records = define(
        aggregate(entries, RECORD_KEY, fields=latest_first), slots="fields.slot"
    )
    latest_fields = (
        f"get(fields, int(array_position(slots, {n})) - 1).field AS field_{n}"
        for n in _field_positions(layouts)
    )
    return records.selectExpr(*RECORD_KEY, *latest_fields)


def project_new_records(
    new_records: DataFrame, catalog: Catalog, wire: ExchangeFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Project a bundle's new records to the rows :func:`pivot_records` would return after staging, without a shuffle.

    System ids must be unique within each table.
    """

    def get_field_numbers(table: TableSpec) -> list[int]:
        active_columns = catalog.active_columns(table)
        return [
            active_columns.index(column) + 1 if column in active_columns else 0
            for column in table.columns
        ]

    positions = _field_positions([EntityLayout(table) for table in catalog.tables])
    df = define(
        new_records,
        layout=field_layout(catalog, wire),
        nos=catalog.per_table(get_field_numbers, "array<int>"),
    )
    # transform() visits only the table's own columns. Per-position codegen would produce a method too large to JIT.
    specs = "transform(nos, field_no -> if(array_contains(field_nos, field_no), layout[field_no - 1], NULL))"
    cleaned = f"""transform({specs}, spec -> struct({parent_id("spec", "fk_system_ids")} AS fk_system_id,
        {parent_id("spec", "fk_public_ids")} AS fk_public_id, {wire.clean(field_text("spec"), "spec.type")} AS text))"""
    fields = f"""transform({cleaned}, field -> struct(field.fk_system_id AS fk_system_id,
        field.fk_public_id AS fk_public_id, field.text IS NOT NULL AS sent, field.text AS text))"""
    return define(df, fields=fields).selectExpr(
        *RECORD_KEY, *(f"get(fields, {n - 1}) AS field_{n}" for n in positions)
    )


def with_extra_fields(
    records: DataFrame,
    values: DataFrame,
    layouts: Sequence[EntityLayout],
    overflow_fields: DataFrame,
    wire: ExchangeFormat,
) -> DataFrame:
    """Join uncatalogued fields onto pivoted records as the map columns ``added`` and ``overflow``.

    ``added`` holds the fields that have a column in the layouts. ``overflow`` holds those listed in ``overflow_fields``
    (``submission_id, table_name, column_name``). The query plan does not grow with the number of fields in either map.
    """
    added_names = typed_literal(
        {layout.table.table_name: layout.added for layout in layouts},
        "map<string, array<string>>",
    )
    fields = define(
        _record_values(values, layouts),
        column_name=_field_name(layout.table for layout in layouts),
    )
    is_added = f"array_contains({added_names}[table_name], column_name)"
    overflow_values = skew_join(
        fields.where(f"NOT {is_added}"),
        overflow_fields,
        overflow_fields.columns,
        "left_semi",
    )
    extra_values = define(fields.where(is_added), is_added="true").unionByName(
        define(overflow_values, is_added="false")
    )
    entry_expr = f"struct(column_name, {wire.clean('column_value', 'column_type')})"
    field_maps = aggregate(
        _latest_field_values(extra_values, "column_name"),
        RECORD_KEY,
        added=f"map_from_entries(collect_list(if(is_added, {entry_expr}, NULL)))",
        overflow=f"if(every(is_added), NULL, map_from_entries(collect_list(if(is_added, NULL, {entry_expr}))))",
    )
    return records.join(no_broadcast(field_maps), RECORD_KEY, "left")


def typed_columns(layout: EntityLayout, with_extras: bool = False) -> dict[str, str]:
    """Map each entity column to a SQL expression over pivoted records. Values that cannot be cast become null."""
    exprs, content_flags = {}, {}
    for position, column in enumerate(layout.table.columns, start=1):
        if column.is_fk:
            exprs[column.column_name] = f"field_{position}.fk_system_id"
            exprs[public_id_column(column.column_name)] = (
                f"field_{position}.fk_public_id"
            )
        else:
            exprs[column.column_name] = as_type(
                f"field_{position}.text", column.spark_type
            )
            content_flags[column.column_name] = f"field_{position}.sent"
    rejected = (
        f"if({flag} AND {exprs[name]} IS NULL, {literal(name)}, '')"
        for name, flag in content_flags.items()
    )
    exprs[REJECTED] = f"array_remove(array({', '.join([literal(''), *rejected])}), '')"
    if with_extras:
        exprs[OVERFLOW] = "overflow"
        exprs |= {
            layout.stored_name(name): f"added[{literal(name)}]" for name in layout.added
        }
    return exprs


def pivot_entities(
    values: DataFrame, table: TableSpec, wire: ExchangeFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Pivot a catalog table's values to one typed row per submission and system id.

    Each foreign key keeps both its system id and its public id.
    """
    layout = EntityLayout(table)
    exprs = (
        f"{sql} AS {quote_identifier(name)}"
        for name, sql in typed_columns(layout).items()
    )
    return pivot_records(values, [layout], wire).selectExpr(
        "submission_id", "system_id AS local_db_id", *exprs
    )


def uncatalogued_fields(values: DataFrame, catalog: Catalog) -> DataFrame:
    """Return ``submission_id, table_name, column_name`` for staged fields with no column in their catalog table."""
    # explode() blocks predicate pushdown below the first distinct. Otherwise the filters would run on every value.
    field_expr = f"explode(array(struct({catalog.table_of_class()} AS table_name, {_field_name(catalog.tables)} AS name)))"
    return (
        values.where("system_id IS NOT NULL")
        .select("submission_id", "class_name", "column_name")
        .distinct()
        .selectExpr("submission_id", f"{field_expr} AS field")
        .selectExpr("submission_id", "field.table_name", "field.name AS column_name")
        .where(f"column_name != {snake_case(literal(TRAILER_NAME))}")
        .where(f"NOT array_contains({catalog.column_names()}, column_name)")
        .distinct()
    )


def _field_name(tables: Iterable[TableSpec]) -> str:
    """Build SQL that converts a staged ``column_name`` to snake case. Only uncatalogued tags fall back to a regex."""
    tags = {
        table.java_class: [
            TRAILER_NAME,
            *(column.xml_column_name for column in table.columns),
        ]
        for table in tables
    }
    name_lookup = typed_literal(
        {name: build_snake_case_map(class_tags) for name, class_tags in tags.items()},
        "map<string, map<string, string>>",
    )
    return (
        f"coalesce({name_lookup}[class_name][column_name], {snake_case('column_name')})"
    )


def _field_positions(layouts: Sequence[EntityLayout]) -> range:
    return range(
        1, max((len(layout.table.columns) for layout in layouts), default=0) + 1
    )


def _record_values(values: DataFrame, layouts: Sequence[EntityLayout]) -> DataFrame:
    table_by_class = {
        layout.table.java_class: layout.table.table_name for layout in layouts
    }
    keyed_values = values.where(
        f"system_id IS NOT NULL AND {is_in('class_name', table_by_class)}"
    )
    return define(
        keyed_values,
        table_name=f"{typed_literal(table_by_class, 'map<string, string>')}[class_name]",
    )


def _latest_field_values(values: DataFrame, field_column: str) -> DataFrame:
    """Return the latest value per record and field. Spark drops most older values before the shuffle."""
    order_by = ", ".join(f"{name} DESC" for name in VALUE_ORDER.split(", "))
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(RECORD_KEY)}, {field_column} ORDER BY {order_by})"
    return define(values, age=row_number_expr).where("age = 1").drop("age")
