"""Validate typed entity rows against the target's not-null, type, length and foreign key constraints."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from tablegate.catalog import Catalog, ColumnSpec, TableSpec
from tablegate.functions.sql import quote_identifier, literal, is_in
from tablegate.operators.entities import RECORD_KEY, REJECTED, public_id_column
from tablegate.operators.frames import (
    aggregate,
    define,
    skew_join,
    no_broadcast,
    union_all,
)
from tablegate.operators.offenders import UNKNOWN_PUBLIC_KEY
from tablegate.operators.reduction import bloom_anti_join, apply_bloom_filter
from tablegate.operators.staging import VALUE_ORDER

REQUIRED_NULL = "required_null"
BAD_VALUE = "bad_value"
TOO_LONG = "too_long"
MISSING_PARENT = "missing_parent"

VIOLATION_COLUMNS = [*RECORD_KEY, "column_name", "code", "offender"]
_CANDIDATE_FIELDS = (
    "column_name string, tag string, code string, parent_table string, key_id bigint"
)
VIOLATION_CANDIDATE_SCHEMA = (
    f"submission_id bigint, table_name string, system_id bigint, {_CANDIDATE_FIELDS}"
)


def find_violation_candidates(
    entities: DataFrame, table: TableSpec, catalog: Catalog
) -> DataFrame:
    """Return the cells of an entity table that violate a constraint or need a foreign key lookup.

    The primary key and ignored columns are skipped because the target populates them. No shuffle is required.
    """
    table_by_class = {spec.java_class: spec.table_name for spec in catalog.tables}
    candidate_exprs = [
        f"""if({condition}, CAST(struct({literal(column.column_name)}, {literal(column.xml_column_name)}, '{code}',
            {literal(table_by_class.get(column.class_name))}, {key_id}) AS struct<{_CANDIDATE_FIELDS}>), NULL)"""
        for column in catalog.active_columns(table)
        if column.column_name != table.pk_name
        for code, condition, key_id in _constraint_checks(column)
    ]
    candidates = f"array_compact(array({', '.join([*candidate_exprs, f'CAST(NULL AS struct<{_CANDIDATE_FIELDS}>)'])}))"
    key_exprs = (
        "submission_id",
        f"{literal(table.table_name)} AS table_name",
        "local_db_id AS system_id",
    )
    return entities.selectExpr(*key_exprs, f"inline({candidates})")


def confirm_violations(
    candidates: DataFrame,
    entities: DataFrame,
    values: DataFrame,
    target_keys: DataFrame,
) -> DataFrame:
    """Return :data:`VIOLATION_COLUMNS` for each stored candidate that is an actual violation.

    Public ids are looked up in ``target_keys``; foreign keys with only a system id are looked up in ``entities``.
    ``offender`` holds the unmatched id or, for an invalid or overlong value, the field's latest raw text in the
    staged ``values``.
    """
    public_keys = target_keys.selectExpr(
        "table_name AS parent_table", "public_id AS key_id"
    )
    local_keys = entities.selectExpr(
        "submission_id", "table_name AS parent_table", "system_id AS key_id"
    )
    unknown_keys = bloom_anti_join(
        candidates.where(f"code = '{UNKNOWN_PUBLIC_KEY}'"),
        public_keys,
        public_keys.columns,
    )
    orphans = skew_join(
        candidates.where(f"code = '{MISSING_PARENT}'"),
        no_broadcast(local_keys),
        local_keys.columns,
        "left_anti",
    )

    field_key = [*RECORD_KEY, "tag"]
    invalid_values = candidates.where(is_in("code", (BAD_VALUE, TOO_LONG)))
    staged_values = apply_bloom_filter(
        values.withColumnRenamed("column_name", "tag"), invalid_values, field_key
    )
    latest_values = aggregate(
        staged_values,
        field_key,
        offender=f"max_by(column_value, struct({VALUE_ORDER}))",
    )

    key_and_null_dfs = (
        unknown_keys,
        orphans,
        candidates.where(f"code = '{REQUIRED_NULL}'"),
    )
    violation_dfs = [
        *(define(df, offender="string(key_id)") for df in key_and_null_dfs),
        invalid_values.join(latest_values, field_key, "left"),
    ]
    return union_all(df.select(VIOLATION_COLUMNS) for df in violation_dfs)


def _constraint_checks(column: ColumnSpec) -> Iterator[tuple[str, str, str]]:
    """Yield the violation code, SQL candidate predicate and SQL lookup id for each constraint on a column."""
    value = quote_identifier(column.column_name)
    public_id = quote_identifier(public_id_column(column.column_name))
    if not column.is_nullable:
        yield REQUIRED_NULL, f"{value} IS NULL" + f" AND {public_id} IS NULL" * column.is_fk, "NULL"
    if column.is_fk:
        yield UNKNOWN_PUBLIC_KEY, f"{public_id} IS NOT NULL", public_id
        yield MISSING_PARENT, f"{public_id} IS NULL AND {value} IS NOT NULL", value
        return
    yield BAD_VALUE, f"array_contains({REJECTED}, {literal(column.column_name)})", "NULL"
    if column.spark_type == "string" and column.character_maximum_length is not None:
        yield TOO_LONG, f"length({value}) > {column.character_maximum_length}", "NULL"
