"""Row-level validation checks that identify invalid values or compare rows against other tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablegate.bundle import COLUMN_KEY, ROW_KEY, TABLE_KEY, VALUE_KEY, Bundle
from tablegate.catalog import Catalog, ColumnSpec
from tablegate.functions.names import matches_any
from tablegate.functions.sql import typed_literal, is_in
from tablegate.functions.values import (
    TIME_TYPES,
    as_boolean,
    as_time,
    overflows_decimal,
)
from tablegate.operators.checks import (
    ERROR,
    FINDING_KEY,
    INFO,
    SYSTEM_IDS,
    WARNING,
    run_checks,
)
from tablegate.operators.frames import aggregate, define, skew_join, no_broadcast
from tablegate.operators.keys import PARENT_KEY, foreign_key_values
from tablegate.operators.offenders import offending_numbers, sample_offenders
from tablegate.operators.profile import profile_tables, find_duplicate_system_ids
from tablegate.runtime import materialize


def invalid_numbers(bundle: Bundle) -> DataFrame:
    """Find numeric columns with values that are non-numeric or fit no integer type, with sample ``offenders``."""
    invalid_counts = materialize(offending_numbers(bundle).drop("first_row_no"))
    totals = aggregate(invalid_counts, FINDING_KEY, n_rows="sum(n_rows)")
    return totals.join(sample_offenders(invalid_counts, FINDING_KEY), FINDING_KEY)


def invalid_system_ids(bundle: Bundle) -> DataFrame:
    """Find tables with no system id column or with missing or duplicate system ids, with sample duplicates."""
    join_keys = [*TABLE_KEY, "code"]
    duplicates = find_duplicate_system_ids(bundle).selectExpr(
        *TABLE_KEY, "'system_id_repeated' AS code", "system_id AS offender"
    )
    findings = run_checks(bundle, SYSTEM_IDS)
    return findings.join(
        sample_offenders(duplicates, join_keys), join_keys, "left"
    ).select(*FINDING_KEY, "n_rows", "offenders")


def orphan_keys(bundle: Bundle) -> DataFrame:
    """Find foreign key values with no matching parent row. Only submitted, non-lookup parents are checked."""
    catalog = bundle.catalog
    parents = [
        name for name in catalog.parent_names if name not in catalog.lookup_names
    ]
    foreign_keys = foreign_key_values(bundle).where(
        f"{is_in('parent_table', parents)} AND NOT {matches_any('column_name', catalog.ignore)}"
    )
    parent_keys = bundle.rows.where(is_in("table_name", parents)).selectExpr(
        "submission_id", "table_name AS parent_table", "system_id AS key_id"
    )
    reference_counts = aggregate(
        foreign_keys, [*COLUMN_KEY, "parent_table", "key_id"], n_rows="count(*)"
    )
    orphans = aggregate(
        reference_counts.join(parent_keys.distinct(), PARENT_KEY, "left_anti"),
        [*COLUMN_KEY, "parent_table"],
        n_rows="sum(n_rows)",
        n_keys="count(key_id)",
    )
    child_tables = profile_tables(bundle).where(
        f"NOT ({catalog.is_lookup()} AND n_without_key = 0)"
    )
    findings = define(orphans, code="'orphan_keys'", severity=f"'{WARNING}'")
    return (
        findings.join(child_tables.select(*TABLE_KEY, "submitted_tables"), TABLE_KEY)
        .where("array_contains(submitted_tables, parent_table)")
        .select(*FINDING_KEY, "parent_table", "n_rows", "n_keys")
    )


def values_over_limits(bundle: Bundle) -> DataFrame:
    """Find overlong strings, decimal overflows, and invalid dates or booleans in rows without a public id."""
    catalog = bundle.catalog
    has_constraint = catalog.is_named_like(
        lambda column: _has_limit(column) and not catalog.ignores(column)
    )
    column_spec = catalog.column_facts(
        "data_type", "numeric_precision", "numeric_scale", "character_maximum_length"
    )
    overflows = overflows_decimal(
        "text", "spec.numeric_precision", "spec.numeric_scale"
    )
    flagged = define(
        define(bundle.values.where(has_constraint), spec=column_spec),
        code=f"""explode(array(
            CASE WHEN length(text) > spec.character_maximum_length THEN 'too_long' END,
            CASE
                WHEN spec.data_type = 'numeric' AND {overflows} THEN 'numeric_overflow'
                WHEN {is_in("spec.data_type", TIME_TYPES)} AND {as_time("text")} IS NULL THEN 'bad_date'
                WHEN spec.data_type = 'boolean' AND {as_boolean("text")} IS NULL THEN 'bad_boolean'
            END))""",
    )
    violations = flagged.where("code IS NOT NULL").selectExpr(
        *VALUE_KEY, "code", f"'{ERROR}' AS severity"
    )
    violations = skew_join(violations, _public_ids(bundle), ROW_KEY, "left_anti")
    return aggregate(
        violations, FINDING_KEY, n_rows="count(*)", first_row_no="min(row_no)"
    )


def unknown_existing_ids(bundle: Bundle, target_rows: DataFrame) -> DataFrame:
    """Find submitted public ids that do not exist in the target. The fields of such rows would be discarded."""
    submitted_ids = aggregate(
        bundle.values.where("is_key AND id IS NOT NULL").withColumnRenamed(
            "id", "public_id"
        ),
        [*TABLE_KEY, "public_id"],
        n_rows="count(*)",
        first_row_no="min(row_no)",
    )
    return skew_join(
        submitted_ids,
        no_broadcast(target_rows),
        ["table_name", "public_id"],
        "left_anti",
    ).select(submitted_ids.columns)


def discarded_values(bundle: Bundle) -> DataFrame:
    """Report values in rows that have a public id. Only the ids of such rows are exported, so any edits are lost."""
    catalog = bundle.catalog
    values = bundle.values.where(
        f"NOT is_key AND array_contains({catalog.active_column_names()}, column_name)"
    )
    discarded = skew_join(values, _public_ids(bundle), ROW_KEY, "left_semi")
    findings = define(discarded, code="'discarded_values'", severity=f"'{INFO}'")
    return aggregate(
        findings, FINDING_KEY, n_rows="count(*)", first_row_no="min(row_no)"
    )


def missing_tables(
    sheet_cells: DataFrame, catalog: Catalog, required: Sequence[str]
) -> DataFrame:
    """The required tables that a submission lacks. It reads cells, so as to see submissions with no known sheet."""
    sheet_to_table = {
        table.excel_sheet: table.table_name for table in catalog.select(required)
    }
    table_map = typed_literal(sheet_to_table, "map<string, string>")
    submitted_sheets = sheet_cells.select("submission_id", "sheet_name").distinct()
    return aggregate(
        submitted_sheets,
        ["submission_id"],
        present=f"collect_set({table_map}[sheet_name])",
    ).selectExpr(
        "submission_id",
        f"explode(array_except(map_values({table_map}), present)) AS table_name",
        "'table_absent' AS code",
        f"'{ERROR}' AS severity",
    )


def misnamed_tables(sheet_cells: DataFrame, catalog: Catalog) -> DataFrame:
    """Find tables submitted under a sheet alias instead of their table name, or under an unknown name."""
    aliases = {
        table.excel_sheet: table.table_name
        for table in catalog.tables
        if table.excel_sheet != table.table_name
    }
    valid_names = [
        table.table_name for table in catalog.tables if table.table_name not in aliases
    ]
    sheets = aggregate(
        sheet_cells.where(f"NOT {is_in('sheet_name', valid_names)}"),
        ["submission_id", "sheet_name"],
        n_rows="count(DISTINCT CASE WHEN row_no > 1 THEN row_no END)",
    )
    return define(
        sheets,
        table_name=f"{typed_literal(aliases, 'map<string, string>')}[sheet_name]",
    ).selectExpr(
        "submission_id",
        "sheet_name",
        "if(table_name IS NULL, 'unknown_table', 'keyed_by_alias') AS code",
        f"if(table_name IS NULL, '{WARNING}', '{ERROR}') AS severity",
        "table_name",
        "n_rows",
    )


def _public_ids(bundle: Bundle) -> DataFrame:
    return no_broadcast(bundle.values.where("is_key AND id IS NOT NULL"))


def _has_limit(column: ColumnSpec) -> bool:
    return column.character_maximum_length is not None or column.data_type in (
        "numeric",
        "boolean",
        *TIME_TYPES,
    )
