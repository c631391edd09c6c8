"""Detect drift between the live schema and its manually maintained declaration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablegate.functions.names import camel_case, lower_case, pascal_case
from tablegate.functions.sql import typed_literal, is_in

# Maps each database type to its wire type.
WIRE_TYPES = {
    "smallint": "java.lang.Short",
    "integer": "java.lang.Integer",
    "bigint": "java.lang.Integer",
    "numeric": "java.math.BigDecimal",
    "boolean": "java.lang.Boolean",
    "character varying": "java.lang.String",
    "text": "java.lang.String",
    "date": "java.sql.Date",
    "timestamp without time zone": "java.util.Date",
    "timestamp with time zone": "java.util.Date",
}
# Maps accepted misspellings of wire types to their canonical names.
WIRE_TYPE_ALIASES = {"java.long.Short": "java.lang.Short"}
# Tables excluded from data exchange.
EXCLUDED_TABLES = ("updates_log",)


def detect_catalog_drift(
    live: DataFrame,
    declared: DataFrame,
    excluded_tables: Sequence[str] = EXCLUDED_TABLES,
) -> DataFrame:
    """Return the columns whose declared wire class differs from the live schema, with flags for other mismatches."""

    def diff_flag(match_condition: str) -> str:
        return f"if({match_condition}, 'OK', 'DIFF')"

    wire_type = f"coalesce({typed_literal(WIRE_TYPES, 'map<string, string>')}[data_type], concat('error[', data_type, ']'))"
    live_columns = live.where(f"NOT {is_in('table_name', excluded_tables)}").selectExpr(
        "*", f"if(is_fk, {pascal_case('fk_table_name')}, {wire_type}) AS live_class"
    )
    return (
        live_columns.alias("live")
        .join(declared.alias("declared"), ["table_name", "column_name"])
        .where(f"{lower_case('declared.class_name')} != {lower_case('live_class')}")
        .where(
            f"NOT {typed_literal(WIRE_TYPE_ALIASES, 'map<string, string>')}[declared.class_name] <=> live_class"
        )
        .selectExpr(
            "table_name",
            "column_name",
            "declared.class_name AS declared_class",
            "live_class",
            "live.data_type",
            f"{diff_flag('declared.xml_name = ' + camel_case('column_name'))} AS name_check",
            f"{diff_flag('declared.ordinal_position = live.ordinal_position')} AS position_check",
            f"{diff_flag('declared.data_type = live.data_type')} AS type_check",
            f"{diff_flag('coalesce(max_length, 0) = coalesce(character_maximum_length, 0)')} AS length_check",
        )
    )
