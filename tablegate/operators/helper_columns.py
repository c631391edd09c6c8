"""Parsing of helper columns, in which a sheet may repeat its new lookup rows as lists of SQL literals.

The header lists the attributes, e.g. ``(system_id, species, is_extinct)``, and a spreadsheet formula fills each
cell, e.g. ``(41, 'Tor''s, red', NULL),``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablegate.bundle import COLUMN_KEY, ROW_KEY, SYSTEM_ID, TABLE_KEY, Bundle
from tablegate.catalog import Catalog
from tablegate.functions.sql import literal
from tablegate.functions.values import as_id
from tablegate.operators.frames import aggregate, define, skew_join

HELPER_PREFIX = "("

_LIST_PATTERN = r"(?s)\A *\((.*)\) *,? *\z"
# A quoted or unquoted item and its trailing comma. Possessive quantifiers avoid a regex stack overflow on long cells.
_ITEM_PATTERN = r" *+('(?:[^']++|'')*+'|[^', ][^',]*+) *+,"
_ITEM_SEQUENCE_PATTERN = rf"\A(?:{_ITEM_PATTERN})++\z"


def parse_helper_cells(bundle: Bundle) -> DataFrame:
    """Parse the cells of each table's first helper column.

    Columns: ``submission_id, table_name, row_no, text, attributes, items, well_formed``. A cell is well-formed
    if it is a list with one item per attribute.
    """
    first_helper_expr = (
        f"get(filter(columns, name -> startswith(name, '{HELPER_PREFIX}')), 0)"
    )
    helper_columns = bundle.tables.selectExpr(
        *TABLE_KEY, f"{first_helper_expr} AS column_name"
    )
    cells = skew_join(
        bundle.values.where(f"startswith(column_name, '{HELPER_PREFIX}')"),
        helper_columns,
        COLUMN_KEY,
        "left_semi",
    )
    cells = define(
        cells,
        attributes="transform(split(trim(BOTH ' ()' FROM column_name), ','), name -> trim(name))",
        body=f"concat(regexp_extract(text, {literal(_LIST_PATTERN)}, 1), ',')",
    )
    quote = literal("'")
    unquoted_expr = (
        f"replace(substring(item, 2, length(item) - 2), repeat({quote}, 2), {quote})"
    )
    value_expr = f"if(startswith(item, {quote}), {unquoted_expr}, CASE WHEN rtrim(item) != 'NULL' THEN rtrim(item) END)"
    cells = define(
        cells,
        items=f"transform(regexp_extract_all(body, {literal(_ITEM_PATTERN)}, 1), item -> {value_expr})",
    )
    well_formed_expr = f"body RLIKE {literal(_ITEM_SEQUENCE_PATTERN)} AND size(items) = size(attributes)"
    return cells.selectExpr(
        *ROW_KEY, "text", "attributes", "items", f"{well_formed_expr} AS well_formed"
    )


def explode_helper_items(cells: DataFrame) -> DataFrame:
    """Explode each well-formed cell into one row per item, with ``item_no``, ``attribute`` and ``value``."""
    return (
        cells.where("well_formed")
        .selectExpr(*ROW_KEY, "attributes", "posexplode(items) AS (position, value)")
        .selectExpr(
            *ROW_KEY,
            "position + 1 AS item_no",
            "attributes[position] AS attribute",
            "value",
        )
    )


def build_helper_rows(cells: DataFrame, catalog: Catalog) -> DataFrame:
    """Build rows from the well-formed cells of tables with a primary key, keeping the first row per system id.

    Columns: ``submission_id, table_name, system_id, row_no, row_json, pk_name``.
    """

    def first_item_expr(attribute: str) -> str:
        return f"get(items, int(array_position(attributes, {attribute})) - 1)"

    entries_expr = f"transform(array_distinct(attributes), name -> struct(name, {first_item_expr('name')}))"
    parsed_rows = define(
        cells.where(f"well_formed AND {catalog.pk_name()} IS NOT NULL"),
        system_id=as_id(first_item_expr(literal(SYSTEM_ID))),
        row_json=f"to_json(map_from_entries({entries_expr}))",
    )
    deduplicated = aggregate(
        parsed_rows.where("system_id IS NOT NULL"),
        [*TABLE_KEY, "system_id"],
        winner="min(struct(row_no, row_json))",
    )
    return deduplicated.selectExpr(
        *TABLE_KEY, "system_id", "winner.*", f"{catalog.pk_name()} AS pk_name"
    )
