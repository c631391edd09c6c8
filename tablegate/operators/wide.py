"""Convert between wide DataFrames and bundles, for submissions sourced from Parquet, CSV or a database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tablegate.bundle import ROW_KEY, Bundle, aggregate_by_row
from tablegate.catalog import Catalog
from tablegate.functions.sql import quote_identifier, literal
from tablegate.functions.values import as_type
from tablegate.operators.frames import skew_join, no_broadcast, union_all
from tablegate.runtime import materialize

_CELL_COLUMNS = "col_no, column_header, cell_type, cell_text"


def tables_as_cells(
    tables: Mapping[str, DataFrame], catalog: Catalog, submission_id: int
) -> DataFrame:
    """Unpivot one submission's tables, keyed by name, class or alias, into the ``sheet_cells`` schema."""
    return union_all(
        _unpivot_to_cells(df, catalog.find(name).excel_sheet, submission_id)
        for name, df in tables.items()
    )


def typed_table(bundle: Bundle, name: str) -> DataFrame:
    """Return one table across all submissions as ``submission_id, row_no, system_id`` and its typed catalog columns.

    Missing or empty columns still get their catalog type. Values that cannot be cast become null.
    """
    table = bundle.catalog.find(name)
    table_filter = f"table_name = {literal(table.table_name)}"
    column_names = [column.column_name for column in table.columns]
    aggregated = aggregate_by_row(
        bundle.values.where(table_filter),
        bundle.catalog,
        texts=("text", lambda _: column_names),
    )
    texts = no_broadcast(aggregated.select(*ROW_KEY, "texts"))
    typed_exprs = []
    for index, column in enumerate(table.columns):
        text = (
            "string(public_id)"
            if column.column_name == table.pk_name
            else f"texts[{index}]"
        )
        typed_exprs.append(
            f"{as_type(text, column.spark_type)} AS {quote_identifier(column.column_name)}"
        )
    rows = skew_join(bundle.rows.where(table_filter), texts, ROW_KEY, "left")
    return rows.selectExpr("submission_id", "row_no", "system_id", *typed_exprs)


def _unpivot_to_cells(df: DataFrame, sheet_name: str, submission_id: int) -> DataFrame:
    def build_inline_expr(cells: list[tuple[str, str]]) -> str:
        numbered = enumerate(zip(df.columns, cells), start=1)
        structs = (
            f"struct({col_no}, {literal(name)}, '{cell_type}', {text} AS col4)"
            for col_no, (name, (cell_type, text)) in numbered
        )
        return f"inline(array({', '.join(structs)})) AS ({_CELL_COLUMNS})"

    sheet_exprs = (
        f"{submission_id}L AS submission_id",
        f"{literal(sheet_name)} AS sheet_name",
    )
    header_expr = build_inline_expr([("text", literal(name)) for name in df.columns])
    data_expr = build_inline_expr([_cell_type_and_text(field) for field in df.schema])
    # Row numbers depend on the DataFrame's partitioning, so materialize them before any downstream use.
    numbered = df.selectExpr(
        "struct(*) AS source", "monotonically_increasing_id() + 2 AS row_no"
    )
    header_cells = df.sparkSession.range(1).selectExpr(
        *sheet_exprs, "1L AS row_no", header_expr
    )
    return header_cells.union(
        materialize(numbered).selectExpr(*sheet_exprs, "row_no", data_expr)
    )


def _cell_type_and_text(field: StructField) -> tuple[str, str]:
    value = f"source.{quote_identifier(field.name)}"
    if isinstance(field.dataType, FloatType | DoubleType):
        # A plain cast would use scientific notation for very large and very small numbers.
        return (
            "number",
            f"format_number(nanvl(double(string({value})), NULL), '0.{'#' * 40}')",
        )
    if isinstance(field.dataType, NumericType):
        return "number", f"string({value})"
    if isinstance(field.dataType, TimestampType):
        value = f"convert_timezone('UTC', {value})"
    if isinstance(field.dataType, DateType | TimestampType | TimestampNTZType):
        return "date", f"date_format({value}, 'yyyy-MM-dd HH:mm:ss')"
    return (
        "boolean" if isinstance(field.dataType, BooleanType) else "text"
    ), f"string({value})"
