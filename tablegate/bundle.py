"""Long-format representation of the tables of any number of submissions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tablegate.catalog import Catalog, TableSpec
from tablegate.functions.sql import typed_literal, is_in
from tablegate.functions.values import as_id
from tablegate.operators.frames import aggregate, define, union_all
from tablegate.runtime import run_concurrently, materialize, materialize_together

SYSTEM_ID = "system_id"

TABLE_KEY = ["submission_id", "table_name"]
COLUMN_KEY = [*TABLE_KEY, "column_name"]
ROW_KEY = [*TABLE_KEY, "row_no"]
VALUE_KEY = [*ROW_KEY, "column_name"]

# Each column group is written to separate files, so that Parquet statistics let a scan for keys or lookups skip most
# of the data. One pass per group needs no buffering, whereas a sort would hold all of a task's cells in memory.
_COLUMN_GROUP_PREDICATES = (
    "is_key",
    "is_fk AND is_key IS NOT TRUE",
    "in_lookup AND is_fk IS NOT TRUE AND is_key IS NOT TRUE",
    "in_lookup IS NOT TRUE AND is_fk IS NOT TRUE AND is_key IS NOT TRUE",
)
# The ids are parsed here rather than taken from ``id``, so that only these two columns are parsed.
ROW_ID_EXPRESSIONS = {
    "system_id": f"CASE WHEN column_name = '{SYSTEM_ID}' THEN {as_id('text')} END",
    "public_id": f"CASE WHEN is_key THEN {as_id('text')} END",
}


def select_catalog_cells(
    sheet_cells: DataFrame, catalog: Catalog, table_names: Iterable[str] | None = None
) -> DataFrame:
    """Filter cells to the sheets listed in the catalog, and add the ``table_name`` that each sheet maps to."""
    tables = catalog.select(table_names)
    aliases = {
        table.excel_sheet: table.table_name
        for table in tables
        if table.excel_sheet != table.table_name
    }
    cells = sheet_cells.where(
        is_in("sheet_name", [table.excel_sheet for table in tables])
    )
    return define(
        cells,
        table_name=f"coalesce({typed_literal(aliases, 'map<string, string>')}[sheet_name], sheet_name)",
    )


def aggregate_by_row(
    values: DataFrame,
    catalog: Catalog,
    scalars: Mapping[str, str] | None = None,
    **arrays: tuple[str, Callable[[TableSpec], list[str]]],
) -> DataFrame:
    """Aggregate values to one row per ``ROW_KEY``, taking the maximum of each SQL expression in ``scalars``.

    Each keyword argument pairs a SQL expression over a value with a function that returns column names, and produces
    an array with one element per column. Numeric values use map-side partial aggregation. Spark needs sort-based
    aggregation for strings, so they are repartitioned first: the size of a shuffle partition can be controlled,
    unlike that of a compressed file's input split.
    """
    projections = dict(scalars or {})
    aggregations = {name: f"max({name})" for name in projections}
    for name, (value_expr, get_columns) in arrays.items():
        width = max([1, *(len(get_columns(table)) for table in catalog.tables)])
        position = f"int(array_position({catalog.per_table(get_columns, 'array<string>')}, column_name))"
        projections |= {
            f"{name}_slot": position,
            name: f"if({position} > 0, {value_expr}, NULL)",
        }
        elements = (
            f"max(CASE WHEN {name}_slot = {index} THEN {name} END)"
            for index in range(1, width + 1)
        )
        aggregations[name] = f"array({', '.join(elements)})"
    projected = define(values, **projections).select(*ROW_KEY, *projections)
    has_strings = any(
        data_type == "string"
        for name, data_type in projected.dtypes
        if name in projections
    )
    return aggregate(
        projected.repartition(*ROW_KEY) if has_strings else projected,
        ROW_KEY,
        **aggregations,
    )


@dataclass(frozen=True)
class Bundle:
    """The tables of many submissions, held in three flat DataFrames whose schemas do not depend on the catalog.

    Every submission has its own set of tables and columns. This layout lets a job process all of them in one query
    plan, and no table or submission has to fit in a single task.

    Attributes:
        tables: ``submission_id, table_name, columns``. Includes empty tables and all-null columns.
        rows: ``submission_id, table_name, row_no, system_id, public_id``, plus ``has_system_id`` and ``has_key``,
            which are true if the column is non-null, even if it is not a valid id. An identity row, which repair
            adds as a placeholder for a target row, has no ``row_no`` and no entries in ``values``.
        values: the non-null values, as ``submission_id, table_name, row_no, column_name, text, kind``, with the
            ``id`` parsed from the text, if any, and the flags ``in_lookup``, ``is_fk`` and ``is_key``.
        has_identities: whether ``rows`` may contain identity rows.
    """

    catalog: Catalog
    tables: DataFrame
    rows: DataFrame
    values: DataFrame
    has_identities: bool = False

    @classmethod
    def from_cells(
        cls,
        sheet_cells: DataFrame,
        catalog: Catalog,
        table_names: Iterable[str] | None = None,
    ) -> Bundle:
        """Build a bundle from ``submission_id, sheet_name, row_no, col_no, column_header, cell_type, cell_text``.

        Row 1 is the header row. Sheets that are not in the catalog, or not in ``table_names``, are skipped.
        """
        cells = select_catalog_cells(sheet_cells, catalog, table_names).selectExpr(
            *ROW_KEY,
            "col_no",
            "column_header AS column_name",
            "cell_text AS text",
            "cell_type AS kind",
        )
        headers = aggregate(cells, COLUMN_KEY, col_no="min(col_no)")
        # The collected list is bounded by the sheet's column count, regardless of its row count.
        ordered_columns = (
            "sort_array(collect_list(struct(col_no, column_name))).column_name"
        )
        tables = aggregate(headers, TABLE_KEY, columns=ordered_columns)
        data_cells = _with_column_metadata(cells.where("row_no > 1"), catalog)
        return cls(
            catalog, tables, _rows(data_cells), data_cells.where("text IS NOT NULL")
        )

    def with_values(self, values: DataFrame) -> Bundle:
        """Replace the values with a DataFrame of ``submission_id, table_name, row_no, column_name, text, kind``.

        Custom repair rules use this to edit data. Null texts are dropped and the row ids are recomputed.
        """
        values = _with_column_metadata(values.where("text IS NOT NULL"), self.catalog)
        numbered = (
            self.rows.select(ROW_KEY)
            .unionByName(values, allowMissingColumns=True)
            .where("row_no IS NOT NULL")
        )
        return replace(
            self,
            rows=_rows(numbered).unionByName(self.rows.where("row_no IS NULL")),
            values=values,
        )

    def with_added_values(self, new_values: DataFrame) -> Bundle:
        """Append values for empty cells. Unlike with :meth:`with_values`, updating :attr:`rows` is up to the caller."""
        return replace(
            self,
            values=self.values.unionByName(
                _with_column_metadata(new_values, self.catalog)
            ),
        )

    def with_identities(self, identities: DataFrame) -> Bundle:
        """Add an identity row per ``submission_id, table_name, id``, using ``id`` as both system id and public id."""
        rows = identities.selectExpr(
            *TABLE_KEY,
            "id AS system_id",
            "id AS public_id",
            "true AS has_system_id",
            "true AS has_key",
        )
        return replace(
            self,
            rows=self.rows.unionByName(rows, allowMissingColumns=True),
            has_identities=True,
        )

    def all_values(self) -> DataFrame:
        """Return :attr:`values` plus the system id and public id values of each identity row."""
        if not self.has_identities:
            return self.values
        identity_values = self.rows.where("row_no IS NULL").selectExpr(
            *ROW_KEY,
            f"explode({self.id_columns()}) AS column_name",
            "string(system_id) AS text",
            "'number' AS kind",
        )
        return self.with_added_values(identity_values).values

    def with_columns(self, columns_expr: str) -> Bundle:
        """Replace each table's ``columns`` array with a SQL expression over ``columns`` and ``table_name``."""
        return replace(self, tables=define(self.tables, columns=columns_expr))

    def id_columns(self) -> str:
        """Return SQL for an array of the table's system id and primary key column names."""
        return f"array_distinct(array('{SYSTEM_ID}', coalesce({self.catalog.pk_name()}, '{SYSTEM_ID}')))"

    def map_frames(self, transform: Callable[[DataFrame], DataFrame]) -> Bundle:
        """Apply the same transformation, such as a filter by submission, to all three DataFrames."""
        return replace(
            self,
            tables=transform(self.tables),
            rows=transform(self.rows),
            values=transform(self.values),
        )

    def stored(self) -> Bundle:
        """Materialize the bundle to avoid recomputation in jobs that read the values several times."""
        writes = [
            lambda: materialize_together(self.tables, self.rows),
            lambda: materialize(
                union_all(map(self.values.where, _COLUMN_GROUP_PREDICATES))
            ),
        ]
        (tables, rows), values = run_concurrently(self.values.sparkSession, writes)
        return replace(self, tables=tables, rows=rows, values=values)


def _with_column_metadata(cells: DataFrame, catalog: Catalog) -> DataFrame:
    # Checking the column name first rules out most cells with one hash lookup, and allows predicate pushdown.
    pk_names = sorted({table.pk_name for table in catalog.tables} - {None})
    is_foreign_key = f"array_contains({catalog.column_names(lambda column: column.is_fk)}, column_name)"
    return cells.selectExpr(
        *VALUE_KEY,
        "text",
        "kind",
        f"{as_id('text')} AS id",
        f"{catalog.is_lookup()} AS in_lookup",
        f"{catalog.is_named_like(lambda column: column.is_fk)} AND {is_foreign_key} AS is_fk",
        f"{is_in('column_name', pk_names)} AND column_name <=> {catalog.pk_name()} AS is_key",
    )


def _rows(cells: DataFrame) -> DataFrame:
    return aggregate(
        cells,
        ROW_KEY,
        **{name: f"max({sql})" for name, sql in ROW_ID_EXPRESSIONS.items()},
        has_system_id=f"bool_or(column_name = '{SYSTEM_ID}' AND text IS NOT NULL)",
        has_key="bool_or(is_key AND text IS NOT NULL)",
    )
