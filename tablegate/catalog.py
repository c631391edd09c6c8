"""The schema catalog: the tables, columns and foreign key relationships of the target database."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, fields
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.functions.names import matches_any
from tablegate.functions.sql import typed_literal, is_in
from tablegate.functions.values import spark_type_of
from tablegate.operators.frames import collect_bounded, union_allow_missing

# Columns that are neither validated nor exported: audit columns, generated UUIDs and spreadsheet helper columns.
IGNORED_COLUMNS = ("date_updated", "*_uuid", "(*")

MAX_CATALOG_ROWS = 100_000


@dataclass(frozen=True)
class ColumnSpec:
    """A column of a target table. ``class_name`` is its wire type, or the parent's class for a foreign key."""

    column_name: str
    xml_column_name: str
    ordinal_position: int
    data_type: str
    spark_type: str
    numeric_precision: int | None
    numeric_scale: int | None
    character_maximum_length: int | None
    is_nullable: bool
    is_pk: bool
    is_fk: bool
    fk_table_name: str | None
    fk_column_name: str | None
    class_name: str


@dataclass(frozen=True)
class TableSpec:
    """A target table. Lookup tables hold shared reference data; ``pk_name`` is None if there is no primary key."""

    table_name: str
    pk_name: str | None
    java_class: str
    excel_sheet: str
    is_lookup: bool
    columns: tuple[ColumnSpec, ...] = ()

    @property
    def foreign_keys(self) -> list[ColumnSpec]:
        return [column for column in self.columns if column.is_fk]

    def foreign_key_names(self) -> list[str]:
        return [column.column_name for column in self.foreign_keys]


_SQL_TYPES = {"str": "string", "int": "int", "bool": "boolean"}
_COLUMN_FIELD_TYPES = {
    field.name: _SQL_TYPES[field.type.removesuffix(" | None")]
    for field in fields(ColumnSpec)
}
_TABLE_FIELD_NAMES = [
    field.name for field in fields(TableSpec) if field.name != "columns"
]


@dataclass(frozen=True)
class Catalog:
    """The target schema.

    Its size depends on the database design, not on data volume, so it is collected once and embedded in query plans
    as literals. The generated SQL expressions read the ``table_name`` (and ``column_name``) of the current row.
    """

    tables: tuple[TableSpec, ...]
    ignore: tuple[str, ...] = IGNORED_COLUMNS

    @classmethod
    def load(
        cls,
        tables: DataFrame,
        columns: DataFrame | None = None,
        ignore: Iterable[str] = IGNORED_COLUMNS,
    ) -> Catalog:
        """Load the catalog from table and column metadata. Jobs that only need table names can omit ``columns``."""
        metadata_dfs = [tables.select(F.struct(*_TABLE_FIELD_NAMES).alias("table"))]
        if columns is not None:
            metadata_dfs.append(
                _with_spark_type(columns).select(
                    F.struct("table_name", *_COLUMN_FIELD_TYPES).alias("column")
                )
            )
        rows = collect_bounded(
            union_allow_missing(metadata_dfs).coalesce(1),
            MAX_CATALOG_ROWS,
            "catalog tables and columns",
        )
        by_table = defaultdict(list)
        for table_name, *field_values in (
            row.column for row in rows if row.table is None
        ):
            by_table[table_name].append(ColumnSpec(*field_values))
        specs = [
            TableSpec(
                *table,
                tuple(
                    sorted(
                        by_table[table.table_name],
                        key=lambda column: column.ordinal_position,
                    )
                ),
            )
            for table in (row.table for row in rows if row.table is not None)
        ]
        return cls(
            tuple(sorted(specs, key=lambda table: table.table_name)), tuple(ignore)
        )

    @property
    def lookup_names(self) -> list[str]:
        """The names of the lookup tables."""
        return [table.table_name for table in self.tables if table.is_lookup]

    @property
    def parent_names(self) -> list[str]:
        """The names of the tables referenced by a foreign key."""
        parents = {
            fk.fk_table_name for table in self.tables for fk in table.foreign_keys
        }
        return [
            table.table_name for table in self.tables if table.table_name in parents
        ]

    def find(self, name: str) -> TableSpec:
        """Look up a table by name, class name or sheet alias."""
        for attribute in ("table_name", "java_class", "excel_sheet"):
            for table in self.tables:
                if getattr(table, attribute) == name:
                    return table
        raise KeyError(f"The catalog has no table {name!r}.")

    def select(self, names: Iterable[str] | None) -> list[TableSpec]:
        """Return the named tables, or all tables if ``names`` is None. Raise ``KeyError`` for an unknown name."""
        return list(
            self.tables if names is None else dict.fromkeys(map(self.find, names))
        )

    def require(self, names: Iterable[str]) -> None:
        """Fail fast on an unknown table name, before a job does any work."""
        self.select(names)

    def referencing(self, table_name: str) -> list[TableSpec]:
        """Return the tables that have a foreign key to ``table_name``."""
        return [
            table
            for table in self.tables
            if any(fk.fk_table_name == table_name for fk in table.foreign_keys)
        ]

    def ignores(self, column: ColumnSpec) -> bool:
        """Return whether the column matches an ignore pattern."""
        return any(fnmatchcase(column.column_name, pattern) for pattern in self.ignore)

    def active_columns(self, table: TableSpec) -> list[ColumnSpec]:
        """Return the table's columns that are not ignored."""
        return [column for column in table.columns if not self.ignores(column)]

    def data_columns(self, table: TableSpec) -> list[str]:
        """Return the names of the table's active columns, excluding primary and foreign keys."""
        non_key_columns = (
            column
            for column in self.active_columns(table)
            if not (column.is_pk or column.is_fk)
        )
        return [column.column_name for column in non_key_columns]

    def per_table(
        self,
        get_value: Callable[[TableSpec], object],
        data_type: str,
        table: str = "table_name",
    ) -> str:
        """Return SQL that looks up the result of ``get_value`` for the table named by the ``table`` expression."""
        values_by_table = {spec.table_name: get_value(spec) for spec in self.tables}
        return f"{typed_literal(values_by_table, f'map<string, {data_type}>')}[{table}]"

    def pk_name(self, table: str = "table_name") -> str:
        """Return SQL for the name of the table's primary key column."""
        return self.per_table(lambda spec: spec.pk_name, "string", table)

    def class_name(self, table: str = "table_name") -> str:
        """Return SQL for the table's class name, which identifies it in XML and in staging."""
        return self.per_table(lambda spec: spec.java_class, "string", table)

    def table_of_class(self) -> str:
        """Return SQL that maps ``class_name`` to its table name, or to null if the class is not in the catalog."""
        table_by_class = {spec.java_class: spec.table_name for spec in self.tables}
        return f"{typed_literal(table_by_class, 'map<string, string>')}[class_name]"

    def table_no(self, table: str = "table_name") -> str:
        """Return SQL for the table's 1-based rank by name."""
        ranks = {
            spec.table_name: rank for rank, spec in enumerate(self.tables, start=1)
        }
        return self.per_table(lambda spec: ranks[spec.table_name], "int", table)

    def is_lookup(self, table: str = "table_name") -> str:
        """Return a SQL predicate that is true for lookup tables."""
        return is_in(table, self.lookup_names)

    def column_names(
        self, predicate: Callable[[ColumnSpec], bool] = lambda column: True
    ) -> str:
        """Return SQL for an array of the names of the table's catalog columns that satisfy ``predicate``."""
        return self.per_table(
            lambda spec: [c.column_name for c in spec.columns if predicate(c)],
            "array<string>",
        )

    def is_named_like(self, predicate: Callable[[ColumnSpec], bool]) -> str:
        """Return SQL that is true if any table has a column named ``column_name`` that satisfies ``predicate``.

        This is a cheap prefilter that can be pushed down to a scan.
        """
        names = {
            column.column_name
            for spec in self.tables
            for column in spec.columns
            if predicate(column)
        }
        return is_in("column_name", sorted(names))

    def active_column_names(self) -> str:
        """Return SQL for an array of the names of the table's catalog columns that are not ignored."""
        return self.per_table(
            lambda spec: [c.column_name for c in self.active_columns(spec)],
            "array<string>",
        )

    def column_facts(self, *field_names: str) -> str:
        """Return SQL for a struct of the given :class:`ColumnSpec` fields; null if the column is not in the catalog."""
        struct_fields = ", ".join(
            f"{name}: {_COLUMN_FIELD_TYPES[name]}" for name in field_names
        )
        column_metadata = self.per_table(
            lambda spec: [
                {name: getattr(column, name) for name in field_names}
                for column in spec.columns
            ],
            f"array<struct<{struct_fields}>>",
        )
        return f"get({column_metadata}, int(array_position({self.column_names()}, column_name)) - 1)"

    def foreign_keys(self) -> str:
        """Return SQL for the table's foreign keys, as an array of ``(column_name, parent_table, parent_column)``."""
        return self.per_table(
            lambda spec: [
                {
                    "column_name": fk.column_name,
                    "parent_table": fk.fk_table_name,
                    "parent_column": fk.fk_column_name,
                }
                for fk in spec.foreign_keys
            ],
            "array<struct<column_name: string, parent_table: string, parent_column: string>>",
        )


def describe_columns(
    tables: DataFrame, columns: DataFrame, ignore: Sequence[str] = IGNORED_COLUMNS
) -> DataFrame:
    """Return one row per non-ignored catalog column, with its table metadata, position and Spark type."""
    return (
        _with_spark_type(columns)
        .where(f"NOT {matches_any('column_name', ignore)}")
        .join(tables.select(_TABLE_FIELD_NAMES), "table_name")
        .withColumn(
            "column_no",
            F.expr(
                "row_number() OVER (PARTITION BY table_name ORDER BY ordinal_position)"
            ),
        )
    )


def _with_spark_type(columns: DataFrame) -> DataFrame:
    return columns.withColumn(
        "spark_type",
        F.expr(spark_type_of("data_type", "numeric_precision", "numeric_scale")),
    )
