"""Typed entity tables, stored as partitions of one dataset so that a single write can populate them all.

All files in a write share a schema, so each table's columns are nested in a struct named after the table. The struct
is null in the other tables' files, where its Parquet storage overhead is negligible.
"""

from __future__ import annotations

import posixpath
from collections.abc import Container, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tablegate.functions.sql import typed_literal, quote_identifier, literal
from tablegate.operators.entities import REJECTED
from tablegate.paths import folder_name, visible_names
from tablegate.store.batch import Batch
from tablegate.store.index import partition_exprs
from tablegate.store.tables import SubmissionTable

_KEY_COLUMNS = ["submission_id", "local_db_id"]


class EntityTable(SubmissionTable):
    """A single entity table. Its ``schema`` lists the columns after ``submission_id`` and ``local_db_id``."""

    @property
    def table_name(self) -> str:
        return unquote(unquote(self.path.rpartition("/table=")[2]))

    @property
    def _stored_schema(self) -> str:
        return f"submission_id bigint, local_db_id bigint, {_row_column(self.table_name)} struct<{self.schema}>"

    def _present(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.selectExpr(*_KEY_COLUMNS, f"{_row_column(self.table_name)}.*")

    def _worth_keeping(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.selectExpr(
            *_KEY_COLUMNS, _row_column(self.table_name), "shard", "ids"
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        raise TypeError("Entity rows are written through EntityTables.")


class EntityTables(SubmissionTable):
    """The partitioned dataset that contains all entity tables."""

    _depth = 4

    def table(self, table_name: str, schema: str) -> EntityTable:
        """Return the named entity table with the given read schema."""
        # Spark escapes percent signs in partition values a second time.
        return self._table_at(
            f"table={folder_name(table_name).replace('%', '%25')}", schema
        )

    def written_tables(self) -> list[EntityTable]:
        """Return every table that has been written to, with only the columns common to all entity tables."""
        return [
            self._table_at(name, f"{REJECTED} array<string>")
            for name in visible_names(self.spark, self.path)
        ]

    def delete_typed(self, batch: Batch, table_names: Container[str]) -> None:
        """Delete a batch's rows from the given tables in a single job."""
        segments = [
            segment._replace(
                folder=f"{posixpath.basename(table.path)}/{segment.folder}"
            )
            for table in self.written_tables()
            if table.table_name in table_names
            for segment in table.index(batch)
        ]
        self._delete_from(segments, batch)

    def append_typed(
        self,
        batch: Batch,
        records_df: DataFrame,
        column_exprs: Mapping[str, Mapping[str, str]],
    ) -> None:
        """Append clustered ``submission_id, table_name, system_id`` rows to their tables in a single job.

        ``column_exprs`` maps each table referenced by the rows to the SQL expression for each of its columns.
        """

        def build_struct_expr(table_name: str) -> str:
            fields = ", ".join(
                f"{literal(name)}, {sql}"
                for name, sql in column_exprs[table_name].items()
            )
            return f"if(table_name = {literal(table_name)}, named_struct({fields}), NULL) AS {_row_column(table_name)}"

        folder_map = typed_literal(
            {name: folder_name(name) for name in column_exprs}, "map<string, string>"
        )
        partition_columns = partition_exprs(
            batch.extent, self._begin_write(batch.extent)
        )
        typed_df = records_df.selectExpr(
            "submission_id",
            "system_id AS local_db_id",
            *map(build_struct_expr, column_exprs),
            f"{folder_map}[table_name] AS `table`",
            *(f"{sql} AS {name}" for name, sql in partition_columns.items()),
        )
        self._write(typed_df, self.path, "table", "shard", "ids")

    def _table_at(self, folder: str, schema: str) -> EntityTable:
        return EntityTable(
            self.spark, f"{self.path}/{folder}", schema, file_rows=self.file_rows
        )


def _row_column(table_name: str) -> str:
    return quote_identifier(f"{table_name}_row")
