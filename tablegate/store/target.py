"""The target database, stored as a directory with one Parquet table per entity."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablegate.catalog import Catalog, TableSpec
from tablegate.functions.sql import quote_identifier, literal
from tablegate.operators.frames import empty_frame, union_all
from tablegate.paths import folder_name
from tablegate.runtime import run_concurrently
from tablegate.store.batch import Batch
from tablegate.store.tables import SubmissionTable


@dataclass(frozen=True)
class Target:
    """The append-only tables of a catalog, each stored at ``<path>/<table name>``.

    Rows loaded from a submission also carry their ``submission_id`` and ``local_db_id``.
    """

    spark: SparkSession
    path: str
    catalog: Catalog

    def table(self, spec: TableSpec) -> SubmissionTable:
        """Return the table for ``spec``, with catalog types for data columns and ``bigint`` for keys."""
        column_types = {"submission_id": "bigint", "local_db_id": "bigint"}
        column_types |= {
            column.column_name: "bigint" if column.is_fk else column.spark_type
            for column in spec.columns
        }
        if spec.pk_name is not None:
            column_types[spec.pk_name] = "bigint"
        schema = ", ".join(
            f"{quote_identifier(name)} {data_type}"
            for name, data_type in column_types.items()
        )
        # New ids increase with dependency level, so each row sorts after the rows it references in the same table.
        sort_cols = [] if spec.pk_name is None else [quote_identifier(spec.pk_name)]
        return SubmissionTable(
            self.spark, f"{self.path}/{folder_name(spec.table_name)}", schema, sort_cols
        )

    def keys(self) -> DataFrame:
        """Return ``table_name, public_id`` for all rows, read from each table's primary key column."""
        key_dfs = [
            self.table(spec)
            .read()
            .selectExpr(literal(spec.table_name), quote_identifier(spec.pk_name))
            for spec in self.catalog.tables
            if spec.pk_name is not None
        ]
        return union_all(
            df.toDF("table_name", "public_id")
            for df in [empty_frame(self.spark, "a string, b bigint"), *key_dfs]
        )

    def adopt(self, df: DataFrame) -> None:
        """Append rows of ``table_name``, ``public_id`` and any other catalog columns to the matching keyed tables."""

        def append_to_table(spec: TableSpec) -> None:
            table_df = df.where(f"table_name = {literal(spec.table_name)}")
            self.table(spec).append(
                table_df.withColumn(spec.pk_name, table_df.public_id),
                Batch.none(self.spark),
                clustered=True,
            )

        run_concurrently(
            self.spark,
            [
                partial(append_to_table, spec)
                for spec in self.catalog.tables
                if spec.pk_name is not None
            ],
        )
