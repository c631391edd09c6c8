"""Readers for the input tables, each stored at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablegate.bundle import Bundle
from tablegate.catalog import Catalog
from tablegate.runtime import scratch_folder
from tablegate.sources.documents import documents_from_table
from tablegate.sources.schemas import SCHEMAS
from tablegate.store import Store, Target


@dataclass(frozen=True)
class Inputs:
    """Reads the tables defined in :data:`tablegate.sources.schemas.SCHEMAS` from one folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def catalog(self, columns: bool = True) -> Catalog:
        """Load the catalog. Pass ``columns=False`` if a query needs only table metadata."""
        return Catalog.load(
            self.table("catalog_tables"),
            self.table("catalog_columns") if columns else None,
        )

    def bundle(
        self, columns: bool = True, table_names: Iterable[str] | None = None
    ) -> Bundle:
        """Build a bundle from the raw submitted sheets."""
        return Bundle.from_cells(
            self.table("sheet_cells"), self.catalog(columns), table_names
        )

    def lookup_bundle(self) -> Bundle:
        """Build a bundle containing only the submitted lookup tables."""
        catalog = self.catalog(columns=False)
        return Bundle.from_cells(
            self.table("sheet_cells"), catalog, catalog.lookup_names
        )

    def documents(self) -> DataFrame:
        return documents_from_table(self.table("exchange_documents"))

    def target_rows(self) -> DataFrame:
        """Return ``table_name, public_id`` for every row in the target database."""
        columns = ["table_name", "public_id"]
        return (
            self.table("public_rows")
            .select(columns)
            .union(self.table("public_lookups").select(columns))
        )


def scratch_store(spark: SparkSession) -> Store:
    """Create an empty, session-scoped store."""
    return Store(spark, scratch_folder(spark))


def scratch_target(inputs: Inputs, catalog: Catalog) -> Target:
    """Create a session-scoped copy of the target's rows, with one table per entity."""
    target = Target(inputs.spark, scratch_folder(inputs.spark), catalog)
    target.adopt(
        inputs.table("public_rows").unionByName(
            inputs.table("public_lookups"), allowMissingColumns=True
        )
    )
    return target


def scratch_output(spark: SparkSession) -> str:
    """Return a session-scoped output path that does not exist yet."""
    return f"{scratch_folder(spark)}/output"
