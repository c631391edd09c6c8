"""Table definitions and schemas for a store."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.catalog import Catalog, TableSpec
from tablegate.functions.sql import quote_identifier
from tablegate.operators.entities import REJECTED, EntityLayout
from tablegate.operators.frames import empty_frame, union_all
from tablegate.operators.staging import Staging
from tablegate.paths import folder_name, read_metadata, visible_names, write_metadata
from tablegate.store.batch import Batch
from tablegate.store.entities import EntityTable, EntityTables
from tablegate.store.ledgers import Ledger
from tablegate.store.tables import ROWS_PER_FILE, SubmissionTable

_ORIGIN_DDL = "submission_id bigint, document_id bigint, part int, table_no int, table_id bigint, class_name string"
_RECORD_DDL = "record_no bigint, system_id bigint, public_id bigint"
_FIELD_DDL = "field_no int, column_name string, column_type string"
_STAGING_SCHEMAS = {
    "tables": f"{_ORIGIN_DDL}, table_name string, record_count bigint, n_found bigint",
    "columns": f"""{_ORIGIN_DDL}, {_FIELD_DDL},
        table_name string, column_name_underscored string, fk_flag boolean, fk_table string""",
    "records": f"{_ORIGIN_DDL}, {_RECORD_DDL}, is_new boolean",
    "values": f"{_ORIGIN_DDL}, {_RECORD_DDL}, {_FIELD_DDL}, fk_system_id bigint, fk_public_id bigint, column_value string",
}
_DOCUMENT_DDL = """submission_id bigint, document_id bigint, part int, delivery_id bigint, sent_at timestamp_ntz,
    n_parts int, file_name string, encoding string, block int, n_blocks int, content binary"""
_ALLOCATION_TYPE = "struct<table_name: string, public_id: bigint>"


class Store:
    """A directory of Parquet tables that holds all submission data.

    Files are capped at ``file_rows`` rows, which limits write amplification when a submission changes. State tables,
    such as the headers, are append-only ledgers whose current rows are merged on read.

    Attributes:
        upload_ids: submission ids allocated to uploads that arrived without one.
        loose_parts: parts of split documents that arrived without any id, keyed by a hash of their name.
        matched_parts: the set that each of those parts was assigned to.
        headers: one row per registered submission, with its state.
        events: the deduplicated log events that headers were aggregated from.
        activity: the state and event count of each submission with log events.
        cleared_names: names of submissions whose header was cleared, so that each name still resolves consistently.
        findings: validation results.
        offenders: the distinct values that caused the findings, with their first occurrence.
        repairs: the number of changes made by each repair rule, for runs with repair logging enabled.
        verdicts: the status of each validated submission: ``passed``, ``failed`` or ``unreadable``.
        ignored_sheets: workbook sheets that are not in the catalog.
        quarantine: unreadable files and documents, with their content.
        parts: the valid parts of split documents, whether or not their set is complete.
        missing_parts: the ranges of part numbers still missing from incomplete sets.
        archive: the latest raw document of each submission.
        deliveries: every distinct document submitted for archiving.
        staging: the four staging tables, by name.
        versions: the source document of each submission's staged rows, and whether staging is complete.
        digests: a digest of the public ids per class, for each staged submission that has been compared.
        entity_tables: the typed rows, one table per catalog table.
        refused_columns: staged fields stored in their entity table's overflow map instead of a column.
        violations: entity cells that would violate a target constraint.
        constraint_verdicts: the constraint check status of each checked submission: ``passed`` or ``failed``.
        promoted_rows: the new public id, load wave and new parents of each entity row promoted to the target.
        promotions: the outcome for each submission, ``promoted`` or ``held_back``, and the reason.
        promoted_versions: each promoted submission's header entry at the time of promotion.
        allocations: the public ids allocated to new lookup rows.
        malformed_cells: helper cells that could not be parsed.
    """

    def __init__(
        self, spark: SparkSession, path: str, file_rows: int = ROWS_PER_FILE
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.file_rows = file_rows
        self.upload_ids = self._table(
            "upload_ids", "submission_id bigint, upload_kind string, upload_id bigint"
        )
        self.loose_parts = self._table("loose_parts", _DOCUMENT_DDL, bulky=True)
        self.matched_parts = self._table(
            "matched_parts",
            "submission_id bigint, document_id bigint, n_parts int, part int, delivery_id bigint, set_id bigint",
        )
        self.headers = self._ledger(
            "headers",
            """submission_id bigint, submission_name string, source_name string, data_types string,
            upload_user_id bigint, upload_date timestamp_ntz, state_id int, status_text string,
            claim_user_id bigint, claim_date_time timestamp_ntz""",
        )
        self.events = self._table(
            "events",
            """submission_id bigint, event_id bigint, event_type string, happened_at timestamp_ntz, user_id bigint,
            submission_name string, source_name string, data_types string, previous_id bigint""",
        )
        self.activity = self._ledger(
            "activity",
            """submission_id bigint, submission_name string, registered_at timestamp_ntz, state_id int,
            n_events bigint, last_event_at timestamp_ntz""",
        )
        self.cleared_names = self._table(
            "cleared_names", "submission_id bigint, submission_name string"
        )
        self.findings = self._table(
            "findings",
            """submission_id bigint, table_name string, column_name string, code string, severity string,
            message string, passed boolean""",
            order=("severity", "table_name", "column_name", "code"),
        )
        self.offenders = self._table(
            "offenders",
            """submission_id bigint, table_name string, column_name string, code string, offender string,
            severity string, n_rows bigint, first_row_no bigint""",
            order=("table_name", "column_name", "code", "first_row_no"),
        )
        self.repairs = self._table(
            "repairs",
            "submission_id bigint, table_name string, rule string, n_changed bigint",
        )
        self.verdicts = self._table(
            "verdicts",
            """submission_id bigint, file_name string, verdict string,
            n_errors bigint, n_warnings bigint, n_infos bigint, sent_at timestamp_ntz""",
        )
        self.ignored_sheets = self._table(
            "ignored_sheets",
            "submission_id bigint, file_name string, sheet_name string",
        )
        self.quarantine = self._table(
            "quarantine",
            """submission_id bigint, document_id bigint, part int, file_name string, status string, error string,
            block int, content binary, fingerprint bigint""",
            bulky=True,
        )
        self.parts = self._table("parts", _DOCUMENT_DDL, bulky=True)
        self.missing_parts = self._table(
            "missing_parts",
            "submission_id bigint, sent_at timestamp_ntz, n_parts int, from_part int, to_part int",
        )
        self.archive = self._table("archive", _DOCUMENT_DDL, bulky=True)
        self.deliveries = self._table(
            "deliveries", "submission_id bigint, document_id bigint"
        )
        self.staging = {
            name: self._table(f"staging/{name}", schema)
            for name, schema in _STAGING_SCHEMAS.items()
        }
        self.versions = self._ledger(
            "versions",
            """submission_id bigint, document_id bigint, sent_at timestamp_ntz, n_parts int, revision decimal(38),
            complete boolean""",
        )
        self.digests = self._table(
            "digests",
            "submission_id bigint, class_name string, digest decimal(38), n_classes bigint",
        )
        self.entity_tables = EntityTables(
            spark, f"{self.path}/entities", "submission_id bigint", (), file_rows
        )
        self.refused_columns = self._table(
            "refused_columns",
            "submission_id bigint, table_name string, column_name string",
        )
        self.violations = self._table(
            "violations",
            """submission_id bigint, table_name string, system_id bigint, column_name string, code string,
            offender string""",
            order=("table_name", "system_id", "column_name", "code"),
        )
        self.constraint_verdicts = self._ledger(
            "constraint_verdicts",
            "submission_id bigint, verdict string, n_violations bigint",
        )
        self.promoted_rows = self._table(
            "promoted_rows",
            """submission_id bigint, table_name string, system_id bigint, public_id bigint, wave int, digest bigint,
            parents map<string, struct<table_name: string, system_id: bigint, public_id: bigint>>""",
            order=("table_name",),
        )
        self.promotions = self._ledger(
            "promotions", "submission_id bigint, outcome string, reason string"
        )
        self.promoted_versions = self._ledger(
            "promoted_versions", "submission_id bigint, header_entry bigint"
        )
        self.allocations = self._table(
            "allocations",
            """submission_id bigint, table_name string, system_id bigint, row_no bigint, pk_name string,
            public_id bigint, row_json string, change_request string""",
        )
        self.malformed_cells = self._table(
            "malformed_cells",
            "submission_id bigint, table_name string, row_no bigint, text string",
        )

    def tables(self) -> list[SubmissionTable]:
        """Return every table that has been written to. Tables with catalog-defined schemas expose only their ids."""
        declared_tables = [
            table
            for table in vars(self).values()
            if type(table) in (SubmissionTable, Ledger)
        ]
        existing_tables = [
            table
            for table in (*declared_tables, *self.staging.values())
            if table.exists()
        ]
        return [
            *existing_tables,
            *self.entity_tables.written_tables(),
            *self._lookup_tables(),
        ]

    def conclusions(self) -> list[SubmissionTable]:
        """Return the tables derived from staged rows, which become stale when those rows change."""
        return [self.constraint_verdicts, self.violations, self.digests]

    def staged(self, batch: Batch | None = None) -> Staging:
        """Read the staging tables, optionally filtered to a batch."""
        return Staging(
            **{name: table.read(batch) for name, table in self.staging.items()}
        )

    def complete_versions(self, batch: Batch | None = None) -> DataFrame:
        """Return the versions of fully staged submissions, optionally filtered to a batch."""
        return self.versions.read(batch).where("complete").drop("complete")

    def set_aside(self, invalid_df: DataFrame, identity_columns: Sequence[str]) -> None:
        """Quarantine uploads, deduplicated by submission, content and ``identity_columns``."""
        key_columns = ["submission_id", "fingerprint"]
        hashed_df = invalid_df.withColumn(
            "fingerprint", F.xxhash64(*identity_columns, "content")
        )
        self.quarantine.insert_new(
            hashed_df.dropDuplicates(key_columns),
            key_columns,
            Batch.mentioned_in(invalid_df),
        )

    def replace_upload(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an upload table with ``df`` and return the written table."""
        path = f"{self.path}/uploads/{folder_name(name)}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def highest_submission_id(self) -> int:
        """Return the highest id used, or 0, from the high-water marks of the tables that together cover all ids."""
        tables = (
            self.upload_ids,
            self.headers,
            self.events,
            self.verdicts,
            self.quarantine,
        )
        return max(
            table.highest_id()
            for table in (
                *tables,
                self.parts,
                self.archive,
                self.deliveries,
                self.versions,
            )
        )

    def public_id_marks(self) -> dict[str, int]:
        """Return the high-water mark of the public ids this store has reserved for each target table."""
        return read_metadata(self.spark, f"{self.path}/public_ids.json")

    def save_public_id_marks(self, high_water_marks: Mapping[str, int]) -> None:
        """Overwrite the high-water marks returned by :meth:`public_id_marks`."""
        write_metadata(
            self.spark, f"{self.path}/public_ids.json", dict(high_water_marks)
        )

    def allocated_ids(self) -> DataFrame:
        """Return ``table_name, public_id`` for every id this store has allocated for the target."""
        lookups_df, entities_df = (
            table.read() for table in (self.allocations, self.promoted_rows)
        )
        return lookups_df.select("table_name", "public_id").union(
            entities_df.select("table_name", "public_id")
        )

    def entity_layouts(self, catalog: Catalog) -> list[EntityLayout]:
        """Return the layout of each catalog table in this store, including columns added by schema evolution."""
        added = read_metadata(self.spark, self._added_columns)
        layouts = []
        for table in catalog.tables:
            catalog_columns = {column.column_name for column in table.columns}
            extra_columns = tuple(
                name
                for name in added.get(table.table_name, ())
                if name not in catalog_columns
            )
            layouts.append(EntityLayout(table, extra_columns))
        return layouts

    def add_entity_columns(self, columns: Iterable[tuple[str, str]]) -> None:
        """Add entity columns given as ``(table_name, column_name)`` pairs. New columns are null for existing rows."""
        added = read_metadata(self.spark, self._added_columns)
        for table_name, column_name in columns:
            added.setdefault(table_name, []).append(column_name)
        write_metadata(
            self.spark,
            self._added_columns,
            {table: sorted(set(names)) for table, names in added.items()},
        )

    def entity_table(self, layout: EntityLayout) -> EntityTable:
        """Return the typed entity table for a layout."""
        return self.entity_tables.table(layout.table.table_name, layout.schema)

    def entities(self, catalog: Catalog, name: str) -> DataFrame:
        """Read the typed rows of a catalog table."""
        layout = self.entity_layouts(catalog)[catalog.tables.index(catalog.find(name))]
        return self.entity_table(layout).read()

    def entity_ids(self) -> DataFrame:
        """Return ``submission_id, local_db_id`` for every row across all entity tables."""
        id_dfs = (
            table.read().drop(REJECTED) for table in self.entity_tables.written_tables()
        )
        return union_all(
            [
                empty_frame(self.spark, "submission_id bigint, local_db_id bigint"),
                *id_dfs,
            ]
        )

    def lookup_table(self, table: TableSpec) -> SubmissionTable:
        """Return the table of rows that were inserted into a target table with allocated ids."""
        types = {
            "submission_id": "bigint",
            "allocation": _ALLOCATION_TYPE,
            table.pk_name: "bigint",
        }
        for column in table.columns:
            types.setdefault(column.column_name, column.spark_type)
        schema = ", ".join(
            f"{quote_identifier(name)} {data_type}" for name, data_type in types.items()
        )
        return self._table(f"lookups/{folder_name(table.table_name)}", schema)

    def inserted_ids(self, batch: Batch | None = None) -> DataFrame:
        """Return ``table_name, public_id`` for the rows in the lookup tables, optionally filtered to a batch."""
        inserted_dfs = (
            table.read(batch).select("allocation.*") for table in self._lookup_tables()
        )
        return union_all(
            [
                empty_frame(self.spark, "table_name string, public_id bigint"),
                *inserted_dfs,
            ]
        )

    @property
    def _added_columns(self) -> str:
        return f"{self.path}/added_columns.json"

    def _lookup_tables(self) -> list[SubmissionTable]:
        names = visible_names(self.spark, f"{self.path}/lookups")
        return [
            self._table(
                f"lookups/{name}",
                f"submission_id bigint, allocation {_ALLOCATION_TYPE}",
            )
            for name in names
        ]

    def _table(
        self, name: str, schema: str, order: tuple[str, ...] = (), bulky: bool = False
    ) -> SubmissionTable:
        return SubmissionTable(
            self.spark, f"{self.path}/{name}", schema, order, self.file_rows, bulky
        )

    def _ledger(self, name: str, schema: str) -> Ledger:
        return Ledger(self.spark, f"{self.path}/{name}", schema, (), self.file_rows)
