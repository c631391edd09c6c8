"""A five-table sample catalog and submission builders. All names and values are synthetic test data."""

from __future__ import annotations

import io
from datetime import datetime
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZipFile

from pyspark.sql import DataFrame, SparkSession

from tablegate import Bundle, Catalog, documents_from_table
from tablegate.operators.drift import WIRE_TYPES
from tests.helpers import create_df

Sheets = dict[str, list[list]]

TABLES = [
    ("regions", "region_id", "Regions", "regions", True),
    ("taxa", "taxon_id", "Taxa", "taxa_sheet", True),
    ("sites", "site_id", "Sites", "sites", False),
    ("field_finds", "find_id", "FieldFinds", "field_finds", False),
    ("change_log", None, "ChangeLog", "change_log", False),
]
# Per table: column, data type, whether it is required, and the parent table or the size limits.
COLUMNS = {
    "regions": [
        ("region_id", "integer", True, None),
        ("region_name", "text", True, None),
    ],
    "taxa": [
        ("taxon_id", "integer", True, None),
        ("species", "text", True, None),
        ("parent_taxon_id", "integer", False, "taxa"),
        ("is_extinct", "boolean", False, None),
    ],
    "sites": [
        ("site_id", "bigint", True, None),
        ("site_name", "character varying", True, (None, None, 12)),
        ("region_id", "integer", False, "regions"),
        ("latitude", "numeric", False, (4, 2, None)),
        ("date_updated", "timestamp with time zone", False, None),
    ],
    "field_finds": [
        ("find_id", "bigint", True, None),
        ("site_id", "bigint", True, "sites"),
        ("taxon_id", "integer", False, "taxa"),
        ("specimens", "smallint", False, None),
        ("found_on", "date", False, None),
    ],
    "change_log": [("note", "text", False, None)],
}

VALID_SHEETS: Sheets = {
    "sites": [
        ["system_id", "site_id", "site_name", "region_id", "latitude"],
        [1, None, "Bog & <fen>", 7, 63.125],
        [2, 500, "edit is lost", None, None],
    ],
    "field_finds": [
        ["system_id", "site_id", "taxon_id", "specimens"],
        [1, 1, 30, 4],
        [2, 2, None, 5],
        [3, 900, 30, None],
    ],
}
INVALID_SHEETS: Sheets = {
    "sites": [["system_id", "site_id", "site_name"], [1, None, None], [1, None, "Twin"]]
}


def catalog(spark: SparkSession) -> Catalog:
    return Catalog.load(*catalog_relations(spark))


def catalog_relations(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    class_names = {table[0]: table[2] for table in TABLES}
    primary_keys = {table[0]: table[1] for table in TABLES}
    rows = []
    for table, columns in COLUMNS.items():
        for position, (name, data_type, required, parent_or_limits) in enumerate(
            columns, start=1
        ):
            parent = parent_or_limits if isinstance(parent_or_limits, str) else None
            limits = (
                parent_or_limits
                if isinstance(parent_or_limits, tuple)
                else (None, None, None)
            )
            tag = name[0] + name.title().replace("_", "")[1:]
            flags = (not required, name == primary_keys[table], parent is not None)
            wire_type = class_names[parent] if parent else WIRE_TYPES[data_type]
            rows.append(
                (
                    table,
                    name,
                    tag,
                    position,
                    data_type,
                    *limits,
                    *flags,
                    parent,
                    primary_keys.get(parent),
                    wire_type,
                )
            )
    return create_df(spark, "catalog_tables", TABLES), create_df(
        spark, "catalog_columns", rows
    )


def cell_rows(submissions: dict[int, Sheets]) -> list[tuple]:
    """Build ``sheet_cells`` rows. Each sheet is a header row followed by data rows; None is an empty cell."""
    cell_types = {int: "number", float: "number", str: "text", type(None): None}
    return [
        (
            submission_id,
            name,
            row_no,
            col_no,
            header,
            cell_types[type(value)],
            None if value is None else str(value),
        )
        for submission_id, sheets in submissions.items()
        for name, rows in sheets.items()
        for row_no, row in enumerate(rows, start=1)
        for col_no, (header, value) in enumerate(zip(rows[0], row), start=1)
    ]


def cells(spark: SparkSession, submissions: dict[int, Sheets]) -> DataFrame:
    return create_df(spark, "sheet_cells", cell_rows(submissions))


def bundle(spark: SparkSession, schema: Catalog, **sheets: list[list]) -> Bundle:
    """Build a bundle containing a single submission with ID 1."""
    return Bundle.from_cells(cells(spark, {1: sheets}), schema)


def build_workbook(sheets: Sheets) -> bytes:
    """Build an xlsx file with inline strings."""

    def render_cell(value: object) -> str:
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    def render_sheet(rows: list[list]) -> str:
        return "".join(f"<row>{''.join(map(render_cell, row))}</row>" for row in rows)

    return build_xlsx({name: render_sheet(rows) for name, rows in sheets.items()})


def build_xlsx(
    sheet_rows: dict[str, str], strings: str = "", styles: str = "", options: str = ""
) -> bytes:
    """Build an xlsx file from its XML parts. Worksheet files are numbered in reverse sheet order."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    relationships_ns = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    sheet_numbers = {
        name: len(sheet_rows) - index for index, name in enumerate(sheet_rows)
    }
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{n}"/>'
        for name, n in sheet_numbers.items()
    )
    relationships_xml = "".join(
        f'<Relationship Id="r{n}" Type="{relationships_ns}/worksheet" Target="worksheets/sheet{n}.xml"/>'
        for n in sheet_numbers.values()
    )
    parts = {
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{relationships_ns}">{options}<sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{strings}</sst>",
        "xl/styles.xml": f"<styleSheet {main_xmlns}>{styles}</styleSheet>",
    }
    for name, rows in sheet_rows.items():
        path = f"xl/worksheets/sheet{sheet_numbers[name]}.xml"
        parts[path] = (
            f"<worksheet {main_xmlns}><sheetData>{rows}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for path, xml in parts.items():
            archive.writestr(path, xml)
    return buffer.getvalue()


def build_site_document(*names: str, more: str = "") -> str:
    """Build an exchange document with one new site per name, followed by the XML in ``more``."""
    records = "".join(
        f'<org.example.db.Sites id="{system_id}"><siteName class="java.lang.String">{name}</siteName>'
        "</org.example.db.Sites>"
        for system_id, name in enumerate(names, start=1)
    )
    return f'<data-upload><Sites length="{len(names)}">{records}</Sites>{more}</data-upload>'


def document_rows(rows: list[tuple[int, int, int, str | None]]) -> list[tuple]:
    """Build ``exchange_documents`` rows from (document ID, submission ID, day sent, text) tuples."""
    return [
        (
            document_id,
            submission_id,
            f"doc{document_id}.xml",
            datetime(2024, 1, day),
            datetime(2024, 2, 1),
            text,
        )
        for document_id, submission_id, day, text in rows
    ]


def documents(
    spark: SparkSession, *rows: tuple[int, int, int, str | None]
) -> DataFrame:
    return documents_from_table(
        create_df(spark, "exchange_documents", document_rows(list(rows)))
    )
