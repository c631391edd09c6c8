from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from tablegate import Bundle, repair, tables_as_cells, typed_table
from tablegate.operators.repair import AddMissingParents
from tests.helpers import create_df, collect_sorted, override_conf


def test_converts_typed_values_to_workbook_cell_text(spark, catalog):
    schema = "a double, b double, c float, d decimal(5,2), e boolean, `f.g` date, h timestamp, row_no string"
    utc_timestamp = datetime(2024, 1, 1, tzinfo=timezone.utc)
    row = (
        1e10,
        float("nan"),
        0.1,
        Decimal("1.50"),
        True,
        date(2024, 2, 29),
        utc_timestamp,
        " ",
    )
    with override_conf(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        cells = tables_as_cells(
            {"Taxa": create_df(spark, schema, [row])}, catalog, 7
        ).where("row_no > 1")
        assert collect_sorted(
            cells, "sheet_name", "column_header", "cell_type", "cell_text"
        ) == [
            ("taxa_sheet", "a", "number", "10000000000"),
            ("taxa_sheet", "b", "number", None),
            ("taxa_sheet", "c", "number", "0.1"),
            ("taxa_sheet", "d", "number", "1.50"),
            ("taxa_sheet", "e", "boolean", "true"),
            ("taxa_sheet", "f.g", "date", "2024-02-29 00:00:00"),
            ("taxa_sheet", "h", "date", "2024-01-01 00:00:00"),
            ("taxa_sheet", "row_no", "text", " "),
        ]


def test_typed_table_returns_all_catalog_columns_with_declared_types(spark, catalog):
    tables = {
        "sites": create_df(
            spark,
            "system_id int, site_name string, region_id double",
            [(1, "Bog", 7.0)] * 2 + [()],
        ),
        "field_finds": create_df(spark, "system_id int", []),
    }
    bundle = repair(
        Bundle.from_cells(tables_as_cells(tables, catalog, 7), catalog),
        [AddMissingParents()],
    )
    sites = typed_table(bundle, "sites").drop("submission_id", "row_no")
    assert list(dict(sites.dtypes).values()) == [
        "bigint",
        "bigint",
        "string",
        "int",
        "decimal(4,2)",
        "timestamp",
    ]
    assert collect_sorted(sites) == [
        (None,) * 6,
        *[(1, None, "Bog", 7, None, None)] * 2,
    ]
    assert collect_sorted(typed_table(bundle, "regions")) == [(7, None, 7, 7, None)]
    assert collect_sorted(bundle.tables, "table_name") == [
        ("field_finds",),
        ("regions",),
        ("sites",),
    ]
