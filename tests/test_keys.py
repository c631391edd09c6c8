from __future__ import annotations

from tablegate.operators import inventory, keys, subset
from tests import samples
from tests.helpers import create_df, collect_sorted


def test_foreign_key_resolution_outcomes(spark, catalog):
    bundle = samples.bundle(
        spark,
        catalog,
        sites=[
            ["system_id", "site_id"],
            [1, 100],
            [2, None],
            [3, 300],
            [3, 301],
            [None, 4],
        ],
        field_finds=[["site_id"], [1], ["2.0"], [3], [4], [None], ["north"]],
    )
    assert collect_sorted(
        keys.resolve_foreign_keys(bundle),
        "row_no",
        "fk_system_id",
        "fk_public_id",
        "resolution",
    ) == [
        (2, 1, 100, "existing"),
        (3, 2, None, "new"),
        (4, 3, 3, "assumed_public"),
        (5, 4, 4, "assumed_public"),
        (6, None, None, "null"),
        (7, None, None, "null"),
    ]


def test_dangling_references_ignores_empty_parent_tables(spark, catalog):
    bundle = samples.bundle(
        spark,
        catalog,
        sites=[["system_id", "site_id", "region_id"], [None, 4, 1]],
        taxa_sheet=[["system_id"]],
        field_finds=[["site_id", "taxon_id"], [4, 1], [5, 1], [5, 1]],
    )
    assert collect_sorted(keys.dangling_references(bundle)) == [(1, "sites", 5)]


def test_subset_respects_seed_rows_links_and_limit(spark, catalog):
    bundle = samples.bundle(
        spark,
        catalog,
        sites=[["system_id"], [1], [2]],
        taxa_sheet=[["system_id"], [30], [31], [32]],
        field_finds=[
            ["system_id", "site_id", "taxon_id"],
            [1, 1, 30],
            [None, 2, 31],
            [3, 2, 32],
        ],
    )
    links = [
        subset.Link("sites", "site_id", "field_finds", limit=1),
        subset.Link("field_finds", "taxon_id", "taxa", upward=True),
    ]
    selected_df = subset.follow_links(
        bundle, create_df(spark, "submission_id int, system_id int", [(1, 2)]), links
    )
    assert collect_sorted(selected_df) == [
        (1, "field_finds", 3, None),
        (1, "sites", 3, 2),
        (1, "taxa", 3, 31),
    ]


def test_filter_sheet_cells_keeps_selected_rows_and_headers(spark, catalog):
    selected_df = create_df(
        spark,
        "submission_id bigint, table_name string, row_no bigint",
        [(1, "sites", 3)],
    )
    filtered_df = subset.filter_sheet_cells(
        samples.cells(spark, {1: samples.VALID_SHEETS, 2: samples.VALID_SHEETS}),
        catalog,
        selected_df,
    )
    expected = [
        cell
        for cell in samples.cell_rows({1: samples.VALID_SHEETS})
        if cell[1] == "sites" and cell[2] in (1, 3)
    ]
    assert collect_sorted(filtered_df) == expected


def test_list_records_filters_by_submission_table_and_id(spark):
    rows = [
        (1, 1, "FieldFinds", 5),
        (2, 1, "FieldFinds", 6, 60),
        (3, 1, "Sites", 6),
        (4, 2, "FieldFinds", 6, 1),
    ]
    result_df = inventory.list_records(
        create_df(spark, "staged_records", rows), 1, "field_finds", 6, ["record_id"]
    )
    assert collect_sorted(result_df, "record_id", "public_id", "line_no") == [
        (2, 60, 1)
    ]
