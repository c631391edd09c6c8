from __future__ import annotations

import pytest

from tablegate import repair
from tablegate.operators import repair as rules
from tablegate.operators.frames import define
from tests import samples
from tests.helpers import collect_multiset, collect_sorted

VALUE_COLUMNS = ("table_name", "row_no", "column_name", "text")
ID_COLUMNS = ("table_name", "row_no", "system_id", "public_id")


@pytest.fixture(scope="module")
def untidy(spark, catalog):
    return samples.bundle(
        spark,
        catalog,
        taxa_sheet=[
            ["system_id", "taxon_id", "species", "parent_taxon_id"],
            [None, "030.0", "Betula", 8],
        ],
        sites=[
            ["system_id", "site_name", "region_id", "date_updated"],
            ["01", "007", "7.0", "2024-01-01"],
        ],
        field_finds=[
            ["system_id", "find_id", "site_id", "taxon_id"],
            [1, None, 1, 30],
            [2, None, "x", 31],
        ],
    )


@pytest.fixture(scope="module")
def repaired(untidy):
    return repair(untidy).stored()


def test_default_repair_rules(repaired):
    assert collect_sorted(repaired.tables, "table_name", "columns") == [
        ("field_finds", ("system_id", "find_id", "site_id", "taxon_id")),
        ("regions", ("system_id", "region_id")),
        ("sites", ("system_id", "site_name", "region_id", "site_id")),
        ("taxa", ("system_id", "taxon_id")),
    ]
    assert collect_sorted(
        repaired.rows.where("table_name IN ('regions', 'taxa')"), *ID_COLUMNS
    ) == [
        ("regions", None, 7, 7),
        ("taxa", None, 8, 8),
        ("taxa", None, 31, 31),
        ("taxa", 2, 30, 30),
    ]
    assert collect_sorted(
        repaired.values.where("table_name != 'field_finds'"), *VALUE_COLUMNS
    ) == [
        ("sites", 2, "region_id", "7"),
        ("sites", 2, "site_name", "007"),
        ("sites", 2, "system_id", "1"),
        ("taxa", 2, "system_id", "30"),
        ("taxa", 2, "taxon_id", "30"),
    ]


def test_repair_is_idempotent(repaired):
    repaired_twice, log_df = rules.repair_with_log(repaired)
    assert log_df.isEmpty()
    assert collect_multiset(
        repaired_twice.all_values(), *VALUE_COLUMNS
    ) == collect_multiset(repaired.all_values(), *VALUE_COLUMNS)


def test_custom_rule_id_changes_are_visible_to_later_rules(untidy):
    def remap_ids(bundle):
        return bundle.with_values(
            define(bundle.values, text="if(id IN (1, 7), '99', text)")
        )

    bundle, log_df = rules.repair_with_log(
        untidy, [remap_ids, rules.AddMissingParents()]
    )
    assert collect_sorted(
        bundle.rows.where("table_name IN ('regions', 'sites')"), *ID_COLUMNS
    ) == [
        ("regions", None, 99, 99),
        ("sites", 2, 99, None),
    ]
    assert collect_sorted(log_df) == [(1, "regions", "add_missing_parents", 1)]


def test_default_foreign_keys_fill_nulls_and_missing_columns_but_preserve_text(
    spark, catalog
):
    bundle = samples.bundle(
        spark,
        catalog,
        field_finds=[["system_id", "site_id"], [1, "NULL"], [None, None]],
    )
    filled = rules.FillDefaultForeignKeys(
        {"regions": {"x": 1}, "field_finds": {"site_id": 2, "taxon_id": 3}}
    )(bundle)
    assert collect_sorted(
        filled.values.where("is_fk"), "row_no", "column_name", "text"
    ) == [
        (2, "site_id", "NULL"),
        (2, "taxon_id", "3"),
        (3, "site_id", "2"),
        (3, "taxon_id", "3"),
    ]
    assert collect_sorted(filled.tables, "columns") == [
        (("system_id", "site_id", "taxon_id"),)
    ]


@pytest.mark.parametrize(
    ("options", "created"),
    [
        ({}, ["sites", "taxa"]),
        ({"include": ["Taxa"]}, ["taxa"]),
        ({"exclude": ["taxa"]}, ["sites"]),
    ],
)
def test_add_missing_parents_respects_include_and_exclude(
    spark, catalog, options, created
):
    bundle = samples.bundle(
        spark, catalog, field_finds=[["site_id", "taxon_id"], [1, 2], ["1.0", None]]
    )
    _, added_parents_df = rules.AddMissingParents(**options).apply(bundle)
    assert collect_sorted(added_parents_df, "table_name") == list(zip(created))


def test_dropping_key_column_marks_rows_as_new(untidy):
    bundle = rules.DropColumns(["tax?n_id"])(untidy)
    assert collect_sorted(
        bundle.rows.where("table_name = 'taxa'"), "public_id", "has_key"
    ) == [(None, False)]


def test_provisional_ids_appear_in_rows_and_values(spark, catalog):
    bundle = samples.bundle(
        spark,
        catalog,
        regions=[["system_id", "region_id"], [4, None], [5, 9], [None, None]],
    )
    assigned = rules.AssignProvisionalIds()(bundle)
    assert collect_sorted(assigned.rows, "system_id", "public_id") == [
        (None, None),
        (4, -4),
        (5, 9),
    ]
    assert collect_sorted(assigned.values.where("is_key"), "text") == [("-4",), ("9",)]
