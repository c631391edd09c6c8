from __future__ import annotations

import pytest

from tablegate.catalog import describe_columns
from tablegate.queries.inputs import Inputs
from tests.helpers import collect_sorted


@pytest.mark.parametrize("name", ["taxa", "Taxa", "taxa_sheet"])
def test_finds_table_by_name_class_or_alias(catalog, name):
    assert catalog.find(name).pk_name == "taxon_id"


def test_unknown_table_raises(catalog):
    with pytest.raises(KeyError, match="TAXA"):
        catalog.require(["sites", "TAXA"])


def test_lists_referencing_and_parent_tables(catalog):
    assert [table.table_name for table in catalog.referencing("taxa")] == [
        "field_finds",
        "taxa",
    ]
    assert catalog.parent_names == ["regions", "sites", "taxa"]


def test_ignore_patterns_are_configurable(spark, data_dir):
    inputs = Inputs(spark, str(data_dir / "sf0.001"))
    columns_df = describe_columns(
        inputs.table("catalog_tables"),
        inputs.table("catalog_columns"),
        ["site_*", "*itude"],
    )
    assert collect_sorted(
        columns_df.where("table_name = 'sites'"),
        "column_name",
        "column_no",
        "spark_type",
    ) == [("date_updated", 1, "timestamp")]
