"""Tests for the physical plan properties that determine how well jobs scale."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tablegate import Bundle, explode_submissions
from tablegate.bundle import aggregate_by_row
from tablegate.operators.entities import SKEW_THRESHOLD_VALUES, pivot_entities
from tablegate.operators.keys import resolve_foreign_keys
from tablegate.operators.staging import adopt_values
from tablegate.plans.exports import export_xml
from tablegate.queries import checks, keys
from tablegate.runtime import materialize
from tablegate.sources.schemas import SCHEMAS
from tests import samples
from tests.helpers import collect_multiset, count_jobs, executed_plan, collect_sorted


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (
            checks.check_columns,
            ["submission_id", "sheet_name", "col_no", "column_header"],
        ),
        (
            keys.referenced_keys,
            ["submission_id", "sheet_name", "row_no", "column_header", "cell_text"],
        ),
    ],
)
def test_query_scans_cells_once_with_column_pruning(spark, data_dir, query, columns):
    (scan,) = re.findall(
        r"FileScan parquet \[(.*?)\]",
        executed_plan(query(spark, str(data_dir / "sf0.001"))),
    )
    assert re.findall(r"(\w+)#", scan) == columns


def test_validation_runs_at_most_35_jobs(spark, data_dir):
    assert (
        count_jobs(
            spark, lambda: checks.validate(spark, str(data_dir / "sf0.01")).collect()
        )
        <= 35
    )


def test_pivot_avoids_sort_aggregate_and_reduces_skewed_key_before_shuffle(
    spark, catalog
):
    values_df = spark.range(0, 3 * SKEW_THRESHOLD_VALUES, 1, 4).selectExpr(
        "id AS value_id",
        "1L AS submission_id",
        "'Sites' AS class_name",
        "least(id, 2) AS system_id",
        "elt(int(id % 3) + 1, 'siteName', 'latitude', 'other') AS column_name",
        "string(id % 100) AS column_value",
    )
    sites_df = pivot_entities(
        adopt_values(values_df.to(StructType.fromDDL(SCHEMAS["staged_values"]))),
        catalog.find("sites"),
    )
    assert (
        "SortAggregate" not in (plan := executed_plan(sites_df))
        and ", 1, Partial" in plan
    )
    assert collect_sorted(sites_df, "local_db_id", "site_name", "int(latitude)") == [
        (0, "0", None),
        (1, None, 1),
        (2, "97", 98),
    ]


def test_values_are_partitioned_by_section_without_sorting(spark, catalog, monkeypatch):
    plans = []
    bundle = Bundle.from_cells(samples.cells(spark, {1: samples.VALID_SHEETS}), catalog)

    def materialize_spy(df):
        plans.append(executed_plan(df))
        return materialize(df)

    monkeypatch.setattr("tablegate.bundle.materialize", materialize_spy)
    stored_df = bundle.stored().values
    assert (
        plans
        and not any("Sort" in plan for plan in plans)
        and collect_multiset(stored_df) == collect_multiset(bundle.values)
    )
    file_key_flags = collect_multiset(stored_df, "_metadata.file_path", "is_key")
    assert len({path for path, _ in file_key_flags}) == len(file_key_flags) > 1


def test_aggregate_by_row_collects_texts_without_map_side_sort(spark, catalog):
    bundle = Bundle.from_cells(samples.cells(spark, {1: samples.VALID_SHEETS}), catalog)
    aggregated_df = aggregate_by_row(
        bundle.values.where("table_name = 'sites'"),
        catalog,
        texts=("text", lambda _: ["none", "site_name"]),
    )
    assert "Sort" not in executed_plan(aggregated_df).partition("Exchange")[2]
    assert (None, "Bog & <fen>") in {
        texts for (texts,) in collect_multiset(aggregated_df, "texts")
    }


def test_encoded_xml_records_use_zstd_compression(spark, catalog, tmp_path):
    bundle = Bundle.from_cells(
        samples.cells(spark, {1: samples.VALID_SHEETS}), catalog
    ).stored()
    files = export_xml(bundle, str(tmp_path / "documents")).inputFiles()
    assert files and all(file.endswith(".zstd.parquet") for file in files)
