from __future__ import annotations

import re

from pyspark.sql.types import StructType
from tablegate.operators import entities
from tablegate.operators.entities import SKEW_THRESHOLD_VALUES, pivot_entities
from tablegate.operators.staging import adopt_values
from tablegate.runtime import materialize_if_any
from tablegate.sources.schemas import SCHEMAS
from tablegate.sources.xml_records import RecordReader
from tests.helpers import executed_plan, collect_sorted


def test_values_are_cleaned_before_aggregation(spark, catalog):
    values_df = spark.range(2).selectExpr(
        "id AS value_id",
        "1L AS submission_id",
        "'Sites' AS class_name",
        "id AS system_id",
        "'siteName' AS column_name",
        "if(id = 0, 'NULL', 'Bog') AS column_value",
    )
    sites_df = pivot_entities(
        adopt_values(values_df.to(StructType.fromDDL(SCHEMAS["staged_values"]))),
        catalog.find("sites"),
    )
    assert set(re.findall(r"collect_list\((\w+)", executed_plan(sites_df))) == {"entry"}
    assert collect_sorted(sites_df, "local_db_id", "site_name") == [
        (0, None),
        (1, "Bog"),
    ]


def test_skewed_ids_are_detected_without_reading_string_columns(
    spark, catalog, tmp_path, monkeypatch
):
    plans = []

    def spy_materialize(df):
        plans.append(executed_plan(df))
        return materialize_if_any(df)

    monkeypatch.setattr(entities, "materialize_if_any", spy_materialize)
    spark.range(SKEW_THRESHOLD_VALUES + 4).selectExpr(
        "id AS value_id",
        "1L AS submission_id",
        "if(id < 4, 'Sites', 'Other') AS class_name",
        "if(id < 2, 1L, 2L) AS system_id",
        "'siteName' AS column_name",
        "string(id) AS column_value",
    ).to(StructType.fromDDL(SCHEMAS["staged_values"])).write.parquet(
        values_path := str(tmp_path / "values")
    )
    sites_df = pivot_entities(
        adopt_values(spark.read.parquet(values_path)), catalog.find("sites")
    )
    assert plans and not any("class_name" in plan for plan in plans)
    assert collect_sorted(sites_df, "local_db_id", "site_name") == [(1, "1"), (2, "3")]


def test_reads_full_field_text_with_or_without_nested_elements():
    # The document is synthetic test data.
    xml_bytes = b"<a><T><r><none/>\n<plain>1 &amp;<!-- - --> 2</plain>\n<mixed>x<i>y</i>z</mixed></r></T></a>"
    ((*_, [(_, _, fields)]),) = RecordReader(None).feed(
        memoryview(xml_bytes), is_final=True
    )
    assert [field[-1] for field in fields] == ["", "1 & 2", "xyz"]
