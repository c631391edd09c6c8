from __future__ import annotations

from pyspark.sql.types import StructType

from tablegate.operators.staging import adopt
from tablegate.sources.schemas import SCHEMAS
from tests.helpers import executed_plan, create_df, collect_sorted


def test_column_type_comes_from_first_value_without_sorting_values(spark):
    values_df = spark.range(0, 100, 1, 4).selectExpr(
        "id AS value_id",
        "1L AS submission_id",
        "'Sites' AS class_name",
        "if(id % 2 = 0, 'siteName', 'latitude') AS column_name",
        "CASE id WHEN 0 THEN 'm' WHEN 1 THEN NULL ELSE if(id < 50, 'a', 'z') END AS column_type",
    )
    columns_df = adopt(
        create_df(spark, "staged_records", []),
        values_df.to(StructType.fromDDL(SCHEMAS["staged_values"])),
    ).columns
    assert "Sort" not in executed_plan(columns_df).rpartition("Exchange")[2]
    assert collect_sorted(columns_df, "column_name", "column_type") == [
        ("latitude", None),
        ("siteName", "m"),
    ]
