from __future__ import annotations

from tablegate.functions import names
from tablegate.operators.entities import uncatalogued_fields
from tablegate.runtime import materialize
from tests.helpers import evaluate, executed_plan, create_df, collect_sorted


def test_field_names_are_normalized_per_submission_not_per_value(spark, catalog):
    tags = ["siteName", "SiteName", "clonedId", "soilPH", "SoilPH", "Ålder"]
    rows = [
        (1, class_name, 7, tag) for class_name in ("Sites", "Unknown") for tag in tags
    ] + [(1, "Sites", None, "x")]
    values_df = create_df(
        spark,
        "submission_id bigint, class_name string, system_id bigint, column_name string",
        rows * 2,
    )
    fields_df = uncatalogued_fields(materialize(values_df), catalog)
    assert "regexp_replace" not in executed_plan(fields_df).rpartition("Exchange")[2]
    assert collect_sorted(fields_df) == [
        (1, "sites", "soil_p_h"),
        (1, "sites", "ålder"),
    ]


def test_snake_case_map_matches_spark_expression(spark):
    tags = ["siteName", "SiteName", "soilPH", "a_B", "x1Y", "A", ""]
    expected = dict(zip(tags, evaluate(spark, names.snake_case("x"), tags)))
    assert names.build_snake_case_map([*tags, "İd"]) == expected
