"""Summarize the target database by top-level category.

A single wide join across all tables would fan out rows between branches. Instead, each branch is aggregated
separately and only the per-category counts are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablegate.functions.sql import typed_literal, literal, is_in
from tablegate.operators.frames import aggregate, skew_join, union_all
from tablegate.operators.profile import estimate_distinct
from tablegate.runtime import materialize

CATEGORY_TABLE = "dataset_masters"
# Join path from a sample to its locations, as (table, join key, next-level key, measure name).
PLACE_LINKS = (
    ("physical_samples", "public_id", "sample_group_id", "sample_group_count"),
    ("sample_groups", "public_id", "site_id", "site_count"),
    ("site_locations", "site_id", "location_id", "location_count"),
)
MEASUREMENTS = {
    "abundances": "abundance_count",
    "measured_values": "value_count",
    "isotopes": "isotope_count",
    "ceramics": "ceramic_count",
    "dendro": "dendro_count",
}
COUNTS = (
    "dataset_count",
    "analysis_count",
    "sample_count",
    *(link[-1] for link in PLACE_LINKS),
    *MEASUREMENTS.values(),
)


def category_summary(
    rows: DataFrame, lookups: DataFrame, approximate: bool = False
) -> DataFrame:
    """Count the distinct datasets, analyses, samples, places and measurements in each category.

    Public ids must be unique within their table. With ``approximate``, samples and places are counted using
    sketches (about 1% error), which avoids the shuffles needed to deduplicate each level.
    """

    def select_table(name: str, *columns: str) -> DataFrame:
        return rows.where(f"table_name = {literal(name)}").selectExpr(*columns)

    categories = lookups.where(f"table_name = '{CATEGORY_TABLE}'").selectExpr(
        "public_id AS master_set_id", "display_name AS category"
    )
    datasets = skew_join(
        select_table("datasets", "public_id AS dataset_id", "master_set_id"),
        categories,
        ["master_set_id"],
    )
    analyses = select_table(
        "analysis_entities",
        "public_id AS analysis_entity_id",
        "dataset_id",
        "physical_sample_id AS id",
    )
    analyses = materialize(
        skew_join(analyses, datasets, ["dataset_id"]).select(
            "category", "analysis_entity_id", "id"
        )
    )

    counts = [
        _aggregate_measure(datasets, "dataset_count", "count(*)"),
        _aggregate_measure(analyses, "analysis_count", "count(*)"),
    ]
    count_expr = estimate_distinct("id") if approximate else "count(*)"
    level_ids = analyses.select("category", "id").where("id IS NOT NULL")
    level_ids = level_ids if approximate else level_ids.distinct()
    counts.append(_aggregate_measure(level_ids, "sample_count", count_expr))
    for name, join_key, next_key, measure in PLACE_LINKS:
        links = select_table(name, f"{join_key} AS id", f"{next_key} AS next_id").where(
            "next_id IS NOT NULL"
        )
        if join_key != "public_id":
            level_ids = level_ids.distinct()
            links = links.distinct()
        level_ids = skew_join(level_ids, links, ["id"]).selectExpr(
            "category", "next_id AS id"
        )
        level_ids = level_ids if approximate else level_ids.distinct()
        counts.append(_aggregate_measure(level_ids, measure, count_expr))

    measurements = rows.where(is_in("table_name", MEASUREMENTS))
    counts_per_analysis = aggregate(
        measurements, ["analysis_entity_id", "table_name"], n="count(*)"
    )
    counts.append(
        counts_per_analysis.join(analyses, "analysis_entity_id").selectExpr(
            "category",
            f"{typed_literal(MEASUREMENTS, 'map<string, string>')}[table_name] AS measure",
            "n",
        )
    )
    totals = {measure: f"sum(if(measure = '{measure}', n, 0))" for measure in COUNTS}
    return aggregate(union_all(counts), ["category"], **totals)


def _aggregate_measure(df: DataFrame, measure: str, count_expr: str) -> DataFrame:
    return aggregate(df, ["category"], measure=literal(measure), n=count_expr)
