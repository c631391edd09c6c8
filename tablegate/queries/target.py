"""Reports on the target database's schema and existing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablegate.catalog import describe_columns
from tablegate.operators import drift, summary
from tablegate.operators.keys import public_keys
from tablegate.operators.lineage import version_roots
from tablegate.queries.inputs import Inputs


def load_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog columns with their table metadata and Spark types, excluding ignored columns."""
    inputs = Inputs(spark, folder)
    return describe_columns(
        inputs.table("catalog_tables"), inputs.table("catalog_columns")
    ).select(
        "table_name",
        "column_name",
        "column_no",
        "java_class",
        "excel_sheet",
        "is_lookup",
        "is_nullable",
        "is_pk",
        "fk_table_name",
        "spark_type",
    )


def catalog_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the columns whose declared wire class has drifted from the live schema."""
    inputs = Inputs(spark, folder)
    return drift.detect_catalog_drift(
        inputs.table("catalog_columns"), inputs.table("declared_columns")
    )


def distinct_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct public ids in each target table."""
    inputs = Inputs(spark, folder)
    return public_keys(inputs.target_rows(), inputs.catalog(columns=False))


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact distinct counts of datasets, sites, measurements and related entities per top-level category."""
    inputs = Inputs(spark, folder)
    return summary.category_summary(
        inputs.table("public_rows"), inputs.table("public_lookups")
    )


def category_summary_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a cheaper approximation of :func:`category_summary` for a frequently refreshed overview."""
    inputs = Inputs(spark, folder)
    return summary.category_summary(
        inputs.table("public_rows"), inputs.table("public_lookups"), approximate=True
    )


def dataset_version_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each published dataset's lineage back to its root version."""
    datasets = (
        Inputs(spark, folder).table("public_rows").where("table_name = 'datasets'")
    )
    versions = datasets.selectExpr("public_id AS dataset_id", "updated_dataset_id")
    return version_roots(versions, "dataset_id", "updated_dataset_id")
