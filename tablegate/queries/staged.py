"""Reports on previously staged submissions and diffs between their revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablegate.operators import diffs, entities, inventory, staging
from tablegate.operators.lineage import compute_load_order
from tablegate.queries.inputs import Inputs


def normalize_values(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each staged value according to its wire type and flag malformed integers."""
    return staging.normalize_values(_load_staged_values(spark, folder)).select(
        "value_id", "column_value", "malformed"
    )


def pivot_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the staged physical sample values into typed wide rows."""
    samples = entities.pivot_entities(
        _load_staged_values(spark, folder),
        Inputs(spark, folder).catalog().find("physical_samples"),
    )
    return samples.select(
        "submission_id",
        "local_db_id",
        "sample_group_id",
        "sample_group_public_id",
        "sample_type_id",
        "sample_type_public_id",
        "sample_name",
        "date_sampled",
        "depth_cm",
        "weight_g",
        "is_sieved",
    )


def list_records(spark: SparkSession, folder: str) -> DataFrame:
    """List each submission's id pairs with their table names, numbered in sorted order."""
    numbered_records = inventory.list_records(
        _load_staged_records(spark, folder), stored_order=["record_id"]
    )
    return numbered_records.select(
        "record_id", "submission_id", "table_name", "system_id", "public_id", "line_no"
    )


def submission_tables(spark: SparkSession, folder: str) -> DataFrame:
    """List each submission's staged tables by their database table names."""
    return inventory.submission_tables(_load_staged_records(spark, folder))


def staging_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per staging relation and submission, and submissions per relation."""
    return inventory.staging_counts(
        _load_staged_records(spark, folder), _load_staged_values(spark, folder)
    )


def audit_staged_references(spark: SparkSession, folder: str) -> DataFrame:
    """Report staged foreign keys whose parent record is missing, is ambiguous or has a different public id."""
    return inventory.audit_references(
        _load_staged_records(spark, folder), _load_staged_values(spark, folder)
    )


def record_load_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the topological level at which each new record can be inserted, or null for cyclic dependencies."""
    return compute_load_order(_load_staged_values(spark, folder))


def diff_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tables whose record count differs between a submission and its previous version."""
    return diffs.diff_tables(
        _load_revision_pairs(spark, folder), _load_staged_records(spark, folder)
    )


def diff_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return column additions, removals and type changes between a submission and its previous version."""
    return diffs.diff_columns(
        _load_revision_pairs(spark, folder), _load_staged_values(spark, folder)
    )


def diff_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the public ids added or removed between a submission and its previous version."""
    return diffs.diff_records(
        _load_revision_pairs(spark, folder), _load_staged_records(spark, folder)
    )


def diff_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the field values that changed between a submission and its previous version."""
    return diffs.diff_values(
        _load_revision_pairs(spark, folder), _load_staged_values(spark, folder)
    )


def _load_staged_records(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).table("staged_records")


def _load_staged_values(spark: SparkSession, folder: str) -> DataFrame:
    return staging.adopt_values(Inputs(spark, folder).table("staged_values"))


def _load_revision_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return diffs.revision_pairs(
        Inputs(spark, folder).table("submission_log"),
        _load_staged_records(spark, folder),
    )
