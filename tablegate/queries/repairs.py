"""Queries that apply the repair rules to the loaded sheets, individually and as a chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablegate.bundle import ROW_KEY, SYSTEM_ID, TABLE_KEY, VALUE_KEY
from tablegate.operators import repair as rules
from tablegate.operators.frames import aggregate, define, skew_join, no_broadcast
from tablegate.operators.profile import cast_integers, empty_columns
from tablegate.queries.inputs import Inputs


def repair(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all repair rules and return the non-null values. ``added`` rows are keyed by id, others by row number."""
    return (
        rules.repair(Inputs(spark, folder).bundle())
        .all_values()
        .selectExpr(
            *TABLE_KEY,
            "row_no IS NULL AS added",
            "coalesce(row_no, id) AS row_key",
            "column_name",
            "text AS value",
        )
    )


def repair_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return change counts per repair rule and table, for reporting to curators."""
    _, log = rules.repair_with_log(Inputs(spark, folder).bundle())
    return log


def add_missing_pk(spark: SparkSession, folder: str) -> DataFrame:
    """Add missing primary key columns as nulls and return each row's key, for tables that define one."""
    bundle, altered_tables = rules.AddMissingKey().apply(
        Inputs(spark, folder).bundle(columns=False)
    )
    rows = define(bundle.rows, pk_name=bundle.catalog.pk_name()).where(
        "pk_name IS NOT NULL"
    )
    rows_with_pk = rows.join(
        no_broadcast(bundle.values.where("is_key")), ROW_KEY, "left"
    )
    return skew_join(
        rows_with_pk,
        altered_tables.selectExpr(*TABLE_KEY, "true AS widened"),
        TABLE_KEY,
        "left",
    ).selectExpr(
        *ROW_KEY, "pk_name", "text AS pk_value", "widened IS NOT NULL AS column_added"
    )


def fill_default_fk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dataset contacts with missing or empty foreign keys filled with defaults."""
    rule = rules.FillDefaultForeignKeys()
    bundle, filled_values = rule.apply(
        Inputs(spark, folder).bundle(columns=False, table_names=["dataset_contacts"])
    )
    pivot_exprs = {
        name: f"max(CASE WHEN column_name = '{name}' THEN text END)"
        for name in rule.defaults["dataset_contacts"]
    }
    rows = aggregate(bundle.values, ROW_KEY, **pivot_exprs).join(
        aggregate(filled_values, ROW_KEY, n="count(*)"), ROW_KEY, "left"
    )
    return rows.selectExpr(
        "submission_id", "row_no", *pivot_exprs, "int(coalesce(n, 0)) AS n_filled"
    )


def add_missing_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows created for parent tables that are referenced but were not submitted."""
    bundle, created_rows = rules.AddMissingParents().apply(
        Inputs(spark, folder).bundle()
    )
    pk_name = bundle.catalog.pk_name()
    return created_rows.selectExpr(
        *TABLE_KEY, "id AS system_id", f"{pk_name} AS pk_name", "id AS public_id"
    )


def cast_to_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each cell in an integer column, returning its exact value or the reason the cast failed."""
    return cast_integers(Inputs(spark, folder).bundle())


def backfill_system_id(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill null system ids from the primary key and return each row's system id and backfill status."""
    bundle = Inputs(spark, folder).bundle(columns=False)
    _, backfilled_ids = rules.BackfillSystemId().apply(bundle)
    existing_ids = bundle.values.where(f"column_name = '{SYSTEM_ID}'").selectExpr(
        *ROW_KEY, "text", "'kept' AS origin"
    )
    rows = bundle.rows.join(
        no_broadcast(
            existing_ids.union(backfilled_ids.selectExpr(*ROW_KEY, "text", "'filled'"))
        ),
        ROW_KEY,
        "left",
    )
    tables = bundle.tables.selectExpr(
        *TABLE_KEY, f"array_contains(columns, '{SYSTEM_ID}') AS has_column"
    )
    return skew_join(rows, tables, TABLE_KEY).selectExpr(
        *ROW_KEY,
        "text AS system_id",
        "coalesce(origin, if(has_column, 'still_null', 'no_column')) AS status",
    )


def complete_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the id pairs of submitted lookup tables after appending identity rows for missing referenced ids."""
    rule = rules.CompleteLookupKeys()
    bundle = rule(Inputs(spark, folder).bundle())
    rows = skew_join(
        bundle.rows.where(bundle.catalog.is_lookup()),
        rule.tables(bundle),
        TABLE_KEY,
        "left_semi",
    )
    return rows.selectExpr(
        *TABLE_KEY,
        "row_no IS NULL AS added",
        "coalesce(row_no, system_id) AS row_key",
        "system_id",
        "public_id",
    )


def type_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Spark type of each catalog column that is present but all null in a submitted table."""
    return empty_columns(Inputs(spark, folder).bundle())


def drop_ignored_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the audit and UUID columns and return the remaining values."""
    bundle = rules.DropColumns()(Inputs(spark, folder).bundle(columns=False))
    return bundle.values.selectExpr(*VALUE_KEY, "text AS value")


def prune_unchanged_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Prune lookup tables with no new rows to their id columns and return the remaining lookup values."""
    bundle = rules.PruneUnchangedLookups()(Inputs(spark, folder).lookup_bundle())
    tables = aggregate(bundle.rows, TABLE_KEY, pruned="bool_and(has_key)")
    return skew_join(bundle.values, tables, TABLE_KEY).selectExpr(
        *VALUE_KEY, "text AS value", "pruned"
    )


def provisional_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the id pairs of lookup tables with a key column, using ``-system_id`` as the public id of new rows."""
    rule = rules.AssignProvisionalIds()
    bundle, assigned_ids = rule.apply(Inputs(spark, folder).lookup_bundle())
    rows = skew_join(bundle.rows, rule.tables(bundle), TABLE_KEY, "left_semi")
    return rows.join(assigned_ids.select(*ROW_KEY, "text"), ROW_KEY, "left").selectExpr(
        *ROW_KEY, "system_id", "public_id", "text IS NOT NULL AS provisional"
    )
