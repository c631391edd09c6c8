"""Profiling and validation queries for the loaded sheets. Individual checks run on the raw, unrepaired data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablegate.bundle import COLUMN_KEY, TABLE_KEY
from tablegate.operators import checks, row_checks, suggest
from tablegate.operators.frames import skew_join
from tablegate.operators.profile import column_cardinality, profile_columns
from tablegate.operators.repair import repair
from tablegate.plans.checking import Policy
from tablegate.plans.imports import ImportOptions, import_cells
from tablegate.queries.inputs import Inputs, scratch_store, scratch_target
from tablegate.runtime import materialize

# The table hierarchy from site to analysis. A submission has no usable data without these tables.
REQUIRED_TABLES = (
    "sites",
    "sample_groups",
    "physical_samples",
    "datasets",
    "analysis_entities",
)


def validate(spark: SparkSession, folder: str) -> DataFrame:
    """Run the standard checks on the repaired submissions and return the stored findings with pass/fail status."""
    inputs = Inputs(spark, folder)
    store = scratch_store(spark)
    import_cells(
        store,
        inputs.catalog(),
        inputs.table("sheet_cells"),
        ImportOptions(check_only=True),
    )
    return store.findings.read()


def report_offenders(spark: SparkSession, folder: str) -> DataFrame:
    """Report each invalid value and its first occurrence, including public ids missing from the target."""
    inputs = Inputs(spark, folder)
    store = scratch_store(spark)
    catalog = inputs.catalog()
    policy = Policy(target_keys=scratch_target(inputs, catalog).keys())
    import_cells(
        store,
        catalog,
        inputs.table("sheet_cells"),
        ImportOptions(check_only=True, policy=policy),
    )
    verdicts = store.verdicts.read().selectExpr(
        "submission_id", "verdict = 'passed' AS passed"
    )
    return skew_join(store.offenders.read(), verdicts, ["submission_id"])


def finding_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the submissions each finding affects or blocks, to help prioritize template fixes."""
    return checks.summarize_findings(
        checks.validate(repair(Inputs(spark, folder).bundle()))
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return row and null counts for each submitted column, and whether its table has new rows."""
    profile = profile_columns(Inputs(spark, folder).bundle(columns=False))
    return profile.where("present").selectExpr(
        *COLUMN_KEY,
        "n_rows",
        "n_nulls",
        "n_nulls > 0 AS any_null",
        "n_values = 0 AS all_null",
        "n_without_key > 0 AS has_new_rows",
    )


def column_cardinality_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate distinct count of each catalog column across all submissions."""
    return column_cardinality(Inputs(spark, folder).bundle())


def check_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns whose inferred type is incompatible with their catalog type."""
    return _findings(spark, folder, checks.COLUMN_TYPES, "data_type", "found_type")


def check_numeric_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find numeric columns with non-numeric text or values that do not fit their integer type."""
    return row_checks.invalid_numbers(Inputs(spark, folder).bundle())


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find tables whose primary key column is missing or is not defined in the catalog."""
    return _findings(spark, folder, checks.PRIMARY_KEY)


def check_system_id(spark: SparkSession, folder: str) -> DataFrame:
    """Find tables with no system id column, or with null or duplicate system ids."""
    return row_checks.invalid_system_ids(Inputs(spark, folder).bundle(columns=False))


def check_id_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Find catalog columns of submitted tables that are named like ids but are not primary or foreign keys."""
    return _findings(spark, folder, checks.ID_COLUMNS)


def check_fk_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign key columns that are missing, or that are required and contain nulls."""
    return _findings(spark, folder, checks.FOREIGN_KEY_VALUES, "n_rows")


def check_fk_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys whose column or parent table is missing from the submission."""
    return _findings(spark, folder, checks.FOREIGN_KEY_TARGETS, "parent_table")


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing and extra columns by comparing each submitted table with its catalog schema."""
    return _findings(spark, folder, checks.COLUMNS)


def check_required_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find required columns that are null in rows to be inserted."""
    return _findings(spark, folder, checks.REQUIRED_VALUES, "n_rows")


def check_no_new_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Find lookup tables with new rows, for deployments that do not allow new lookup values."""
    findings = checks.run_checks(
        Inputs(spark, folder).lookup_bundle(), checks.NO_NEW_LOOKUPS
    )
    return findings.select(*checks.FINDING_KEY, "n_rows")


def check_tables_present(spark: SparkSession, folder: str) -> DataFrame:
    """Find the required tables missing from each submission."""
    inputs = Inputs(spark, folder)
    return row_checks.missing_tables(
        inputs.table("sheet_cells"), inputs.catalog(columns=False), REQUIRED_TABLES
    )


def check_table_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Find tables submitted under an alias or a name that is not in the catalog."""
    inputs = Inputs(spark, folder)
    return row_checks.misnamed_tables(
        inputs.table("sheet_cells"), inputs.catalog(columns=False)
    )


def check_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign key values with no matching row in the submitted parent table."""
    return row_checks.orphan_keys(Inputs(spark, folder).bundle())


def check_value_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Find values in new rows that violate the target's length, precision or format constraints."""
    return row_checks.values_over_limits(Inputs(spark, folder).bundle()).drop(
        "severity"
    )


def check_existing_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows whose public id does not exist in the target."""
    inputs = Inputs(spark, folder)
    return row_checks.unknown_existing_ids(
        inputs.bundle(columns=False), inputs.target_rows()
    )


def check_discarded_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns populated in rows that already exist in the target, where edits would be silently discarded."""
    return row_checks.discarded_values(Inputs(spark, folder).bundle())


def suggest_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the most likely catalog column for each ``extra`` column from its values.

    The correctly named columns of every fifth submission are held out from training and scored with the
    role ``test``, so the accuracy of the suggestions can be evaluated from the result.
    """
    bundle = Inputs(spark, folder).bundle()
    features = materialize(suggest.extract_column_features(bundle))
    train_filter = "labelled AND submission_id % 5 != 0"
    model = suggest.train(features.where(train_filter), bundle.catalog)
    return suggest.suggest(
        features.where(f"NOT ({train_filter})"), model, bundle.catalog
    ).selectExpr(
        *TABLE_KEY,
        "column_name AS column_header",
        "if(labelled, 'test', 'extra') AS role",
        "suggestion",
        "confidence",
    )


def _findings(
    spark: SparkSession,
    folder: str,
    check_group: Sequence[checks.Check],
    *detail_columns: str,
) -> DataFrame:
    return checks.run_checks(Inputs(spark, folder).bundle(), check_group).select(
        *checks.FINDING_KEY, *detail_columns
    )
