"""Queries on the row ids and foreign keys of the loaded sheets, before any repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablegate.bundle import ROW_KEY, TABLE_KEY, Bundle
from tablegate.functions.values import is_number
from tablegate.operators import keys, subset
from tablegate.operators.helper_columns import HELPER_PREFIX, explode_helper_items
from tablegate.plans import allocation
from tablegate.queries.inputs import Inputs, scratch_output, scratch_store
from tablegate.runtime import materialize


def classify_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each submitted row as new, existing or skipped, and return its local and public ids."""
    return keys.classify_rows(Inputs(spark, folder).bundle(columns=False))


def referenced_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct ids referenced by each submission's foreign keys, per parent table."""
    return keys.referenced_keys(Inputs(spark, folder).bundle())


def resolve_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each foreign key value to a local and public id pair, and report how it was resolved."""
    return keys.resolve_foreign_keys(Inputs(spark, folder).bundle())


def unknown_public_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return referenced ids that are assumed public (their table was not submitted) but are not in the target."""
    inputs = Inputs(spark, folder)
    return keys.unknown_public_keys(inputs.bundle(), inputs.target_rows())


def dangling_reference_stubs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stub records that an export adds for referenced ids missing from a submitted table."""
    bundle = Inputs(spark, folder).bundle()
    return keys.dangling_references(bundle).selectExpr(
        *TABLE_KEY,
        "id AS system_id",
        f"{bundle.catalog.class_name()} AS class_name",
        "id AS public_id",
    )


def fk_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """List each submitted table's foreign keys and whether the submission includes their parent tables."""
    return keys.foreign_key_coverage(Inputs(spark, folder).bundle())


def lookup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Explode helper columns into the items of the new lookup rows they define. Malformed cells are quarantined."""
    return explode_helper_items(
        allocation.validate_helper_cells(
            scratch_store(spark), _load_helper_columns(Inputs(spark, folder))
        )
    )


def allocate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate public ids to the rows defined by helper columns, running twice to exercise idempotency."""
    inputs = Inputs(spark, folder)
    store = scratch_store(spark)
    bundle = _load_helper_columns(inputs)
    valid_cells = allocation.validate_helper_cells(store, bundle)
    for _ in range(2):
        allocations = allocation.allocate_ids(
            store, bundle.catalog, valid_cells, inputs.target_rows(), "trial run"
        )
    return allocations.drop("change_request")


def subset_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Return a small subset of rows related to each submission's lowest site id, and write its cells to Parquet."""
    inputs = Inputs(spark, folder)
    bundle = inputs.bundle(columns=False)
    subset_rows = materialize(
        subset.follow_links(bundle, subset.lowest_ids(bundle, "sites"))
    )
    subset.filter_sheet_cells(
        inputs.table("sheet_cells"), bundle.catalog, subset_rows
    ).write.parquet(scratch_output(spark))
    return subset_rows.select(*ROW_KEY, "system_id")


def subset_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transitive foreign key closure of each submission's Arctic sites (latitude >= 66.5)."""
    bundle = Inputs(spark, folder).bundle()
    latitudes = bundle.values.where("table_name = 'sites' AND column_name = 'latitude'")
    # Truncate to one decimal place so the comparison is exact regardless of input precision.
    truncated_latitude = "double(regexp_extract(text, '^[^.]*([.].)?', 0))"
    return subset.transitive_closure(
        bundle,
        latitudes.where(
            f"CASE WHEN {is_number('text')} THEN {truncated_latitude} >= 66.5 END"
        ),
    )


def _load_helper_columns(inputs: Inputs) -> Bundle:
    cells = inputs.table("sheet_cells").where(
        f"startswith(column_header, '{HELPER_PREFIX}')"
    )
    return Bundle.from_cells(cells, inputs.catalog())
