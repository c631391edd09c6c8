"""Data profiling: per-table and per-column metrics for a bundle.

All counts are aggregated map-side, so a large table shuffles no more data than a small one. Two query plans produce
the same profile: one for selecting a few metrics, and one that minimizes shuffles when all of them are needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tablegate.bundle import (
    COLUMN_KEY,
    ROW_KEY,
    SYSTEM_ID,
    TABLE_KEY,
    VALUE_KEY,
    Bundle,
)
from tablegate.catalog import Catalog, ColumnSpec
from tablegate.functions.names import matches_any
from tablegate.functions.sql import is_in
from tablegate.functions.values import (
    INTEGER_LIMITS,
    NUMBER_TYPES,
    fits_integer_type,
    is_number,
    is_whole_number,
)
from tablegate.operators.frames import aggregate, define, union_allow_missing
from tablegate.operators.keys import with_submitted_tables

# Matches rows to be inserted into the target: those with a missing or provisional public id.
IS_INSERTED = "coalesce(public_id <= 0, true)"
# Matches values that are in range for every numeric type.
FITS_ANY_TYPE = f"(id >= 0 AND id <= {min(INTEGER_LIMITS.values())})"

# 2^14 registers give a relative standard error of 0.8%.
SKETCH_BITS = 14


class _MetricSource(NamedTuple):
    """Rows of grouping keys and metric columns. Metrics named ``n_...`` are aggregated with sum, the rest with min."""

    rows: DataFrame
    keys: list[str]

    @classmethod
    def of(cls, frame: DataFrame, keys: list[str], /, **metrics: str) -> _MetricSource:
        return cls(
            frame.selectExpr(
                *keys, *(f"bigint({sql}) AS {name}" for name, sql in metrics.items())
            ),
            keys,
        )

    @property
    def names(self) -> list[str]:
        return self.rows.columns[len(self.keys) :]


def estimate_distinct(value_expr: str) -> str:
    """Build a SQL aggregate that estimates the distinct non-null count of a bigint with a mergeable HLL sketch."""
    return f"hll_sketch_estimate(hll_sketch_agg({value_expr}, {SKETCH_BITS}))"


def profile_tables(bundle: Bundle) -> DataFrame:
    """Return one row of metrics per submitted table.

    Includes ``columns``, the submission's ``submitted_tables``, and the row counts ``n_rows``,
    ``n_without_key``, ``n_without_system_id``, ``n_sharing_system_id`` and ``n_inserted``.
    """
    return _with_metrics(
        with_submitted_tables(bundle.tables),
        _row_metrics(bundle, find_duplicate_system_ids(bundle)),
    )


def profile_columns(
    bundle: Bundle, ignore_patterns: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per actual or expected column of each submitted table, with the :func:`profile_tables` counts.

    * Column status: ``present``, ``in_catalog``, ``ignored``, ``is_key`` (the table's primary key column, which
      is named ``''`` if there is none) and ``parent_submitted``.
    * Catalog metadata: ``data_type``, ``spark_type``, ``required``, ``is_pk``, ``is_fk`` and ``parent_table``.
    * Table metadata: ``pk_name``, ``is_lookup``, ``catalog_has_pk`` and ``ids_only`` (it has only the two id columns).
    * Value metrics: ``n_values``, ``n_nulls``, ``found_type``, ``n_not_numeric``, ``n_not_integer``, the row numbers
      ``first_not_numeric`` and ``first_not_integer``, and ``n_inserted_nulls`` for required data columns.

    Each metric source is joined separately, so Catalyst can prune the scans for metrics the caller does not select.
    """
    columns = _expected_columns(profile_tables(bundle), bundle.catalog, ignore_patterns)
    return _with_derived_metrics(_with_metrics(columns, _value_metrics(bundle)))


def build_full_profile(
    bundle: Bundle,
    ignore_patterns: Sequence[str] | None = None,
    duplicate_ids: DataFrame | None = None,
) -> DataFrame:
    """Compute :func:`profile_columns` without joins: one aggregation for all metrics and one to group them by table.

    Pass ``duplicate_ids`` to reuse an existing result of :func:`find_duplicate_system_ids`.
    """
    row_sources = _row_metrics(
        bundle,
        find_duplicate_system_ids(bundle) if duplicate_ids is None else duplicate_ids,
    )
    value_sources = _value_metrics(bundle)
    table_metrics, column_metrics = (
        [name for source in sources for name in source.names]
        for sources in (row_sources, value_sources)
    )
    metric_rows = union_allow_missing(
        source.rows for source in (*row_sources, *value_sources)
    )
    totals = aggregate(
        metric_rows, COLUMN_KEY, **_metric_aggregates([*table_metrics, *column_metrics])
    )
    # From here on, a submission has one row per sheet column, regardless of how many rows its sheets contain.
    combined = union_allow_missing([bundle.tables, totals]).repartition("submission_id")
    entry_expr = f"if(column_name IS NULL, NULL, struct(column_name, struct({', '.join(column_metrics)})))"
    agg_exprs = {
        "columns": "any_value(columns, true)",
        "totals": f"map_from_entries(collect_list({entry_expr}))",
    }
    tables = aggregate(
        combined, TABLE_KEY, **agg_exprs, **_metric_aggregates(table_metrics)
    ).where("columns IS NOT NULL")
    columns = _expected_columns(
        with_submitted_tables(tables), bundle.catalog, ignore_patterns
    )
    profile = (
        define(columns, totals="totals[column_name]")
        .select("*", "totals.*")
        .drop("totals")
    )
    return _with_derived_metrics(
        _fill_null_counts(profile, [*table_metrics, *column_metrics])
    )


def find_duplicate_system_ids(bundle: Bundle) -> DataFrame:
    """Return the system ids that are duplicated within a table, with their ``n_rows`` and ``first_row_no``."""
    rows_with_id = bundle.rows.where("system_id IS NOT NULL")
    id_counts = aggregate(
        rows_with_id,
        [*TABLE_KEY, "system_id"],
        n_rows="count(*)",
        first_row_no="min(row_no)",
    )
    return id_counts.where("n_rows > 1")


def typed_values(bundle: Bundle) -> DataFrame:
    """Return all values with their catalog ``data_type`` and any numeric validation error in ``number_problem``."""
    values = define(
        bundle.all_values(),
        data_type=f"{bundle.catalog.column_facts('data_type')}.data_type",
    )
    return define(
        values,
        number_problem=f"""CASE
            WHEN {FITS_ANY_TYPE} THEN NULL
            WHEN NOT coalesce({is_in("data_type", NUMBER_TYPES)}, false) THEN NULL
            WHEN id IS NULL AND NOT {is_number("text")} THEN 'not_numeric'
            WHEN data_type != 'numeric' AND NOT {fits_integer_type("id", "data_type")} THEN 'not_integer' END""",
    )


def cast_integers(bundle: Bundle) -> DataFrame:
    """Cast each value of an integer column to an exact ``int_value``, with a ``status`` that explains any failure."""
    may_be_integer = bundle.catalog.is_named_like(
        lambda column: column.data_type in INTEGER_LIMITS
    )
    values = typed_values(bundle).where(
        f"{may_be_integer} AND {is_in('data_type', INTEGER_LIMITS)}"
    )
    return define(values, fits=fits_integer_type("id", "data_type")).selectExpr(
        *ROW_KEY,
        "column_name",
        "data_type",
        f"""CASE
            WHEN fits THEN 'ok'
            WHEN {is_whole_number("text")} THEN 'out_of_range'
            WHEN {is_number("text")} THEN 'fraction'
            ELSE 'not_number' END AS status""",
        "CASE WHEN fits THEN id END AS int_value",
    )


def empty_columns(bundle: Bundle) -> DataFrame:
    """Return submitted catalog columns that are entirely null, with their Spark type since it cannot be inferred."""
    empty = profile_columns(bundle).where("present AND in_catalog AND n_values = 0")
    return empty.select(*COLUMN_KEY, "n_rows", "spark_type")


def column_cardinality(bundle: Bundle) -> DataFrame:
    """Estimate each catalog column's cardinality across submissions, to distinguish categorical data from free text."""
    values = bundle.values.where(
        f"array_contains({bundle.catalog.active_column_names()}, column_name)"
    )
    return aggregate(
        values,
        ["table_name", "column_name"],
        n_values="count(*)",
        max_length="max(length(text))",
        approx_distinct=estimate_distinct("xxhash64(text)"),
        approx_submissions=estimate_distinct("submission_id"),
    )


def _expected_columns(
    tables: DataFrame, catalog: Catalog, ignore_patterns: Sequence[str] | None
) -> DataFrame:
    tables = define(
        tables,
        pk_name=catalog.pk_name(),
        is_lookup=catalog.is_lookup(),
        catalog_has_pk=catalog.per_table(
            lambda table: any(column.is_pk for column in table.columns), "boolean"
        ),
        ids_only=f"sort_array(columns) <=> sort_array(array('{SYSTEM_ID}', {catalog.pk_name()}))",
    )
    expected_expr = (
        f"concat({catalog.column_names()}, array('{SYSTEM_ID}', coalesce(pk_name, '')))"
    )
    columns = define(
        tables, column_name=f"explode(array_union(columns, {expected_expr}))"
    )
    spec_expr = catalog.column_facts(
        "data_type", "spark_type", "is_nullable", "is_pk", "is_fk", "fk_table_name"
    )
    return define(
        define(columns, spec=spec_expr),
        present="array_contains(columns, column_name)",
        in_catalog="spec IS NOT NULL",
        ignored=matches_any(
            "column_name",
            catalog.ignore if ignore_patterns is None else ignore_patterns,
        ),
        is_key="column_name = coalesce(pk_name, '')",
        parent_submitted="coalesce(array_contains(submitted_tables, spec.fk_table_name), false)",
        data_type="spec.data_type",
        spark_type="spec.spark_type",
        required="coalesce(NOT spec.is_nullable, false)",
        is_pk="coalesce(spec.is_pk, false)",
        is_fk="coalesce(spec.is_fk, false)",
        parent_table="spec.fk_table_name",
    ).drop("spec", "columns", "submitted_tables")


def _with_derived_metrics(profile: DataFrame) -> DataFrame:
    return define(
        profile,
        n_nulls="n_rows - n_values",
        n_inserted_nulls="if(required AND NOT is_pk AND NOT is_fk, n_inserted - n_values + n_existing_values, NULL)",
        found_type="""CASE n_values
            WHEN 0 THEN NULL
            WHEN n_integers THEN 'integer'
            WHEN n_numbers THEN 'float'
            WHEN n_dates THEN 'datetime'
            WHEN n_booleans THEN 'boolean'
            ELSE 'text' END""",
    )


def _row_metrics(bundle: Bundle, duplicate_ids: DataFrame) -> list[_MetricSource]:
    row_source = _MetricSource.of(
        bundle.rows,
        TABLE_KEY,
        n_rows="true",
        n_without_key="NOT has_key",
        n_without_system_id="system_id IS NULL",
        n_inserted=IS_INSERTED,
    )
    return [
        row_source,
        _MetricSource.of(duplicate_ids, TABLE_KEY, n_sharing_system_id="n_rows"),
    ]


def _value_metrics(bundle: Bundle) -> list[_MetricSource]:
    value_source = _MetricSource.of(
        typed_values(bundle),
        COLUMN_KEY,
        n_values="true",
        n_integers="kind = 'number' AND id IS NOT NULL",
        n_numbers="kind = 'number'",
        n_dates="kind = 'date'",
        n_booleans="kind = 'boolean'",
        n_not_numeric="number_problem = 'not_numeric'",
        n_not_integer="number_problem = 'not_integer'",
        first_not_numeric="CASE WHEN number_problem = 'not_numeric' THEN row_no END",
        first_not_integer="CASE WHEN number_problem = 'not_integer' THEN row_no END",
    )
    return [
        value_source,
        _MetricSource.of(
            _existing_required_values(bundle), COLUMN_KEY, n_existing_values="true"
        ),
    ]


def _existing_required_values(bundle: Bundle) -> DataFrame:
    """Return the values of required data columns in existing rows, which are usually fewer than inserted rows."""

    def is_required(column: ColumnSpec) -> bool:
        return not (column.is_nullable or column.is_pk or column.is_fk)

    required_expr = (
        f"array_contains({bundle.catalog.column_names(is_required)}, column_name)"
    )
    values = bundle.values.where(
        f"{bundle.catalog.is_named_like(is_required)} AND {required_expr}"
    ).select(VALUE_KEY)
    existing_rows = bundle.rows.where(
        f"row_no IS NOT NULL AND NOT {IS_INSERTED}"
    ).select(ROW_KEY)
    in_existing_row = (
        f"any(column_name IS NULL) OVER (PARTITION BY {', '.join(ROW_KEY)})"
    )
    flagged = define(
        union_allow_missing([values, existing_rows]), in_existing_row=in_existing_row
    )
    return flagged.where("in_existing_row AND column_name IS NOT NULL")


def _metric_aggregates(metric_names: Iterable[str]) -> dict[str, str]:
    return {
        name: f"{'sum' if name.startswith('n_') else 'min'}({name})"
        for name in metric_names
    }


def _with_metrics(frame: DataFrame, sources: Iterable[_MetricSource]) -> DataFrame:
    for source in sources:
        totals = aggregate(source.rows, source.keys, **_metric_aggregates(source.names))
        frame = _fill_null_counts(frame.join(totals, source.keys, "left"), source.names)
    return frame


def _fill_null_counts(frame: DataFrame, metric_names: Iterable[str]) -> DataFrame:
    return define(
        frame,
        **{
            name: f"coalesce({name}, 0)"
            for name in metric_names
            if name.startswith("n_")
        },
    )
