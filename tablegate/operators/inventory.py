"""Record listings, row counts and referential integrity checks for the staging relations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.functions.names import snake_case
from tablegate.functions.sql import literal
from tablegate.functions.wire import DEFAULT_FORMAT, ExchangeFormat
from tablegate.operators.frames import aggregate, define, skew_join, number_rows


def list_records(
    records: DataFrame,
    submission_id: int | None = None,
    table_name: str | None = None,
    system_id: int | None = None,
    stored_order: Sequence[str] = ("part", "table_no", "record_no"),
) -> DataFrame:
    """Return the records matching the filters, with their ``table_name`` and a ``line_no`` within their submission.

    Lines are ordered by table name, then system id, then the ``stored_order`` columns.
    """
    filtered = define(records, table_name=snake_case("class_name"))
    for name, value in {
        "submission_id": submission_id,
        "table_name": table_name,
        "system_id": system_id,
    }.items():
        if value is not None:
            filtered = filtered.where(f"{name} = {literal(value)}")
    order_by = ["table_name", F.asc_nulls_last("system_id"), *stored_order]
    return number_rows(filtered, ["submission_id"], order_by, "line_no")


def submission_tables(records: DataFrame) -> DataFrame:
    """Return the distinct ``submission_id, table_name`` pairs in the records."""
    return records.selectExpr(
        "submission_id", f"{snake_case('class_name')} AS table_name"
    ).distinct()


def staging_counts(records: DataFrame, values: DataFrame) -> DataFrame:
    """Count the rows of each staging relation per submission, and the submissions with rows in that relation."""

    def count_groups_and_rows(
        rows: DataFrame, keys: list[str], group_relation: str, row_relation: str
    ) -> DataFrame:
        group_sizes = aggregate(rows, ["submission_id", *keys], size="count(*)")
        totals = aggregate(
            group_sizes,
            ["submission_id"],
            **{group_relation: "count(*)", row_relation: "sum(size)"},
        )
        return totals.unpivot(
            "submission_id", [group_relation, row_relation], "relation", "n_rows"
        )

    counts = count_groups_and_rows(
        records, ["class_name"], "content_tables", "content_records"
    ).union(
        count_groups_and_rows(
            values, ["class_name", "column_name"], "content_columns", "content_values"
        )
    )
    # At most four rows. Counting n_rows instead of * gives both uses of counts the same plan, so the shuffle is reused.
    submission_counts = aggregate(counts, ["relation"], n_submissions="count(n_rows)")
    return counts.join(F.broadcast(submission_counts), "relation")


def audit_references(
    records: DataFrame,
    values: DataFrame,
    exchange_format: ExchangeFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Count, per column, the references that match no record, multiple records, or one with a different public id."""
    column_key = ["submission_id", "class_name", "column_name"]
    join_keys = ["submission_id", "parent_class", "fk_system_id"]
    references = define(
        values.where(
            f"fk_system_id IS NOT NULL AND {exchange_format.is_reference('column_type')}"
        ),
        parent_class=exchange_format.parent_class("column_type"),
    )
    reference_counts = aggregate(
        references,
        [*column_key, "parent_class", "fk_system_id", "fk_public_id"],
        n_values="count(*)",
    )
    targets = aggregate(
        records.selectExpr(
            "submission_id",
            "class_name AS parent_class",
            "system_id AS fk_system_id",
            "public_id",
        ),
        join_keys,
        n_targets="count(*)",
        target_public_id="max(public_id)",
    )
    audited = define(
        skew_join(reference_counts, targets, join_keys, "left"),
        problem="""CASE
            WHEN n_targets IS NULL THEN 'missing'
            WHEN n_targets > 1 THEN 'ambiguous'
            WHEN NOT target_public_id <=> fk_public_id THEN 'public_id_differs' END""",
    )
    return aggregate(
        audited.where("problem IS NOT NULL"),
        [*column_key, "problem"],
        n_values="sum(n_values)",
        n_keys="count(DISTINCT fk_system_id)",
    )
