"""Compare staged submissions with their previous revisions.

Each diff function takes ``pairs`` of ``prev_id, next_id`` and compares all pairs at once. Submissions are reduced
to the data being compared before they are joined, and unpaired submissions are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablegate.functions.wire import DEFAULT_FORMAT, ExchangeFormat
from tablegate.operators.frames import aggregate, define, skew_join
from tablegate.operators.reduction import apply_bloom_filter
from tablegate.operators.staging import VALUE_ORDER
from tablegate.runtime import materialize

PAIR_KEY = ["prev_id", "next_id"]


def revision_pairs(events: DataFrame, records: DataFrame) -> DataFrame:
    """Return the distinct revision pairs from register events where both submissions have staged records."""
    revision_events = events.where(
        "event_type = 'register' AND previous_id != submission_id"
    )
    pairs = revision_events.selectExpr(
        "previous_id AS prev_id", "submission_id AS next_id"
    ).distinct()
    staged = skew_join(
        _explode_pairs(pairs),
        records.select("submission_id").distinct(),
        ["submission_id"],
        "left_semi",
    )
    return materialize(
        aggregate(staged, PAIR_KEY, n_sides="count(*)")
        .where("n_sides = 2")
        .select(PAIR_KEY)
    )


def diff_tables(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Return the classes whose record count changed. The count is null if a revision lacks the class."""
    counts = aggregate(
        _filter_to_paired_submissions(records, pairs),
        ["submission_id", "class_name"],
        fact="count(*)",
    )
    changed = _join_revisions(pairs, counts, ["class_name"]).where("NOT prev <=> next")
    return changed.selectExpr(
        *PAIR_KEY, "class_name", "prev AS prev_count", "next AS next_count"
    )


def diff_columns(
    pairs: DataFrame, values: DataFrame, wire: ExchangeFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return the columns that were added or removed, or whose type or referenced table changed.

    A column's type is taken from its first value.
    """
    column_key = ["class_name", "column_name"]
    column_types = aggregate(
        _filter_to_paired_submissions(values, pairs),
        ["submission_id", *column_key],
        fact=f"min_by(struct(column_type), struct({VALUE_ORDER}))",
    )
    changed = _join_revisions(pairs, column_types, column_key).where(
        "NOT prev <=> next"
    )
    return changed.selectExpr(
        *PAIR_KEY,
        *column_key,
        "CASE WHEN prev IS NULL THEN 'added' WHEN next IS NULL THEN 'removed' ELSE 'changed' END AS change",
        "prev.column_type AS prev_type",
        "next.column_type AS next_type",
        f"{wire.parent_class('prev.column_type')} AS prev_fk_class",
        f"{wire.parent_class('next.column_type')} AS next_fk_class",
    )


def table_digests(records: DataFrame) -> DataFrame:
    """Compute an order-independent ``digest`` per submission and class by summing the hashes of its public ids."""
    hash_sum = "sum(if(public_id IS NULL, 0, CAST(xxhash64(public_id) AS decimal(28))))"
    return aggregate(records, ["submission_id", "class_name"], digest=hash_sum)


def diff_records(
    pairs: DataFrame, records: DataFrame, digests: DataFrame | None = None
) -> DataFrame:
    """Return the public ids that appear in only one of the two revisions.

    Records of classes whose :func:`table_digests` match in both revisions are filtered out during the scan.
    """
    table_key = ["submission_id", "class_name"]
    class_digests = (table_digests(records) if digests is None else digests).selectExpr(
        *table_key, "digest AS fact"
    )
    changed = _join_revisions(pairs, class_digests, ["class_name"]).where(
        "coalesce(prev, 0) != coalesce(next, 0)"
    )
    changed_tables = materialize(
        _explode_pairs(changed.select(*PAIR_KEY, "class_name"))
    )
    public_ids = apply_bloom_filter(
        records.where("public_id IS NOT NULL").select(*table_key, "public_id"),
        changed_tables,
        table_key,
    ).distinct()
    id_presence = aggregate(
        skew_join(public_ids, changed_tables, table_key),
        [*PAIR_KEY, "class_name", "public_id"],
        in_prev="any(submission_id = prev_id)",
        in_next="any(submission_id = next_id)",
    )
    change_expr = "if(in_next, 'added', 'removed') AS change"
    return id_presence.where("in_prev != in_next").selectExpr(
        *PAIR_KEY, "class_name", "public_id", change_expr
    )


def diff_values(
    pairs: DataFrame, values: DataFrame, wire: ExchangeFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Return the fields present in both revisions whose cleaned text or foreign key changed."""
    field_key = ["class_name", "system_id", "column_name"]
    content_expr = (
        f"struct({wire.clean('column_value', 'column_type')} AS text, fk_system_id)"
    )
    fields = aggregate(
        _filter_to_paired_submissions(values.where("system_id IS NOT NULL"), pairs),
        ["submission_id", *field_key],
        content=f"max_by({content_expr}, struct({VALUE_ORDER}))",
    )
    # Only the newer revision is replicated per pair, so a large submission with many revisions is read once.
    next_fields = skew_join(
        fields.selectExpr("submission_id AS next_id", *field_key, "content AS next"),
        pairs,
        ["next_id"],
    )
    joined = skew_join(
        next_fields,
        fields.selectExpr("submission_id AS prev_id", *field_key, "content AS prev"),
        ["prev_id", *field_key],
    )
    return joined.where("NOT prev <=> next").selectExpr(
        *PAIR_KEY,
        *field_key,
        "prev.text AS prev_value",
        "next.text AS next_value",
        "prev.fk_system_id AS prev_fk_id",
        "next.fk_system_id AS next_fk_id",
    )


def _explode_pairs(pairs: DataFrame) -> DataFrame:
    return define(
        pairs, submission_id="explode(array_distinct(array(prev_id, next_id)))"
    )


def _filter_to_paired_submissions(df: DataFrame, pairs: DataFrame) -> DataFrame:
    return skew_join(
        df,
        _explode_pairs(pairs).select("submission_id").distinct(),
        ["submission_id"],
        "left_semi",
    )


def _join_revisions(pairs: DataFrame, df: DataFrame, keys: list[str]) -> DataFrame:
    """Return each pair's ``fact`` values as ``prev`` and ``next``, like a full outer join that scans ``df`` once."""
    return aggregate(
        skew_join(df, _explode_pairs(pairs), ["submission_id"]),
        [*PAIR_KEY, *keys],
        prev="max(CASE WHEN submission_id = prev_id THEN fact END)",
        next="max(CASE WHEN submission_id = next_id THEN fact END)",
    )
