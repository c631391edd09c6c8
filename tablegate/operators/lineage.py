"""Dependency ordering derived from references: record load order and version history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablegate.functions.wire import DEFAULT_FORMAT, ExchangeFormat
from tablegate.operators.frames import skew_join, no_broadcast
from tablegate.operators.graph import find_roots, longest_paths

_RECORD = ["submission_id", "class_name", "system_id"]


def compute_load_order(
    values: DataFrame, exchange_format: ExchangeFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Assign each new staged record a ``wave`` (topological level) so it is inserted after all its new parents.

    The wave is null for records that are part of a reference cycle or depend on one.
    """
    values = values.where("system_id IS NOT NULL")
    records = values.select(_RECORD).distinct()
    references = values.where(
        f"fk_public_id IS NULL AND {exchange_format.is_reference('column_type')}"
    ).selectExpr(
        *_RECORD,
        f"{exchange_format.parent_class('column_type')} AS parent_class",
        "fk_system_id AS parent_id",
    )
    parents = records.toDF("submission_id", "parent_class", "parent_id")
    edges = skew_join(
        references, no_broadcast(parents), parents.columns, "left_semi"
    ).selectExpr(
        "struct(submission_id, class_name, system_id) AS child",
        "struct(submission_id, parent_class AS class_name, parent_id AS system_id) AS parent",
    )
    path_lengths = longest_paths(edges).selectExpr("node.*", "length", "true AS linked")
    return records.join(no_broadcast(path_lengths), _RECORD, "left").selectExpr(
        *_RECORD, "int(if(linked, length, 0)) AS wave"
    )


def version_roots(versions: DataFrame, id_col: str, previous_id_col: str) -> DataFrame:
    """Trace each row's version history and return its ``root_id``, ``depth`` and ``is_latest`` flag."""
    edges = versions.select(
        versions[id_col].alias("node"), versions[previous_id_col].alias("parent")
    )
    superseded = edges.selectExpr("parent AS node", "true AS revised").distinct()
    with_roots = find_roots(edges).join(superseded, "node", "left")
    return with_roots.selectExpr(
        "node", "root AS root_id", "int(depth) AS depth", "revised IS NULL AS is_latest"
    ).withColumnRenamed("node", id_col)
