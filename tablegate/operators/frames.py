"""General-purpose DataFrame transformations that are robust to key skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablegate.functions.sql import typed_literal
from tablegate.runtime import materialize

# Rows are assigned to parts by hash. At this average row count per part, the probability of an empty part is 2e-22.
MIN_PART_ROWS = 50


def define(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression."""
    return frame.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def aggregate(
    frame: DataFrame, keys: Sequence[str], /, **expressions: str
) -> DataFrame:
    """Group by the keys and compute the named SQL aggregates."""
    return frame.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in expressions.items())
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, frames)


def union_allow_missing(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with different columns. Grouping the result joins any number of them in one shuffle."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), frames)


def missing_keys(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys in ``expected`` but not ``actual``, using map-side aggregation and one shuffle."""
    combined = expected.selectExpr(*keys, "false AS _present").union(
        actual.selectExpr(*keys, "true")
    )
    return (
        aggregate(combined, keys, _present="bool_or(_present)")
        .where("NOT _present")
        .drop("_present")
    )


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that Catalyst knows is empty, so joins and unions with it are optimized away."""
    return spark.sql(
        f"SELECT blank.* FROM (SELECT {typed_literal({}, schema)} AS blank) WHERE false"
    )


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect schema-level metadata, raising an error rather than truncating if it exceeds ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit:,} {description}.")
    return rows


def skew_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame with one that has few rows per key.

    Adaptive query execution splits a skewed join partition across tasks, but only if both sides come directly from
    a shuffle and nothing downstream relies on the join's partitioning. An aggregation on the same keys before
    or after the join silently prevents this. Adding a hash of the keys as an extra join key gives the join its
    own partitioning, so it can always be split. Small sides are still broadcast, based on their runtime size.
    """
    return (
        with_key_hash(rows, keys)
        .join(with_key_hash(other, keys), ["_hash", *keys], how)
        .drop("_hash")
    )


def no_broadcast(frame: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a side with one row per submitted row or value is never broadcast.

    Spark would estimate its size from its files, and a million such rows can compress to below the broadcast threshold.
    """
    return frame.hint("merge")


def number_rows(
    frame: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Assign 1-based row numbers within each group without sorting a whole group in one task.

    Rows are range-partitioned by the global sort order and numbered within each partition. Only the first group
    in a partition can continue from an earlier one, so there is at most one offset per partition to broadcast.
    The group columns must not contain nulls. If ``group_cols`` is empty, rows are numbered globally.
    """
    keys = ["_all", *group_cols]
    partitioned = materialize(
        define(
            frame.repartitionByRange(*group_cols, *order_by),
            _all="0",
            _range="spark_partition_id()",
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .count()
        .select(
            *group_cols,
            "_range",
            F.sum("count").over(preceding_window).alias("_offset"),
        )
        .where("_offset > 0")
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("_range", *group_cols).orderBy(*order_by)
    )
    numbered = partitioned.withColumn(output_col, local_row_number).join(
        F.broadcast(offsets), [*group_cols, "_range"], "left"
    )
    return define(
        numbered, **{output_col: f"{output_col} + coalesce(_offset, 0)"}
    ).select(*frame.columns, output_col)


def split_by_size(
    rows: DataFrame,
    group_cols: Sequence[str],
    text_col: str,
    row_key: Sequence[str],
    target_bytes: int,
) -> DataFrame:
    """Hash each group into ``n_parts`` parts of about ``target_bytes`` bytes of text, numbered from 1 in ``part``.

    The lookup contains only the groups that need splitting. It is materialized first, so Spark knows its actual
    size and can broadcast it when it is small, which avoids shuffling the rows.
    """
    parts_by_size = f"ceil(sum(octet_length({text_col})) / {target_bytes})"
    part_counts = aggregate(
        rows,
        group_cols,
        n_parts=f"int(least({parts_by_size}, count(*) DIV {MIN_PART_ROWS}))",
    )
    with_counts = skew_join(
        rows, materialize(part_counts.where("n_parts > 1")), group_cols, "left"
    )
    with_counts = define(with_counts, n_parts="coalesce(n_parts, 1)")
    return define(
        with_counts, part=f"int(pmod(xxhash64({', '.join(row_key)}), n_parts)) + 1"
    )


def with_key_hash(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a 64-bit ``_hash`` of the keys."""
    # Cast integer keys to bigint, because equal integers of different widths hash differently.
    key_exprs = (
        (
            f"bigint({key})"
            if isinstance(frame.schema[key].dataType, IntegralType)
            else key
        )
        for key in keys
    )
    return frame.selectExpr("*", f"xxhash64({', '.join(key_exprs)}) AS _hash")
