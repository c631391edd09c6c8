"""Load delimited files into plain Parquet tables with inferred types, without using a catalog."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablegate.functions.sql import typed_literal, quote_identifier, literal, is_in
from tablegate.functions.values import as_boolean, as_id, as_type, is_number
from tablegate.operators.frames import aggregate, define
from tablegate.paths import folder_name, path_exists
from tablegate.runtime import run_concurrently, scratch_scope
from tablegate.sources.delimited import (
    DelimitedSource,
    Quoting,
    csv_line,
    read_delimited,
)

# Field values that are read as null, whether quoted or not.
NULL_TEXTS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN")


def load_table(
    spark: SparkSession,
    sources: Sequence[DelimitedSource],
    warehouse: str,
    name: str,
    overwrite: bool = False,
    max_columns: int | None = None,
) -> DataFrame:
    """Load files into ``<warehouse>/tables/<name>``, matching columns by header, and return the table.

    A column is inferred as bigint, double or boolean if all its values parse as that type, and as string otherwise.
    Short records are padded with nulls; those with too many fields are written to ``<warehouse>/quarantine/<name>``.
    Unless ``overwrite`` is set, an existing table is left unchanged and ``FileExistsError`` is raised.

    Spark cannot store names that differ only in case, so later duplicates get a numeric suffix, and every column keeps
    its original ``header`` in its metadata. All columns are loaded unless ``max_columns`` is set: if the files have
    more distinct column names than that, the files with the least common names are quarantined and the rest are loaded.
    """
    path = f"{warehouse}/tables/{folder_name(name)}"
    if not overwrite and path_exists(spark, path):
        raise FileExistsError(f"The table {name!r} exists already.")
    infer_integers = all(source.quoting != Quoting.NON_NUMERIC for source in sources)
    with scratch_scope(spark):
        header_expr = "transform(header, (name, position) -> if(name != '', name, concat('column_', position + 1)))"
        records = define(read_delimited(spark, sources), header=header_expr)
        columns = _most_common_columns(records, infer_integers, max_columns)
        if max_columns is not None and len(columns) > max_columns:
            allowed_columns = typed_literal(
                [column.name for column in columns[:max_columns]], "array<string>"
            )
            has_extra_columns = f"size(array_except(header, {allowed_columns})) > 0"
            line = csv_line("coalesce(fields, header)")
            records = define(
                records,
                rejected=f"coalesce(rejected, CASE WHEN {has_extra_columns} THEN {line} END)",
            )
            columns = _most_common_columns(records, infer_integers, max_columns)
        if not columns:
            raise ValueError(f"No file of the table {name!r} has a usable header.")
        typed = _cast_columns(
            records.where("rejected IS NULL AND fields IS NOT NULL"), columns
        )
        rejected = records.where("rejected IS NOT NULL").selectExpr(
            "file", "rejected AS record"
        )
        mode = "overwrite" if overwrite else "errorifexists"
        typed.write.parquet(path, mode)
        rejected.write.parquet(f"{warehouse}/quarantine/{folder_name(name)}", mode)
    return spark.read.schema(typed.schema).parquet(path)


def load_tables(
    spark: SparkSession,
    sources: Mapping[str, Sequence[DelimitedSource]],
    warehouse: str,
    overwrite: bool = False,
) -> dict[str, DataFrame]:
    """Load several tables concurrently with :func:`load_table`."""
    loads = [
        partial(load_table, spark, files, warehouse, name, overwrite)
        for name, files in sources.items()
    ]
    return dict(zip(sources, run_concurrently(spark, loads)))


def describe_table(table: DataFrame) -> DataFrame:
    """Return control totals for a loaded table: ``column_name, data_type, n_rows, n_nulls, n_distinct, total``.

    ``total`` is the sum for numeric columns, the count of true values for booleans, and the total length for strings.
    """
    total_templates = {
        "bigint": "CAST({} AS decimal(28))",
        "double": "{}",
        "boolean": "int({})",
        "string": "length({})",
    }
    headers = {
        field.name: field.metadata.get("header", field.name) for field in table.schema
    }
    stats_exprs = [
        f"""named_struct(
            'column_name', {literal(headers[name])}, 'data_type', '{data_type}', 'n_rows', count(*),
            'n_nulls', count_if({quote_identifier(name)} IS NULL), 'n_distinct', count(DISTINCT {quote_identifier(name)}),
            'total', coalesce(double(sum({total_templates[data_type].format(quote_identifier(name))})), 0))"""
        for name, data_type in table.dtypes
    ]
    return table.selectExpr(f"array({', '.join(stats_exprs)}) AS facts").selectExpr(
        "inline(facts)"
    )


def _most_common_columns(
    records: DataFrame, infer_integers: bool, limit: int | None
) -> list[Row]:
    """Return ``name, position, data_type`` for all columns, or the top ``limit + 1`` by file count if limited."""
    values = records.where("rejected IS NULL").selectExpr(
        "fields", "posexplode(header) AS (position, name)"
    )
    type_checks = {
        "bigint": f"NOT contains(text, '.') AND {as_id('text')} IS NOT NULL",
        "double": is_number("text"),
        "boolean": f"{as_boolean('text')} IS NOT NULL",
    }
    if not infer_integers:
        del type_checks["bigint"]
    when_clauses = " ".join(
        f"WHEN every(text IS NULL OR {check}) THEN '{name}'"
        for name, check in type_checks.items()
    )
    columns = aggregate(
        define(values, text=_normalize_nulls("get(fields, position)")),
        ["name"],
        position="min(position)",
        n_files="count_if(fields IS NULL)",
        data_type=f"CASE {when_clauses} ELSE 'string' END",
    )
    if limit is None:
        return columns.collect()
    return columns.orderBy(F.desc("n_files"), "position", "name").take(limit + 1)


def _cast_columns(records: DataFrame, columns: Sequence[Row]) -> DataFrame:
    columns = sorted(columns, key=lambda column: (column.position, column.name))
    raw_values = records.selectExpr(
        *(
            f"get(fields, int(array_position(header, {literal(column.name)})) - 1) AS text_{index}"
            for index, column in enumerate(columns)
        )
    )
    return raw_values.select(
        *(
            F.expr(as_type(_normalize_nulls(f"text_{index}"), column.data_type)).alias(
                name, metadata={"header": column.name}
            )
            for index, (column, name) in enumerate(
                zip(columns, _deduplicate_headers(column.name for column in columns))
            )
        )
    )


def _deduplicate_headers(headers: Iterable[str]) -> Iterator[str]:
    headers, used_names = list(headers), set()
    reserved_names = {header.lower() for header in headers}
    for header in headers:
        name, suffix = header, 1
        while name.lower() in used_names or (
            suffix > 1 and name.lower() in reserved_names
        ):
            suffix += 1
            name = f"{header}_{suffix}"
        used_names.add(name.lower())
        yield name


def _normalize_nulls(expr: str) -> str:
    return f"if({is_in(expr, NULL_TEXTS)}, NULL, {expr})"
