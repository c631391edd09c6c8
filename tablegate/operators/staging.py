"""Staging model for submissions: four long-format DataFrames that can hold any table regardless of its schema."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from tablegate.functions.names import snake_case
from tablegate.functions.wire import DEFAULT_FORMAT, ExchangeFormat, has_content
from tablegate.operators.frames import aggregate, define

# Lineage columns of a staged row. Submissions from non-XML sources have no document and a single part.
ORIGIN = ["submission_id", "document_id", "part", "table_no", "class_name"]
# Sorts the values of a submission in the order they were sent.
VALUE_ORDER = "part, table_no, record_no, field_no"


class Staging(NamedTuple):
    """The four staging DataFrames. Each has the :data:`ORIGIN` columns plus those listed below.

    Attributes:
        tables: The declared ``record_count`` and the actual count, ``n_found``.
        columns: ``field_no, column_name, column_type``.
        records: ``record_no, system_id, public_id, is_new``.
        values: ``record_no, field_no, system_id, public_id, column_name, column_type, fk_system_id,
            fk_public_id, column_value``.
    """

    tables: DataFrame
    columns: DataFrame
    records: DataFrame
    values: DataFrame


def adopt(records: DataFrame, values: DataFrame) -> Staging:
    """Convert externally staged rows to :class:`Staging`, using ``record_id`` and ``value_id`` for ordering."""
    records = define(
        _with_default_document_columns(records),
        record_no="record_id",
        is_new="public_id IS NULL",
    )
    values = adopt_values(values)
    tables = aggregate(records, ORIGIN, record_count="count(*)", n_found="count(*)")
    column_key = [*ORIGIN, "field_no", "column_name"]
    # Selecting a string forces a sort-based aggregation, so pre-aggregate to one row per column and type.
    column_types = aggregate(
        values, [*column_key, "column_type"], record_no="min(record_no)"
    )
    columns = aggregate(
        column_types, column_key, column_type="min_by(column_type, record_no)"
    )
    return Staging(tables, columns, records, values)


def adopt_values(values: DataFrame) -> DataFrame:
    """Build only the values DataFrame of :func:`adopt`."""
    return define(
        _with_default_document_columns(values),
        record_no="value_id",
        field_no="0",
        public_id="bigint(NULL)",
    )


def enrich_staging(
    staging: Staging, wire_format: ExchangeFormat = DEFAULT_FORMAT
) -> Staging:
    """Add the metadata stored with the staged rows: table ids, database names and foreign key targets.

    The table id is a hash of the class name, so it is consistent across runs and streams without a shared counter.
    """
    tables, columns, records, values = (
        define(df, table_id="xxhash64(class_name)") for df in staging
    )
    columns = define(
        columns,
        table_name=snake_case("class_name"),
        column_name_underscored=snake_case("column_name"),
        fk_flag=wire_format.is_reference("column_type"),
        fk_table=snake_case(wire_format.parent_class("column_type")),
    )
    return Staging(
        define(tables, table_name=snake_case("class_name")), columns, records, values
    )


def normalize_values(
    values: DataFrame, wire_format: ExchangeFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Clean ``column_value`` according to its wire type, and flag invalid integers as ``malformed``."""
    cleaned = wire_format.clean("column_value", "column_type")
    return define(
        values,
        column_value=cleaned,
        malformed=f"{has_content('column_value')} AND {cleaned} IS NULL",
    )


def _with_default_document_columns(df: DataFrame) -> DataFrame:
    return define(df, document_id="bigint(NULL)", part="1", table_no="0")
