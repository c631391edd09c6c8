"""Strict validation and parsing of text as numbers, ids, dates and booleans.

Spark's built-in casts are too lenient for an importer: they trim spaces and accept ``1e3``, ``NaN`` and
``yes``. Every cast here is therefore guarded by a regex, and invalid text yields null, never an error.
"""

from __future__ import annotations

from tablegate.functions.sql import literal

NUMBER = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
WHOLE_NUMBER = r"\A[+-]?[0-9]+(?:\.0+)?\z"
BOOLEAN = r"\A(?i:true|false)\z"
DATE_TEXT = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"

# The maximum value of each catalog integer type.
INTEGER_LIMITS = {"smallint": 2**15 - 1, "integer": 2**31 - 1, "bigint": 2**63 - 1}
NUMBER_TYPES = (*INTEGER_LIMITS, "numeric")
# The catalog's date and timestamp types.
TIME_TYPES = ("date", "timestamp without time zone", "timestamp with time zone")


def is_number(text: str) -> str:
    """Check whether the text consists only of an optional sign, digits and an optional fractional part."""
    return f"({text} RLIKE {literal(NUMBER)})"


def is_whole_number(text: str) -> str:
    """Check whether the text is a number whose fractional part is absent or zero."""
    return f"({text} RLIKE {literal(WHOLE_NUMBER)})"


def as_integer(text: str, spark_type: str) -> str:
    """Parse a whole number exactly as the given integer type; null if it is out of range."""
    return f"CASE WHEN {is_whole_number(text)} THEN try_cast(substring_index({text}, '.', 1) AS {spark_type}) END"


def as_id(text: str) -> str:
    """Parse text as a bigint id: ``12``, ``012`` and ``12.0`` all yield 12, and ``3.5`` yields null."""
    return as_integer(text, "bigint")


def fits_integer_type(value: str, data_type: str) -> str:
    """Check whether a bigint is within the range of a catalog integer type; false if it is null."""
    cases = " ".join(
        f"WHEN '{name}' THEN {limit}L" for name, limit in INTEGER_LIMITS.items()
    )
    return (
        f"coalesce(greatest({value}, ~{value}) <= CASE {data_type} {cases} END, false)"
    )


def truncate_number(text: str) -> str:
    """Truncate a numeric string of any length toward zero, stripping any plus sign and leading zeros."""
    digits = f"trim(LEADING '+-0' FROM substring_index({text}, '.', 1))"
    signed = f"CASE WHEN {digits} = '' THEN '0' ELSE concat(if(startswith({text}, '-'), '-', ''), {digits}) END"
    return f"CASE WHEN {is_number(text)} THEN {signed} END"


def overflows_decimal(text: str, precision: str, scale: str) -> str:
    """Check whether a number exceeds the precision after rounding half away from zero to the scale.

    The check compares digit strings, because precision and scale vary by row and may exceed Spark's 38-digit limit.
    """
    digits = f"trim(LEADING '+-0' FROM {text})"
    int_digits = f"length(substring_index({digits}, '.', 1))"
    max_int_digits = f"({precision} - {scale})"
    threshold = f"concat(repeat('9', {max_int_digits}), '.', repeat('9', {scale}), '5')"
    overflows = f"{int_digits} > {max_int_digits} OR {int_digits} = {max_int_digits} AND {digits} >= {threshold}"
    return f"({is_number(text)} AND ({overflows}))"


def as_boolean(text: str) -> str:
    """Parse ``true`` or ``false`` (case-insensitive) as a boolean."""
    return f"CASE WHEN {text} RLIKE {literal(BOOLEAN)} THEN length({text}) = length('true') END"


def as_time(text: str, spark_type: str = "timestamp_ntz") -> str:
    """Parse ``YYYY-MM-DD`` with optional ``HH:MM:SS`` as a date or timestamp. Timezone-aware timestamps assume UTC."""
    normalized = (
        f"concat(rpad({text}, 19, ' 00:00:00'), 'Z')"
        if spark_type == "timestamp"
        else text
    )
    return f"CASE WHEN {text} RLIKE {literal(DATE_TEXT)} THEN try_cast({normalized} AS {spark_type}) END"


def as_type(text: str, spark_type: str) -> str:
    """Cast text to the given Spark type. Decimals round half away from zero; strings are unchanged."""
    if spark_type in ("smallint", "int", "bigint"):
        return as_integer(text, spark_type)
    if spark_type == "double" or spark_type.startswith("decimal"):
        return f"CASE WHEN {is_number(text)} THEN try_cast({text} AS {spark_type}) END"
    if spark_type in ("date", "timestamp", "timestamp_ntz"):
        return as_time(text, spark_type)
    if spark_type == "boolean":
        return as_boolean(text)
    return text


def spark_type_of(data_type: str, precision: str, scale: str) -> str:
    """Map a catalog type to a Spark type name. Types with no Spark equivalent fall back to ``string``."""
    return f"""CASE
        WHEN {data_type} IN ('smallint', 'bigint', 'boolean', 'date') THEN {data_type}
        WHEN {data_type} = 'integer' THEN 'int'
        WHEN {data_type} = 'numeric' AND ({precision} IS NULL OR {scale} IS NULL) THEN 'decimal(38,18)'
        WHEN {data_type} = 'numeric' AND {precision} <= 38 THEN format_string('decimal(%d,%d)', {precision}, {scale})
        WHEN {data_type} = 'timestamp without time zone' THEN 'timestamp_ntz'
        WHEN {data_type} = 'timestamp with time zone' THEN 'timestamp'
        ELSE 'string' END"""
