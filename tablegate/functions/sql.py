"""Helpers for safely embedding Python values and identifiers in Spark SQL expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable

# The dollar sign is escaped because Spark substitutes ${...} before it parses a statement.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: str | int | None) -> str:
    """Render a string, integer, boolean or None as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_STRING_ESCAPES)}'"
    return str(value)


def quote_identifier(name: str) -> str:
    """Quote a column name so that dots, spaces and brackets are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def is_in(expression: str, values: Iterable[str | int]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "false"


def typed_literal(value: object, data_type: str) -> str:
    """Render a nested Python value as an expression of the given type, which Catalyst constant-folds to a literal."""
    return f"from_json({literal(json.dumps(value))}, {literal(data_type)})"
