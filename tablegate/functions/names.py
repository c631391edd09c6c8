"""Case conversion between database and exchange format naming conventions, and glob matching of names."""

from __future__ import annotations

import fnmatch
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from tablegate.functions.sql import literal


def lower_case(text: str, like: str | None = None) -> str:
    """Convert text to lower case, with an ASCII fast path. If given, ``like`` is checked for ASCII instead of ``text``.

    The first call to Spark's ``lower`` in each JVM spends seconds loading Unicode tables, which names rarely need.
    """
    return f"if({_is_ascii(like or text)}, translate({text}, '{ascii_uppercase}', '{ascii_lowercase}'), lower({text}))"


def upper_case(text: str) -> str:
    """Convert text to upper case, with the same ASCII fast path as :func:`lower_case`."""
    return f"if({_is_ascii(text)}, translate({text}, '{ascii_lowercase}', '{ascii_uppercase}'), upper({text}))"


def snake_case(name: str) -> str:
    """Convert a name to snake_case, e.g. ``PhysicalSamples`` to ``physical_samples``."""
    return lower_case(f"regexp_replace({name}, '(?!^)([A-Z])', '_$1')", like=name)


def build_snake_case_map(names: Iterable[str]) -> dict[str, str]:
    """Precompute :func:`snake_case` for the ASCII names, since a map lookup is cheaper than converting each row."""
    return {
        name: re.sub("(?!^)([A-Z])", r"_\1", name).lower()
        for name in names
        if name.isascii()
    }


def pascal_case(name: str) -> str:
    """Convert a name to PascalCase, e.g. ``physical_samples`` to ``PhysicalSamples``."""
    capitalised = (
        f"concat({upper_case('left(word, 1)')}, {lower_case('substring(word, 2)')})"
    )
    return f"array_join(transform(split({name}, '_'), word -> {capitalised}), '')"


def camel_case(name: str) -> str:
    """Convert a name to camelCase, e.g. ``sample_group_id`` to ``sampleGroupId``."""
    first_word = f"substring_index({name}, '_', 1)"
    return f"concat({first_word}, {pascal_case(f'substring({name}, length({first_word}) + 1)')})"


def matches_any(name: str, patterns: Iterable[str]) -> str:
    """Check whether the whole name matches any of the glob patterns (case-sensitive)."""
    return (
        "("
        + " OR ".join(["false", *(_matches(name, pattern) for pattern in patterns)])
        + ")"
    )


def _is_ascii(text: str) -> str:
    return f"length({text}) = octet_length({text})"


def _matches(name: str, pattern: str) -> str:
    if simple_glob := re.fullmatch(r"(\*?)([^*?\[]*)(\*?)", pattern):
        sql_functions = {
            ("", ""): "equal_null",
            ("", "*"): "startswith",
            ("*", ""): "endswith",
            ("*", "*"): "contains",
        }
        return f"{sql_functions[simple_glob[1], simple_glob[3]]}({name}, {literal(simple_glob[2])})"
    anchored_regex = r"\A" + fnmatch.translate(pattern) + r"\z"
    return f"{name} RLIKE {literal(anchored_regex)}"
