"""Constants of the XML exchange format, and SQL expressions for parsing and escaping its field values."""

from __future__ import annotations

from dataclasses import dataclass

from tablegate.functions.sql import literal, is_in
from tablegate.functions.values import truncate_number

# Format constants: the null marker, the trailer field of a new record, and the integer wire types.
NULL_MARKER = "NULL"
TRAILER_NAME = "clonedId"
TRAILER_TYPE = "java.util.Integer"
INTEGER_WIRE_TYPES = ("java.lang.Short", "java.lang.Integer", "java.lang.Long")
# The audit column populated by the target, and the name and type of its optional empty placeholder field.
STAMP_COLUMN = "date_updated"
STAMP_NAME = "dateUpdated"
STAMP_TYPE = "java.util.Date"

# Characters that are illegal in XML 1.0, even as character references.
FORBIDDEN_IN_XML = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
REPLACEMENT = "\N{REPLACEMENT CHARACTER}"
# A bare carriage return would be read back as a line feed, so it is escaped along with the markup.
XML_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("\r", "&#13;"))


@dataclass(frozen=True)
class ExchangeFormat:
    """Installation-specific format settings: the root tag and the package prefix of the record classes.

    With ``stamp_updates``, new records end in an empty ``dateUpdated`` field if their table has ``date_updated``.
    """

    root_tag: str = "data-upload"
    class_prefix: str = "org.example.db."
    stamp_updates: bool = False

    def is_reference(self, column_type: str) -> str:
        """Return a SQL predicate for wire types that name a record class, which makes the field a foreign key."""
        return (
            f"coalesce(startswith({column_type}, {literal(self.class_prefix)}), false)"
        )

    def parent_class(self, column_type: str) -> str:
        """Return SQL for the class referenced by a foreign key's wire type; it evaluates to null for other types."""
        class_name = f"substring({column_type}, {len(self.class_prefix) + 1})"
        return f"CASE WHEN {self.is_reference(column_type)} THEN {class_name} END"

    def is_integer(self, column_type: str) -> str:
        """Return a SQL predicate for wire types that hold integers, including foreign keys."""
        return f"coalesce({is_in(column_type, INTEGER_WIRE_TYPES)} OR {self.is_reference(column_type)}, false)"

    def clean(self, text: str, column_type: str) -> str:
        """Return SQL that converts empty text and null markers to null, and truncates integer-typed values."""
        normalized = f"CASE WHEN {self.is_integer(column_type)} THEN {truncate_number(text)} ELSE {text} END"
        return f"CASE WHEN {has_content(text)} THEN {normalized} END"


DEFAULT_FORMAT = ExchangeFormat()


def has_content(text: str) -> str:
    """Return a SQL predicate that is false for null, empty text and the null marker."""
    return f"coalesce({text} NOT IN ('', '{NULL_MARKER}'), false)"


def has_forbidden_character(text: str) -> str:
    """Return a SQL predicate for text with an illegal XML character, which :func:`xml_escape` would replace."""
    return f"({text} RLIKE {literal(FORBIDDEN_IN_XML)})"


def xml_escape(text: str) -> str:
    """Return SQL that escapes text as XML element content, replacing illegal characters with U+FFFD."""
    escaped = f"regexp_replace({text}, {literal(FORBIDDEN_IN_XML)}, '{REPLACEMENT}')"
    for character, entity in XML_ESCAPES:
        escaped = f"replace({escaped}, {literal(character)}, '{entity}')"
    escape_pattern = (
        f"[{''.join(character for character, _ in XML_ESCAPES)}{FORBIDDEN_IN_XML[1:]}"
    )
    # Few values need escaping, and one regex search is cheaper than a replace pass per special character.
    return f"if({text} RLIKE {literal(escape_pattern)}, {escaped}, {text})"
