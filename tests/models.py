"""Pure-Python reference implementations of logic that SQL cannot express, written for clarity rather than speed."""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from decimal import Decimal
from pathlib import Path
from xml import sax

import pyarrow.parquet as pq

NUMBER_PATTERN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def read_table(data_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def to_id(text: str | None) -> int | None:
    if text is None or not NUMBER_PATTERN.fullmatch(text):
        return None
    number = Decimal(text)
    return int(number) if number == int(number) and -(2**63) <= number < 2**63 else None


def clean(text: str, wire_type: str | None) -> str | None:
    if text in ("", "NULL"):
        return None
    if re.match(
        r"java\.lang\.(Integer|Long|Short)$|org\.example\.db\.", wire_type or ""
    ):
        return str(int(Decimal(text))) if NUMBER_PATTERN.fullmatch(text) else None
    return text


@dataclass
class Node:
    tag: str
    attributes: dict[str, str]
    children: list[Node] = field(default_factory=list)
    text: str = ""

    def id(self, attribute: str = "id") -> int | None:
        return to_id(self.attributes.get(attribute))


class _TreeHandler(sax.ContentHandler):
    def __init__(self) -> None:
        super().__init__()
        self.open = [Node("", {})]

    def startElement(self, name, attrs) -> None:
        self.open[-1].children.append(Node(name, dict(attrs)))
        self.open.append(self.open[-1].children[-1])

    def endElement(self, name) -> None:
        self.open.pop()

    def characters(self, content) -> None:
        self.open[-1].text += content


def parse_xml(text: str | None) -> Node | None:
    handler = _TreeHandler()
    try:
        sax.parseString(text or "", handler)
    except sax.SAXParseException:
        return None
    return handler.open[0].children[0]


def parsed_documents(data_dir: str | Path) -> list[dict]:
    """Return deduplicated ``exchange_documents`` rows with their parsed XML ``root`` (None if parsing fails)."""
    rows_by_id = {
        row["document_id"]: row for row in read_table(data_dir, "exchange_documents")
    }
    return [{**row, "root": parse_xml(row["xml_text"])} for row in rows_by_id.values()]


def current_documents(data_dir: str | Path) -> list[dict]:
    valid_documents = [
        document for document in parsed_documents(data_dir) if document["root"]
    ]
    oldest_first = sorted(
        valid_documents,
        key=lambda document: (document["sent_at"], document["document_id"]),
    )
    return list(
        {document["submission_id"]: document for document in oldest_first}.values()
    )


def iter_records(root: Node) -> Iterator[tuple[int, int, str, Node]]:
    for table_no, table in enumerate(root.children, start=1):
        for record_no, record in enumerate(table.children, start=1):
            yield table_no, record_no, table.tag, record


def record_rows(root: Node) -> Iterator[tuple]:
    for *location, record in iter_records(root):
        child_cloned_ids = [
            child.text for child in record.children if child.tag == "clonedId"
        ]
        yield *location, record.id(), to_id(
            record.attributes.get("clonedId", next(iter(child_cloned_ids), None))
        )


def column_rows(root: Node) -> Iterator[tuple]:
    for table_no, table in enumerate(root.children, start=1):
        new_records = [
            record for record in table.children if "clonedId" not in record.attributes
        ]
        for field_no, child in enumerate(
            new_records[0].children if new_records else [], start=1
        ):
            yield table_no, field_no, table.tag, child.tag, child.attributes.get(
                "class"
            )


def value_rows(root: Node) -> Iterator[tuple]:
    for table_no, record_no, class_name, record in iter_records(root):
        for field_no, child in enumerate(record.children, start=1):
            wire_type = child.attributes.get("class")
            field_key = (
                table_no,
                record_no,
                field_no,
                class_name,
                record.id(),
                record.id("clonedId"),
            )
            yield *field_key, child.tag, wire_type, child.id(), child.id(
                "clonedId"
            ), clean(child.text, wire_type)


def parse_helper_cell(cell: str) -> list[str | None] | None:
    """Parse a helper cell character by character and return its items, or None if it is not a valid list."""
    text = cell.strip(" ").removesuffix(",").rstrip(" ")
    if len(text) < 2 or text[0] != "(" or text[-1] != ")":
        return None
    tokens, in_quotes = [""], False
    for character in text[1:-1]:
        in_quotes ^= character == "'"
        if character == "," and not in_quotes:
            tokens.append("")
        else:
            tokens[-1] += character
    items = []
    for token in (token.strip(" ") for token in tokens):
        if token and "'" not in token:
            items.append(None if token == "NULL" else token)
        elif (
            len(token) > 1
            and token[0] == token[-1] == "'"
            and "'" not in token[1:-1].replace("''", "")
        ):
            items.append(token[1:-1].replace("''", "'"))
        else:
            return None
    return items


def longest_paths(edges: set[tuple]) -> dict:
    """Compute each node's longest path length to a root in topological order; None if the node reaches a cycle."""
    parents = {node: set() for edge in edges for node in edge}
    for child, parent in edges:
        parents[child].add(parent)
    lengths: dict = {}
    while ready := [
        node
        for node in parents
        if node not in lengths and parents[node] <= lengths.keys()
    ]:
        lengths.update(
            {
                node: max((lengths[parent] + 1 for parent in parents[node]), default=0)
                for node in ready
            }
        )
    return {node: lengths.get(node) for node in parents}


def parse_csv(text: str, delimiter: str, quoted: bool) -> list[list[str]]:
    quoting = csv.QUOTE_MINIMAL if quoted else csv.QUOTE_NONE
    return [
        row
        for row in csv.reader(
            io.StringIO(text, newline=""), delimiter=delimiter, quoting=quoting
        )
        if row
    ]
