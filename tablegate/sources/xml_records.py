"""Stream-parse XML into record batches within a task, with memory usage independent of document size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa


class RecordReader:
    """Incremental parser for a well-formed document that removes each record from the tree once it is complete."""

    def __init__(self, encoding: str | None) -> None:
        # Expat feeds the tree builder directly, because ElementTree's own parser would rewrite prefixed tags.
        builder = TreeBuilder()
        self._parser = expat.ParserCreate(encoding)
        self._parser.buffer_text = True
        self._parser.StartElementHandler, self._parser.EndElementHandler = (
            builder.start,
            builder.end,
        )
        self._parser.CharacterDataHandler = builder.data
        self._document = builder.start("document", {})
        self._table_no = 1
        self._n_before = 0
        self._follows_new = False

    @property
    def root_tag(self) -> str | None:
        return next((root.tag for root in self._document), None)

    def feed(self, data: memoryview, is_final: bool) -> list[tuple]:
        """Parse a chunk and return the runs of completed records, each with its table's position and attributes."""
        self._parser.Parse(data, is_final)
        runs = []
        for root in self._document:
            n_closed = len(root) if is_final else max(len(root) - 1, 0)
            runs += [
                self._take_run(table, position < n_closed)
                for position, table in enumerate(root)
            ]
            del root[:n_closed]
        return runs

    def _take_run(self, table: Element, is_last: bool) -> tuple:
        records = [*map(_parse_record, table if is_last else table[:-1])]
        del table[: len(records)]
        new_indices = (
            index
            for index, (_, cloned_id, _) in enumerate(records)
            if cloned_id is None
        )
        first_new_index = None if self._follows_new else next(new_indices, None)
        run = (
            self._table_no,
            table.tag,
            table.get("length"),
            self._n_before,
            first_new_index,
            is_last,
            records,
        )
        if is_last:
            self._table_no, self._n_before, self._follows_new = (
                self._table_no + 1,
                0,
                False,
            )
        else:
            self._n_before += len(records)
            self._follows_new |= first_new_index is not None
        return run


def find_syntax_error(blocks: Iterable[memoryview], encoding: str | None) -> str | None:
    """Return the parse error, or None if the blocks form one well-formed document. Fast, as no tree is built."""
    parser = expat.ParserCreate(encoding)
    try:
        for block in blocks:
            parser.Parse(block, False)
        parser.Parse(b"", True)
    except (expat.ExpatError, LookupError, ValueError) as error:
        return str(error)
    return None


def check_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``source, error`` for each malformed document. A document's blocks must arrive in order."""
    rows = (
        row
        for batch in batches
        for row in zip(
            batch["source"].to_pylist(), batch["encoding"].to_pylist(), batch["content"]
        )
    )
    for (source, encoding), blocks in groupby(rows, key=itemgetter(0, 1)):
        if error := find_syntax_error(
            (memoryview(content.as_buffer()) for *_, content in blocks), encoding
        ):
            yield pa.record_batch({"source": [source], "error": [error]})


def validate_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set each block's ``status`` and ``error`` as :func:`parse_blocks` would, without building records."""
    for batch in batches:
        results = [
            _find_block_error(block, data) or ("ok", None)
            for block, data in _iter_blocks(batch)
        ]
        status, error = (
            pa.array([result[i] for result in results], pa.string()) for i in (0, 1)
        )
        yield batch.drop_columns(["error"]).append_column(
            "status", status
        ).append_column("error", error)


def parse_blocks(
    batches: Iterable[pa.RecordBatch],
    outline: pa.StructType,
    piece_bytes: int,
    are_usable: bool,
) -> Iterator[pa.RecordBatch]:
    """Parse each block into one row per chunk, replacing the block's ``error`` with the chunk's ``outline`` fields.

    A document's blocks must arrive in order and, if there are several, each must carry the document-level error.
    If ``are_usable`` is set, the blocks are already validated, so validation is skipped and their content is dropped.
    """
    reader = None

    def parse_chunks(
        block: dict, data: memoryview | None
    ) -> Iterator[tuple[int, tuple]]:
        nonlocal reader
        if not are_usable and (block_error := _find_block_error(block, data)):
            yield 0, (0, *block_error, None, None)
            return
        if block["block"] == 0:
            reader = RecordReader(block["encoding"])
        for chunk_index, start in enumerate(
            chain([0], range(piece_bytes, len(data), piece_bytes))
        ):
            is_final = block["block"] + 1 == block[
                "n_blocks"
            ] and start + piece_bytes >= len(data)
            runs = reader.feed(chunk := data[start : start + piece_bytes], is_final)
            yield len(chunk), (chunk_index, "ok", None, reader.root_tag, runs)

    def build_output_batch(
        batch: pa.RecordBatch, pending: list[tuple]
    ) -> pa.RecordBatch:
        row_indices, content_indices, outlines = zip(*pending)
        metadata = batch.drop_columns(["content", "error"]).take(pa.array(row_indices))
        content = batch["content"].take(pa.array(content_indices, pa.int64()))
        parsed = pa.RecordBatch.from_struct_array(pa.array(outlines, outline))
        names = [*metadata.schema.names, "content", *parsed.schema.names]
        return pa.record_batch([*metadata.columns, content, *parsed.columns], names)

    for batch in batches:
        pending, pending_bytes = [], 0
        for row_index, (block, data) in enumerate(_iter_blocks(batch)):
            for n_bytes, (chunk_index, status, *rest) in parse_chunks(block, data):
                keep_content = (
                    chunk_index == 0
                    and not are_usable
                    and (block["n_parts"] > 1 or status != "ok")
                )
                pending.append(
                    (
                        row_index,
                        row_index if keep_content else None,
                        (chunk_index, status, *rest),
                    )
                )
                if (pending_bytes := pending_bytes + n_bytes) >= piece_bytes:
                    yield build_output_batch(batch, pending)
                    pending, pending_bytes = [], 0
        if pending:
            yield build_output_batch(batch, pending)


def _iter_blocks(batch: pa.RecordBatch) -> Iterator[tuple[dict, memoryview | None]]:
    blocks = batch.select(
        ["encoding", "part", "n_parts", "block", "n_blocks", "error"]
    ).to_pylist()
    return zip(
        blocks,
        (
            memoryview(content.as_buffer()) if content.is_valid else None
            for content in batch["content"]
        ),
    )


def _find_block_error(block: dict, data: memoryview | None) -> tuple[str, str] | None:
    if not 1 <= block["part"] <= block["n_parts"]:
        return "misnumbered", f"There is no part {block['part']} of {block['n_parts']}"
    if data is None:
        return "missing", "The document has no text"
    error = (
        block["error"]
        if block["n_blocks"] > 1
        else find_syntax_error([data], block["encoding"])
    )
    return ("malformed", error) if error else None


def _parse_record(element: Element) -> tuple:
    fields = [
        (
            f.tag,
            f.get("class"),
            f.get("id"),
            f.get("clonedId"),
            "".join(f.itertext()) if len(f) else f.text or "",
        )
        for f in element
    ]
    return element.get("id"), element.get("clonedId"), fields
