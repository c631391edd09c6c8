"""Read, parse and write exchange documents.

Spark's XML source needs the tags in advance, but these documents have dynamic tags. Instead, a task parses each
document into rows of nested records, one row per bounded chunk, and downstream steps use only built-in expressions.
A large file is never held in a single value: it is processed and stored as one row per *block* of bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tablegate.functions.sql import literal
from tablegate.operators.frames import aggregate, define, skew_join
from tablegate.runtime import materialize_if_any, materialize_with_metrics
from tablegate.sources import xml_records
from tablegate.sources.files import read_uploads, upload_name, write_files

# Serialize the parser with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xml_records)

# A document has one or more parts, usually one. For each part, the valid delivery with the highest id is used.
DOCUMENT_KEY = ["submission_id", "document_id", "n_parts"]
DELIVERY_KEY = [*DOCUMENT_KEY, "part", "delivery_id"]
BLOCK_KEY = [*DELIVERY_KEY, "block"]
# ``content`` holds bytes in ``encoding``, or in the document's declared encoding if ``encoding`` is null.
DOCUMENT_COLUMNS = [
    *BLOCK_KEY,
    "n_blocks",
    "sent_at",
    "file_name",
    "encoding",
    "content",
]
ONE_BLOCK = {"block": "0", "n_blocks": "1"}
# Grouping key for the blocks of one delivery. It works even before ids are assigned.
SOURCE_HASH = f"xxhash64({', '.join(DELIVERY_KEY)}, file_name, sent_at)"

BLOCK_BYTES = 2**20
# Approximate amount of XML that a task parses before emitting records.
PIECE_BYTES = 2**20

# A table element produces one run of records per piece that it spans. ``n_before`` counts the records in its earlier
# runs, and ``first_new`` is the index of the table's first new record if it is in this run.
_PARSED_SCHEMA = """
    piece int, status string, error string, root_tag string,
    runs array<struct<table_no: int, class_name: string, length: string,
        n_before: int, first_new: int, is_last: boolean,
        records: array<struct<id: string, cloned_id: string,
            fields: array<struct<tag: string, type: string, id: string, cloned_id: string, text: string>>>>>>
"""


def documents_from_table(table: DataFrame) -> DataFrame:
    """Convert rows of ``document_id, submission_id, file_name, sent_at, xml_text`` to the document schema."""
    documents = define(table, part="1", n_parts="1", delivery_id="0L", **ONE_BLOCK)
    return define(documents, encoding="'utf-8'", content="binary(xml_text)").select(
        DOCUMENT_COLUMNS
    )


def documents_from_parts(table: DataFrame) -> DataFrame:
    """Convert rows of ``part_id, submission_id, part_no, part_count, file_name, sent_at, xml_text`` to documents.

    Parts with the same ``submission_id``, ``sent_at`` and ``part_count`` belong to the same document.
    """
    parts = table.withColumnsRenamed(
        {"part_no": "part", "part_count": "n_parts", "part_id": "delivery_id"}
    )
    parts = define(
        parts,
        document_id="xxhash64(sent_at, n_parts)",
        encoding="'utf-8'",
        content="binary(xml_text)",
    )
    return define(parts, **ONE_BLOCK).select(DOCUMENT_COLUMNS)


def documents_from_folder(
    spark: SparkSession,
    folder: str,
    encoding: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read documents of any size from an upload folder. ``encoding`` overrides the files' declared encoding."""
    uploads = read_uploads(spark, folder, block_bytes)
    return define(uploads, encoding=f"string({literal(encoding)})").select(
        DOCUMENT_COLUMNS
    )


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Keep one row per block of each delivery. Duplicates are detected by key, and only their content is shuffled."""
    return _deduplicate_blocks(documents)[0]


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each distinct document once, into a row per ``piece`` with ``status``, ``error``, ``root_tag``, ``runs``.

    ``status`` is ``ok``, ``missing``, ``misnumbered`` or ``malformed``. The syntax of the whole document is validated
    before any record is emitted, so an invalid document yields no records. Piece 0 of each block retains the block's
    content, except for valid, complete documents.
    """
    return _read_distinct_blocks(
        documents, partial(_parse_document_blocks, are_usable=False)
    )


def check_documents(documents: DataFrame) -> DataFrame:
    """Compute only the ``status`` and ``error`` of :func:`parse_documents`, which is much cheaper than a full parse.

    Each block is a single piece and keeps its content, so :func:`parse_valid_documents` can parse a subset later.
    """
    return define(_read_distinct_blocks(documents, _judged), piece="0")


def recheck_documents(stored: DataFrame) -> DataFrame:
    """Rerun :func:`check_documents` on deduplicated documents that were valid when stored.

    Only multi-block documents are revalidated, as an interrupted write may have stored only some of their blocks.
    """
    single_block = define(
        stored.where("n_blocks = 1").select(DOCUMENT_COLUMNS),
        status="'ok'",
        error="string(NULL)",
    )
    return define(single_block, piece="0").unionByName(
        check_documents(stored.where("n_blocks > 1"))
    )


def parse_valid_documents(valid_documents: DataFrame) -> DataFrame:
    """Parse documents that passed :func:`check_documents`, like :func:`parse_documents` but dropping ``content``."""
    blocks = define(valid_documents.select(DOCUMENT_COLUMNS), error="string(NULL)")
    multi_block = _sort_blocks(
        define(blocks.where("n_blocks > 1"), source=SOURCE_HASH)
    ).drop("source")
    return _parse_document_blocks(
        blocks.where("n_blocks = 1").union(multi_block), are_usable=True
    ).drop("content")


def write_documents(documents: DataFrame, folder: str) -> None:
    """Write ``submission_id, part, n_parts, content`` as UTF-8 files that :func:`documents_from_folder` can read.

    Part file names include the export timestamp, so parts from different exports are never combined.
    """
    file_name = "concat('submission', if(n_parts > 1, concat('.part-', part, '-of-', n_parts), ''), '.xml')"
    exported_at = f"if(n_parts > 1, TIMESTAMP_NTZ '{datetime.now(UTC):%F %T.%f}', NULL)"
    write_files(
        define(
            documents, name=upload_name("submission_id", file_name, sent_at=exported_at)
        ),
        folder,
    )


def _read_distinct_blocks(
    documents: DataFrame, reader: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate blocks and pass them to ``reader``.

    Blocks of a multi-block document are sorted and include the document-level ``error``.
    """
    deduplicated, has_multi_block = _deduplicate_blocks(documents)
    single_block_results = reader(
        define(deduplicated.where("n_blocks = 1"), error="string(NULL)")
    )
    if not has_multi_block:
        return single_block_results
    multi_block = define(deduplicated.where("n_blocks > 1"), source=SOURCE_HASH)
    sorted_blocks = _sort_blocks(multi_block).select("source", "encoding", "content")
    errors = materialize_if_any(
        sorted_blocks.mapInArrow(
            xml_records.check_blocks, "source bigint, error string"
        )
    )
    with_errors = _sort_blocks(skew_join(multi_block, errors, ["source"], "left"))
    return single_block_results.union(
        reader(with_errors.select(*DOCUMENT_COLUMNS, "error"))
    )


def _judged(blocks: DataFrame) -> DataFrame:
    return blocks.mapInArrow(
        xml_records.validate_blocks,
        _extend_schema(blocks, "status string, error string"),
    )


def _parse_document_blocks(blocks: DataFrame, are_usable: bool) -> DataFrame:
    arrow_type = to_arrow_type(StructType.fromDDL(_PARSED_SCHEMA))
    parse = partial(
        xml_records.parse_blocks,
        outline=arrow_type,
        piece_bytes=PIECE_BYTES,
        are_usable=are_usable,
    )
    return blocks.mapInArrow(parse, _extend_schema(blocks, _PARSED_SCHEMA))


def _extend_schema(blocks: DataFrame, columns: str) -> StructType:
    return StructType(
        blocks.drop("error").schema.toNullable().fields
        + StructType.fromDDL(columns).fields
    )


def _deduplicate_blocks(documents: DataFrame) -> tuple[DataFrame, bool]:
    """Return the deduplicated blocks and whether any document has multiple blocks.

    If there are no duplicates, the plan omits the deduplication branch.
    """
    flagged = aggregate(
        documents, BLOCK_KEY, n="count(*)", is_long="any(n_blocks > 1)"
    ).where("n > 1 OR is_long")
    flagged, metrics = materialize_with_metrics(
        flagged, any_repeated="any(n > 1)", any_long="any(is_long)"
    )
    deduplicated = documents.select(DOCUMENT_COLUMNS)
    if metrics["any_repeated"]:
        duplicate_keys = flagged.where("n > 1").select(BLOCK_KEY)
        value_cols = [name for name in DOCUMENT_COLUMNS if name not in BLOCK_KEY]
        duplicates = documents.join(duplicate_keys, BLOCK_KEY, "left_semi")
        merged = aggregate(
            duplicates, BLOCK_KEY, last=f"max(struct({', '.join(value_cols)}))"
        ).select(*BLOCK_KEY, "last.*")
        deduplicated = (
            documents.join(duplicate_keys, BLOCK_KEY, "left_anti")
            .select(DOCUMENT_COLUMNS)
            .union(merged)
        )
    return deduplicated, bool(metrics["any_long"])


def _sort_blocks(blocks: DataFrame) -> DataFrame:
    """Partition blocks by source and sort them, because XML must be parsed sequentially.

    Spark's sort spills to disk, so a task still holds only a few blocks at a time.
    """
    return blocks.repartition("source").sortWithinPartitions("source", "block")
