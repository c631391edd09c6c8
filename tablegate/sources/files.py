"""Read and write whole files, using a naming convention that maps each upload to its submission.

An upload is named ``[<submission id>~[<document id>~][<UTC time>~]]<file name>``, for example
``17~sites.xlsx`` or ``17~204~20240131T120000~sites.xml``. If the submission id is missing, the import allocates one.
The document id defaults to a hash of the name, and the time to the file's modification time. Parts of a split
document have a suffix like ``.part-2-of-5.xml``. The file name may be percent-encoded. Names that exceed file system
limits are stored in a manifest in the folder. Files whose name starts with a dot are treated as incomplete.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tablegate.functions.sql import literal
from tablegate.operators.frames import define, empty_frame
from tablegate.paths import listed_files, matching_paths, path_exists, qualified_path
from tablegate.runtime import (
    LARGE_ROW_OPTIONS,
    materialize,
    materialize_if_any,
    materialize_with_metrics,
)

MANIFEST = ".manifest/names"
# An encoded name of this length, prefixed with two ids and a timestamp, fits the usual 255-byte limit.
MAX_NAME_BYTES = 190
# Files of up to this many blocks are not split, which avoids a shuffle. Larger ones are read at about TASK_BYTES per task.
WHOLE_FILE_BLOCKS = 6
TASK_BYTES = 128 * 2**20

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_PREFIX_PATTERN = r"\A(-?[0-9]+)~(?:(-?[0-9]+)~)?(?:([0-9]{8}T[0-9]{6,12})~)?"
_PART_PATTERN = r"\.part-([0-9]{1,9})-of-([0-9]{1,9})(?=\.[^.]*\z)"
_TIME_FORMAT = "yyyyMMdd'T'HHmmssSSSSSS"
_LAST_SEGMENT = "substring_index(path, '/', -1)"


def upload_name(
    submission_id: str, file_name: str, document_id: str = "NULL", sent_at: str = "NULL"
) -> str:
    """Return SQL that builds a file's upload name. ``file_name`` must be short enough to fit in a path."""
    timestamp = f"date_format({sent_at}, {literal(_TIME_FORMAT)})"
    return f"concat_ws('~', {submission_id}, {document_id}, {timestamp}, {encode_file_name(file_name)})"


def deliver(files: DataFrame, folder: str) -> None:
    """Write rows of ``submission_id, document_id, file_name, sent_at, content`` to an upload folder.

    :func:`read_uploads` restores each name exactly. A name that is too long for a path, or that matches the part
    suffix pattern, is written to the manifest first, and the file is stored under the name's SHA-256 hash.
    """
    is_safe_name = f"length({encode_file_name('file_name')}) <= {MAX_NAME_BYTES} AND NOT file_name RLIKE {literal(_PART_PATTERN)}"
    name_or_hash = f"if({is_safe_name}, file_name, sha2(file_name, 256))"
    uploads = define(
        files, name=upload_name("submission_id", name_or_hash, "document_id", "sent_at")
    )
    manifest_entries = uploads.where(f"NOT ({is_safe_name})").select(
        "name", "file_name"
    )
    if not manifest_entries.isEmpty():
        manifest_entries.distinct().write.parquet(f"{folder}/{MANIFEST}", "append")
    write_files(uploads, folder)


def encode_file_name(name: str) -> str:
    """Return SQL that percent-encodes a name, making it a single path segment on any file system."""
    return f"replace(replace(url_encode({name}), '+', '%20'), '*', '%2A')"


def decode_file_name(name: str) -> str:
    """Return SQL that reverses :func:`encode_file_name`. Names that are not percent-encoded are unchanged."""
    return f"coalesce(try_url_decode(replace({name}, '+', '%2B')), {name})"


def read_uploads(
    spark: SparkSession, folder: str, block_bytes: int | None = None
) -> DataFrame:
    """Read every file in a folder as ``submission_id, document_id, part, n_parts, file_name, sent_at, content``.

    Both ids are null if the name has no submission id. The ``delivery_id`` of a part is its file's modification time.
    With ``block_bytes``, a large file is read in parallel as ``n_blocks`` rows, one per ``block``.
    """
    files = spark.read.format("binaryFile").load(folder)
    split_threshold = block_bytes and block_bytes * WHOLE_FILE_BLOCKS
    all_files = with_empty_files(files, listed_files(files)).unionByName(
        read_underscore_files(spark, folder, split_threshold)
    )
    if block_bytes is None:
        return as_uploads(all_files, folder)
    blocks = define(
        all_files.where(f"length <= {split_threshold}"), block="0", n_blocks="1"
    )
    large_files, metrics = materialize_with_metrics(
        all_files.where(f"length > {split_threshold}").drop("content"),
        n_bytes="sum(length)",
    )
    if metrics["n_bytes"]:
        blocks = blocks.unionByName(
            _read_blocks(
                large_files, folder, block_bytes, -(-metrics["n_bytes"] // TASK_BYTES)
            )
        )
    return as_uploads(blocks, folder, "block", "n_blocks")


def stream_files(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream new files from a folder, excluding empty files and those handled by :func:`read_underscore_files`."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
    )
    return accept_late_files(reader).load(folder)


def with_empty_files(files: DataFrame, listing: DataFrame) -> DataFrame:
    """Add the empty files that Spark lists but does not scan, so they are reported. ``listing.path`` holds URIs."""
    names = listing.selectExpr(f"{decode_file_name(_LAST_SEGMENT)} AS path")
    unscanned = materialize_if_any(
        names.join(files.selectExpr(f"{_LAST_SEGMENT} AS path"), "path", "left_anti")
    )
    return files.unionByName(
        define(
            unscanned,
            modificationTime="timestamp(NULL)",
            length="0L",
            content="binary('')",
        )
    )


def read_underscore_files(
    spark: SparkSession, folder: str, max_bytes: int | None = None
) -> DataFrame:
    """Read files whose name starts with an underscore. Spark's readers ignore these, so tasks open them directly.

    Files larger than ``max_bytes`` have null content and must be read by the caller.
    """
    names = {
        posixpath.basename(path) for path in matching_paths(spark, folder, "_*")
    } - {"_SUCCESS"}
    if not names:
        return empty_frame(spark, _FILE_SCHEMA)
    uri = arrow_uri(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(_FILE_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            if (
                file_info := file_system.get_file_info(posixpath.join(root, name))
            ).is_file:
                with file_system.open_input_file(file_info.path) as stream:
                    content = (
                        stream.read()
                        if max_bytes is None or file_info.size <= max_bytes
                        else None
                    )
                yield pa.record_batch(
                    [[name], [file_info.mtime], [file_info.size], [content]], schema
                )

    return spark.createDataFrame(pa.table({"name": sorted(names)})).mapInArrow(
        read_partition, _FILE_SCHEMA
    )


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a URI that PyArrow can open on the executors."""
    return qualified_path(spark, path).replace("s3a://", "s3://", 1)


def accept_late_files(reader: DataStreamReader) -> DataStreamReader:
    """Raise ``maxFileAge`` so a file stream does not skip files over a week older than the newest one seen."""
    return reader.option("maxFileAge", "36500d")


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to the file ``name`` under a folder, from the executors.

    Spark's built-in writers do not support custom file names. Here each file is written atomically under a
    deterministic name, so task retries are idempotent.
    """
    uri = arrow_uri(files.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                target_path = posixpath.join(root, name)
                parent_folder = posixpath.dirname(target_path)
                file_system.create_dir(parent_folder)
                temp_path = posixpath.join(parent_folder, f".{uuid.uuid4().hex}")
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, target_path)
            yield batch.select(["name"])

    output_files = files.selectExpr("name", "CAST(content AS binary) AS content")
    output_files.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()


def as_uploads(files: DataFrame, folder: str, *extra_cols: str) -> DataFrame:
    """Convert files from ``folder`` to the :func:`read_uploads` schema, passing through ``extra_cols``."""

    def extract_group(pattern: str, group: int) -> str:
        return f"nullif(regexp_extract(name, {literal(pattern)}, {group}), '')"

    spark = files.sparkSession
    manifest = f"{folder}/{MANIFEST}"
    schema = "name string, file_name string"
    names = (
        spark.read.schema(schema).parquet(manifest)
        if path_exists(spark, manifest)
        else empty_frame(spark, schema)
    )
    uploads = define(files, name=_LAST_SEGMENT).join(names.distinct(), "name", "left")
    uploads = define(
        uploads, given_id=f"try_cast({extract_group(_PREFIX_PATTERN, 1)} AS bigint)"
    )
    uploads = define(
        uploads, whole_name=f"regexp_replace(name, {literal(_PART_PATTERN)}, '')"
    )
    name_hash = (
        "if(given_id IS NULL, NULL, shiftrightunsigned(xxhash64(whole_name), 1))"
    )
    sent_at = f"to_timestamp_ntz(rpad({extract_group(_PREFIX_PATTERN, 3)}, 21, '0'), {literal(_TIME_FORMAT)})"
    has_timestamp = f"try_to_timestamp(rpad({extract_group(_PREFIX_PATTERN, 3)}, 21, '0'), {literal(_TIME_FORMAT)}) IS NOT NULL"
    modified_at = "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01')"
    file_name = f"regexp_replace(whole_name, {literal(_PREFIX_PATTERN)}, '')"
    return uploads.selectExpr(
        "given_id AS submission_id",
        f"coalesce(try_cast({extract_group(_PREFIX_PATTERN, 2)} AS bigint), {name_hash}) AS document_id",
        f"coalesce(int({extract_group(_PART_PATTERN, 1)}), 1) AS part",
        f"coalesce(int({extract_group(_PART_PATTERN, 2)}), 1) AS n_parts",
        f"coalesce(file_name, {decode_file_name(file_name)}) AS file_name",
        f"if({has_timestamp}, {sent_at}, {modified_at}) AS sent_at",
        "content",
        "if(name = whole_name, 0, coalesce(unix_micros(modificationTime), 0)) AS delivery_id",
        *extra_cols,
    )


def _read_blocks(
    files: DataFrame, folder: str, block_bytes: int, n_tasks: int
) -> DataFrame:
    uri = arrow_uri(files.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for index, (path, block) in enumerate(
                zip(batch["path"].to_pylist(), batch["block"].to_pylist())
            ):
                with file_system.open_input_file(
                    posixpath.join(root, posixpath.basename(path))
                ) as stream:
                    content = stream.read_at(block_bytes, block * block_bytes)
                yield batch[index : index + 1].append_column(
                    "content", pa.array([content], pa.binary())
                )

    with_counts = define(files, n_blocks=f"int((length - 1) DIV {block_bytes}) + 1")
    blocks = define(
        with_counts, block="explode(sequence(0, n_blocks - 1))"
    ).repartition(n_tasks, "path", "block")
    with_content = blocks.mapInArrow(
        read_partition, StructType([*blocks.schema]).add("content", "binary")
    )
    return materialize(with_content, options=LARGE_ROW_OPTIONS)
