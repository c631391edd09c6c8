"""Parquet tables whose rows are replaced and deleted by submission.

One file per submission would create millions of small files. Instead, each write distributes its submissions across
files of bounded size, and a change rewrites only the affected files, located through :mod:`tablegate.store.index`. Each
replacement file is written to a temporary location and then renamed into place, so a file always contains either its
old or its new rows. A table supports only one writer at a time.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from typing import ClassVar, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablegate.functions.sql import is_in
from tablegate.operators.frames import aggregate, define, empty_frame, skew_join
from tablegate.paths import (
    temporary_folder,
    hadoop_path,
    matching_paths,
    path_exists,
    put_in_place,
    read_metadata,
    visible_names,
    write_metadata,
)
from tablegate.runtime import LARGE_ROW_OPTIONS, PARQUET_OPTIONS, materialize
from tablegate.store.batch import Batch
from tablegate.store.index import (
    EMPTY_EXTENT,
    Extent,
    Segment,
    common_shard,
    partition_exprs,
    segment_name,
    list_segments,
    write_of,
)

ROWS_PER_FILE = 2_000_000
# Deletes process this many segments at a time, so the driver never holds the full file list of a large batch.
SEGMENTS_PER_PASS = 1_000
# Batches with up to this many ids are broadcast to avoid shuffling the stored rows.
BROADCAST_IDS = 500_000

# Helper columns: a row's file path relative to the table, and that file's index among the files being rewritten.
FILE, _FILE_NO = "_stored_in", "_file_no"

# Maps each write id created by this process to its table path. Files from other writes are never removed.
_own_writes: dict[str, str] = {}


class CompactionGroup(NamedTuple):
    """Files of one span to compact into a single file, with their id range (None if they have no rows)."""

    files: Sequence[str]
    lowest: int | None
    highest: int | None


class _TableMetadata(NamedTuple):
    """Metadata stored alongside the data files. ``hidden`` lists the files and write ids that readers must skip."""

    last_write: int = 0
    highest_id: int = 0
    hidden: Sequence[str] = ()


@dataclass(frozen=True)
class SubmissionTable:
    """A table in a store. Its files are sorted by ``submission_id`` and then by ``order``.

    ``bulky`` marks a table whose rows are large because they hold file contents.
    """

    spark: SparkSession
    path: str
    schema: str
    order: Sequence[str] = ()
    file_rows: int = ROWS_PER_FILE
    bulky: bool = False

    # Number of components in a data file's path relative to the table root.
    _depth: ClassVar[int] = 3

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def index(self, batch: Batch) -> list[Segment]:
        """Return the segments that may contain rows of the batch, oldest first."""
        segments = (
            list_segments(self.spark, self.path, batch.extent) if self.exists() else ()
        )
        return sorted(
            segment
            for segment in segments
            if batch.may_have(segment.lowest, segment.highest)
        )

    def highest_id(self) -> int:
        """Return the high-water mark: no submission with a higher id has ever been written to the table."""
        return self._note().highest_id

    def read(self, batch: Batch | None = None) -> DataFrame:
        """Read all rows, or only those of a batch. The DataFrame is valid until the next delete or compaction."""
        return self._present(self._stored(batch))

    def read_around(self, batch: Batch) -> DataFrame:
        """Read a superset of the batch's rows, for callers whose own joins filter out the other submissions."""
        return self._present(self._around(batch).drop(FILE))

    def append(
        self, rows: DataFrame, batch: Batch | None = None, clustered: bool = False
    ) -> str:
        """Append rows and return the write id. Extra columns are dropped and missing ones are filled with nulls.

        Passing the ``batch`` that the rows belong to saves a pass over them. Set ``clustered`` to skip the shuffle
        when each task already holds rows for only a few partition directories.
        """
        rows = self._conform(rows)
        batch = batch or Batch.mentioned_in(rows)
        write_id = self._begin_write(batch.extent)
        partitioned_df = rows if clustered else batch.deal(rows)
        self._write(
            define(partitioned_df, **partition_exprs(batch.extent, write_id)),
            self.path,
            "shard",
            "ids",
        )
        return write_id

    def replace(self, batch: Batch, rows: DataFrame, clustered: bool = False) -> str:
        """Overwrite all of the batch's rows with ``rows``, which must not be read from this table."""
        self.delete(batch)
        return self.append(rows, batch, clustered)

    def replace_and_read(
        self, batch: Batch, rows: DataFrame, clustered: bool = False
    ) -> DataFrame:
        """Call :meth:`replace` and return a scan of only the new files."""
        write_id = self.replace(batch, rows, clustered)
        return self._scan(
            [
                segment.folder
                for segment in self.index(batch)
                if segment.write == write_id
            ]
        ).drop(FILE)

    def delete(self, batch: Batch) -> None:
        """Delete the batch's rows, including those in superseded files."""
        self._delete_from(self.index(batch), batch)

    def update(self, batch: Batch, rows: DataFrame) -> None:
        """Upsert a few rows per submission. Unlike with :meth:`replace`, they may be derived from this table.

        New rows are written to the file that held the old ones, so a submission's rows are never temporarily missing.
        """
        if self.index(batch) and (files := self._files_of(batch, self._around(batch))):
            existing_df = self._scan(files)
            target_files_df = aggregate(
                existing_df, ["submission_id"], **{FILE: f"min({FILE})"}
            )
            updates_df = materialize(
                self._conform(rows).join(target_files_df, "submission_id", "left")
            )
            unchanged_df = existing_df.join(batch.ids, "submission_id", "left_anti")
            self._rewrite(
                files, unchanged_df.unionByName(updates_df.where(f"{FILE} IS NOT NULL"))
            )
            rows = updates_df.where(f"{FILE} IS NULL")
        self.append(rows, batch, batch.is_narrow)

    def insert_new(
        self, rows: DataFrame, key: Sequence[str], batch: Batch | None = None
    ) -> None:
        """Append the rows whose key does not yet exist for their submission. ``rows`` must already be deduplicated."""
        batch = batch or Batch.mentioned_in(rows)
        self.append(rows.join(self.read(batch), list(key), "left_anti"), batch)

    def files(self) -> DataFrame:
        """Return ``FILE, n_bytes`` for each active file without opening it."""
        listing_df = self.spark.read.format("binaryFile").load(
            self.path, recursiveFileLookup=True
        )
        return self._in_use(
            self._with_file(listing_df, n_bytes=F.col("length"))
        ).select(FILE, "n_bytes")

    def file_contents(self) -> DataFrame:
        """Return ``FILE, n_bytes, submission_id, is_row`` for each active row, plus one placeholder row per file."""
        ids_df = self.spark.read.schema("submission_id bigint").parquet(
            self.path, recursiveFileLookup=True
        )
        rows = self._in_use(
            self._with_file(ids_df, n_bytes=F.col("_metadata.file_size"))
        )
        files_df = define(self.files(), submission_id="bigint(NULL)", is_row="false")
        return files_df.unionByName(define(rows, is_row="true"))

    def merge_files(self, merges: Sequence[CompactionGroup]) -> None:
        """Compact each group of files into one new file. Groups with no rows produce no file.

        Readers skip the new files until all are written, and skip the old ones from then on. A failure at any point
        therefore neither loses nor duplicates rows.
        """
        hidden = self._note().hidden
        shards = [common_shard(group.files) for group in merges]
        plan = [
            {
                FILE: file,
                "_merge": group_idx,
                "_shard": shards[group_idx],
                "_lowest": group.lowest,
                "_highest": group.highest,
            }
            for group_idx, group in enumerate(merges)
            for file in group.files
            if group.lowest is not None
        ]
        if plan:
            write_id = self._begin_write(EMPTY_EXTENT)
            self._hide([*hidden, write_id])
            rows = self._scan_as_written([entry[FILE] for entry in plan])
            # The caller limits the number of files, so the plan is small enough to broadcast.
            joined_df = rows.join(
                F.broadcast(self.spark.createDataFrame(pa.Table.from_pylist(plan))),
                FILE,
            )
            output_df = define(
                joined_df,
                shard="_shard",
                ids=segment_name("_lowest", "_highest", write_id, "_merge"),
            )
            self._write(
                self._worth_keeping(output_df.drop(*plan[0]).repartition("ids")),
                self.path,
                "shard",
                "ids",
            )
        self._hide([*hidden, *(file for group in merges for file in group.files)])

    def sweep(self) -> list[str]:
        """Delete the superseded files written by this process, and return the paths of the remaining ones.

        The remaining files stay on disk, hidden from all readers, until the owner of the store deletes them.
        """
        hidden, remaining_files = self._note().hidden, []
        for name in hidden:
            pattern = name if "/" in name else f"shard=*/ids=*_{name}_*/*.parquet"
            for file in (
                "/".join(path.split("/")[-3:])
                for path in matching_paths(self.spark, self.path, pattern)
            ):
                if not self._remove_if_own(file):
                    remaining_files.append(file)
        if remaining_files != list(hidden):
            self._hide(remaining_files)
        return [f"{self.path}/{file}" for file in remaining_files]

    @property
    def _stored_schema(self) -> str:
        """The physical schema of the data files."""
        return self.schema

    def _present(self, stored_df: DataFrame) -> DataFrame:
        """Convert the rows stored in the files to the table's logical rows."""
        return stored_df

    def _worth_keeping(self, stored_df: DataFrame) -> DataFrame:
        """Return the rows that compaction must retain. The input is partitioned by ``ids``, the target segment."""
        return stored_df

    def _stored(self, batch: Batch | None) -> DataFrame:
        if batch is None:
            return self._in_use(self._scan([""] * self.exists())).drop(FILE)
        return (
            batch.keep(self._around(batch)) if self.exists() else self._scan([])
        ).drop(FILE)

    def _around(self, batch: Batch) -> DataFrame:
        """Scan the batch's id range, pruning files with the index and skipping data with Parquet statistics."""
        rows = self._in_use(
            self._scan([segment.folder for segment in self.index(batch)])
        )
        return _filter_by_id_range(rows, batch)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_frame(self.spark, f"{self._stored_schema}, {FILE} string")
        reader = self.spark.read.schema(self._stored_schema)
        return self._with_file(
            reader.parquet(
                *(f"{self.path}/{path}" for path in paths), recursiveFileLookup=True
            )
        )

    def _scan_as_written(self, files: Sequence[str]) -> DataFrame:
        """Read files with their merged schema, so a rewrite preserves columns that are not in the current schema."""
        return self._with_file(
            self.spark.read.parquet(
                *(f"{self.path}/{file}" for file in files), mergeSchema=True
            )
        )

    def _with_file(self, scan_df: DataFrame, **more: Column) -> DataFrame:
        relative_path = F.substring_index(
            scan_df.metadataColumn("_metadata").file_path, "/", -self._depth
        )
        return scan_df.withColumns(
            {FILE: F.replace(relative_path, F.lit("%25"), F.lit("%")), **more}
        )

    def _in_use(self, rows: DataFrame) -> DataFrame:
        hidden = self._note().hidden
        return (
            rows.where(
                f"NOT {is_in(FILE, hidden)} AND NOT {is_in(write_of(FILE), hidden)}"
            )
            if hidden
            else rows
        )

    def _delete_from(self, entries: Sequence[Segment], batch: Batch) -> None:
        for chunk in batched(entries, SEGMENTS_PER_PASS):
            if files := self._files_of(
                batch, self._scan([segment.folder for segment in chunk])
            ):
                retained_df = _join_batch_ids(
                    self._scan_as_written(files), batch, "left_anti"
                )
                # Files of a bulky table have many row groups, so each may be split across several tasks.
                self._rewrite(
                    files,
                    retained_df,
                    clustered=_should_broadcast(batch) and not self.bulky,
                )

    def _files_of(self, batch: Batch, rows: DataFrame) -> list[str]:
        """Collect the files that contain rows of the batch. These are a subset of the files Spark has just listed."""
        batch_df = _join_batch_ids(_filter_by_id_range(rows, batch), batch, "left_semi")
        return [file for (file,) in batch_df.select(FILE).distinct().collect()]

    def _rewrite(
        self, files: Sequence[str], rows: DataFrame, clustered: bool = False
    ) -> None:
        """Overwrite each file with the rows assigned to it, oldest first. No file changes until all are staged.

        ``clustered`` means the rows are still in the tasks that read them, so most files need no shuffle.
        """
        file_index_df = self.spark.createDataFrame(
            pa.table({FILE: files, _FILE_NO: range(len(files))})
        )
        indexed_df = rows.join(F.broadcast(file_index_df), FILE).drop(FILE)
        with temporary_folder(self.spark, self.path) as temp_dir:
            part_files = self._draft(
                indexed_df if clustered else indexed_df.repartition(_FILE_NO),
                temp_dir,
                "rows",
            )
            if split_indices := [
                file_idx for file_idx, paths in part_files.items() if len(paths) > 1
            ]:
                part_files |= self._draft(
                    indexed_df.where(is_in(_FILE_NO, split_indices)).repartition(
                        _FILE_NO
                    ),
                    temp_dir,
                    "whole",
                )
            staged_files = {
                files[file_idx]: staged_path
                for file_idx, (staged_path,) in part_files.items()
            }
            empty_file = None
            if len(staged_files) < len(files):
                rows.drop(FILE).limit(0).write.parquet(f"{temp_dir}/no_rows")
                (empty_file,) = matching_paths(
                    self.spark, temp_dir, "no_rows/*.parquet"
                )
            for file in sorted(files, key=Segment.at):
                put_in_place(
                    self.spark,
                    staged_files.get(file, empty_file),
                    f"{self.path}/{file}",
                    file not in staged_files,
                )

    def _draft(self, rows: DataFrame, folder: str, name: str) -> dict[int, list[str]]:
        """Stage rows by file index, and return the part files for each index, one per task that wrote to it."""
        self._write(rows, f"{folder}/{name}", _FILE_NO)
        part_files = {}
        for path in matching_paths(self.spark, folder, f"{name}/*/*.parquet"):
            part_files.setdefault(
                int(path.split("/")[-2].removeprefix(f"{_FILE_NO}=")), []
            ).append(path)
        return part_files

    def _remove_if_own(self, file: str) -> bool:
        segment = Segment.at(file)
        if segment.write not in _own_writes or not f"{self.path}/".startswith(
            f"{_own_writes[segment.write]}/"
        ):
            return False
        file_system, file_path = hadoop_path(self.spark, f"{self.path}/{file}")
        removed = file_system.delete(file_path, False)
        if not visible_names(self.spark, f"{self.path}/{segment.folder}"):
            file_system.delete(file_path.getParent(), True)
        return removed

    def _note(self) -> _TableMetadata:
        return _TableMetadata(**read_metadata(self.spark, f"{self.path}/_table.json"))

    def _save(self, note: _TableMetadata) -> None:
        write_metadata(self.spark, f"{self.path}/_table.json", note._asdict())

    def _hide(self, hidden: Sequence[str]) -> None:
        self._save(self._note()._replace(hidden=hidden))

    def _begin_write(self, extent: Extent) -> str:
        """Advance the high-water mark and return a write id that sorts after all earlier ones, even with clock skew."""
        metadata = self._note()
        sequence_number = max(metadata.last_write + 1, time.time_ns() // 1000)
        self._save(
            metadata._replace(
                last_write=sequence_number,
                highest_id=max(metadata.highest_id, extent.highest),
            )
        )
        write_id = f"{sequence_number}-{uuid.uuid4().hex[:8]}"
        _own_writes[write_id] = self.path
        return write_id

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.to(StructType.fromDDL(self.schema))

    def _write(self, rows: DataFrame, folder: str, *partition_cols: str) -> None:
        options = {
            **(LARGE_ROW_OPTIONS if self.bulky else PARQUET_OPTIONS),
            "maxRecordsPerFile": 0 if _FILE_NO in partition_cols else self.file_rows,
            # A unique attempt directory stops this job from committing task output left by a job whose driver died.
            "mapreduce.job.application.attempt.id": uuid.uuid4().int % 2**31,
        }
        sorted_df = rows.sortWithinPartitions(
            *partition_cols, "submission_id", *self.order
        )
        sorted_df.write.options(**options).partitionBy(*partition_cols).parquet(
            folder, "append"
        )


def _filter_by_id_range(rows: DataFrame, batch: Batch) -> DataFrame:
    return rows.where(
        f"submission_id BETWEEN {batch.extent.lowest}L AND {batch.extent.highest}L"
    )


def _should_broadcast(batch: Batch) -> bool:
    return batch.extent.n_ids <= BROADCAST_IDS


def _join_batch_ids(rows: DataFrame, batch: Batch, how: str) -> DataFrame:
    """Semi-join or anti-join stored rows with the submission ids of a batch."""
    if _should_broadcast(batch):
        return rows.join(F.broadcast(batch.ids), "submission_id", how)
    return skew_join(rows, batch.ids, ["submission_id"], how)
