"""Compact the small files that imports, streams and deletes leave in a store, without changing the data."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tablegate.functions.sql import literal
from tablegate.operators.frames import aggregate, define, empty_frame, union_all
from tablegate.runtime import run_concurrently
from tablegate.store import Store, SubmissionTable
from tablegate.store.index import FEW_SHARDS, shard_of, span_of
from tablegate.store.tables import FILE, CompactionGroup

FILE_BYTES = 128 * 2**20
# Cap the output files per pass and the input files per merge to bound the size of the plan on the driver.
MERGES_PER_PASS, FILES_PER_MERGE = 250, 400


class CompactionResult(NamedTuple):
    """Summary of a compaction run.

    Attributes:
        n_superseded: the number of files superseded.
        n_written: the number of replacement files written.
        left_over: superseded files written by an earlier run. No job reads them, so they are safe to delete.
    """

    n_superseded: int
    n_written: int
    left_over: list[str]


def compact(store: Store, file_bytes: int = FILE_BYTES) -> CompactionResult:
    """Merge small files up to ``file_bytes`` and drop empty ones, until each table shard has at most one small file.

    A file is small if it is under half of both ``file_bytes`` and the store's ``file_rows``. Other files are untouched,
    and a second run rewrites nothing. Files with adjacent ids are merged, and the index records the exact id range of
    each output file. Superseded ledger entries are also dropped. The job is safe to interrupt and rerun at any point.
    """
    tables = {table.path: table for table in store.tables()}
    n_superseded = 0
    n_written = 0
    while plan := _plan_merges(
        get_file_stats(store, file_bytes // 2), file_bytes, store.file_rows
    ).take(MERGES_PER_PASS):
        merges = defaultdict(list)
        for path, *merge in plan:
            merges[path].append(CompactionGroup(*merge))
        run_concurrently(
            store.spark,
            [
                partial(_compact_and_vacuum, tables[path], groups)
                for path, groups in merges.items()
            ],
        )
        n_superseded += sum(len(merge.files) for merge in plan)
        n_written += sum(merge.lowest is not None for merge in plan)
    stale_files = run_concurrently(
        store.spark, [table.sweep for table in tables.values()]
    )
    return CompactionResult(
        n_superseded, n_written, sorted(path for paths in stale_files for path in paths)
    )


def get_file_stats(store: Store, below_bytes: int | None = None) -> DataFrame:
    """Return ``table_path, file, n_bytes, n_rows, lowest, highest`` for each active file.

    Only the submission ids are read. If ``below_bytes`` is set, files of that size or larger are skipped unopened.
    """
    schema = f"{FILE} string, n_bytes bigint, submission_id bigint, is_row boolean, table_path string"
    contents = [
        define(table.file_contents(), table_path=literal(table.path))
        for table in store.tables()
    ]
    rows = union_all([empty_frame(store.spark, schema), *contents]).withColumnRenamed(
        FILE, "file"
    )
    return aggregate(
        rows if below_bytes is None else rows.where(f"n_bytes < {below_bytes}"),
        ["table_path", "file", "n_bytes"],
        n_rows="count_if(is_row)",
        lowest="min(submission_id)",
        highest="max(submission_id)",
    )


def _compact_and_vacuum(
    table: SubmissionTable, merges: Sequence[CompactionGroup]
) -> None:
    table.merge_files(merges)
    table.sweep()


def _plan_merges(files: DataFrame, file_bytes: int, file_rows: int) -> DataFrame:
    """Return ``table_path`` and the ``CompactionGroup`` fields for each group of small files or of empty files.

    A shard's small files are bin-packed by cumulative size, in bins of half the target file size. Each file is
    under half the target, so no group exceeds it. Where a single write would have targeted a span rather than
    its individual shards, those shards are treated as one.
    """
    fill_ratio = f"greatest(n_bytes / {file_bytes}, n_rows / {file_rows}, 0.5D / {FILES_PER_MERGE})"
    small_files = define(
        define(files, fill=fill_ratio, shard=shard_of("file")).where("fill < 0.5"),
        span=span_of("shard"),
    )
    with_shards = define(
        small_files,
        shards="collect_set(shard) OVER (PARTITION BY table_path, span, n_rows = 0)",
    )
    resharded = define(
        with_shards,
        shard=f"if(size(shards) > {FEW_SHARDS} OR array_contains(shards, span), span, shard)",
    )
    partition_key = "table_path, shard, n_rows = 0"
    start_offset = f"sum(fill) OVER (PARTITION BY {partition_key} ORDER BY lowest, highest, file) - fill"
    with_offsets = define(resharded, start=start_offset)
    groups = aggregate(
        define(with_offsets, place=f"struct({partition_key}, floor(2 * start))"),
        ["table_path", "place"],
        files="collect_list(file)",
        lowest="min(lowest)",
        highest="max(highest)",
        n_rows="sum(n_rows)",
    )
    bounds = {
        bound: f"if(n_rows = 0, NULL, coalesce({bound}, 0))"
        for bound in ("lowest", "highest")
    }
    return define(groups.where("size(files) > 1 OR n_rows = 0"), **bounds).drop(
        "place", "n_rows"
    )
