from __future__ import annotations

from pathlib import Path

import pytest

from tablegate import Batch, Store, compact, remove
from tablegate.plans import compaction
from tablegate.store import SubmissionTable, tables
from tablegate.store.index import IDS_PER_SHARD, Extent
from tests.helpers import collect_multiset, data_files, collect_sorted
from tests.samples import documents


def deliver(
    table: SubmissionTable, first_id: int, n_submissions: int = 2, n_rows: int = 1
) -> None:
    """Append one batch of submissions as a single file."""
    df = table.spark.range(0, n_submissions * n_rows, 1, 1).selectExpr(
        f"{first_id} + id DIV {n_rows} AS submission_id",
        f"xxhash64(id, {first_id}) AS document_id",
    )
    extent = Extent(
        n_submissions,
        first_id,
        first_id + n_submissions - 1,
        [first_id // IDS_PER_SHARD],
    )
    table.append(df, Batch(df, extent), clustered=True)


@pytest.fixture
def scattered(store) -> SubmissionTable:
    """Return a table of four small files, with all rows deleted from the last one."""
    for first_id in (0, 2, 4, 6):
        deliver(store.deliveries, first_id)
    store.deliveries.delete(Batch.of_ids(store.spark, [6, 7]))
    return store.deliveries


def test_remove_scans_and_rewrites_only_affected_files_after_200_small_batches(
    spark, catalog, store, monkeypatch
):
    values_table = store.staging["values"]
    scanned_files = set()
    original_scan = SubmissionTable._scan
    for batch_no in range(200):
        deliver(values_table, 10**8 + 2 * batch_no)

    def remove_and_count_files(*ids: int) -> tuple[int, int]:
        files_before = data_files(values_table.path)
        scanned_files.clear()
        remove(store, catalog, ids)
        return len(scanned_files), len(files_before - data_files(values_table.path))

    def spy_scan(table, paths):
        df = original_scan(table, paths)
        scanned_files.update(df.inputFiles())
        return df

    monkeypatch.setattr(SubmissionTable, "_scan", spy_scan)
    assert remove_and_count_files(10**8 + 77) == (1, 1)
    assert remove_and_count_files(10**8, 10**8 + 1, 10**8 + 390) == (2, 2)
    assert compact(store) == (200, 1, []) and len(data_files(values_table.path)) == 1
    (segment,) = values_table.index(Batch.of_ids(spark, [10**8 + 9]))
    assert (segment.lowest, segment.highest) == (10**8 + 2, 10**8 + 399)
    assert (
        remove_and_count_files(10**8 + 9) == (1, 1)
        and values_table.read().count() == 395
    )


def test_compaction_merges_to_target_size_within_shards_and_is_idempotent(
    spark, store, monkeypatch
):
    monkeypatch.setattr(compaction, "MERGES_PER_PASS", 2)
    table, file_bytes = store.deliveries, 40_000
    deliver(table, 100, n_rows=2_000)
    deliver(table, IDS_PER_SHARD)
    untouched_files = data_files(table.path)
    for first_id in (14, 2, 8, 0, 12, 4, 10, 6, 16):
        deliver(table, first_id, n_rows=500)
    expected_rows = collect_multiset(table.read())
    assert (
        compact(store, file_bytes).left_over == []
        and collect_multiset(table.read()) == expected_rows
    )
    files_after = data_files(table.path)
    _, *sizes = sorted(
        path.stat().st_size for path, _ in data_files(f"{table.path}/shard=0")
    )
    assert untouched_files < files_after and all(
        file_bytes / 2 <= size <= file_bytes for size in sizes
    )
    merged_segments = table.index(Batch.of_ids(spark, range(18)))
    assert sorted(
        submission_id
        for segment in merged_segments
        for submission_id in range(segment.lowest, segment.highest + 1)
    ) == [*range(18)]
    assert (
        compact(store, file_bytes) == (0, 0, [])
        and data_files(table.path) == files_after
    )


def test_compaction_respects_max_rows_per_file(spark, scattered, store):
    assert compact(Store(spark, store.path, file_rows=5)).n_written == 1
    assert collect_sorted(compaction.get_file_stats(store), "n_rows") == [(2,), (4,)]


@pytest.mark.parametrize("step", ["_write", "_hide", "_remove_if_own"])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, store, scattered, monkeypatch, step
):
    expected_rows = collect_multiset(scattered.read())
    original_step = getattr(SubmissionTable, step)

    def run_then_fail(*args):
        original_step(*args)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(SubmissionTable, step, run_then_fail)
        compact(store)
    assert (
        collect_multiset(scattered.read())
        == collect_multiset(scattered.read(Batch.of_ids(spark, range(9))))
        == expected_rows
    )
    assert (
        compact(store).left_over == []
        and collect_multiset(scattered.read()) == expected_rows
    )
    assert len(data_files(scattered.path)) == 1


def test_files_from_earlier_runs_are_marked_obsolete_but_not_deleted(
    spark, store, scattered, monkeypatch
):
    monkeypatch.setattr(tables, "_own_writes", {})
    expected_rows = collect_multiset(scattered.read())
    files_before = data_files(scattered.path)
    obsolete_files = compact(store).left_over
    assert files_before < data_files(scattered.path) and obsolete_files == sorted(
        str(path) for path, _ in files_before
    )
    assert (
        collect_multiset(scattered.read()) == expected_rows
        and compaction.get_file_stats(store).count() == 1
    )

    scattered.delete(Batch.of_ids(spark, [3]))
    assert spark.read.parquet(scattered.path).where("submission_id = 3").isEmpty()
    Path(obsolete_files[0]).unlink()
    assert compact(store) == (0, 0, obsolete_files[1:])
    assert collect_sorted(scattered.read(), "submission_id") == [
        (0,),
        (1,),
        (2,),
        (4,),
        (5,),
    ]


def test_compacting_empty_store_is_noop(store):
    assert compact(store) == (0, 0, []) and not Path(store.path).exists()


def test_small_files_across_shards_compact_to_file_count_of_single_write(spark, store):
    table = store.deliveries
    for shard in range(4):
        deliver(table, shard * IDS_PER_SHARD)
    expected_rows = collect_multiset(table.read())
    assert (
        compact(store) == (4, 1, []) and collect_multiset(table.read()) == expected_rows
    )
    deliver(table, 9)
    assert compact(store) == (2, 1, []) and compact(store) == (0, 0, [])
    assert collect_sorted(
        table.read(Batch.of_ids(spark, [9, IDS_PER_SHARD])), "submission_id"
    ) == [(9,), (IDS_PER_SHARD,)]
