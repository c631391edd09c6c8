from __future__ import annotations

import pytest

from tablegate import Batch
from tablegate.paths import put_in_place
from tablegate.store import SubmissionTable, tables
from tablegate.store.index import IDS_PER_SHARD
from tests.helpers import count_jobs, data_files, create_df, collect_sorted

SCHEMA = "submission_id bigint, text string"
OTHER_SHARD_ID = 3 * IDS_PER_SHARD
ROWS = [(1, "a"), (1, "b"), (2, "c"), (OTHER_SHARD_ID, "d")]


@pytest.fixture
def table(spark, tmp_path) -> SubmissionTable:
    submission_table = SubmissionTable(spark, str(tmp_path / "table"), SCHEMA)
    submission_table.append(create_df(spark, SCHEMA, ROWS))
    return submission_table


def test_unwritten_table_is_empty(spark, tmp_path):
    table = SubmissionTable(spark, str(tmp_path / "table"), SCHEMA)
    table.delete(Batch.of_ids(spark, [1]))
    assert table.read().columns == ["submission_id", "text"] and table.read().isEmpty()
    assert not table.exists()


def test_new_submissions_do_not_rewrite_existing_files(spark, table):
    files_before = data_files(table.path)
    table.replace(Batch.of_ids(spark, [3]), create_df(spark, SCHEMA, [(3, "e")]))
    assert files_before < data_files(table.path)
    assert collect_sorted(table.read()) == sorted([*ROWS, (3, "e")])


def test_replace_rewrites_only_affected_shards(spark, table):
    other_shard_files = data_files(f"{table.path}/shard=3")
    table.replace(
        Batch.of_ids(spark, [1, -IDS_PER_SHARD]),
        create_df(spark, SCHEMA, [(1, "new"), (-IDS_PER_SHARD, "f")]),
    )
    assert collect_sorted(table.read()) == [
        (-IDS_PER_SHARD, "f"),
        (1, "new"),
        (2, "c"),
        (OTHER_SHARD_ID, "d"),
    ]
    assert (
        other_shard_files and data_files(f"{table.path}/shard=3") == other_shard_files
    )


@pytest.mark.parametrize(
    "ids", [[], [2], [OTHER_SHARD_ID], [1, OTHER_SHARD_ID], [1, 2, OTHER_SHARD_ID]]
)
def test_delete_physically_removes_rows(spark, table, ids):
    table.delete(Batch.of_ids(spark, ids))
    assert collect_sorted(spark.read.parquet(table.path).drop("shard", "ids")) == [
        row for row in ROWS if row[0] not in ids
    ]


def test_replace_can_empty_one_shard_and_overwrite_another(spark, table):
    table.replace(
        Batch.of_ids(spark, [1, 2, OTHER_SHARD_ID]),
        create_df(spark, SCHEMA, [(2, "new")]),
    )
    assert collect_sorted(table.read()) == [(2, "new")]


def test_update_can_read_from_target_table(spark, table):
    batch = Batch.of_ids(spark, [1])
    table.update(
        batch, table.read(batch).selectExpr("submission_id", "upper(text) AS text")
    )
    assert collect_sorted(table.read(), "text") == [("A",), ("B",), ("c",), ("d",)]


def test_insert_new_skips_existing_keys(spark, table):
    table.insert_new(
        create_df(spark, SCHEMA, [(1, "a"), (1, "z")]), ["submission_id", "text"]
    )
    assert collect_sorted(table.read()) == sorted([*ROWS, (1, "z")])


@pytest.fixture
def neighbours(spark, tmp_path) -> SubmissionTable:
    """Return a table of 40 submissions with consecutive ids, five per file."""
    submission_table = SubmissionTable(
        spark, str(tmp_path / "neigh bours"), SCHEMA, file_rows=10
    )
    submission_table.append(
        create_df(spark, SCHEMA, [(n // 2, "old") for n in range(80)])
    )
    return submission_table


@pytest.mark.parametrize("change", ["delete", "replace", "update"])
def test_mutation_rewrites_only_file_containing_submission(spark, neighbours, change):
    files_before = data_files(neighbours.path)
    new_rows = [] if change == "delete" else [(17, "new")]
    getattr(neighbours, change)(
        Batch.of_ids(spark, [17]), *[create_df(spark, SCHEMA, new_rows)] * len(new_rows)
    )
    assert (
        len(files_before) == 8 and len(files_before - data_files(neighbours.path)) == 1
    )
    assert collect_sorted(neighbours.read()) == sorted(
        [(n // 2, "old") for n in range(80) if n // 2 != 17] + new_rows
    )


@pytest.mark.parametrize("n_renames", [0, 1, 2])
def test_interrupted_delete_does_not_lose_or_duplicate_other_submissions(
    spark, neighbours, monkeypatch, n_renames
):
    deleted_ids = [3, 17, 38]
    outcomes = iter([True] * n_renames + [False])

    def rename_or_fail(*args):
        if not next(outcomes):
            raise OSError("made-up failure")
        put_in_place(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(tables, "put_in_place", rename_or_fail)
        neighbours.delete(Batch.of_ids(spark, deleted_ids))
    remaining_rows = [(n // 2, "old") for n in range(80) if n // 2 not in deleted_ids]
    assert [
        row for row in collect_sorted(neighbours.read()) if row[0] not in deleted_ids
    ] == remaining_rows
    neighbours.delete(Batch.of_ids(spark, deleted_ids))
    assert collect_sorted(neighbours.read()) == remaining_rows


def test_hashed_ids_share_files(spark, tmp_path):
    table = SubmissionTable(spark, str(tmp_path / "table"), SCHEMA)
    table.append(
        spark.range(300).selectExpr(
            "shiftrightunsigned(xxhash64(id), 1) AS submission_id"
        )
    )
    assert len(data_files(table.path)) == 1 and table.read().count() == 300


def test_rewrites_files_on_non_local_file_system(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.stores.link./data", tmp_path.as_uri()
    )
    table = SubmissionTable(spark, "viewfs://stores/data/table", SCHEMA)
    table.append(create_df(spark, SCHEMA, ROWS))
    table.delete(Batch.of_ids(spark, [1, OTHER_SHARD_ID]))
    table.update(
        Batch.of_ids(spark, [2, 9000]),
        create_df(spark, SCHEMA, [(2, "new"), (9000, "added")]),
    )
    assert collect_sorted(table.read()) == [(2, "new"), (9000, "added")]


def test_shards_have_no_upper_limit(spark, table):
    ids = [10**8, 10**8 + IDS_PER_SHARD, 10**14, -(10**14)]
    table.append(create_df(spark, SCHEMA, zip(ids)))
    assert all(
        len(data_files(f"{table.path}/shard={submission_id // IDS_PER_SHARD}")) == 1
        for submission_id in ids
    )
    assert (
        len(table.read(Batch.of_ids(spark, [10**14])).inputFiles()) == 1
        and table.highest_id() == 10**14
    )


def test_index_distinguishes_hashed_ids(spark, table):
    for ids in ([-(2**63)], [2**62, 2**62 + 9], [2**63 - 1]):
        table.append(create_df(spark, SCHEMA, zip(ids)))
    boundary_batch = Batch.of_ids(spark, [-(2**63), 2**63 - 1])
    assert [segment.lowest for segment in table.index(boundary_batch)] == [
        -(2**63),
        2**63 - 1,
    ]
    table.delete(boundary_batch)
    assert collect_sorted(table.read().where("text IS NULL"), "submission_id") == [
        (2**62,),
        (2**62 + 9,),
    ]


def test_lookup_of_new_submissions_runs_no_jobs(spark, table):
    new_batch = Batch.of_ids(spark, [OTHER_SHARD_ID + 1, OTHER_SHARD_ID + 2])
    assert (
        count_jobs(
            spark, lambda: (table.delete(new_batch), table.read(new_batch).collect())
        )
        == 0
    )


def test_row_appended_outside_declared_batch_is_readable(spark, table):
    table.append(
        create_df(
            spark,
            SCHEMA,
            [(OTHER_SHARD_ID + 5, "named"), (OTHER_SHARD_ID + 9, "stray")],
        ),
        Batch.of_ids(spark, [OTHER_SHARD_ID + 5]),
    )
    assert collect_sorted(
        table.read(Batch.of_ids(spark, [OTHER_SHARD_ID + 9])), "text"
    ) == [("stray",)]


def test_write_across_many_shards_creates_one_indexed_file_per_span(spark, table):
    files_before = data_files(table.path)
    ids = [shard * IDS_PER_SHARD + 7 for shard in range(-40, 40)]
    table.append(create_df(spark, SCHEMA, zip(ids)))
    assert len(data_files(table.path) - files_before) == 2
    assert collect_sorted(
        table.read(Batch.of_ids(spark, [2, ids[0], OTHER_SHARD_ID + 7]))
    ) == [(ids[0], None), (2, "c"), (OTHER_SHARD_ID + 7, None)]
    table.delete(Batch.of_ids(spark, [1, *ids[1:]]))
    assert collect_sorted(table.read()) == [
        (ids[0], None),
        (2, "c"),
        (OTHER_SHARD_ID, "d"),
    ]


def test_delete_across_many_shards_rewrites_one_file(spark, tmp_path):
    table = SubmissionTable(spark, str(tmp_path / "table"), SCHEMA)
    table.append(spark.range(0, 20 * IDS_PER_SHARD, 512).toDF("submission_id"))
    files_before = data_files(table.path)
    table.delete(Batch.of_ids(spark, range(0, 20 * IDS_PER_SHARD, 1024)))
    assert len(files_before - data_files(table.path)) == 1
    assert collect_sorted(table.read(), "submission_id") == [
        *zip(range(512, 20 * IDS_PER_SHARD, 1024))
    ]
