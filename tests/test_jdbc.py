"""JDBC tests that run against Derby embedded in the Spark JVM, so no database server is needed."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import AnalysisException

from tablegate.sources.jdbc import Database
from tests.helpers import create_df, collect_sorted

ROWS = [
    (None, "no key"),
    (-(2**63), "NULL"),
    (0, None),
    (2**53 + 1, "å"),
    (2**63 - 1, ""),
]


@pytest.fixture
def database() -> Database:
    return Database(
        f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true", connections=3
    )


@pytest.fixture
def rows(spark):
    return create_df(spark, "id bigint, name string", ROWS)


def test_partitioned_read_returns_each_row_once_in_key_order(spark, database, rows):
    database.write(rows, "things")
    assert (
        database.read(spark, "SELECT * FROM things", "id").rdd.getNumPartitions() == 3
    )
    assert collect_sorted(
        database.read_sorted(spark, "SELECT * FROM things", "id")
    ) == [(*row, line_no) for line_no, row in enumerate(ROWS, start=1)]
    assert database.read_sorted(
        spark, "SELECT * FROM things WHERE 1 = 0", "id"
    ).isEmpty()


def test_write_to_existing_table_fails_unless_replace_is_set(spark, database, rows):
    database.write(rows, "things")
    with pytest.raises(AnalysisException, match="already exists"):
        database.write(rows.where("id = 0"), "things")
    assert database.count(spark, "things") == len(ROWS)
    database.write(rows.where("id = 0"), "things", replace=True, as_text=True)
    assert collect_sorted(database.read(spark, "SELECT * FROM things")) == [("0", None)]


def test_write_leaves_no_duplicates_after_task_retry(
    spark, database, rows, monkeypatch
):
    original_count = Database.count

    def insert_duplicate_and_count(self, session, table):
        monkeypatch.undo()
        rows.where("id = 0").write.jdbc(self.url, table, "append")
        return original_count(self, session, table)

    monkeypatch.setattr(Database, "count", insert_duplicate_and_count)
    database.write(rows, "things")
    assert collect_sorted(database.read(spark, "SELECT * FROM things")) == ROWS
