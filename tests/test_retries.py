"""Task retries, such as after executor loss, must not leave partial or duplicate output."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from tablegate.runtime import materialize
from tablegate.sources.files import read_uploads, write_files
from tests.helpers import collect_sorted, override_conf

N_ROWS = 200


@pytest.fixture
def flaky(spark):
    """Yield a DataFrame whose tasks each fail on their first attempt, after emitting all of their rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    df = spark.range(0, N_ROWS, 1, 2).selectExpr(
        "id AS submission_id", "concat(id, '~a.xml') AS name", "'x' content"
    )
    with override_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        yield df.mapInArrow(fail_once, df.schema)


def test_write_files_is_retry_safe(spark, flaky, tmp_path):
    write_files(flaky, str(tmp_path))
    assert collect_sorted(
        read_uploads(spark, str(tmp_path)), "submission_id", "content"
    ) == [(n, b"x") for n in range(N_ROWS)]


def test_materialize_is_retry_safe(flaky):
    assert collect_sorted(materialize(flaky), "submission_id") == list(
        zip(range(N_ROWS))
    )


def test_table_append_is_retry_safe(flaky, store):
    store.deliveries.append(flaky)
    assert collect_sorted(store.deliveries.read(), "submission_id") == list(
        zip(range(N_ROWS))
    )
