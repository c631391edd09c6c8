"""Session setup, materialization to shared scratch storage and concurrent execution of independent Spark jobs."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial, reduce
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablegate.paths import hadoop_path, path_exists

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8
# By default, Parquet checks its buffer size only every 100 rows, which is too late when rows are whole documents.
PARQUET_OPTIONS = {"parquet.page.size.row.check.min": 1}
# Small row groups let a later scan split a scratch file even though its rows expand a lot when decoded.
SCRATCH_OPTIONS = {
    **PARQUET_OPTIONS,
    "parquet.block.size": 16 * 2**20,
    "parquet.block.row.count.limit": 100_000,
}
# A scan decodes thousands of rows of a row group per batch, too many for highly compressible multi-megabyte rows.
LARGE_ROW_OPTIONS = {**SCRATCH_OPTIONS, "parquet.block.row.count.limit": 32}
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # An import compiles one projection per entity table, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Plans embed the catalog as literals and are re-rendered as text after every adaptive query stage.
    "spark.sql.ui.explainMode": "simple",
}

_current_scratch_folder: ContextVar[str | None] = ContextVar(
    "enclosing_scratch", default=None
)
# Per-session count of writer threads using shuffle cleanup. The first enables it and the last disables it.
_shuffle_cleanup_refcounts: Counter[SparkSession] = Counter()
_shuffle_cleanup_lock = threading.Lock()


def build_session(
    name: str = "tablegate", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Any session with adaptive execution enabled works."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder that all executors can access.

    It is deleted when the enclosing :func:`scratch_scope` exits, or on application exit if there is no scope.
    """
    parent_folder = _current_scratch_folder.get()
    folder = f"{parent_folder or _get_scratch_root(spark).rstrip('/')}/tablegate-{uuid.uuid4().hex}"
    file_system, path = hadoop_path(spark, folder)
    file_system.mkdirs(path)
    if parent_folder is None:
        file_system.deleteOnExit(path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit. Intended for long-running applications."""
    folder = scratch_folder(spark)
    token = _current_scratch_folder.set(folder)
    try:
        yield
    finally:
        _current_scratch_folder.reset(token)
        file_system, path = hadoop_path(spark, folder)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def materialize(
    frame: DataFrame,
    partition_by: Iterable[str] = (),
    into: str | None = None,
    options: Mapping[str, int | str] = SCRATCH_OPTIONS,
) -> DataFrame:
    """Write a DataFrame to a shared scratch table and return a scan of it.

    This truncates the lineage in a way that survives executor loss. Unlike caching, it also gives downstream
    steps column pruning, filter pushdown and accurate size statistics for join planning. DataFrames written
    ``into`` the same :func:`scratch_folder` are appended to one table.
    """
    spark = frame.sparkSession
    folder = into or scratch_folder(spark)
    with _shuffle_cleanup_scope(spark):
        frame.write.options(**options).partitionBy(*partition_by).parquet(
            folder, "append"
        )
    return spark.read.schema(frame.schema).parquet(folder)


def attach_observation(
    frame: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Attach SQL aggregates as observed metrics, so the next write computes them without an extra job."""
    observation = Observation()
    return (
        frame.observe(
            observation, *(F.expr(sql).alias(name) for name, sql in aggregates.items())
        ),
        observation,
    )


def compute_aggregates(frame: DataFrame, /, **aggregates: str) -> dict[str, Any]:
    """Compute global SQL aggregates in one job without a shuffle. All columns are read."""
    frame, observation = attach_observation(frame, **aggregates)
    frame.write.format("noop").mode("append").save()
    return observation.get


def materialize_with_metrics(
    frame: DataFrame, into: str | None = None, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """:func:`materialize` a DataFrame and return it with SQL aggregates over the written rows."""
    frame, observation = attach_observation(frame, **aggregates)
    return materialize(frame, into=into), observation.get


def materialize_if_any(frame: DataFrame) -> DataFrame:
    """:func:`materialize` a DataFrame that is often empty. If it is, Catalyst prunes the joins and unions with it."""
    materialized, metrics = materialize_with_metrics(frame, n_rows="count(*)")
    return materialized if metrics["n_rows"] else materialized.limit(0)


def materialize_together(*frames: DataFrame) -> list[DataFrame]:
    """:func:`materialize` several DataFrames in one plan and one commit, so they can reuse broadcasts and shuffles.

    Columns with the same name must have the same type.
    """
    spark = frames[0].sparkSession
    folder = scratch_folder(spark)
    tagged_frames = (
        frame.withColumn("frame_no", F.lit(index)) for index, frame in enumerate(frames)
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_frames
    )
    empty_df = materialize(combined_df, ["frame_no"], folder).limit(0)
    paths = (f"{folder}/frame_no={index}" for index in range(len(frames)))
    return [
        (
            spark.read.schema(frame.schema).parquet(path)
            if path_exists(spark, path)
            else empty_df.select(frame.columns)
        )
        for frame, path in zip(frames, paths)
    ]


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    folder = scratch_folder(spark)
    with scratch_scope(spark):
        return materialize(compute(), into=folder)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def _shuffle_cleanup_scope(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a query's shuffle files when it finishes, rather than at a later garbage collection."""
    with _shuffle_cleanup_lock:
        manages_cleanup = (
            spark in _shuffle_cleanup_refcounts
            or spark.conf.get(SHUFFLE_CLEANUP) != "true"
        )
        if manages_cleanup:
            _shuffle_cleanup_refcounts[spark] += 1
            spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if manages_cleanup:
            with _shuffle_cleanup_lock:
                _shuffle_cleanup_refcounts[spark] -= 1
                if not _shuffle_cleanup_refcounts[spark]:
                    del _shuffle_cleanup_refcounts[spark]
                    spark.conf.set(SHUFFLE_CLEANUP, "false")


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tablegate-"))
    return context.getCheckpointDir()
