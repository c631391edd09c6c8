"""Test helpers for building inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablegate.sources.schemas import SCHEMAS

# Disable automatic broadcasts and lower the AQE thresholds so that a few thousand rows count as a skewed partition.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.shuffle.partitions": "64",
}


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a local DataFrame. ``schema`` is DDL or the name of an input table; short rows are padded with nulls."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def collect_multiset(result: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame, or the given SQL expressions over it, as a multiset of tuples."""
    rows = (result.selectExpr(*columns) if columns else result).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def collect_sorted(result: DataFrame, *columns: str) -> list[tuple]:
    """Like :func:`collect_multiset`, but return a list sorted with nulls first."""
    return sorted(
        collect_multiset(result, *columns).elements(),
        key=lambda row: [(value is not None, value) for value in row],
    )


def evaluate(spark: SparkSession, expr: str, texts: Iterable[str | None]) -> list:
    """Evaluate a SQL expression for each input string, which is exposed as column ``x``."""
    return [
        row[0]
        for row in create_df(spark, "x string", [(text,) for text in texts])
        .selectExpr(expr)
        .collect()
    ]


def run_duckdb_sql(input_dir: str | Path, sql: str) -> Counter:
    """Run a DuckDB query over a directory of input tables and return the rows as a multiset."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'")
        return Counter(connection.sql(sql).fetchall())


def data_files(directory: str | Path) -> set[tuple[Path, int]]:
    """Return the path and modification time of each Parquet file under a directory. Equal sets mean no file changed."""
    return {
        (path, path.stat().st_mtime_ns) for path in Path(directory).rglob("*.parquet")
    }


def executed_plan(result: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the Spark jobs that an action triggers. Each shuffle and broadcast in an adaptive plan is one job."""
    scheduler = spark._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    action()
    return scheduler.numTotalJobs() - jobs_before


def get_plan_metrics(result: DataFrame, node_name: str, metric: str) -> list[int]:
    """Execute a DataFrame and return ``metric`` for each plan node whose name starts with ``node_name``."""

    def walk_plan(plan) -> Iterator:
        yield plan
        is_stage = plan.nodeName().endswith("QueryStage")
        for child in (
            [plan.plan()]
            if is_stage
            else map(plan.children().apply, range(plan.children().size()))
        ):
            yield from walk_plan(child)

    result.collect()
    nodes = walk_plan(result._jdf.queryExecution().executedPlan().executedPlan())
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName().startswith(node_name)
    ]


@contextmanager
def override_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
