"""Read from and write to a relational database. The JDBC driver must be on Spark's classpath."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tablegate.functions.sql import quote_identifier
from tablegate.operators.frames import number_rows
from tablegate.runtime import materialize

BATCH_ROWS = 10_000
WRITE_ATTEMPTS = 3


def quoted(name: str) -> str:
    """Quote a name as a case-sensitive ANSI SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


@dataclass(frozen=True)
class Database:
    """A JDBC URL, its connection properties and the maximum number of concurrent connections per job."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(
        self, spark: SparkSession, query: str, key: str | None = None
    ) -> DataFrame:
        """Read the result of a SQL query. An integer ``key`` column enables parallel, range-partitioned reads."""
        subquery = f"({query}) fetched"
        properties = {"fetchsize": str(BATCH_ROWS), **self.properties}
        if key is not None:
            low, high = self.read(
                spark,
                f'SELECT MIN("{key}") AS low, MAX("{key}") AS high FROM {subquery}',
            ).first()
            if low != high:
                return spark.read.jdbc(
                    self.url,
                    subquery,
                    key,
                    low,
                    high,
                    self.connections,
                    properties=properties,
                )
        return spark.read.jdbc(self.url, subquery, properties=properties)

    def read_text(
        self, spark: SparkSession, table: str, partition_col: str
    ) -> DataFrame:
        """Read a table of text columns in parallel, partitioned by the last digit of ``partition_col``.

        That column must contain only integers or nulls.
        """
        filters = [
            f"{quoted(partition_col)} IS NULL",
            *(f"{quoted(partition_col)} LIKE '%{digit}'" for digit in range(10)),
        ]
        predicates = [
            " OR ".join(filters[i :: self.connections])
            for i in range(min(self.connections, len(filters)))
        ]
        properties = {"fetchsize": str(BATCH_ROWS), **self.properties}
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def read_sorted(self, spark: SparkSession, query: str, key: str) -> DataFrame:
        """:meth:`read` a query, sort it by ``key`` and number the rows in ``line_no``. The rows are fetched once."""
        return number_rows(
            materialize(self.read(spark, query, key)), [], [key], "line_no"
        ).orderBy("line_no")

    def write(
        self, df: DataFrame, table: str, replace: bool = False, as_text: bool = False
    ) -> None:
        """Create and populate a table. If it exists, fail without modifying it unless ``replace`` is set.

        Each task commits independently, so a task lost just after its commit inserts duplicates when retried.
        The row count is therefore verified after the write, and the table is overwritten on a mismatch.
        """
        if as_text:
            df = df.selectExpr(
                *(
                    f"string({quote_identifier(name)}) AS {quote_identifier(name)}"
                    for name in df.columns
                )
            )
        properties = {
            "batchsize": str(BATCH_ROWS),
            "numPartitions": str(self.connections),
            **self.properties,
        }
        expected_count = df.count()
        for attempt in range(WRITE_ATTEMPTS):
            df.write.jdbc(
                self.url,
                table,
                "overwrite" if replace or attempt else "errorifexists",
                properties,
            )
            if self.count(df.sparkSession, table) == expected_count:
                return
        raise RuntimeError(
            f"Table {table} does not hold the {expected_count:,} rows that were written to it."
        )

    def count(self, spark: SparkSession, table: str) -> int:
        """Return a table's row count, computed in the database."""
        return self.read(spark, f"SELECT COUNT(*) AS n FROM {table}").first()[0]
