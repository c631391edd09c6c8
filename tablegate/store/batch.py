"""The set of submissions processed by a job."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tablegate.operators.frames import define, empty_frame, skew_join
from tablegate.paths import put_in_place
from tablegate.runtime import (
    materialize_with_metrics,
    compute_aggregates,
    scratch_folder,
    scratch_scope,
)
from tablegate.store.index import EXTENT_AGGREGATES, LANE, EMPTY_EXTENT, Extent

# Batches up to this size are matched against the index by individual id; larger ones only by their id range.
MAX_LISTED_IDS = 10_000


@dataclass(frozen=True)
class Batch:
    """A DataFrame with one row per ``submission_id``.

    Attributes:
        bounds: an extent known to contain the ids, which avoids a Spark job to compute one.
        folder: where the rows are materialized, if anywhere. When set, the bounds are exact.
        mentions: the ids before deduplication, if the extent is cheaper to compute from those.
    """

    submissions: DataFrame
    bounds: Extent | None = None
    folder: str | None = None
    mentions: DataFrame | None = None

    @classmethod
    def of(cls, submissions: DataFrame) -> Batch:
        """Materialize a set of submissions so that later changes to its source tables do not affect it."""
        folder = scratch_folder(submissions.sparkSession)
        materialized_df, metrics = materialize_with_metrics(
            submissions, folder, **EXTENT_AGGREGATES
        )
        return cls(materialized_df, Extent(**metrics), folder)

    @classmethod
    def of_ids(cls, spark: SparkSession, ids: Iterable[int]) -> Batch:
        """Create a batch from explicit submission ids."""
        return cls.of(
            spark.createDataFrame(
                [(value,) for value in set(ids)], "submission_id bigint"
            ).coalesce(1)
        )

    @classmethod
    def none(cls, spark: SparkSession) -> Batch:
        """Return an empty batch."""
        return cls(empty_frame(spark, "submission_id bigint"), EMPTY_EXTENT)

    @classmethod
    def outliving(cls, spark: SparkSession, job: Callable[[], Batch]) -> Batch:
        """Run a job and clean up its scratch tables, keeping only the batch it creates and returns."""
        folder = f"{scratch_folder(spark)}/batch"
        with scratch_scope(spark):
            batch = job()
            batch = batch if batch.folder else cls.of(batch.submissions)
            put_in_place(spark, batch.folder, folder)
        return cls(
            spark.read.schema(batch.submissions.schema).parquet(folder),
            batch.bounds,
            folder,
        )

    @classmethod
    def mentioned_in(cls, df: DataFrame) -> Batch:
        """Create a batch of the submissions in ``df``. It is not materialized, so ``df`` should be cheap to read."""
        return cls(
            df.select("submission_id").distinct(), mentions=df.select("submission_id")
        )

    @cached_property
    def extent(self) -> Extent:
        """An extent that contains all ids in the batch."""
        return self.bounds or Extent(
            **compute_aggregates(
                self.ids if self.mentions is None else self.mentions,
                **EXTENT_AGGREGATES,
            )
        )

    @property
    def ids(self) -> DataFrame:
        return self.submissions.select("submission_id")

    @property
    def is_narrow(self) -> bool:
        """Whether the ids map to so few directories that each task writes few files, regardless of partitioning."""
        return self.extent.n_folders <= 2

    def is_empty(self) -> bool:
        return not self.extent.n_ids or (not self._is_exact and self.ids.isEmpty())

    def where(self, condition: str) -> Batch:
        """Filter the batch by a SQL condition."""
        return Batch(self.submissions.where(condition), self.bounds)

    def keep(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the submissions in this batch."""
        if self._is_exact and self.extent.lowest == self.extent.highest:
            return df.where(
                f"submission_id = {self.extent.lowest}L"
                if self.extent.n_ids
                else "false"
            )
        return skew_join(df, self.ids, ["submission_id"], "left_semi")

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to co-locate each submission's rows for writing. Adaptive execution splits large partitions."""
        return (
            define(df, _lane="submission_id" if self.is_narrow else LANE)
            .hint("rebalance", "_lane")
            .drop("_lane")
        )

    def may_have(self, min_id: int, max_id: int) -> bool:
        """Return whether the batch may contain an id in this inclusive range. False positives are possible."""
        extent = self.extent
        if max_id < extent.lowest or min_id > extent.highest:
            return False
        if (
            min_id <= extent.lowest
            or max_id >= extent.highest
            or extent.n_ids > MAX_LISTED_IDS
        ):
            return True
        return bisect_left(self._listed_ids, min_id) < bisect_right(
            self._listed_ids, max_id
        )

    @property
    def _is_exact(self) -> bool:
        return self.folder is not None or self.bounds is None

    @cached_property
    def _listed_ids(self) -> list[int]:
        return sorted(value for (value,) in self.ids.dropna().collect())
