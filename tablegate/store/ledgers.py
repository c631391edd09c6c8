"""Append-only tables for frequently updated state, merged on read into one current row per submission."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tablegate.functions.sql import typed_literal
from tablegate.operators.frames import aggregate, define
from tablegate.store.batch import Batch
from tablegate.store.index import partition_exprs
from tablegate.store.tables import SubmissionTable


class Ledger(SubmissionTable):
    """A merge-on-read table whose entries are full rows or partial updates to the columns listed in ``sets``.

    Reads return the latest value of each column, so updates never read or rewrite existing data. Compaction drops
    superseded entries.
    """

    def append(
        self, df: DataFrame, batch: Batch | None = None, clustered: bool = False
    ) -> str:
        """Append each row as the current state of its submission."""
        return self._enter(df, batch or Batch.mentioned_in(df), (), clustered)

    def update(self, batch: Batch, df: DataFrame) -> None:
        """Upsert rows by ``submission_id``. ``df`` may be derived from this table."""
        self.append(df, batch)

    def amend(self, batch: Batch, /, **columns: str) -> None:
        """Update columns from SQL expressions over the batch. Submissions without an existing row are not inserted."""
        if self.index(batch):
            self._enter(
                define(batch.submissions, **columns).select("submission_id", *columns),
                batch,
                sorted(columns),
            )

    def read_with_entry(self, batch: Batch | None = None) -> DataFrame:
        """Like :meth:`read`, but include each row's latest ``entry_no``, which increases with every change."""
        return self._merged(self._stored(batch))

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, entry_no bigint, sets array<string>"

    def _present(self, stored_df: DataFrame) -> DataFrame:
        return self._merged(stored_df).drop("entry_no")

    def _worth_keeping(self, stored_df: DataFrame) -> DataFrame:
        recency_rank = "row_number() OVER (PARTITION BY ids, submission_id, sets ORDER BY entry_no DESC)"
        return define(stored_df, _age=recency_rank).where("_age = 1").drop("_age")

    def _merged(self, df: DataFrame) -> DataFrame:
        latest = {
            name: f"max_by({name}, if(size(sets) = 0 OR array_contains(sets, '{name}'), entry_no, NULL))"
            for name in StructType.fromDDL(self.schema).names
            if name != "submission_id"
        }
        merged_df = aggregate(
            df,
            ["submission_id"],
            **latest,
            entry_no="max(entry_no)",
            whole="any(size(sets) = 0)",
        )
        return merged_df.where("whole").drop("whole")

    def _enter(
        self,
        df: DataFrame,
        batch: Batch,
        updated_columns: Sequence[str],
        clustered: bool = False,
    ) -> str:
        df = self._conform(df)
        write_id = self._begin_write(batch.extent)
        entries_df = define(
            df if clustered or batch.is_narrow else batch.deal(df),
            entry_no=f"{write_id.partition('-')[0]}L",
            sets=typed_literal(updated_columns, "array<string>"),
            **partition_exprs(batch.extent, write_id),
        )
        self._write(entries_df, self.path, "shard", "ids")
        return write_id
