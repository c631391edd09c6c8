"""Check stored entity rows against the target's constraints before promotion. Documents are not validated upstream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablegate.catalog import Catalog
from tablegate.functions.sql import literal
from tablegate.operators.constraints import (
    VIOLATION_CANDIDATE_SCHEMA,
    confirm_violations,
    find_violation_candidates,
)
from tablegate.operators.entities import RECORD_KEY, EntityLayout
from tablegate.operators.frames import (
    aggregate,
    define,
    empty_frame,
    union_all,
    union_allow_missing,
)
from tablegate.runtime import materialize
from tablegate.store import Batch, Store


def check_constraints(
    store: Store, catalog: Catalog, target_keys: DataFrame, batch: Batch | None = None
) -> Batch:
    """Store the constraint violations of all staged submissions, or of those in a batch, replacing earlier results.

    Returns the submissions with ``n_violations`` and their ``verdict``, which is also stored. Each submission is
    validated independently, and violations do not cascade from parent to child rows. Neither the submission's rows
    nor the target are modified.
    """

    def run_checks() -> Batch:
        staged = Batch.of(store.complete_versions(batch).select("submission_id"))
        violations = store.violations.replace_and_read(
            staged, _find_violations(store, catalog, target_keys, staged)
        )
        counts = aggregate(
            union_allow_missing([staged.ids, violations]),
            ["submission_id"],
            n_violations="count(code)",
        )
        verdicts = Batch.of(
            define(counts, verdict="if(n_violations = 0, 'passed', 'failed')")
        )
        store.constraint_verdicts.update(verdicts, verdicts.submissions)
        return verdicts

    return Batch.outliving(store.spark, run_checks)


def _find_violations(
    store: Store, catalog: Catalog, target_keys: DataFrame, batch: Batch
) -> DataFrame:
    empty_df = empty_frame(store.spark, VIOLATION_CANDIDATE_SCHEMA)
    candidates = [empty_df]
    record_keys = [empty_df.select(RECORD_KEY)]
    for table in catalog.tables:
        if (entity_table := store.entity_table(EntityLayout(table))).index(batch):
            rows = entity_table.read_around(batch)
            candidates.append(find_violation_candidates(rows, table, catalog))
            record_keys.append(
                rows.selectExpr(
                    "submission_id", literal(table.table_name), "local_db_id"
                ).toDF(*RECORD_KEY)
            )
    values = define(
        store.staging["values"].read_around(batch), table_name=catalog.table_of_class()
    )
    return confirm_violations(
        materialize(batch.keep(union_all(candidates))),
        union_all(record_keys),
        values,
        target_keys,
    )
