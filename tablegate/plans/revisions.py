"""Diff stored submissions against the ones they revise, comparing records only where digests differ."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablegate.operators.diffs import (
    PAIR_KEY,
    diff_records,
    revision_pairs,
    table_digests,
)
from tablegate.operators.frames import aggregate, define
from tablegate.store import Batch, Store


def compare_revisions(store: Store, pairs: DataFrame | None = None) -> DataFrame:
    """Return the public ids referenced by only one side of each ``prev_id, next_id`` pair.

    If ``pairs`` is omitted, the pairs are derived from the stored register events. A pair is skipped unless both
    sides are fully staged.
    """
    if pairs is None:
        events = store.events.read()
    else:
        events = define(
            pairs.select(PAIR_KEY).toDF("previous_id", "submission_id"),
            event_type="'register'",
        )
    pairs = revision_pairs(
        events,
        store.complete_versions(None if pairs is None else _batch_from_pairs(pairs)),
    )
    batch = _batch_from_pairs(pairs)
    return diff_records(
        pairs,
        store.staging["records"].read_around(batch),
        get_or_compute_digests(store, batch),
    )


def get_or_compute_digests(store: Store, batch: Batch) -> DataFrame:
    """Return a staged batch's per-class digests. Each is computed once and cached until its submission is restaged."""
    completeness = aggregate(
        store.digests.read(batch),
        ["submission_id"],
        is_whole="count(*) = max(n_classes)",
    )
    uncached = Batch.of(
        batch.ids.join(completeness.where("is_whole"), "submission_id", "left_anti")
    )
    if not uncached.is_empty():
        digests = uncached.keep(
            table_digests(store.staging["records"].read_around(uncached))
        )
        store.digests.replace(
            uncached,
            define(digests, n_classes="count(*) OVER (PARTITION BY submission_id)"),
        )
    return store.digests.read(batch)


def _batch_from_pairs(pairs: DataFrame) -> Batch:
    return Batch.of(
        pairs.selectExpr("explode(array(prev_id, next_id)) AS submission_id").distinct()
    )
