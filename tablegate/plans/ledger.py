"""Maintain the header table, which tracks each submission's registration, state and claim."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tablegate.functions.sql import literal
from tablegate.operators.events import aggregate_events, filter_state_events
from tablegate.operators.frames import define, skew_join, union_all
from tablegate.runtime import run_concurrently, materialize
from tablegate.store import Batch, Store

# Submission states: NEW is registered; PENDING is fully stored and waiting for a curator.
NEW, PENDING = 1, 2
_STATUS_TEXT = f"CASE {{}} WHEN {NEW} THEN 'New' WHEN {PENDING} THEN 'Pending' END"
# Maps each header column set by a register event to its source field in the event.
_REGISTERED_FIELDS = {
    "submission_name": "submission_name",
    "source_name": "source_name",
    "data_types": "data_types",
    "upload_user_id": "user_id",
    "upload_date": "happened_at",
}


@dataclass(frozen=True)
class Registration:
    """Metadata that an import records for its submissions. If ``name`` is unset, each is named after its file."""

    name: str | None = None
    data_types: str | None = None
    user_id: int | None = None


def register(
    store: Store, batch: Batch, registration: Registration = Registration()
) -> None:
    """Upsert a batch's headers with state New. The batch may have ``file_name`` and ``sent_at`` columns.

    Existing registration fields are preserved, except that ``source_name`` always names the currently stored file.
    """
    uploads = batch.submissions.to(
        StructType.fromDDL(
            "submission_id bigint, file_name string, sent_at timestamp_ntz"
        )
    )
    insert_exprs = {
        "submission_name": f"coalesce({literal(registration.name)}, regexp_replace(file_name, '[.][^.]*$', ''))",
        "source_name": f"coalesce(file_name, {literal(registration.name)})",
        "data_types": literal(registration.data_types),
        "upload_user_id": literal(registration.user_id),
        "upload_date": "coalesce(sent_at, convert_timezone('UTC', localtimestamp()))",
    }
    joined = uploads.join(store.headers.read(batch), "submission_id", "left")
    headers = define(
        joined,
        **{
            name: f"if(state_id IS NULL, {sql}, {name})"
            for name, sql in insert_exprs.items()
        },
    )
    store.headers.update(
        batch,
        _with_state(
            define(headers, source_name="coalesce(file_name, source_name)"), str(NEW)
        ),
    )


def reopen(store: Store, batch: Batch) -> None:
    """Reset registered submissions to state New before their stored rows are modified."""
    _update_state(store, batch, NEW)


def set_pending(store: Store, batch: Batch) -> None:
    """Mark registered submissions as fully stored (Pending). This is the last step of any import."""
    _update_state(store, batch, PENDING)


def record_events(store: Store, events: DataFrame) -> None:
    """Update headers and activity from log events that may be late, out of order or duplicated.

    The events are stored, and each affected submission is recomputed from its full event history. The result
    is therefore independent of batch boundaries, and an event may arrive before its submission is registered.
    """
    events = materialize(filter_state_events(events).dropDuplicates(["event_id"]))
    affected = Batch.of(events.select("submission_id").distinct())
    store.events.insert_new(events, ["event_id"], affected)
    event_summary = materialize(aggregate_events(store.events.read(affected)))
    updates = [
        lambda: store.headers.update(
            affected, _build_headers(event_summary, store.headers.read(affected))
        ),
        lambda: store.activity.update(affected, _build_activity(event_summary)),
    ]
    run_concurrently(store.spark, updates)


def unregistered_events(store: Store) -> DataFrame:
    """Return the stored events of submissions that have no header."""
    return skew_join(
        store.events.read(),
        store.headers.read().select("submission_id"),
        ["submission_id"],
        "left_anti",
    )


def registrations(store: Store) -> DataFrame:
    """Return every ``submission_id, submission_name`` ever registered, even if its header has been deleted."""
    sources = [
        store.headers.read(),
        store.events.read().where("event_type = 'register'"),
        store.cleared_names.read(),
    ]
    return union_all(
        source.select("submission_id", "submission_name") for source in sources
    )


def _build_headers(event_summary: DataFrame, existing_headers: DataFrame) -> DataFrame:
    """Build headers from aggregated events, falling back to the imported header if the log has no registration."""
    registration_exprs = {
        name: f"if(registration IS NULL, {name}, registration.{field})"
        for name, field in _REGISTERED_FIELDS.items()
    }
    registered = event_summary.join(existing_headers, "submission_id", "left").where(
        "registration IS NOT NULL OR state_id IS NOT NULL"
    )
    headers = define(
        registered,
        **registration_exprs,
        claim_user_id="claim.user_id",
        claim_date_time="claim.happened_at",
    )
    return _with_state(headers, f"if(pending, {PENDING}, coalesce(state_id, {NEW}))")


def _build_activity(event_summary: DataFrame) -> DataFrame:
    return define(
        event_summary,
        submission_name="registration.submission_name",
        registered_at="registration.happened_at",
        state_id=f"CASE WHEN registration IS NOT NULL THEN if(pending, {PENDING}, {NEW}) END",
    )


def _update_state(store: Store, batch: Batch, state: int) -> None:
    store.headers.amend(
        batch, state_id=str(state), status_text=_STATUS_TEXT.format(state)
    )


def _with_state(headers: DataFrame, state_expr: str) -> DataFrame:
    return define(
        define(headers, state_id=state_expr),
        status_text=_STATUS_TEXT.format("state_id"),
    )
