"""Aggregate the event log of user requests into the current state of each submission."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablegate.functions.sql import literal, is_in
from tablegate.operators.frames import aggregate, define, skew_join

STATE_EVENTS = ("register", "pending", "claim")
_DIGITS = r"\A[0-9]+\z"


def filter_state_events(events: DataFrame) -> DataFrame:
    """Return the events that affect a submission's header."""
    return events.where(
        f"submission_id IS NOT NULL AND {is_in('event_type', STATE_EVENTS)}"
    )


def aggregate_events(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per submission. The events must be deduplicated but can be in any order.

    Output columns: the first ``registration`` and latest ``claim`` (structs, null if absent), whether the submission
    was ever set to ``pending``, ``n_events`` and ``last_event_at``.
    """
    registration_expr = "struct(happened_at, event_id, user_id, submission_name, source_name, data_types)"
    return aggregate(
        filter_state_events(events),
        ["submission_id"],
        registration=f"min(CASE WHEN event_type = 'register' THEN {registration_expr} END)",
        claim="max(CASE WHEN event_type = 'claim' THEN struct(happened_at, event_id, user_id) END)",
        pending="bool_or(event_type = 'pending')",
        n_events="count(*)",
        last_event_at="max(happened_at)",
    )


def resolve_keys(
    requests: DataFrame, registrations: DataFrame, key_column: str
) -> DataFrame:
    """Resolve the user-entered key in ``key_column``, adding ``key_kind``, ``submission_id`` and ``n_matches``.

    An all-digit key is treated as an id, whether or not it is registered. Any other key is treated as a name and
    resolves to the lowest id with that name in ``registrations`` (``submission_id, submission_name``).
    """
    registered = registrations.where("submission_id IS NOT NULL").select(
        "submission_id", "submission_name"
    )
    lookup_keys = (
        "array(concat('id:', submission_id), concat('name:', submission_name))"
    )
    key_lookup = aggregate(
        registered.selectExpr(
            f"explode({lookup_keys}) AS handle", "submission_id"
        ).distinct(),
        ["handle"],
        lowest="min(submission_id)",
        n_matches="count(*)",
    )
    parsed = define(
        requests, key_kind=f"if({key_column} RLIKE {literal(_DIGITS)}, 'id', 'name')"
    )
    parsed = define(
        parsed,
        submission_id=f"CASE WHEN key_kind = 'id' THEN try_cast({key_column} AS bigint) END",
    )
    parsed = define(
        parsed,
        handle=f"concat(key_kind, ':', if(key_kind = 'id', string(submission_id), {key_column}))",
    )
    resolved = define(
        skew_join(parsed, key_lookup, ["handle"], "left"),
        submission_id="coalesce(submission_id, lowest)",
        n_matches="coalesce(n_matches, 0)",
    )
    return resolved.drop("handle", "lowest")
