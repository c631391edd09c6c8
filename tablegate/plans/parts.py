"""Buffer the parts of multipart documents across runs until each set is complete."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablegate.operators.frames import aggregate, define, skew_join
from tablegate.operators.shred import current_versions, deduplicate_parts
from tablegate.runtime import LARGE_ROW_OPTIONS, materialize
from tablegate.sources.documents import (
    BLOCK_KEY,
    DELIVERY_KEY,
    DOCUMENT_COLUMNS,
    DOCUMENT_KEY,
    deduplicate_documents,
)
from tablegate.store import Batch, Store

_PART_KEY = [*DOCUMENT_KEY, "part"]


def buffer_parts(store: Store, incoming: DataFrame) -> DataFrame:
    """Store valid parts, record which are still missing, and return the previously buffered parts needed now.

    The returned parts, together with ``incoming``, make up each submission's latest complete set.
    """
    batch = Batch.of(incoming.select("submission_id").distinct())
    store.parts.insert_new(incoming, BLOCK_KEY, batch)
    buffered = store.parts.read(batch)
    deduplicated = materialize(deduplicate_parts(buffered))
    store.missing_parts.replace(batch, _missing_part_ranges(deduplicated))
    current_parts = skew_join(
        deduplicated, current_versions(deduplicated), DOCUMENT_KEY, "left_semi"
    )
    previous_keys = materialize(
        current_parts.join(incoming, DELIVERY_KEY, "left_anti").select(DELIVERY_KEY)
    )
    return buffered.join(previous_keys, DELIVERY_KEY, "left_semi")


def match_unidentified_parts(store: Store, parts: DataFrame) -> DataFrame:
    """Store valid parts identified only by a digest in ``document_id``, and return the complete sets containing them.

    Parts with the same file name are matched, latest first, once every part number is present. A part is assigned to
    a set permanently, so the next sender to use the name starts a new set. Already matched content can join another
    set only in the run that redelivers it. A set's ``document_id`` is a hash of the digests of all its parts.
    """
    keyed_parts = define(parts, submission_id="xxhash64(file_name, n_parts)")
    incoming = materialize(
        deduplicate_documents(keyed_parts), options=LARGE_ROW_OPTIONS
    )
    batch = Batch.mentioned_in(incoming)
    store.loose_parts.insert_new(incoming, BLOCK_KEY, batch)
    buffered = store.loose_parts.read(batch)
    store.matched_parts.append(
        _find_complete_sets(buffered, store.matched_parts.read(batch), incoming), batch
    )
    matched = store.matched_parts.read(batch)
    members = matched.join(
        matched.join(incoming, DELIVERY_KEY, "left_semi").select("set_id"),
        "set_id",
        "left_semi",
    )
    first_deliveries = materialize(
        aggregate(members, [*_PART_KEY, "set_id"], delivery_id="min(delivery_id)")
    )
    sets = define(
        buffered.join(first_deliveries, DELIVERY_KEY),
        submission_id="bigint(NULL)",
        document_id="set_id",
    )
    return sets.select(DOCUMENT_COLUMNS)


def _find_complete_sets(
    buffered: DataFrame, matched: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return the buffered deliveries that now form complete sets, each with its ``set_id``."""
    unmatched = (
        buffered.where("block = 0")
        .select(*DELIVERY_KEY, "sent_at")
        .join(matched, DELIVERY_KEY, "left_anti")
    )
    unseen = define(unmatched.join(matched, _PART_KEY, "left_anti"), is_repeat="false")
    redelivered = unmatched.join(matched, _PART_KEY, "left_semi").join(
        incoming, DELIVERY_KEY, "left_semi"
    )
    eligible = materialize(unseen.unionByName(define(redelivered, is_repeat="true")))
    unique_parts = aggregate(
        eligible,
        _PART_KEY,
        is_repeat="any(is_repeat)",
        latest="max(struct(sent_at, delivery_id))",
    )
    rank_expr = "row_number() OVER (PARTITION BY submission_id, part ORDER BY is_repeat, latest DESC, document_id)"
    ranked = define(unique_parts, turn=rank_expr)
    set_key = ["submission_id", "n_parts", "turn"]
    sets = aggregate(
        ranked,
        set_key,
        n_found="count(*)",
        set_id="bit_xor(xxhash64(part, document_id))",
    )
    return eligible.join(
        ranked.join(sets.where("n_found = n_parts"), set_key).select(
            *_PART_KEY, "set_id"
        ),
        _PART_KEY,
    )


def _missing_part_ranges(parts: DataFrame) -> DataFrame:
    """Return the missing part numbers as ranges, since a sender may declare an arbitrarily large part count."""
    sets = aggregate(parts, DOCUMENT_KEY, sent_at="max(sent_at)")
    part_numbers = parts.selectExpr(*DOCUMENT_KEY, "bigint(part)").union(
        sets.selectExpr(*DOCUMENT_KEY, "n_parts + 1L")
    )
    previous_part = (
        f"lag(part, 1, 0) OVER (PARTITION BY {', '.join(DOCUMENT_KEY)} ORDER BY part)"
    )
    ranges = define(part_numbers, from_part=f"{previous_part} + 1", to_part="part - 1")
    return ranges.where("from_part <= to_part").join(sets, DOCUMENT_KEY)
