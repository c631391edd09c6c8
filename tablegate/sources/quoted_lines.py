"""Reassemble multiline records whose quoted fields contain newlines, without reading a whole file in one task.

Whether a line ends inside quotes depends on all preceding lines, which is why Spark's CSV source assigns a whole
file to one task. Here each block is evaluated for both possible start states, outside and inside quotes. A prefix
scan over the blocks' state transitions, one row per block, then determines each block's actual start state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablegate.operators.frames import aggregate, define, skew_join
from tablegate.runtime import materialize, materialize_with_metrics

FILE = ["source", "file"]
BLOCK = [*FILE, "block"]
LINE = [*FILE, "position"]
# A record is keyed by the position of the previous record's last line.
RECORD_KEY = [*FILE, "previous_end"]
START_STATES = ("outside", "inside")

_SO_FAR = "ROWS UNBOUNDED PRECEDING"
_EARLIER = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_IS_WHOLE_RECORD = "previous_end = position - 1 AND NOT is_open AND NOT is_cut"


def join_lines(lines: DataFrame) -> DataFrame:
    """Merge lines into records of ``source, file, position, text, is_open, is_cut``, preserving line endings.

    ``lines`` has ``source, file, file_size, block`` (start byte offset), ``line_no`` (ascending within a block),
    ``text`` without the line feed, and ``max_chars``. ``from_outside`` and ``from_inside`` indicate whether the line
    ends inside quotes for each start state. A multiline record is split (``is_cut``) after the line that takes it
    over ``max_chars``, and the next line starts a new record. ``is_open`` marks an unclosed quote at end of file.
    """
    # A block of n bytes has at most n + 1 lines, so positions increase monotonically across the file.
    lines = define(
        lines,
        position=f"2 * block + row_number() OVER ({_window_spec(BLOCK, 'line_no')})",
        is_cut="false",
    )
    while True:
        scanned = materialize(_scan_blocks(lines))
        blocks, metrics = materialize_with_metrics(
            _propagate_block_states(scanned), n_large="count_if(may_overrun)"
        )
        resolved = _resolve_line_states(scanned, blocks)
        fragments = resolved.where(f"NOT ({_IS_WHOLE_RECORD})")
        if not metrics["n_large"]:
            break
        # A split shifts later record boundaries. Each iteration resolves at least the first pending split per file.
        splits, metrics = materialize_with_metrics(
            _find_overflow_lines(fragments), n_changed="count_if(overruns <> is_cut)"
        )
        if not metrics["n_changed"]:
            break
        with_splits = skew_join(
            scanned.select(lines.columns), splits.drop("is_cut"), LINE, "left"
        )
        lines = define(with_splits, is_cut="coalesce(overruns, false)").drop("overruns")
    merged_records = aggregate(
        fragments,
        RECORD_KEY,
        position="min(position)",
        text="concat_ws('', sort_array(collect_list((position, text))).text)",
        is_open="bool_and(is_open)",
        is_cut="bool_or(is_cut)",
    ).drop("previous_end")
    return (
        resolved.where(_IS_WHOLE_RECORD)
        .select(merged_records.columns)
        .union(merged_records)
    )


def _window_spec(keys: Sequence[str], order_by: str) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY {order_by}"


def _compose_quote_states(
    transitions: DataFrame, window: str, from_outside: str, from_inside: str
) -> DataFrame:
    """Add ``open_outside`` and ``open_inside``: whether a quote is open after each row, for each start state.

    A transition preserves, toggles or sets the state, so the result is the last value set, with later toggles applied.
    """
    with_parity = define(
        transitions,
        flipped=f"count_if({from_outside} AND NOT {from_inside}) OVER ({window} {_SO_FAR}) % 2 = 1",
    )
    reset_state = f"if({from_outside} = {from_inside}, {from_inside} <> flipped, NULL)"
    with_last_reset = define(
        with_parity, latest=f"last({reset_state}, true) OVER ({window} {_SO_FAR})"
    )
    state_exprs = {
        f"open_{start}": f"coalesce(latest, {start == 'inside'}) <> flipped"
        for start in START_STATES
    }
    return define(with_last_reset, **state_exprs).drop("flipped", "latest")


def _scan_blocks(lines: DataFrame) -> DataFrame:
    """Compute each line's quote state and the previous record boundary in its block, for both block start states."""
    window = _window_spec(BLOCK, "line_no")
    with_states = _compose_quote_states(
        lines, window, *(f"(from_{start} AND NOT is_cut)" for start in START_STATES)
    )
    end_exprs = {
        f"end_{start}": f"max(if(open_{start}, NULL, position)) OVER ({window} {_EARLIER})"
        for start in START_STATES
    }
    return define(with_states, **end_exprs)


def _propagate_block_states(scanned: DataFrame) -> DataFrame:
    """Compute each block's start state (``starts_inside``), previous record boundary and file-level metadata."""
    blocks = aggregate(
        scanned,
        [*BLOCK, "file_size", "max_chars"],
        n_bytes="sum(octet_length(text) + 1L)",
        last_line="max(position)",
        **{
            f"from_{start}": f"max_by(open_{start}, position)" for start in START_STATES
        },
        **{
            f"end_{start}": f"max(if(open_{start}, NULL, position))"
            for start in START_STATES
        },
    )
    window = _window_spec(FILE, "block")
    file_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    block_states = define(
        _compose_quote_states(blocks, window, "from_outside", "from_inside"),
        starts_inside=f"lag(open_outside, 1, false) OVER ({window})",
        file_bytes=f"sum(n_bytes) OVER ({file_window})",
    )
    return block_states.selectExpr(
        *BLOCK,
        "starts_inside",
        f"max(if(starts_inside, end_inside, end_outside)) OVER ({window} {_EARLIER}) AS end_before_block",
        # file_bytes assumes a line feed after every line and excludes any 3-byte byte order mark.
        f"if(file_bytes - file_size IN (1, -2), max(last_line) OVER ({file_window}), NULL) AS unended_line",
        "file_bytes > max_chars AS may_overrun",
    )


def _resolve_line_states(scanned: DataFrame, blocks: DataFrame) -> DataFrame:
    return define(
        skew_join(scanned, blocks, BLOCK),
        is_open="if(starts_inside, open_inside, open_outside)",
        previous_end="coalesce(if(starts_inside, end_inside, end_outside), end_before_block, 0)",
        text=r"make_valid_utf8(text) || if(position <=> unended_line, '', '\n')",
    )


def _find_overflow_lines(fragments: DataFrame) -> DataFrame:
    """Find lines that are marked ``is_cut`` or take their record over ``max_chars``. Lengths are summed per block."""
    keys = [*RECORD_KEY, "block"]
    line_lengths = fragments.selectExpr(
        *keys, "position", "max_chars", "is_cut", "length(text) AS n_chars"
    )
    offset_expr = f"coalesce(sum(n_chars) OVER ({_window_spec(RECORD_KEY, 'block')} {_EARLIER}), 0) AS n_earlier"
    offsets = aggregate(line_lengths, keys, n_chars="sum(n_chars)").selectExpr(
        *keys, offset_expr
    )
    running_length = f"n_earlier + sum(n_chars) OVER ({_window_spec(keys, 'position')} {_SO_FAR}) - 1"
    flagged = define(
        skew_join(line_lengths, offsets, keys),
        overruns=f"{running_length} - max_chars BETWEEN 1 AND n_chars",
    )
    return flagged.where("overruns OR is_cut").select(*LINE, "overruns", "is_cut")
