"""Convert raw chat transcripts to canonical training text, using a hidden Markov model to infer speaker roles.

Each line has a hidden state: a role, and whether the line starts or continues a turn. The observations are the line's
optional leading speaker marker and other line features. As a result, unknown speaker names still get a role, and
quoted markers or lines such as "Note: ..." do not split a turn.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablegate.llm.ragged import slice_text_batches
from tablegate.operators.frames import aggregate
from tablegate.runtime import materialize

ROLES = ("system", "user", "assistant", "tool")
# Matches a speaker label and its delimiters, as in "User:", "### Human:", "**Bot:**", "[system]" or "<|assistant|>".
TURN_MARKER_PATTERN = re.compile(
    r"(?P<open>(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?[ >#*\[<|]{0,6})(?P<label>[^\W\d_][\w.-]{0,23}(?: [\w.-]{1,23})?)"
    r"(?P<close>:\*\*|\*\*:|\]:?|\|?>|:(?=\s|$)) ?"
)
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
FEATURES = (
    "label",
    "style",
    "speaker",
    "setting",
    "line_length",
    "ending",
    "block_length",
)
# Transition counts are stored as an extra feature whose value is the previous state.
TRANSITION_FEATURE = "previous"
SMOOTHING = 0.1
TRANSCRIPT_SCHEMA = pa.schema(
    {
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "text": pa.string(),
        "assistant_spans": pa.list_(
            pa.struct({"start": pa.int64(), "stop": pa.int64()})
        ),
    }
)


@dataclass(frozen=True)
class TranscriptModel:
    """HMM parameters as log probabilities. State 2r starts a turn of the r-th role, and state 2r + 1 continues it."""

    roles: Sequence[str]
    transitions: np.ndarray
    """Transition matrix with one row per source state; the last row is the initial state distribution."""
    emissions: dict[tuple[str, str | None], np.ndarray]
    """Emission log probabilities keyed by feature and value; the value None is the fallback for unknown values."""

    def parse(self, transcript: str) -> list[dict[str, str]]:
        """Return the role and text of each turn in the most likely state sequence."""
        lines = transcript.split("\n")
        markers = [TURN_MARKER_PATTERN.match(line) for line in lines]
        line_features = _extract_line_features(lines, markers)
        states = dict(zip(line_features, self._viterbi(line_features.values())))
        turns = []
        for start, stop in pairwise(
            [
                *(line_no for line_no, state in states.items() if state % 2 == 0),
                len(lines),
            ]
        ):
            text = "\n".join(lines[start:stop])[
                markers[start].end() if markers[start] else 0 :
            ]
            turns.append(
                {
                    "role": self.roles[states[start] // 2],
                    "text": text.replace("\r\n", "\n").strip(),
                }
            )
        return turns

    def _viterbi(self, observations: Iterable[tuple[str, ...]]) -> list[int]:
        n_states = 2 * len(self.roles)
        scores = np.append(np.full(n_states, -np.inf), 0)
        backpointers = []
        for values in observations:
            path_scores = scores[:, None] + self.transitions
            emission_scores = sum(
                self.emissions.get(key, self.emissions[key[0], None])
                for key in zip(FEATURES, values)
            )
            backpointers.append(path_scores.argmax(axis=0))
            scores[:-1], scores[-1] = path_scores.max(axis=0) + emission_scores, -np.inf
        path = accumulate(
            reversed(backpointers[1:]),
            lambda state, pointers: int(pointers[state]),
            initial=int(scores.argmax()),
        )
        return list(path)[::-1]


def sample_transcripts(labelled_df: DataFrame, max_transcripts: int) -> DataFrame:
    """Return a deterministic training sample: the labelled rows with the smallest content hashes."""
    return (
        labelled_df.dropna(subset=["text", "openings"])
        .orderBy(F.xxhash64("text", "openings"))
        .limit(max_transcripts)
    )


def fit_transcript_model(
    labelled_df: DataFrame, roles: Sequence[str] = ROLES, max_transcripts: int = 10_000
) -> TranscriptModel:
    """Fit the model from event counts in at most ``max_transcripts`` rows with non-null ``text`` and ``openings``.

    ``openings`` lists each turn's zero-based starting ``line`` and ``role``. Lines with unknown or null roles are
    ignored. Sampling bounds the model size: the model stores every speaker label seen at least twice, and labels seen
    once are pooled to estimate unknown labels. Empty input gives a model in which all roles are equally likely.
    """
    schema = pa.schema(
        {
            "feature": pa.string(),
            "value": pa.string(),
            "state": pa.int32(),
            "n": pa.int64(),
        }
    )

    def count_events(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            events = Counter(
                event
                for row in batch.to_pylist()
                for event in _extract_training_events(**row, roles=roles)
            )
            yield pa.RecordBatch.from_pylist(
                [dict(zip(schema.names, (*key, n))) for key, n in events.items()],
                schema,
            )

    sample_df = sample_transcripts(labelled_df, max_transcripts).selectExpr(
        "make_valid_utf8(text) AS text", "openings"
    )
    counts_df = aggregate(
        sample_df.mapInArrow(count_events, from_arrow_schema(schema)),
        ["feature", "value", "state"],
        n="sum(n)",
    )
    counts_df = materialize(counts_df)
    n_states = 2 * len(roles)
    state_counts_expr = f"array({', '.join(f'sum(if(state = {state}, n, 0))' for state in range(n_states))})"
    totals = dict(aggregate(counts_df, ["feature"], counts=state_counts_expr).collect())
    values_df = aggregate(
        counts_df, ["feature", "value"], counts=state_counts_expr, n="sum(n)"
    ).where("feature <> 'label' OR n > 1")
    value_counts = {
        (row.feature, row.value): np.array(row.counts) for row in values_df.collect()
    }

    emissions = {}
    for feature in FEATURES:
        feature_counts = {
            key: counts for key, counts in value_counts.items() if key[0] == feature
        }
        total = np.array(totals.get(feature, [0] * n_states))
        feature_counts[feature, None] = total - sum(feature_counts.values())
        emissions |= {
            key: np.log(
                (counts + SMOOTHING) / (total + SMOOTHING * len(feature_counts))
            )
            for key, counts in feature_counts.items()
        }
    transition_counts = np.array(
        [
            value_counts.get((TRANSITION_FEATURE, str(state)), np.zeros(n_states))
            for state in range(n_states + 1)
        ]
    )
    return TranscriptModel(
        roles, _estimate_log_transitions(transition_counts), emissions
    )


def format_transcripts(
    transcripts: DataFrame, model: TranscriptModel, keys: Sequence[str] = ("conv_id",)
) -> DataFrame:
    """Parse each row's ``text`` and return its ``keys``, ``turns``, canonical ``text`` and ``assistant_spans``.

    The spans are the character ranges to train on: each assistant message and its end marker. Pipes are stripped from
    turn markers inside messages to prevent turn injection. Null and blank transcripts have no turns, and duplicate
    rows are preserved. Ties between roles go to the one listed first. Transcripts are never truncated, other columns
    are not read, and empty input gives no rows. No shuffle is required.
    """

    def format_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            formatted = [
                _render_turns(model.parse(text)) for text in batch["text"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(
                formatted, TRANSCRIPT_SCHEMA
            ).append_column("key", batch["key"])

    keyed_df = transcripts.select(
        F.struct(*keys).alias("key"),
        F.expr("make_valid_utf8(coalesce(text, '')) AS text"),
    )
    return keyed_df.mapInArrow(
        format_batches, from_arrow_schema(TRANSCRIPT_SCHEMA).add(keyed_df.schema["key"])
    ).select("key.*", *TRANSCRIPT_SCHEMA.names)


def _extract_line_features(
    lines: list[str], markers: list[re.Match | None]
) -> dict[int, tuple[str, ...]]:
    """Return the ``FEATURES`` values for each non-blank line, keyed by line number."""
    markers_by_line = {
        line_no: marker for line_no, marker in enumerate(markers) if marker
    }
    styles = {
        line_no: re.sub(r"\d+", "0", marker["open"]) + marker["close"]
        for line_no, marker in markers_by_line.items()
    }
    most_common_style = max(
        style_counts := Counter(styles.values()), key=style_counts.get, default=None
    )
    label_counts = Counter(
        marker["label"].lower() for marker in markers_by_line.values()
    )
    line_offsets = [0, *accumulate(map(len, lines))]
    block_lengths = {
        start: line_offsets[stop] - line_offsets[start]
        for start, stop in pairwise([*markers_by_line, len(lines)])
    }
    line_features = {}
    last_label = None
    in_code_block = False
    for line_no, line in enumerate(lines):
        if not (content := line.strip()):
            continue
        label = style = speaker = block_bucket = ""
        if line_no in markers_by_line:
            label = markers_by_line[line_no]["label"].lower()
            style = "usual" if styles[line_no] == most_common_style else "odd"
            speaker = (
                "again"
                if label == last_label
                else "recurring" if label_counts[label] > 1 else "once"
            )
            block_bucket = str(block_lengths[line_no].bit_length())
            last_label = label
        setting = (
            "code"
            if in_code_block
            else "attached" if line_no and lines[line_no - 1].strip() else "apart"
        )
        ending = content[-1] if content[-1] in ".?!:" else ""
        line_features[line_no] = (
            label,
            style,
            speaker,
            setting,
            str(len(content).bit_length()),
            ending,
            block_bucket,
        )
        in_code_block ^= content.count("```") % 2 == 1
    return line_features


def _extract_training_events(
    text: str, openings: list[dict | None], roles: Sequence[str]
) -> Iterator[tuple[str, str, int]]:
    """Yield ``(feature, value, state)`` for each emission and transition in a labelled transcript."""
    lines = text.split("\n")
    roles_by_start_line = {
        opening["line"]: opening["role"] for opening in openings if opening
    }
    previous_state, role = 2 * len(roles), None
    for line_no, values in _extract_line_features(
        lines, [TURN_MARKER_PATTERN.match(line) for line in lines]
    ).items():
        role = roles_by_start_line.get(line_no, role)
        state = (
            2 * roles.index(role) + (line_no not in roles_by_start_line)
            if role in roles
            else None
        )
        if state is not None:
            yield from (
                (feature, value, state) for feature, value in zip(FEATURES, values)
            )
            yield TRANSITION_FEATURE, str(previous_state), state
        previous_state = state


def _estimate_log_transitions(counts: np.ndarray) -> np.ndarray:
    """Return smoothed transition log probabilities, disallowing mid-turn role changes and unseen roles."""
    from_state, to_state = np.indices(counts.shape)
    role_seen = counts.sum(axis=0).reshape(-1, 2).sum(axis=1) > 0
    allowed = ((to_state % 2 == 0) | (from_state // 2 == to_state // 2)) & (
        role_seen | ~role_seen.any()
    )[to_state // 2]
    weights = (counts + SMOOTHING) * allowed
    return np.log(
        weights / weights.sum(axis=1, keepdims=True),
        where=allowed,
        out=np.full(counts.shape, -np.inf),
    )


def _render_turns(turns: list[dict[str, str]]) -> dict[str, object]:
    parts, spans, length = [], [], 0
    for turn in turns:
        message = turn["text"]
        for token in (TURN_START, TURN_END):
            message = message.replace(token, token.replace("|", ""))
        header = f"{TURN_START}{turn['role']}\n"
        body = message + TURN_END
        if turn["role"] == "assistant":
            spans.append(
                {
                    "start": length + len(header),
                    "stop": length + len(header) + len(body),
                }
            )
        parts.append(f"{header}{body}\n")
        length += len(parts[-1])
    return {"turns": turns, "text": "".join(parts), "assistant_spans": spans}
