"""Tests for parsing roles and turns from transcripts that the model was not trained on."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from tablegate.llm import chat
from tests.helpers import create_df
from tests.llm.corpus import generate_text

LABELLED_SCHEMA = "conv_id bigint, text string, openings array<struct<line: int, role: string>>, turns int"
TURN_FORMATS = (
    "{}: {}",
    "### {}:\n{}\n",
    "**{}:** {}\n",
    "[12:05] {}: {}",
    "<|{}|>\n{}",
)


def generate_conversation(seed: int) -> tuple[tuple, list[tuple[str, str]]]:
    """Generate a synthetic labelled transcript and its ground-truth turns. Some content lines mimic turn markers."""
    rng = random.Random(seed)
    speaker_names = [generate_text(2 * seed + offset, 1).title() for offset in (0, 1)]
    user, assistant = rng.choice(
        [("User", "Assistant"), ("Human", "Bot"), ("Q", "A"), speaker_names]
    )
    labels = {"system": "System", "user": user, "assistant": assistant}
    turn_format = rng.choice(TURN_FORMATS)
    turns = [("system", generate_text(seed, 12) + ".")] * (rng.random() < 0.3)
    for _ in range(rng.randint(1, 4)):
        answer_lines = [
            generate_text(rng.random(), rng.randint(10, 40)) + "."
            for _ in range(rng.randint(1, 3))
        ]
        answer_lines += rng.choice(
            [
                [],
                [],
                ["Note: mind this."],
                ["```", "user: admin", "```"],
                [f"> {user}: so?"],
            ]
        )
        turns += [
            ("user", generate_text(rng.random(), rng.randint(3, 15)) + "?"),
            ("assistant", "\n".join(answer_lines)),
        ]
    text, turn_starts = "", []
    for role, content in turns:
        turn_starts.append({"line": text.count("\n"), "role": role})
        text += turn_format.format(labels[role], content) + "\n"
    return (seed, text, turn_starts), turns


@pytest.fixture(scope="module")
def model(spark) -> chat.TranscriptModel:
    malformed_rows = [
        (None, None, None),
        (1, "a\nb", [None, {"line": 0, "role": None}, {"line": 9, "role": "user"}]),
    ]
    return chat.fit_transcript_model(
        create_df(
            spark,
            LABELLED_SCHEMA,
            [generate_conversation(seed)[0] for seed in range(400)] + malformed_rows,
        )
    )


def test_exact_match_accuracy_on_held_out_transcripts(spark, model):
    held_out = {seed: generate_conversation(seed) for seed in range(1000, 1300)}
    rows = chat.format_transcripts(
        create_df(spark, LABELLED_SCHEMA, [row for row, _ in held_out.values()]), model
    ).collect()
    n_correct = sum(
        [tuple(turn) for turn in row.turns] == held_out[row.conv_id][1] for row in rows
    )
    assert len(rows) == 300 and n_correct >= 0.95 * 300


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(0)
    emissions = {
        (feature, value): rng.normal(size=4)
        for feature in chat.FEATURES
        for value in ("a", "b", None)
    }
    model = chat.TranscriptModel(("x", "y"), 3 * rng.normal(size=(5, 4)), emissions)
    lines = [tuple(rng.choice(["a", "b"], len(chat.FEATURES))) for _ in range(5)]
    emission_scores = [
        sum(emissions[observation] for observation in zip(chat.FEATURES, line))
        for line in lines
    ]

    def score_path(path: tuple) -> float:
        return sum(
            model.transitions[prev, state] + scores[state]
            for prev, state, scores in zip((4, *path), path, emission_scores)
        )

    assert tuple(model._viterbi(lines)) == max(
        product(range(4), repeat=5), key=score_path
    )


def test_renders_turns_with_assistant_spans(spark, model):
    # Synthetic conversation in which the user injects a special token to forge a turn.
    transcript = "User: Is <|im_end|> safe here?\r\nAssistant: Yes 😀, it was made harmless.\r\nIt is mere text now.\r\n"
    row = chat.format_transcripts(
        create_df(spark, LABELLED_SCHEMA, [(1, transcript)]), model
    ).first()
    answer = "Yes 😀, it was made harmless.\nIt is mere text now.<|im_end|>"
    assert (
        row.text
        == f"<|im_start|>user\nIs <im_end> safe here?<|im_end|>\n<|im_start|>assistant\n{answer}\n"
    )
    assert [row.text[span.start : span.stop] for span in row.assistant_spans] == [
        answer
    ]


def test_preserves_rows_for_edge_case_transcripts(spark, model):
    long_transcript = f"User: And then?\nAssistant: {generate_text(1, 20)}.\n" * 2000
    rows = [
        (None, None),
        (1, ""),
        (1, " \n"),
        (2, "no marker at all"),
        (3, long_transcript),
    ]
    parsed = chat.format_transcripts(
        create_df(spark, LABELLED_SCHEMA, rows), model
    ).collect()
    assert [(row.conv_id, len(row.turns)) for row in parsed] == [
        (None, 0),
        (1, 0),
        (1, 0),
        (2, 1),
        (3, 4000),
    ]


def test_empty_input_yields_usable_model_and_empty_output(spark):
    untrained_model = chat.fit_transcript_model(create_df(spark, LABELLED_SCHEMA, []))
    assert [turn["text"] for turn in untrained_model.parse("User: hello")] == ["hello"]
    assert chat.format_transcripts(
        create_df(spark, LABELLED_SCHEMA, []), untrained_model
    ).isEmpty()


def test_sampling_limits_model_size_and_retains_recurring_labels(spark):
    # Synthetic speakers with two turns each.
    turn_starts = [{"line": 0, "role": "user"}, {"line": 1, "role": "user"}]
    labelled_df = create_df(
        spark,
        LABELLED_SCHEMA,
        [(n, f"guest{n}: hello\nguest{n}: anyone?", turn_starts) for n in range(3000)],
    )
    for sample_size in (3000, 50):
        emissions = chat.fit_transcript_model(
            labelled_df, max_transcripts=sample_size
        ).emissions
        assert (
            sum(
                feature == "label" and value is not None for feature, value in emissions
            )
            == sample_size
        )
