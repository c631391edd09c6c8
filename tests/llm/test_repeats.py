"""Tests that the suffix array is sorted and that detected repeats match a brute-force sliding window scan."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tablegate.llm import repeats
from tablegate.llm.anchors import Anchors
from tablegate.llm.suffix_array import build_suffix_array
from tests.helpers import collect_multiset, create_df, collect_sorted
from tests.llm.corpus import documents, generate_text


def brute_force_repeats(texts: list, window: int) -> list[tuple[list, bytes]]:
    """Return each text's repeated spans and the bytes that remain after removing them."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[pos : pos + window]
        for data in encoded
        for pos in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for pos in range(len(data) - window + 1):
            if counts[data[pos : pos + window]] > 1:
                repeat_mask[pos : pos + window] = b"x" * window
        retained_bytes = bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
        results.append(
            (
                [match.span() for match in re.finditer(b"x+", repeat_mask)],
                retained_bytes,
            )
        )
    return results


def collect_repeats(spark, texts: list, window: int) -> list[tuple[list, bytes]]:
    rows = repeats.find_repeats(documents(spark, enumerate(texts)), window).collect()
    return [([tuple(span) for span in row.spans], row.kept) for row in sorted(rows)]


@pytest.mark.parametrize("depth", [2, 8, 40])
def test_suffixes_are_sorted_to_requested_depth(spark, depth):
    rng = random.Random(depth)
    strings = [
        rng.choices([0, 1, 7], [6, 3, 1], k=length) for length in range(1, 41)
    ] + [[1] * 35, [0, 1] * 15] * 2
    rows = [
        (text_no, index, symbol)
        for text_no, string in enumerate(strings)
        for index, symbol in enumerate(string)
    ]
    suffix_array_df = build_suffix_array(
        create_df(spark, "text_no bigint, index bigint, symbol bigint", rows), depth
    )
    sorted_suffixes = collect_sorted(suffix_array_df, "place", "text_no", "index")
    assert [rank for rank, _, _ in sorted_suffixes] == list(range(1, len(rows) + 1))
    prefixes = sorted(
        strings[text_no][index : index + depth] for text_no, index, _ in rows
    )
    assert [
        strings[text_no][index : index + depth] for _, text_no, index in sorted_suffixes
    ] == prefixes


@pytest.mark.parametrize("window", [41, 400])
def test_finds_exact_spans_of_overlapping_excerpts_near_window_size(
    spark, monkeypatch, window
):
    monkeypatch.setattr(repeats, "BLOCK_SUFFIXES", 16)
    rng = random.Random(window)
    sources = [generate_text(-1 - i, window) for i in range(12)]

    def sample_excerpt() -> str:
        start = rng.randrange(window)
        return rng.choice(sources)[start : start + int(window * rng.uniform(0.6, 1.3))]

    texts = [
        generate_text(100 + n, n % 4)
        + sample_excerpt()
        + generate_text(1000 + n, n % 3)
        + sample_excerpt() * (n % 2)
        for n in range(120)
    ]
    assert collect_repeats(spark, texts, window) == brute_force_repeats(texts, window)


def test_finds_duplicate_windows_with_non_adjacent_suffixes(spark):
    texts = []
    for seed in range(20):
        passage = generate_text(seed, 100).replace("é", "e")[:399]
        texts += [f"X{passage}1", f"Y{passage}2", f"X{passage}3"]
    assert [spans for spans, _ in collect_repeats(spark, texts, 400)] == [
        [(0, 400)],
        [],
        [(0, 400)],
    ] * 20


def test_handles_periodic_runs_duplicates_and_edge_cases(spark):
    half_window = generate_text(1, 9)[:30]
    texts = [
        None,
        "",
        "a" * 59,
        "b" * 60,
        "c" * 61,
        "xyz" * 700,
        half_window,
        half_window,
        half_window + half_window[::-1],
        generate_text(2, 30_000),
    ]
    texts += [
        generate_text(3, 40),
        generate_text(3, 40),
        "😀" * 15,
        "é" + "😀" * 15,
        texts[-1][70_000:70_300],
        "aab" * 30 + "a" * 90,
    ]
    assert collect_repeats(spark, texts, 60) == brute_force_repeats(texts, 60)


def test_skips_sorting_interior_of_periodic_text_without_missing_repeats(spark):
    rng = random.Random(7)
    patterns = [
        "a",
        "ab",
        "aab",
        "Of.\n",
        *(generate_text(seed, seed) for seed in range(1, 12)),
    ]

    def generate_periodic_run() -> str:
        return (rng.choice(patterns) * 500)[rng.randrange(9) : rng.randrange(500)]

    texts = [
        generate_text(100 + n, n % 3)
        + (generate_periodic_run() + rng.choice("xyz") + generate_periodic_run())
        * rng.randint(1, 5)
        for n in range(150)
    ]
    assert collect_repeats(spark, texts, 50) == brute_force_repeats(texts, 50)
    cores = (
        Anchors(50)
        .find(create_df(spark, "id int, text binary", [(1, b"ab" * 500_000)]))
        .first()
        .cores
    )
    assert len(cores) - cores.count(None) < 200


def test_remove_repeats_preserves_valid_utf8_and_schema(spark):
    passage = generate_text(4, 90)
    rows = [
        (1, f"one é{passage}ä two"),
        (None, f"three ©{passage}ö four"),
        (3, None),
        (3, "short"),
    ]
    docs = documents(
        spark, [*rows, (4, generate_text(5, 90)), (4, generate_text(5, 90))]
    )
    cleaned_df = repeats.remove_repeats(docs)
    assert cleaned_df.dtypes == docs.dtypes
    assert collect_multiset(cleaned_df, "doc_id", "text", "n_chars") == Counter(
        [
            (1, "one  two", 8),
            (None, "three  four", 11),
            (3, None, None),
            (3, "short", 5),
            (4, "", 0),
            (4, "", 0),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeats(documents(spark, [])).isEmpty()
