from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablegate.llm import spelling
from tablegate.llm.sorted_scan import SortedWords
from tests.helpers import create_df, collect_sorted
from tests.llm.corpus import documents

WORDS = st.text("ab\U0001f99c", max_size=6)


def is_one_edit_apart(word: str, other: str) -> bool:
    shorter, longer = sorted((word, other), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(word, other)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force_corrections(counts: dict[str, int], ratio: int = 10) -> list[tuple]:
    neighbors = {
        word: sorted(
            (-counts[other], other)
            for other in counts
            if is_one_edit_apart(word, other)
        )
        for word in counts
    }
    corrections = {
        word: candidates[0][1]
        for word, candidates in neighbors.items()
        if candidates and -candidates[0][0] >= ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            counts[word],
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word in sorted(counts)
    ]


def create_occurrences_df(spark, counts: dict[str | None, int]):
    return create_df(spark, "word string, n int", counts.items()).selectExpr(
        "*", "explode(sequence(1, n)) AS head"
    )


@settings(max_examples=500, deadline=None)
@given(st.sets(WORDS, max_size=60), WORDS)
def test_scan_finds_exactly_the_words_at_edit_distance_one(words, query):
    words = sorted(words)
    assert [*SortedWords(words).one_edit_from(query)] == [
        i for i, word in enumerate(words) if is_one_edit_apart(word, query)
    ]


def test_scan_computes_one_row_per_prefix_and_prunes_nonviable_prefixes():
    query = "shared prefix badge"
    words = SortedWords(
        [
            "shared prefix " + "".join(letters)
            for letters in product("abcdefgh", repeat=5)
        ]
    )
    assert len([*words.one_edit_from(query)]) == 5 * 7

    def is_viable_prefix(prefix: str) -> bool:
        return query.startswith(prefix) or any(
            is_one_edit_apart(prefix, query[: len(prefix) + offset])
            for offset in (-1, 0, 1)
        )

    prefixes = {word[: i + 1] for word in words.words for i in range(len(word))}
    assert words.n_rows == sum(is_viable_prefix(prefix[:-1]) for prefix in prefixes)


@pytest.mark.parametrize("list_words", [3, spelling.MAX_BLOCK_WORDS])
def test_group_variants_matches_brute_force_for_any_block_size(spark, list_words):
    rng = random.Random(list_words)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(600)]
    words += ["longsharedhead" + word for word in words[:150]] + [
        word + "longsharedtail" for word in words[:150]
    ]
    counts = {word: rng.choice([1, 2, 2, 4, 4, 9, 20]) for word in words}
    grouped_df = spelling.group_variants(
        create_occurrences_df(spark, counts | {None: 3, "": 3}), 0, 1, 2, list_words
    )
    assert collect_sorted(grouped_df) == brute_force_corrections(counts, ratio=2)


def test_words_sharing_prefix_and_suffix_are_split_into_bounded_blocks(spark):
    skewed_rows = [
        ("international" + "".join(letters) + "isation", 1)
        for letters in product("abcdef", repeat=4)
    ]
    blocks_df = spelling._partition_into_blocks(
        create_df(spark, "word string, n bigint", skewed_rows), 40
    )
    assert (
        max(
            row["count"]
            for row in blocks_df.groupBy("head", "tail", "width").count().collect()
        )
        <= 40
    )


def test_correction_chain_resolves_to_single_root(spark):
    counts = {"stem" + "s" * length: 2**length for length in range(3, 13)}
    grouped_df = spelling.group_variants(create_occurrences_df(spark, counts), ratio=2)
    assert (
        collect_sorted(grouped_df) == brute_force_corrections(counts, ratio=2)
        and grouped_df.select("root").distinct().count() == 1
    )


def test_finds_variants_in_edge_case_documents(spark):
    # The misspellings are intentional test data.
    long_word = "ab" * 2_000
    rows = [
        (
            1,
            "Necessary, NECESSARY;necessary9" * 7
            + " neccessary Éléphant éléphant short short once_only",
        ),
        *[(2, "necesary_neccessary Éléphant\néléphant Straßenā")] * 2,
        (
            None,
            f"{long_word} {long_word}c " * 2
            + "separate separete " * 20_000
            + "separite separite",
        ),
        (3, None),
        (4, ""),
    ]
    tokens = (
        token for _, text in rows for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    counts = Counter(token.encode().lower().decode() for token in tokens)
    variants = collect_sorted(spelling.find_spelling_variants(documents(spark, rows)))
    assert variants == brute_force_corrections(
        {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    )
    assert [row[:2] for row in variants if row[1]] == [
        ("necesary", "necessary"),
        ("separite", "separate"),
    ]


def test_empty_input_returns_no_rows_and_invalid_ratio_raises(spark):
    assert collect_sorted(spelling.find_spelling_variants(documents(spark, []))) == []
    with pytest.raises(ValueError, match="ratio"):
        spelling.find_spelling_variants(documents(spark, []), ratio=1)
