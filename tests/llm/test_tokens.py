"""Test that encoding, decoding and token counts match the tokenizers library."""

from __future__ import annotations

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablegate.llm import bpe, token_counts
from tablegate.llm.queries import BYTE_TOKENIZER, get_tokenizer_path
from tablegate.llm.ragged import to_list_array, slice_text_batches
from tablegate.llm.vocabulary import Vocabulary, load_vocabulary
from tests.helpers import collect_multiset, create_df, collect_sorted
from tests.llm.corpus import TOKENIZERS, documents, generate_text

FRAGMENTS = [
    *(
        "a",
        "A",
        "the",
        "ing",
        "1",
        "23",
        "٣",
        "²",
        "!",
        "中",
        "😀",
        "é",
        "e\u0301",
        "İ",
        "Σ",
        "ß",
        "\u1100\u1161",
    ),
    *(" ", "  ", "\n", "\t", "\u00a0", "\u2003", "\x85", "\x1c", "\x00", "\ufeff"),
    *("'", "'s", "'T", "'ll", "'re", "<|endoftext|>", "<|startoftext|>"),
]


@pytest.fixture(scope="module", params=TOKENIZERS)
def path(request) -> str:
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    mixed_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(1500)
    ]
    long_texts = [
        "x" + "a" * 20_000,
        "-" * 3000,
        "ab" * 2000,
        generate_text(1, 3000).replace(" ", ""),
        " " * 700,
        generate_text(2, 40_000),
    ]
    return [
        *enumerate([None, "", *mixed_texts, *long_texts]),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
    ]


def test_token_ids_and_decoded_text_match_reference(spark, path, library, rows):
    ids = [library.encode(text or "", add_special_tokens=False).ids for _, text in rows]
    decoded = library.decode_batch(ids, skip_special_tokens=False)
    expected_df = create_df(
        spark,
        "a bigint, b array<int>, c string",
        zip([row[0] for row in rows], ids, decoded),
    )
    encoded_df = bpe.encode(documents(spark, rows), path, with_decoded=True)
    assert collect_multiset(encoded_df) == collect_multiset(expected_df)
    assert collect_multiset(
        bpe.decode(expected_df.toDF("doc_id", "ids", "decoded"), path)
    ) == collect_multiset(expected_df, "a", "c")


def test_token_counts_match_reference(spark, path, library, rows):
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(library.encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in rows
    ]
    counts_df = token_counts.count_tokens(documents(spark, rows), path)
    assert collect_multiset(counts_df) == collect_multiset(
        create_df(spark, "a bigint, b bigint, c bigint", expected)
    )


@settings(max_examples=60, deadline=None, database=None)
@given(texts=st.lists(st.text(), min_size=1, max_size=20))
def test_encoding_matches_reference_for_arbitrary_text(path, library, texts):
    ids = to_list_array(
        *bpe.encode_texts(load_vocabulary(path), pa.array(texts, pa.string()))
    )
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_verification_flags_exactly_the_incorrect_greedy_tokenizations(path):
    vocabulary = load_vocabulary(path)
    symbols, offsets = vocabulary.symbols(
        pa.array(["the", "tokenization", *generate_text(3, 2000).split()])
    )
    greedy_tokens = bpe.tokenize_greedy(vocabulary, symbols, offsets)
    mismatch_mask = np.logical_or.reduceat(
        greedy_tokens != vocabulary.merge(symbols, offsets), offsets[:-1]
    )
    assert 0 < mismatch_mask.sum() < len(mismatch_mask)
    assert (
        bpe.flag_incompatible_words(vocabulary, greedy_tokens, offsets).tolist()
        == mismatch_mask.tolist()
    )


def test_compiled_transitions_are_reused_and_may_be_evicted(path, monkeypatch):
    words = pa.array(generate_text(4, 500).split())
    transducer = token_counts.Transducer(load_vocabulary(path))
    counts = transducer.count(words).tolist()
    n_states = transducer.n_states
    assert (transducer.count(words).tolist(), transducer.n_states) == (counts, n_states)
    monkeypatch.setattr(token_counts, "TABLE_BITS", 3)
    assert (
        token_counts.Transducer(load_vocabulary(path)).count(words).tolist() == counts
    )


def test_decode_skips_invalid_ids_and_replaces_invalid_utf8(spark):
    ids_df = create_df(
        spark,
        "doc_id bigint, ids array<int>",
        [(1, None), (2, [64, None, -5, 10**6, 65]), (3, [127])],
    )
    assert collect_sorted(bpe.decode(ids_df, get_tokenizer_path(BYTE_TOKENIZER))) == [
        (1, ""),
        (2, "ab"),
        (3, "\ufffd"),
    ]


def test_empty_input_returns_no_rows(spark, path):
    empty_df = documents(spark, [])
    assert (
        bpe.decode(bpe.encode(empty_df, path), path).isEmpty()
        and token_counts.count_tokens(empty_df, path).isEmpty()
    )


def test_unsupported_tokenizer_raises(path):
    with pytest.raises(ValueError, match="not supported"):
        Vocabulary(
            json.loads(Path(path).read_text())
            | {"pre_tokenizer": {"type": "Whitespace"}}
        )


def test_slice_text_batches_preserves_rows_and_limits_text_size():
    batch = pa.record_batch({"text": ["", "x" * 25, "abc", "", "defg", "hijkl", "mn"]})
    slices = [
        part["text"].to_pylist() for part in slice_text_batches([batch, batch[:0]], 8)
    ]
    assert sum(slices, []) == batch["text"].to_pylist()
    assert all(len("".join(texts[1:])) <= 8 for texts in slices)
