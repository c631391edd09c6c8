from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from tablegate.llm import queries
from tablegate.llm.piece_model import load_piece_model
from tablegate.llm.sentence_pieces import (
    MAX_COMMON_CHUNKS,
    build_chunk_table,
    decode,
    encode,
)
from tests import models
from tests.helpers import collect_multiset, create_df, collect_sorted
from tests.llm.corpus import documents, generate_text

# Synthetic inputs: whitespace, word boundary markers, out-of-vocabulary symbols, and special tokens as literal text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces   and more" + " " * 40,
    "▁marked▁▁words ▁",
    "line\nbreaks\r\n\ttabs\x00 and other　spaces",
    "<s> <unk> </s> <0x41>",
    "12345.678 x86_64 a+b==c;\r\n",
    "naïve Ünïcödé 日本語のテキスト 🦜🏳️‍🌈 � é",
    "a" * 5_001,
    "ab" * 30_000,
    generate_text(1, 30_000),
]


@pytest.fixture(scope="module")
def model_file() -> str:
    return queries.get_tokenizer_path(queries.PIECE_TOKENIZER)


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


@pytest.mark.parametrize("n_common", [0, 50, MAX_COMMON_CHUNKS])
def test_ids_and_text_match_sentencepiece_for_any_broadcast_size(
    spark, model_file, library, n_common
):
    rng = random.Random(n_common)
    random_texts = [
        "".join(map(library.id_to_piece, rng.choices(range(259, len(library)), k=30)))
        for _ in range(300)
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + random_texts),
        (3, EDGE_CASE_TEXTS[3]),
        (3, "another text of that id"),
        (None, "no id"),
    ]
    expected = [
        (doc_id, ids := tuple(library.encode(text or "")), library.decode([*ids]))
        for doc_id, text in rows
    ]
    assert collect_multiset(
        encode(documents(spark, rows), model_file, True, n_common)
    ) == Counter(expected)


def test_chunk_table_has_one_row_per_distinct_chunk(spark, model_file, library):
    chunks_df = build_chunk_table(
        documents(spark, [(1, "the cat, the  cat"), (2, "the\ncat")] * 3).repartition(
            4
        ),
        model_file,
    )
    expected_counts = [
        ("\n", 3),
        ("  cat", 3),
        (" cat", 3),
        (" the", 9),
        (",", 3),
        ("cat", 3),
    ]
    assert collect_sorted(chunks_df, "string(chunk)", "n") == expected_counts
    assert collect_sorted(chunks_df.where("chunk = binary(' the')"), "ids") == [
        (tuple(library.encode("the")),)
    ]


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model_file, library):
    rng = random.Random(2)
    byte_fallback_ids = [3 + byte for byte in " é▁🦜".encode()]
    id_pool = [
        0,
        1,
        2,
        *byte_fallback_ids * 2,
        *library.encode("  the   cat"),
        library.piece_to_id("▁"),
    ]
    id_sequences = [rng.choices(id_pool, k=rng.randint(1, 6)) for _ in range(3_000)] + [
        byte_fallback_ids
    ]
    decoded_df = decode(
        create_df(
            spark, "doc_id bigint, ids array<int>, text int", enumerate(id_sequences)
        ),
        model_file,
    )
    assert collect_sorted(decoded_df) == [
        (doc_id, library.decode(ids)) for doc_id, ids in enumerate(id_sequences)
    ]


def test_decode_skips_null_and_out_of_range_ids(spark, model_file, library):
    rows = [(1, None), (2, []), (3, [None, -1, *library.encode("cat"), 2**40])]
    decoded_df = decode(
        create_df(spark, "doc_id int, ids array<bigint>", rows), model_file
    )
    assert collect_sorted(decoded_df) == [(1, ""), (2, ""), (3, "cat")]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_handles_empty_input_and_missing_text(spark, model_file, rows):
    encoded_df = encode(documents(spark, rows), model_file)
    assert collect_sorted(encoded_df) == [(doc_id, ()) for doc_id, _ in rows]
    assert collect_sorted(decode(encoded_df, model_file)) == [
        (doc_id, "") for doc_id, _ in rows
    ]


def test_applies_supported_model_settings_and_rejects_unsupported_ones(
    spark, model_file, tmp_path
):
    def write_model_variant(settings: bytes) -> str:
        (tmp_path / "variant.model").write_bytes(
            Path(model_file).read_bytes() + settings
        )
        return str(tmp_path / "variant.model")

    no_prefix_model = write_model_variant(b"\x1a\x02\x18\x00")
    tokenizer = SentencePieceProcessor(model_file=no_prefix_model)
    text = " no prefix"
    assert collect_sorted(
        encode(documents(spark, [(1, text)]), no_prefix_model, True)
    ) == [(1, (*tokenizer.encode(text),), text)]
    with pytest.raises(ValueError, match="is not BPE"):
        load_piece_model(write_model_variant(b"\x12\x02\x18\x01"))
    with pytest.raises(ValueError, match="squeezes spaces"):
        load_piece_model(write_model_variant(b"\x1a\x02\x20\x01"))


def test_sample_document_digests_match_sentencepiece(spark, data_dir, library):
    def compute_digests(text: str | None) -> tuple:
        ids = library.encode(text or "")
        return len(ids), *(
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), library.decode(ids))
        )

    expected = [
        (row["doc_id"], *compute_digests(row["text"]))
        for row in models.read_table(data_dir / "sf0.01", "documents")
    ]
    assert collect_sorted(
        queries.sentence_piece_digests(spark, str(data_dir / "sf0.01"))
    ) == sorted(expected)
