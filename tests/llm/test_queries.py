"""Tests the built-in queries' digest and count columns against a Python reference on the sample documents."""

from __future__ import annotations

import re
import struct
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate, pairwise

import pytest
from tokenizers import Tokenizer

from tablegate.llm import queries
from tests import models
from tests.helpers import collect_sorted
from tests.llm.test_repeats import brute_force_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return dict(
        sorted(
            (row["doc_id"], row["text"] or "")
            for row in models.read_table(folder, "documents")
        )
    )


def test_token_digests_and_counts(spark, folder, texts):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.WORD_TOKENIZER))
    digests = []
    counts = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests.append(
            (
                doc_id,
                len(ids),
                *(sha256(part.encode()).hexdigest() for part in digest_inputs),
            )
        )
        counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 2048))
    assert collect_sorted(queries.token_digests(spark, folder)) == digests
    assert collect_sorted(queries.document_token_counts(spark, folder)) == counts


def test_packed_pieces(spark, folder, texts):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.BYTE_TOKENIZER))
    expected_pieces, sequences = [], defaultdict(list)
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for piece, (start, stop) in enumerate(
            pairwise([0, *reversed(range(len(ids), 0, -2048))])
        ):
            checksum = zlib.crc32(struct.pack(f"<{stop - start}I", *ids[start:stop]))
            expected_pieces.append((doc_id, piece, start, stop - start, checksum))
    rows = queries.packed_pieces(spark, folder).collect()
    assert sorted(row[:5] for row in rows) == expected_pieces
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for sequence_rows in sequences.values():
        *offsets, total = accumulate((row.length for row in sequence_rows), initial=0)
        assert [row.offset for row in sequence_rows] == offsets and total <= 2048


def test_repeated_bytes(spark, folder, texts):
    expected = []
    for (doc_id, text), (spans, retained_bytes) in zip(
        texts.items(), brute_force_repeats([*texts.values()], 400)
    ):
        sizes = len(text.encode()), len(text.encode()) - len(retained_bytes), len(spans)
        expected.append(
            (
                doc_id,
                *sizes,
                sha256(retained_bytes).hexdigest(),
                tuple(spans),
                retained_bytes.decode(errors="replace"),
            )
        )
    assert (
        any(row[2] for row in expected)
        and collect_sorted(queries.repeated_bytes(spark, folder)) == expected
    )


def test_quality_report(spark, folder, texts):
    expected = []
    for doc_id, text in texts.items():
        words, lines = WORD.findall(text), [
            line for line in text.split("\n") if WORD.search(line)
        ]
        trigrams = [tuple(words[pos : pos + 3]) for pos in range(len(words) - 2)]
        counts = Counter(trigrams)
        n_repeat_words = len(
            {
                pos + offset
                for pos, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        )
        metrics = (
            sum(map(len, words)),
            len(re.findall("[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
            n_repeat_words,
        )
        expected.append(
            (
                doc_id,
                len(words),
                *metrics,
                len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
                False,
            )
        )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert (
        collect_sorted(
            queries.quality_report(spark, folder), *columns, "base_failed AND kept"
        )
        == expected
    )
