"""Byte-pair encoding (BPE) using speculation and verification, and the corresponding decoding.

Greedy longest match proposes tokens for each distinct word in a batch. All adjacent token pairs are then checked
for compatibility at once, and only words with an incompatible pair fall back to exact merging. Results match the
tokenizers library without added special tokens, truncation or padding. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablegate.llm.documents import select_clean_texts
from tablegate.llm.ragged import (
    chunks,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slice_text_batches,
)
from tablegate.llm.vocabulary import NO_TOKEN, ROOT, Vocabulary, load_vocabulary

# Longer words are matched in parallel chunks of this size. A wrong match costs time but never changes the result.
MAX_GREEDY_BYTES = 128


def encode(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, using the tokenizer file at ``tokenizer_path``.

    Null and empty texts produce no ids, and special token strings map to their tokens. With ``with_decoded``
    the ids are also decoded into ``decoded`` in the same task, showing what a round trip preserves.
    """
    vocabulary = load_vocabulary(tokenizer_path)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            columns = {
                "doc_id": batch["doc_id"],
                "ids": to_list_array(*encode_texts(vocabulary, batch["text"])),
            }
            if with_decoded:
                columns["decoded"] = decode_ids(vocabulary, columns["ids"])
            yield pa.record_batch(columns)

    return select_clean_texts(docs).mapInArrow(
        encode_batches,
        "doc_id bigint, ids array<int>" + ", decoded string" * with_decoded,
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, and return ``doc_id`` and the ``decoded`` text.

    A null list gives empty text, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    vocabulary = load_vocabulary(tokenizer_path)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": decode_ids(vocabulary, batch["ids"]),
                }
            )

    ids_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id",
        "coalesce(try_cast(ids AS array<int>), array()) AS ids",
    )
    return ids_df.mapInArrow(decode_batches, "doc_id bigint, decoded string")


def encode_texts(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids for a batch of texts, and each text's offset into them."""
    words = vocabulary.splitter.split(texts)
    symbols, offsets = vocabulary.symbols(words.distinct)
    tokens = tokenize_greedy(vocabulary, symbols, offsets)
    is_incompatible = flag_incompatible_words(vocabulary, tokens, offsets)
    lengths = np.diff(offsets)[is_incompatible]
    merge_positions = concat_ranges(offsets[:-1][is_incompatible], lengths)
    tokens[merge_positions] = vocabulary.merge(
        symbols[merge_positions], lengths_to_offsets(lengths)
    )

    token_positions = np.flatnonzero(tokens != NO_TOKEN)
    ids = np.append(tokens[token_positions], vocabulary.special_ids)
    id_offsets = np.append(
        lengths_to_offsets(tokens != NO_TOKEN)[offsets[:-1]],
        np.arange(len(token_positions), len(ids) + 1),
    )
    ordered_ids = to_list_array(ids, id_offsets).take(words.index)
    return ordered_ids.values.to_numpy(), ordered_ids.offsets.to_numpy()[
        words.offsets
    ].astype(np.int64)


def tokenize_greedy(
    vocabulary: Vocabulary, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Tokenize words by greedy longest match."""
    tokens = np.full(len(symbols), NO_TOKEN, np.int32)
    chunk_offsets, _ = chunks(offsets, MAX_GREEDY_BYTES)
    starts = chunk_offsets[:-1]
    stops = chunk_offsets[1:]
    while len(starts):
        longest, ends = symbols[starts], starts + 1
        active = np.arange(len(starts))
        cursors = starts
        nodes = np.full(len(starts), ROOT)
        while len(active):
            nodes = vocabulary.descend(nodes, symbols[cursors])
            cursors = cursors + 1
            matches = vocabulary.token_at[nodes]
            found = np.flatnonzero(matches != NO_TOKEN)
            longest[active[found]], ends[active[found]] = matches[found], cursors[found]
            unfinished = np.flatnonzero((nodes != ROOT) & (cursors < stops[active]))
            active = active[unfinished]
            cursors = cursors[unfinished]
            nodes = nodes[unfinished]
        tokens[starts] = longest
        starts = ends[ends < stops]
        stops = stops[ends < stops]
    return tokens


def flag_incompatible_words(
    vocabulary: Vocabulary, tokens: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the words that contain an incompatible pair of adjacent tokens."""
    token_positions = np.flatnonzero(tokens != NO_TOKEN)
    ids = tokens[token_positions]
    word_indices = parent_indices(offsets)[token_positions]
    pair_starts = np.flatnonzero(word_indices[1:] == word_indices[:-1])
    is_incompatible = np.zeros(len(offsets) - 1, bool)
    is_incompatible[
        word_indices[
            pair_starts[~vocabulary.compatible(ids[pair_starts], ids[pair_starts + 1])]
        ]
    ] = True
    return is_incompatible


def decode_ids(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    """Decode each list of token ids into text."""
    ids = id_lists.flatten().fill_null(NO_TOKEN).to_numpy()
    token_bytes = vocabulary.spellings.take(
        pa.array(ids, mask=(ids < 0) | (ids >= vocabulary.size))
    )
    offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
    if token_bytes.null_count:
        offsets = lengths_to_offsets(
            token_bytes.is_valid().to_numpy(zero_copy_only=False)
        )[offsets]
    joined = pc.binary_join(
        to_list_array(token_bytes.drop_null(), offsets), vocabulary.separator
    )
    try:
        return joined.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )
