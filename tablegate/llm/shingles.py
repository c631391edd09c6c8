"""Convert texts to sets of word shingles, each represented by a 64-bit hash."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tablegate.llm.ragged import to_list_array, lengths_to_offsets, slice_text_batches


def compute_shingle_sets(
    df: DataFrame, width: int, limit_fn: Callable[[int], int] = int
) -> DataFrame:
    """Replace ``text`` with its shingle set's ``size``, 128-bit ``digest`` and sorted ``shingles``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words produces one
    shingle, and a text with no words produces none. ``limit_fn`` maps a set's size to the number of shingles to return.
    """

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = list(_hash_sets(batch["text"], width))
            prefixes = [hashes[: limit_fn(len(hashes))] for hashes in sets]
            shingles = to_list_array(
                np.concatenate(prefixes),
                lengths_to_offsets([len(hashes) for hashes in prefixes]),
            )
            yield (
                batch.drop_columns("text")
                .append_column(
                    "size", pa.array([len(hashes) for hashes in sets], pa.int64())
                )
                .append_column(
                    "digest",
                    pa.array(
                        [xxhash.xxh3_128_digest(hashes) for hashes in sets], pa.binary()
                    ),
                )
                .append_column("shingles", shingles)
            )

    schema = f"{df.drop('text').schema.toDDL()}, size bigint, digest binary, shingles array<bigint>"
    return df.fillna({"text": ""}).mapInArrow(shingle_batches, schema)


def _hash_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    word_hashes, offsets = _hash_words(texts)
    window_hashes = _hash_windows(word_hashes, width)
    for start, stop in pairwise(offsets.tolist()):
        if stop - start < width:
            yield _hash_windows(word_hashes[start:stop], max(1, stop - start))
        else:
            hashes = np.sort(window_hashes[start : stop - width + 1])
            yield hashes[np.append(True, hashes[1:] != hashes[:-1])]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary
    indices = encoded.indices.to_numpy()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    is_word = (pc.binary_length(vocabulary).to_numpy() > 0)[indices]
    return (
        hashes[indices[is_word]],
        lengths_to_offsets(is_word)[
            lengths_to_offsets(tokens.value_lengths().to_numpy())
        ],
    )


def _hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(max(0, len(word_hashes) - width + 1), np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)
