"""Content-defined anchors: text positions selected by the bytes that follow, so equal substrings get equal anchors.

They form a string synchronizing set (Kempa and Kociumaka, 2019). Sorting the suffixes that start at anchors, about
one in a hundred, is enough to find every duplicate window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tablegate.llm.ragged import flatten_bytes, to_list_array, slice_text_batches

GRAM_BYTES = 16
# Chunk size for hashing, small enough to fit in the CPU cache.
STRETCH_BYTES = 2**17
SEGMENT_BYTES = 4096
# Number of consecutive phrases guaranteed to cover a window.
PHRASES_PER_WINDOW = 9


@dataclass(frozen=True)
class Anchors:
    """Anchor selection for windows of ``window`` bytes.

    A position is an anchor if, of the 16-byte n-grams starting in the next ``reach`` bytes, the leftmost with the
    minimum hash is the first or the last. This depends only on its *core*, the ``core`` bytes starting there. Every
    window contains the core of an anchor that starts in its first ``reach`` bytes, and is *assigned* to the first such
    anchor. An anchor's *phrase* extends to the end of the next anchor's core, so suffixes sort in the same order as
    their phrase sequences. If the next anchor is very close, as in periodic text, the phrase is a full window.
    """

    window: int

    def __post_init__(self) -> None:
        if self.window < GRAM_BYTES + 2:
            raise ValueError(f"A window must have at least {GRAM_BYTES + 2} bytes.")

    @property
    def reach(self) -> int:
        """Maximum distance in bytes from the start of a window to its anchor."""
        return (self.window - GRAM_BYTES) // 2

    @property
    def core(self) -> int:
        """Number of bytes that determine whether a position is an anchor."""
        return self.reach + GRAM_BYTES

    def find(self, df: DataFrame) -> DataFrame:
        """Replace the binary ``text`` column with its anchor ``positions``, their hashed ``cores``, and its ``loops``.

        A loop is a periodic span that could be removed without changing which windows occur or are duplicated, such
        as the middle of a thousand repeats of one line. The span is itself a duplicate, and its anchors have null cores.
        """
        anchor_ddl = "positions array<int>, cores array<bigint>, loops array<struct<start: int, stop: int>>"
        return df.mapInArrow(
            self._find, f"{df.drop('text').schema.toDDL()}, {anchor_ddl}"
        )

    def contexts(self, df: DataFrame) -> DataFrame:
        """Return one row per chosen anchor, given ``text_no``, ``text``, all ``positions`` and sorted ``chosen`` indices.

        ``before`` and ``after`` cover all windows assigned to the anchor, and ``after`` starts with its phrase.
        """
        schema = "text_no bigint, index bigint, position int, n_phrase int, before binary, after binary"
        return df.mapInArrow(self._contexts, schema)

    def _find(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            data, text_offsets = flatten_bytes(batch["text"])
            chunk_positions = [np.empty(0, np.int64)]
            for start in range(0, len(data) - self.core + 1, STRETCH_BYTES):
                chunk_positions.append(
                    start
                    + self._in_stretch(
                        data[start : start + STRETCH_BYTES + self.core - 1]
                    )
                )
            batch_positions = np.concatenate(chunk_positions)
            rows = np.searchsorted(text_offsets, batch_positions, "right") - 1
            is_valid = (batch_positions + self.core <= text_offsets[rows + 1]) & (
                np.diff(text_offsets)[rows] >= self.window
            )
            batch_positions = batch_positions[is_valid]
            rows = rows[is_valid]
            positions = (batch_positions - text_offsets[rows]).astype(np.int32)
            offsets = np.searchsorted(batch_positions, text_offsets)
            core_hashes = _hash_substrings(data, batch_positions, self.core)
            in_loop = np.zeros(len(batch_positions), bool)
            has_full_context = (positions >= self.window) & (
                batch_positions + self.window <= text_offsets[rows + 1]
            )
            candidates = np.flatnonzero(
                has_full_context & pd.Index(core_hashes + rows).duplicated(keep=False)
            )
            context_hashes = (
                _hash_substrings(
                    data, batch_positions[candidates] - self.window, 2 * self.window
                )
                + rows[candidates]
            )
            loops = [[] for _ in range(len(batch))]
            for first, last in _find_periodic_ranges(candidates, context_hashes):
                in_loop[first:last] = True
                loops[rows[first]].append(
                    (positions[first] - self.window, positions[last] + self.window)
                )
            yield (
                batch.drop_columns("text")
                .append_column("positions", to_list_array(positions, offsets))
                .append_column(
                    "cores", to_list_array(pa.array(core_hashes, mask=in_loop), offsets)
                )
                .append_column(
                    "loops",
                    pa.array(
                        loops,
                        pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})),
                    ),
                )
            )

    def _in_stretch(self, data: np.ndarray) -> np.ndarray:
        half_hashes = np.ndarray(len(data) - 7, "<u8", data, strides=1) * np.uint64(
            0x9E3779B97F4A7C15
        )
        mixed = (half_hashes[:-8] ^ half_hashes[:-8] >> np.uint64(29)) + half_hashes[8:]
        hashes = rolling_min = (
            mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)
        ).astype(np.uint32)
        width = 1
        while step := min(width, self.reach - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        return np.flatnonzero(
            (hashes[: -self.reach] == rolling_min[:-1])
            | (hashes[self.reach :] < rolling_min[:-1])
        )

    def _contexts(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            data, text_offsets = flatten_bytes(batch["text"])
            anchor_rows = batch["positions"].value_parent_indices().to_numpy()
            all_positions = (
                batch["positions"].flatten().to_numpy() + text_offsets[anchor_rows]
            )
            rows = batch["chosen"].value_parent_indices().to_numpy()
            chosen = batch["chosen"].flatten().to_numpy() + np.searchsorted(
                anchor_rows, rows
            )
            positions = all_positions[chosen]
            starts = np.maximum.reduce(
                [
                    np.append(-1, all_positions)[chosen] + 1,
                    positions - self.reach,
                    text_offsets[rows],
                ]
            )
            stops = np.minimum(positions + self.window, text_offsets[rows + 1])
            next_positions = np.append(all_positions, len(data))[chosen + 1]
            is_next_close = (
                next_positions - positions
            ) * PHRASES_PER_WINDOW <= self.window - self.core
            phrase_ends = np.where(
                is_next_close, stops, np.minimum(next_positions + self.core, stops)
            )
            anchor_batch = pa.record_batch(
                {
                    "text_no": batch["text_no"].take(rows),
                    "index": np.arange(len(positions)) - np.searchsorted(rows, rows),
                    "position": (positions - text_offsets[rows]).astype(np.int32),
                    "n_phrase": (phrase_ends - positions).astype(np.int32),
                }
            )
            text = data.tobytes()
            for first in range(0, len(positions), SEGMENT_BYTES):
                chunk = slice(first, first + SEGMENT_BYTES)
                before = _extract_substrings(text, starts[chunk], positions[chunk])
                after = _extract_substrings(text, positions[chunk], stops[chunk])
                yield anchor_batch[chunk].append_column("before", before).append_column(
                    "after", after
                )


def _hash_substrings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    view = memoryview(data)
    hashes = [
        xxhash.xxh3_64_intdigest(view[start : start + length])
        for start in starts.tolist()
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def _find_periodic_ranges(
    anchor_indices: np.ndarray, context_hashes: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield anchor ranges whose endpoints share a context hash and whose contexts have all occurred twice before."""
    seen_twice = (
        pd.Series(context_hashes).groupby(context_hashes).cumcount().to_numpy() >= 2
    )
    anchor_indices = anchor_indices[seen_twice]
    context_hashes = context_hashes[seen_twice]
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(anchor_indices, prepend=-2) > 1), len(anchor_indices)]
    ):
        length = np.flatnonzero(context_hashes[start:stop] == context_hashes[start])[-1]
        if length:
            yield anchor_indices[start], anchor_indices[start + length]


def _extract_substrings(text: bytes, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    return pa.array(
        [text[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())],
        pa.binary(),
    )
