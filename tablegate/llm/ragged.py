"""Utilities for ragged arrays: variable-length lists stored as a flat NumPy array plus start offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate amount of text a task processes at once. Bounds memory usage regardless of Spark's batch size.
SLICE_BYTES = 4 * 2**20


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices with at most ``size`` bytes of ``text``, excluding each slice's first row."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        slice_starts = np.flatnonzero(np.diff(end_offsets // size, prepend=-1))
        for start, stop in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, stop - start)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and value offsets of an Arrow string or binary array."""
    _, offsets, data = (binary := strings.cast(pa.large_binary())).buffers()
    if not len(binary):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each value holds the raw bytes of one list."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list."""
    return np.diff(lengths_to_offsets(values)[offsets])


def chunks(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each list into chunks of at most ``size`` elements.

    Returns the offsets of the chunks into the values, and the offsets of the lists into the chunks.
    """
    counts = -(-np.diff(offsets) // size)
    starts = np.repeat(offsets[:-1], counts) + size * concat_ranges(
        np.zeros_like(counts), counts
    )
    return np.append(starts, offsets[-1]), lengths_to_offsets(counts)
