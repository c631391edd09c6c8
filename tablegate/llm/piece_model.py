"""Load a SentencePiece BPE model, derive its safe split points, and tokenize chunks of text.

The model treats the whitespace marker and a space as equivalent, so both are stored as a space here.
"""

from __future__ import annotations

import heapq
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

import numpy as np
import pyarrow as pa

SPACE_MARKER = "▁"

# Field numbers and enum values from the model file's protobuf schema.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_MARKS_WORD_ENDS = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZES_SPACES = 4
_MARKS_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE = 2


@dataclass(frozen=True)
class PieceModel:
    """The parts of a SentencePiece model needed for encoding and decoding.

    Attributes:
        pieces: maps each normal piece to its merge cost (lowest merges first) and its id.
        byte_ids: the fallback id of each byte, used for out-of-vocabulary characters.
        crossable: per byte pair, whether a piece or a character can span both bytes.
        dummy_prefix: whether a whitespace marker is prepended to each text.
        surfaces: the bytes that each id decodes to.
        is_control: per id, whether it is a control symbol, which decodes to an empty string.
        is_marked: per id, whether it is a piece that starts with the whitespace marker.
    """

    pieces: dict[str, tuple[float, int]]
    byte_ids: dict[int, int]
    crossable: np.ndarray
    dummy_prefix: bool
    surfaces: pa.Array
    is_control: np.ndarray
    is_marked: np.ndarray

    def segment(self, chunk: str) -> list[int]:
        """Tokenize a chunk by merging the best-scoring adjacent pair (leftmost on ties) until no merges remain."""
        symbols, heap = [*chunk, ""], []
        prev_idx = list(range(-1, len(chunk)))

        def push_candidate(left: int, right: int) -> None:
            if (
                left >= 0
                and symbols[right]
                and (merged := symbols[left] + symbols[right]) in self.pieces
            ):
                heapq.heappush(heap, (self.pieces[merged][0], left, right, merged))

        for position in range(1, len(chunk)):
            push_candidate(position - 1, position)
        while heap:
            _, left, right, merged = heapq.heappop(heap)
            if (
                symbols[left]
                and symbols[right]
                and symbols[left] + symbols[right] == merged
            ):
                next_idx = left + len(merged)
                symbols[left], symbols[right], prev_idx[next_idx] = merged, "", left
                push_candidate(prev_idx[left], left)
                push_candidate(left, next_idx)
        ids = []
        for symbol in filter(None, symbols):
            ids += (
                [self.pieces[symbol][1]]
                if symbol in self.pieces
                else map(self.byte_ids.get, symbol.encode())
            )
        return ids


def load_piece_model(path: str) -> PieceModel:
    """Load a BPE model with byte fallback and no text normalization. Raise ``ValueError`` for unsupported models."""
    fields = list(_fields(Path(path).read_bytes()))
    trainer, normalizer, denormalizer = (
        dict(
            _fields(
                b"".join(
                    value
                    for field_number, value in fields
                    if field_number == spec_field
                )
            )
        )
        for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    entries = [
        dict(_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    kinds = np.array([entry.get(_KIND, _NORMAL) for entry in entries])
    compatibility_checks = {
        "is not BPE with byte fallback": trainer.get(_ALGORITHM) != _BPE
        or not trainer.get(_BYTE_FALLBACK),
        "does not mark the starts of words": trainer.get(_MARKS_WORD_ENDS)
        or not normalizer.get(_MARKS_SPACES, True),
        "rewrites characters": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "squeezes spaces": normalizer.get(_SQUEEZES_SPACES, True),
        "has user-defined or unused pieces": not np.isin(
            kinds, (_NORMAL, _UNKNOWN, _CONTROL, _BYTE)
        ).all(),
    }
    if reasons := [reason for reason, failed in compatibility_checks.items() if failed]:
        raise ValueError(f"The model {path} {' and '.join(reasons)}.")

    pieces, byte_ids, surfaces = {}, {}, []
    crossable = np.zeros((256, 256), bool)
    crossable[:, 0x80:0xC0] = True
    for piece_id, (entry, kind) in enumerate(zip(entries, kinds)):
        surface = entry[_TEXT].replace(SPACE_MARKER.encode(), b" ")
        if kind == _NORMAL:
            pieces[surface.decode()] = (
                -struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0],
                piece_id,
            )
            crossable[list(surface[:-1]), list(surface[1:])] = True
        elif kind == _BYTE:
            surface = bytes([int(surface.strip(b"<>"), 16)])
            byte_ids[surface[0]] = piece_id
        else:
            surface = (
                trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
                if kind == _UNKNOWN
                else b""
            )
        surfaces.append(surface)
    is_marked = (kinds == _NORMAL) & [surface.startswith(b" ") for surface in surfaces]
    dummy_prefix = bool(normalizer.get(_DUMMY_PREFIX, True))
    return PieceModel(
        pieces,
        byte_ids,
        crossable,
        dummy_prefix,
        pa.array(surfaces, pa.large_binary()),
        kinds == _CONTROL,
        is_marked,
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte - 0x80 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
