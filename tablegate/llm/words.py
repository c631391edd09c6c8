"""Tokenizer steps that run before BPE merging: special token handling, normalisation and pre-tokenization."""

from __future__ import annotations

import json
import re
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from tablegate.llm.ragged import to_binary_array, flatten_bytes, lengths_to_offsets

# Character classes used by the split patterns, and the regex for each class except OTHER.
LETTER, NUMBER, SPACE, OTHER = range(4)
CLASS_PATTERNS = (r"\p{L}", r"\p{N}", r"\s")
# Contraction suffixes. Each forms a separate word together with its leading apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Split pattern and normaliser config for tokenizers that drop whitespace and use end-of-word markers instead.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LOWER_CASE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


class WordBatch(NamedTuple):
    """Dictionary-encoded words for a batch of texts."""

    distinct: pa.Array
    index: np.ndarray
    """Index into ``distinct`` for each word, in order. Special token indices start at ``len(distinct)``."""
    offsets: np.ndarray
    """Start offset of each text's words in ``index``."""


class WordSplitter:
    """Vectorised pre-tokenizer that splits batches of text by character class, following a tokenizer config.

    Characters are classified by the tokenizers library, so both implementations use the same Unicode version.
    """

    def __init__(self, spec: dict) -> None:
        self._keeps_spaces = _keeps_spaces(spec["pre_tokenizer"] or {})
        minimal_spec = {
            **spec,
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._normalizer = Tokenizer.from_str(json.dumps(minimal_spec)).normalizer
        self._only_lowers = (
            not self._keeps_spaces
            and (spec["normalizer"] or {}).get("normalizers") == LOWER_CASE_STEPS
        )
        self._specials = [token["content"] for token in spec["added_tokens"]]
        unsupported_flags = [
            "single_word",
            "lstrip",
            "rstrip",
            *["normalized"] * bool(self._normalizer),
        ]
        if any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        ):
            raise ValueError("Only added tokens that match literally are supported.")
        self._class_tests = [
            Split(Regex(pattern), "removed") for pattern in CLASS_PATTERNS
        ]
        self._byte_classes = bytes(self._class_of(chr(byte)) for byte in range(256))

    def split(self, texts: pa.Array) -> WordBatch:
        """Split texts into words and special tokens. The texts must not be null."""
        segments, special_indices, first_segments = self._cut_at_specials(texts)
        data, byte_offsets = flatten_bytes(self._normalize(segments))
        classes = self._classes(data)
        starts = np.flatnonzero(self._word_starts(data, classes, byte_offsets))
        words = to_binary_array(data, starts)
        starts = starts[:-1]
        if not self._keeps_spaces:
            non_space_mask = classes[starts] != SPACE
            words = words.filter(non_space_mask)
            starts = starts[non_space_mask]
        encoded = words.dictionary_encode()
        segment_offsets = np.searchsorted(starts, byte_offsets)
        has_special = special_indices >= 0
        index = encoded.indices.to_numpy()
        if has_special.any():
            index = np.insert(
                index,
                segment_offsets[1:][has_special],
                len(encoded.dictionary) + special_indices[has_special],
            )
        return WordBatch(
            encoded.dictionary,
            index,
            (segment_offsets + lengths_to_offsets(has_special))[first_segments],
        )

    def _cut_at_specials(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split texts on special tokens.

        Return the segments, the index of the token after each (-1 if none), and the index of each text's first segment.
        """
        pattern = "|".join(
            map(re.escape, sorted(self._specials, key=len, reverse=True))
        )
        if not pattern or not pc.any(pc.match_substring_regex(texts, pattern)).as_py():
            return texts, np.full(len(texts), -1), np.arange(len(texts) + 1)
        split_texts = [re.split(f"({pattern})", text) for text in texts.to_pylist()]
        segments = pa.array(
            [segment for parts in split_texts for segment in parts[::2]], texts.type
        )
        special_indices = [
            index
            for parts in split_texts
            for index in (*map(self._specials.index, parts[1::2]), -1)
        ]
        return (
            segments,
            np.array(special_indices),
            lengths_to_offsets([len(parts) // 2 + 1 for parts in split_texts]),
        )

    def _normalize(self, texts: pa.Array) -> pa.Array:
        """Normalise texts with Arrow where lowercasing is enough, falling back to the tokenizers library otherwise."""
        if self._normalizer is None:
            return texts
        needs_fallback = np.full(len(texts), not self._only_lowers)
        data, byte_offsets = flatten_bytes(texts)
        positions, characters, char_indices = _find_non_ascii_characters(data)
        is_plain = np.array(
            [self._is_plain(character) for character in characters], bool
        )
        needs_fallback[
            np.searchsorted(byte_offsets, positions[~is_plain[char_indices]], "right")
            - 1
        ] = True
        normalized = [
            self._normalizer.normalize_str(text)
            for text in texts.filter(needs_fallback).to_pylist()
        ]
        return pc.replace_with_mask(
            pc.utf8_lower(texts),
            pa.array(needs_fallback),
            pa.array(normalized, texts.type),
        )

    def _is_plain(self, character: str) -> bool:
        is_combining = (
            unicodedata.category(character)[0] == "M"
            or "\u1100" <= character <= "\u11ff"
        )
        return (
            not is_combining
            and self._normalizer.normalize_str(character)
            == pc.utf8_lower(character).as_py()
        )

    def _class_of(self, character: str) -> int:
        matches = (
            class_id
            for class_id, test in enumerate(self._class_tests)
            if not test.pre_tokenize_str(character)
        )
        return next(matches, OTHER)

    def _classes(self, data: np.ndarray) -> np.ndarray:
        classes = np.frombuffer(bytearray(data).translate(self._byte_classes), np.uint8)
        positions, characters, char_indices = _find_non_ascii_characters(data)
        classes[positions] = np.array(
            [self._class_of(character) for character in characters], np.uint8
        )[char_indices]
        return classes

    def _word_starts(
        self, data: np.ndarray, classes: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask marking the first byte of each word and the end offset of the data."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[byte_offsets] = True
        is_start = is_boundary.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]
        if self._keeps_spaces:
            # Split off the last whitespace character before a word. If it is an ASCII space, attach it to the word.
            is_space = classes == SPACE
            last_spaces = np.flatnonzero(
                is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
            )
            is_start[last_spaces + 1] = data[last_spaces] != ord(" ")
            while (is_continuation := _is_continuation_byte(data[last_spaces])).any():
                last_spaces -= is_continuation
            is_start[last_spaces] = True
        else:
            is_start[:-1] |= (classes == NUMBER) & ~_is_continuation_byte(data)
        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return is_start


def _keeps_spaces(spec: dict) -> bool:
    """Return True for the byte-level pre-tokenizer and False for the one that drops whitespace. Reject any other."""
    match spec:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return True
        case {
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        } if (
            pattern == WORD_PATTERN
        ):
            return False
    raise ValueError(f"This pre-tokenizer is not supported: {spec}")


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _find_non_ascii_characters(
    data: np.ndarray,
) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Return the non-ASCII byte positions, the distinct characters they encode, and each byte's character index."""
    positions = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[positions]
    starts = np.append(
        np.flatnonzero(~_is_continuation_byte(non_ascii_bytes)), len(non_ascii_bytes)
    )
    encoded = to_binary_array(non_ascii_bytes, starts).dictionary_encode()
    characters = [character.decode() for character in encoded.dictionary.to_pylist()]
    return positions, characters, np.repeat(encoded.indices.to_numpy(), np.diff(starts))
