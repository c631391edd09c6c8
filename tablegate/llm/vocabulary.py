"""An array-backed byte-pair encoding (BPE) vocabulary: merge rules, a token trie and token compatibility checks."""

from __future__ import annotations

import heapq
import json
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from tablegate.llm.ragged import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    sum_lists,
)
from tablegate.llm.words import WordSplitter

NO_TOKEN = -1
NO_MERGE = 2**30
ROOT = 0
# Vectorized merging applies one merge per word per step, so words longer than this would stall the batch.
MAX_VECTORIZED_BYTES = 256


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    """Load and compile a byte-level BPE file from the tokenizers library. The file is read only on the driver."""
    return Vocabulary(json.loads(Path(path).read_text(encoding="utf-8")))


class Vocabulary:
    """Lookup tables for one tokenizer. They total a few megabytes and are sent to every task.

    A *symbol* is a single-byte token. Tokenized words are stored in an array with one element per symbol, holding
    each token at the position of its first symbol and ``NO_TOKEN`` elsewhere.
    """

    def __init__(self, spec: dict) -> None:
        model = spec["model"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("Only plain byte-pair models are supported.")
        token_to_id = model["vocab"] | {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.size = max(token_to_id.values()) + 1
        self.splitter = WordSplitter(spec)
        self.special_ids = np.array(
            [token["id"] for token in spec["added_tokens"]], np.int32
        )
        self.spellings, self.separator = _build_decode_table(
            token_to_id, spec["decoder"]
        )
        self._inner, self._final = (
            np.array(
                [token_to_id[char + suffix] for char in _bytes_to_unicode()], np.int32
            )
            for suffix in ("", model.get("end_of_word_suffix") or "")
        )
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merges = np.array(
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in pairs
            ],
            np.int32,
        )
        self._index_merges(*merges.reshape(-1, 3).T)
        self._build_trie()

    def symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Convert words to a flat symbol array and per-word offsets. The words must be non-empty."""
        data, offsets = flatten_bytes(words)
        symbols = self._inner[data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final[data[last_indices]]
        return symbols, offsets

    def ends_word(self, symbols: np.ndarray) -> np.ndarray:
        """Return a mask of the symbols that occur only at the end of a word."""
        return ~np.isin(symbols, self._inner)

    def descend(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the child trie node for each (node, symbol) pair, or ``ROOT`` if there is no such edge."""
        return self._edges.get_indexer(self._pair(nodes, symbols)) + 1

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether encoding the concatenated bytes of each token pair yields the same two tokens.

        A token sequence is the encoding of its bytes if and only if all adjacent pairs are compatible. The check undoes
        the merges at the token boundary, latest first, looking for a cross-boundary merge that would apply earlier.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices, rank_limit = np.arange(len(left)), NO_MERGE
        while len(pair_indices):
            crosses_boundary = self._merge_ranks(left, right) < rank_limit
            is_compatible[pair_indices[crosses_boundary]] = False
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            undo_left = left_rank > right_rank
            # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie with the right token's.
            rank_limit = np.maximum(left_rank, right_rank + 1)
            active = np.flatnonzero(~crosses_boundary & (rank_limit > 0))
            pair_indices, left, right, rank_limit, undo_left = (
                array[active]
                for array in (pair_indices, left, right, rank_limit, undo_left)
            )
            left, right = np.where(undo_left, self._right[left], left), np.where(
                undo_left, right, self._left[right]
            )
        return is_compatible

    def merge(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize words with exact BPE by repeatedly applying the lowest-rank merge, leftmost first."""
        tokens = np.full(len(symbols), NO_TOKEN, np.int32)
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_long = lengths > MAX_VECTORIZED_BYTES
        for start, stop in zip(starts[is_long], offsets[1:][is_long]):
            tokens[start:stop] = self._merge_by_heap(symbols[start:stop])
        lengths = lengths[~is_long]
        positions = concat_ranges(starts[~is_long], lengths)
        ids = symbols[positions]
        # Pack rank and position into one integer, so a word's minimum priority value identifies its next merge.
        priorities = self._merge_ranks(ids, np.roll(ids, -1)) << 32 | positions
        last_indices = np.cumsum(lengths) - 1
        priorities[last_indices] = NO_MERGE << 32 | positions[last_indices]
        while len(lengths):
            word_offsets = lengths_to_offsets(lengths)
            min_priorities = np.minimum.reduceat(priorities, word_offsets[:-1])
            has_merge = min_priorities >> 32 < NO_MERGE
            keep_mask = np.repeat(has_merge, lengths)
            finished = np.flatnonzero(~keep_mask)
            tokens[priorities[finished] & 0xFFFFFFFF] = ids[finished]
            merge_indices = np.flatnonzero(
                priorities == np.repeat(min_priorities, lengths)
            )[has_merge]
            ids[merge_indices] = self._merged[min_priorities[has_merge] >> 32]
            prev_indices = (
                merge_indices[merge_indices > word_offsets[:-1][has_merge]] - 1
            )
            non_final_indices = merge_indices[
                merge_indices + 2 < word_offsets[1:][has_merge]
            ]
            priorities[merge_indices] = (
                NO_MERGE << 32 | priorities[merge_indices] & 0xFFFFFFFF
            )
            for left, right in (
                (prev_indices, prev_indices + 1),
                (non_final_indices, non_final_indices + 2),
            ):
                priorities[left] = (
                    self._merge_ranks(ids[left], ids[right]) << 32
                    | priorities[left] & 0xFFFFFFFF
                )
            keep_mask[merge_indices + 1] = False
            ids = ids[keep_mask]
            priorities = priorities[keep_mask]
            lengths = lengths[has_merge] - 1
        return tokens

    def _merge_by_heap(self, symbols: np.ndarray) -> list[int]:
        tokens, n_symbols = symbols.tolist(), len(symbols)
        prev_pos = list(range(-1, n_symbols))
        next_pos = list(range(1, n_symbols + 1))

        def get_merge_rank(pos: int) -> int:
            if pos < 0 or tokens[pos] == NO_TOKEN or next_pos[pos] == n_symbols:
                return NO_MERGE
            pair_key = tokens[pos] * self.size + tokens[next_pos[pos]]
            return (
                self._merges.get_loc(pair_key) if pair_key in self._merges else NO_MERGE
            )

        ranks = self._merge_ranks(symbols[:-1], symbols[1:])
        heap = np.sort(
            (ranks * n_symbols + np.arange(n_symbols - 1))[ranks < NO_MERGE]
        ).tolist()
        while heap:
            rank, pos = divmod(heapq.heappop(heap), n_symbols)
            if get_merge_rank(pos) != rank:
                continue
            right_pos = next_pos[pos]
            tokens[pos], tokens[right_pos] = int(self._merged[rank]), NO_TOKEN
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for affected_pos in (prev_pos[pos], pos):
                if (rank := get_merge_rank(affected_pos)) < NO_MERGE:
                    heapq.heappush(heap, rank * n_symbols + affected_pos)
        return tokens

    def _pair(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first * np.int64(self.size) + second

    def _merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._merges.get_indexer(self._pair(left, right))
        return np.where(ranks < 0, NO_MERGE, ranks)

    def _index_merges(
        self, left: np.ndarray, right: np.ndarray, merged: np.ndarray
    ) -> None:
        self._merges, self._merged = pd.Index(self._pair(left, right)), merged.copy()
        self._rank, self._left, self._right = np.full((3, self.size), -1, np.int32)
        ranks = np.arange(len(merged))
        self._rank[merged], self._left[merged], self._right[merged] = ranks, left, right
        if (
            (self._rank[merged] != ranks)
            | (np.maximum(self._rank[left], self._rank[right]) >= ranks)
        ).any():
            raise ValueError(
                "Each token must come from one merge, which ranks after the merges of its two parts."
            )

    def _build_trie(self) -> None:
        """Index tokens by their symbol sequences, excluding any that merging can never produce."""
        token_symbols = {
            symbol: [symbol]
            for symbol in (*self._inner.tolist(), *self._final.tolist())
        }
        for token in self._merged.tolist():
            token_symbols[token] = (
                token_symbols[self._left[token]] + token_symbols[self._right[token]]
            )
        offsets = lengths_to_offsets(
            [len(symbols) for symbols in token_symbols.values()]
        )
        flat_symbols = np.array(
            [symbol for symbols in token_symbols.values() for symbol in symbols],
            np.int32,
        )
        reachable = np.array(list(token_symbols))[
            sum_lists(self.merge(flat_symbols, offsets) != NO_TOKEN, offsets) == 1
        ]
        edges: dict[int, int] = {}
        nodes = []
        for token in reachable.tolist():
            node = ROOT
            for symbol in token_symbols[token]:
                node = edges.setdefault(node * self.size + symbol, len(edges) + 1)
            nodes.append(node)
        self._edges = pd.Index(np.array(list(edges), np.int64))
        self.token_at = np.full(len(edges) + 1, NO_TOKEN, np.int32)
        self.token_at[nodes] = reachable
        self.has_children = (
            np.bincount(self._edges // self.size, minlength=len(edges) + 1) > 0
        )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if printable, otherwise a code point from U+0100 onward."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    unused_code_points = iter(range(256, 512))
    return [
        chr(byte if byte in printable else next(unused_code_points))
        for byte in range(256)
    ]


def _build_decode_table(
    token_to_id: dict[str, int], decoder: dict | None
) -> tuple[pa.Array, bytes]:
    """Return the decoded bytes for each token ID and the separator to insert between tokens."""
    if decoder is None:
        id_to_bytes, separator = {
            token_id: token.encode() for token, token_id in token_to_id.items()
        }, b" "
    elif decoder["type"] == "ByteLevel":
        char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
        id_to_bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token, token_id in token_to_id.items()
        }
        separator = b""
    else:
        raise ValueError(f"This decoder is not supported: {decoder}")
    return (
        pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
            pa.binary(),
        ),
        separator,
    )
