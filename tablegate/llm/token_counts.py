"""Count tokens with a deterministic transducer, without materializing them.

After any prefix of a word, several tokens may be partially matched. Each such *candidate* consists of a trie node, the
previous token, and its token count relative to that of the prefix. A state is the set of candidates. At every symbol,
exactly one candidate completes a token compatible with its previous token, which determines the count of the extended
prefix. The transition emits the count delta, which is negative when a long token replaces several short ones.

Words are split into chunks that are processed together with vectorized operations. Each chunk yields a map from entry
state to exit state and count. A parallel prefix scan composes the maps, so a million-byte word takes only a few more
steps than a twenty-byte word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tablegate.llm.documents import select_clean_texts
from tablegate.llm.ragged import (
    to_binary_array,
    chunks,
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    sum_lists,
    slice_text_batches,
)
from tablegate.llm.vocabulary import NO_TOKEN, ROOT, Vocabulary, load_vocabulary

START_STATE = 0
# Odd, so that chunks of a run such as "aaaa..." start at every offset within its tokens, whose lengths are powers of 2.
CHUNK_SYMBOLS = 15
# A task resets its transducer once it exceeds this many states, which limits memory use to about 100 MB.
MAX_STATES = 500_000
TABLE_BITS = 21


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, using the tokenizer file at ``tokenizer_path``.

    Counts match the tokenizers library without added special tokens. Null and empty texts count as 0, and a special
    token that appears in the text counts as 1. Requires no shuffle.
    """
    vocabulary = load_vocabulary(tokenizer_path)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = Transducer(vocabulary)
        for batch in slice_text_batches(batches):
            if transducer.n_states > MAX_STATES:
                transducer = Transducer(vocabulary)
            words = vocabulary.splitter.split(batch["text"])
            tokens_per_word = np.append(
                transducer.count(words.distinct), np.ones_like(vocabulary.special_ids)
            )
            n_bytes = np.diff(flatten_bytes(batch["text"])[1])
            n_tokens = sum_lists(tokens_per_word[words.index], words.offsets)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    return select_clean_texts(docs).mapInArrow(
        count_partition, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


class Transducer:
    """A finite-state transducer that counts tokens for a vocabulary.

    There are far too many states to enumerate, so transitions are compiled lazily on first use.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._states = [np.array([ROOT, NO_TOKEN, 0], np.int32).tobytes()]
        self._numbers = {self._states[START_STATE]: START_STATE}
        # Direct-mapped transition cache. An entry evicted by a hash collision is recompiled on its next use.
        self._keys = np.full(2**TABLE_BITS, -1, np.int64)
        self._targets, self._emitted = np.zeros((2, 2**TABLE_BITS), np.int32)

    @property
    def n_states(self) -> int:
        """The number of states compiled so far."""
        return len(self._states)

    def count(self, words: pa.Array) -> np.ndarray:
        """Return the number of tokens in each word."""
        symbols, offsets = self._vocabulary.symbols(words)
        chunk_offsets, first_chunks = chunks(offsets, CHUNK_SYMBOLS)
        counts, successors = self._chunk_maps(symbols, chunk_offsets, first_chunks)
        # Pointer jumping: each pass composes every map with its successor, doubling the number of chunks it spans.
        while len(active := np.flatnonzero(successors >= 0)):
            counts[active] += counts[successors[active]]
            successors[active] = successors[successors[active]]
        return counts[first_chunks[:-1]]

    def _chunk_maps(
        self, symbols: np.ndarray, chunk_offsets: np.ndarray, first_chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each map entry's count and its successor, the next chunk's entry for its exit state.

        The result begins with one start-state entry per chunk. Each chunk then gets an entry for every state in which
        its predecessor can end. This converges quickly because a state depends only on the last few tokens.
        """
        n_chunks = len(chunk_offsets) - 1
        ends_word = np.zeros(n_chunks, bool)
        ends_word[first_chunks[1:] - 1] = True
        entry_keys = counts = successor_keys = np.empty(0, np.int64)
        pending_keys = np.arange(n_chunks)
        while len(pending_keys):
            states, chunk_ids = np.divmod(pending_keys, n_chunks)
            exit_states, deltas = self._read(
                symbols, chunk_offsets[chunk_ids], chunk_offsets[chunk_ids + 1], states
            )
            next_keys = np.where(
                ends_word[chunk_ids], -1, exit_states * n_chunks + chunk_ids + 1
            )
            entry_keys = np.append(entry_keys, pending_keys)
            counts = np.append(counts, deltas)
            successor_keys = np.append(successor_keys, next_keys)
            pending_keys = np.setdiff1d(
                pd.unique(next_keys[next_keys >= 0]), entry_keys, assume_unique=True
            )
        return counts, pd.Index(entry_keys).get_indexer(successor_keys)

    def _read(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process all chunks in lockstep from the given states and return their exit states and emitted counts."""
        states, counts = states.copy(), np.zeros(len(states), np.int64)
        for step in range(CHUNK_SYMBOLS):
            active = np.flatnonzero(starts + step < stops)
            states[active], deltas = self._take(
                states[active] * self._vocabulary.size + symbols[starts[active] + step]
            )
            counts[active] += deltas
        return states, counts

    def _take(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up the target state and count delta for each (state, symbol) key, compiling on a cache miss."""
        slots = _hash_to_slots(keys)
        targets = self._targets[slots]
        deltas = self._emitted[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        if len(misses):
            codes, new_keys = pd.factorize(keys[misses])
            new_targets, new_deltas = self._compile(
                *np.divmod(new_keys, self._vocabulary.size)
            )
            targets[misses], deltas[misses] = new_targets[codes], new_deltas[codes]
            slots, first_indices = np.unique(
                _hash_to_slots(new_keys), return_index=True
            )
            self._keys[slots] = new_keys[first_indices]
            self._targets[slots], self._emitted[slots] = (
                new_targets[first_indices],
                new_deltas[first_indices],
            )
        return targets, deltas

    def _compile(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one step of the subset construction for each (state, symbol) pair."""
        vocabulary = self._vocabulary
        data, offsets = flatten_bytes(
            pa.array(
                [self._states[state] for state in states.tolist()], pa.large_binary()
            )
        )
        nodes, prev_tokens, relative_counts = data.view(np.int32).reshape(-1, 3).T
        transition_ids = parent_indices(offsets // len(self._states[START_STATE]))
        nodes = vocabulary.descend(nodes, symbols[transition_ids])
        tokens = vocabulary.token_at[nodes]
        is_accepted = tokens != NO_TOKEN
        to_check = np.flatnonzero(is_accepted & (prev_tokens != NO_TOKEN))
        is_accepted[to_check] = vocabulary.compatible(
            prev_tokens[to_check], tokens[to_check]
        )
        deltas = relative_counts[is_accepted] + 1

        is_non_final = ~vocabulary.ends_word(symbols)
        can_extend = (
            (nodes != ROOT)
            & vocabulary.has_children[nodes]
            & is_non_final[transition_ids]
        )
        retained_candidates = np.column_stack(
            [nodes, prev_tokens, relative_counts - deltas[transition_ids]]
        )[can_extend].astype(np.int32)
        new_candidates = np.zeros((is_non_final.sum(), 3), np.int32)
        new_candidates[:, 1] = tokens[is_accepted][is_non_final]
        n_retained = np.bincount(transition_ids[can_extend], minlength=len(states))[
            is_non_final
        ]
        candidates = np.insert(
            retained_candidates, np.cumsum(n_retained), new_candidates, axis=0
        )
        targets = np.full(len(states), START_STATE)
        serialized_states = to_binary_array(
            candidates.ravel(), 3 * lengths_to_offsets(n_retained + 1)
        )
        targets[is_non_final] = [
            self._number(state)
            for state in serialized_states.to_numpy(zero_copy_only=False)
        ]
        return targets, deltas

    def _number(self, state: bytes) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    """Map keys to cache slots with Fibonacci (golden ratio multiplicative) hashing."""
    return (
        keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        >> np.uint64(64 - TABLE_BITS)
    ).view(np.int64)
