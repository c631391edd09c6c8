"""Semi-join reduction: pre-filter a large DataFrame by the keys of a smaller one before shuffling.

The keys are stored in a blocked Bloom filter that is itself a DataFrame: each key sets a few bits in one 64-bit word,
and only non-zero words are stored as rows. The filter therefore scales with the number of keys but never exceeds
``BLOOM_FILTER_WORDS`` rows, so it is safe to broadcast. More keys only send more false positives to the exact join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.operators.frames import (
    aggregate,
    define,
    with_key_hash,
    skew_join,
    no_broadcast,
)

# With four bits set per key, the false positive rate is 0.1% at two million keys and 2% at seven million.
BLOOM_FILTER_WORDS = 2**20
_BLOOM_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))" for offset in (0, 6, 12, 18)
)


def apply_bloom_filter(
    probe_side: DataFrame,
    build_side: DataFrame,
    keys: Sequence[str],
    n_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Filter ``probe_side`` to the keys in ``build_side`` without shuffling it. May include false positives."""

    def with_bloom_bits(frame: DataFrame) -> DataFrame:
        return define(
            with_key_hash(frame, keys),
            _word=f"pmod(shiftright(_hash, 24), {n_words})",
            _bits=_BLOOM_MASK,
        )

    bloom_filter = aggregate(
        with_bloom_bits(build_side.select(*keys)), ["_word"], _set="bit_or(_bits)"
    )
    probed = with_bloom_bits(probe_side).join(F.broadcast(bloom_filter), "_word")
    return probed.where("(_set & _bits) = _bits").drop(
        "_hash", "_word", "_bits", "_set"
    )


def bloom_anti_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    n_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Anti-join ``left`` against a much larger ``right``. Shuffle size scales with ``left``, which is read twice."""
    return skew_join(
        left,
        no_broadcast(apply_bloom_filter(right.select(*keys), left, keys, n_words)),
        keys,
        "left_anti",
    )
