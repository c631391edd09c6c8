"""Top-k integer inner product search within score bands, using bounds to prune pairs before exact scoring.

Over a segment of m components, the inner product of two vectors differs from m times the product of their means by
at most m times the product of their standard deviations. Summing over segments gives lower and upper bounds on the
score. Shorter segments give tighter bounds at a higher cost, so pruning starts with the longest segments.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tablegate.llm.ragged import concat_ranges

# Each level splits the previous level's segments into this many parts, down to segments of two components.
BRANCHING_FACTOR = 4
# Anchor and row batch sizes for computing bounds. The first row batches are smaller to establish thresholds early.
STEP_ANCHORS = 64
STEP_ROWS = 1024
FIRST_STEP_ROWS = 32
# Bounds are widened by this fraction of the product of the two norms, which far exceeds any rounding error.
ROUNDING_TOLERANCE = 1e-9
# Approximate number of vector components copied per batch during exact scoring.
SCORING_BATCH_ELEMENTS = 2**16


@dataclass(frozen=True)
class SummarisedVectors:
    """Labelled integer vectors with per-segment means and standard deviations at each level, coarsest first.

    Both statistics are scaled by the square root of the segment length, so their inner products give the bounds.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    means: list[np.ndarray]
    deviations: list[np.ndarray]

    @classmethod
    def of(
        cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray
    ) -> SummarisedVectors:
        """Compute segment statistics for each row of ``vectors``, which must have at least one column."""
        dim, lengths = vectors.shape[1], [2]
        while lengths[0] * BRANCHING_FACTOR < dim:
            lengths.insert(0, lengths[0] * BRANCHING_FACTOR)
        margin = np.sqrt(ROUNDING_TOLERANCE) * np.linalg.norm(
            vectors, axis=1, keepdims=True
        )
        means, deviations = [], []
        for length in lengths:
            segments = np.pad(vectors, ((0, 0), (0, -dim % length))).reshape(
                len(vectors), -1, length
            )
            means.append(np.sqrt(length) * segments.mean(axis=2))
            deviations.append(
                np.hstack([np.sqrt(length) * segments.std(axis=2), margin])
            )
        return cls(ids, labels, vectors, means, deviations)


class Matches(NamedTuple):
    """The anchor index, band index, row index and score of each match, plus the number of pairs scored exactly."""

    anchors: np.ndarray
    bands: np.ndarray
    rows: np.ndarray
    scores: np.ndarray
    n_scored: int


def find_top_k_in_bands(
    anchors: SummarisedVectors,
    lows: np.ndarray,
    highs: np.ndarray,
    rows: SummarisedVectors,
    k: int,
    same_label: bool,
) -> Matches:
    """Find the ``k`` highest-scoring rows in each score band of each anchor, excluding the anchor itself.

    ``lows`` and ``highs`` are inclusive band limits of shape (anchors, bands). ``same_label`` selects either rows with
    the anchor's label or rows with a different label. Rows must be sorted by id; ties go to the earlier row.
    """
    results, n_scored = [], 0
    for anchor_start in range(0, len(anchors.ids), STEP_ANCHORS):
        anchor_batch = np.arange(
            anchor_start, min(anchor_start + STEP_ANCHORS, len(anchors.ids))
        )
        top_k = _TopKBuffer(lows[anchor_batch], highs[anchor_batch], k)
        start = 0
        while start < len(rows.ids):
            row_batch = np.arange(
                start,
                min(start + np.clip(start, FIRST_STEP_ROWS, STEP_ROWS), len(rows.ids)),
            )
            eligible = (
                anchors.labels[anchor_batch, None] == rows.labels[row_batch]
            ) == same_label
            eligible &= anchors.ids[anchor_batch, None] != rows.ids[row_batch]
            anchor_idx, row_idx = _prune_by_bounds(
                anchors, anchor_batch, rows, row_batch, eligible, *top_k.wanted()
            )
            top_k.offer(
                anchor_idx,
                row_idx,
                _score_pairs(
                    anchors.vectors, anchor_batch[anchor_idx], rows.vectors, row_idx
                ),
            )
            start = start + len(row_batch)
            n_scored = n_scored + len(anchor_idx)
        anchor_idx, bands = np.divmod(top_k.slots, lows.shape[1])
        results.append((anchor_batch[anchor_idx], bands, top_k.rows, top_k.scores))
    return Matches(*map(np.concatenate, zip(*results)), n_scored)


class _TopKBuffer:
    """The running top-k rows for each *slot*, that is, each (anchor, band) pair."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray, k: int) -> None:
        self.floors = lows.copy()
        self.highs = highs
        self.k = k
        self.slots = self.rows = self.scores = np.empty(0, np.int64)

    def wanted(self) -> tuple[np.ndarray, np.ndarray]:
        """Return, per anchor, the minimum and maximum score that could still enter the top k of any band."""
        is_open = self.floors <= self.highs
        return np.where(is_open, self.floors, np.inf).min(axis=1), np.where(
            is_open, self.highs, -np.inf
        ).max(axis=1)

    def offer(self, anchors: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored (anchor, row) index pairs into the buffer. Rows must follow all previously offered rows."""
        pairs, bands = np.nonzero(
            (self.floors[anchors] <= scores[:, None])
            & (scores[:, None] <= self.highs[anchors])
        )
        slots = np.append(self.slots, anchors[pairs] * self.highs.shape[1] + bands)
        rows = np.append(self.rows, rows[pairs])
        scores = np.append(self.scores, scores[pairs])
        order = np.lexsort((rows, -scores, slots))
        counts = np.bincount(slots)
        ranks = concat_ranges(np.ones_like(counts), counts)
        top_k_idx = order[ranks <= self.k]
        kth_idx = order[ranks == self.k]
        self.floors.flat[slots[kth_idx]] = scores[kth_idx] + 1
        self.slots, self.rows, self.scores = (
            slots[top_k_idx],
            rows[top_k_idx],
            scores[top_k_idx],
        )


def _prune_by_bounds(
    anchors: SummarisedVectors,
    anchor_batch: np.ndarray,
    rows: SummarisedVectors,
    row_batch: np.ndarray,
    eligible: np.ndarray,
    min_scores: np.ndarray,
    max_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eligible pairs whose bounds overlap the anchor's score range at every level.

    Pairs are returned as indices into ``anchor_batch`` and ``rows``. Rows pruned for all anchors skip later levels.
    """
    for level in range(len(rows.means)):
        is_active = eligible.any(axis=0)
        row_batch = row_batch[is_active]
        eligible = eligible[:, is_active]
        estimate = anchors.means[level][anchor_batch] @ rows.means[level][row_batch].T
        max_error = (
            anchors.deviations[level][anchor_batch]
            @ rows.deviations[level][row_batch].T
        )
        eligible &= (estimate + max_error >= min_scores[:, None]) & (
            estimate - max_error <= max_scores[:, None]
        )
    anchor_idx, columns = np.nonzero(eligible)
    return anchor_idx, row_batch[columns]


def _score_pairs(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(left_idx), np.int64)
    batch_size = max(1, SCORING_BATCH_ELEMENTS // left.shape[1])
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum(
            "ij,ij->i", left[left_idx[batch]], right[right_idx[batch]]
        )
    return scores
