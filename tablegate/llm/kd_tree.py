"""A two-tier kd-tree: the top levels partition points across tasks, and each task builds a local subtree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LEAF_POINTS = 256


class KdPartitioner:
    """The top ``depth`` levels of a kd-tree, split at the medians of a sample. Node n has children 2n and 2n + 1."""

    def __init__(self, sample: np.ndarray, depth: int) -> None:
        self._depth = depth
        self._axes = np.zeros(2**depth, int)
        self._splits = np.zeros(2**depth)
        points_by_node = {1: sample}
        for node in range(1, 2**depth):
            points = points_by_node.pop(node)
            axis = points.var(axis=0).argmax()
            mid = len(points) // 2
            points = points[np.argsort(points[:, axis], kind="stable")]
            self._axes[node], self._splits[node] = axis, points[mid, axis]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[:mid],
                points[mid:],
            )

    def holding(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the cell that contains each point."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self._depth):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self._axes[nodes]] >= self._splits[nodes]
            )
        return nodes

    def reached(
        self, centers: np.ndarray, inner: np.ndarray, outer: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the indices of the centers whose squared distance to it is in ``(inner, outer]``.

        Cells with no center in range are skipped.
        """
        stack = [(1, np.arange(len(centers)), np.zeros_like(centers))]
        while stack:
            node, query_idx, axis_distances = stack.pop()
            distances = axis_distances.sum(axis=1)
            in_radius = distances <= outer[query_idx]
            if node >= 2**self._depth:
                if len(
                    query_idx := query_idx[in_radius & (distances > inner[query_idx])]
                ):
                    yield node, query_idx
            elif in_radius.any():
                axis = self._axes[node]
                split_offsets = centers[query_idx[in_radius], axis] - self._splits[node]
                for child, offsets in (
                    (2 * node, split_offsets),
                    (2 * node + 1, -split_offsets),
                ):
                    child_distances = axis_distances[in_radius]
                    child_distances[:, axis] = np.maximum(
                        child_distances[:, axis], np.square(np.maximum(offsets, 0))
                    )
                    stack.append((child, query_idx[in_radius], child_distances))


class KdTree:
    """A kd-tree for batched range queries."""

    def __init__(self, points: np.ndarray, rows: np.ndarray) -> None:
        node_points = points[rows]
        self._low = node_points.min(axis=0)
        self._high = node_points.max(axis=0)
        self._children: list[KdTree] = []
        if len(rows) > LEAF_POINTS:
            order = np.argpartition(
                node_points[:, np.argmax(self._high - self._low)], len(rows) // 2
            )
            self._children = [
                KdTree(points, half) for half in np.split(rows[order], [len(rows) // 2])
            ]
        else:
            self._rows, self._points = rows, node_points

    def shell(
        self,
        centers: np.ndarray,
        inner: np.ndarray,
        outer: np.ndarray,
        query_idx: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Find the query-point pairs whose squared distance is in ``(inner, outer]``.

        For each leaf with a match, yield the query indices, the point indices and a mask of the matching pairs.
        """
        queries = centers[query_idx]
        intersects = (
            np.square(queries - np.clip(queries, self._low, self._high)).sum(axis=1)
            <= outer[query_idx]
        )
        query_idx = query_idx[intersects]
        queries = queries[intersects]
        if not len(query_idx):
            return
        for child in self._children:
            yield from child.shell(centers, inner, outer, query_idx)
        if not self._children:
            distances = queries @ (-2 * self._points.T)
            distances += np.square(queries).sum(axis=1)[:, None]
            distances += np.square(self._points).sum(axis=1)
            in_shell = (distances > inner[query_idx, None]) & (
                distances <= outer[query_idx, None]
            )
            if (has_match := in_shell.any(axis=1)).any():
                yield query_idx[has_match], self._rows, in_shell[has_match]
