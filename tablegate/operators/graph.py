"""Graph traversals over ``child, parent`` edges. Nodes may be of any type that can be used as a join key.

Each iteration materializes its join result, so lineage stays short and losing an executor only recomputes part of
one iteration. Pointer jumping at least doubles the jump distance each time, so a chain of a million edges takes a
few dozen iterations.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from tablegate.operators.frames import aggregate, define, skew_join, no_broadcast
from tablegate.runtime import materialize, scratch_folder

# Most traversals finish within the depth of the schema. Shortcut edges are only worth building for deeper ones.
PASSES_BEFORE_POINTER_JUMPING = 6
# Three jumps quadruple the distance covered, which halves the number of iterations to materialize.
JUMPS_PER_PASS = 3
# Nodes with up to this many unresolved paths inherit each other's, which bounds the fan-out to this value squared.
STEP_COUNT_THRESHOLD = 4


def find_roots(edges: DataFrame) -> DataFrame:
    """Follow ``parent`` pointers from each ``node`` to its root, and return ``node, root, depth``.

    A node is a root if its parent is null or is not a known node. ``root`` and ``depth`` are null for nodes that
    lead into a cycle.
    """
    nodes = edges.selectExpr("node AS parent", "true AS known")
    state = materialize(
        skew_join(edges, nodes, ["parent"], "left").selectExpr(
            "node",
            "if(known, parent, node) AS ancestor",
            "if(known, 1L, 0L) AS depth",
            "known IS NULL AS rooted",
        )
    )
    n_unresolved = state.where("NOT rooted").count()
    while n_unresolved:
        ancestors = state.selectExpr(
            "node AS ancestor", "struct(ancestor, depth, rooted) AS above"
        )
        updated = state.where("NOT rooted")
        for _ in range(JUMPS_PER_PASS):
            updated = skew_join(updated, ancestors, ["ancestor"]).selectExpr(
                "node", "above.ancestor", "depth + above.depth AS depth", "above.rooted"
            )
        state = materialize(state.where("rooted").unionByName(updated))
        # If any unresolved node has a root, the closest one resolves each iteration, so it is safe to stop on no progress.
        prev_unresolved = n_unresolved
        n_unresolved = state.where("NOT rooted").count()
        if n_unresolved == prev_unresolved:
            break
    return state.selectExpr(
        "node", "if(rooted, ancestor, NULL) AS root", "if(rooted, depth, NULL) AS depth"
    )


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return ``node, length`` of the longest upward path from each child. The length is null if a cycle is reachable.

    A node's state is a set of paths. An unresolved path ends at a parent at some distance; the single resolved path
    has no parent and is the longest found so far. Each iteration extends an unresolved path with its parent's paths,
    unless that would cause excessive fan-out. A node is resolved when it has no unresolved paths left.
    """
    initial_paths_expr = "stack(3, child, parent, 1L, child, NULL, 0L, parent, NULL, 0L) AS (child, parent, length)"
    paths = _longest_steps(edges.selectExpr(initial_paths_expr))
    n_nodes, n_unresolved = _count_nodes(paths)
    while n_unresolved:
        parent_paths = paths.where(f"n_open <= {STEP_COUNT_THRESHOLD}").selectExpr(
            "child AS parent",
            "explode(if(n_open <= 1, array(true, false), array(true))) AS has_few",
            "struct(parent, length) AS onward",
        )
        unresolved = define(
            paths.where("parent IS NOT NULL"),
            has_few=f"n_open <= {STEP_COUNT_THRESHOLD}",
        )
        # Cap the length at the node count. Only a cyclic path gets that long, and it would otherwise keep doubling.
        extended = skew_join(
            unresolved, parent_paths, ["parent", "has_few"], "left"
        ).selectExpr(
            "child",
            "if(onward IS NULL, parent, onward.parent) AS parent",
            f"least(length + coalesce(onward.length, 0), {n_nodes}) AS length",
        )
        paths = _longest_steps(
            extended.union(paths.where("parent IS NULL").drop("n_open"))
        )
        # Each iteration resolves at least one node, unless all remaining nodes are blocked by a cycle.
        prev_unresolved, (_, n_unresolved) = n_unresolved, _count_nodes(paths)
        if n_unresolved == prev_unresolved:
            break
    resolved = paths.where("parent IS NULL AND (length > 0 OR n_open > 0)")
    return resolved.selectExpr(
        "child AS node", "CASE WHEN n_open = 0 THEN length END AS length"
    )


def find_reachable_nodes(
    seeds: DataFrame,
    edges: DataFrame,
    upward: bool,
    chain_edges: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct ``node`` values reachable from the seeds, including the seeds themselves.

    Traverses from child to parent if ``upward``, otherwise from parent to child. ``chain_edges`` contains the edges
    that may form long paths and defaults to all edges. Nodes are never broadcast, because that would collect them
    to the driver on every iteration.
    """
    source, target = ("child", "parent") if upward else ("parent", "child")
    visited_dir = scratch_folder(seeds.sparkSession)
    shortcuts_dir = scratch_folder(seeds.sparkSession)
    # Keeping one parent per child bounds each level of shortcut edges by the number of nodes.
    jump_edges = aggregate(
        edges if chain_edges is None else chain_edges, ["child"], parent="min(parent)"
    )
    all_edges = edges
    new_nodes = seeds.select("node").distinct()
    for iteration in count():
        visited = materialize(
            define(new_nodes, pass_no=str(iteration)), into=visited_dir
        )
        frontier = visited.where(f"pass_no = {iteration}").selectExpr(
            f"node AS {source}"
        )
        if frontier.isEmpty():
            break
        if iteration >= PASSES_BEFORE_POINTER_JUMPING:
            next_hops = no_broadcast(
                jump_edges.selectExpr("child AS parent", "parent AS beyond")
            )
            two_hop_edges = skew_join(jump_edges, next_hops, ["parent"])
            shortcuts = materialize(
                two_hop_edges.selectExpr(
                    "child", "beyond AS parent", f"{iteration} AS pass_no"
                ),
                into=shortcuts_dir,
            )
            jump_edges = shortcuts.where(f"pass_no = {iteration}")
            all_edges = edges.unionByName(shortcuts.drop("pass_no"))
        neighbours = skew_join(
            all_edges, no_broadcast(frontier), [source], "left_semi"
        ).selectExpr(f"{target} AS node")
        new_nodes = neighbours.distinct().join(
            no_broadcast(visited), "node", "left_anti"
        )
    return visited.select("node")


def _longest_steps(paths: DataFrame) -> DataFrame:
    longest = aggregate(paths, ["child", "parent"], length="max(length)")
    # Referencing length in the count lets both sides of the join reuse the same shuffle.
    counts = aggregate(
        longest, ["child"], n_open="count(CASE WHEN parent IS NOT NULL THEN length END)"
    )
    return materialize(skew_join(longest, counts, ["child"]))


def _count_nodes(paths: DataFrame) -> tuple[int, int]:
    return tuple(
        paths.where("parent IS NULL")
        .selectExpr("count(*)", "count_if(n_open > 0)")
        .first()
    )
