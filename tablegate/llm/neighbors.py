"""Approximate nearest neighbours by inner product, using a small index of stable projections (SRS; Sun et al., 2014).

An extra dimension maps all vectors onto a sphere, where the maximum inner product is the minimum distance. A Gaussian
projection to m dimensions then scales every squared distance by a chi-square variable with m degrees of freedom.
Each query fetches candidates from a kd-tree of the projections in expanding shells and verifies them on the original
vectors. It stops once a point as close as its k-th best would, with the target confidence, be inside the last shell.

The top levels of the tree partition the index into cells. Each query first searches the cell that contains it. Its k-th
best score then sets the stopping radius, and it is routed only to the cells within that radius, nearest first.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegate.llm.kd_tree import KdPartitioner, KdTree
from tablegate.operators.frames import (
    aggregate,
    define,
    empty_frame,
    skew_join,
    no_broadcast,
)
from tablegate.runtime import materialize, materialize_with_metrics, materialize_result

# Maximum growth factor of the squared radius per shell, and the first shell's squared radius relative to the last.
SHELL_GROWTH, FIRST_SHELL = 4, 4**-4
# Floating-point rounding in matrix products varies with matrix shape, so they only shortlist, with this tolerance.
SHORTLIST_MARGIN = 1e-9
# After its own cell, a query searches cells within these fractions of its squared radius, which shrinks between rounds.
SEARCH_ROUND_FRACTIONS = (1 / 1024, 1 / 32, 1)
SAMPLES_PER_CELL = 8
CELL = ["length", "cell"]
SHARD = ["length", "cell", "part"]
RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class SearchConfig:
    """Neighbour count and tuning parameters for the search."""

    k: int = 20
    confidence: float = 0.97
    """Minimum probability of finding each true neighbour."""
    projections: int = 12
    """Number of dimensions to project to. Must be even."""
    shard_rows: int = 16_384
    block_rows: int = 2_048
    sample_rows: int = 262_144
    """Maximum number of projected points collected to the driver to choose the cell boundaries."""
    seed: int = 0


def find_nearest_neighbors(
    queries: DataFrame,
    vectors: DataFrame,
    config: SearchConfig = SearchConfig(),
    pair_count: Accumulator | None = None,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score`` for each query's approximate top k.

    Both inputs need ``vec_id`` and ``embedding``; other columns are not read. A query never matches its own id or
    vectors of a different dimension, and ties are broken by the smaller id. Rows are ignored if the id is null or the
    vector is null, zero, or has a null or non-finite component. Valid rows are deduplicated by id, keeping the
    smallest vector. If either input is empty, so is the result.

    To bound task memory, cells with more than ``shard_rows`` vectors are hash-partitioned, as are a shard's queries
    when they exceed ``block_rows``. ``pair_count`` accumulates the number of pairs verified on their original vectors.
    """
    spark = vectors.sparkSession
    quantile = chi_square_quantile(config.confidence, config.projections)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    part_expr = "pmod(xxhash64(vec_id, 'part'), n_parts)"

    def compute_neighbors() -> DataFrame:
        valid, metrics = materialize_with_metrics(
            _limit_duplicate_vectors(_select_valid_vectors(vectors), config.k),
            n_rows="count(*)",
        )
        scales = materialize(aggregate(valid, ["length"], scale="max(norm)"))
        scaled = skew_join(valid, scales, ["length"])
        partitioner = _fit_cells(scaled, metrics["n_rows"], config)
        indexed = materialize(
            _project_and_assign_cells(scaled, "scale", partitioner, config)
        )
        shard_counts = materialize(
            aggregate(indexed, CELL, n_parts=f"ceil(count(*) / {config.shard_rows})")
        )
        shards = define(skew_join(indexed, shard_counts, CELL), part=part_expr)

        query_state = _project_and_assign_cells(
            skew_join(_select_valid_vectors(queries), scales, ["length"]),
            "norm",
            partitioner,
            config,
        )
        query_state = materialize(
            define(query_state, home="cell", floor="double('-Infinity')", reach="-1D")
        )
        candidates = _search_shards(
            define(skew_join(query_state, shard_counts, CELL), part=part_expr),
            shards,
            config,
            pair_count,
        )
        for fraction in SEARCH_ROUND_FRACTIONS:
            top_k = materialize(
                candidates.withColumn("rank", rank).where(f"rank <= {config.k}")
            )
            kth_scores = top_k.where(f"rank = {config.k}").selectExpr(
                "query_id AS vec_id", "score"
            )
            query_state = define(
                query_state.join(no_broadcast(kth_scores), "vec_id", "left"),
                floor="coalesce(score, floor)",
            )
            radius_expr = f"{fraction * quantile}D * (2 - 2 * (floor / norm / scale - {SHORTLIST_MARGIN}))"
            query_state = materialize(
                define(query_state, searched="reach", reach=radius_expr).drop(
                    "score", "cell"
                )
            )
            probes = define(
                skew_join(_route_queries(query_state, partitioner), shard_counts, CELL),
                part="explode(sequence(0, n_parts - 1))",
            )
            probes = probes.where(f"cell <> home OR part <> {part_expr}")
            candidates = _search_shards(probes, shards, config, pair_count).union(
                top_k.drop("rank")
            )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(f"rank <= {config.k}")

    return materialize_result(spark, compute_neighbors)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection. The degrees of freedom, ``dof``, must be even."""
    if dof < 2 or dof % 2 or not 0 < probability < 1:
        raise ValueError(
            "The number of projections must be even, and the confidence between 0 and 1."
        )
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        half_mid = (low + high) / 4
        tail_prob = math.exp(-half_mid) * sum(
            half_mid**i / math.factorial(i) for i in range(dof // 2)
        )
        low, high = (
            (2 * half_mid, high) if tail_prob > 1 - probability else (low, 2 * half_mid)
        )
    return high


class _TopK:
    """The top k verified points for each query, in descending score order."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.scores = np.full((n_queries, k), -np.inf)
        self.points = np.full((n_queries, k), -1)

    def offer(
        self, queries: np.ndarray, points: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored pairs into the top k, skipping any already present. Ties are broken by the lower point index."""
        is_new = (self.points[queries] != points[:, None]).all(axis=1)
        updated = np.unique(queries[is_new])
        k = self.scores.shape[1]
        queries = np.append(np.repeat(updated, k), queries[is_new])
        points = np.append(self.points[updated], points[is_new])
        scores = np.append(self.scores[updated], scores[is_new])
        order = np.lexsort((points, -scores, queries))
        top_idx = order[
            np.searchsorted(queries[order], updated)[:, None] + np.arange(k)
        ]
        self.scores[updated], self.points[updated] = scores[top_idx], points[top_idx]


def _fit_cells(vectors: DataFrame, n_rows: int, config: SearchConfig) -> KdPartitioner:
    """Fit a partitioner on a sample, targeting one cell per full shard, limited by the sample size."""
    single_cell = KdPartitioner(np.empty((0, config.projections)), 0)
    downsampled = vectors.where(
        f"pmod(xxhash64(vec_id), {max(1, math.ceil(n_rows / config.sample_rows))}) = 0"
    )
    projected = _project_and_assign_cells(
        downsampled, "scale", single_cell, config
    ).select("vec_id", "point")
    sample = projected.orderBy(F.xxhash64("vec_id")).limit(config.sample_rows).toArrow()
    n_cells = min(n_rows / config.shard_rows, len(sample) / SAMPLES_PER_CELL)
    return (
        KdPartitioner(_to_matrix(sample["point"]), math.ceil(math.log2(n_cells)))
        if n_cells > 1
        else single_cell
    )


def _project_and_assign_cells(
    df: DataFrame, radius_col: str, partitioner: KdPartitioner, config: SearchConfig
) -> DataFrame:
    """Map each vector onto a sphere of radius ``radius_col``, and add its projected ``point`` and its ``cell``."""

    def project_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim in batch["length"].unique().to_pylist():
                group = batch.filter(pc.equal(batch["length"], dim))
                projection = np.random.default_rng(config.seed).standard_normal(
                    (dim + 1, config.projections)
                )
                radii = group[radius_col].to_numpy()
                extra_coords = np.sqrt(1 - np.square(group["norm"].to_numpy() / radii))
                points = (
                    np.column_stack(
                        [_to_matrix(group["embedding"]) / radii[:, None], extra_coords]
                    )
                    @ projection
                )
                point_array = pa.ListArray.from_arrays(
                    np.arange(len(group) + 1) * config.projections, points.ravel()
                )
                yield group.append_column("point", point_array).append_column(
                    "cell", pa.array(partitioner.holding(points))
                )

    return df.mapInArrow(
        project_batches,
        define(
            df, point="array(double(NULL))", cell="bigint(NULL)"
        ).schema.toNullable(),
    )


def _route_queries(queries: DataFrame, partitioner: KdPartitioner) -> DataFrame:
    """Replicate each query to every ``cell`` whose squared distance from it is in ``(searched, reach]``."""

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bounds = (batch[name].to_numpy() for name in ("searched", "reach"))
            for cell, rows in partitioner.reached(_to_matrix(batch["point"]), *bounds):
                yield batch.take(rows).append_column("cell", pa.repeat(cell, len(rows)))

    return queries.mapInArrow(
        route_batches, define(queries, cell="bigint(NULL)").schema
    )


def _search_shards(
    probes: DataFrame,
    shards: DataFrame,
    config: SearchConfig,
    pair_count: Accumulator | None,
) -> DataFrame:
    """Return candidate neighbours from the shards each query is routed to. Shards with no queries are skipped."""

    def search_cogroup(block: pa.Table, shard: pa.Table) -> pa.Table:
        columns, n_verified = _search_shard(block, shard, config)
        if pair_count is not None:
            pair_count.add(n_verified)
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    block_counts = aggregate(
        probes, SHARD, n_blocks=f"ceil(count(*) / {config.block_rows})"
    )
    block_counts, metrics = materialize_with_metrics(block_counts, n_shards="count(*)")
    if not metrics["n_shards"]:
        return empty_frame(probes.sparkSession, RESULT_SCHEMA)
    blocks = define(
        skew_join(probes, block_counts, SHARD),
        block="pmod(xxhash64(vec_id, 'block'), n_blocks)",
    )
    blocks = blocks.select(
        *SHARD, "block", "vec_id", "embedding", "point", "norm", "scale", "floor"
    )
    replicas = define(
        skew_join(shards, block_counts, SHARD),
        block="explode(sequence(0, n_blocks - 1))",
    )
    replicas = replicas.select(*SHARD, "block", "vec_id", "embedding", "point")
    return (
        blocks.groupBy(*SHARD, "block")
        .cogroup(replicas.groupBy(*SHARD, "block"))
        .applyInArrow(search_cogroup, RESULT_SCHEMA)
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, config: SearchConfig
) -> tuple[list[np.ndarray], int]:
    """Search one shard for neighbours that improve on each query's score threshold, ``floor``.

    Return the result columns and the number of pairs verified.
    """
    if not len(block) or not len(shard):
        return [np.empty(0, dtype) for dtype in (np.int64, np.int64, np.float64)], 0
    shard = shard.sort_by("vec_id")
    scale = block["scale"][0].as_py()
    query_ids, norms, min_scores = (
        block[name].to_numpy() for name in ("vec_id", "norm", "floor")
    )
    queries = _to_matrix(block["embedding"])
    centers = _to_matrix(block["point"])
    vec_ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard["embedding"])
    points = _to_matrix(shard["point"])
    unit_queries = queries / norms[:, None]
    scaled = vectors / scale
    tree = KdTree(points, np.arange(len(vec_ids)))
    top_k = _TopK(len(queries), config.k)
    quantile = chi_square_quantile(config.confidence, config.projections)

    def get_cosine_thresholds() -> np.ndarray:
        return (
            np.maximum(min_scores, top_k.scores[:, -1]) / norms / scale
            - SHORTLIST_MARGIN
        )

    def get_stopping_sq_radii() -> np.ndarray:
        return np.minimum(quantile * (2 - 2 * get_cosine_thresholds()), max_sq_distance)

    max_sq_distance = 4.01 * np.square(np.vstack([centers, points])).sum(axis=1).max()
    inner = np.full(len(queries), -np.inf)
    outer = np.minimum(4 * quantile * FIRST_SHELL, get_stopping_sq_radii())
    active_queries = np.arange(len(queries))
    n_verified = 0
    while len(active_queries):
        for leaf_queries, rows, in_shell in tree.shell(
            centers, inner, outer, active_queries
        ):
            hits = np.flatnonzero(in_shell.any(axis=0))
            query_groups = [leaf_queries[mask] for mask in in_shell.T[hits]]
            cosines = np.concatenate(
                [
                    unit_queries.take(idx, 0) @ scaled[row]
                    for idx, row in zip(query_groups, rows[hits])
                ]
            )
            query_idx = np.concatenate(query_groups)
            vec_idx = np.repeat(rows[hits], [*map(len, query_groups)])
            shortlist = np.flatnonzero(cosines >= get_cosine_thresholds()[query_idx])
            shortlist = shortlist[
                query_ids[query_idx[shortlist]] != vec_ids[vec_idx[shortlist]]
            ]
            top_k.offer(
                query_idx[shortlist],
                vec_idx[shortlist],
                _inner_products(
                    queries, query_idx[shortlist], vectors, vec_idx[shortlist]
                ),
            )
            n_verified += len(cosines)
        active_queries = active_queries[
            outer[active_queries] < get_stopping_sq_radii()[active_queries]
        ]
        inner = outer - SHORTLIST_MARGIN
        outer = np.minimum(SHELL_GROWTH * outer, get_stopping_sq_radii())
    found = top_k.points >= 0
    return [
        np.repeat(query_ids, found.sum(axis=1)),
        vec_ids[top_k.points[found]],
        top_k.scores[found],
    ], n_verified


def _inner_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each row pair, summing in a fixed order so that identical vectors tie exactly."""
    chunks = np.array_split(
        np.arange(len(left_idx)), 1 + len(left_idx) * left.shape[1] // 2**18
    )
    return np.concatenate(
        [
            (left[left_idx[chunk]] * right[right_idx[chunk]]).sum(axis=1)
            for chunk in chunks
        ]
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(list_array)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(list_array), -1)
    )


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep only the k + 1 smallest ids for each distinct vector.

    Identical vectors tie, so the other ids can never reach the top k. Each task drops them before the shuffle.
    """
    duplicate_rank = F.row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    return (
        vectors.withColumn("copy", duplicate_rank)
        .where(f"copy <= {k + 1}")
        .drop("copy")
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    typed = df.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    valid = typed.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )
    deduplicated = aggregate(valid, ["vec_id"], embedding="min(embedding)")
    return define(
        deduplicated,
        length="size(embedding)",
        norm="aggregate(embedding, 0D, (norm, x) -> hypot(norm, x))",
    )
