"""Mine training triplets for embedding models: an anchor, a positive, and a hard negative that scores almost as high.

Vectors are quantized to integers, so scores and ties are exact. Two searches then compare blocks of anchors against
shards of candidate rows: one within each label for positives, and one across labels for negatives. Both use segment
summaries to prune pairs before scoring (see :mod:`tablegate.llm.segment_bounds`). Blocks and shards are
hash-partitioned by id, so a very common label or vector does not cause task skew.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablegate.llm.segment_bounds import SummarisedVectors, find_top_k_in_bands
from tablegate.operators.frames import aggregate, define, skew_join, no_broadcast
from tablegate.runtime import materialize

# Approximate number of anchors and candidate rows per task. Each row is replicated to one task per anchor block.
BLOCK_ANCHORS, SHARD_ROWS = 32_768, 8_192
# Vectors with squared norms below this limit cannot have a score that exceeds it, so sums fit in 64 bits.
SCORE_LIMIT = 2**62


def mine_hard_negatives(
    embeddings: DataFrame,
    anchor_ids: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 3,
    percent_band: tuple[int, int] = (50, 95),
    scale: int = 256,
    block_anchors: int = BLOCK_ANCHORS,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Mine triplets for each ``vec_id`` in ``anchor_ids`` from rows of ``vec_id``, ``embedding`` and integer ``label``.

    A score is the inner product of two vectors whose components are multiplied by ``scale`` and rounded down. An
    anchor's positives are the top ``n_positives`` other rows with its label. For each positive, the negatives are the
    top ``n_negatives`` rows with other labels that score within ``percent_band`` (inclusive) of the positive's score.
    A positive scoring below zero has no negatives. Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``, with ranks starting at 1. Block and shard sizes do not affect the result.

    Ties go to the smaller id. A row is dropped if its id, label or vector is null, if a component is null or not
    finite, or if the vector's norm is too large for its scores to fit in 64 bits. Valid rows are deduplicated by id,
    keeping the minimum by label and vector. Shorter vectors, including empty ones, are zero-padded. Other columns are
    not read, and empty input gives no rows.
    """
    if min(n_positives, n_negatives) < 1:
        raise ValueError("At least one positive and one negative must be asked for.")
    candidates = materialize(_quantize_embeddings(embeddings, scale))
    anchors = materialize(
        candidates.join(
            no_broadcast(anchor_ids.select("vec_id")), "vec_id", "left_semi"
        )
    )
    tile_sizes = block_anchors, shard_rows

    unbounded_bands = (
        f"array(struct(0L AS band_id, -{SCORE_LIMIT}L AS low, {SCORE_LIMIT}L AS high))"
    )
    positives = _search_bands(
        define(anchors, bands=unbounded_bands),
        candidates,
        n_positives,
        True,
        *tile_sizes,
    )
    positives = materialize(
        positives.selectExpr(
            "anchor_id", "vec_id AS positive_id", "score AS positive_score"
        )
    )

    low, high = map(_percent_of_positive_score, ("ceil", "floor"), percent_band)
    band_expr = f"struct(positive_id AS band_id, {low} AS low, {high} AS high)"
    bands = aggregate(
        positives, ["anchor_id"], bands=f"collect_list({band_expr})"
    ).withColumnRenamed("anchor_id", "vec_id")
    negatives = _search_bands(
        materialize(anchors.join(no_broadcast(bands), "vec_id")),
        candidates,
        n_negatives,
        False,
        *tile_sizes,
    )
    renames = {
        "band_id": "positive_id",
        "vec_id": "negative_id",
        "score": "negative_score",
    }
    triplets = negatives.withColumnsRenamed(renames).join(
        no_broadcast(positives), ["anchor_id", "positive_id"]
    )
    return triplets.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _percent_of_positive_score(rounding: str, percent: int) -> str:
    threshold = f"{rounding}(CAST(positive_score AS decimal(19)) * {percent} / 100)"
    return f"bigint(greatest(least({threshold}, {SCORE_LIMIT}), -{SCORE_LIMIT}))"


def _quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    vector = f"transform(embedding, x -> double(x) * {scale})"
    scaled_df = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "bigint(label) AS label", f"{vector} AS vector"
    )
    # The norm filter also drops null and NaN components: a null makes the sum null, and Spark orders NaN above any number.
    squared_norm = (
        "aggregate(vector, 0D, (total, x) -> total + (abs(x) + 1) * (abs(x) + 1))"
    )
    valid_df = scaled_df.where(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {squared_norm} < {SCORE_LIMIT}D"
    )
    deduplicated_df = aggregate(
        valid_df,
        ["vec_id"],
        row="min(struct(label, transform(vector, x -> floor(x)) AS vector))",
    )
    return deduplicated_df.select("vec_id", "row.*")


def _search_bands(
    anchors: DataFrame,
    candidates: DataFrame,
    k: int,
    same_label: bool,
    block_anchors: int,
    shard_rows: int,
) -> DataFrame:
    """Return ``anchor_id, band_id, vec_id, score, rank`` for the top ``k`` candidates in each anchor's ``bands``."""

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        columns = [np.empty(0, np.int64)] * 4
        if len(block) and len(shard):
            # Anchors with the same label tend to prune the same candidates, so compute their bounds together.
            block, shard = block.sort_by("label"), shard.sort_by("vec_id")
            width = max(_max_list_length(table["vector"]) for table in (block, shard))
            anchor_vectors = _summarise_vectors(block, width)
            candidate_vectors = _summarise_vectors(shard, width)
            band_ids, lows, highs = _build_band_matrices(block["bands"])
            matches = find_top_k_in_bands(
                anchor_vectors, lows, highs, candidate_vectors, k, same_label
            )
            band_ids = band_ids[matches.anchors, matches.bands]
            columns = [
                anchor_vectors.ids[matches.anchors],
                band_ids,
                candidate_vectors.ids[matches.rows],
                matches.scores,
            ]
        return pa.table(columns, ["anchor_id", "band_id", "vec_id", "score"])

    group_keys = ["label"] if same_label else []
    block_counts = aggregate(
        anchors, group_keys, n_blocks=f"count(*) DIV {block_anchors} + 1"
    )
    shard_counts = aggregate(
        candidates, group_keys, n_shards=f"count(*) DIV {shard_rows} + 1"
    )
    if same_label:
        with_grid_size = partial(
            skew_join,
            other=materialize(block_counts.join(shard_counts, group_keys)),
            keys=group_keys,
        )
    else:
        with_grid_size = partial(
            define,
            n_blocks=f"{block_counts.first()[0]}L",
            n_shards=f"{shard_counts.first()[0]}L",
        )

    def assign_tiles(
        df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        tile_exprs = {
            hashed_axis: f"pmod(xxhash64(vec_id), n_{hashed_axis}s)",
            replicated_axis: f"explode(sequence(0L, n_{replicated_axis}s - 1))",
        }
        return define(with_grid_size(df), **tile_exprs).drop("n_blocks", "n_shards")

    tile_keys = [*group_keys, "block", "shard"]
    tiles = (
        assign_tiles(anchors, "block", "shard")
        .groupBy(tile_keys)
        .cogroup(assign_tiles(candidates, "shard", "block").groupBy(tile_keys))
    )
    local_top_k_df = tiles.applyInArrow(
        search_tile, "anchor_id bigint, band_id bigint, vec_id bigint, score bigint"
    )
    rank = "row_number() OVER (PARTITION BY anchor_id, band_id ORDER BY score DESC, vec_id)"
    return define(local_top_k_df, rank=rank).where(f"rank <= {k}")


def _summarise_vectors(table: pa.Table, width: int) -> SummarisedVectors:
    vectors = table["vector"].combine_chunks()
    matrix = _to_padded_matrix(vectors, vectors.flatten(), width, 0)
    return SummarisedVectors.of(
        table["vec_id"].to_numpy(), table["label"].to_numpy(), matrix
    )


def _build_band_matrices(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Return matrices of band ids, lower bounds and upper bounds, padded with empty bands that match no score."""
    lists = column.combine_chunks()
    padding = {"band_id": 0, "low": 1, "high": 0}
    return [
        _to_padded_matrix(
            lists, lists.flatten().field(name), _max_list_length(column), fill_value
        )
        for name, fill_value in padding.items()
    ]


def _max_list_length(column: pa.ChunkedArray) -> int:
    return int(column.combine_chunks().value_lengths().to_numpy().max(initial=1))


def _to_padded_matrix(
    lists: pa.Array, values: pa.Array, width: int, fill_value: int
) -> np.ndarray:
    matrix = np.full((len(lists), width), fill_value, np.int64)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
        values.to_numpy()
    )
    return matrix
