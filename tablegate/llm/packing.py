"""Pack tokenized documents into as few training sequences as possible, splitting only oversized documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.llm.bin_completion import SEARCH_BUDGET, solve_bin_packing
from tablegate.llm.bpe import encode_texts
from tablegate.llm.documents import select_clean_texts
from tablegate.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slice_text_batches,
)
from tablegate.llm.vocabulary import load_vocabulary
from tablegate.operators.frames import aggregate, no_broadcast
from tablegate.runtime import materialize

SEQUENCE_TOKENS = 2048
# A shard this large has many pieces of every common length, so packing independently wastes under one sequence per shard.
PIECES_PER_SHARD = 16_384
PLACEMENT_COLUMNS = ("sequence_id", "offset", "shard_bound", "shard_gap")
# The physical location of a piece, which is a unique key even for duplicate rows.
ROW_ADDRESS_COLUMNS = ("file", "row_index")


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split it into the fewest pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids`` (little-endian 32-bit integers). Only
    the first piece of a document can be short. A null or empty text produces one piece containing only ``eos_id``.
    """
    vocabulary = load_vocabulary(tokenizer_path)

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            ids, offsets = encode_texts(vocabulary, batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            row_idx = parent_indices(lengths_to_offsets(piece_counts))
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            stops = (
                doc_lengths[row_idx]
                - (piece_counts[row_idx] - 1 - piece_idx) * capacity
            )
            lengths = np.minimum(stops, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": stops - lengths,
                    "length": lengths,
                    "ids": to_binary_array(ids, lengths_to_offsets(lengths)).cast(
                        pa.binary()
                    ),
                }
            )

    return select_clean_texts(docs).mapInArrow(
        split_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = PIECES_PER_SHARD,
    effort: int | None = SEARCH_BUDGET,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, overwriting any existing placement columns.

    Pieces are hash-partitioned into shards of about ``shard_pieces``. Each shard is packed by bin completion in one
    task, with ``effort`` as the search budget (None searches until proven optimal). ``shard_bound`` is a lower bound
    on the shard's sequence count and ``shard_gap`` is the excess over that bound; a gap of 0 proves optimality.
    The solver only receives lengths. Other columns, such as token ids, are joined to the placements afterwards.

    Duplicate rows are all packed and are also spread across shards. Ties on length are broken by ``doc_id`` and
    ``piece``, so the sequences do not depend on input partitioning. Empty input returns no rows.
    """
    materialized = materialize(pieces.drop(*PLACEMENT_COLUMNS))
    n_pieces, n_valid = materialized.selectExpr(
        "count(*)", f"count_if(length BETWEEN 1 AND {capacity})"
    ).first()
    if n_valid < n_pieces:
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    n_shards = max(1, -(-n_pieces // shard_pieces))

    def pack_shard(shard_key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [
                (name, "ascending")
                for name in ("length", "doc_id", "piece", *ROW_ADDRESS_COLUMNS)
            ]
        )
        bins, lower_bound = solve_bin_packing(
            rows["length"].to_pylist(), capacity, effort
        )
        bin_offsets = lengths_to_offsets([len(items) for items in bins])
        lengths = np.concatenate(bins)
        bin_idx = parent_indices(bin_offsets).astype(np.int64)
        token_offsets = lengths_to_offsets(lengths)
        length_order = np.argsort(lengths, kind="stable")
        offsets = token_offsets[:-1] - token_offsets[bin_offsets[bin_idx]]
        sequence_ids = bin_idx * n_shards + shard_key[0].as_py()
        shard_stats = (
            np.full(len(rows), value, np.int64)
            for value in (lower_bound, len(bins) - lower_bound)
        )
        columns = [
            *rows.select(ROW_ADDRESS_COLUMNS).columns,
            sequence_ids[length_order],
            offsets[length_order],
            *shard_stats,
        ]
        return pa.table(columns, names=[*ROW_ADDRESS_COLUMNS, *PLACEMENT_COLUMNS])

    address_exprs = ("xxhash64(_metadata.file_name) AS file", "_metadata.row_index")
    with_address = materialized.selectExpr(
        "doc_id", "piece", "length", *address_exprs, "struct(*) AS row"
    )
    sharded = _assign_shards(with_address.drop("row"), n_shards, shard_pieces).groupBy(
        "shard"
    )
    placements = sharded.applyInArrow(
        pack_shard,
        ", ".join(
            f"{name} bigint" for name in (*ROW_ADDRESS_COLUMNS, *PLACEMENT_COLUMNS)
        ),
    )
    return with_address.join(
        no_broadcast(placements), list(ROW_ADDRESS_COLUMNS)
    ).select("row.*", *PLACEMENT_COLUMNS)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``n_tokens``, ``ids`` and the start ``offsets`` of its pieces."""
    grouped = aggregate(
        packed,
        ["sequence_id"],
        n_tokens="sum(length)",
        parts="sort_array(collect_list((offset, ids)))",
    )
    ids_sql = "aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids))"
    return grouped.selectExpr(
        "sequence_id", "n_tokens", f"{ids_sql} AS ids", "parts.offset AS offsets"
    )


def _assign_shards(pieces: DataFrame, n_shards: int, shard_pieces: int) -> DataFrame:
    """Shard pieces by key hash, falling back to the row address for hot keys to avoid skew."""
    hashed = pieces.withColumn("identity", F.xxhash64("doc_id", "piece", "length"))
    hot_keys = materialize(
        hashed.groupBy("identity")
        .count()
        .where(F.col("count") > max(1, shard_pieces // 16))
    )
    shard = F.expr(
        f"int(pmod(if(count IS NULL, identity, xxhash64(file, row_index)), {n_shards}))"
    )
    sharded = hashed.join(hot_keys, "identity", "left").select(
        shard.alias("shard"), *pieces.columns
    )
    # Shards are small in bytes but expensive to pack, so AQE must not coalesce their partitions by size.
    return sharded.repartitionById(n_shards, "shard")
