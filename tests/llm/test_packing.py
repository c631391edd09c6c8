"""Tests that documents are split only when necessary and packed into the fewest sequences."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate, chain, combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablegate.llm import packing
from tablegate.llm.bin_completion import (
    best_fit_decreasing,
    solve_bin_packing,
    generate_completions,
    lower_bound,
)
from tablegate.llm.queries import BYTE_TOKENIZER, get_tokenizer_path
from tests.helpers import collect_multiset, create_df
from tests.llm.corpus import documents, generate_text

PIECES_SCHEMA = (
    "doc_id bigint, piece int, length bigint, count int, shard int, offset string"
)


def brute_force_min_bins(lengths: list[int], capacity: int) -> int:
    best = [(1, 0)]
    for mask in range(1, 1 << len(lengths)):
        transitions = (
            (*best[mask ^ 1 << item], length)
            for item, length in enumerate(lengths)
            if mask >> item & 1
        )
        best.append(
            min(
                (n, used + size) if used + size <= capacity else (n + 1, size)
                for n, used, size in transitions
            )
        )
    return best[-1][0]


def test_solves_small_instances_optimally():
    rng, n_improved = random.Random(0), 0
    for _ in range(400):
        lengths = [
            rng.randint(*rng.choice([(1, 40), (7, 20), (7, 20)]))
            for _ in range(rng.randint(1, 10))
        ]
        bins, bound = solve_bin_packing(lengths, 40)
        assert sorted(chain(*bins)) == sorted(lengths) and max(map(sum, bins)) <= 40
        assert (
            lower_bound(Counter(lengths), 40)
            <= len(bins)
            == bound
            == brute_force_min_bins(lengths, 40)
        )
        n_improved += len(bins) < len(best_fit_decreasing(lengths, 40))
    assert n_improved


def test_outperforms_best_fit_decreasing_on_large_adversarial_instance():
    rng = random.Random(1)
    pairs = [(rng.randint(760, 980), rng.randint(513, 530)) for _ in range(300)]
    lengths = [
        length
        for first, second in pairs
        for length in (first, second, 2048 - first - second)
    ]
    bins, bound = solve_bin_packing(lengths, 2048)
    assert sorted(chain(*bins)) == sorted(lengths) and max(map(sum, bins)) <= 2048
    assert 300 == bound <= len(bins) <= 310 < len(best_fit_decreasing(lengths, 2048))


def test_generates_only_undominated_completions_fullest_first():
    assert [
        completion
        for completion in generate_completions(
            Counter([60, 35, 30, 20, 15, 4]), 100, 100
        )
        if completion
    ] == [(60, 35, 4)]
    completions = [
        completion
        for completion in generate_completions(
            Counter([50, 30, 26, 24, 19, 17]), 100, 100
        )
        if completion
    ]
    assert completions == [(50, 26, 24), (50, 30, 19)]
    assert all(
        sum(first) >= sum(second) for first, second in combinations(completions, 2)
    )


def test_sequences_contain_every_token_exactly_once(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    rows = list(
        enumerate(
            [
                None,
                "",
                " a" * 63,
                " a" * 64,
                "<|endoftext|>",
                *(generate_text(n, n) for n in range(90)),
            ]
        )
    )
    packed_df = packing.pack_pieces(
        packing.split_into_pieces(documents(spark, rows), path, 64),
        64,
        shard_pieces=100,
    )
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for row in sorted(packed_df.collect(), key=lambda row: row.piece):
        by_document[row.doc_id].append(row)
        by_sequence[row.sequence_id].append(row)
    for doc_id, text in rows:
        ids, pieces = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ], by_document[doc_id]
        assert (
            np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
            == ids
        )
        assert [piece.length for piece in pieces] == [(len(ids) - 1) % 64 + 1] + [
            64
        ] * ((len(ids) - 1) // 64)
        assert [piece.start for piece in pieces] == [
            0,
            *accumulate(piece.length for piece in pieces[:-1]),
        ]
    sequences = packing.assemble_sequences(packed_df).collect()
    assert len(sequences) == len(by_sequence)
    for sequence in sequences:
        pieces = sorted(
            by_sequence[sequence.sequence_id], key=lambda piece: piece.offset
        )
        assert [*sequence.offsets, sequence.n_tokens] == [
            0,
            *accumulate(piece.length for piece in pieces),
        ]
        assert (
            sequence.ids == b"".join(piece.ids for piece in pieces)
            and sequence.n_tokens <= 64
        )


def test_packing_does_not_depend_on_partitioning(spark):
    pieces_df = create_df(
        spark,
        PIECES_SCHEMA,
        [(doc_id, 0, 1 + doc_id * 7 % 10) for doc_id in range(200)],
    )
    assert collect_multiset(
        packing.pack_pieces(pieces_df.coalesce(1), 10, 50)
    ) == collect_multiset(packing.pack_pieces(pieces_df.repartition(7), 10, 50))


def test_duplicate_rows_are_distributed_across_shards(spark):
    packed_df = packing.pack_pieces(
        create_df(spark, PIECES_SCHEMA, [(None, 0, 5)] * 400), 10, shard_pieces=100
    )
    shard_sizes = collect_multiset(packed_df, "sequence_id % 4")
    assert shard_sizes.total() == 400 and max(shard_sizes.values()) < 160
    assert set(collect_multiset(packed_df, "sequence_id", "offset").values()) == {1}


def test_empty_input_returns_no_pieces_and_oversized_pieces_raise(spark):
    assert packing.pack_pieces(
        packing.split_into_pieces(
            documents(spark, []), get_tokenizer_path(BYTE_TOKENIZER)
        )
    ).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.pack_pieces(create_df(spark, PIECES_SCHEMA, [(1, 0, 11)]), 10)


def test_unlimited_search_budget_closes_optimality_gap(spark):
    rng = random.Random(2)
    instances = ([rng.randint(20, 45) for _ in range(13)] for _ in range(5000))
    lengths = next(
        instance
        for instance in instances
        if len((heuristic := solve_bin_packing(instance, 100, 0)).bins)
        > heuristic.bound
    )
    pieces_df = create_df(
        spark,
        PIECES_SCHEMA,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
    )
    assert packing.pack_pieces(pieces_df, 100, effort=0).first().shard_gap > 0
    optimal_df = packing.pack_pieces(pieces_df, 100, effort=None)
    min_bins = brute_force_min_bins(lengths, 100)
    assert (
        collect_multiset(optimal_df, "shard_bound", "shard_gap") == {(min_bins, 0): 13}
        and len(collect_multiset(optimal_df, "sequence_id")) == min_bins
    )


def test_fully_packs_long_duplicate_documents_without_passing_token_ids_to_solver(
    spark,
):
    pieces_df = packing.split_into_pieces(
        documents(spark, [(1, " a" * 300_000)] * 2), get_tokenizer_path(BYTE_TOKENIZER)
    )
    packed_df = packing.pack_pieces(pieces_df)
    solver_plan_node = next(
        line
        for line in packed_df._jdf.queryExecution().toString().splitlines()[::-1]
        if "InArrow" in line
    )
    assert "ids#" not in solver_plan_node and "row#" not in solver_plan_node
    rows = packed_df.collect()
    assert sum(len(row.ids) for row in rows) == 2 * 4 * 300_001
    assert len({(row.sequence_id, row.offset) for row in rows}) == len(rows)


def test_each_shard_is_processed_in_its_own_partition(spark):
    lengths_df = create_df(
        spark,
        f"{PIECES_SCHEMA}, file bigint, row_index bigint",
        [(doc_id, 0, 5) for doc_id in range(500)],
    )
    shards = packing._assign_shards(lengths_df.drop("count", "shard"), 5, 100).groupBy(
        "shard"
    )
    result_df = shards.applyInArrow(
        lambda table: table.select(["shard"]).slice(0, 1), "shard int"
    )
    assert collect_multiset(result_df, "shard", "spark_partition_id()") == {
        (shard, shard): 1 for shard in range(5)
    }
