"""Map rare spellings in a corpus to frequent words at edit distance 1.

The vocabulary is never collected on one machine. It is partitioned into sorted blocks, each containing words of two
adjacent lengths that share a prefix (``head``) and a suffix (``tail``), and so differ only in their ``middle``. A
single edit leaves one half of the middle unchanged, so a block that is too large for a task is split again on each
half. Every pair of neighbors (words at edit distance 1) shares a block, and is counted in the block whose middle
contains their first difference. Each block is scanned with :mod:`tablegate.llm.sorted_scan` and emits per-word counts
rather than pairs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame

from tablegate.functions.sql import literal
from tablegate.llm.documents import select_clean_texts
from tablegate.llm.sorted_scan import SortedWords
from tablegate.operators.frames import (
    aggregate,
    define,
    skew_join,
    no_broadcast,
    union_all,
)
from tablegate.runtime import materialize

LETTER = "[A-Za-zÀ-ÿ]"
# Shorter words are too often one edit away from an unrelated word.
MIN_LENGTH = 7
MAX_BLOCK_WORDS = 20_000

# ``width`` is the length of ``middle`` for the shorter words in the block.
_BLOCK_KEY = ["head", "tail", "width"]
_OUTPUT_BATCH_ROWS = 10_000


def find_spelling_variants(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = 2, ratio: int = 10
) -> DataFrame:
    """Extract the words from each document and group them with :func:`group_variants`."""
    return group_variants(
        extract_word_occurrences(docs, min_length), min_length, min_count, ratio
    )


def extract_word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH, letter_pattern: str = LETTER
) -> DataFrame:
    """Return ``doc_id, word`` for each maximal run of at least ``min_length`` letters, lowercasing only A to Z.

    Null and empty texts produce no rows, texts and words are never truncated, and input rows are not deduplicated.
    Other columns are not read.
    """
    matches_sql = f"regexp_extract_all(text, {literal(f'{letter_pattern}{{{max(min_length, 1)},}}')}, 0)"
    translate_sql = f"translate(run, '{ascii_uppercase}', '{ascii_lowercase}')"
    lowercase_sql = f"if(octet_length(run) = length(run), lower(run), {translate_sql})"
    return (
        select_clean_texts(docs)
        .selectExpr("doc_id", f"explode({matches_sql}) AS run")
        .selectExpr("doc_id", f"{lowercase_sql} AS word")
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 2,
    ratio: int = 10,
    max_block_words: int = MAX_BLOCK_WORDS,
) -> DataFrame:
    """Aggregate word occurrences into one row per distinct ``word`` that meets ``min_length`` and ``min_count``.

    Two words are neighbors if they differ by one inserted, deleted or substituted code point. The output columns are:

    - ``word``: the word.
    - ``form``: its most frequent neighbor if that occurs at least ``ratio`` times as often, otherwise null.
    - ``root``: the last word in the chain of ``form`` links, or the word itself if ``form`` is null.
    - ``n``: the word's occurrence count.
    - ``n_near``: its number of neighbors.
    - ``form_n``: the occurrence count of ``form``.

    Ties go to the first word in code-point order. Null words are dropped, other columns are not read, and empty input
    produces no rows. ``max_block_words`` bounds memory use per task and never affects the result.
    """
    if ratio <= 1:
        raise ValueError(
            "A form must be commoner than its variant, so the ratio must be above 1."
        )
    counts = aggregate(occurrences.select("word"), ["word"], n="count(*)")
    # A single predicate prevents pushdown of the length filter, so it runs per distinct word, not per occurrence.
    vocabulary = materialize(
        counts.where(
            f"if(length(word) >= {max(min_length, 1)}, n, NULL) >= {min_count}"
        )
    )
    neighbor_stats = aggregate(
        _scan_blocks(_partition_into_blocks(vocabulary, max_block_words)),
        ["word"],
        n_near="sum(n_near)",
        best="min(struct(-best_n AS minus_n, best AS word))",
    )
    meets_ratio = f"-best.minus_n >= {ratio} * n"
    words = vocabulary.join(no_broadcast(neighbor_stats), "word", "left").selectExpr(
        "word",
        f"if({meets_ratio}, best.word, NULL) AS form",
        "n",
        "coalesce(n_near, 0) AS n_near",
        f"if({meets_ratio}, -best.minus_n, NULL) AS form_n",
    )
    words = materialize(words)
    with_roots = define(
        words.join(no_broadcast(_resolve_roots(words)), "word", "left"),
        root="coalesce(root, word)",
    )
    return with_roots.select("word", "form", "root", "n", "n_near", "form_n")


def _partition_into_blocks(vocabulary: DataFrame, max_block_words: int) -> DataFrame:
    """Partition words into blocks of at most ``max_block_words``. Width-1 blocks are bounded by the alphabet instead."""
    widths_sql = "explode(array(length(word), length(word) - 1)) AS width"
    pending = _split_blocks(
        vocabulary.selectExpr(
            "'' AS head", "'' AS tail", widths_sql, "word AS middle", "n"
        )
    )
    completed = []
    while True:
        block_sizes = aggregate(pending.where("width > 1"), _BLOCK_KEY, size="count(*)")
        oversized = materialize(block_sizes.where(f"size > {max_block_words}"))
        if oversized.isEmpty():
            return union_all([*completed, pending])
        completed.append(skew_join(pending, oversized, _BLOCK_KEY, "left_anti"))
        pending = materialize(
            _split_blocks(skew_join(pending, oversized, _BLOCK_KEY, "left_semi"))
        )


def _split_blocks(entries: DataFrame) -> DataFrame:
    """Assign each word to two narrower blocks by moving half of ``middle`` into ``head`` or ``tail``."""
    sub_blocks_sql = """array(
        struct(head || left(middle, half) AS head, tail, rest AS width, substr(middle, half + 1) AS middle),
        struct(head, right(middle, rest) || tail AS tail, half AS width, left(middle, length(middle) - rest) AS middle))
    """
    with_half_widths = define(
        entries, half="int(width DIV 2)", rest="width - int(width DIV 2)"
    )
    return with_half_widths.selectExpr(
        f"inline(if(width > 1, {sub_blocks_sql}, array(struct(head, tail, width, middle))))",
        "n",
    )


def _scan_blocks(entries: DataFrame) -> DataFrame:
    """Return one row per block for each ``word`` that has neighbors in that block.

    ``n_near`` is the neighbor count, ``best`` the most frequent neighbor, and ``best_n`` that neighbor's frequency.
    """

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        blocks = groupby(rows, key=lambda row: row[: len(_BLOCK_KEY)])
        results = (
            row
            for key, members in blocks
            for row in _find_neighbors_in_block(
                *key, [row[len(_BLOCK_KEY) :] for row in members]
            )
        )
        for output_rows in batched(results, _OUTPUT_BATCH_ROWS):
            yield pa.record_batch(
                [*map(pa.array, zip(*output_rows))],
                ["word", "n_near", "best", "best_n"],
            )

    sorted_entries = (
        entries.select(*_BLOCK_KEY, "middle", "n")
        .repartition(*_BLOCK_KEY)
        .sortWithinPartitions(*_BLOCK_KEY, "middle")
    )
    return sorted_entries.mapInArrow(
        scan_partition, "word string, n_near bigint, best string, best_n bigint"
    )


def _find_neighbors_in_block(
    head: str, tail: str, width: int, members: Sequence[tuple[str, int]]
) -> Iterator[tuple[str, int, str, int]]:
    if len(members) == 1:
        return
    middles, counts = zip(*members)
    words = [head + middle + tail for middle in middles]
    sorted_middles = SortedWords(middles)
    neighbor_counts, best_neighbors = Counter(), {}

    def record_neighbor(index: int, neighbor_index: int) -> None:
        neighbor_counts[index] += 1
        candidate = -counts[neighbor_index], words[neighbor_index]
        best_neighbors[index] = min(best_neighbors.get(index, candidate), candidate)

    for index, middle in enumerate(middles):
        for neighbor_index in (
            sorted_middles.one_edit_from(middle) if len(middle) == width else ()
        ):
            if len(middles[neighbor_index]) == width:
                record_neighbor(index, neighbor_index)
            elif not (tail and middles[neighbor_index].startswith(middle)):
                record_neighbor(index, neighbor_index)
                record_neighbor(neighbor_index, index)
    for index, (negated_count, best_word) in best_neighbors.items():
        yield words[index], neighbor_counts[index], best_word, -negated_count


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Return ``word, root`` for words with a ``form``, using pointer jumping to double the hops on each pass."""
    edges = words.where("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = edges.selectExpr("word AS root", "root AS further")
        joined = materialize(
            skew_join(edges, no_broadcast(next_hops), ["root"], "left")
        )
        edges = joined.selectExpr("word", "coalesce(further, root) AS root")
        if joined.where("further IS NOT NULL").isEmpty():
            return edges
