"""Suffix array construction on Spark with the DC3 algorithm (Kärkkäinen, Sanders and Burkhardt, 2006).

Positions are sampled with the difference cover {1, 2} modulo 3. Triples starting at those positions are sorted and
ranked, the resulting rank strings are suffix-sorted recursively, and the remaining suffixes are merged in. Multiple
strings are sorted together, and a suffix never extends past the end of its string. Every sort uses range partitioning
with position as the tiebreaker, so a frequent symbol does not skew all its occurrences into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tablegate.operators.frames import aggregate, define, skew_join, number_rows
from tablegate.runtime import materialize, materialize_result

SUFFIX_KEY = ["text_no", "index"]
END_SENTINEL = -1
# Sorted lists for the merge step, as (residues included, sort key, sign applied to a suffix's position in the list).
MERGE_LISTS = (
    ("0, 1", ("symbol", "rank_1", "0L"), 1),
    ("0, 2", ("symbol", "symbol_1", "rank_2"), 1),
    ("1, 2", ("rank", "0L", "0L"), 1),
    ("0", ("symbol", "rank_1", "0L"), -1),
    ("1", ("rank", "0L", "0L"), -1),
    ("2", ("rank", "0L", "0L"), -1),
)


def build_suffix_array(symbols: DataFrame, depth: int) -> DataFrame:
    """Return each suffix's 1-based position (``place``) when sorted by its first ``depth`` symbols.

    The order of ties is unspecified. ``symbols`` must have one row per ``text_no`` and ``index`` (0-based and
    contiguous), with a non-negative ``symbol``.
    """

    def compute() -> DataFrame:
        return number_rows(
            _rank_suffixes(symbols, depth, 1), [], ["rank", *SUFFIX_KEY], "place"
        ).drop("rank")

    return materialize_result(symbols.sparkSession, compute)


def assign_ordered_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate rows and assign each a non-negative ID that preserves their sort order."""
    sorted_df = (
        df.distinct().repartitionByRange(*df.columns).sortWithinPartitions(*df.columns)
    )
    return sorted_df.withColumn(id_column, F.monotonically_increasing_id())


def _rank_suffixes(symbols: DataFrame, depth: int, stride: int) -> DataFrame:
    """Assign each suffix a ``rank`` consistent with the lexicographic order of its first ``depth`` symbols.

    Suffixes keep their original index at every recursion level, where a string consists of every ``stride``-th index
    of a text.
    """
    window = _stride_window(stride)
    triple_columns = ["symbol", "symbol_1", "symbol_2"]
    triples = symbols.withColumns(
        {
            f"symbol_{offset}": F.lead("symbol", offset, END_SENTINEL).over(window)
            for offset in (1, 2)
        }
    )
    sample = triples if depth <= 3 else triples.where(f"index DIV {stride} % 3 > 0")
    triple_ranks = materialize(
        assign_ordered_ids(sample.select(*triple_columns), "rank")
    )
    sample_ranks = materialize(
        skew_join(sample, triple_ranks, triple_columns).select(*SUFFIX_KEY, "rank")
    )
    if depth <= 3:
        return sample_ranks
    if triple_ranks.count() < sample_ranks.count():
        sample_ranks = _rank_suffixes(
            sample_ranks.withColumnRenamed("rank", "symbol"), -(-depth // 3), 3 * stride
        )
    return materialize(_merge_ranks(symbols, sample_ranks, stride))


def _merge_ranks(symbols: DataFrame, sample_ranks: DataFrame, stride: int) -> DataFrame:
    """Rank all suffixes, given the ranks of the sampled ones.

    Suffixes from any two residue classes can be compared by at most two symbols and a sample rank, but no single sort
    key works for all three, so each pair of classes is sorted separately. A suffix appears in two of these lists.
    Summing its positions counts every smaller suffix once, except those in its own class, which are counted twice.
    Subtracting its position within its own class removes the double count.
    """
    window = _stride_window(stride)
    combined = symbols.unionByName(sample_ranks, allowMissingColumns=True).repartition(
        "text_no"
    )
    suffixes = aggregate(
        combined, SUFFIX_KEY, symbol="max(symbol)", rank="max(rank)"
    ).withColumns(
        {
            "symbol_1": F.lead("symbol", 1, END_SENTINEL).over(window),
            "rank_1": F.lead("rank", 1, END_SENTINEL).over(window),
            "rank_2": F.lead("rank", 2, END_SENTINEL).over(window),
        }
    )
    stack_args = ", ".join(
        f"{list_id}, residue IN ({residues}), {', '.join(sort_key)}, {sign}"
        for list_id, (residues, sort_key, sign) in enumerate(MERGE_LISTS)
    )
    stacked = define(suffixes, residue=f"index DIV {stride} % 3").selectExpr(
        *SUFFIX_KEY,
        f"stack({len(MERGE_LISTS)}, {stack_args}) AS (list, belongs, a, b, c, sign)",
    )
    numbered = number_rows(
        stacked.where("belongs").drop("belongs"),
        ["list"],
        ["a", "b", "c", *SUFFIX_KEY],
        "place",
    )
    return aggregate(numbered, SUFFIX_KEY, rank="sum(sign * place)")


def _stride_window(stride: int) -> WindowSpec:
    return Window.partitionBy("text_no", F.col("index") % stride).orderBy("index")
