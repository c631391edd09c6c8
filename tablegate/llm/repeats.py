"""Exact substring deduplication: use a suffix array to remove every occurrence of long repeated substrings.

1. Deduplicate identical texts and mark them as fully repeated.
2. Split each text into phrases at its :mod:`~tablegate.llm.anchors`. Skip anchors with a unique core, which cannot be
   in a repeated window, and the interior of long periodic runs, which are represented by their ends.
3. Sort the suffixes of the phrase sequences with the difference-cover algorithm.
4. Compare adjacent suffixes byte by byte, forwards and backwards.
5. Two equal windows can still be separated by a suffix that differs only before the anchor. Compare the few windows
   where this can happen directly, which makes the result exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegate.llm.anchors import PHRASES_PER_WINDOW, Anchors
from tablegate.llm.documents import to_keyed_rows, unpack_with_text
from tablegate.llm.ragged import flatten_bytes
from tablegate.llm.suffix_array import (
    SUFFIX_KEY,
    assign_ordered_ids,
    build_suffix_array,
)
from tablegate.operators.frames import (
    aggregate,
    define,
    skew_join,
    no_broadcast,
    union_all,
)
from tablegate.runtime import materialize, materialize_result

WINDOW_BYTES = 400
# Number of suffix array entries per block when comparing adjacent suffixes.
BLOCK_SUFFIXES = 4096
TEXT_BYTES_SQL = "binary(coalesce(text, ''))"


def find_repeats(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal repeated byte ``spans`` and remaining bytes (``kept``).

    A byte is repeated if it is part of a ``window``-byte UTF-8 substring that also occurs elsewhere, in the same text
    or another. All occurrences count, including overlapping ones. Nothing is removed from null texts or texts shorter
    than the window, and long texts are searched in full. Duplicate rows count as repeats of each other. Other columns
    may have any name, and empty input returns no rows.
    """
    docs_with_spans = _with_spans(docs, window)
    remaining_bytes = F.coalesce(
        _remove_spans("binary"), F.expr("binary(coalesce(row.text, ''))")
    )
    return docs_with_spans.select(
        F.expr("bigint(row.doc_id) AS doc_id"),
        F.expr("bigint(coalesce(octet_length(row.text), 0)) AS n_bytes"),
        F.expr("coalesce(spans, array()) AS spans"),
        remaining_bytes.alias("kept"),
    )


def remove_repeats(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each text, preserving all rows and columns.

    Characters partially covered by a span are removed too. Fully repeated texts become empty, and nulls stay null.
    """
    return unpack_with_text(
        _with_spans(docs, window), F.coalesce(_remove_spans("string"), "row.text")
    )


def _with_spans(docs: DataFrame, window: int) -> DataFrame:
    digest = F.expr(f"{_digest(TEXT_BYTES_SQL)} AS digest")
    texts = docs.select(digest, F.expr(f"{TEXT_BYTES_SQL} AS text"))
    spans = materialize_result(
        docs.sparkSession, lambda: _find_repeated_spans(texts, Anchors(window))
    )
    return to_keyed_rows(docs, digest).join(no_broadcast(spans), "digest", "left")


def _find_repeated_spans(texts: DataFrame, anchors: Anchors) -> DataFrame:
    """Return the ``digest`` and merged ``spans`` of each distinct text that contains repeats."""
    anchored = anchors.find(
        define(texts, n_bytes="length(text)").where(f"n_bytes >= {anchors.window}")
    )
    first_exprs = {name: f"first({name})" for name in ("positions", "cores", "loops")}
    deduplicated = aggregate(
        anchored, ["digest", "n_bytes"], n="count(*)", **first_exprs
    )
    distinct_texts = materialize(
        define(deduplicated, text_no="monotonically_increasing_id()")
    )
    contexts = materialize(anchors.contexts(_with_shared_cores(texts, distinct_texts)))
    suffix_array = build_suffix_array(_rank_phrases(contexts), PHRASES_PER_WINDOW)
    matches = materialize(_compare_neighbors(contexts, suffix_array, anchors))
    long_matches = matches.where(f"n_before + n_after >= {anchors.window}")
    spans = [
        distinct_texts.where("n > 1").selectExpr(
            "text_no", "0 AS start", "n_bytes AS stop"
        ),
        distinct_texts.selectExpr("text_no", "inline(loops)"),
        long_matches.selectExpr(
            "text_no", "position - n_before AS start", "position + n_after AS stop"
        ),
        _find_nonadjacent_repeats(matches, contexts, anchors.window),
    ]
    return (
        _merged(union_all(spans))
        .join(distinct_texts, "text_no")
        .select("digest", "spans")
    )


def _with_shared_cores(texts: DataFrame, distinct_texts: DataFrame) -> DataFrame:
    """Return the distinct texts that have anchors with a repeated core, with those anchors' indices as ``chosen``."""
    anchors = distinct_texts.selectExpr(
        "text_no", "posexplode(cores) AS (number, core)"
    ).where("core IS NOT NULL")
    shared = aggregate(anchors, ["core"], n="count(*)").where("n > 1")
    selected = aggregate(
        skew_join(anchors, shared, ["core"]),
        ["text_no"],
        chosen="sort_array(collect_list(number))",
    )
    lookup = materialize(
        distinct_texts.join(selected, "text_no").select(
            "digest", "text_no", "positions", "chosen"
        )
    )
    return texts.dropDuplicates(["digest"]).join(no_broadcast(lookup), "digest")


def _rank_phrases(contexts: DataFrame) -> DataFrame:
    """Assign each phrase a ``symbol`` id that preserves lexicographic byte order."""
    phrases = contexts.selectExpr(
        *SUFFIX_KEY, "substring(after, 1, n_phrase) AS phrase"
    )
    symbols = materialize(
        define(
            assign_ordered_ids(phrases.select("phrase"), "symbol"),
            phrase=_digest("phrase"),
        )
    )
    return materialize(
        skew_join(define(phrases, phrase=_digest("phrase")), symbols, ["phrase"]).drop(
            "phrase"
        )
    )


def _compare_neighbors(
    contexts: DataFrame, suffix_array: DataFrame, anchors: Anchors
) -> DataFrame:
    """Count the matching bytes before and after the anchor for adjacent suffixes with equal cores.

    Returns two rows per pair, one for each suffix.
    """
    core_bytes = anchors.core

    def compare_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("place").combine_chunks().to_batches()[0]
        n_after = _common_prefix_lengths(block["after"])
        pair_indices = np.flatnonzero(n_after >= core_bytes)
        n_before = _common_prefix_lengths(pc.binary_reverse(block["before"]))[
            pair_indices
        ]
        pair_rows = block.take(np.append(pair_indices, pair_indices + 1))
        return pa.table(
            {
                **{
                    name: pair_rows[name]
                    for name in ("text_no", "index", "position", "core")
                },
                "pair": np.tile(block["place"].to_numpy()[pair_indices], 2),
                "n_owned": pc.binary_length(pair_rows["before"]).cast(pa.int32()),
                "n_before": np.tile(n_before, 2),
                "n_after": np.tile(n_after[pair_indices], 2),
            }
        )

    # Blocks overlap by one suffix: the first of each block is also the last of the previous block.
    block_expr = f"explode(sequence((place - 1) DIV {BLOCK_SUFFIXES}, place DIV {BLOCK_SUFFIXES}))"
    suffixes = define(
        contexts.join(suffix_array, SUFFIX_KEY),
        core=f"xxhash64(substring(after, 1, {core_bytes}))",
    )
    schema = "text_no long, index long, position int, core long, pair long, n_owned int, n_before int, n_after int"
    return (
        suffixes.selectExpr("*", f"{block_expr} AS block")
        .groupBy("block")
        .applyInArrow(compare_block, schema)
    )


def _common_prefix_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of the longest common prefix (LCP) of each value and the next."""
    data, offsets = flatten_bytes(values)
    lengths = np.diff(offsets)
    is_valid = np.arange(lengths.max() + 1) < lengths[:, None]
    padded = np.zeros(is_valid.shape, np.uint8)
    padded[is_valid] = data
    return (
        ((padded[1:] == padded[:-1]) & is_valid[1:] & is_valid[:-1])
        .argmin(axis=1)
        .astype(np.int32)
    )


def _find_nonadjacent_repeats(
    matches: DataFrame, contexts: DataFrame, window: int
) -> DataFrame:
    """Return the spans of equal windows whose suffixes are not adjacent in the suffix array.

    Adjacent suffixes *diverge* at a window if they match from the anchor to its end, but not back to its start. Equal
    windows not connected by a chain of adjacent matches are separated by two divergent pairs with the same core.
    """
    divergent = define(
        matches, least_lead=f"greatest(n_before + 1, {window} - n_after)"
    ).where("least_lead <= n_owned")
    cores = aggregate(divergent, ["core"], twice="min(pair) < max(pair)").where("twice")
    candidates = aggregate(
        skew_join(divergent, cores, ["core"]), SUFFIX_KEY, least_lead="min(least_lead)"
    )
    candidate_contexts = materialize(
        contexts.join(candidates, SUFFIX_KEY).hint("rebalance")
    )
    content = (
        f"concat(substring(before, -lead, lead), substring(after, 1, {window} - lead))"
    )
    leads = candidate_contexts.selectExpr(
        "*", "explode(sequence(least_lead, length(before))) AS lead"
    )
    windows = materialize(
        leads.selectExpr(
            "text_no", "position", "lead", f"{_digest(content)} AS content"
        )
    )
    repeated = aggregate(windows, ["content"], n="count(*)").where("n > 1")
    return aggregate(
        skew_join(windows, repeated, ["content"]),
        ["text_no", "position"],
        start="position - max(lead)",
        stop=f"position - min(lead) + {window}",
    ).drop("position")


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text."""
    by_text = Window.partitionBy("text_no").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        by_text.rowsBetween(Window.unboundedPreceding, -1)
    )
    marked = spans.withColumn(
        "opens", F.when(prev_max_stop >= F.col("start"), None).otherwise(F.col("start"))
    )
    runs = aggregate(
        marked.withColumn("start", F.max("opens").over(by_text)),
        ["text_no", "start"],
        stop="max(stop)",
    )
    return aggregate(runs, ["text_no"], spans="sort_array(collect_list((start, stop)))")


def _remove_spans(data_type: str) -> Column:
    """Return each row's text with its spans removed, as a ``binary`` or ``string`` column.

    The result is null for rows without spans, whose text is not sent to the Python worker.
    """

    def strip_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
        starts = [0, *(span["stop"] for span in spans)]
        stops = [*(span["start"] for span in spans), len(text)]
        parts = (text[start:stop] for start, stop in zip(starts, stops))
        return b"".join(
            parts
            if data_type == "binary"
            else (part.decode(errors="ignore").encode() for part in parts)
        )

    @F.arrow_udf(data_type)
    def strip_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        stripped = [
            ranges and strip_spans(text.as_py(), ranges)
            for text, ranges in zip(texts, spans.to_pylist())
        ]
        return pa.array(stripped, pa.type_for_alias(data_type))

    return strip_spans_udf(F.expr("if(spans IS NULL, NULL, binary(row.text))"), "spans")


def _digest(content: str) -> str:
    return f"unhex(left(sha2({content}, 256), 32))"
