"""SentencePiece encoding and decoding, with a lookup table of distinct chunks for encoding.

No piece extends past the whitespace marker of the next word, so a marked word has the same token ids in any context.
The same holds at any other character pair that no piece spans, such as a letter and a newline; splitting there too
keeps punctuation and numbers from inflating the number of distinct words. The corpus is split at these boundaries
into *chunks*, each distinct chunk is tokenized once, and its ids are joined back to every occurrence.

The most frequent chunks would be hot keys in that join, so they are broadcast, up to a fixed size. The rest use a
shuffle join. Texts are never shuffled: a document is represented by indices into the table of common chunks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.llm.documents import row_key, select_clean_texts
from tablegate.llm.piece_model import SPACE_MARKER, PieceModel, load_piece_model
from tablegate.llm.ragged import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    slice_text_batches,
)
from tablegate.operators.frames import aggregate, skew_join, no_broadcast
from tablegate.runtime import materialize, scratch_folder, scratch_scope

# A chunk has at most one 4-byte id per byte, so the broadcast stays under 45 MB and is usually a fifth of that.
MAX_COMMON_CHUNKS = 2**18
MAX_COMMON_CHUNK_BYTES = 32
# Approximate number of chunks or ids a task expands at once. A single document is never split.
SLICE_ELEMENTS = 2**19

_RARE = -1
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode(
    docs: DataFrame,
    model_file: str,
    with_decoded: bool = False,
    n_common: int = MAX_COMMON_CHUNKS,
) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids`` (without BOS or EOS) and, optionally, the ``decoded`` text.

    Null or empty texts produce no ids. Rows with a null or duplicate ``doc_id`` are all encoded, other columns are
    not read, and empty input returns no rows. Each text is encoded in full by one task, regardless of length.
    ``n_common`` limits the number of broadcast chunks; it affects performance only, never the result.
    """
    spark = docs.sparkSession
    model = load_piece_model(model_file)
    texts = _mark_spaces(docs, model).select("text", row_key())
    scratch_dir = scratch_folder(spark)
    with scratch_scope(spark):
        chunk_table = materialize(_count_and_encode_chunks(texts, model))
        common_chunks = spark.sparkContext.broadcast(
            _collect_common_chunks(chunk_table, n_common)
        )
        indexed = _index_chunks(texts, model, common_chunks)
        rare = materialize(
            _lookup_rare_chunk_ids(indexed, chunk_table), into=scratch_dir
        )

    def assemble_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            sub_batch
            for batch in batches
            for sub_batch in _slice_list_batch(batch, "entries")
        ):
            entries = batch["entries"].flatten().to_numpy().copy()
            rare_ids = batch["rare_ids"].flatten().cast(common_chunks.value["ids"].type)
            entries[entries == _RARE] = len(common_chunks.value) + np.arange(
                len(rare_ids)
            )
            ids_per_chunk = pa.concat_arrays(
                [*common_chunks.value["ids"].chunks, rare_ids]
            ).take(entries)
            ids = to_list_array(
                ids_per_chunk.flatten(),
                _offsets(ids_per_chunk)[_offsets(batch["entries"])],
            )
            decoded = {"decoded": _decode(model, ids)} if with_decoded else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    joined = skew_join(indexed, no_broadcast(rare), ["row_key"], "left").select(
        "row_key.doc_id", "entries", "rare_ids"
    )
    return joined.mapInArrow(
        assemble_ids,
        "doc_id bigint, ids array<int>" + ", decoded string" * with_decoded,
    )


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and ``text``.

    Null lists, empty lists and control ids decode to empty text. Each invalid UTF-8 byte becomes U+FFFD. Null and
    out-of-vocabulary ids are skipped.
    """
    model = load_piece_model(model_file)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            sub_batch
            for batch in batches
            for sub_batch in _slice_list_batch(batch, "ids")
        ):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": _decode(model, batch["ids"])}
            )

    valid_ids_expr = f"filter(coalesce(ids, array()), id -> id BETWEEN 0 AND {len(model.surfaces) - 1})"
    id_lists = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", f"CAST({valid_ids_expr} AS array<int>) AS ids"
    )
    return id_lists.mapInArrow(decode_batches, "doc_id bigint, text string")


def build_chunk_table(docs: DataFrame, model_file: str) -> DataFrame:
    """Return each distinct ``chunk`` (UTF-8, with a space as the whitespace marker), its count ``n`` and ``ids``."""
    model = load_piece_model(model_file)
    return _count_and_encode_chunks(_mark_spaces(docs, model), model)


def _mark_spaces(docs: DataFrame, model: PieceModel) -> DataFrame:
    marked_expr = (
        f"concat('{' ' * model.dummy_prefix}', replace(text, '{SPACE_MARKER}', ' '))"
    )
    return select_clean_texts(docs).selectExpr(
        "doc_id", f"if(text = '', '', {marked_expr}) AS text"
    )


def _split_into_chunks(
    model: PieceModel, texts: pa.Array
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded chunks of all texts in order, and each text's offset into them."""
    data, text_offsets = flatten_bytes(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~model.crossable[data[:-1], data[1:]]
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, chunk_offsets).dictionary_encode(), np.searchsorted(
        chunk_offsets, text_offsets
    )


def _count_and_encode_chunks(texts: DataFrame, model: PieceModel) -> DataFrame:
    def count_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            chunks, _ = _split_into_chunks(model, batch["text"])
            yield pa.record_batch(
                {
                    "chunk": chunks.dictionary.cast(pa.binary()),
                    "n": np.bincount(chunks.indices),
                }
            )

    def encode_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [
                model.segment(chunk.decode()) for chunk in batch["chunk"].to_pylist()
            ]
            yield batch.append_column("ids", pa.array(ids, pa.list_(pa.int32())))

    counts = aggregate(
        texts.select("text").mapInArrow(count_chunks, "chunk binary, n bigint"),
        ["chunk"],
        n="sum(n)",
    )
    return counts.mapInArrow(encode_chunks, "chunk binary, n bigint, ids array<int>")


def _collect_common_chunks(chunk_table: DataFrame, n_common: int) -> pa.Table:
    """Collect at most ``n_common`` of the most frequent short chunks, using a histogram to pick the count threshold."""
    short_chunks = chunk_table.where(f"length(chunk) <= {MAX_COMMON_CHUNK_BYTES}")
    histogram = (
        short_chunks.groupBy("n").count().orderBy(F.desc("n")).limit(n_common).toArrow()
    )
    top_counts = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= n_common
    ]
    return (
        short_chunks.where(f"n >= {top_counts[-1]}" if len(top_counts) else "false")
        .select("chunk", "ids")
        .toArrow()
    )


def _index_chunks(
    texts: DataFrame, model: PieceModel, common_chunks: Broadcast
) -> DataFrame:
    """Map each text to its chunks' indices in the broadcast table (``entries``) and its unmatched chunks (``rare``)."""

    def index_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            chunks, offsets = _split_into_chunks(model, batch["text"])
            distinct = chunks.dictionary.cast(pa.binary())
            indices = chunks.indices.to_numpy()
            entries = (
                pc.index_in(distinct, common_chunks.value["chunk"])
                .fill_null(_RARE)
                .to_numpy()[indices]
            )
            rare = to_list_array(
                distinct.take(indices[entries == _RARE]),
                lengths_to_offsets(entries == _RARE)[offsets],
            )
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "entries": to_list_array(entries, offsets),
                    "rare": rare,
                }
            )

    key_type = texts.schema["row_key"].dataType.simpleString()
    return texts.mapInArrow(
        index_batches, f"row_key {key_type}, entries array<int>, rare array<binary>"
    )


def _lookup_rare_chunk_ids(indexed: DataFrame, chunk_table: DataFrame) -> DataFrame:
    """Return the token ids of each rare chunk per ``row_key``, in text order. Duplicate rows share one list."""
    rare_chunks = indexed.selectExpr("row_key", "posexplode(rare) AS (position, chunk)")
    joined = materialize(
        rare_chunks.join(no_broadcast(chunk_table), "chunk").select(
            "row_key", "position", "ids"
        )
    )
    return aggregate(
        joined,
        ["row_key"],
        rare_ids="sort_array(collect_set(struct(position, ids))).ids",
    )


def _slice_list_batch(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    slice_starts = np.flatnonzero(
        np.diff(_offsets(batch[column])[1:] // SLICE_ELEMENTS, prepend=-1)
    )
    return (batch[start:stop] for start, stop in pairwise([*slice_starts, len(batch)]))


def _offsets(lists: pa.Array) -> np.ndarray:
    return lengths_to_offsets(lists.value_lengths().to_numpy())


def _decode(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().to_numpy()
    data, byte_offsets = flatten_bytes(model.surfaces.take(ids))
    decoded = []
    for doc_start, doc_stop in pairwise(_offsets(id_lists)):
        is_control = model.is_control[ids[doc_start:doc_stop]]
        # Split at control ids so that bytes on either side do not combine into one character.
        boundaries = byte_offsets[
            [doc_start, *(doc_start + np.flatnonzero(is_control)), doc_stop]
        ]
        text = "".join(
            _decode_utf8(data[start:stop].tobytes())
            for start, stop in pairwise(boundaries)
        )
        has_prefix = (
            text
            and model.dummy_prefix
            and model.is_marked[ids[doc_start + is_control.argmin()]]
        )
        decoded.append(text[1:] if has_prefix else text)
    return pa.array(decoded, pa.string())


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))
