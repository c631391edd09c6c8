"""Helpers for reading document DataFrames and joining per-document results back to the original rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_clean_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(coalesce(text, '')) AS text"
    )


def row_key(*columns: str) -> Column:
    """Build a compact, non-null join key that distinguishes rows with the same id by their text and ``columns``."""
    content_hash = F.xxhash64("text", F.isnull("text"), *columns)
    # Nullable fields match the schema of a stored key, so joining the two can reuse an earlier shuffle on this key.
    return (
        F.struct("doc_id", content_hash)
        .cast("struct<doc_id: bigint, content: bigint>")
        .alias("row_key")
    )


def to_keyed_rows(docs: DataFrame, *keys: Column) -> DataFrame:
    """Select the keys and nest each full row in a ``row`` struct to avoid column name collisions."""
    return docs.select(*keys, F.struct("*").alias("row"))


def unpack_with_text(keyed_df: DataFrame, text: Column) -> DataFrame:
    """Unpack the output of :func:`to_keyed_rows`, replacing ``text`` and recomputing ``n_chars`` if present."""
    unpacked_df = keyed_df.select(
        F.col("row").withField("text", text).alias("row")
    ).select("row.*")
    if "n_chars" not in unpacked_df.columns:
        return unpacked_df
    return unpacked_df.withColumn(
        "n_chars", F.length("text").cast(unpacked_df.schema["n_chars"].dataType)
    )
