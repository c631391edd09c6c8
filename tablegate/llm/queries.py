"""Corpus operators with production parameters, exposed as ``(spark, data_dir)`` queries over Parquet tables."""

from __future__ import annotations

import os
import secrets
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from tablegate.llm import (
    bpe,
    licenses,
    near_duplicates,
    neighbors,
    packing,
    pii,
    quality,
    repeats,
    sentence_pieces,
    token_counts,
)
from tablegate.paths import hadoop_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
SECRET_SETTING = "spark.tablegate.surrogates.secret"
SECRET_FILE = "_surrogate_secret"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def get_or_create_surrogate_secret(spark: SparkSession) -> str:
    """Return the secret from the session config, falling back to a random one persisted in the warehouse for reruns."""
    if configured := spark.conf.get(SECRET_SETTING, ""):
        return configured
    file_system, secret_path = hadoop_path(
        spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/{SECRET_FILE}"
    )
    if not file_system.exists(secret_path):
        with closing(file_system.create(secret_path, False)) as stream:
            file_system.setPermission(
                secret_path,
                spark._jvm.org.apache.hadoop.fs.permission.FsPermission("600"),
            )
            stream.writeBytes(f"{secrets.token_hex(32)}\n")
    with closing(file_system.open(secret_path)) as stream:
        return stream.readLine()


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by a Jaccard similarity of at least 0.8 over five-word shingles."""
    return near_duplicates.find_similarity_groups(read_table(spark, data_dir))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w FROM documents
), sets AS (
    SELECT doc_id, if(len(w) = 0, [], list_sort(list_distinct(
        [array_to_string(w[i:i + 4], ' ') FOR i IN generate_series(1, greatest(len(w) - 4, 1))]
    ))) AS shingles FROM words
), elements AS (
    SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM elements a JOIN elements b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT r.doc_id, l.other FROM reachable r JOIN links l ON l.doc_id = r.other
), components AS (
    SELECT doc_id, min(other) AS component_id, count(*) AS component_size FROM reachable GROUP BY doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, component_size,
    if(len(shingles) = 0, doc_id, min(doc_id) OVER (PARTITION BY shingles)) AS same_set_id
FROM sets JOIN components USING (doc_id)
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's placement in 2,048-token sequences, with a checksum instead of its token ids."""
    pieces = packing.split_into_pieces(
        read_table(spark, data_dir), get_tokenizer_path(BYTE_TOKENIZER)
    )
    return packing.pack_pieces(
        pieces.selectExpr(
            "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
        )
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the document-level and host-level filters."""
    return quality.evaluate_documents(read_table(spark, data_dir))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.encode(
        read_table(spark, data_dir),
        get_tokenizer_path(WORD_TOKENIZER),
        with_decoded=True,
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans of duplicate 400-byte substrings, plus the remaining content as a digest and as text.

    If a span boundary splits a character, its remaining bytes appear as U+FFFD in the text.
    """
    return repeats.find_repeats(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "spans",
        "make_valid_utf8(string(kept)) AS text",
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII replaced by surrogates."""
    return pii.build_surrogate_report(
        read_table(spark, data_dir), get_or_create_surrogate_secret(spark)
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and their positions."""
    return licenses.scan_licenses(read_table(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    counts = token_counts.count_tokens(
        read_table(spark, data_dir), get_tokenizer_path(WORD_TOKENIZER)
    )
    return counts.selectExpr("*", f"n_tokens > {packing.SEQUENCE_TOKENS} AS over_limit")


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth embedding, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbors.find_nearest_neighbors(
        embeddings.where("vec_id % 20 = 0"), embeddings
    )


def sentence_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    encoded = sentence_pieces.encode(
        read_table(spark, data_dir),
        get_tokenizer_path(PIECE_TOKENIZER),
        with_decoded=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
