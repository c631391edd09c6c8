"""From raw documents to packed training sequences: filter, deduplicate, pseudonymise PII, tokenise and pack.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns, regardless of their names.
Every stage processes texts of any length without truncation, and returns no rows for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablegate.llm import near_duplicates, packing, pii, quality, queries, repeats
from tablegate.runtime import materialize_result

# Just under fifty words of prose, so that repeated passages longer than that are detected.
PASSAGE_BYTES = 256


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty ones) or come from a rejected host.

    Duplicate rows are either all kept or all dropped.
    """
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Documents without words are kept. Duplicate rows are reduced to one.
    """
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every long passage that occurs more than once, and drop the rows left without text.

    Null and empty texts are also dropped, as are long texts in duplicate rows, since they repeat each other.
    """
    return repeats.remove_repeats(docs, PASSAGE_BYTES).where("text <> ''")


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace names, addresses, numbers and secrets with surrogates, consistently across duplicate rows.

    Texts without PII, including null and empty ones, are unchanged.
    """
    return pii.replace_personal_data(
        docs, queries.get_or_create_surrogate_secret(spark)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a packed sequence.

    A null or empty text yields only the end token. Duplicate rows are all packed.
    """
    return packing.pack_pieces(
        packing.split_into_pieces(
            docs, queries.get_tokenizer_path(queries.BYTE_TOKENIZER)
        )
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeats),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""

    def run_stages() -> DataFrame:
        docs = queries.read_table(spark, sf_dir)
        for _, stage in STAGES[:-1]:
            docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_result(spark, run_stages)
