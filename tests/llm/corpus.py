"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tablegate.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.helpers import create_df

TOKENIZERS = (BYTE_TOKENIZER, WORD_TOKENIZER)
# Extra columns whose names deliberately collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "digest",
    "size",
    "spans",
    "kept",
    "host",
    "ids",
    "length",
    "replacements",
    "_hash",
)
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, source string, n_chars bigint, "
    + ", ".join(f"{c} int" for c in CONFLICTING_COLUMNS)
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of id, text and optionally source."""
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def generate_text(seed: int, n_words: int) -> str:
    """Generate a string of random words, nearly all of them unique."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )
