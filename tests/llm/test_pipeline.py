"""Integration tests for the queries and the corpus pipeline on sample tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tablegate.llm import queries
from tests.helpers import collect_multiset
from tests.llm.corpus import documents, generate_text


def test_near_duplicate_groups_match_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{data_dir}/sf0.01/documents.parquet'"
        )
        expected = Counter(connection.sql(queries.NEAR_DUPLICATE_GROUPS_SQL).fetchall())
    assert (
        collect_multiset(queries.near_duplicate_groups(spark, str(data_dir / "sf0.01")))
        == expected
    )


def test_recall_on_sample_embeddings(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    scores = np.where(ids[:, None] == ids, -np.inf, vectors @ vectors.T)
    ground_truth = {
        (ids[row], neighbor)
        for row in np.flatnonzero(ids % 20 == 0)
        for neighbor in ids[np.argsort(-scores[row])[:20]]
    }
    neighbors = collect_multiset(
        queries.embedding_neighbors(spark, str(data_dir / "sf0.1")),
        "query_id",
        "vec_id",
    )
    assert len(neighbors) == len(ground_truth) and len(
        ground_truth & neighbors.keys()
    ) >= 0.95 * len(ground_truth)


def test_pipeline_applies_each_stage_to_previous_stage_output(spark, tmp_path):
    # The email address is synthetic test data.
    passage = generate_text(0, 52)
    email = "kim@example.org"
    texts = [
        generate_text(1, 3000),
        generate_text(1, 3000),
        generate_text(1, 3000) + " more",
        "too short",
        None,
        f"{generate_text(2, 80)}:{passage}!{generate_text(3, 30)}",
        f"{generate_text(4, 80)};{passage}?{generate_text(5, 30)}",
        f"{generate_text(6, 60)} {email}",
    ]
    table = {
        "doc_id": range(len(texts)),
        "text": texts,
        "source": [f"host{n % 3}" for n in range(len(texts))],
    }
    pq.write_table(pa.table(table), tmp_path / "documents.parquet")
    token_ids_by_doc = defaultdict(list)
    for piece in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
        assert piece.offset + piece.length <= 2048
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.BYTE_TOKENIZER))
    decoded_texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    prefix, surrogate = decoded_texts.pop(7).rsplit(" ", 1)
    assert prefix == generate_text(6, 60) and "@" in surrogate and surrogate != email
    assert decoded_texts == {
        0: texts[0],
        5: texts[5].replace(passage, ""),
        6: texts[6].replace(passage, ""),
    }


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", {None: 1, 3: 2, 4: 1}),
        ("near_duplicates", {None: 1, 1: 1, 2: 1, 3: 1, 4: 1}),
        ("repeated_passages", {None: 1, 4: 1}),
        ("personal_data", {None: 1, 1: 1, 2: 1, 3: 2, 4: 1}),
        ("packing", {None: 1, 1: 1, 2: 1, 3: 2, 4: 1}),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, name, ids):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        (None, generate_text(1, 70)),
        (1, None),
        (2, ""),
        (3, generate_text(2, 70)),
        (3, generate_text(2, 70)),
        (4, generate_text(3, 60_000)),
    ]
    docs = documents(spark, rows)
    result_df = stage(spark, docs, "")
    if name == "packing":
        result_df = result_df.where("piece = 0")
    else:
        assert result_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in result_df.collect()) == ids
    assert stage(spark, documents(spark, []), "").isEmpty()
