"""Test the built-in corpus queries against DuckDB, and the pipeline on synthetic cases."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

import corpus_pipeline
from tablewright.llm import queries, sql
from tablewright.llm.corpus import TABLES
from tablewright.llm.tokens import vocabulary_file
from tablewright.sources.data_folder import input_path
from tests.llm.support import generate_random_words
from tests.support import assert_same_rows, create_df, get_sample_data_dir

QUERIES_WITH_SQL = [
    queries.phrase_deduplication,
    queries.near_duplicate_components,
    queries.nearest_embeddings,
    queries.byte_deduplication,
    queries.benchmark_contamination,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_duckdb_on_sample_data(spark, query):
    data_dir = get_sample_data_dir("sf0.001")
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.execute(f"CREATE VIEW {table} AS FROM '{input_path(data_dir, table)}'")
        expected = conn.sql(sql.statement(query.__name__)).to_arrow_table()
    result = query(spark, data_dir)
    assert to_arrow_schema(result.schema.toNullable()) == expected.schema
    assert_same_rows(result, [tuple(row.values()) for row in expected.to_pylist()])


def write_corpus(spark, data_dir, **tables) -> str:
    for name in ("documents", "labels", "benchmark"):
        create_df(spark, tables.get(name, []), TABLES[name]).write.parquet(
            input_path(data_dir, name)
        )
    return str(data_dir)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(10)
    clean = {
        doc_id: " ".join(generate_random_words(rng, 80, 500)) for doc_id in range(60)
    }
    # The insult is synthetic test data.
    toxic = {
        doc_id: " ".join([*generate_random_words(rng, 40, 500), "nitwit"])
        for doc_id in range(60, 80)
    }
    leaked, unique = (" ".join(generate_random_words(rng, 60, 500)) for _ in range(2))
    injected = {
        80: clean[1],
        81: clean[2] + " w1 w2",
        82: f"{unique}|{clean[3][:300]}|",
        83: leaked,
        84: None,
    }
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in (clean | toxic | injected).items()
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=[*rows, *rows[:3], (None, unique, "en", "web", 1)],
        labels=[(doc_id, None, int(doc_id in toxic)) for doc_id in range(10, 75)],
        benchmark=[(1, leaked)],
    )

    result = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/sequences")
    sequences = (
        spark.read.parquet(f"{tmp_path}/sequences").orderBy("doc_id", "start").collect()
    )
    assert result.count() == len(sequences)
    tokens_by_doc = {}
    for row in sequences:
        tokens_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert texts == clean | {82: f"{unique}||", 84: ""}


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
