"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import LARGE_SCALE_CONFIG, create_df

# Also split groups across Arrow batches, as happens with large partitions.
SMALL_BATCH_CONFIG = {
    **LARGE_SCALE_CONFIG,
    "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "start",
    "length",
    "spans",
    "kept",
    "position",
    "score",
    "n_words",
    "tile",
    "place",
)

EDGE_CASE_TEXTS = {
    -(2**63): None,
    -7: "",
    -6: " \t\n\x0b\x0c\r ",
    -5: "one",
    -4: "Ünï cödé 中文 \U0001f375 \x00 end",
    2**63 - 1: None,
}


def generate_random_words(
    rng: random.Random, count: int, vocab_size: int = 5_000
) -> list[str]:
    """Return ``count`` random words."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def create_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Create a documents DataFrame with duplicate rows, null ids and conflicting column names."""
    rows = list(texts.items())
    rows += [*rows[::7], *[(doc_id, None) for doc_id, _ in rows[::11]]]
    rows += [(None, text) for _, text in rows[-20:]]
    df = create_df(spark, rows, "doc_id long, text string")
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
