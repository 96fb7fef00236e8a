"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the corpus directory, which also holds the labels and the benchmark. All stages but
the last preserve the input columns. Handling of nulls, empty texts and duplicate ids follows each
stage's underlying operator. Rows with a null ``doc_id`` cannot be identified and are dropped in
the near-duplicate stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tablewright.llm.corpus import read_corpus, deduplicate_documents, exclude_documents
from tablewright.llm.decontamination import measure_contamination
from tablewright.llm.near_duplicates import near_duplicate_groups
from tablewright.llm.queries import sequence_digests
from tablewright.llm.repeated_bytes import without_repeated_bytes
from tablewright.llm.steps import checkpoint_result
from tablewright.llm.toxicity import train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled corpus and drop the documents it flags."""
    model = train_toxicity(
        read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "labels")
    )
    return docs.filter(model.score(col("text")) < 0.5)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest id."""
    duplicates = near_duplicate_groups(docs).filter(~col("kept"))
    return exclude_documents(deduplicate_documents(docs), duplicates)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left empty."""
    cleaned = without_repeated_bytes(docs)
    return cleaned.withColumn("n_chars", length("text").cast("long")).select(
        docs.columns
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark."""
    contaminated = measure_contamination(
        docs, read_corpus(spark, sf_dir, "benchmark")
    ).filter("contaminated")
    return exclude_documents(docs, contaminated)


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write sequences bucketed by length, to ``path`` if given, and return their digests."""
    return sequence_digests(docs, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, checkpointing between stages."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = checkpoint_result(spark, name, partial(stage, spark, docs, sf_dir))
    return pack(spark, docs, sf_dir, path)
