"""Predefined queries over ``corpus.TABLES``. Each takes ``(spark, data_dir)``.

Each query applies one operator to a whole table and returns digests instead of texts and token ids,
so that two runs can be compared row by row. Call the operator directly to get its full output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from tablewright.llm.corpus import read_corpus
from tablewright.llm.decontamination import measure_contamination
from tablewright.llm.near_duplicates import near_duplicate_groups
from tablewright.llm.packing import pack_by_length
from tablewright.llm.repeated_bytes import remove_repeated_bytes
from tablewright.llm.repeated_phrases import remove_repeated_phrases
from tablewright.llm.sharding import assign_shards
from tablewright.llm.token_files import read_token_files, write_token_files
from tablewright.llm.tokens import Encoder, vocabulary_file
from tablewright.llm.toxicity import train_toxicity
from tablewright.llm.voronoi_search import quantize, top_inner_products
from tablewright.sources.scratch import scratch_folder


def phrase_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word passages repeated anywhere in the corpus and hash the remaining text."""
    cleaned = remove_repeated_phrases(read_corpus(spark, data_dir), window=35)
    words = trim(regexp_replace("text", r"[\t-\r ]{2,}|[\t-\r]", " "))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2(words, 256).alias("kept_sha256")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 75% Jaccard similarity over five-word shingles."""
    return near_duplicate_groups(read_corpus(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other embeddings by inner product for every fiftieth embedding."""
    vectors = quantize(
        read_corpus(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    return top_inner_products(vectors.filter(col("id") % 50 == 0), vectors, k=5)


def byte_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document and hash the remaining bytes."""
    return remove_repeated_bytes(read_corpus(spark, data_dir), min_length=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels from training."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    score = train_toxicity(docs, labels.filter(~is_held_out)).score(col("text"))
    scored = docs.select("doc_id", is_held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def sequence_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Pack documents into sequences of up to 1,024 byte-level BPE tokens and checksum each one."""
    encoder = Encoder(vocabulary_file("byte_bpe_50k.json"), end_id=0)
    return pack_by_length(docs, encoder, max_length=1024, path=path).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        # Each chunk is its own sequence, so its offset is always 0.
        lit(0).cast("long").alias("offset"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into sequences with power-of-two lengths and return their digests."""
    return sequence_digests(read_corpus(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, keeping identical texts adjacent."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    docs = read_corpus(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    sharded = assign_shards(docs, 8, col("text_crc32"), col("doc_id"), col("size"))
    return sharded.select(
        *docs.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 13-gram from a benchmark item."""
    overlap = measure_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to Arrow token files, then read back and checksum each document."""
    folder = scratch_folder(spark, "tokens")
    encoder = Encoder(vocabulary_file("word_bpe_49k.json"), end_id=1)
    write_token_files(read_corpus(spark, data_dir), folder, encoder)
    tokenized_docs = read_token_files(spark, folder)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
