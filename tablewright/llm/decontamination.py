"""Detect benchmark contamination using a positional index of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    transform,
    unhex,
)

from tablewright.llm.positional_index import (
    build_index,
    document_lengths,
    find_phrases,
    tokenize,
)
from tablewright.llm.steps import checkpoint_step, checkpoint_result
from tablewright.operators.skew import skew_join
from tablewright.sources.scratch import scratch_folder


def _benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Split items into sliding windows of ``width`` terms. Equal windows share a ``phrase_id``."""
    words = col("words")
    starts = sequence(lit(1), greatest(size(words) - width + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice(words, start, width))
    return (
        benchmark.select("item_id", tokenize(col("text")).alias("words"))
        .filter(size(words) > 0)
        .select("item_id", explode(windows).alias("terms"))
        .withColumn("phrase_id", unhex(md5(array_join("terms", " "))))
    )


def _count_covered_words(matches: DataFrame) -> DataFrame:
    """Count the words in each document that are covered by at least one match."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new = greatest(col("end") - greatest("start", prev_max_end), lit(0))
    return (
        matches.withColumn("fresh", n_new)
        .groupBy("doc_id")
        .agg(F.sum("fresh").alias("n_hit"))
    )


def measure_contamination_in_index(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Like ``measure_contamination``, but use a prebuilt index that benchmarks can share."""
    windows = checkpoint_step(_benchmark_windows(benchmark, window), "windows")
    phrases = checkpoint_step(
        windows.select("phrase_id", "terms").distinct(), "phrases"
    )
    matches = checkpoint_step(find_phrases(index, phrases, slop), "matches")
    matched_items = (
        skew_join(
            matches.select("phrase_id", "doc_id"),
            windows.drop("terms").distinct(),
            "phrase_id",
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    n_hit = coalesce("n_hit", lit(0))
    return (
        document_lengths(index)
        .join(_count_covered_words(matches), "doc_id", "left")
        .join(matched_items, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= percent * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Measure each document's n-gram overlap with a benchmark of ``(item_id, text)`` rows.

    Searches for every run of ``window`` words in an item, or the whole item if it is shorter,
    allowing up to ``slop`` intervening words. Returns ``doc_id``, ``n_words``, ``n_hit`` (words
    covered by a match) and the sorted ``item_ids`` that matched. A document is ``contaminated`` if
    ``n_hit`` is positive and at least ``percent`` percent of ``n_words``.

    Documents are normalized by ``select_texts``; those without words are never flagged. Items
    without words match nothing, duplicate items count once, and items with a null id count towards
    ``n_hit`` but are not listed. An empty benchmark flags no documents. The temporary index is
    deleted once the result is checkpointed.
    """
    spark = docs.sparkSession

    def index_and_search() -> DataFrame:
        index = build_index(docs, f"{scratch_folder(spark, 'index')}/postings")
        return measure_contamination_in_index(index, benchmark, window, percent, slop)

    return checkpoint_result(spark, "contamination", index_and_search)
