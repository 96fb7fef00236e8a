"""A Parquet-backed positional inverted index with phrase and proximity search on plain DataFrames.

Each input partition becomes one segment with postings sorted by term, so building the index needs
no shuffle. A search finds candidates by intersecting the postings of each phrase's two rarest
terms, shifted by their offsets in the phrase. The long posting lists of common terms are then
checked only near those candidates. Bounded-size Bloom filters prune postings before any shuffle,
and the final step compares the actual terms.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)
from pyspark.sql.types import StructType

from tablewright.llm.corpus import select_texts
from tablewright.llm.steps import checkpoint_step
from tablewright.operators.lookup import apply_bloom_filter
from tablewright.operators.skew import skew_join
from tablewright.sources.parquet import read_table

_POSTING_SCHEMA = "term_key int, term string, doc_id bigint, position int"

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Sentinel for the position after a document's last word. Safe because words are never empty.
_END_TERM = ""

# Postings near a candidate are selected in buckets of 2**4 positions.
_POSITION_BUCKET_BITS = 4


def _split_words(text: Column) -> Column:
    return array_remove(split(text, _SEPARATORS), "")


def _ascii_lower(word: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is faster, but would also change non-ASCII letters."""
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(word) == length(word), lower(word)).otherwise(translated)


def tokenize(text: Column) -> Column:
    """Split text into index terms. Splitting and lowercasing apply only to ASCII characters."""
    return transform(_split_words(text), _ascii_lower)


def open_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the postings written by ``build_index``."""
    return read_table(spark, path, StructType.fromDDL(_POSTING_SCHEMA))


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Write a posting for every word of every document to a new folder, and return the postings.

    Documents are normalized by ``select_texts``. Those without words are indexed with length 0.
    """
    words = posexplode(array_append(_split_words(col("text")), _END_TERM)).alias(
        "position", "word"
    )
    (
        select_texts(docs)
        .select("doc_id", words)
        .select(_ascii_lower(col("word")).alias("term"), "doc_id", "position")
        .select(F.hash("term").alias("term_key"), "*")
        # A single integer key enables radix sort, several times faster than sorting by term.
        .sortWithinPartitions("term_key")
        .write.parquet(path)
    )
    return open_index(docs.sparkSession, path)


def document_lengths(index: DataFrame) -> DataFrame:
    """Return the word count, ``n_words``, of each indexed ``doc_id``."""
    is_end = (col("term_key") == F.hash(lit(_END_TERM))) & (col("term") == _END_TERM)
    return index.filter(is_end).select(
        "doc_id", col("position").cast("long").alias("n_words")
    )


def _expand_positions(position: Column, slop: int) -> Column:
    return explode(sequence(position - slop, position + slop)) if slop else position


def _rarest_terms(index: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the ``first`` and ``second`` rarest terms of phrases whose terms are all indexed."""
    counts = apply_bloom_filter(index, terms, ["term_key"]).groupBy("term_key").count()
    term = struct(coalesce("count", lit(0)).alias("count"), "term_key", "offset")
    ranked = (
        skew_join(terms, checkpoint_step(counts, "term-counts"), "term_key", "left")
        .groupBy("phrase_id")
        .agg(sort_array(collect_list(term)).alias("terms"))
    )
    first = get("terms", 0)
    second = get("terms", 1)
    return ranked.filter(first["count"] > 0).select(
        "phrase_id", first.alias("first"), coalesce(second, first).alias("second")
    )


def _candidates(index: DataFrame, rarest: DataFrame, slop: int) -> DataFrame:
    """Find candidate start positions (``origin``) for each phrase from its two rarest terms."""
    keys = rarest.select(
        explode(array("first.term_key", "second.term_key")).alias("term_key")
    )
    postings = checkpoint_step(
        apply_bloom_filter(index.drop("term"), keys, ["term_key"]), "rare-postings"
    )
    return (
        skew_join(postings, rarest.select("phrase_id", "first.*", "second"), "term_key")
        .select(
            "phrase_id",
            "doc_id",
            (col("position") - col("offset")).alias("origin"),
            "second.*",
        )
        .withColumn("position", _expand_positions(col("origin") + col("offset"), slop))
        .join(postings, ["doc_id", "position", "term_key"], "left_semi")
        .select("phrase_id", "doc_id", "origin")
    )


def _shortest_matches(term_hits: DataFrame, slop: int) -> DataFrame:
    """Build matches around each origin by greedily taking the next occurrence of each term."""
    occurrences = collect_set(struct("offset", "position")).alias("sightings")
    grouped = term_hits.groupBy("phrase_id", "doc_id", "origin", "n_terms").agg(
        occurrences
    )

    def find_positions(offset: Column, min_pos: Column) -> Column:
        hits = F.filter(
            "sightings", lambda x: (x["offset"] == offset) & (x["position"] >= min_pos)
        )
        return hits["position"]

    def extend_match(end: Column, offset: Column) -> Column:
        return array_min(find_positions(offset, end)) + 1

    start, n_terms = col("start"), col("n_terms")
    return (
        grouped.withColumn("start", explode(find_positions(lit(0), lit(0))))
        .filter(start <= col("origin"))
        .withColumn(
            "end", aggregate(sequence(lit(0), n_terms - 1), start, extend_match)
        )
        .withColumn("gaps", col("end") - start - n_terms)
        .filter(col("gaps") <= slop)
        .select("phrase_id", "doc_id", "start", "end", "gaps")
    )


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find all in-order matches of each phrase, allowing up to ``slop`` intervening words.

    ``phrases`` is scanned several times, and must have a unique ``phrase_id`` and ``terms`` from
    ``tokenize``. Returns ``phrase_id``, ``doc_id``, the ``start`` and ``end`` (exclusive)
    positions, and ``gaps`` (intervening words, 0 for an exact match). Only the shortest match for
    each start position is returned. A null or empty phrase matches nothing.
    """
    terms = phrases.select(
        "phrase_id",
        size("terms").alias("n_terms"),
        posexplode("terms").alias("offset", "term"),
    )
    rarest = checkpoint_step(
        _rarest_terms(index, terms.withColumn("term_key", F.hash("term"))), "rarest"
    )
    candidates = checkpoint_step(_candidates(index, rarest, slop), "candidates")

    position_bucket = shiftright("position", _POSITION_BUCKET_BITS)
    probes = skew_join(candidates, terms, "phrase_id").withColumn(
        "position", _expand_positions(col("origin") + col("offset"), slop)
    )
    probes = checkpoint_step(probes, "wanted-postings")
    nearby_postings = apply_bloom_filter(
        index.withColumn("stretch", position_bucket),
        probes.withColumn("stretch", position_bucket),
        ["doc_id", "stretch"],
    )
    matches = _shortest_matches(
        probes.join(nearby_postings, ["doc_id", "position", "term"]), slop
    )
    return matches.distinct() if slop else matches
