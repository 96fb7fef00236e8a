"""Fuzzy string matching that uses shared signatures to avoid an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    bit_count,
    bit_or,
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from tablewright.functions.text import character_ngrams
from tablewright.operators.components import star_edges
from tablewright.operators.skew import skew_join, tiled_join, with_group_totals
from tablewright.session import shuffle_partitions
from tablewright.sources.scratch import materialize

# Prevents floating-point error from rejecting a ratio that is exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9

# Columns holding the 64-bit words of a string's bitmap, in which each n-gram sets one bit.
_BITMAP_COLUMNS = ("bits_0", "bits_1", "bits_2", "bits_3")


def one_edit_edges(df: DataFrame, node_col: str, text_col: str) -> DataFrame:
    """Build edges connecting strings that differ by one inserted, deleted or substituted code point.

    Two strings have edit distance 1 if and only if they share a prefix and suffix around a gap of
    at most one code point. Prefix characters are hashed with their offset from the start and suffix
    characters with their offset from the end, so running XORs give a 128-bit signature for every
    gap in time linear in the string length. ``df`` must have one row per distinct string.
    """
    # The trailing empty token allows for an insertion at the end of the string.
    tokens = array_append(regexp_extract_all(text_col, lit("(?s)."), 0), "")
    characters = df.repartition(shuffle_partitions(df.sparkSession), node_col).select(
        node_col,
        length(text_col).alias("length"),
        posexplode(tokens).alias("at", "character"),
    )
    window = Window.partitionBy(node_col).orderBy("at")
    prefix_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    hash_cols = ("high", "low")
    empty_gap_hashes, char_gap_hashes = [], []
    for hash_col in hash_cols:
        prefix_hash = xxhash64(lit(f"{hash_col} head"), "character", "at")
        suffix_hash = xxhash64(
            lit(f"{hash_col} tail"), "character", col("length") - col("at")
        )
        prefix_delta = coalesce(
            bit_xor(prefix_hash.bitwiseXOR(suffix_hash)).over(prefix_window), lit(0)
        )
        signature = bit_xor(suffix_hash).over(full_window).bitwiseXOR(prefix_delta)
        empty_gap_hashes.append(signature.alias(hash_col))
        char_gap_hashes.append(signature.bitwiseXOR(suffix_hash).alias(hash_col))

    gap_hashes = array(struct(*empty_gap_hashes), struct(*char_gap_hashes))
    signatures = characters.select(node_col, gap_hashes.alias("holes")).select(
        node_col, inline("holes")
    )
    return star_edges(materialize(signatures, "signatures"), node_col, hash_cols)


def _jaccard(left: Column, right: Column) -> Column:
    overlap = size(array_intersect(left, right))
    return overlap / (size(left) + size(right) - overlap)


def _prefix_filter_ngrams(
    strings: DataFrame, blocking_keys: Sequence[str], threshold: float
) -> DataFrame:
    """Keep each string's n-grams that could be the rarest one it shares with a similar string.

    The required overlap must fit within that n-gram and the more frequent ones, counted in ``room``.
    It is a larger fraction of the smaller set, so ``leads`` flags the shorter prefix that applies to
    that set. This is the prefix filter of Xiao, Wang, Lin and Yu ("Efficient similarity joins for
    near duplicate detection", 2008), which has no false negatives. Each row also carries the bitmap
    of all its string's n-grams in ``_BITMAP_COLUMNS``.
    """
    ngrams = strings.withColumn("gram", explode("grams")).select(
        "spelling",
        size("grams").alias("size"),
        xxhash64(*blocking_keys, "gram").alias("gram"),
    )
    frequency_window = Window.partitionBy("spelling").orderBy(desc("uses"), "gram")
    full_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word_index = pmod(shiftright("gram", 6), lit(len(_BITMAP_COLUMNS)))
    bit_mask = expr("shiftleft(1L, int(gram & 63))")
    bitmap = {
        name: bit_or(when(word_index == index, bit_mask).otherwise(0)).over(full_window)
        for index, name in enumerate(_BITMAP_COLUMNS)
    }
    max_overlap_ratio = col("room") / col("size") + _ROUNDING_TOLERANCE
    return (
        with_group_totals(materialize(ngrams, "grams"), "gram", uses=count("*"))
        .withColumns({"room": row_number().over(frequency_window), **bitmap})
        .filter((max_overlap_ratio >= threshold) & (col("uses") > 1))
        .withColumn("leads", max_overlap_ratio >= 2 * threshold / (1 + threshold))
        .drop("uses")
    )


def _candidate_pairs(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Return distinct pairs of strings that share a prefix n-gram and could reach ``threshold``.

    Each differing bit between two bitmaps implies an n-gram that only one string has (Sandes,
    Teodoro and Melo, "Bitmap filter", 2020). This prunes nearly all chance matches during the join,
    before any pair is shuffled or materialized, and has no false negatives.
    """
    index_prefixes = prefixes.filter("leads").select(
        "gram", struct("spelling", "size", "room", *_BITMAP_COLUMNS).alias("leader")
    )
    hamming_dist = sum(
        bit_count(col(name).bitwiseXOR(col("leader")[name])) for name in _BITMAP_COLUMNS
    )
    bitmap_bound = shiftright(col("size") + col("leader.size") - hamming_dist, 1)
    max_overlap = least("room", "leader.room", bitmap_bound)
    max_jaccard = max_overlap / (col("size") + col("leader.size") - max_overlap)
    pair_cols = ["spelling", "leader.spelling"]
    return (
        tiled_join(prefixes, index_prefixes, "gram")
        .filter(
            (col("spelling") != col("leader.spelling"))
            & (max_jaccard + _ROUNDING_TOLERANCE >= threshold)
        )
        .select(least(*pair_cols).alias("left"), greatest(*pair_cols).alias("right"))
        .distinct()
    )


def find_similar_pairs(
    df: DataFrame,
    id_col: str,
    text_col: str,
    blocking_keys: Sequence[str],
    threshold: float,
    ngram_size: int = 3,
) -> DataFrame:
    """Return all ``(left_id, right_id, similarity)`` pairs with a similarity of at least ``threshold``.

    Only rows with equal ``blocking_keys`` are paired. Each distinct string is processed once and
    compared only with strings that share one of its rarest n-grams. The score is the exact Jaccard
    similarity of the character n-grams, and there are no false negatives.
    """
    records = (
        df.filter(length(text_col) >= ngram_size)
        .select(id_col, *blocking_keys, text_col)
        .dropna()
    )
    strings = materialize(
        records.groupBy(*blocking_keys, text_col).agg(F.min(id_col).alias("spelling"))
    )
    with_ngrams = strings.withColumn(
        "grams", character_ngrams(col(text_col), ngram_size)
    )
    ngram_sets = with_ngrams.select("spelling", "grams")
    prefixes = materialize(
        _prefix_filter_ngrams(with_ngrams, blocking_keys, threshold), "grams"
    )
    candidates = materialize(_candidate_pairs(prefixes, threshold), "candidates")

    joined_df = candidates
    for side in ("left", "right"):
        joined_df = skew_join(
            joined_df, ngram_sets.toDF(side, f"{side}_grams"), side, probe=candidates
        )
    similarity = _jaccard(col("left_grams"), col("right_grams")).alias("similarity")
    matches = joined_df.select("left", "right", similarity).filter(
        col("similarity") >= threshold
    )

    record_ids = materialize(
        skew_join(records, strings, [*blocking_keys, text_col]).select(
            "spelling", id_col
        )
    )
    duplicates = (
        record_ids.filter(col("spelling") != col(id_col)).select("spelling").distinct()
    )
    matches = matches.union(duplicates.select("spelling", "spelling", lit(1.0)))
    pairs = tiled_join(
        record_ids.toDF("left", "one"), materialize(matches, "pairs"), "left"
    )
    return (
        tiled_join(
            materialize(pairs, "pairs"), record_ids.toDF("right", "other"), "right"
        )
        .filter((col("left") != col("right")) | (col("one") < col("other")))
        .select(
            least("one", "other").alias("left_id"),
            greatest("one", "other").alias("right_id"),
            "similarity",
        )
    )
