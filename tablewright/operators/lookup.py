"""Key lookups on large tables that avoid a full shuffle.

Key sets within the broadcast threshold are broadcast directly. Larger ones are encoded in a
fixed-size Bloom filter, and only the rows that pass it reach the exact join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tablewright.operators.positions import can_use_bitmap_index, filter_by_positions
from tablewright.operators.skew import skew_join
from tablewright.schema import INTEGER
from tablewright.session import get_setting
from tablewright.sources.scratch import materialize
from tablewright.sources.sizing import estimated_bytes, is_broadcastable

# Maximum number of 64-bit words in the Bloom filter, which caps the broadcast size.
_FILTER_WORDS = 2**22
_BITS_PER_KEY = 4

# Gives a false positive rate of about 4%. More keys per word raise the rate.
_KEYS_PER_WORD = 8


def should_use_bloom_filter(df: DataFrame) -> bool:
    """Return whether ``df`` is large enough for the shuffle savings to justify a Bloom filter."""
    return estimated_bytes(df) >= get_setting(df.sparkSession, "bloomFilterBytes")


def _filter_hash(keys_df: DataFrame) -> Column:
    """Return the key hash expression for the Bloom filter.

    Ids are assigned sequentially. When their count exceeds the filter's capacity, adjacent ids are
    bucketed into one entry, so even a filter built from a billion new ids rejects the old ones.
    """
    capacity = _FILTER_WORDS * _KEYS_PER_WORD
    id_cols = [field.name for field in keys_df.schema if field.dataType == INTEGER]
    if not id_cols or estimated_bytes(keys_df) <= capacity:
        return xxhash64(*keys_df.columns)
    low_bits = (keys_df.count() // capacity).bit_length()
    return xxhash64(
        *[shiftright(c, low_bits) if c in id_cols else c for c in keys_df.columns]
    )


def _bloom_join(
    df: DataFrame, keys_df: DataFrame, how: str, size: int | None = None
) -> DataFrame:
    """Return the rows that may (``left_semi``) or cannot (``left_anti``) match ``keys_df``."""
    if df.select(keys_df.columns).dtypes != keys_df.dtypes:
        raise TypeError(
            f"The keys {keys_df.columns} must have the same types on both sides."
        )
    key_hash = _filter_hash(keys_df)
    # Each group of six low hash bits selects a bit offset, and the remaining bits select the word.
    offsets = [
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets
    ]
    mask = reduce(Column.bitwiseOR, bits)
    word_idx = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(size or _FILTER_WORDS))

    bloom_filter = keys_df.groupBy(word_idx.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (col("_word") == word_idx) & (col("_bits").bitwiseAND(mask) == mask)
    return df.join(broadcast(bloom_filter), might_contain, how)


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows matching ``keys_df`` plus false positives, using a bounded-size broadcast."""
    return _bloom_join(df, keys_df.select(*keys), "left_semi")


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches for ``keys_df`` and definite non-matches.

    Both inputs must be materialized. ``df`` is not shuffled, and rows with the same key stay
    together. If it is small enough to broadcast, all its rows are returned as possible matches.
    """
    if is_broadcastable(df):
        return df, df.limit(0)
    keys_df = keys_df.select(*keys)
    size = min(2 * keys_df.count() // _KEYS_PER_WORD + 1, _FILTER_WORDS)
    candidates, unmatched = (
        _bloom_join(df, keys_df, how, size) for how in ("left_semi", "left_anti")
    )
    return candidates, unmatched


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized table into possible duplicates and rows with a definitely unique key.

    Only key hashes are shuffled. Null keys are treated as equal.
    """
    hashed = df.withColumn("_key", xxhash64(*keys))
    duplicate_hashes = (
        hashed.groupBy("_key").count().filter(col("count") > 1).select("_key")
    )
    candidates, unique_df = split_by_keys(
        hashed, materialize(duplicate_hashes, "repeated"), ["_key"]
    )
    return candidates.drop("_key"), unique_df.drop("_key")


def resolve_duplicates(
    df: DataFrame,
    keys: Sequence[Column | str],
    deduplicate: Callable[[DataFrame], DataFrame],
    position: str | None = None,
) -> DataFrame:
    """Return the same rows as ``deduplicate(df)`` with less shuffling.

    ``df`` must be materialized, and ``deduplicate`` must select one row per key. Only possible
    duplicates are passed to it, so for most rows only the key hash is shuffled. Since it compares
    the actual keys, hash collisions or a saturated filter affect performance but not correctness.

    If the selected rows can be indexed by ``position``, only the columns needed to select them are
    shuffled.
    """
    if is_broadcastable(df):
        return deduplicate(df)
    candidates, unique_df = split_duplicate_candidates(df, keys)
    if position and can_use_bitmap_index(df, position):
        return unique_df.unionByName(
            filter_by_positions(candidates, deduplicate(candidates), position)
        )
    return unique_df.unionByName(materialize(deduplicate(candidates), "chosen"))


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep all rows matching ``keys_df``, dropping as many others as possible without a shuffle.

    Rows with the same key are either all kept or all dropped.
    """
    keys_df = keys_df.select(*keys)
    if is_broadcastable(keys_df):
        return df.join(keys_df, list(keys), "left_semi").select(df.columns)
    return _bloom_join(df, keys_df, "left_semi") if should_use_bloom_filter(df) else df


def semi_join_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return exactly the rows whose key is in ``keys_df``. Null keys never match."""
    keys_df = keys_df.select(*keys)
    candidates = prefilter_by_keys(df, keys_df, keys)
    if is_broadcastable(keys_df):
        return candidates
    if should_use_bloom_filter(df):
        # Materialize so that hot key detection does not rescan the table.
        candidates = materialize(candidates, "candidates")
    return skew_join(candidates, keys_df.distinct(), keys, "left_semi").select(
        df.columns
    )


def anti_join_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return exactly the rows whose key is not in ``keys_df``.

    Both inputs must be materialized and have unique keys.
    """
    keys_df = keys_df.select(*keys)
    if is_broadcastable(keys_df) or not should_use_bloom_filter(df):
        return df.join(keys_df, list(keys), "left_anti").select(df.columns)
    return bloom_anti_join(df, keys_df, keys)


def bloom_anti_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform an exact anti-join that scans ``df`` twice but shuffles only the possible matches."""
    keys_df = keys_df.select(*keys)
    false_positives = _bloom_join(df, keys_df, "left_semi").join(
        keys_df, list(keys), "left_anti"
    )
    return _bloom_join(df, keys_df, "left_anti").unionByName(false_positives)
