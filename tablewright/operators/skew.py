"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tablewright.session import get_setting, shuffle_partitions
from tablewright.sources.scratch import materialize
from tablewright.sources.sizing import is_broadcastable

# Expected number of sampled rows for a key at the ``hotKeyRows`` threshold.
_SAMPLES_PER_HOT_KEY = 200

# Salt buckets are sized so that this many fill an average shuffle partition.
_SALT_BUCKETS_PER_PARTITION = 8


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the ``xxhash64`` of each hot key to the number of buckets to split it into.

    Counts come from a sample of the key columns. They only affect how rows are distributed across
    tasks, so false positives and false negatives do not change query results.
    """
    if is_broadcastable(df):
        return {}
    min_rows = get_setting(df.sparkSession, "hotKeyRows")
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    # This also bounds the number of hot keys, since each must be larger than one bucket.
    num_buckets = shuffle_partitions(df.sparkSession) * _SALT_BUCKETS_PER_PARTITION
    counts = dict(
        df.select(xxhash64(*keys).alias("key"))
        .sample(fraction, seed=0)
        .rollup("key")
        .count()
        .filter(col("count") >= min_rows * fraction)
        .orderBy(desc("count"), "key")
        .take(num_buckets + 1)
    )
    bucket_size = counts.pop(None, 0) / num_buckets
    return {
        key: math.ceil(count / bucket_size)
        for key, count in counts.items()
        if count > bucket_size
    }


def _salt_bucket_count(keys: Sequence[str], hot_keys: dict[int, int]) -> Column:
    """Return the number of salt buckets for each row's key.

    Counts are rounded up to a power of two so that a few set lookups cover any number of hot keys.
    """
    hashes_by_count = defaultdict(list)
    for key_hash, num_buckets in hot_keys.items():
        hashes_by_count[1 << (num_buckets - 1).bit_length()].append(key_hash)
    cases = [
        when(xxhash64(*keys).isin(hashes_by_count[count]), count)
        for count in hashes_by_count
    ]
    return coalesce(*cases, lit(1))


def _equi_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join on ``keys``, prepending their hash if the first key is a struct, which is slow to sort."""
    is_struct = isinstance(left.schema[keys[0]].dataType, StructType)
    if not is_struct or left.select(*keys).dtypes != right.select(*keys).dtypes:
        return left.join(right, keys, how)
    left, right = (df.withColumn("_key_hash", xxhash64(*keys)) for df in (left, right))
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Perform an equi-join that tolerates arbitrary key skew in ``left``, including null keys.

    If ``right`` is within the broadcast threshold, it is joined directly and ``left`` is not shuffled.
    Otherwise hot keys are salted, and matching ``right`` rows are replicated once per salt bucket.
    The salt is derived from a row's values and partition ID, so even exact duplicates are spread
    out and the assignment is deterministic across task retries.

    Hot keys are detected in ``left``. Pass ``probe`` if it has the same keys and is cheaper to scan.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join cannot be salted on its left side.")
    keys = [on] if isinstance(on, str) else list(on)
    hot_keys = (
        {}
        if is_broadcastable(right)
        else detect_hot_keys(left if probe is None else probe, keys)
    )
    if not hot_keys:
        return _equi_join(left, right, keys, how)
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise TypeError(f"The join keys {keys} must have the same types on both sides.")
    num_buckets = _salt_bucket_count(keys, hot_keys)
    salt = pmod(F.hash(spark_partition_id(), *left.columns), num_buckets)
    salted_left = left.withColumn("_salt", when(num_buckets > 1, salt).otherwise(0))
    replicated_right = right.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return _equi_join(salted_left, replicated_right, [*keys, "_salt"], how).drop(
        "_salt"
    )


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner-join two materialized tables whose join key may be skewed on both sides.

    A key that produces more than ``hotKeyRows`` output rows is split into tiles of about that size.
    This distributes its output across tasks even if it has few input rows.
    """
    spark = left.sparkSession
    max_pairs = get_setting(spark, "hotKeyRows")
    left_counts, right_counts = (df.groupBy(key).count() for df in (left, right))
    tile_counts = (
        left_counts.toDF(key, "_across")
        .join(right_counts.toDF(key, "_down"), key)
        .filter(col("_across").cast("double") * col("_down") > max_pairs)
        .withColumns(
            {
                name: ceil(col(name) / math.sqrt(max_pairs))
                for name in ("_across", "_down")
            }
        )
    )
    if (tile_counts := materialize(tile_counts, "tiles")).isEmpty():
        return left.join(right, key)
    tile_keys = [key, "_across", "_down"]

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            skew_join(df, tile_counts, key, "left")
            .fillna(1, [salt_col, replica_col])
            .withColumn(salt_col, pmod(xxhash64(*df.columns), col(salt_col)))
            .withColumn(replica_col, explode(sequence(lit(0), col(replica_col) - 1)))
            # An explicit partition count stops AQE from coalescing partitions with little input.
            .repartition(shuffle_partitions(spark), *tile_keys)
        )

    joined_df = assign_tiles(left, "_across", "_down").join(
        assign_tiles(right, "_down", "_across"), tile_keys
    )
    return joined_df.drop("_across", "_down")


def with_group_totals(df: DataFrame, key: str, **aggs: Column) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a whole group to one task.

    ``df`` is scanned more than once, and ``key`` must be non-null.
    """
    group_totals = df.groupBy(key).agg(*[agg.alias(name) for name, agg in aggs.items()])
    return skew_join(df, group_totals, key)
