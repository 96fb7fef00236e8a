"""Range-partition rows into shards of nearly equal size, using splitters as in a sample sort.

Rows are sampled in proportion to their size, and quantiles of the sample split the key space into
many ranges per shard. Exact range sizes are then computed, and oversized ranges are resampled and
split again. A shard consists of consecutive ranges, and rows are numbered per range, so no task
sorts a whole shard. Only samples and range totals are collected to the driver, and both are bounded
by the number of ranges. Everything else uses DataFrame expressions.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    greatest,
    lit,
    pmod,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from tablewright.llm.steps import checkpoint_step
from tablewright.operators.labelled import typed_literal, bisect_right
from tablewright.session import shuffle_partitions
from tablewright.sources.scratch import scratch_scope

_RANGES_PER_SHARD = 128
_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 16

# Split a range again if it exceeds this multiple of the target range size.
_OVERSIZE_FACTOR = 2


def _range_index(
    sort_key: Column, splitters: list[str], sort_key_type: DataType
) -> Column:
    """Return the number of sorted, JSON-encoded splitters less than or equal to ``sort_key``."""
    splitter_array = from_json(
        lit(f"[{','.join(splitters)}]"), ArrayType(sort_key_type)
    )
    return bisect_right(sort_key, splitter_array, len(splitters))


def _collect_range_totals(ranged_df: DataFrame) -> list[Row]:
    """Collect exact totals for each non-empty range, sorted by range index."""
    totals = ranged_df.groupBy("range").agg(
        F.sum("size").alias("size"),
        count("*").alias("rows"),
        (F.min("place") < F.max("place")).alias("is_divisible"),
        xxhash64(F.min("place")["key"]).alias("first_key"),
        xxhash64(F.max("place")["key"]).alias("last_key"),
    )
    return sorted(totals.collect())


def _sample_splitters(
    ranged_df: DataFrame, oversized: list[Row], target_size: float, seed: int
) -> dict[int, list[str]]:
    """Sample new splitters within each oversized range, about ``target_size`` apart.

    A splitter sorts before all rows with its key, unless that key alone has filled a range.
    """
    spacing = target_size / _SAMPLES_PER_RANGE
    uniform = pmod(xxhash64("place", lit(seed)), lit(2**53)) / 2**53
    first_keys = {total.range: total.first_key for total in oversized}
    key = col("place.key")
    sample = (
        ranged_df.filter(uniform * spacing < col("size"))
        .filter(col("range").isin(list(first_keys)))
        .groupBy("range", "place")
        # Weight each sampled row by the number of bytes it represents.
        .agg(F.sum(greatest("size", lit(spacing))).alias("weight"))
        .orderBy("place")
        .select(
            "range", "weight", xxhash64(key), to_json(struct(key)), to_json("place")
        )
    )
    splitters = defaultdict(list)
    running_sizes = defaultdict(float)
    for range_id, weight, key_hash, key_splitter, row_splitter in sample.collect():
        if running_sizes[range_id] + weight > target_size:
            splitters[range_id].append(
                row_splitter if key_hash == first_keys[range_id] else key_splitter
            )
            running_sizes[range_id], first_keys[range_id] = 0, key_hash
        running_sizes[range_id] += weight
    return splitters


def _find_ranges(keys_df: DataFrame, num_ranges: int) -> tuple[list[str], list[Row]]:
    """Return the splitters and totals for about ``num_ranges`` ranges of equal size."""
    sort_key_type = keys_df.schema["place"].dataType
    splitters = []
    while True:
        ranged_df = keys_df.withColumn(
            "range", _range_index(col("place"), splitters, sort_key_type)
        )
        totals = _collect_range_totals(ranged_df)
        target_size = sum(total.size for total in totals) / num_ranges
        oversized = [
            t
            for t in totals
            if t.size > _OVERSIZE_FACTOR * target_size and t.is_divisible
        ]
        if not oversized:
            return splitters, totals
        new_splitters = _sample_splitters(
            ranged_df, oversized, target_size, seed=len(splitters)
        )
        merged = [*new_splitters[0]]
        for range_id, splitter in enumerate(splitters, 1):
            merged += [splitter, *new_splitters[range_id]]
        merged = list(dict.fromkeys(merged))
        if merged == splitters:
            return splitters, totals
        splitters = merged


def _shard_starts(totals: list[Row], num_shards: int, tolerance: float) -> list[int]:
    """Return the index in ``totals`` of each shard's first range."""
    offsets = list(accumulate((total.size for total in totals), initial=0))
    all_bounds = range(len(offsets))
    inner_bounds = [
        n for n, (a, b) in enumerate(pairwise(totals), 1) if a.last_key != b.first_key
    ]
    key_bounds = [0, *inner_bounds, len(totals)]
    shard_size = offsets[-1] / num_shards

    def find_nearest_bound(bounds, target: float) -> tuple[float, int]:
        index = bisect_left(bounds, target, key=offsets.__getitem__)
        return min(
            (abs(offsets[bound] - target), bound)
            for bound in bounds[max(index - 1, 0) : index + 1]
        )

    starts = []
    for shard in range(num_shards):
        error, bound = find_nearest_bound(key_bounds, shard * shard_size)
        if error > tolerance * shard_size:
            _, bound = find_nearest_bound(all_bounds, shard * shard_size)
        starts.append(bound)
    return sorted(starts)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: Column,
    tie_break: Column,
    size: Column,
    tolerance: float = 0.02,
) -> DataFrame:
    """Add a zero-based ``shard`` ID and ``slot``, the row's gapless zero-based index in its shard.

    Rows are assigned in order of ``key`` and then ``tie_break``, both numeric or string columns.
    Rows with the same key share a shard, unless that would move a boundary by more than
    ``tolerance`` times the shard size. A hot key, such as one covering a third of the table, is
    therefore split across shards.

    All rows are preserved. Nulls sort first, and a ``size`` that is null or below 1 counts as 1.
    Rows that tie on both columns get adjacent slots in the same shard. Rows are never split, so a
    very large row may leave adjacent shards empty. Existing ``shard`` and ``slot`` columns are
    replaced.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}.")
    sort_key = struct(key.alias("key"), tie_break.alias("tie_break"))
    keys_df = df.select(
        sort_key.alias("place"), greatest(size.cast("long"), lit(1)).alias("size")
    )
    num_ranges = max(
        num_shards * _RANGES_PER_SHARD,
        shuffle_partitions(df.sparkSession) * _RANGES_PER_TASK,
    )
    with scratch_scope():
        splitters, totals = _find_ranges(checkpoint_step(keys_df, "places"), num_ranges)

    assignments = [None] * (len(splitters) + 1)
    starts = _shard_starts(totals, num_shards, tolerance)
    for shard, (start, end) in enumerate(pairwise([*starts, len(totals)])):
        slot = 0
        for total in totals[start:end]:
            assignments[total.range] = {"shard": shard, "slot": slot}
            slot += total.rows

    ranged_df = df.select(struct("*").alias("row"), sort_key.alias("place")).withColumn(
        "range", _range_index(col("place"), splitters, keys_df.schema["place"].dataType)
    )
    assignment = typed_literal(assignments, "array<struct<shard: int, slot: bigint>>")[
        col("range")
    ]
    row_offset = row_number().over(Window.partitionBy("range").orderBy("place")) - 1
    data_columns = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return ranged_df.select(
        *[col("row")[name].alias(name) for name in data_columns],
        assignment["shard"].alias("shard"),
        (assignment["slot"] + row_offset).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new path, partitioned by shard, with no extra shuffle."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
