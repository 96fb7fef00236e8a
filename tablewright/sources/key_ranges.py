"""File pruning for Parquet folders, based on per-file min/max key statistics.

A lookup opens only the files whose range contains a requested key, so its cost scales with the
requested keys rather than with the size of the table.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64
from pyspark.sql.types import StructType

from tablewright.operators.labelled import typed_literal, bisect_right
from tablewright.session import get_setting
from tablewright.sources import files
from tablewright.sources.parquet import empty_table
from tablewright.sources.sizing import input_bytes

_RANGE_STATS_FILE = "_RANGES"


def should_range_partition(df: DataFrame) -> bool:
    """Return whether the input is large enough for later lookups to benefit from file pruning."""
    return input_bytes(df) >= get_setting(df.sparkSession, "keyRangeBytes")


def partition_by_range(df: DataFrame, key: str) -> DataFrame:
    """Range-partition by a SQL expression, spreading hot keys across multiple partitions."""
    return df.repartitionByRange(expr(key), xxhash64(*df.columns))


def write_range_stats(
    stored_df: DataFrame, folder: str, key: str, id_col: str | None = None
) -> None:
    """Write the per-file min/max of an integer or string ``key`` and the maximum ``id_col``."""
    file_stats = (
        stored_df.groupBy(col("_metadata.file_name"))
        .agg(F.min(expr(key)), F.max(expr(key)), F.max(id_col or lit(0)))
        .collect()
    )
    range_stats = {
        "files": [row[:3] for row in file_stats if row[1] is not None],
        "highest_id": max((row[3] for row in file_stats), default=None),
    }
    files.write_marker(
        stored_df.sparkSession, f"{folder}/{_RANGE_STATS_FILE}", json.dumps(range_stats)
    )


def read_range_stats(spark: SparkSession, folder: str) -> dict | None:
    """Return the statistics from ``write_range_stats``, or ``None`` if the folder has none."""
    return json.loads(
        files.read_marker(spark, f"{folder}/{_RANGE_STATS_FILE}") or "null"
    )


def read_with_file_pruning(
    folders: Sequence[str], schema: StructType, key: str, probe_df: DataFrame
) -> DataFrame:
    """Read all files that may contain a ``key`` value from the materialized ``probe_df``.

    Only the minimum probe key between each pair of adjacent range boundaries is collected.
    """
    spark, paths, file_ranges = probe_df.sparkSession, [], []
    for folder in folders:
        if range_stats := read_range_stats(spark, folder):
            file_ranges += [
                (f"{folder}/{name}", low, high)
                for name, low, high in range_stats["files"]
            ]
        else:
            paths.append(folder)
    if file_ranges:
        keys_df = probe_df.select(expr(key).alias("key")).dropna()
        bounds = sorted({bound for _, *min_max in file_ranges for bound in min_max})
        bucket = bisect_right(
            col("key"),
            typed_literal(bounds, f"array<{keys_df.dtypes[0][1]}>"),
            len(bounds),
        )
        min_keys = sorted(
            row[1] for row in keys_df.groupBy(bucket).agg(F.min("key")).collect()
        )
        for path, low, high in file_ranges:
            index = bisect_left(min_keys, low)
            if index < len(min_keys) and min_keys[index] <= high:
                paths.append(path)
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )
