"""Survivorship rules for deduplication.

All rules are top-1 rankings. Spark also applies the rank limit on the map side, so each task
shuffles at most one row per key, regardless of the number of duplicates.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, struct, when

Columns = Sequence[Column | str]


def top_per_group(
    df: DataFrame, keys: Columns, order_by: Columns, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked from 1 in ``rank_col``. Null keys compare as equal."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def keep_first(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Return the first row per group, unchanged. ``order_by`` must break all ties between distinct rows."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def completeness_rank(
    priority_cols: Sequence[str], arrival_cols: Sequence[str]
) -> Column:
    """Build a sort key that is highest for rows with non-null ``priority_cols``, then the latest arrival.

    ``priority_cols`` are compared in order, not by the number of non-null values.
    """
    return struct(
        *[col(name).isNotNull().alias(f"has_{name}") for name in priority_cols],
        *arrival_cols,
    )


def keep_most_complete(
    df: DataFrame,
    keys: Columns,
    priority_cols: Sequence[str],
    arrival_cols: Sequence[str],
) -> DataFrame:
    """Return the row with the highest ``completeness_rank`` in each group."""
    return keep_first(df, keys, [completeness_rank(priority_cols, arrival_cols).desc()])


def most_complete_arrival(priority_cols: Sequence[str], arrival_col: str) -> Column:
    """Build an aggregate that finds ``arrival_col`` of a group's most complete row without sorting."""
    latest_by_pattern = []
    for pattern in product([True, False], repeat=len(priority_cols)):
        conditions = [
            col(name).isNotNull() == is_present
            for name, is_present in zip(priority_cols, pattern)
        ]
        latest_by_pattern.append(
            F.max(when(reduce(operator.and_, conditions), col(arrival_col)))
        )
    return coalesce(*latest_by_pattern)


def keep_latest(df: DataFrame, keys: Columns, version_cols: Sequence[str]) -> DataFrame:
    """Return the row with the highest version per group. Nulls are not filled from older versions."""
    return keep_first(df, keys, [desc(name) for name in version_cols])


def count_variants(
    df: DataFrame, keys: Columns, attributes: Sequence[str]
) -> DataFrame:
    """Count the rows for each key and attribute combination as ``variant_rows``."""
    return df.groupBy(*keys, *attributes).agg(count("*").alias("variant_rows"))


def keep_most_frequent(
    variants: DataFrame, keys: Columns, attributes: Sequence[str]
) -> DataFrame:
    """Return each key's most frequent combination from ``count_variants``, taking the lowest on ties."""
    return keep_first(variants, keys, [desc("variant_rows"), *attributes])


def most_frequent_variant(
    df: DataFrame, keys: Columns, attributes: Sequence[str]
) -> DataFrame:
    """Return each key's most frequent attribute combination, rather than the mode of each column."""
    return keep_most_frequent(count_variants(df, keys, attributes), keys, attributes)
