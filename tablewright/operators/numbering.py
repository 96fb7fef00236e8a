"""Generate consecutive surrogate IDs without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
)

from tablewright.operators import positions
from tablewright.operators.labelled import typed_literal
from tablewright.sources.scratch import materialize


def _materialize_sorted_ranges(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition, sort and materialize rows so their positions are stable across task retries.

    ``_range`` is the partition ID, in sort order. ``_row`` is consecutive within each partition.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(sorted_df.withColumns(position_cols), "numbering")


def _lookup_by_range(values: Mapping[int, int]) -> Column:
    lookup = [values.get(index, 0) for index in range(max(values, default=0) + 1)]
    return typed_literal(lookup, "array<bigint>")[col("_range")]


def _with_start_offsets(
    blocks: DataFrame, order_by: Sequence[str], after: int
) -> DataFrame:
    """Add ``_start``, the first row number of each block, from the block sizes in ``_rows``."""
    sorted_df = _materialize_sorted_ranges(blocks, order_by)
    sizes = dict(sorted(sorted_df.groupBy("_range").sum("_rows").collect()))
    offsets = dict(zip(sizes, accumulate(sizes.values(), initial=after + 1)))
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy("_range").orderBy("_row")
    ) - col("_rows")
    return sorted_df.withColumn("_start", _lookup_by_range(offsets) + preceding_rows)


def _number_by_bitmap(
    df: DataFrame, id_col: str, position: str, after: int
) -> DataFrame:
    with_offsets = _with_start_offsets(
        positions.build_bitmaps(df, position), ["_stretch"], after
    )
    bitmaps = materialize(with_offsets.select("_stretch", "_marks", "_start"), "marks")
    return df.join(
        broadcast(bitmaps), col("_stretch") == positions.stretch(position)
    ).select(
        (col("_start") + positions.bitmap_rank(position)).alias(id_col), *df.columns
    )


def number_rows(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[Column | str],
    after: int = 0,
    stored: bool = False,
) -> DataFrame:
    """Prepend a column of consecutive IDs starting at ``after + 1``. ``order_by`` must have no ties.

    Each range partition is numbered independently. Only one summary row per partition is collected
    to the driver, to compute the offsets of subsequent partitions.

    Set ``stored`` if ``df`` is materialized or equally cheap to rescan. If ``order_by`` also names a
    single position column that supports a bitmap index, only the bitmaps are sorted and materialized.
    """
    is_single_column = len(order_by) == 1 and isinstance(order_by[0], str)
    if stored and is_single_column and positions.can_use_bitmap_index(df, order_by[0]):
        return _number_by_bitmap(df, id_col, order_by[0], after)
    sorted_df = _materialize_sorted_ranges(df, order_by)
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_row"), count("*")).collect()
    )
    offsets, next_id = {}, after + 1
    for partition_id, first_row, row_count in sorted(partition_stats):
        offsets[partition_id] = next_id - first_row
        next_id += row_count
    return sorted_df.select(
        (col("_row") + _lookup_by_range(offsets)).alias(id_col), *df.columns
    )


def number_rows_by_block(
    df: DataFrame, id_col: str, keys: Sequence[str], position: str, after: int = 0
) -> DataFrame:
    """Assign IDs like ``number_rows`` to materialized rows already in blocks, such as file splits.

    ``keys`` identify and order the blocks, and ``position`` must be consecutive within each block.
    Only one summary row per block is sorted, never the full table.
    """
    blocks = df.groupBy(*keys).agg(
        F.min(position).alias("_first"), count("*").alias("_rows")
    )
    offset = (col("_start") - col("_first")).alias("_offset")
    return df.join(
        _with_start_offsets(blocks, keys, after).select(*keys, offset), list(keys)
    ).select((col(position) + col("_offset")).alias(id_col), *df.columns)


def fill_missing_ids(
    df: DataFrame, id_col: str, order_by: Sequence[str], after: int
) -> DataFrame:
    """Fill null IDs using ``number_rows``, preserving existing IDs."""
    materialized_df = materialize(df, "edits")
    is_new = col(id_col).isNull()
    return materialized_df.filter(~is_new).unionByName(
        number_rows(
            materialized_df.filter(is_new).drop(id_col), id_col, order_by, after
        )
    )


def highest_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum ID, or 0 for an empty table."""
    max_row = df.select(id_col).dropna().orderBy(desc(id_col)).first()
    return max_row[id_col] if max_row else 0
