"""Referring to the rows of a stored table by one bit each, so that they need not be shuffled.

Integer positions, such as those of arrival, are marked in bitmaps of 64 neighbours. Within a fixed
limit the bitmaps are broadcast, and rows are picked or numbered exactly where they lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    lit,
    shiftright,
)

from tablewright.schema import INTEGER
from tablewright.sources.scratch import materialize
from tablewright.sources.sizing import is_broadcastable

# No more bitmaps than this are broadcast. A table that needs more is shuffled instead.
_MAX_BITMAPS = 2**22


def _shift_left(value: Column, bits: Column) -> Column:
    return call_function("shiftleft", value, bits.cast("int"))


def _place(position: str) -> Column:
    return col(position).bitwiseAND(63)


def _bit_mask(position: str) -> Column:
    return _shift_left(lit(1).cast("long"), _place(position))


def stretch(position: str) -> Column:
    """The number of the bitmap that holds a position. Bitmaps sort as their positions do."""
    return shiftright(position, 6)


def bitmap_rank(position: str) -> Column:
    """How many positions of the bitmap in ``_marks`` precede one that is marked in it."""
    return bit_count(_shift_left(col("_marks"), 63 - _place(position))) - 1


def build_bitmaps(df: DataFrame, position: str) -> DataFrame:
    """Per ``_stretch``, the positions in use as ``_marks``, and how many ``_rows`` have them."""
    return df.groupBy(stretch(position).alias("_stretch")).agg(
        bit_or(_bit_mask(position)).alias("_marks"), count("*").alias("_rows")
    )


def can_use_bitmap_index(table: DataFrame, position: str) -> bool:
    """Whether a stored table is large, and each row has a bit of its own in few enough bitmaps.

    That is not so if a position is null, repeats or is no integer, or if too many lie far apart.
    """
    if table.schema[position].dataType != INTEGER or is_broadcastable(table):
        return False
    is_faithful = bit_count("_marks").eqNullSafe(col("_rows"))
    needed, faulty = (
        build_bitmaps(table, position).agg(count("*"), count_if(~is_faithful)).first()
    )
    return not faulty and needed <= _MAX_BITMAPS


def filter_by_positions(
    table: DataFrame, wanted: DataFrame, position: str
) -> DataFrame:
    """The rows at the positions of ``wanted``. Both are parts of a table that ``is_markable``.

    Only the positions of ``wanted`` are computed, so its shuffles leave out what they do not need.
    """
    marks = materialize(build_bitmaps(wanted, position).drop("_rows"), "marks")
    is_marked = col("_marks").bitwiseAND(_bit_mask(position)) != 0
    in_stretch = col("_stretch") == stretch(position)
    return table.join(broadcast(marks), in_stretch & is_marked, "left_semi")
