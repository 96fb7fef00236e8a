"""Running aggregates over ordered groups that may be too large for one task."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    least,
    struct,
    when,
    xxhash64,
)

from tablewright.operators.skew import detect_hot_keys, skew_join

# The most slices that hot groups are cut into.
_MAX_SLICES = 10_000


def _add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


# Each aggregate, with the function that combines two of its partial results.
_AGGREGATES: dict[str, tuple[Callable, Callable]] = {
    "sum": (F.sum, _add),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


@dataclass(frozen=True)
class Running:
    """An aggregate over the rows of a group ``before``, ``through`` or ``after`` the current one.

    The previous row is the ``max`` before of a struct that starts with the order column, and the
    next row its ``min`` after.
    """

    aggregate: Literal["sum", "min", "max"]
    value: Column
    rows: Literal["before", "through", "after"]

    def within(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        """The aggregate as an ordinary window expression."""
        last_row = Window.currentRow if self.rows == "through" else -1
        return self._over(self.value, keys, order, last_row)

    def carried(self, slice_total: Column, keys: Sequence[str]) -> Column:
        """What the other slices of a group contribute to every row of a slice."""
        return self._over(slice_total, keys, ["_slice"], -1)

    def _over(
        self, value: Column, keys: Sequence[str], order: Sequence[str], last: int
    ) -> Column:
        # A frame that runs to the end is recomputed for every row, so the order is reversed.
        direction = desc if self.rows == "after" else asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        aggregate, _ = _AGGREGATES[self.aggregate]
        return aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, last)
        )


def _with_slices(
    df: DataFrame, is_hot: Column, position: str, slices: int
) -> DataFrame:
    """Number the rows of hot groups by quantile of ``position``; all others get slice -1."""
    placed = df.withColumn("_position", col(position).cast("double"))
    steps = [step / slices for step in range(1, slices)]
    cuts = sorted(
        set(placed.filter(is_hot).approxQuantile("_position", steps, 0.25 / slices))
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *cuts, math.inf], inputCol="_position", outputCol="_bucket"
    )
    slice_number = when(is_hot, col("_bucket").cast("int")).otherwise(-1)
    return bucketizer.transform(placed).select(
        *df.columns, slice_number.alias("_slice")
    )


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **columns: Running
) -> DataFrame:
    """Add running aggregates per group, exactly as windows would give them.

    Hot groups are cut into slices along the first order column, which must be a number, not null
    and seldom tied within a group. Each slice runs its own window and is then combined with the
    total of the slices before it. Keys must not be null. A large ``df`` is read more than once.
    """
    hot = detect_hot_keys(df, keys)
    if not hot:
        return df.withColumns(
            {name: c.within(keys, order) for name, c in columns.items()}
        )

    is_hot = xxhash64(*keys).isin(list(hot))
    sliced = _with_slices(df, is_hot, order[0], min(sum(hot.values()), _MAX_SLICES))
    slice_key = [*keys, "_slice"]
    totals, carried, combined = [], [], []
    for name, column in columns.items():
        aggregate, combine = _AGGREGATES[column.aggregate]
        totals.append(aggregate(column.value).alias(name))
        carried.append(column.carried(col(name), keys).alias(f"_carried_{name}"))
        combined.append(combine(col(f"_carried_{name}"), col(name)).alias(name))

    carries = (
        sliced.filter(is_hot)
        .groupBy(*slice_key)
        .agg(*totals)
        .select(*slice_key, *carried)
    )
    within = sliced.withColumns(
        {name: c.within(slice_key, order) for name, c in columns.items()}
    )
    return within.join(carries, slice_key, "left").select(*df.columns, *combined)


def as_of_join(
    facts: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    day: str,
    tie_break: str,
    value: str,
) -> DataFrame:
    """Give each fact the ``value`` of its key's latest history row on or before its ``day``.

    Both sides name the key and date columns alike. Among history rows of one day the highest
    ``tie_break`` wins. Both sides are first reduced to one row per key and day, so the ordered
    step is bounded by the calendar and no fact is compared with a key's whole history.
    """
    point = [*keys, day]
    entries = history.select(*point, struct(day, tie_break, value).alias("_entry"))
    timeline = (
        entries.unionByName(facts.select(*point), allowMissingColumns=True)
        .dropna(subset=point)
        .groupBy(*point)
        .agg(F.max("_entry").alias("_entry"))
    )
    in_force = F.max("_entry").over(Window.partitionBy(*keys).orderBy(day))
    return skew_join(
        facts, timeline.select(*point, in_force[value].alias(value)), point, "left"
    )
