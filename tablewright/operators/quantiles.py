"""Medians and quantiles per group, without holding a group's values in memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    percentile_approx,
    when,
)

from tablewright.operators.running import Running, with_running_aggregates
from tablewright.sources.scratch import materialize, materialize_if_large

# Decimals with up to this many significant digits round-trip through a double without loss.
_DOUBLE_DIGITS = 15


def lower_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's exact ``median`` (the lower middle value) and ``row_count``.

    Counts each distinct value, then picks the first whose cumulative count reaches half the total.
    """
    counts = materialize_if_large(
        df.dropna(subset=[*keys, value_col]).groupBy(*keys, value_col).count()
    )
    cumulative_counts = with_running_aggregates(
        counts,
        keys,
        [value_col],
        up_to=Running("sum", col("count"), "through"),
        above=Running("sum", col("count"), "after"),
    ).fillna({"above": 0})
    return (
        cumulative_counts.filter(col("up_to") >= col("above"))
        .groupBy(*keys)
        .agg(F.min(value_col).alias("median"), F.max("up_to").alias("row_count"))
    )


def approx_quantiles(
    df: DataFrame,
    key: str,
    value_col: str,
    quantiles: Mapping[str, float],
    accuracy: int = 2_000,
) -> DataFrame:
    """Compute each group's ``row_count`` and named quantiles of a decimal column with mergeable sketches.

    Each estimate is an actual value from the group, with a relative rank error of at most
    ``1 / accuracy``. The sketch stores doubles, so estimates that may have lost precision are
    joined back to the input to recover the original decimal.
    """
    decimal_type = df.schema[value_col].dataType
    as_double = col(value_col).cast("double")
    sketch = percentile_approx(as_double, list(quantiles.values()), accuracy)
    estimates = materialize(
        df.groupBy(key).agg(
            count(value_col).alias("row_count"),
            *[sketch[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )
    lossless_limit = 10.0 ** (_DOUBLE_DIGITS - decimal_type.scale)
    lossy_df = estimates.filter(
        array_max(array(*map(F.abs, quantiles))) >= lossless_limit
    )
    if lossy_df.isEmpty():
        return estimates.withColumns(
            {name: col(name).cast(decimal_type) for name in quantiles}
        )

    large_values = df.filter(F.abs(as_double) >= lossless_limit).select(
        col(key).alias("_key"), value_col
    )
    same_group = col("_key").eqNullSafe(col(key))
    originals = [
        F.min(when(as_double == col(name), col(value_col))) for name in quantiles
    ]
    recovered_df = (
        large_values.join(lossy_df, same_group)
        .groupBy("_key")
        .agg(array(*originals).alias("_"))
    )
    quantile_cols = [
        coalesce(col("_")[index], col(name).cast(decimal_type)).alias(name)
        for index, name in enumerate(quantiles)
    ]
    return estimates.join(recovered_df, same_group, "left").select(
        key, "row_count", *quantile_cols
    )
