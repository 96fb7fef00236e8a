"""Helpers for building labelled report rows."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count_if,
    from_json,
    get,
    inline,
    lit,
    named_struct,
    when,
)


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal of the given type as a single expression, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def bisect_right(value: Column, sorted_array: Column, length: int) -> Column:
    """Count the elements <= ``value`` in a sorted array of size ``length``, by binary search."""
    strides = [2**bit for bit in reversed(range(length.bit_length()))]
    return aggregate(
        typed_literal(strides, "array<int>"),
        lit(0),
        lambda low, stride: when(
            get(sorted_array, low + stride - 1) <= value, low + stride
        ).otherwise(low),
    )


def make_struct(**fields: Column | str | int | None) -> Column:
    """Build a struct from the given fields, treating non-Column values as literals."""
    return named_struct(*[lit(part) for field in fields.items() for part in field])


def explode_structs(structs: Iterable[Column]) -> Column:
    """Return a generator expression that explodes each input row into one row per struct."""
    return inline(array(*structs))


def summarize(df: DataFrame, structs: Iterable[Column]) -> DataFrame:
    """Compute one row per struct of aggregates in a single pass, even if the input is empty."""
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    stacked = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    return stacked.agg(*[F.max(name).alias(name) for name in stacked.columns])


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single row with each table's row count in a column named after the table."""
    combined = union_all(
        df.select(lit(name).alias("source")) for name, df in tables.items()
    )
    return combined.agg(
        *[count_if(col("source") == name).alias(name) for name in tables]
    )
