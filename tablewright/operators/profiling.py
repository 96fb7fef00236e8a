"""Data quality profiling. Each profile covers all its columns in one scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    pmod,
    struct,
    trim,
    try_divide,
    when,
    xxhash64,
)

from tablewright.functions.amounts import total_count
from tablewright.functions.noise import seeded_hash
from tablewright.functions.text import row_hash, join_matching_names, shape
from tablewright.operators.labelled import explode_structs, make_struct, summarize
from tablewright.operators.survivors import top_per_group
from tablewright.session import shuffle_partitions
from tablewright.sources.scratch import materialize


def count_exact_duplicates(
    df: DataFrame, columns: Sequence[str], id_col: str
) -> DataFrame:
    """Return one row of exact duplicate counts, with and without the ID in the comparison.

    Non-ID columns must be strings. Only their ``row_hash`` is shuffled, regardless of row width.
    """
    content_hash = row_hash([col(name) for name in columns if name != id_col]).alias(
        "content"
    )
    counts_by_hash = (
        df.groupBy(content_hash, id_col)
        .count()
        .groupBy("content")
        .agg(F.sum("count").alias("rows"), count("*").alias("ids"))
    )
    total_rows = total_count("rows")
    return counts_by_hash.agg(
        total_rows.alias("total_rows"),
        (total_rows - total_count("ids")).alias("surplus_with_id"),
        (total_rows - count("*")).alias("surplus_without_id"),
    )


def missing_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null, blank and ``N/A`` counts and the overall missing rate per string column."""

    def profile_column(name: str) -> Column:
        trimmed = trim(name)
        counts = {
            "null_rows": count_if(trimmed.isNull()),
            "blank_rows": count_if(trimmed == ""),
            "na_rows": count_if(trimmed.isin("N/A", "N/a", "n/A", "n/a")),
        }
        missing_rate = try_divide(sum(counts.values()), count("*"))
        return make_struct(field_name=name, **counts, missing_share=missing_rate)

    return summarize(df, map(profile_column, columns))


def profile_formats(
    df: DataFrame, columns: Sequence[str], arrival_col: str
) -> DataFrame:
    """Return the row count and earliest example of each digit/letter pattern per string column.

    Examples are joined in afterwards because aggregating strings would force a sort-based aggregate.
    """
    values = df.select(
        arrival_col,
        explode_structs(make_struct(field_name=c, value=col(c)) for c in columns),
    )
    patterns = materialize(
        values.dropna(subset="value")
        .groupBy("field_name", shape(col("value")).alias("shape"))
        .agg(count("*").alias("row_count"), F.min(arrival_col).alias(arrival_col)),
        "shapes",
    )
    example = coalesce(*[when(col("field_name") == c, col(c)) for c in columns])
    return df.join(patterns, arrival_col).select(
        *patterns.drop(arrival_col).columns, example.alias("example")
    )


def distinct_counts(
    df: DataFrame, exprs: Mapping[str, Column], count_col: str
) -> DataFrame:
    """Return the exact count of distinct non-null values per string expression, by ``field_name``."""
    values = df.select(
        explode_structs(
            make_struct(field_name=f, value=expr) for f, expr in exprs.items()
        )
    )
    counts = [
        make_struct(field_name=f, **{count_col: count_if(col("field_name") == f)})
        for f in exprs
    ]
    return summarize(values.dropna().distinct(), counts)


def fingerprints(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Compute a 64-bit hash of each named expression, preserving nulls.

    Emitting the hashes from a generator keeps them in generated code. A plain projection would be
    collapsed into the downstream sketch aggregate and evaluated in interpreted mode.
    """
    hashes = {name: when(col(name).isNotNull(), xxhash64(name)) for name in exprs}
    return df.withColumns(dict(exprs)).select(explode_structs([make_struct(**hashes)]))


def estimate_distinct(fingerprint: Column | str, precision_bits: int = 15) -> Column:
    """Estimate the distinct count of ``fingerprints`` with HyperLogLog (about 0.6% error by default)."""
    return hll_sketch_estimate(hll_sketch_agg(fingerprint, precision_bits))


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find each column's non-null values that occur in at least a ``min_support`` fraction of rows.

    A frequent-items sketch yields at most ``2 / min_support`` candidates per column, with no false
    negatives. A second scan counts only those, so the long tail of values is never shuffled.
    """
    strings_df = df.select(*[col(name).cast("string") for name in columns])
    candidates = strings_df.stat.freqItems(list(columns), min_support / 2).first()
    candidate_structs = [
        make_struct(column_name=name, key_value=when(col(name).isin(values), col(name)))
        for name, values in zip(columns, candidates)
    ]
    counts = (
        strings_df.select(explode_structs(candidate_structs))
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("row_estimate"))
    )
    return (
        counts.groupBy("column_name")
        .agg(
            F.sum("row_estimate").alias("rows"),
            collect_list(struct("key_value", "row_estimate")).alias("candidates"),
        )
        .select("column_name", "rows", inline("candidates"))
        .dropna(subset="key_value")
        .filter(col("row_estimate") / col("rows") >= min_support)
        .drop("rows")
    )


def conflicting_fields(columns: Sequence[str]) -> Column:
    """Build an aggregate of the sorted names of columns that vary in a group. Null counts as a value."""

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    return join_matching_names({name: has_conflict(name) for name in sorted(columns)})


def find_attribute_conflicts(
    df: DataFrame, attributes: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Find entities with conflicting values for a single-valued attribute.

    ``attributes`` maps each name to ``(entity key, value)``. Null or empty keys and values are ignored.
    """
    attribute_structs = [
        make_struct(entity_key=key, attribute_name=name, value=value.cast("string"))
        for name, (key, value) in attributes.items()
    ]
    return (
        df.select(explode_structs(attribute_structs))
        .filter((col("entity_key") != "") & (col("value") != ""))
        .groupBy("entity_key", "attribute_name", "value")
        .count()
        .groupBy("entity_key", "attribute_name")
        .agg(
            count("*").alias("value_count"),
            F.sum("count").alias("row_count"),
            (F.sum("count") - F.max("count")).alias("minority_rows"),
        )
        .filter(col("value_count") > 1)
    )


def build_crosswalk(df: DataFrame, raw_col: str, clean_expr: Column) -> DataFrame:
    """Map each distinct ``raw_value`` of a column to its ``clean_value`` and ``row_count``."""
    counts = df.groupBy(raw_col).agg(count("*").alias("row_count"))
    raw_value = col(raw_col).alias("raw_value")
    return counts.select(raw_value, clean_expr.alias("clean_value"), "row_count")


def stratified_sample(
    df: DataFrame, stratum_col: str, id_col: str, size: int, seed: int
) -> DataFrame:
    """Draw a reproducible uniform sample of exactly ``size`` rows per stratum, or all rows if fewer.

    Avoids shuffling a whole stratum to one task. Spark applies small limits on the map side. Larger
    limits are first applied to hash buckets of each stratum, as many as there are shuffle partitions.
    """
    spark = df.sparkSession
    order_by = [seeded_hash(seed, "sample", id_col), id_col]
    if size > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        bucket = pmod(xxhash64(id_col), lit(shuffle_partitions(spark)))
        df = top_per_group(df, [stratum_col, bucket], order_by, size, "_place").drop(
            "_place"
        )
    return top_per_group(df, [stratum_col], order_by, size, "_place").drop("_place")
