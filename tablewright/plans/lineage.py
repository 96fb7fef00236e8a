"""Row-level lineage: trace each raw row's outcome and its effect on revenue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, min_by, when

from tablewright.functions.amounts import sum_amounts
from tablewright.operators.labelled import make_struct, summarize
from tablewright.operators.profiling import stratified_sample
from tablewright.operators.skew import skew_join
from tablewright.plans import staging
from tablewright.sources.scratch import materialize, materialize_if_large

ROW_OUTCOMES = ("quarantined", "first_pass", "second_pass", "kept")
QUARANTINED, FIRST_PASS, SECOND_PASS, KEPT = ROW_OUTCOMES


def _with_survivor_aggregates(
    df: DataFrame, key: str, competes: Column, **aggs: Column
) -> DataFrame:
    """Add per-``key`` aggregates over rows matching ``competes``, or nulls if fewer than two match.

    Most keys have no duplicates, so the aggregated side of the join is much smaller than the
    materialized ``df``.
    """
    duplicate_groups = (
        df.filter(competes)
        .groupBy(key)
        .agg(
            count("*").alias("rivals"), *[agg.alias(name) for name, agg in aggs.items()]
        )
        .filter(col("rivals") > 1)
        .drop("rivals")
    )
    return skew_join(
        df, materialize_if_large(duplicate_groups, "contests"), key, "left"
    )


def trace_lineage(
    cleaned: DataFrame, extra_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Return each cleaned row's outcome (``fate``) and its survivor in each deduplication pass.

    ``sale_seq`` and ``final_order_id`` come from the earliest row of the same sale, and
    ``survivor_seq`` from the row kept for that order id. All three are null for quarantined rows.
    """
    row_seq = col("row_seq")
    is_loadable = col("sale").isNotNull()
    sale_key = when(~staging.is_unloadable(), staging.sale()).alias("sale")
    rows = cleaned.select(
        "row_seq",
        "order_id",
        *extra_cols,
        sale_key,
        staging.version_rank().alias("rank"),
    )

    first_pass = _with_survivor_aggregates(
        materialize(rows, "lineage"),
        "sale",
        competes=is_loadable,
        sale_seq=F.min("row_seq"),
        final_order_id=min_by("order_id", "row_seq"),
    ).withColumns(
        {
            "sale_seq": when(is_loadable, coalesce("sale_seq", "row_seq")),
            "final_order_id": when(is_loadable, coalesce("final_order_id", "order_id")),
        }
    )
    second_pass = _with_survivor_aggregates(
        materialize(first_pass.drop("sale"), "lineage"),
        "final_order_id",
        competes=row_seq == col("sale_seq"),
        survivor_seq=F.max("rank")["row_seq"],
    ).withColumn("survivor_seq", coalesce("survivor_seq", "sale_seq"))

    outcome = (
        when(col("sale_seq").isNull(), QUARANTINED)
        .when(row_seq != col("sale_seq"), FIRST_PASS)
        .when(row_seq != col("survivor_seq"), SECOND_PASS)
        .otherwise(KEPT)
    )
    return second_pass.drop("rank").withColumn("fate", outcome)


def row_lineage(raw: DataFrame) -> DataFrame:
    """Return each raw row's outcome, the row that superseded it, and its final order id."""
    superseded_by = when(col("fate") == FIRST_PASS, col("sale_seq")).when(
        col("fate") == SECOND_PASS, col("survivor_seq")
    )
    return trace_lineage(staging.standardize(raw)).select(
        "row_seq",
        "fate",
        superseded_by.alias("beaten_by"),
        "survivor_seq",
        "final_order_id",
    )


def order_id_crosswalk(raw: DataFrame) -> DataFrame:
    """Map each source order id to its outcome and final id, for systems that still reference it.

    An id is ``loaded``, ``merged`` into the ``final_order_id`` of its earliest loadable row, or
    ``quarantined`` if none of its rows were loadable.
    """
    order_ids = (
        trace_lineage(staging.standardize(raw))
        .dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            count("*").alias("row_count"),
            bool_or(col("fate") == KEPT).alias("loaded"),
            min_by(
                "final_order_id", when(col("fate") != QUARANTINED, col("row_seq"))
            ).alias("heir"),
        )
    )
    is_loaded = col("loaded")
    target_id = col("heir")
    outcome = (
        when(is_loaded, "loaded")
        .when(target_id.isNotNull(), "merged")
        .otherwise(QUARANTINED)
    )
    final_order_id = when(is_loaded, col("order_id")).otherwise(target_id)
    return order_ids.select(
        "order_id",
        outcome.alias("outcome"),
        final_order_id.alias("final_order_id"),
        "row_count",
    )


def revenue_reconciliation(raw: DataFrame) -> DataFrame:
    """Return the row count and revenue removed by each step, and the totals retained."""
    outcome = col("fate")
    has_same_id = col("order_id") == col("final_order_id")
    buckets = {
        "quarantined": outcome == QUARANTINED,
        "resent": (outcome == FIRST_PASS) & has_same_id,
        "rekeyed": (outcome == FIRST_PASS) & ~has_same_id,
        "id_conflict": outcome == SECOND_PASS,
        "kept": outcome == KEPT,
    }
    return summarize(
        trace_lineage(staging.standardize(raw), [staging.sale_value().alias("amount")]),
        [
            make_struct(
                bucket=name,
                row_count=count_if(condition),
                amount=sum_amounts(when(condition, col("amount"))),
            )
            for name, condition in buckets.items()
        ],
    )


def review_sample(raw: DataFrame, size: int = 50, seed: int = 42) -> DataFrame:
    """Return a reproducible random sample of ``size`` raw rows per outcome, for manual review."""
    outcomes = materialize(
        trace_lineage(staging.standardize(raw)).select("row_seq", "fate"), "fates"
    )
    counts = outcomes.groupBy("fate").agg(count("*").alias("fate_rows"))
    sample = materialize(
        stratified_sample(outcomes, "fate", "row_seq", size, seed).join(counts, "fate")
    )
    return sample.join(raw, "row_seq")
